"""Business measures as Column builders, defined once and shared.

Money columns are decimals, so sums are exact and do not depend on how rows
are partitioned. Ratios are taken on doubles made from those exact sums and
are null (never an error) when the denominator is zero. Where a report
rounds, it rounds half away from zero.

Several business names carry more than one formula; each variant has its
own builder so that reports cannot mix them up:

* return rate: per line as a percent (``line_return_pct``) or per order as a
  fraction (see the star-schema measures);
* order value: sales per distinct order (``order_value``) or mean line value
  (``mean_line_value``);
* margin: ratio of sums (``margin_pct``) or mean of line ratios
  (``mean_line_margin_pct``);
* orders: distinct order ids (``distinct_orders``) or lines (``line_count``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to average a double column exactly: values are summed as
# decimals of this type, so the mean does not depend on row order.
EXACT_MEAN_TYPE = "decimal(38,8)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(c: str | Column) -> Column:
    return col(c).cast("double")


def half_away(c: Column, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(c, places)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(dbl(num), dbl(den))


def rounded_ratio(num: str | Column, den: str | Column, factor: int = 1, places: int = 2) -> Column:
    """factor * num / den rounded half away from zero, for exact sums and counts; null when den is 0 or null.

    Doubles put some exact ties on the wrong side, so the quotient is taken in whole units of the last place.
    """
    exact = "decimal(38,2)"
    top, bottom = F.abs(col(num).cast("decimal(30,2)")), F.nullif(F.abs(col(den).cast("decimal(30,2)")), F.lit(0))
    doubled = (top * F.lit(2 * factor * 10 ** places).cast("decimal(7,0)")).cast(exact) + bottom
    whole = (doubled - doubled % (2 * bottom)) / (2 * bottom)
    return F.signum(dbl(num)) * F.signum(dbl(den)) * whole.cast("double") / 10 ** places


def percent(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double, evaluated as (100 * num) / den."""
    return F.try_divide(F.lit(100.0) * dbl(num), dbl(den))


def line_count() -> Column:
    return F.count(F.lit(1))


def distinct_orders() -> Column:
    return F.count_distinct("order_id")


def distinct_customers() -> Column:
    return F.count_distinct("customer_id")


def is_returned() -> Column:
    return F.col("returned") == F.lit("Yes")


def returned_lines() -> Column:
    return F.count_if(is_returned())


def total(c: str) -> Column:
    """Exact decimal sum."""
    return F.sum(c)


def exact_mean(c: str | Column) -> Column:
    """Mean of a numeric column, summed as a decimal for order independence."""
    return F.try_divide(F.sum(col(c).cast(EXACT_MEAN_TYPE)).cast("double"),
                        F.count(col(c)).cast("double"))


def line_return_pct(returned: Column, lines: Column) -> Column:
    return percent(returned, lines)


def margin_pct(profit: Column, sales: Column) -> Column:
    return percent(profit, sales)


def mean_line_margin_pct() -> Column:
    """100 x the mean of per-line profit_margin (not a ratio of sums)."""
    return F.lit(100.0) * exact_mean("profit_margin")


def order_value(sales: Column, orders: Column) -> Column:
    return ratio(sales, orders)


def mean_line_value() -> Column:
    return exact_mean("sales")


def money(c: Column, places: int | None = 2) -> Column:
    """A summed money value as a double, rounded when ``places`` is given."""
    out = dbl(c)
    return half_away(out, places) if places is not None else out


def fraction_or_zero(num: str | Column, den: str | Column) -> Column:
    """BI-style ratio: a fraction, 0 when the denominator is 0 or missing."""
    return F.coalesce(ratio(num, den), F.lit(0.0))
