"""Data-quality rules for the clean order-line table.

Every rule is a boolean expression over one line, so all but one are
counted in a single aggregate pass; duplicate keys need one grouped
aggregate. ``assert_clean_table`` fails the job when any rule is broken.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyroll.sources import tables
from tallyroll.sources.schemas import CLEAN_COLUMNS, LINE_KEY

RULES = ["no_nulls", "quantity_positive", "price_positive", "discount_range", "ship_after_order",
         "delivery_days_match", "sales_formula", "profit_formula", "margin_formula", "returned_values",
         "duplicate_key"]


def _flag(c: Column) -> Column:
    """A rule broken on this line; a null operand does not break it."""
    return F.coalesce(c, F.lit(False))


def line_rule_violations() -> dict[str, Column]:
    qty = F.col("quantity").cast("decimal(10,0)")
    expected_sales = F.round(qty * F.col("unit_price") * (F.lit(1).cast("decimal(1,0)") - F.col("discount")), 2)
    # A ratio halfway between two values of 4 places may be rounded to either; for any other, both of these are the same.
    ratio, half = F.try_divide(F.col("profit"), F.col("sales")), F.lit(Decimal("0.00005"))
    off = [F.abs(F.col("profit_margin") - nearest.cast("double")) for nearest in (F.ceil(ratio - half, 4), F.floor(ratio + half, 4))]
    margin_bad = F.when(F.col("sales") == 0, F.col("profit_margin") != 0).otherwise(F.least(*off) > F.lit(1e-9))
    return {
        "no_nulls": F.greatest(*[F.col(c).isNull() for c in CLEAN_COLUMNS]),
        "quantity_positive": _flag(F.col("quantity") <= 0),
        "price_positive": _flag(F.col("unit_price") <= 0),
        "discount_range": _flag((F.col("discount") < 0) | (F.col("discount") > F.lit(0.9).cast("decimal(5,4)"))),
        "ship_after_order": _flag(F.col("ship_date") < F.col("order_date")),
        "delivery_days_match": _flag(F.col("delivery_days") != F.datediff("ship_date", "order_date")),
        "sales_formula": _flag(F.col("sales") != expected_sales),
        "profit_formula": _flag(F.col("profit") != F.col("sales") - qty * F.col("cost_price")),
        "margin_formula": _flag(margin_bad),
        "returned_values": _flag(~F.col("returned").isin("Yes", "No")),
    }


_RULE_SQL = [
    ("no_nulls", " OR ".join(f"{c} IS NULL" for c in CLEAN_COLUMNS)),
    ("quantity_positive", "quantity <= 0"),
    ("price_positive", "unit_price <= 0"),
    ("discount_range", "discount < 0 OR discount > 0.9"),
    ("ship_after_order", "ship_date < order_date"),
    ("delivery_days_match", "delivery_days <> date_diff('day', order_date, ship_date)"),
    ("sales_formula", "sales <> round(quantity::DECIMAL(10,0) * unit_price * (1 - discount), 2)"),
    ("profit_formula", "profit <> sales - quantity::DECIMAL(10,0) * cost_price"),
    ("margin_formula", "CASE WHEN sales = 0 THEN profit_margin <> 0 "
                       "ELSE abs(profit_margin - round(profit_margin, 4)) > 1e-9 "
                       "OR abs(TRY_CAST(round(profit_margin, 4) AS DECIMAL(18,4)) * sales - profit) > 0.00005 * abs(sales) END"),
    ("returned_values", "returned NOT IN ('Yes', 'No')"),
]
CLEAN_TABLE_CHECKS_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS violations, count(*) AS rows "
     f"FROM order_lines" for name, cond in _RULE_SQL]
    + ["SELECT 'duplicate_key' AS rule, count(*) - count(DISTINCT (order_id, product_id, customer_id, order_date)) "
       "AS violations, count(*) AS rows FROM order_lines"])


def clean_table_checks(lines: DataFrame) -> DataFrame:
    """One row per rule: rule, violations, rows."""
    per_line = line_rule_violations()
    a = lines.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(c).alias(name) for name, c in per_line.items()]).first()
    dup = (lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.sum(F.col("n") - 1).alias("d")).first()["d"]) or 0
    rows = [(name, int(a[name]), int(a["_rows"])) for name in per_line] + \
        [("duplicate_key", int(dup), int(a["_rows"]))]
    schema = T.StructType([T.StructField("rule", T.StringType()), T.StructField("violations", T.LongType()),
                           T.StructField("rows", T.LongType())])
    return lines.sparkSession.createDataFrame(rows, schema)


class CleanTableError(ValueError):
    """Raised when the clean table breaks a data-dictionary rule."""


def assert_clean_table(lines: DataFrame) -> DataFrame:
    """Run the checks and fail when any rule has violations; returns the checks."""
    checks = clean_table_checks(lines)
    broken = [(r["rule"], r["violations"]) for r in checks.collect() if r["violations"]]
    if broken:
        raise CleanTableError(f"clean table breaks rules: {broken}")
    return checks


def clean_table_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return assert_clean_table(tables.order_lines(spark, folder))
