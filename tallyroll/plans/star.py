"""Star schema and sliceable BI measures.

The clean lines split into a sales fact and three dimensions. Customer and
product attributes can vary between a key's lines (an imputed name, a
capped price), so each dimension keeps one surviving line per key: the
earliest order date, then the smallest order id, then the smallest
attribute values. That is a ``min`` over a struct, a partial aggregate that
never gathers a hot key's lines in one task.

Measures are evaluated under a *slice*: optional sets of allowed values for
region, customer segment (from the customer dimension), category (from the
product dimension), payment method (from the line), and the year and
quarter of the order date. A dimension is joined only when a filter or a
grouping column needs it. Ratios here are fractions and are 0 when the
denominator is 0. Time-intelligence measures (year-over-year, month-to-date,
rolling three months) read outside the selected dates, so date filters apply
after they are calculated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions import bands
from tallyroll.functions import calendar as cal
from tallyroll.functions import measures
from tallyroll.operators.materialize import checkpointed
from tallyroll.operators.numbering import asc, desc, global_number
from tallyroll.plans.timeseries import date_spine
from tallyroll.sources import tables
from tallyroll.sources.files import write_table

FACT_COLUMNS = ["order_id", "order_date", "ship_date", "customer_id", "product_id", "quantity", "unit_price",
                "discount", "cost_price", "sales", "profit", "payment_method", "shipping_mode", "delivery_days",
                "returned"]
CUSTOMER_ATTRIBUTES = ["customer_name", "customer_segment", "gender", "age", "city", "state", "region"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "sub_category", "brand", "unit_price", "cost_price"]
# Slicer names and where their values come from.
SLICERS = ["region", "customer_segment", "category", "payment_method", "year", "quarter"]
DATE_SLICERS = ["year", "quarter"]
# Dimensions a dashboard visual can be broken down by.
BREAKDOWNS = ["year_month", "state", "region", "brand", "customer_segment", "age_band", "payment_method",
              "shipping_mode", "category"]


@dataclass
class Star:
    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    dates: DataFrame


def fact_sales(lines: DataFrame) -> DataFrame:
    return lines.select(*FACT_COLUMNS)


def _survivors(lines: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    best = lines.groupBy(key).agg(F.min(F.struct("order_date", "order_id", *attrs)).alias("_s"))
    return best.select(key, *[F.col(f"_s.{a}").alias(a) for a in attrs])


def dim_customer(lines: DataFrame) -> DataFrame:
    """One row per customer id; attributes from the earliest line."""
    return _survivors(lines, "customer_id", CUSTOMER_ATTRIBUTES)


def dim_product(lines: DataFrame) -> DataFrame:
    """One row per product id; attributes (prices included) from the earliest line."""
    return _survivors(lines, "product_id", PRODUCT_ATTRIBUTES)


def dim_date(lines: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, with year, quarter and month."""
    return date_spine(lines, "date").select(
        "date", F.year("date").alias("year"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        cal.year_month_label(F.col("date")).alias("year_month"))


def build_star(lines: DataFrame) -> Star:
    return Star(fact_sales(lines), dim_customer(lines), dim_product(lines), dim_date(lines))


DIM_CUSTOMER_SQL = """
SELECT customer_id, customer_name, customer_segment, gender, age, city, state, region FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id, customer_name,
         customer_segment, gender, age, city, state, region) AS rn FROM order_lines) WHERE rn = 1
"""

DIM_PRODUCT_SQL = """
SELECT product_id, product_name, category, sub_category, brand, unit_price, cost_price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date, order_id, product_name,
         category, sub_category, brand, unit_price, cost_price) AS rn FROM order_lines) WHERE rn = 1
"""

DIM_DATE_SQL = """
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_lines)
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, 'Q' || quarter(d)::VARCHAR AS quarter,
       strftime(d, '%Y-%m') AS year_month
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
"""

FACT_SALES_SQL = "SELECT " + ", ".join(FACT_COLUMNS) + " FROM order_lines"


def write_star(star: Star, path: str) -> Star:
    """Write the fact and the three dimensions (replacing them), check keys, read back."""
    spark = star.fact.sparkSession
    out = path.rstrip("/")
    write_table(star.fact, f"{out}/fact_sales")
    write_table(star.customers, f"{out}/dim_customer")
    write_table(star.products, f"{out}/dim_product")
    write_table(star.dates.coalesce(1), f"{out}/dim_date")
    written = read_star(spark, out)
    check_star_keys(written)
    return written


def read_star(spark: SparkSession, path: str) -> Star:
    """Load a star that :func:`write_star` wrote, for any of the measures below."""
    return Star(*(spark.read.parquet(f"{path.rstrip('/')}/{n}")
                  for n in ("fact_sales", "dim_customer", "dim_product", "dim_date")))


class StarKeyError(ValueError):
    """A fact key is missing from, or repeated in, its dimension."""


def check_star_keys(star: Star) -> None:
    """Every fact customer, product and order date appears exactly once in its dimension."""
    pairs = [("customer_id", star.customers, "customer_id"), ("product_id", star.products, "product_id"),
             ("order_date", star.dates, "date")]
    for fact_key, dim, dim_key in pairs:
        repeated = dim.groupBy(dim_key).count().where(F.col("count") > 1).limit(1).count()
        missing = (star.fact.select(fact_key).distinct()
                   .join(dim.select(F.col(dim_key).alias(fact_key)), fact_key, "left_anti").limit(1).count())
        if repeated or missing:
            raise StarKeyError(f"{fact_key}: repeated={bool(repeated)} missing={bool(missing)}")


# Slicing ------------------------------------------------------------------------

def _quarter_number(v) -> int:
    return int(str(v).upper().lstrip("Q"))


def _filter_condition(name: str, values: Iterable) -> Column:
    values = list(values)
    if name == "year":
        return F.year("order_date").isin([int(v) for v in values])
    if name == "quarter":
        return F.quarter("order_date").isin([_quarter_number(v) for v in values])
    return F.col(name).isin(values)


def _derived(name: str) -> Column | None:
    if name == "year_month":
        return cal.year_month_label(F.col("order_date"))
    if name == "age_band":
        return bands.age_report_band()
    if name == "year":
        return F.year("order_date")
    if name == "quarter":
        return F.concat(F.lit("Q"), F.quarter("order_date").cast("string"))
    return None


def sliced_lines(star: Star, filters: Mapping[str, Iterable] | None = None, by: Iterable[str] = (),
                 apply_date_filters: bool = True, ignore: Iterable[str] = ()) -> DataFrame:
    """Fact lines that meet every filter, with the attribute columns ``by`` needs."""
    filters = {k: v for k, v in (filters or {}).items() if v is not None and k not in set(ignore)}
    unknown = set(filters) - set(SLICERS) - {"product_name"}
    if unknown:
        raise ValueError(f"unknown filters: {sorted(unknown)}")
    by = list(by)
    needed = set(by) | set(filters)
    if "age_band" in needed:
        needed.add("age")
    cust = [a for a in CUSTOMER_ATTRIBUTES if a in needed]
    prod = [a for a in PRODUCT_ATTRIBUTES if a in needed and a not in ("unit_price", "cost_price")]
    df = star.fact
    if cust:
        df = df.join(star.customers.select("customer_id", *cust), "customer_id")
    if prod:
        df = df.join(star.products.select("product_id", *prod), "product_id")
    for name, values in filters.items():
        if name in DATE_SLICERS and not apply_date_filters:
            continue
        df = df.where(_filter_condition(name, values))
    for name in by:
        expr = _derived(name)
        if expr is not None:
            df = df.withColumn(name, expr)
    return df


def _ordered(df: DataFrame, by: list[str]) -> DataFrame:
    """Sort by the grouping columns; a grand total (no columns) needs no sort."""
    return df.orderBy(*by) if by else df


def _core() -> list[Column]:
    return [F.sum("sales").alias("_s"), F.sum("profit").alias("_p"), measures.distinct_orders().alias("_o"),
            measures.distinct_customers().alias("_c")]


def core_measures(star: Star, by: Iterable[str] = ("region",), filters: Mapping | None = None) -> DataFrame:
    """Total sales and profit, margin, distinct orders and customers, order value per group."""
    by = list(by)
    g = sliced_lines(star, filters, by).groupBy(*by).agg(*_core())
    return _ordered(g, by).select(
        *by, measures.dbl("_s").alias("total_sales"), measures.dbl("_p").alias("total_profit"),
        measures.fraction_or_zero(F.col("_p"), F.col("_s")).alias("profit_margin"),
        F.col("_o").cast("long").alias("total_orders"), F.col("_c").cast("long").alias("total_customers"),
        measures.fraction_or_zero(F.col("_s"), F.col("_o")).alias("avg_order_value"))


_CUSTOMER_REGION = "(" + DIM_CUSTOMER_SQL + ")"

SLICED_CORE_MEASURES_SQL = f"""
SELECT c.region, sum(f.sales)::DOUBLE AS total_sales, sum(f.profit)::DOUBLE AS total_profit,
       coalesce(sum(f.profit)::DOUBLE / nullif(sum(f.sales)::DOUBLE, 0), 0) AS profit_margin,
       count(DISTINCT f.order_id) AS total_orders, count(DISTINCT f.customer_id) AS total_customers,
       coalesce(sum(f.sales)::DOUBLE / nullif(count(DISTINCT f.order_id), 0), 0) AS avg_order_value
FROM order_lines f JOIN {_CUSTOMER_REGION} c USING (customer_id) GROUP BY c.region ORDER BY c.region
"""


def order_return_rate(star: Star, by: Iterable[str] = ("region",), filters: Mapping | None = None) -> DataFrame:
    """Distinct orders with a returned line, and their share of distinct orders."""
    by = list(by)
    g = sliced_lines(star, filters, by).groupBy(*by).agg(
        F.count_distinct(F.when(measures.is_returned(), F.col("order_id"))).alias("_r"), measures.distinct_orders().alias("_o"))
    return _ordered(g, by).select(*by, F.col("_r").cast("long").alias("returned_orders"),
                                 measures.fraction_or_zero(F.col("_r"), F.col("_o")).alias("return_rate"))


ORDER_RETURN_RATE_SQL = f"""
SELECT c.region, count(DISTINCT f.order_id) FILTER (WHERE f.returned = 'Yes') AS returned_orders,
       coalesce(count(DISTINCT f.order_id) FILTER (WHERE f.returned = 'Yes')
                / nullif(count(DISTINCT f.order_id), 0), 0)::DOUBLE AS return_rate
FROM order_lines f JOIN {_CUSTOMER_REGION} c USING (customer_id) GROUP BY c.region ORDER BY c.region
"""


def repeat_customers(star: Star, by: Iterable[str] = ("region",), filters: Mapping | None = None) -> DataFrame:
    """Customers with more than one distinct order within the group's slice, and their share."""
    by = list(by)
    per = (sliced_lines(star, filters, by).groupBy(*by, "customer_id", "order_id").agg(F.count(F.lit(1)).alias("_x"))
           .groupBy(*by, "customer_id").agg(F.count(F.lit(1)).alias("_n")))
    g = per.groupBy(*by).agg(F.count_if(F.col("_n") > 1).alias("_r"), F.count(F.lit(1)).alias("_c"))
    return _ordered(g, by).select(*by, F.col("_r").cast("long").alias("repeat_customers"),
                                 measures.fraction_or_zero(F.col("_r"), F.col("_c")).alias("repeat_customer_pct"))


REPEAT_CUSTOMERS_IN_SLICE_SQL = f"""
WITH p AS (SELECT c.region, f.customer_id, count(DISTINCT f.order_id) AS n
           FROM order_lines f JOIN {_CUSTOMER_REGION} c USING (customer_id) GROUP BY 1, 2)
SELECT region, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       coalesce(count(*) FILTER (WHERE n > 1) / nullif(count(*), 0), 0)::DOUBLE AS repeat_customer_pct
FROM p GROUP BY region ORDER BY region
"""


def _period(grain: str) -> tuple[Column, callable]:
    d = F.col("order_date")
    if grain == "month":
        return F.trunc(d, "month"), lambda c: cal.year_month_label(c)
    if grain == "quarter":
        return F.trunc(d, "quarter"), lambda c: cal.quarter_label(c)
    if grain == "year":
        return F.trunc(d, "year"), lambda c: cal.year_label(c)
    raise ValueError("grain must be month, quarter or year")


def sales_yoy(star: Star, grain: str = "month", by: Iterable[str] = (), filters: Mapping | None = None) -> DataFrame:
    """Sales against the same period a year earlier (0 without one), as a fraction.

    The prior period is found by a join on the period shifted by twelve
    months, not by ``lag``, so a missing year is not skipped over.
    """
    by = list(by)
    start, label = _period(grain)
    lines = sliced_lines(star, filters, by, apply_date_filters=False)
    p = lines.groupBy(*by, start.alias("_p")).agg(F.sum("sales").alias("_s"))
    prior = p.select(*by, F.add_months("_p", 12).alias("_p"), F.col("_s").alias("_prior"))
    j = _date_filter_after(p.join(prior, [*by, "_p"], "left"), "_p", filters)
    prior_sales = F.coalesce(F.col("_prior"), F.lit(0))
    return j.orderBy(*by, "_p").select(
        *by, label(F.col("_p")).alias("period"), measures.dbl("_s").alias("sales"), measures.dbl(prior_sales).alias("prior_sales"),
        measures.fraction_or_zero(F.col("_s") - prior_sales, prior_sales).alias("sales_yoy"))


SALES_YOY_SQL = """
WITH p AS (SELECT date_trunc('month', order_date) AS p, sum(sales) AS s FROM order_lines GROUP BY 1)
SELECT strftime(a.p, '%Y-%m') AS period, a.s::DOUBLE AS sales, coalesce(b.s, 0)::DOUBLE AS prior_sales,
       coalesce((a.s - coalesce(b.s, 0))::DOUBLE / nullif(coalesce(b.s, 0)::DOUBLE, 0), 0) AS sales_yoy
FROM p a LEFT JOIN p b ON b.p = a.p - INTERVAL 12 MONTH ORDER BY a.p
"""


def _date_filter_after(df: DataFrame, col: str, filters: Mapping | None) -> DataFrame:
    """Apply year and quarter filters to an already calculated date column."""
    for name, values in (filters or {}).items():
        if values is None:
            continue
        if name == "year":
            df = df.where(F.year(col).isin([int(v) for v in values]))
        elif name == "quarter":
            df = df.where(F.quarter(col).isin([_quarter_number(v) for v in values]))
    return df


def _spine(calendar: DataFrame, sums: DataFrame, by: list[str]) -> DataFrame:
    """Every calendar row for every group that has a line; the calendar is as long as the date span."""
    return sums.select(*by).distinct().join(F.broadcast(calendar)) if by else calendar


def sales_mtd(star: Star, filters: Mapping | None = None, by: Iterable[str] = ()) -> DataFrame:
    """Month-to-date sales on every day of the date dimension (0 before a month's first sale), per group."""
    by = list(by)
    daily = (sliced_lines(star, filters, by, apply_date_filters=False)
             .groupBy(*by, F.col("order_date").alias("date")).agg(F.sum("sales").alias("_s")))
    days = _spine(star.dates.select("date"), daily, by).join(daily, [*by, "date"], "left")
    w = Window.partitionBy(*by, F.trunc("date", "month")).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = days.select(*by, "date", measures.dbl(F.coalesce(F.sum("_s").over(w), F.lit(0))).alias("sales_mtd"))
    return _date_filter_after(out, "date", filters).orderBy(*by, "date")


SALES_MTD_SQL = """
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_lines),
d AS (SELECT CAST(x AS DATE) AS date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(x)),
s AS (SELECT order_date AS date, sum(sales) AS s FROM order_lines GROUP BY 1)
SELECT d.date, coalesce(sum(s.s) OVER (PARTITION BY date_trunc('month', d.date) ORDER BY d.date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::DOUBLE AS sales_mtd
FROM d LEFT JOIN s USING (date) ORDER BY d.date
"""


def sales_rolling_3m(star: Star, filters: Mapping | None = None, by: Iterable[str] = ()) -> DataFrame:
    """Sales over each calendar month and the two before it, for every month of the date dimension, per group."""
    by = list(by)
    monthly = (sliced_lines(star, filters, by, apply_date_filters=False)
               .groupBy(*by, F.trunc("order_date", "month").alias("_m")).agg(F.sum("sales").alias("_s")))
    months = star.dates.select(F.trunc("date", "month").alias("_m")).distinct()
    j = _spine(months, monthly, by).join(monthly, [*by, "_m"], "left").withColumn("_i", F.year("_m") * 12 + F.month("_m"))
    w = Window.partitionBy(*by).orderBy("_i").rangeBetween(-2, 0)
    out = j.select(*by, "_m", measures.dbl(F.coalesce(F.sum("_s").over(w), F.lit(0))).alias("sales_rolling_3m"))
    out = _date_filter_after(out, "_m", filters)
    return out.orderBy(*by, "_m").select(*by, cal.year_month_label(F.col("_m")).alias("year_month"), "sales_rolling_3m")


SALES_ROLLING_3M_SQL = """
WITH b AS (SELECT date_trunc('month', min(order_date)) AS lo, date_trunc('month', max(order_date)) AS hi
           FROM order_lines),
m AS (SELECT CAST(x AS DATE) AS m FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(x)),
s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, sum(sales) AS s FROM order_lines GROUP BY 1)
SELECT strftime(m.m, '%Y-%m') AS year_month,
       coalesce(sum(s.s) OVER (ORDER BY year(m.m) * 12 + month(m.m) RANGE BETWEEN 2 PRECEDING AND CURRENT ROW), 0)
         ::DOUBLE AS sales_rolling_3m
FROM m LEFT JOIN s USING (m) ORDER BY m.m
"""


def rank_products(star: Star, filters: Mapping | None = None) -> DataFrame:
    """Rank product names by sales under the slice, ignoring a product-name filter.

    Names are ranked over every name with counted lines (gaps on ties) by
    the bucketed global rank; a name filter only selects rows afterwards.
    """
    names = (filters or {}).get("product_name")
    g = (sliced_lines(star, filters, ["product_name"], ignore=["product_name"])
         .groupBy("product_name").agg(F.sum("sales").alias("_s")))
    ranked = global_number(checkpointed(g), [desc("_s"), asc("product_name")], "_rank", method="rank",
                           rank_keys=1)
    if names is not None:
        ranked = ranked.where(F.col("product_name").isin(list(names)))
    return ranked.orderBy("_rank", "product_name").select(
        "product_name", measures.dbl("_s").alias("total_sales"), F.col("_rank").cast("int").alias("sales_rank"))


PRODUCT_SALES_RANK_SQL = """
WITH p AS (SELECT product_id, product_name FROM (
             SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date, order_id, product_name,
                    category, sub_category, brand, unit_price, cost_price) AS rn FROM order_lines) WHERE rn = 1),
g AS (SELECT p.product_name, sum(f.sales) AS s FROM order_lines f JOIN p USING (product_id) GROUP BY 1)
SELECT product_name, s::DOUBLE AS total_sales, CAST(rank() OVER (ORDER BY s DESC) AS INTEGER) AS sales_rank
FROM g ORDER BY sales_rank, product_name
"""


def sales_lost_to_returns(star: Star, by: Iterable[str] = ("region",), filters: Mapping | None = None) -> DataFrame:
    """Sales on returned lines per group; 0 for a group without returns."""
    by = list(by)
    g = sliced_lines(star, filters, by).groupBy(*by).agg(
        F.sum(F.when(measures.is_returned(), F.col("sales"))).alias("_l"))
    return _ordered(g, by).select(*by, measures.dbl(F.coalesce(F.col("_l"), F.lit(0))).alias("sales_lost"))


SALES_LOST_TO_RETURNS_SQL = f"""
SELECT c.region, coalesce(sum(f.sales) FILTER (WHERE f.returned = 'Yes'), 0)::DOUBLE AS sales_lost
FROM order_lines f JOIN {_CUSTOMER_REGION} c USING (customer_id) GROUP BY c.region ORDER BY c.region
"""


def category_drilldown(star: Star, filters: Mapping | None = None) -> DataFrame:
    """Sales and profit per sub-category, per category, and in total (a rollup)."""
    df = sliced_lines(star, filters, ["category", "sub_category"])
    g = df.rollup("category", "sub_category").agg(
        F.sum("sales").alias("_s"), F.sum("profit").alias("_p"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "sub_category").when(F.col("_g") == 1, "category").otherwise("total")
    return g.orderBy(F.desc("_g"), "category", "sub_category").select(
        level.alias("level"), "category", "sub_category", measures.dbl("_s").alias("sales"), measures.dbl("_p").alias("profit"))


CATEGORY_DRILLDOWN_SQL = """
WITH p AS (SELECT product_id, category, sub_category FROM (
             SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date, order_id, product_name,
                    category, sub_category, brand, unit_price, cost_price) AS rn FROM order_lines) WHERE rn = 1)
SELECT CASE grouping(p.category, p.sub_category) WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category'
       ELSE 'total' END AS level, p.category, p.sub_category,
       sum(f.sales)::DOUBLE AS sales, sum(f.profit)::DOUBLE AS profit
FROM order_lines f JOIN p USING (product_id) GROUP BY ROLLUP (p.category, p.sub_category)
"""


def bottom_products_by_orders(star: Star, n: int = 10, min_orders: int = 5,
                              filters: Mapping | None = None) -> DataFrame:
    """Worst-selling product names among names with at least ``min_orders`` distinct orders."""
    g = sliced_lines(star, filters, ["product_name"]).groupBy("product_name").agg(
        measures.distinct_orders().alias("_o"), F.sum("sales").alias("_s"))
    return (g.where(F.col("_o") >= min_orders).orderBy("_s", "product_name").limit(n)
            .select("product_name", F.col("_o").cast("long").alias("total_orders"), measures.dbl("_s").alias("total_sales")))


BOTTOM_PRODUCTS_BY_ORDERS_SQL = """
WITH p AS (SELECT product_id, product_name FROM (
             SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date, order_id, product_name,
                    category, sub_category, brand, unit_price, cost_price) AS rn FROM order_lines) WHERE rn = 1)
SELECT p.product_name, count(DISTINCT f.order_id) AS total_orders, sum(f.sales)::DOUBLE AS total_sales
FROM order_lines f JOIN p USING (product_id) GROUP BY 1 HAVING count(DISTINCT f.order_id) >= 5
ORDER BY sum(f.sales), product_name LIMIT 10
"""


def sliced_report(star: Star, report, filters: Mapping | None = None) -> DataFrame:
    """Run a line-level report (payment distribution, shipping performance, ...) on a slice."""
    return report(sliced_lines(star, filters))


def sales_by_dimension(star: Star, dim: str = "state", filters: Mapping | None = None) -> DataFrame:
    """Core measures for each value of one breakdown dimension under the slice."""
    if dim not in BREAKDOWNS:
        raise ValueError(f"dim must be one of {BREAKDOWNS}")
    g = sliced_lines(star, filters, [dim]).groupBy(F.col(dim).cast("string").alias("value")).agg(*_core())
    return g.orderBy("value").select(
        "value", measures.dbl("_s").alias("total_sales"), measures.dbl("_p").alias("total_profit"),
        measures.fraction_or_zero(F.col("_p"), F.col("_s")).alias("profit_margin"),
        F.col("_o").cast("long").alias("total_orders"), F.col("_c").cast("long").alias("total_customers"))


SALES_BY_DIMENSION_SQL = f"""
SELECT c.state AS value, sum(f.sales)::DOUBLE AS total_sales, sum(f.profit)::DOUBLE AS total_profit,
       coalesce(sum(f.profit)::DOUBLE / nullif(sum(f.sales)::DOUBLE, 0), 0) AS profit_margin,
       count(DISTINCT f.order_id) AS total_orders, count(DISTINCT f.customer_id) AS total_customers
FROM order_lines f JOIN (SELECT customer_id, state FROM {_CUSTOMER_REGION}) c USING (customer_id)
GROUP BY c.state ORDER BY value
"""


# Runners -----------------------------------------------------------------------

def _star(spark: SparkSession, folder: str) -> Star:
    return build_star(tables.order_lines(spark, folder))


def star_schema_build_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyroll.session import output_root
    return write_star(_star(spark, folder), f"{output_root(spark)}/star_schema").fact


def dim_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_customer(tables.order_lines(spark, folder))


def dim_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_product(tables.order_lines(spark, folder))


def dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_date(tables.order_lines(spark, folder)).orderBy("date")


def sliced_core_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return core_measures(_star(spark, folder))


def order_return_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_return_rate(_star(spark, folder))


def repeat_customers_in_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_customers(_star(spark, folder))


def sales_yoy_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_yoy(_star(spark, folder))


def sales_mtd_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_mtd(_star(spark, folder))


def sales_rolling_3m_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rolling_3m(_star(spark, folder))


def product_sales_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return rank_products(_star(spark, folder))


def sales_lost_to_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_lost_to_returns(_star(spark, folder))


def category_drilldown_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_drilldown(_star(spark, folder))


def bottom_products_by_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return bottom_products_by_orders(_star(spark, folder))


def sales_by_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_dimension(_star(spark, folder))
