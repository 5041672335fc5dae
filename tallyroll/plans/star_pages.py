"""Tables behind BI pages that are sliced by several dimensions of the star at once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions import measures
from tallyroll.plans.star import (DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, Star, build_star, core_measures, order_return_rate,
                                  read_star, repeat_customers, sliced_lines, write_star)
from tallyroll.session import output_root
from tallyroll.sources import tables

SCORECARD_GROUPS = ["year", "region", "category"]


def scorecard(star: Star, by: Iterable[str] = SCORECARD_GROUPS) -> DataFrame:
    """Core, return and repeat-customer measures side by side for each group."""
    by = list(by)
    return core_measures(star, by).join(order_return_rate(star, by), by).join(repeat_customers(star, by), by)


STAR_SCORECARD_SQL = f"""
WITH f AS (SELECT year(l.order_date)::INTEGER AS year, c.region, p.category, l.order_id, l.customer_id, l.sales, l.profit, l.returned
           FROM order_lines l JOIN ({DIM_CUSTOMER_SQL}) c USING (customer_id) JOIN ({DIM_PRODUCT_SQL}) p USING (product_id)),
r AS (SELECT year, region, category, count(*) FILTER (WHERE n > 1) AS repeat_customers FROM (
        SELECT year, region, category, customer_id, count(DISTINCT order_id) AS n FROM f GROUP BY ALL) GROUP BY ALL),
g AS (SELECT year, region, category, sum(sales)::DOUBLE AS s, sum(profit)::DOUBLE AS p, count(DISTINCT order_id) AS o,
             count(DISTINCT customer_id) AS c, count(DISTINCT order_id) FILTER (WHERE returned = 'Yes') AS ret FROM f GROUP BY ALL)
SELECT year, region, category, s AS total_sales, p AS total_profit, coalesce(p / nullif(s, 0), 0) AS profit_margin,
       o AS total_orders, c AS total_customers, s / o AS avg_order_value, ret AS returned_orders, ret / o AS return_rate,
       repeat_customers, repeat_customers / c AS repeat_customer_pct
FROM g JOIN r USING (year, region, category)
"""


def region_category_running_sales(star: Star) -> DataFrame:
    """Sales, month-to-date and rolling three-month sales for every region, category and day.

    The rolling sum starts on the first day of the month two months earlier.
    Windows run over daily sums, a row per day, never over the lines.
    """
    pair = ["region", "category"]
    daily = sliced_lines(star, by=pair).groupBy(*pair, F.col("order_date").alias("date")).agg(F.sum("sales").alias("_s"))
    days = (daily.select(*pair).distinct().join(F.broadcast(star.dates.select("date")))
            .join(daily, [*pair, "date"], "left").withColumn("_m", F.year("date") * 12 + F.month("date")))
    month = Window.partitionBy(*pair, "_m").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*pair).orderBy("_m").rangeBetween(-2, -1)
    none = F.lit(0)
    to_date = F.coalesce(F.sum("_s").over(month), none)
    return days.select(
        *pair, "date", measures.dbl(F.coalesce("_s", none)).alias("sales"), measures.dbl(to_date).alias("sales_mtd"),
        measures.dbl(to_date + F.coalesce(F.sum("_s").over(before), none)).alias("sales_rolling_3m"))


REGION_CATEGORY_RUNNING_SALES_SQL = f"""
WITH f AS (SELECT c.region, p.category, l.order_date AS date, sum(l.sales) AS s
           FROM order_lines l JOIN ({DIM_CUSTOMER_SQL}) c USING (customer_id) JOIN ({DIM_PRODUCT_SQL}) p USING (product_id)
           GROUP BY ALL),
b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_lines),
d AS (SELECT region, category, CAST(x AS DATE) AS date
      FROM (SELECT DISTINCT region, category FROM f), b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(x))
SELECT region, category, date, coalesce(s, 0)::DOUBLE AS sales,
       coalesce(sum(s) OVER (PARTITION BY region, category, date_trunc('month', date) ORDER BY date), 0)::DOUBLE AS sales_mtd,
       coalesce(sum(s) OVER (PARTITION BY region, category ORDER BY date RANGE BETWEEN
         CAST(date - (date_trunc('month', date) - INTERVAL 2 MONTH)::DATE AS INTEGER) * INTERVAL 1 DAY PRECEDING
         AND CURRENT ROW), 0)::DOUBLE AS sales_rolling_3m
FROM d LEFT JOIN f USING (region, category, date)
"""


def stored_star_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star, load it back from storage and measure over the stored tables."""
    path = f"{output_root(spark)}/scorecard_star"
    write_star(build_star(tables.order_lines(spark, folder)), path)
    return scorecard(read_star(spark, path))


def region_category_running_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_category_running_sales(build_star(tables.order_lines(spark, folder)))
