"""Sales reports: headline KPIs and aggregations by time, place and segment.

Each report is a function of the clean order-line DataFrame and returns a
small, ordered result. All group-bys aggregate partially on the map side
before the shuffle, so a hot key (the walk-in account, a busy month) never
concentrates raw lines in one task. Distinct order counts group by
(key, order_id) first, which spreads a hot key over its orders.

``*_SQL`` constants state the same result in DuckDB SQL over a view named
``order_lines``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions import bands, calendar as cal
from tallyroll.functions import measures
from tallyroll.sources import tables


def overall_kpis(lines: DataFrame) -> DataFrame:
    """One row of headline KPIs; the return rate is per line, order value per order."""
    a = lines.agg(measures.distinct_orders().alias("orders"), measures.distinct_customers().alias("customers"),
                  F.sum("sales").alias("s"), F.sum("profit").alias("p"),
                  measures.returned_lines().alias("r"), measures.line_count().alias("n"))
    return a.select(
        F.col("orders").cast("long").alias("total_orders"),
        F.col("customers").cast("long").alias("total_customers"),
        measures.money(F.col("s")).alias("total_sales"),
        measures.money(F.col("p")).alias("total_profit"),
        measures.rounded_ratio(F.col("p"), F.col("s"), 100).alias("overall_profit_margin_pct"),
        measures.rounded_ratio(F.col("s"), F.col("orders")).alias("avg_order_value"),
        measures.rounded_ratio(F.col("r"), F.col("n"), 100).alias("return_rate_pct"))


OVERALL_KPIS_SQL = """
SELECT count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       round(sum(sales)::DOUBLE, 2) AS total_sales,
       round(sum(profit)::DOUBLE, 2) AS total_profit,
       round(100.0 * sum(profit)::DOUBLE / nullif(sum(sales)::DOUBLE, 0), 2) AS overall_profit_margin_pct,
       round(sum(sales)::DOUBLE / nullif(count(DISTINCT order_id), 0), 2) AS avg_order_value,
       ((count(*) FILTER (WHERE returned = 'Yes')) * 20000 + (count(*))) // (2 * nullif(count(*), 0)) / 100.0 AS return_rate_pct
FROM order_lines
"""


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Sales, profit and distinct orders per calendar month, ascending."""
    g = lines.groupBy(cal.month_start().alias("m")).agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"), measures.distinct_orders().alias("o"))
    return g.orderBy("m").select(
        cal.year_month_label(F.col("m")).alias("order_month"),
        measures.money(F.col("s")).alias("monthly_sales"),
        measures.money(F.col("p")).alias("monthly_profit"),
        F.col("o").cast("long").alias("orders"))


MONTHLY_TREND_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month,
       round(sum(sales)::DOUBLE, 2) AS monthly_sales,
       round(sum(profit)::DOUBLE, 2) AS monthly_profit,
       count(DISTINCT order_id) AS orders
FROM order_lines GROUP BY 1 ORDER BY 1
"""


def yoy_growth(lines: DataFrame) -> DataFrame:
    """Yearly sales and growth over the previous year present in the data.

    The window runs over at most one row per year, so its single partition
    stays tiny.
    """
    g = lines.groupBy(cal.year_start().alias("y")).agg(F.sum("sales").alias("s"))
    prior = F.lag("s").over(Window.orderBy("y"))
    return (g.withColumn("prior", prior).orderBy("y").select(
        cal.year_label(F.col("y")).alias("yr"),
        measures.dbl("s").alias("yearly_sales"),
        measures.dbl("prior").alias("prior_year_sales"),
        measures.rounded_ratio(F.col("s") - F.col("prior"), F.col("prior"), 100).alias("yoy_growth_pct")))


YOY_GROWTH_SQL = """
WITH y AS (SELECT strftime(order_date, '%Y') AS yr, sum(sales) AS s FROM order_lines GROUP BY 1)
SELECT yr, s::DOUBLE AS yearly_sales, lag(s) OVER (ORDER BY yr)::DOUBLE AS prior_year_sales,
       round(100.0 * (s - lag(s) OVER (ORDER BY yr))::DOUBLE
             / nullif(lag(s) OVER (ORDER BY yr)::DOUBLE, 0), 2) AS yoy_growth_pct
FROM y ORDER BY yr
"""


def region_performance(lines: DataFrame) -> DataFrame:
    """Orders, sales, profit and the mean of line margins per region."""
    g = lines.groupBy("region").agg(
        measures.distinct_orders().alias("o"), F.sum("sales").alias("s"), F.sum("profit").alias("p"),
        measures.mean_line_margin_pct().alias("mm"))
    return g.orderBy(F.desc("s"), "region").select(
        "region", F.col("o").cast("long").alias("orders"),
        measures.money(F.col("s")).alias("total_sales"), measures.money(F.col("p")).alias("total_profit"),
        measures.half_away(F.col("mm")).alias("avg_margin_pct"))


REGION_PERFORMANCE_SQL = """
SELECT region, count(DISTINCT order_id) AS orders,
       round(sum(sales)::DOUBLE, 2) AS total_sales,
       round(sum(profit)::DOUBLE, 2) AS total_profit,
       round(100.0 * (sum(profit_margin::DECIMAL(38,8))::DOUBLE / count(profit_margin)), 2) AS avg_margin_pct
FROM order_lines GROUP BY region ORDER BY sum(sales) DESC
"""


def top_states(lines: DataFrame, n: int = 15) -> DataFrame:
    """The n states with the highest sales, with region and profit."""
    g = lines.groupBy("state", "region").agg(F.sum("sales").alias("s"), F.sum("profit").alias("p"))
    return g.orderBy(F.desc("s"), "state", "region").limit(n).select(
        "state", "region", measures.money(F.col("s")).alias("total_sales"),
        measures.money(F.col("p")).alias("total_profit"))


TOP_STATES_SQL = """
SELECT state, region, round(sum(sales)::DOUBLE, 2) AS total_sales,
       round(sum(profit)::DOUBLE, 2) AS total_profit
FROM order_lines GROUP BY state, region
ORDER BY sum(sales) DESC, state, region LIMIT 15
"""


def subcategory_performance(lines: DataFrame) -> DataFrame:
    """Sales, profit, margin (ratio of sums) and line count per sub-category."""
    g = lines.groupBy("category", "sub_category").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"), measures.line_count().alias("n"))
    return g.orderBy(F.desc("s"), "category", "sub_category").select(
        "category", "sub_category", measures.money(F.col("s")).alias("total_sales"),
        measures.money(F.col("p")).alias("total_profit"),
        measures.rounded_ratio(F.col("p"), F.col("s"), 100).alias("margin_pct"),
        F.col("n").cast("long").alias("line_items"))


SUBCATEGORY_PERFORMANCE_SQL = """
SELECT category, sub_category, round(sum(sales)::DOUBLE, 2) AS total_sales,
       round(sum(profit)::DOUBLE, 2) AS total_profit,
       round(100.0 * sum(profit)::DOUBLE / nullif(sum(sales)::DOUBLE, 0), 2) AS margin_pct,
       count(*) AS line_items
FROM order_lines GROUP BY category, sub_category ORDER BY sum(sales) DESC
"""


def payment_distribution(lines: DataFrame) -> DataFrame:
    """Lines, sales and share of all lines per payment method.

    The grand total is a window over the handful of grouped rows, so the
    lines are scanned once.
    """
    g = lines.groupBy("payment_method").agg(measures.line_count().alias("n"), F.sum("sales").alias("s"))
    all_lines = F.sum("n").over(Window.partitionBy())
    return g.withColumn("t", all_lines).orderBy(F.desc("n"), "payment_method").select(
        "payment_method", F.col("n").cast("long").alias("transactions"),
        measures.money(F.col("s")).alias("total_sales"),
        measures.rounded_ratio(F.col("n"), F.col("t"), 100).alias("pct_of_transactions"))


PAYMENT_DISTRIBUTION_SQL = """
SELECT payment_method, count(*) AS transactions, round(sum(sales)::DOUBLE, 2) AS total_sales,
       ((count(*)) * 20000 + (sum(count(*)) OVER ())) // (2 * nullif(sum(count(*)) OVER (), 0)) / 100.0 AS pct_of_transactions
FROM order_lines GROUP BY payment_method ORDER BY transactions DESC
"""


def shipping_performance(lines: DataFrame) -> DataFrame:
    """Shipments, mean delivery days and line return rate per shipping mode."""
    g = lines.groupBy("shipping_mode").agg(
        measures.line_count().alias("n"), measures.exact_mean("delivery_days").alias("d"),
        measures.returned_lines().alias("r"))
    return g.orderBy("d", "shipping_mode").select(
        "shipping_mode", F.col("n").cast("long").alias("shipments"),
        measures.half_away(F.col("d")).alias("avg_delivery_days"),
        measures.rounded_ratio(F.col("r"), F.col("n"), 100).alias("return_rate_pct"))


SHIPPING_PERFORMANCE_SQL = """
SELECT shipping_mode, count(*) AS shipments,
       round(sum(delivery_days::DECIMAL(38,8))::DOUBLE / count(delivery_days), 2) AS avg_delivery_days,
       ((count(*) FILTER (WHERE returned = 'Yes')) * 20000 + (count(*))) // (2 * nullif(count(*), 0)) / 100.0 AS return_rate_pct
FROM order_lines GROUP BY shipping_mode ORDER BY avg_delivery_days
"""


def returns_by_category(lines: DataFrame) -> DataFrame:
    """Lines, returned lines, their rate and sales lost to returns per category."""
    g = lines.groupBy("category").agg(
        measures.line_count().alias("n"), measures.returned_lines().alias("r"),
        F.sum(F.when(measures.is_returned(), F.col("sales"))).alias("lost"))
    return g.select(
        "category", F.col("n").cast("long").alias("total_orders"),
        F.col("r").cast("long").alias("returned_orders"),
        measures.rounded_ratio(F.col("r"), F.col("n"), 100).alias("return_rate_pct"),
        F.coalesce(measures.money(F.col("lost")), F.lit(0.0)).alias("sales_lost_to_returns"),
    ).orderBy(F.desc("return_rate_pct"), "category")


RETURNS_BY_CATEGORY_SQL = """
SELECT category, count(*) AS total_orders,
       count(*) FILTER (WHERE returned = 'Yes') AS returned_orders,
       ((count(*) FILTER (WHERE returned = 'Yes')) * 20000 + (count(*))) // (2 * nullif(count(*), 0)) / 100.0 AS return_rate_pct,
       coalesce(round(sum(sales) FILTER (WHERE returned = 'Yes')::DOUBLE, 2), 0.0) AS sales_lost_to_returns
FROM order_lines GROUP BY category ORDER BY return_rate_pct DESC
"""


def seasonal_sales(lines: DataFrame) -> DataFrame:
    """Sales per calendar month number, pooled over all years."""
    g = lines.groupBy(F.month("order_date").alias("m")).agg(F.sum("sales").alias("s"))
    return g.orderBy("m").select(
        F.lpad(F.col("m").cast("string"), 2, "0").alias("month_num"),
        cal.month_abbrev(F.make_date(F.lit(2000), F.col("m"), F.lit(1))).alias("month_name"),
        measures.money(F.col("s")).alias("total_sales"))


SEASONAL_SALES_SQL = """
SELECT strftime(order_date, '%m') AS month_num, strftime(order_date, '%b') AS month_name,
       round(sum(sales)::DOUBLE, 2) AS total_sales
FROM order_lines GROUP BY 1, 2 ORDER BY 1
"""


def segment_performance(lines: DataFrame) -> DataFrame:
    """Customers, sales and mean line value (not sales per order) per segment."""
    g = lines.groupBy("customer_segment").agg(
        measures.distinct_customers().alias("c"), F.sum("sales").alias("s"),
        measures.mean_line_value().alias("v"))
    return g.orderBy(F.desc("s"), "customer_segment").select(
        "customer_segment", F.col("c").cast("long").alias("customers"),
        measures.money(F.col("s")).alias("total_sales"), measures.half_away(F.col("v")).alias("avg_order_value"))


SEGMENT_PERFORMANCE_SQL = """
SELECT customer_segment, count(DISTINCT customer_id) AS customers,
       round(sum(sales)::DOUBLE, 2) AS total_sales,
       round(sum(sales::DECIMAL(38,8))::DOUBLE / count(sales), 2) AS avg_order_value
FROM order_lines GROUP BY customer_segment ORDER BY sum(sales) DESC
"""


def gender_pattern(lines: DataFrame) -> DataFrame:
    """Lines, sales and mean line value per gender."""
    g = lines.groupBy("gender").agg(
        measures.line_count().alias("n"), F.sum("sales").alias("s"), measures.mean_line_value().alias("v"))
    return g.orderBy("gender").select(
        "gender", F.col("n").cast("long").alias("transactions"),
        measures.money(F.col("s")).alias("total_sales"), measures.half_away(F.col("v")).alias("avg_basket_value"))


GENDER_PATTERN_SQL = """
SELECT gender, count(*) AS transactions, round(sum(sales)::DOUBLE, 2) AS total_sales,
       round(sum(sales::DECIMAL(38,8))::DOUBLE / count(sales), 2) AS avg_basket_value
FROM order_lines GROUP BY gender
"""


def age_band_sales(lines: DataFrame) -> DataFrame:
    """Distinct customers and sales per report age band of each line's age."""
    g = lines.groupBy(bands.age_report_band().alias("age_band")).agg(
        measures.distinct_customers().alias("c"), F.sum("sales").alias("s"))
    return g.orderBy("age_band").select(
        "age_band", F.col("c").cast("long").alias("customers"),
        measures.money(F.col("s")).alias("total_sales"))


AGE_BAND_SALES_SQL = """
SELECT CASE WHEN age < 25 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
            ELSE '55+' END AS age_band,
       count(DISTINCT customer_id) AS customers, round(sum(sales)::DOUBLE, 2) AS total_sales
FROM order_lines GROUP BY 1 ORDER BY 1
"""


# Runners: read the clean lines from a folder and run one report.

def overall_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return overall_kpis(tables.order_lines(spark, folder))


def monthly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trend(tables.order_lines(spark, folder))


def yoy_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return yoy_growth(tables.order_lines(spark, folder))


def region_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_performance(tables.order_lines(spark, folder))


def top_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_states(tables.order_lines(spark, folder))


def subcategory_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return subcategory_performance(tables.order_lines(spark, folder))


def payment_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_distribution(tables.order_lines(spark, folder))


def shipping_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return shipping_performance(tables.order_lines(spark, folder))


def returns_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return returns_by_category(tables.order_lines(spark, folder))


def seasonal_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_sales(tables.order_lines(spark, folder))


def segment_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_performance(tables.order_lines(spark, folder))


def gender_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    return gender_pattern(tables.order_lines(spark, folder))


def age_band_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return age_band_sales(tables.order_lines(spark, folder))
