"""Customer lifetime value, repeat behaviour, cohorts and RFM base reports.

Customer-level numbers come from a two-step aggregation: lines are first
reduced to one row per (customer, order), then per customer. The first step
is keyed by the order as well, so the walk-in account, which holds about a
tenth of all lines, is spread over many tasks; no window or join ever runs
over raw lines grouped by customer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.functions import calendar as cal
from tallyroll.functions import measures
from tallyroll.operators.materialize import checkpointed
from tallyroll.operators.quantiles import value_at_position
from tallyroll.sources import tables


def customer_orders(lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (customer, [extra keys], order): sales, profit, dates."""
    return lines.groupBy("customer_id", *extra_keys, "order_id").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))


def customer_summary(lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer: orders, revenue, profit, first and last order date."""
    return customer_orders(lines, extra_keys).groupBy("customer_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"), F.min("first_date").alias("first_order"),
        F.max("last_date").alias("last_order"))


def customer_lifetime_value(lines: DataFrame, n: int = 20) -> DataFrame:
    """Top (customer id, name) groups by lifetime profit, with tenure.

    As in the lifetime report, an id whose lines carry two names gives two
    groups.
    """
    g = customer_summary(lines, ("customer_name",))
    return (g.orderBy(F.desc("profit"), "customer_id", "customer_name").limit(n).select(
        "customer_id", "customer_name", F.col("orders").cast("long").alias("total_orders"),
        measures.dbl("revenue").alias("total_revenue"), measures.dbl("profit").alias("total_profit"),
        F.col("first_order"), F.col("last_order"),
        measures.rounded_ratio(F.col("profit"), F.col("orders")).alias("avg_profit_per_order"),
        F.datediff("last_order", "first_order").cast("int").alias("customer_tenure_days")))


CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT customer_id, customer_name, count(DISTINCT order_id) AS total_orders,
       sum(sales)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit,
       min(order_date) AS first_order, max(order_date) AS last_order,
       (2 * CAST(sum(profit) * 100 AS BIGINT) + count(DISTINCT order_id)) // (2 * count(DISTINCT order_id)) / 100.0 AS avg_profit_per_order,
       CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS customer_tenure_days
FROM order_lines GROUP BY 1, 2 ORDER BY sum(profit) DESC, customer_id, customer_name LIMIT 20
"""


def _customer_type() -> F.Column:
    return F.when(F.col("orders") == 1, "One-Time").otherwise("Repeat")


def repeat_customer_split(lines: DataFrame) -> DataFrame:
    """Customers with one order versus more, and their share of customers."""
    per = customer_summary(lines).select(_customer_type().alias("customer_type"))
    g = per.groupBy("customer_type").agg(F.count(F.lit(1)).alias("c"))
    return g.withColumn("t", F.sum("c").over(Window.partitionBy())).orderBy("customer_type").select(
        "customer_type", F.col("c").cast("long").alias("customers"),
        measures.rounded_ratio(F.col("c"), F.col("t"), 100).alias("pct_of_customers"))


REPEAT_CUSTOMER_SPLIT_SQL = """
WITH c AS (SELECT customer_id, CASE WHEN count(DISTINCT order_id) = 1 THEN 'One-Time' ELSE 'Repeat' END AS t
           FROM order_lines GROUP BY 1)
SELECT t AS customer_type, count(*) AS customers,
       ((count(*)) * 20000 + (sum(count(*)) OVER ())) // (2 * nullif(sum(count(*)) OVER (), 0)) / 100.0 AS pct_of_customers
FROM c GROUP BY t ORDER BY t
"""


def repeat_revenue_split(lines: DataFrame) -> DataFrame:
    """Revenue from one-time versus repeat customers, and each side's share."""
    per = customer_summary(lines).select(_customer_type().alias("customer_type"), "revenue")
    g = per.groupBy("customer_type").agg(F.sum("revenue").alias("r"))
    return g.withColumn("t", F.sum("r").over(Window.partitionBy())).orderBy("customer_type").select(
        "customer_type", measures.money(F.col("r")).alias("total_revenue"),
        measures.rounded_ratio(F.col("r"), F.col("t"), 100).alias("pct_of_revenue"))


REPEAT_REVENUE_SPLIT_SQL = """
WITH c AS (SELECT customer_id, CASE WHEN count(DISTINCT order_id) = 1 THEN 'One-Time' ELSE 'Repeat' END AS t,
                  sum(sales) AS r FROM order_lines GROUP BY 1)
SELECT t AS customer_type, round(sum(r)::DOUBLE, 2) AS total_revenue,
       round(100.0 * sum(r)::DOUBLE / (sum(sum(r)) OVER ())::DOUBLE, 2) AS pct_of_revenue
FROM c GROUP BY t ORDER BY t
"""


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per first-purchase month: cohort size and customers active in a later month.

    A customer is retained when their last order month is after their first
    one, so one aggregate per customer answers it without joining the cohort
    back to every line.
    """
    per = lines.groupBy("customer_id").agg(
        F.trunc(F.min("order_date"), "month").alias("first_m"),
        F.trunc(F.max("order_date"), "month").alias("last_m"))
    g = per.groupBy("first_m").agg(
        F.count(F.lit(1)).alias("size"), F.count_if(F.col("last_m") > F.col("first_m")).alias("kept"))
    return g.orderBy("first_m").select(
        cal.year_month_label(F.col("first_m")).alias("cohort_month"),
        F.col("size").cast("long").alias("cohort_size"),
        F.col("kept").cast("long").alias("retained_customers"),
        measures.rounded_ratio(F.col("kept"), F.col("size"), 100).alias("retention_pct"))


COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, date_trunc('month', min(order_date)) AS f,
                  date_trunc('month', max(order_date)) AS l FROM order_lines GROUP BY 1)
SELECT strftime(f, '%Y-%m') AS cohort_month, count(*) AS cohort_size,
       count(*) FILTER (WHERE l > f) AS retained_customers,
       ((count(*) FILTER (WHERE l > f)) * 20000 + (count(*))) // (2 * nullif(count(*), 0)) / 100.0 AS retention_pct
FROM c GROUP BY f ORDER BY f
"""


def _last_order_date(lines: DataFrame):
    """The table's latest order date as a lazily evaluated scalar subquery."""
    return lines.select(F.max("order_date")).scalar()


def rfm_base(lines: DataFrame, n: int = 20) -> DataFrame:
    """Recency (to the table's last date), frequency and monetary of the top spenders."""
    g = customer_summary(lines)
    top = g.orderBy(F.desc("revenue"), "customer_id").limit(n)
    return top.select(
        "customer_id",
        F.greatest(F.datediff(_last_order_date(lines), F.col("last_order")), F.lit(0))
        .cast("int").alias("recency_days"),
        F.col("orders").cast("long").alias("frequency"),
        measures.money(F.col("revenue")).alias("monetary")).orderBy(F.desc("monetary"), "customer_id")


RFM_BASE_SQL = """
SELECT customer_id,
       CAST(greatest(date_diff('day', max(order_date), (SELECT max(order_date) FROM order_lines)), 0) AS INTEGER)
         AS recency_days,
       count(DISTINCT order_id) AS frequency, round(sum(sales)::DOUBLE, 2) AS monetary
FROM order_lines GROUP BY customer_id ORDER BY sum(sales) DESC, customer_id LIMIT 20
"""


def champion_customers(lines: DataFrame, max_recency: int = 60) -> DataFrame:
    """Top-quarter spenders (ties at the cut included) who bought recently.

    The cut is the monetary value at descending position ceil(n / 4), found
    by exact distributed selection rather than by numbering every customer
    in one window.
    """
    g = checkpointed(customer_summary(lines).select("customer_id", "orders", "revenue", "last_order"))
    n = g.count()
    if n == 0:
        threshold = None
    else:
        k = math.ceil(n / 4)
        threshold = value_at_position(g, "revenue", n - k, n)
    out = g.select(
        "customer_id",
        F.datediff(_last_order_date(lines), F.col("last_order")).cast("int").alias("recency_days"),
        F.col("orders").cast("long").alias("frequency"), F.col("revenue"))
    keep = F.col("revenue") >= F.lit(threshold) if threshold is not None else F.lit(False)
    return (out.where(keep & (F.col("recency_days") <= max_recency))
            .orderBy(F.desc("revenue"), "customer_id")
            .select("customer_id", "recency_days", "frequency", measures.dbl("revenue").alias("monetary")))


CHAMPION_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id,
                  CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM order_lines)) AS INTEGER)
                    AS recency_days,
                  count(DISTINCT order_id) AS frequency, sum(sales) AS monetary
           FROM order_lines GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY monetary DESC, customer_id) AS rn, count(*) OVER () AS n FROM c),
t AS (SELECT monetary AS cut FROM r WHERE rn = CAST(ceil(n / 4.0) AS BIGINT))
SELECT customer_id, recency_days, frequency, monetary::DOUBLE AS monetary
FROM c, t WHERE monetary >= cut AND recency_days <= 60 ORDER BY monetary DESC, customer_id
"""


def segment_category_affinity(lines: DataFrame) -> DataFrame:
    """Categories ranked by sales within each customer segment."""
    g = lines.groupBy("customer_segment", "category").agg(F.sum("sales").alias("s"))
    rank = F.rank().over(Window.partitionBy("customer_segment").orderBy(F.desc("s")))
    return g.withColumn("rnk", rank.cast("int")).orderBy("customer_segment", "rnk", "category").select(
        "customer_segment", "category", measures.money(F.col("s")).alias("total_sales"), "rnk")


SEGMENT_CATEGORY_AFFINITY_SQL = """
SELECT customer_segment, category, round(sum(sales)::DOUBLE, 2) AS total_sales,
       CAST(rank() OVER (PARTITION BY customer_segment ORDER BY sum(sales) DESC) AS INTEGER) AS rnk
FROM order_lines GROUP BY 1, 2 ORDER BY customer_segment, rnk, category
"""


def new_vs_returning_sales(lines: DataFrame) -> DataFrame:
    """Monthly sales from customers in their first month versus later months.

    Lines are reduced to (customer, month) first; the first-month window then
    partitions at most one row per month per customer.
    """
    cm = lines.groupBy("customer_id", cal.month_start().alias("m")).agg(F.sum("sales").alias("s"))
    first = F.min("m").over(Window.partitionBy("customer_id"))
    tagged = cm.withColumn("is_new", F.col("m") == first)
    zero = F.lit(0).cast("decimal(28,2)")
    g = tagged.groupBy("m").agg(
        F.sum(F.when(F.col("is_new"), F.col("s")).otherwise(zero)).alias("n"),
        F.sum(F.when(~F.col("is_new"), F.col("s")).otherwise(zero)).alias("r"))
    return g.orderBy("m").select(
        cal.year_month_label(F.col("m")).alias("order_month"),
        measures.dbl("n").alias("new_customer_sales"), measures.dbl("r").alias("returning_customer_sales"))


NEW_VS_RETURNING_SALES_SQL = """
WITH f AS (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS fm FROM order_lines GROUP BY 1),
l AS (SELECT strftime(o.order_date, '%Y-%m') AS m, o.sales, f.fm FROM order_lines o JOIN f USING (customer_id))
SELECT m AS order_month,
       coalesce(sum(sales) FILTER (WHERE m = fm), 0)::DOUBLE AS new_customer_sales,
       coalesce(sum(sales) FILTER (WHERE m <> fm), 0)::DOUBLE AS returning_customer_sales
FROM l GROUP BY m ORDER BY m
"""


def customer_lifetime_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_lifetime_value(tables.order_lines(spark, folder))


def repeat_customer_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_customer_split(tables.order_lines(spark, folder))


def repeat_revenue_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_revenue_split(tables.order_lines(spark, folder))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(tables.order_lines(spark, folder))


def rfm_base_job(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_base(tables.order_lines(spark, folder))


def champion_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return champion_customers(tables.order_lines(spark, folder))


def segment_category_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_category_affinity(tables.order_lines(spark, folder))


def new_vs_returning_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_sales(tables.order_lines(spark, folder))
