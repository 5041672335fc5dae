"""Approximate statistics for very large inputs and fast refreshes.

``approx_price_fences`` uses Spark's ``percentile_approx`` (a mergeable
quantile sketch, bounded memory per task); the accuracy setting gives a
rank error well inside 0.1%. ``approx_monthly_distinct_counts`` uses
an HLL sketch (Apache DataSketches, compact registers, mergeable across
tasks) per month and recounts exactly only the months whose estimate is
small, where an exact count is cheap and a sketch's error would be visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions import calendar as cal
from tallyroll.operators.lookup import attach
from tallyroll.sources import tables

# percentile_approx accuracy: relative rank error is 1 / accuracy.
PERCENTILE_ACCURACY = 100_000
# log2 of the HLL sketch size: 2^16 registers, about 0.4% relative error,
# so the 2% bound sits near five standard errors.
HLL_LG_K = 16
# Months whose estimate is below this are recounted exactly; a true count
# under 100 always estimates far below it at this precision.
EXACT_BELOW = 200


def approx_price_fences(raw: DataFrame, k: float = 3.0) -> DataFrame:
    """Approximate unit-price quartiles and k-IQR fences over valid extract rows."""
    valid = raw.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    q = valid.agg(F.percentile_approx(F.col("unit_price").cast("double"), [0.25, 0.75], PERCENTILE_ACCURACY)
                  .alias("q"), F.count(F.lit(1)).alias("rows"))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return q.select(q1.alias("q1"), q3.alias("q3"), (q1 - F.lit(k) * (q3 - q1)).alias("low_fence"),
                    (q3 + F.lit(k) * (q3 - q1)).alias("high_fence"), F.col("rows").cast("long"))


def approx_monthly_distinct_counts(lines: DataFrame) -> DataFrame:
    """Per month: estimated distinct orders and customers, exact line count."""
    month = cal.month_start()
    est = lines.groupBy(month.alias("_m")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", HLL_LG_K)).alias("_o"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).alias("_c"),
        F.count(F.lit(1)).alias("lines"))
    small = est.where((F.col("_o") < EXACT_BELOW) | (F.col("_c") < EXACT_BELOW)).select("_m")
    exact = (attach(lines.withColumn("_m", month), small, ["_m"], how="left_semi")
             .groupBy("_m").agg(F.count_distinct("order_id").alias("_eo"),
                                F.count_distinct("customer_id").alias("_ec")))
    out = est.join(exact, "_m", "left")
    return out.orderBy("_m").select(
        cal.year_month_label(F.col("_m")).alias("order_month"),
        F.coalesce("_eo", "_o").cast("long").alias("orders"),
        F.coalesce("_ec", "_c").cast("long").alias("customers"), F.col("lines").cast("long"))


def approx_price_fences_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_fences(tables.raw_order_lines(spark, folder))


def approx_monthly_distinct_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_distinct_counts(tables.order_lines(spark, folder))
