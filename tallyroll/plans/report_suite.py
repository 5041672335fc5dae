"""Run all forty report queries over the clean lines in one job and write each.

Each report prunes its own columns from the Parquet scan, so the lines are
not cached as a whole. Reports are submitted from a small thread pool; Spark
runs their jobs concurrently on the shared executors.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyroll.plans import customer_reports
from tallyroll.plans import profitability
from tallyroll.plans import rankings
from tallyroll.plans import sales_reports
from tallyroll.session import output_root
from tallyroll.sources import tables
from tallyroll.sources.files import write_table

# The forty reports in their published order: aggregations, rankings,
# lifetime value and cohorts, profitability.
REPORTS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("overall_kpis", sales_reports.overall_kpis), ("monthly_trend", sales_reports.monthly_trend), ("yoy_growth", sales_reports.yoy_growth),
    ("region_performance", sales_reports.region_performance), ("top_states", sales_reports.top_states),
    ("subcategory_performance", sales_reports.subcategory_performance), ("payment_distribution", sales_reports.payment_distribution),
    ("shipping_performance", sales_reports.shipping_performance), ("returns_by_category", sales_reports.returns_by_category),
    ("seasonal_sales", sales_reports.seasonal_sales), ("segment_performance", sales_reports.segment_performance),
    ("gender_pattern", sales_reports.gender_pattern), ("age_band_sales", sales_reports.age_band_sales),
    ("top_products", rankings.top_products), ("bottom_products", rankings.bottom_products),
    ("top_products_per_category", rankings.top_products_per_category), ("top_customers", rankings.top_customers),
    ("running_monthly_sales", rankings.running_monthly_sales), ("category_share", rankings.category_share),
    ("region_margin_rank", rankings.region_margin_rank), ("customer_first_last", rankings.customer_first_last),
    ("region_mom_change", rankings.region_mom_change), ("revenue_quartiles", rankings.revenue_quartiles),
    ("customer_lifetime_value", customer_reports.customer_lifetime_value), ("repeat_customer_split", customer_reports.repeat_customer_split),
    ("repeat_revenue_split", customer_reports.repeat_revenue_split), ("cohort_retention", customer_reports.cohort_retention),
    ("rfm_base", customer_reports.rfm_base), ("champion_customers", customer_reports.champion_customers),
    ("segment_category_affinity", customer_reports.segment_category_affinity),
    ("category_margin_rank", profitability.category_margin_rank), ("loss_making_products", profitability.loss_making_products),
    ("discount_impact", profitability.discount_impact), ("region_category_profit", profitability.region_category_profit),
    ("region_scorecard", profitability.region_scorecard), ("brand_leaderboard", profitability.brand_leaderboard),
    ("delivery_return_rate", profitability.delivery_return_rate), ("quarterly_trend", profitability.quarterly_trend),
    ("weekday_pattern", profitability.weekday_pattern), ("new_vs_returning_sales", customer_reports.new_vs_returning_sales),
]

SUMMARY_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType()),
                               T.StructField("path", T.StringType())])


def run_report_suite(lines: DataFrame, output_path: str, threads: int = 4) -> DataFrame:
    """Write every report to ``<output>/<name>`` (replacing it); one summary row per report."""
    spark = lines.sparkSession
    out = output_path.rstrip("/")

    def one(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> tuple[str, int, str]:
        name, fn = item
        path = f"{out}/{name}"
        write_table(fn(lines), path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=threads) as pool:
        rows = list(pool.map(one, REPORTS))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def sql_report_suite_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_report_suite(tables.order_lines(spark, folder), f"{output_root(spark)}/sql_report_suite")
