"""Load the project's Parquet tables from a folder.

A folder holds one Parquet file or directory per table, named after the
table (``order_lines.parquet``). Column selection and filters applied later
are pushed into the scan by Catalyst, so loaders return the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
RAW_ORDER_LINES = "raw_order_lines"
CUSTOMER_ACCOUNTS = "customer_accounts"
PRODUCT_CATALOG = "product_catalog"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The curated, cleaned order lines every report reads."""
    return read_table(spark, folder, ORDER_LINES)


def raw_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The dirty extract, in stored (arrival) order."""
    return read_table(spark, folder, RAW_ORDER_LINES)


def customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMER_ACCOUNTS)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_CATALOG)


def raw_order_lines_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with its stored order as hidden ``_src``/``_pos`` columns."""
    from tallyroll.sources.files import read_raw_parquet
    return read_raw_parquet(spark, table_path(folder, RAW_ORDER_LINES))
