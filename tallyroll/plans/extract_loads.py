"""Jobs around a new extract: what cleaning drops, what is new, and which master values replace placeholders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.operators.lookup import attach_with_hot_keys
from tallyroll.plans import cleaning
from tallyroll.session import output_root, scratch_path
from tallyroll.sources import tables
from tallyroll.sources.files import ORDER_COLUMNS, write_table
from tallyroll.sources.schemas import CLEAN_COLUMNS, LINE_KEY, RAW_COLUMNS

MASTER_COLUMNS = ["customer_name", "customer_segment", "gender", "age", "city", "state", "region"]


def rejected_extract_lines(raw: DataFrame) -> DataFrame:
    """Extract rows that cleaning drops, as they arrived, with the first reason that applies.

    Both row numbers are taken within a line key, which has a handful of rows,
    and share one exchange on its columns.
    """
    arrived = F.struct("order_date", "ship_date").alias("_arrived")
    rows = cleaning.with_table_order(raw).select("*", arrived).repartition(*cleaning.LINE_KEYS)
    rows = cleaning.parse_extract_dates(rows)
    copies = Window.partitionBy(*RAW_COLUMNS).orderBy(*ORDER_COLUMNS)
    repeats = Window.partitionBy(*cleaning.LINE_KEYS, F.to_date("order_date")).orderBy(*ORDER_COLUMNS)
    rows = rows.withColumn("_copy", F.row_number().over(copies)).withColumn("_repeat", F.row_number().over(repeats))
    reason = (F.when(F.col("_copy") > 1, "exact_duplicate").when(F.col("_repeat") > 1, "repeated_line")
              .when(F.col("quantity") <= 0, "invalid_quantity").when(F.col("unit_price") <= 0, "invalid_unit_price"))
    return (rows.withColumns({"reason": reason, "order_date": F.col("_arrived.order_date"),
                              "ship_date": F.col("_arrived.ship_date")})
            .where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason"))


REJECTED_EXTRACT_LINES_SQL = f"""
WITH a AS (SELECT row_number() OVER () AS _pos, * FROM raw_order_lines),
p AS (SELECT row_number() OVER () AS _pos, * FROM ({cleaning.PARSE_EXTRACT_DATES_SQL})),
r AS (SELECT _pos, row_number() OVER (PARTITION BY {", ".join(RAW_COLUMNS)} ORDER BY _pos) AS _copy,
             row_number() OVER (PARTITION BY order_id, product_id, customer_id, CAST(order_date AS DATE)
                                ORDER BY _pos) AS _repeat FROM p)
SELECT * EXCLUDE (_pos, _copy, _repeat) FROM (
  SELECT a.*, _copy, _repeat, CASE WHEN _copy > 1 THEN 'exact_duplicate' WHEN _repeat > 1 THEN 'repeated_line'
         WHEN quantity <= 0 THEN 'invalid_quantity' WHEN unit_price <= 0 THEN 'invalid_unit_price' END AS reason
  FROM a JOIN r USING (_pos)) WHERE reason IS NOT NULL
"""


def restore_customer_details(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Order lines with the customer master's values; lines of unknown customers stay as they are."""
    master = accounts.select("customer_id", F.struct(*MASTER_COLUMNS).alias("_master"))
    known = F.col("_master").isNotNull()
    joined = attach_with_hot_keys(lines, master, "customer_id")
    return joined.withColumns({c: F.when(known, F.col(f"_master.{c}")).otherwise(F.col(c)).cast(lines.schema[c].dataType)
                               for c in MASTER_COLUMNS}).select(*lines.columns)


RESTORE_CUSTOMER_DETAILS_SQL = (
    "SELECT l.* REPLACE (" + ", ".join(
        f"CASE WHEN a.customer_id IS NULL THEN l.{c} ELSE a.{c} END AS {c}" for c in MASTER_COLUMNS)
    + ") FROM order_lines l LEFT JOIN customer_accounts a ON l.customer_id = a.customer_id")


def load_extract(raw: DataFrame, table: str, quarantine: str) -> None:
    """Clean an extract and append the lines that the stored clean table doesn't have yet.

    A line is known by order, product, customer and order date; the version
    loaded first stays. Lines without an order date go to the quarantine
    table. Loading an extract again adds nothing to either.
    """
    spark = raw.sparkSession
    clean = cleaning.clean_order_extract(raw, loaded=spark.read.parquet(table).select(*LINE_KEY)).clean
    clean.where(F.col("order_date").isNotNull() & ~F.col("_loaded")).select(*CLEAN_COLUMNS).write.mode("append").parquet(table)
    undated = clean.where(F.col("order_date").isNull()).select(*CLEAN_COLUMNS)
    undated.limit(0).write.mode("append").parquet(quarantine)
    undated.exceptAll(spark.read.schema(undated.schema).parquet(quarantine)).write.mode("append").parquet(quarantine)


LOAD_NEXT_EXTRACT_SQL = f"""
SELECT * FROM order_lines UNION ALL
SELECT c.* FROM ({cleaning.CLEAN_ORDER_EXTRACT_SQL}) c
WHERE c.order_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM order_lines o WHERE o.order_id = c.order_id AND o.product_id = c.product_id
  AND o.customer_id = c.customer_id AND o.order_date = c.order_date)
"""


def rejected_extract_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected rows as a table of their own, replacing an earlier one."""
    path = f"{output_root(spark)}/rejected_extract_lines"
    write_table(rejected_extract_lines(tables.raw_order_lines_ordered(spark, folder)), path)
    return spark.read.parquet(path)


def restore_customer_details_job(spark: SparkSession, folder: str) -> DataFrame:
    return restore_customer_details(tables.order_lines(spark, folder), tables.customer_accounts(spark, folder))


def load_next_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean table so far, add the folder's extract to it and return the stored table."""
    store = scratch_path(spark, "extract-load")
    write_table(tables.order_lines(spark, folder).select(*CLEAN_COLUMNS), f"{store}/order_lines")
    load_extract(tables.raw_order_lines_ordered(spark, folder), f"{store}/order_lines", f"{store}/undated_lines")
    return spark.read.parquet(f"{store}/order_lines")
