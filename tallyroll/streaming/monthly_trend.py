"""Streaming monthly sales trend over arriving clean lines, late lines included.

Two stateful Structured Streaming queries read the same stream of lines:

* money: ``groupBy(month).agg(sum(sales), sum(profit))``;
* orders: ``dropDuplicates(month, order_id)`` then ``groupBy(month).count()``,
  so each order is counted once per month however its lines arrive.

Both run in update mode without a watermark, so a line months late still
lands in its month; Spark's state store keeps the running values and the
seen (month, order) pairs, and each query's checkpoint makes a restart
resume without loss or double counting. Every micro-batch upserts its
changed months into a small month table, written as one version per batch
id so that a replayed batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyroll.functions import calendar as cal
from tallyroll.functions import measures
from tallyroll.sources.schemas import CLEAN_SCHEMA
from tallyroll.streaming.versioned import read_latest_before, write_version

MONEY_SCHEMA = T.StructType([T.StructField("month", T.DateType()), T.StructField("sales", T.DecimalType(38, 2)),
                             T.StructField("profit", T.DecimalType(38, 2))])
ORDERS_SCHEMA = T.StructType([T.StructField("month", T.DateType()), T.StructField("orders", T.LongType())])


def read_lines_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(CLEAN_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _upsert(changed: DataFrame, batch_id: int, table: str, schema: T.StructType) -> None:
    """Replace the changed months in the month table, as version ``batch_id``."""
    spark = changed.sparkSession
    current = read_latest_before(spark, table, batch_id, schema)
    merged = current.join(changed.select("month"), "month", "left_anti").unionByName(changed.select(*schema.names))
    write_version(merged.coalesce(1), table, batch_id)


class TrendStreams:
    """The two running queries behind the trend, handled as one."""

    def __init__(self, money: StreamingQuery, orders: StreamingQuery):
        self.queries = [money, orders]

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def processAllAvailable(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def start_monthly_trend(stream: DataFrame, state_path: str, checkpoint_path: str,
                        available_now: bool = True) -> TrendStreams:
    """Start both stateful queries; ``available_now`` drains what is there and stops."""
    lines = stream.withColumn("month", cal.month_start())
    money = lines.groupBy("month").agg(F.sum("sales").cast("decimal(38,2)").alias("sales"),
                                       F.sum("profit").cast("decimal(38,2)").alias("profit"))
    orders = (lines.select("month", "order_id").dropDuplicates(["month", "order_id"])
              .groupBy("month").agg(F.count(F.lit(1)).alias("orders")))

    def start(df: DataFrame, name: str, schema: T.StructType) -> StreamingQuery:
        table = f"{state_path.rstrip('/')}/{name}"
        writer = (df.writeStream.outputMode("update")
                  .foreachBatch(lambda batch, n: _upsert(batch, n, table, schema))
                  .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    return TrendStreams(start(money, "money", MONEY_SCHEMA), start(orders, "orders", ORDERS_SCHEMA))


def read_monthly_trend(spark: SparkSession, state_path: str) -> DataFrame:
    """The current trend, rounded like the batch monthly trend report."""
    root = state_path.rstrip("/")
    money = read_latest_before(spark, f"{root}/money", 2 ** 62, MONEY_SCHEMA)
    orders = read_latest_before(spark, f"{root}/orders", 2 ** 62, ORDERS_SCHEMA)
    trend = money.join(orders, "month", "full")
    return trend.orderBy("month").select(
        cal.year_month_label(F.col("month")).alias("order_month"),
        measures.money(F.col("sales")).alias("monthly_sales"),
        measures.money(F.col("profit")).alias("monthly_profit"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"))
