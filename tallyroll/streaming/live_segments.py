"""Keep every customer's RFM segment current while order lines arrive.

One stateful query keeps, in Spark's state store, each customer's sales and
latest order date, and when each of their orders was first seen. A micro-batch
therefore gets only what it changed: new totals of the customers with new
lines, and how many of their orders are new. It brings the customer table up
to date, scores all customers anew, since scores compare them with each other
and recency runs to the latest day seen, and notes who changed segment.

Both tables have a version for each micro-batch, so a batch that is repeated
after a failure writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyroll.operators.materialize import checkpointed
from tallyroll.plans.rfm import rfm_segments_from_metrics
from tallyroll.streaming.versioned import read_all, read_latest_before, write_version

CUSTOMERS = (T.StructType().add("customer_id", "string").add("last_order", "date").add("recency", "integer").add("frequency", "long")
             .add("monetary", "decimal(28,2)").add("rfm_score", "integer").add("segment", "string"))
CHANGES = T.StructType().add("batch", "long").add("customer_id", "string").add("old_segment", "string").add("new_segment", "string")


def changed_totals(lines: DataFrame) -> DataFrame:
    """What each micro-batch changes, from a stream of lines, in update mode.

    A line counts towards its customer and towards its order: rows of the kind
    ``customer`` carry a customer's totals so far, those of the kind ``order``
    say when an order was ``first`` and ``last`` seen. Both are equal if it is new.
    """
    part = lambda kind, order, sales: F.struct(F.lit(kind).alias("kind"), order.cast("string").alias("order_id"), sales.alias("sales"))
    kinds = F.array(part("customer", F.lit(None), F.col("sales")), part("order", F.col("order_id"), F.lit(0).cast(lines.schema["sales"].dataType)))
    return (lines.select("customer_id", "order_date", F.explode(kinds).alias("part"), F.current_timestamp().alias("seen"))
            .groupBy("customer_id", F.col("part.kind").alias("kind"), F.col("part.order_id").alias("order_id"))
            .agg(F.sum("part.sales").cast("decimal(28,2)").alias("sales"), F.max("order_date").alias("last_order"),
                 F.min("seen").alias("first"), F.max("seen").alias("last")))


def update_segments(changed: DataFrame, batch_id: int, path: str) -> None:
    """Write version ``batch_id`` of the customer table and of the change feed."""
    root, total = path.rstrip("/"), F.col("kind") == "customer"
    old = read_latest_before(changed.sparkSession, f"{root}/customers", batch_id, CUSTOMERS).select(
        "customer_id", "last_order", "frequency", "monetary", F.col("segment").alias("old_segment"))
    new = changed.groupBy(F.col("customer_id").alias("id")).agg(
        F.max(F.when(total, F.struct("sales", "last_order"))).alias("now"),
        F.count_if(~total & F.col("order_id").isNotNull() & (F.col("first") == F.col("last"))).alias("orders"))
    # Written down first: everything below reads it several times.
    current = checkpointed(old.join(new, F.col("customer_id").eqNullSafe(F.col("id")), "full").select(
        F.coalesce("customer_id", "id").alias("customer_id"), "old_segment",
        F.coalesce("now.last_order", "last_order").alias("last_order"),
        (F.coalesce("frequency", F.lit(0)) + F.coalesce("orders", F.lit(0))).alias("frequency"),
        F.coalesce("now.sales", "monetary").alias("monetary")))
    today = F.date_add(F.lit(current.agg(F.max("last_order")).first()[0]).cast("date"), 1)
    scored = rfm_segments_from_metrics(current.withColumn("recency", F.datediff(today, "last_order")))
    write_version(scored.select(*[F.col(f.name).cast(f.dataType) for f in CUSTOMERS], "old_segment"), f"{root}/customers", batch_id)
    written = read_latest_before(changed.sparkSession, f"{root}/customers", batch_id + 1, T.StructType([*CUSTOMERS, T.StructField("old_segment", T.StringType())]))
    moved = written.where(~F.col("old_segment").eqNullSafe(F.col("segment")))
    write_version(moved.select(F.lit(batch_id).cast("long").alias("batch"), "customer_id", "old_segment", F.col("segment").alias("new_segment")),
                  f"{root}/changes", batch_id)


def start_segment_sync(stream: DataFrame, path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the query; ``available_now`` drains what is there and stops. Lines may be late by any time."""
    writer = (changed_totals(stream).writeStream.outputMode("update")
              .foreachBatch(lambda batch, n: update_segments(batch, n, path)).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every customer."""
    return read_latest_before(spark, f"{path.rstrip('/')}/customers", 2 ** 62, CUSTOMERS).drop("last_order")


def read_segment_changes(spark: SparkSession, path: str) -> DataFrame:
    """One row per batch and customer whose segment changed; a new customer has no old segment."""
    return read_all(spark, f"{path.rstrip('/')}/changes", CHANGES)
