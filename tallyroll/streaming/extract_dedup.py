"""Streaming deduplication of the raw extract.

Extract files arrive over time; each line must be emitted once, and a
repeat of a line key (order, product, customer, order day) is dropped
however late it arrives. Within a micro-batch the earliest row of a key
(by file, then row) wins; across batches a key already emitted wins. The
emitted keys are kept as a batch-versioned table, so the job survives a
stop and restart without loss or repeats, and the output is the same as
running the batch deduplication over the whole extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyroll.plans.cleaning import LINE_KEYS, parse_extract_dates
from tallyroll.sources.files import ORDER_COLUMNS
from tallyroll.sources.schemas import RAW_COLUMNS, RAW_SCHEMA
from tallyroll.streaming.versioned import compacted_before, read_all, read_version, write_version

# Emitted keys are compacted into one snapshot every this many batches.
COMPACT_EVERY = 50

KEY_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("product_id", T.StringType()),
                           T.StructField("customer_id", T.StringType()), T.StructField("_day", T.DateType()),
                           T.StructField("_month", T.DateType())])


def read_extract_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The extract folder as a stream with a declared schema and file order columns."""
    return (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)
            .select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("_src"),
                    F.col("_metadata.row_index").alias("_pos")))


def _output_schema() -> T.StructType:
    return T.StructType([T.StructField("_src", T.StringType()), T.StructField("_pos", T.LongType())]
                        + [T.StructField(f.name, T.TimestampType() if f.name in ("order_date", "ship_date")
                                         else f.dataType) for f in RAW_SCHEMA.fields])


def _day(grain: str):
    return F.to_date("order_date") if grain == "day" else F.col("order_date")


def _comparable(day: Column) -> dict[str, Column]:
    """``day`` as two columns that are never null, so that unreadable days equal each other in a join too.

    Grouped by and joined on the same plain columns, a batch's rows are shuffled once.
    """
    return {"_dated": day.isNotNull(), "_when": F.coalesce(day, F.lit("1970-01-01").cast("date"))}


def dedupe_micro_batch(batch: DataFrame, batch_id: int, output_path: str, grain: str = "day",
                       compact_every: int = COMPACT_EVERY) -> None:
    """Emit the batch's first rows of keys not emitted by earlier batches."""
    spark = batch.sparkSession
    parsed = parse_extract_dates(batch)
    month = F.trunc("order_date", "month").alias("_month")
    key_schema = KEY_SCHEMA if grain == "day" else T.StructType(
        KEY_SCHEMA.fields[:3] + [T.StructField("_day", T.TimestampType()), KEY_SCHEMA.fields[4]])
    # A repeat shares its original's order day, hence its month: only the
    # months present in this batch need to be checked against history.
    months = [r[0] for r in parsed.select(month).distinct().collect()]
    seen = compacted_before(spark, f"{output_path}/keys", f"{output_path}/key_snapshots", batch_id, key_schema,
                            "_month", compact_every, partition=("_month", months))
    keys = [*LINE_KEYS, "_dated", "_when"]
    first = (parsed.withColumns(_comparable(_day(grain))).groupBy(*keys)
             .agg(F.min(F.struct(*ORDER_COLUMNS, *RAW_COLUMNS)).alias("_r")))
    fresh = first.join(seen.withColumns(_comparable(F.col("_day"))), keys, "left_anti")
    write_version(fresh.select("_r.*"), f"{output_path}/rows", batch_id)
    # The keys are taken from the rows just written, not worked out again.
    emitted = read_version(spark, f"{output_path}/rows", batch_id, _output_schema())
    write_version(emitted.select(*LINE_KEYS, _day(grain).alias("_day"), month), f"{output_path}/keys", batch_id,
                  partition_by="_month")


def start_extract_dedup(stream: DataFrame, output_path: str, checkpoint_path: str, grain: str = "day",
                        available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the deduplicating stream; ``available_now`` drains what is there and stops."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, n: dedupe_micro_batch(df, n, output_path, grain, compact_every))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_dedup_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Emitted rows in extract order, with the parsed dates."""
    return read_all(spark, f"{output_path}/rows", _output_schema()).orderBy(*ORDER_COLUMNS).drop(*ORDER_COLUMNS)
