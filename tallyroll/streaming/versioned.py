"""Batch-versioned tables: the idempotent sink behind the streaming jobs.

Each micro-batch ``n`` writes its results to ``<root>/batch_id=<n>``,
replacing that folder, and reads only versions written by batches before
``n``. If a batch is replayed after a failure, it recomputes the same
result from the same inputs and overwrites its own folder, so nothing is
lost or counted twice. Readers see the table through partition discovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_version(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_version(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows that batch ``batch_id`` wrote."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def _exists(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def read_before(spark: SparkSession, root: str, batch_id: int, schema: T.StructType,
                partition: tuple[str, list] | None = None) -> DataFrame:
    """All rows written by batches before ``batch_id`` (empty when none).

    ``partition`` = (column, values) keeps only those values of a partition
    column written by ``write_version(..., partition_by=column)``; the filter
    prunes whole folders, so only the relevant slice of history is read.
    """
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    df = (spark.read.option("basePath", root).schema(
        T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(root))
    df = df.where(F.col("batch_id") < batch_id)
    if partition is not None:
        column, values = partition
        wanted = [v for v in values if v is not None]
        cond = F.col(column).isin(wanted) if wanted else F.lit(False)
        if any(v is None for v in values):
            cond = cond | F.col(column).isNull()
        df = df.where(cond)
    return df.drop("batch_id")


def read_all(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return read_before(spark, root, 2 ** 62, schema)


def read_latest_before(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The single latest version written before ``batch_id`` (empty when none)."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    full = (spark.read.option("basePath", root).schema(
        T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(root)
        .where(F.col("batch_id") < batch_id))
    latest = full.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schema)
    return full.where(F.col("batch_id") == latest).drop("batch_id")


def compacted_before(spark: SparkSession, root: str, snapshots: str, batch_id: int, schema: T.StructType,
                     partition_by: str, every: int,
                     partition: tuple[str, list] | None = None) -> DataFrame:
    """Rows of batches before ``batch_id``, read through periodic snapshots.

    Every ``every`` batches the versions before the batch are rewritten once
    into ``<snapshots>/upto=<n>`` (partitioned like the versions), so later
    batches read one snapshot plus the few versions after it instead of one
    folder per past batch. A replayed batch rewrites the same snapshot from
    the same versions, so the result never changes.
    """
    upto = (batch_id // every) * every if every > 0 else 0
    if upto > 0:
        target = f"{snapshots.rstrip('/')}/upto={upto}"
        if not _exists(spark, f"{target}/_SUCCESS"):
            prev = upto - every
            has_prev = prev > 0 and _exists(spark, f"{snapshots.rstrip('/')}/upto={prev}/_SUCCESS")
            recent = _between(spark, root, prev if has_prev else 0, upto, schema)
            full = _snapshot(spark, snapshots, prev, schema, partition_by).unionByName(recent) if has_prev else recent
            full.write.mode("overwrite").partitionBy(partition_by).parquet(target)
        base = _snapshot(spark, snapshots, upto, schema, partition_by)
    else:
        base = spark.createDataFrame([], schema)
    tail = _between(spark, root, upto, batch_id, schema)
    out = base.unionByName(tail)
    if partition is not None:
        column, values = partition
        wanted = [v for v in values if v is not None]
        cond = F.col(column).isin(wanted) if wanted else F.lit(False)
        if any(v is None for v in values):
            cond = cond | F.col(column).isNull()
        out = out.where(cond)
    return out


def _snapshot(spark: SparkSession, snapshots: str, upto: int, schema: T.StructType, partition_by: str) -> DataFrame:
    path = f"{snapshots.rstrip('/')}/upto={upto}"
    return spark.read.option("basePath", path).schema(schema).parquet(path)


def _between(spark: SparkSession, root: str, lo: int, hi: int, schema: T.StructType) -> DataFrame:
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    df = (spark.read.option("basePath", root).schema(
        T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(root))
    return df.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi)).drop("batch_id")
