"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.session import scratch_path

WHITESPACE = " \t\n\x0b\f\r"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keyed(docs: DataFrame, key: str = "doc") -> tuple[DataFrame, DataFrame | None]:
    """``docs`` with a long column ``key`` that tells documents apart, and the ``doc_id`` of each key.

    Rows are one document only if both their id and their text are equal. Keys
    are in the order of ids, null ids first. Where every row has an id of its
    own, the ids are the keys and no table of them is returned.
    """
    number = F.col("doc_id").cast("long")
    if docs.groupBy(number.alias("id")).agg(F.count("*").alias("n")).where("id is null or n > 1").isEmpty():
        return docs.withColumn(key, number), None
    same = F.xxhash64(F.col("text").cast("string"))
    names = stored(docs.select(number.alias("doc_id"), same.alias("same")).distinct().orderBy("doc_id", "same")
                   .withColumn("doc", F.monotonically_increasing_id()), "document-keys")
    id_, text, doc = (free_name(docs, n) for n in ("key_id", "key_text", "key_doc"))
    renamed = names.select(F.col("doc_id").alias(id_), F.col("same").alias(text), F.col("doc").alias(doc))
    rows = docs.withColumn(key, same).join(renamed, number.eqNullSafe(F.col(id_)) & (F.col(key) == F.col(text)))
    return rows.withColumn(key, F.col(doc)).select(*docs.columns, key), names.select("doc", "doc_id")


def with_ids(df: DataFrame, names: DataFrame | None, **columns: str) -> DataFrame:
    """``df`` with key columns of :func:`keyed` turned into columns of ids."""
    for key, name in columns.items():
        if names is None:
            df = df.withColumnRenamed(key, name)
        else:
            df = df.join(names.select(F.col("doc").alias(key), F.col("doc_id").alias(name)), key).drop(key)
    return df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
