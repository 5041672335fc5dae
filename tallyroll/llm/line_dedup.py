"""Drop lines that many documents share, such as menus, footers and licence notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.frames import WHITESPACE, free_name, keyed, let, read

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines equal: no ASCII white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITESPACE)), UPPER, UPPER.lower())


def line_hash(line: Column) -> Column:
    """96 bits of the line's key, so that different lines don't meet even in very large corpora."""
    return F.struct(F.xxhash64(line_key(line)).alias("a"), F.hash(line_key(line)).alias("b"))


def common_lines(docs: DataFrame, min_docs: int, min_chars: int = 1) -> DataFrame:
    """Per ``doc``, the positions ``common`` (from 0, ascending) of its lines that at least ``min_docs`` documents have."""
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = (lines.where(F.length(line_key(F.col("line"))) >= min_chars)
             .groupBy("doc", line_hash(F.col("line")).alias("hash")).agg(F.collect_list("at").alias("at")))
    shared = lines.groupBy("hash").count().where(F.col("count") >= min_docs).select("hash")
    return lines.join(shared, "hash").groupBy("doc").agg(F.array_sort(F.flatten(F.collect_list("at"))).alias("common"))


def without(items: Column, dropped: Column) -> Column:
    """``items`` without those at the positions ``dropped``: what lies between them, piece by piece."""
    def piece(end: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        return F.slice(items, start + 1, end - start)
    return F.flatten(F.transform(F.concat(dropped, F.array(F.size(items))), piece))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove from every ``text`` the lines that ``min_docs`` or more documents have.

    Lines are compared by :func:`line_key`; keys shorter than ``min_chars``
    never count as common. The other lines stay in order, joined by line
    feeds. All columns of ``docs`` stay, and a struct ``lines`` (underscores in
    front if that name is taken) gets ``total`` and ``dropped``.

    A null or empty text is one empty line and becomes an empty text. Rows with
    equal id and text are one document; other texts under the same id, or
    without one, are documents of their own. The work on a text grows in
    proportion to its lines.
    """
    lines, key, common = (free_name(docs, n) for n in ("lines", "line_doc", "line_common"))
    rows, names = keyed(docs, key)
    counted = rows.select(F.col(key).alias("doc"), F.col("text").cast("string").alias("text"))
    found = common_lines(counted if names is None else counted.dropDuplicates(["doc"]), min_docs, min_chars).withColumnsRenamed({"doc": key, "common": common})
    split = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    kept = F.when(F.col(common).isNull(), split).otherwise(let(split, lambda x: without(x, F.col(common))))
    return (rows.join(found, key, "left")
            .withColumn(lines, F.struct(F.size(split).cast("long").alias("total"),
                                        F.coalesce(F.size(common), F.lit(0)).cast("long").alias("dropped")))
            .withColumn("text", F.array_join(kept, "\n"))
            .select(*docs.columns, lines))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before dropping, lines dropped and a digest of the rest, per document."""
    docs = drop_common_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
                       F.sha2("text", 256).alias("kept_sha256"))
