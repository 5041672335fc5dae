"""Find documents with the same text through counting quotient filters.

A filter holds 64-bit fingerprints with their counts: the upper bits, the
quotient, name a run, and only the lower bits, the remainder, are written down
for each member. Every task builds a filter of its rows. Filters merge without
loss, run by run, by their sorted remainders. Fingerprints counted more than
once may be copies; only these texts are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.frames import partitions, read, stored

QUOTIENT_BITS = 24
REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)
#: part: a range of quotients. Runs are told apart by the quotients present and their lengths.
FILTER = "part int, quotients array<int>, lengths array<int>, remainders array<long>, counts array<long>"


def counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with the sum of their counts."""
    order = np.argsort(fingerprints)
    fingerprints, counts = fingerprints[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]])) if len(order) else order
    return fingerprints[new], np.add.reduceat(counts, new) if len(new) else counts


def filter_rows(fingerprints: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """A filter of distinct, sorted fingerprints, one row for each part of the quotients."""
    quotient = (fingerprints >> REMAINDER_BITS).astype(np.int64)
    remainder = (fingerprints & ((np.uint64(1) << REMAINDER_BITS) - np.uint64(1))).astype(np.int64)
    run = np.flatnonzero(np.diff(quotient, prepend=-1))
    length = np.diff(run, append=len(quotient))
    part = quotient[run] * parts >> QUOTIENT_BITS
    first = np.flatnonzero(np.diff(part, prepend=-1))
    members = [*run[first], len(quotient)]

    def lists(values: np.ndarray, cuts: list[int], kind: pa.DataType) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))

    runs = [*first, len(run)]
    return pa.RecordBatch.from_arrays(
        [pa.array(part[first], pa.int32()), lists(quotient[run], runs, pa.int32()), lists(length, runs, pa.int32()),
         lists(remainder, members, pa.int64()), lists(counts, members, pa.int64())],
        ["part", "quotients", "lengths", "remainders", "counts"])


def _build(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            found, counts = counted(np.concatenate([found, batch.column(0).to_numpy().view(np.uint64)]),
                                    np.concatenate([counts, batch.column(1).to_numpy()]))
        if len(found):
            yield filter_rows(found, counts, parts)
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints that all filters together count more than once."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        _, quotients, lengths, remainders, count = (c.flatten().to_numpy() if pa.types.is_list(c.type) else c for c in batch.columns)
        found.append((np.repeat(quotients, lengths).astype(np.uint64) << REMAINDER_BITS) | remainders.view(np.uint64))
        counts.append(count)
    merged, total = counted(np.concatenate(found), np.concatenate(counts))
    yield pa.RecordBatch.from_arrays([pa.array(merged[total > 1].view(np.int64))], ["fingerprint"])


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of a long column ``fingerprint`` whose counts ``n`` add up to more than one."""
    n = partitions(fingerprints.sparkSession)
    return (fingerprints.select("fingerprint", "n").mapInArrow(_build(4 * n), FILTER)
            .repartition(n, "part").mapInArrow(_merge, "fingerprint long"))


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[ \\t-\\r]+", " ")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal if their :func:`normalised` forms have the same bytes.
    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    id of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.

    Null and empty texts are equal. A row without an id stays only if none of
    its group has one. Of rows that repeat both id and text, one can stay.
    Other columns are ignored.
    """
    text = docs.select(F.col("doc_id"), normalised(F.col("text")).alias("text"))
    text = text.withColumn("fingerprint", F.xxhash64("text"))
    rows = stored(text.groupBy("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256")).agg(F.count("*").alias("n")), "text-digests")
    repeated = stored(repeated_fingerprints(rows), "repeated-fingerprints")
    groups = (text.join(repeated, "fingerprint", "left_semi").groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.sha2("text", 256).alias("text_sha256"), F.struct("keep_id", "group_size").alias("group")))
    found = rows.join(groups, "text_sha256", "left").withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("n"))))
    keep = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("group.keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group.group_size", F.lit(1)).cast("long").alias("group_size"),
                        (keep.eqNullSafe(F.col("doc_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies(read(spark, folder, "documents"))
