"""Remove long byte strings that occurred earlier in the corpus.

Suffixes that can hold a repeat are sorted as a multi-string Burrows-Wheeler
transform is merged: the shards' suffixes start interleaved by a common seed,
and each step refines that interleave by one symbol, a stable partition that
keeps the order reached so far. Suffixes that stay in one block after n steps
have a common prefix of n symbols, so common prefixes and repeated intervals
come from the block borders and no suffix is ever sorted anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.frames import keyed, read, with_ids
from tallyroll.llm.hashing import encode
from tallyroll.llm.repeats import Windows, covered, earlier_windows, repeated_spans

RESULT = "doc long, n_bytes long, n_removed long, n_spans long, kept binary"


def refine_interleave(columns: np.ndarray, blocks: np.ndarray, steps: int) -> np.ndarray:
    """Block numbers of every string after 0 to ``steps`` more symbols.

    ``columns[:, i]`` is the i-th symbol beyond the part that the strings of a
    starting block have in common. Two strings are in one block after n steps
    exactly when they started in one and agree on the first n symbols.
    """
    order = np.argsort(blocks, kind="stable")
    block = blocks[order]
    out = np.empty((steps + 1, len(blocks)), np.int64)
    out[0] = blocks
    for i in range(steps):
        symbol = columns[order, i]
        move = np.argsort(symbol, kind="stable")
        order, symbol, block = order[move], symbol[move], block[move]
        border = np.ones(len(order), bool)
        border[1:] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(border)
        out[i + 1, order] = block
    return out


def repeated_intervals(context: np.ndarray, rows: dict[str, np.ndarray], spec: Windows) -> np.ndarray:
    """Windows that lie in a repeated interval and aren't its earliest member."""
    seeds = np.unique(rows["anchor"], return_inverse=True)[1].astype(np.int64)
    left = refine_interleave(context[:, :spec.reach][:, ::-1], seeds, spec.reach)
    right = refine_interleave(context[:, spec.width:], seeds, spec.reach)
    out = np.zeros((len(context), spec.reach + 1), bool)
    for before in range(spec.reach + 1):
        here = np.flatnonzero((rows["hi"] <= before) & (before <= rows["lo"]))
        interval = left[before, here] * (len(context) + 1) + right[spec.reach - before, here]
        out[here, before] = earlier_windows(interval, {c: rows[c][here] for c in ("doc", "pos")}, spec.across)
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(encode(batch.column(1).to_pylist()), batch.column(2)):
            gone = covered(spans.values, len(text))
            removed = int(gone.sum())
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if removed else text
            out.append((len(text), removed, int(np.diff(gone, prepend=False)[gone].sum()), kept))
        sizes = [pa.array(column, pa.int64()) for column in list(zip(*out))[:3]] if out else [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([batch.column(0), *sizes, pa.array([row[3] for row in out], pa.binary())],
                                         ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, width: int = 100, seed: int = 36) -> DataFrame:
    """Drop every byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in
    the same one. Strings never cross documents and are judged on the input.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept, the remaining bytes, which may cut a character in two.

    A null text counts as empty; a null id is below all others. Rows with equal
    id and text are one document: they get equal results and don't count as
    copies of each other. Other texts under the same id, or without one, are
    documents of their own. Other columns are ignored.
    """
    texts, names = keyed(docs.select("doc_id", "text"))
    spans = repeated_spans(texts, Windows(width, seed, words=False, across=False), repeated_intervals)
    return with_ids(spans.mapInArrow(_cut, RESULT), names, doc="doc_id").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def suffix_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte repeats: sizes and a digest of the rest."""
    return remove_repeated_bytes(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
