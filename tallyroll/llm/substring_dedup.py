"""Remove passages of words that occurred in an earlier document: seed and extend.

Documents are joined on winnowed anchors, runs of a few words that every
shared passage must contain. From each shared anchor the match is extended
word by word to both sides; repeats that reach the length threshold are kept
at their full, maximal extent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.frames import keyed, read, with_ids
from tallyroll.llm.hashing import BASE, encode, mix
from tallyroll.llm.repeats import Windows, covered, earlier_windows, repeated_spans

RESULT = "doc long, n_words long, n_removed long, kept string"


def extend(words: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Hashes of the anchor with 0, 1, 2, ... further words, one column for each."""
    out = np.empty((len(words), words.shape[1] + 1), np.uint64)
    out[:, 0] = anchors
    for i in range(words.shape[1]):
        out[:, i + 1] = mix(out[:, i] * np.uint64(BASE) + words[:, i])
    return out


def extended_matches(context: np.ndarray, rows: dict[str, np.ndarray], spec: Windows) -> np.ndarray:
    """Windows around an anchor that a smaller document also has."""
    anchors = rows["anchor"].view(np.uint64)
    left = extend(context[:, :spec.reach][:, ::-1], anchors)
    right = extend(context[:, spec.width:], anchors)
    out = np.zeros((len(context), spec.reach + 1), bool)
    for before in range(spec.reach + 1):
        here = np.flatnonzero((rows["hi"] <= before) & (before <= rows["lo"]))
        match = mix(left[here, before] ^ mix(right[here, spec.reach - before] + np.uint64(before)))
        out[here, before] = earlier_windows(match, {c: rows[c][here] for c in ("doc", "pos")}, spec.across)
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, spans in zip(encode(batch.column(1).to_pylist()), batch.column(2)):
            words = text.split()
            gone = covered(spans.values, len(words))
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, words: int = 13, seed: int = 4) -> DataFrame:
    """Drop every word covered by a run of ``words`` words that a smaller ``doc_id`` also has.

    Words are what ASCII white space separates, compared unchanged; runs never
    cross documents and are judged on the input. Returns doc_id, n_words,
    n_removed and kept, the remaining words joined by single spaces.

    A null text has no words; a null id is below all others. Rows with equal
    id and text are one document: they get equal results and don't remove each
    other. Other texts under the same id, or without one, are documents of
    their own. Other columns are ignored.
    """
    texts, names = keyed(docs.select("doc_id", "text"))
    spans = repeated_spans(texts, Windows(words, seed, words=True, across=True), extended_matches)
    return with_ids(spans.mapInArrow(_cut, RESULT), names, doc="doc_id").select("doc_id", "n_words", "n_removed", "kept")


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words from smaller ones."""
    return remove_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
