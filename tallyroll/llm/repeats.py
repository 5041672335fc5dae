"""Find every window of W consecutive symbols that occurred earlier in a corpus.

Symbols are bytes or hashed words. Comparing all windows would shuffle the
corpus many times over, so windows are grouped under *anchors*: the run of k
symbols with the smallest hash inside the window. Equal windows have equal
anchors at the same offset, so an anchor with its block of neighbouring
windows stands for all of them:

1. each task winnows its texts to anchors, and settles copies it sees itself;
2. anchors meet by hash; later copies of a whole block are repeats, and where
   blocks under one anchor differ, their first copies are compared in detail;
3. the text around those anchors is fetched and compared by the caller's
   method, which marks the single windows that occurred earlier.

Nothing is capped: each window is settled in step 2 or step 3.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.frames import partitions, stored
from tallyroll.llm.hashing import BYTE_SYMBOLS, Runs, chunks, encode, mix, split_words

ANCHOR = np.dtype([("anchor", "u8"), ("block", "u8"), ("doc", "i8"), ("pos", "i4"), ("lo", "i2"), ("hi", "i2")])
FOUND = "doc long, pos int, lo int, hi int, anchor long"
CONTEXT = "anchor long, doc long, pos int, lo int, hi int, context binary"


@dataclass(frozen=True)
class Windows:
    """What is compared: ``width`` symbols, anchored on runs of ``seed`` symbols.

    ``words``: symbols are words, else bytes. ``across``: only windows of
    another document count as earlier.
    """

    width: int
    seed: int
    words: bool
    across: bool

    @property
    def reach(self) -> int:
        """Symbols that a window can have on either side of its anchor."""
        return self.width - self.seed


def first_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in each run of ``width`` values."""
    at, size = np.arange(len(values), dtype=np.int64), 1
    while size < width:
        step = min(size, width - size)
        left, right = values[:-step], values[step:]
        later = right < left
        values, at = np.where(later, right, left), np.where(later, at[step:], at[:-step])
        size += step
    return at


def anchors(symbols: np.ndarray, ends: np.ndarray, docs: np.ndarray, spec: Windows) -> np.ndarray:
    """One row per anchor and unbroken block of windows that it stands for.

    ``lo`` and ``hi`` are the distances from the block's first and last window
    start to the anchor.
    """
    starts = np.concatenate([[0], ends[:-1]])
    if len(symbols) < spec.width:
        return np.zeros(0, ANCHOR)
    runs = Runs(symbols)
    seeds = runs.every(spec.seed)
    at = first_minimum((seeds >> np.uint64(32)).astype(np.uint32), spec.reach + 1)
    change = np.zeros(len(symbols) + 1, np.int32)
    whole = ends - starts >= spec.width
    np.add.at(change, starts[whole], 1)
    np.add.at(change, ends[whole] - spec.width + 1, -1)
    window = np.flatnonzero(np.cumsum(change)[:len(at)])
    if not len(window):
        return np.zeros(0, ANCHOR)
    at = at[window]
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (window[1:] != window[:-1] + 1)])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(window)]]) - 1
    lo, hi, at = window[first], window[last], at[first]
    doc = np.searchsorted(ends, lo, side="right")
    out = np.zeros(len(at), ANCHOR)
    out["anchor"], out["block"] = seeds[at], runs.of(lo, hi + spec.width)
    out["doc"], out["pos"], out["lo"], out["hi"] = docs[doc], at - starts[doc], at - lo, at - hi
    return out


def settle(rows: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort anchors and split them: is it a repeat of an equal earlier block; does a different block share its anchor."""
    rows = rows[np.lexsort((rows["pos"], rows["doc"], rows["hi"], rows["lo"], rows["block"], rows["anchor"]))]
    if not len(rows):
        return rows, np.zeros(0, bool), np.zeros(0, bool)
    anchor = np.concatenate([[True], rows["anchor"][1:] != rows["anchor"][:-1]])
    new = anchor.copy()
    for name in ("block", "lo", "hi"):
        new[1:] |= rows[name][1:] != rows[name][:-1]
    first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
    repeat = rows["doc"] != first["doc"]
    if not across:
        repeat |= rows["pos"] != first["pos"]
    group = np.cumsum(anchor) - 1
    mixed = np.bincount(group, weights=new)[group] > 1
    return rows, repeat, mixed


def symbols_of(texts: list[bytes], words: bool) -> tuple[np.ndarray, np.ndarray]:
    if words:
        hashes, _, _, ends = split_words(texts)
        return hashes, ends
    return BYTE_SYMBOLS[np.frombuffer(b"".join(texts), np.uint8)], np.cumsum([len(t) for t in texts])


def _scan(spec: Windows, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, docs = encode(batch.column(1).to_pylist()), batch.column(0).to_numpy()
            found = [np.zeros(0, ANCHOR)]
            for a, b in chunks(texts):
                symbols, ends = symbols_of(texts[a:b], spec.words)
                found.append(anchors(symbols, ends, docs[a:b], spec))
            rows, repeat, _ = settle(np.concatenate(found), spec.across)
            for known, part in ((False, rows[~repeat]), (True, rows[repeat])):
                spread = part["doc"].astype(np.uint64) if known else part["anchor"]
                bucket = (mix(spread) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                part, bucket = part[order], bucket[order]
                cut = np.flatnonzero(np.diff(bucket, prepend=-1))
                blobs = [part[i:j].tobytes() for i, j in zip(cut, [*cut[1:], len(part)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[cut], pa.int32()), pa.array([known] * len(cut), pa.bool_()), pa.array(blobs, pa.binary())],
                    ["bucket", "known", "rows"])
    return run


def _found(rows: np.ndarray, repeat: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(rows["doc"])] + [pa.array(rows[c].astype(np.int32)) for c in ("pos", "lo", "hi")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(rows["anchor"].view(np.int64), mask=repeat)],
                                      ["doc", "pos", "lo", "hi", "anchor"])


def _meet(across: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = [np.zeros(0, ANCHOR)]
        for batch in batches:
            for known, blob in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                rows = np.frombuffer(blob, ANCHOR)
                if known:
                    yield _found(rows, np.ones(len(rows), bool))
                else:
                    open_rows.append(rows)
        rows, repeat, mixed = settle(np.concatenate(open_rows), across)
        keep = repeat | mixed
        yield _found(rows[keep], repeat[keep])
    return run


def _contexts(spec: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the symbols within reach of each anchor, padded with zeros at the ends of the text."""
    def of(doc: int, text: bytes, asked: pa.StructArray) -> pa.RecordBatch:
        symbols = split_words([text])[0] if spec.words else np.frombuffer(text, np.uint8)
        around = np.lib.stride_tricks.sliding_window_view(np.pad(symbols, spec.reach), 2 * spec.width - spec.seed)
        cut = [row.tobytes() for row in around[asked.field("pos").to_numpy()]]
        return pa.RecordBatch.from_arrays(
            [asked.field("anchor"), pa.array([doc] * len(cut), pa.int64()), *(asked.field(c) for c in ("pos", "lo", "hi")),
             pa.array(cut, pa.binary())], ["anchor", "doc", "pos", "lo", "hi", "context"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())
            ready, size = [], 0
            for doc, text, asked in zip(docs, texts, batch.column(2)):
                ready.append(of(doc, text, asked.values))
                size += ready[-1].num_rows
                if size > 10_000:
                    yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
                    ready, size = [], 0
            if ready:
                yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
    return run


def earlier_windows(keys: np.ndarray, rows: dict[str, np.ndarray], across: bool) -> np.ndarray:
    """Which rows, sorted by document and position, repeat the key of an earlier one."""
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    first = first[group]
    other = rows["doc"] != rows["doc"][first]
    return other if across else other | (rows["pos"] != rows["pos"][first])


Compare = Callable[[np.ndarray, dict[str, np.ndarray], Windows], np.ndarray]


def _compare(spec: Windows, compare: Compare) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        table = pa.Table.from_batches(got)
        table = table.sort_by([("doc", "ascending"), ("pos", "ascending")])
        rows = {c: table[c].to_numpy() for c in ("anchor", "doc", "pos", "lo", "hi")}
        kind = np.uint64 if spec.words else np.uint8
        context = np.frombuffer(b"".join(table["context"].to_pylist()), kind).reshape(table.num_rows, -1)
        earlier = compare(context, rows, spec)
        change = np.diff(np.pad(earlier, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(change == 1)
        high = np.nonzero(change == -1)[1] - 1
        at = rows["pos"][row]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["doc"][row]), pa.array(at.astype(np.int32)), pa.array(high.astype(np.int32)),
             pa.array(low.astype(np.int32)), pa.nulls(len(row), pa.int64())], ["doc", "pos", "lo", "hi", "anchor"])
    return run


def repeated_spans(docs: DataFrame, spec: Windows, compare: Compare) -> DataFrame:
    """Per document: its key, text and the spans covered by windows that occurred earlier.

    ``docs`` needs ``doc``, a key as by ``frames.keyed``, and ``text``. Returns ``doc``, ``text`` and
    ``spans``, an array of (start, end) in symbols that may overlap, null
    where nothing repeats. ``compare`` gets contexts of anchors whose blocks
    differ, ordered by document and position, and returns, by row and distance
    from window start to anchor, which windows occurred earlier.
    """
    spark = docs.sparkSession
    n = partitions(spark)
    texts = docs.select("doc", F.col("text").cast("string").alias("text"))
    found = stored(
        texts.mapInArrow(_scan(spec, 16 * n), "bucket int, known boolean, rows binary")
        .repartition(n, "bucket").mapInArrow(_meet(spec.across), FOUND), "repeat-anchors")
    asked = (found.where("anchor is not null")
             .groupBy("doc").agg(F.collect_set(F.struct("pos", "lo", "hi", "anchor")).alias("asked")))
    texts = texts.repartition(n, "doc")
    single = (texts.join(asked, "doc").select("doc", "text", "asked")
              .mapInArrow(_contexts(spec), CONTEXT).repartition(n, "anchor")
              .mapInArrow(_compare(spec, compare), FOUND))
    spans = (found.where("anchor is null").unionByName(single)
             .groupBy("doc").agg(F.collect_list(F.struct(
                 (F.col("pos") - F.col("lo")).alias("start"),
                 (F.col("pos") - F.col("hi") + spec.width).alias("end"))).alias("spans")))
    return texts.join(spans, "doc", "left").select("doc", "text", "spans")


def covered(spans: pa.StructArray | None, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in any of the spans."""
    change = np.zeros(length + 1, np.int32)
    if spans is not None:
        np.add.at(change, spans.field("start").to_numpy(), 1)
        np.add.at(change, spans.field("end").to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0

