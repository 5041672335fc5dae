"""Group near-copies of documents by weighted MinHash signatures.

A document is a weighted set: its five-word shingles with their counts.
DartMinHash throws hashed darts at the region that each weighted element
spans; a coordinate's signature is the dart that lands earliest. Two documents
agree in a coordinate with a probability equal to their weighted Jaccard
similarity, and the work is about one dart for each element rather than one
hash for each element and coordinate. Bands of coordinates bring candidates
together, and every link is checked exactly before it counts. Bands in which
several groups remain are closed by a join on rare shingles that misses no link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.components import components
from tallyroll.llm.frames import keyed, read, stored, with_ids
from tallyroll.llm.hashing import BASE, Runs, chunks, encode, mix, split_words

BANDS, ROWS = 20, 4
WORDS = 5
SIMILARITY = 0.8
#: Documents that share a band with more others than this are first compared where they agree in a second band too.
CROWD = 8
SECOND = 3
#: Texts whose shingles are counted to tell rare ones from common ones, and the most common ones that the driver gets.
COUNTED, COMMON = 20_000, 1 << 16
#: Ids of documents (about 40 bytes each) that are sent to every executor to pick their texts; more of them are joined by shuffle.
BROADCAST_IDS = 1_000_000


def elements(hashes: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit-weight elements of each text and the number of the text that has them.

    A shingle that occurs n times gives n elements, which turns weighted sets
    into plain ones of equal similarity. A text of fewer than ``words`` words
    is one shingle.
    """
    starts = np.concatenate([[0], ends[:-1]])
    text = np.repeat(np.arange(len(ends)), np.maximum(ends - starts - words + 1, np.minimum(ends - starts, 1)))
    first = starts[text] + np.arange(len(text)) - np.searchsorted(text, text)
    shingle = Runs(hashes).of(first, np.minimum(first + words, ends[text]))
    key = (text.astype(np.uint64) << np.uint64(42)) | (shingle >> np.uint64(22))
    order = np.argsort(key)
    key, shingle, text = key[order], shingle[order], text[order]
    new = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    nth = np.arange(len(key)) - np.repeat(new, np.diff(new, append=len(key)))
    return mix(shingle + nth.astype(np.uint64) * np.uint64(BASE)), text


def throw_darts(element: np.ndarray, text: np.ndarray, n_texts: int, k: int) -> np.ndarray:
    """Signatures of ``k`` coordinates, one row for each text.

    An element's darts arrive at unit rate along a time axis cut into slices
    of length one, each seeded by element and slice, so equal elements get
    equal darts. Only darts up to a time limit are thrown: so early that a text
    gets about k (ln k + 4), late enough that nearly every coordinate has one.
    Texts with a gap are thrown again with twice the limit.
    """
    out = np.zeros((n_texts, k), np.uint64)
    count = np.bincount(text, minlength=n_texts)
    limit = k * (np.log(k) + 4) / np.maximum(count, 1)
    todo = count > 0
    while todo.any():
        use = todo[text]
        slices = np.ceil(limit[text[use]]).astype(np.int64)
        owner, source = np.repeat(text[use], slices), np.repeat(element[use], slices)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(slices) - slices, slices)
        seed, time = mix(source + piece.astype(np.uint64) * np.uint64(BASE)), piece.astype(float)
        slots, times, darts = [], [], []
        while len(seed):
            time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)).astype(float) / 2.0 ** 53)
            hit = (time < piece + 1) & (time <= limit[owner])
            seed, time, piece, owner = mix(seed[hit] + np.uint64(1)), time[hit], piece[hit], owner[hit]
            slots.append(owner * k + (seed % np.uint64(k)).astype(np.int64))
            times.append(time)
            darts.append(seed)
        slot, time, dart = map(np.concatenate, (slots, times, darts))
        order = np.lexsort((time, slot))
        slot, dart = slot[order], dart[order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        full = np.bincount(slot[first] // k, minlength=n_texts) == k
        done = full[slot[first] // k]
        out.reshape(-1)[slot[first][done]] = dart[first][done]
        todo &= ~full
        limit *= 2
    return out


def _sign(words: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = batch.column(0), encode(batch.column(1).to_pylist())
            for a, b in chunks(texts):
                hashes, _, _, ends = split_words(texts[a:b])
                starts = np.concatenate([[0], ends[:-1]])
                darts = throw_darts(*elements(hashes, ends, words), b - a, bands * rows).reshape(b - a, bands, rows)
                key = np.zeros((b - a, bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
                for i in range(rows):
                    key = mix(key * np.uint64(BASE) + darts[:, :, i])
                key = pa.FixedSizeListArray.from_arrays(pa.array(key.view(np.int64).reshape(-1)), bands).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [docs[a:b], pa.array(Runs(hashes).of(starts, ends).view(np.int64)), pa.array(ends - starts), key],
                    ["doc", "content", "words", "bands"])
    return run


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sorted elements of each text, as 32-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = batch.column(0), encode(batch.column(1).to_pylist())
            for a, b in chunks(texts):
                hashes, _, _, ends = split_words(texts[a:b])
                element, text = elements(hashes, ends, words)
                cuts = np.searchsorted(text, np.arange(1, b - a))
                sets = [np.sort((part >> np.uint64(32)).astype(np.uint32)).tobytes() for part in np.split(element, cuts)]
                yield pa.RecordBatch.from_arrays([docs[a:b], pa.array(sets, pa.binary())], ["doc", "elements"])
    return run


def _check(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)]))
                shared = int((both[1:] == both[:-1]).sum())
                near.append(shared >= least * (len(both) - shared))
            yield batch.select(["a", "b", "root_a", "root_b"]).filter(pa.array(near, pa.bool_()))
    return run


def shared_bands(signed: DataFrame) -> DataFrame:
    """Each ``doc`` with every ``band`` that it shares with others, the number ``n`` of all that do and the ``next`` bands if they are many."""
    following = F.concat("bands", F.slice("bands", 1, SECOND))
    each = signed.select("doc", F.explode(F.transform("bands", lambda b, i: F.struct(
        b.alias("band"), F.slice(following, i + 2, SECOND).alias("next")))).alias("x")).select("doc", "x.*")
    sizes = each.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    return each.join(sizes, "band").select("doc", "band", "n", F.when(F.col("n") > CROWD, F.col("next")).alias("next"))


def likely_bands(shared: DataFrame) -> DataFrame:
    """The bands in which most links are found with few comparisons.

    A phrase that very many texts have makes crowded bands of texts that are
    not alike. There, each of the next ``SECOND`` bands is added to the key in
    turn, on which near-copies mostly agree and the others hardly ever.
    """
    crowded = stored(shared.where(F.col("n") > CROWD).select(
        "doc", F.explode(F.transform("next", lambda x: F.xxhash64("band", x))).alias("band")), "crowded-bands")
    met = crowded.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    return shared.where(F.col("n") <= CROWD).select("doc", "band").union(crowded.join(met, "band").select("doc", "band"))


def _each_element(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32).astype(np.int64))], ["element"])


def common_elements(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ``COMMON`` elements at most that most of about ``COUNTED`` texts have, sorted, and their counts.

    They only say which elements count as rare. Any order that all texts share
    finds the same pairs.
    """
    share = COUNTED / max(sets.count(), 1)
    some = sets.where(F.xxhash64("doc") / 2.0 ** 64 + 0.5 < share).select("elements")
    counts = stored(some.mapInArrow(_each_element, "element long").groupBy("element").agg(F.count("*").alias("n")).where(F.col("n") > 1), "element-counts")
    least, kept = 2, 0
    for r in sorted(counts.groupBy("n").agg(F.count("*").alias("elements")).collect(), reverse=True):
        kept += r["elements"]
        if kept > COMMON:
            least = r["n"] + 1
            break
    common = counts.where(F.col("n") >= least).toArrow().sort_by("element")
    return common["element"].to_numpy().astype(np.uint32), common["n"].to_numpy()


def _rarest(common: np.ndarray, counts: np.ndarray, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rarest elements of each text: so many that a text with none of them can't be similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [np.zeros(0, np.uint32)], []
            for blob in batch.column("elements").to_pylist():
                element = np.frombuffer(blob, np.uint32)
                at = np.minimum(np.searchsorted(common, element), max(len(common) - 1, 0))
                count = np.where(common[at] == element, counts[at], 0) if len(common) else np.zeros(len(element), np.int64)
                found.append(element[np.lexsort((element, count))][:len(element) - int(np.ceil(least * len(element) - 1e-6)) + 1])
                sizes.append(len(element))
            taken = np.array([len(f) for f in found[1:]], np.int64)
            row = np.repeat(np.arange(len(taken)), taken)
            place = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row)), batch.column("root").take(pa.array(row)), pa.array(np.concatenate(found).astype(np.int64)),
                 pa.array(np.array(sizes, np.int32)[row], pa.int32()), pa.array(place.astype(np.int32))], ["doc", "root", "element", "size", "place"])
    return run


def remaining(shared: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of different components that may still be similar enough.

    Every such pair that shares a band is among them. All texts' elements are
    put in one order, rare ones first. The first element that two similar texts
    have in common must leave enough room after it in both, so it is among the
    rarest of each. Pairs within one component are never formed.
    """
    members = stored(shared.select("doc", "band").join(roots, "doc", "left").select("doc", "band", F.coalesce("root", "doc").alias("root")), "members")
    several = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where(F.col("low") < F.col("high"))
    members = members.join(several, "band", "left_semi").select("doc", "root").distinct()
    sets = stored(members.join(sets, "doc").select("doc", "root", "elements"), "open-texts")
    rare = stored(sets.mapInArrow(_rarest(*common_elements(sets), similarity), "doc long, root long, element long, size int, place int"), "rare-elements")
    most = (rare.groupBy("element", "root").agg(F.count("*").alias("n")).groupBy("element")
            .agg(F.max(F.struct("n", "root"))["root"].alias("most"), F.count("*").alias("roots")).where(F.col("roots") > 1))
    rare = stored(rare.join(most, "element").withColumn("inside", F.col("root") == F.col("most")).drop("most", "roots"), "shared-elements")
    part = similarity / (1 + similarity)
    room = F.col("size") - F.col("place")
    short = rare.where(room >= 2 * part * F.col("size") - 1e-6).select([F.col(c).alias(f"{c}_x") for c in rare.columns])
    fits = ((F.col("root_x") != F.col("root")) & (F.col("element_x") == F.col("element"))
            & ((F.col("size_x") < F.col("size")) | ((F.col("size_x") == F.col("size")) & (F.col("doc_x") < F.col("doc"))))
            & (F.least(F.col("size_x") - F.col("place_x"), room) >= part * (F.col("size_x") + F.col("size")) - 1e-6))
    pairs = short.where(~F.col("inside_x")).join(rare, fits).union(short.where("inside_x").join(rare.where(~F.col("inside")), fits))
    ends = F.array_sort(F.array(F.struct(F.col("doc_x").alias("doc"), F.col("root_x").alias("root")), F.struct("doc", "root")))
    return pairs.select(ends[0]["doc"].alias("a"), ends[1]["doc"].alias("b"),
                        ends[0]["root"].alias("root_a"), ends[1]["root"].alias("root_b")).distinct()


def candidates(members: DataFrame, turn: int) -> DataFrame:
    """Pairs ``a`` < ``b`` to check: documents that share a band but aren't linked yet.

    ``members`` has ``doc``, ``band`` and ``root``, the component known so far;
    the roots of a pair come with it. In each band, documents outside the
    largest component are compared with a few members of it and, after the
    first turn, with a few of each other.
    """
    large, rest = (1, 0) if turn == 0 else (4, 1)
    most = (members.groupBy("band", "root").agg(F.count("*").alias("n"))
            .groupBy("band").agg(F.max(F.struct("n", "root"))["root"].alias("most")))
    members = members.join(most, "band").withColumn("inside", F.col("root") == F.col("most"))

    def pick(inside: bool, i: int) -> Column:
        # The same order in every band, so that the bands of a large group mostly have the same centres.
        order = F.xxhash64("doc", F.lit(turn), F.lit(i))
        return F.min(F.when(F.col("inside") == F.lit(inside), F.struct(order, F.struct("doc", "root").alias("pick"))))["pick"]

    centres = members.groupBy("band").agg(F.array_distinct(F.array_compact(F.array(
        *[pick(True, i) for i in range(large)], *[pick(False, i) for i in range(rest)]))).alias("centres"))
    # A document's centres are brought together before each gets a row.
    pairs = (members.where(~F.col("inside")).join(centres, "band").groupBy("doc", "root")
             .agg(F.array_distinct(F.flatten(F.collect_set("centres"))).alias("centres"))
             .select("doc", "root", F.explode(F.filter("centres", lambda c: c["root"] != F.col("root"))).alias("centre")))
    ends = F.array_sort(F.array(F.struct("doc", "root"), F.col("centre")))
    return pairs.select(ends[0]["doc"].alias("a"), ends[1]["doc"].alias("b"),
                        ends[0]["root"].alias("root_a"), ends[1]["root"].alias("root_b")).distinct()


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """The group of near-copies that each document belongs to.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest
    id that is linked to it directly or through others; its own if none is),
    ``same_text`` (the smallest id with the same words in the same order) and
    ``links``, the number of checked links to other texts.

    Documents meet where a band of their signatures agrees. A band's documents
    are compared with a few of them, chosen by a hash, not all with each other.
    This is repeated for bands with unlinked documents until a turn finds no
    further link in them, so a large group costs a few comparisons for each
    document. Where a band then still has several groups, every pair across
    them that can be similar enough is compared, so no link between documents
    that share a band is missed, however many share it.

    Texts without words, null ones included, are copies of each other. A null
    id counts as the smallest. Rows with equal id and text get equal results.
    """
    spark = docs.sparkSession
    texts, names = keyed(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    texts = texts.select("doc", "text")
    signed = stored(texts.mapInArrow(_sign(words, BANDS, ROWS), "doc long, content long, words long, bands array<long>"), "signatures")
    same = signed.groupBy("content", "words").agg(F.min(F.struct("doc", "bands")).alias("first"))
    shared = stored(shared_bands(same.where(F.col("words") > 0).select("first.doc", "first.bands")), "shared-bands")
    bands = stored(likely_bands(shared), "bands")
    met = stored(shared.select("doc").distinct(), "documents-in-bands")
    met = F.broadcast(met) if met.count() <= BROADCAST_IDS else met
    sets = stored(texts.join(met, "doc", "left_semi").mapInArrow(_sets(words), "doc long, elements binary")
                  .dropDuplicates(["doc"]), "shingles")
    roots = shared.select("doc").distinct().withColumn("root", F.col("doc"))
    members = bands.withColumn("root", F.col("doc"))
    links, turn = None, 0

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(
            pairs.join(sets.select(F.col("doc").alias("a"), F.col("elements").alias("x")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("elements").alias("y")), "b")
            .select("a", "b", "root_a", "root_b", "x", "y")
            .mapInArrow(_check(similarity), "a long, b long, root_a long, root_b long"), "near")

    def merged(found: DataFrame) -> DataFrame:
        joined = components(found.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).withColumnRenamed("root", "joined")
        return stored(roots.join(joined, F.col("root") == F.col("node"), "left").select("doc", F.coalesce("joined", "root").alias("root")), "roots")

    while True:
        found = linked(candidates(members, turn))
        turn += 1
        if found.isEmpty():
            if turn == 1:
                continue
            break
        links = found if links is None else links.union(found)
        roots = merged(found)
        members = bands
        if turn > 1:  # a band where nothing new was linked has settled
            moved = found.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
            members = bands.join(bands.join(moved, "doc").select("band").distinct(), "band")
        members = stored(members.join(roots, "doc").select("doc", "band", "root"), "bands")
    found = linked(remaining(shared, roots, sets, similarity))
    if not found.isEmpty():
        links = found if links is None else links.union(found)
        roots = merged(found)
    out = signed.join(same.select("content", "words", F.col("first.doc").alias("same")), ["content", "words"]).select("doc", "same")
    if links is None:
        out = out.withColumns({"root": F.col("same"), "links": F.lit(0).cast("long")})
    else:
        degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
        known = roots.join(degree, F.col("doc") == F.col("node")).select("node", "root", "links")
        out = (out.join(known, F.col("same") == F.col("node"), "left")
               .select("doc", "same", F.coalesce("root", "same").alias("root"), F.coalesce("links", F.lit(0)).alias("links")))
    return with_ids(out, names, doc="doc_id", root="class_id", same="same_text").select("doc_id", "class_id", "same_text", "links")


def minhash_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-copies it belongs to."""
    return near_copies(read(spark, folder, "documents"))
