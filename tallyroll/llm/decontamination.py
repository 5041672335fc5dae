"""Find benchmark items that documents quote, in full or nearly so.

Documents are seen through windows as long as an item. A window is worth a
look only where shingles of some item lie in it, which says at once where the
window must start. SimHash fingerprints of these windows propose the items:
they meet the items' in a multi-index, where with eight blocks and a radius of
23 bits some block differs in two bits at most, so all pairs within the radius
meet. These are checked by exact similarity of the shingles and their counts.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.frames import WHITESPACE, keyed, let, read, stored, with_ids

WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_ERRORS = 8, 8, 2
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1
#: Shingles of a benchmark (24 bytes each) that are sent to every executor; larger benchmarks are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: Ids of documents (about 40 bytes each) that are sent to every executor to pick their texts; more of them are joined by shuffle.
BROADCAST_IDS = 1_000_000


def word_hashes(text: Column) -> Column:
    words = F.split(F.lower(F.btrim(text, F.lit(WHITESPACE))), "[ \\t-\\r]+")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(hashes: Column) -> Column:
    """Hashes of all runs of ``WORDS`` words."""
    return let(hashes, lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (WORDS - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, WORDS)])))


def fingerprint(shingle: Column) -> Column:
    """SimHash as an aggregate: each bit is what most of the shingles have there."""
    bits = [F.when(F.sum(F.shiftrightunsigned(shingle, b).bitwiseAND(F.lit(1)) * 2 - 1) > 0, F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0))
            for b in range(64)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total


def blocks(value: Column, errors: int) -> Column:
    """(number, value) of each block of a fingerprint, with every change of up to ``errors`` bits."""
    changes = [sum(1 << b for b in flip) for n in range(errors + 1) for flip in combinations(range(BLOCK_BITS), n)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(value, i * BLOCK_BITS).bitwiseAND(F.lit(2 ** BLOCK_BITS - 1))
                              .bitwiseXOR(F.lit(change)).alias("bits")) for i in range(BLOCKS) for change in changes])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                      broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Documents that hold a passage like a benchmark item.

    Returns ``doc_id``, ``item_id``, ``similarity`` (at least ``similarity``),
    ``start`` (word number from 0) and ``n_words`` of the best window, one row
    per document and ``item_id``. Words are compared in lower case.

    Items of fewer than five words have no shingle and are never found, nor is
    anything in null, empty or equally short texts. Rows with equal id and text
    are one document, or one item; other texts under the same id, or without
    one, are searched, or searched for, by themselves.
    """
    texts, names = keyed(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    texts = texts.select("doc", "text") if names is None else texts.select("doc", "text").dropDuplicates(["doc"])
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct().withColumn("item", F.xxhash64("item_id", "text", F.isnull("item_id")))
    items = stored(items.select("item", "item_id", word_hashes(F.col("text")).alias("words"))
                   .select("item", "item_id", F.size("words").alias("n_words"), F.posexplode(shingles(F.col("words"))).alias("at", "shingle")), "benchmark-shingles")
    weights = items.groupBy("item", "shingle").agg(F.count("*").alias("weight"))
    seeds = items.select("item", "n_words", "at", "shingle")
    seeds = F.broadcast(seeds) if items.count() <= broadcast_rows else seeds
    hits = stored(texts.select("doc", F.posexplode(shingles(word_hashes(F.col("text")))).alias("pos", "shingle")).join(seeds, "shingle")
                  .select("doc", "item", "n_words", "shingle", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start")), "benchmark-hits")
    # A passage like an item shares shingles worth at least that part of it; no other window can match.
    enough = (hits.select("doc", "item", "n_words", "shingle").distinct().join(weights, ["item", "shingle"])
              .groupBy("doc", "item", "n_words").agg(F.sum("weight").alias("shared"))
              .where(F.col("shared") >= similarity * (F.col("n_words") - (WORDS - 1))))
    windows = stored(hits.join(enough.select("doc", "item"), ["doc", "item"], "left_semi").groupBy("doc").agg(
        F.collect_set(F.struct("n_words", "start")).alias("windows")), "benchmark-places")
    if windows.count() <= BROADCAST_IDS:
        texts = texts.join(F.broadcast(windows.select("doc")), "doc", "left_semi")
    seen = texts.join(windows, "doc").select("doc", "windows", word_hashes(F.col("text")).alias("words"))
    seen = seen.select("doc", "words", F.explode("windows").alias("w"))
    seen = stored(seen.select("doc", "w.*", F.explode(shingles(F.slice("words", F.col("w.start") + 1, F.col("w.n_words")))).alias("shingle"))
                  .groupBy("doc", "n_words", "start", "shingle").agg(F.count("*").alias("count")), "benchmark-windows")
    window = ["doc", "n_words", "start"]
    prints = seen.withColumn("shingle", F.explode(F.array_repeat("shingle", F.col("count").cast("int")))).groupBy(*window).agg(
        fingerprint(F.col("shingle")).alias("print"), F.count("*").alias("total"))
    known = items.groupBy("item", "item_id", "n_words").agg(fingerprint(F.col("shingle")).alias("item_print"), F.count("*").alias("item_total"))
    near = stored(prints.select("*", F.explode(blocks(F.col("print"), 0)).alias("key"))
                  .join(known.select("*", F.explode(blocks(F.col("item_print"), BLOCK_ERRORS)).alias("key")), ["n_words", "key"])
                  .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
                  .select(*window, "total", "item", "item_id", "item_total").distinct(), "benchmark-candidates")
    shared = F.sum(F.least("count", "weight"))
    scored = (near.join(seen, window).join(weights, ["item", "shingle"]).groupBy(*window, "item_id", "item", "total", "item_total")
              .agg((shared / (F.col("total") + F.col("item_total") - shared)).alias("similarity")).where(F.col("similarity") >= similarity))
    best = (scored.groupBy("doc", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("best"))
            .select("doc", "item_id", "best.similarity", (-F.col("best.back")).alias("start"), "best.n_words"))
    return with_ids(best, names, doc="doc_id").select("doc_id", "item_id", "similarity", "start", "n_words")


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that quotes a benchmark item, with the item and the place."""
    return benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
