"""Merkle manifest, centroid clusters and exact copies against plain-Python versions."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyroll.llm import centroid_clusters, exact_dedup, merkle_manifest
from tallyroll.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, kept string"
VECTORS = "vec_id long, embedding array<float>, cluster string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and the siblings on each leaf's path."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            pair = nodes[at - at % 2:at - at % 2 + 2]
            paths[i].append((pair[0] if at % 2 else "", "" if at % 2 or len(pair) < 2 else pair[1]))
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        place = [at // 2 for at in place]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    lang = lambda i: None if i == 5 else "é" if i < 4 else "de" if i < 270 else "en"
    made = [(i, rng.choice([None, "", "a  b", "é\n", "x " * 9000, f"own {i}"]), lang(i), rng.choice([None, "s", ""]), rng.choice([None, i]), "t", "k")
            for i in rng.sample(range(1200), 1200)]
    return made


def test_every_document_is_proved(spark, rows):
    folder = scratch_path(spark, "merkle-test")
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    got = {r["doc_id"]: r for r in merkle_manifest.merkle_manifest_job(spark, folder).collect()}
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, more=0: sha(*map(encode, (r[0], r[3], r[2], r[4] if r[4] is None else r[4] + more, r[1])))
    trees = {}
    for r in sorted(rows):
        trees.setdefault(r[2], []).append(r)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {name: plain_tree([leaf(r) for r in trees[name]]) for name in names}
    root, upper = plain_tree([built[name][0] for name in names])
    assert len(got) == len(rows)
    for name, above in zip(names, upper):
        for r, path in zip(trees[name], built[name][1]):
            changed = zlib.crc32(str(r[0]).encode()) % 7 == 0
            node = leaf(r, changed)
            for left, right in path + above:
                node = sha(left, node, right)
            expected = (leaf(r), built[name][0], root, sha(*[x for pair in path + above for x in pair]), node, node == root)
            assert tuple(got[r[0]])[1:] == expected
            assert got[r[0]]["verified"] == (not changed or r[4] is None)


def test_small_and_repeated_leaves(spark):
    def prove(leaves):
        leaves = spark.createDataFrame(leaves, "lang string, doc_id long, hash string").select(F.struct("lang").alias("tree"), "doc_id", "hash")
        return merkle_manifest.prove_rows(*merkle_manifest.manifest(leaves, ["doc_id"])).collect()
    assert prove([]) == []
    one, = prove([("a", None, "x")])
    assert (one["subroot"], one["root"], one["steps"]) == ("x", "x", [])
    twice = prove([("a", 1, "x"), ("a", 1, "x"), ("a", None, "y")])
    assert {r["root"] for r in twice} == {sha(sha("y", "x"), sha("x"))}


def plain_clusters(vectors, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha(f"3:{r[0]}"), r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        found = [near(v)[1] for _, v in kept]
        for i in set(found):
            own = [v for (_, v), f in zip(kept, found) if f == i]
            centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return {i: near(v)[::-1] for i, v in kept}, centroids


@pytest.mark.parametrize("scale", [1.0, 0.01, 20_000.0])
def test_clusters(spark, scale):
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(6, 64))
    made = [(i, [float(x) * scale for x in middle[i % 6] + rng.normal(size=64) / 2]) for i in range(300)]
    made += [(300 + i, made[0][1]) for i in range(40)] + [(400, None), (401, [1.0]), (402, [None] * 64), (403, [math.inf] * 64), (404, [math.nan] * 64)]
    got = centroid_clusters.cluster_vectors(spark.createDataFrame([(*r, "x") for r in made], VECTORS).repartition(4))
    members, centroids = plain_clusters(made)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got.members.collect()} == members
    assert got.centroids.tolist() == centroids


def test_few_vectors(spark):
    few = lambda rows: centroid_clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS))
    assert few([]).members.count() == 0
    same = few([(1, [1.0] * 64, None), (1, [1.0] * 64, None), (None, [3e38] * 64, None)]).members.collect()
    assert sorted(r["distance"] for r in same) == [0, 0, 0]


def test_copies(spark, rows):
    made = rows + [(None, "A b", *rows[0][2:]), (None, "A\t\nb", *rows[0][2:]), (2000, "A b", *rows[0][2:]), (2001, "z", *rows[0][2:]), (2001, "z", *rows[0][2:])]
    got = exact_dedup.exact_copies(spark.createDataFrame(made, DOCS).repartition(7)).collect()
    groups = {}
    for r in made:
        groups.setdefault(re.sub("[ \t-\r]+", " ", r[1] or ""), []).append(r[0])
    expected = sorted((i or -1, min(x for x in ids if x is not None), len(ids), sha(text)) for text, ids in groups.items() for i in ids)
    assert sorted((r["doc_id"] or -1, r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == expected
    assert sorted(r["text_sha256"] for r in got if r["kept"]) == sorted(map(sha, groups))
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])
    assert exact_dedup.exact_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2 ** 64, 500, np.uint64)
    pool[:100] = pool[0] + np.arange(100, dtype=np.uint64)  # one crowded run
    parts = [rng.choice(pool, 400) for _ in range(4)]
    filters = [exact_dedup.filter_rows(*exact_dedup.counted(p, np.ones(len(p), np.int64)), 5) for p in parts]
    merged, = exact_dedup._merge(iter(filters))
    value, count = np.unique(np.concatenate(parts), return_counts=True)
    assert merged.column(0).to_numpy().view(np.uint64).tolist() == value[count > 1].tolist()
