"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied with Spark.

Fitting: a hashed pool of some tens of thousands of rows is drawn from all the
data (its size is fixed by the number of trees and the per-tree
sample, not by the data), and each tree draws its own sample of 256 rows
without replacement from that pool. Trees are grown in parallel tasks, one
group of tree ids per task, with NumPy. A tree is a handful of flat arrays
(at most 511 nodes for height 8), so the forest is small enough to travel
with the scoring task.

Scoring: every row is routed through every tree in Arrow batches; its path
length is the depth reached plus c(m) for a leaf holding m sample rows, and
the score is 2 ** (-mean path / c(sample size)), with
c(m) = 2 H(m - 1) - 2 (m - 1) / m and H the harmonic number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_TREES = 100
SAMPLE_SIZE = 256
POOL_FACTOR = 2


def c_factor(m: int | np.ndarray) -> np.ndarray:
    """Average path length of an unsuccessful search in a BST of m items."""
    m = np.asarray(m, dtype=np.int64)
    top = int(m.max()) if m.size else 0
    harmonic = np.concatenate([[0.0], np.cumsum(1.0 / np.arange(1, max(top, 1) + 1))])
    mm = np.maximum(m, 1).astype(np.float64)
    out = 2.0 * harmonic[np.maximum(m - 1, 0)] - 2.0 * (mm - 1.0) / mm
    return np.where(m > 1, out, 0.0)


def _grow(x: np.ndarray, rng: np.random.Generator, height: int) -> dict[str, np.ndarray]:
    feature, threshold, left, right, size = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feature)
        feature.append(-1), threshold.append(0.0), left.append(-1), right.append(-1), size.append(len(idx))
        if depth >= height or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.where(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feature[me], threshold[me] = f, t
        left[me] = node(idx[go_left], depth + 1)
        right[me] = node(idx[~go_left], depth + 1)
        return me

    node(np.arange(len(x)), 0)
    return {"feature": np.array(feature), "threshold": np.array(threshold), "left": np.array(left),
            "right": np.array(right), "size": np.array(size)}


def _with_leaf_paths(tree: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Precompute c(size) per node so scoring adds it by lookup."""
    return {**tree, "leaf_c": c_factor(tree["size"])}


def path_lengths(x: np.ndarray, tree: dict[str, np.ndarray]) -> np.ndarray:
    """Depth reached by each row plus c(leaf size)."""
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    while True:
        f = tree["feature"][node]
        inner = f >= 0
        if not inner.any():
            break
        rows = np.where(inner)[0]
        go_left = x[rows, f[rows]] < tree["threshold"][node[rows]]
        node[rows] = np.where(go_left, tree["left"][node[rows]], tree["right"][node[rows]])
        depth[rows] += 1
    leaf_c = tree["leaf_c"] if "leaf_c" in tree else c_factor(tree["size"])
    return depth + leaf_c[node]


_TREE_SCHEMA = T.StructType([T.StructField("tree", T.IntegerType()),
                             T.StructField("feature", T.ArrayType(T.IntegerType())),
                             T.StructField("threshold", T.ArrayType(T.DoubleType())),
                             T.StructField("left", T.ArrayType(T.IntegerType())),
                             T.StructField("right", T.ArrayType(T.IntegerType())),
                             T.StructField("size", T.ArrayType(T.IntegerType()))])


def fit_forest(df: DataFrame, features: Sequence[str], n_trees: int = N_TREES, sample_size: int = SAMPLE_SIZE,
               seed: int = 42) -> tuple[list[dict[str, np.ndarray]], int]:
    """Grow the forest; returns the trees and the per-tree sample size used.

    A hash of the whole row decides which rows are in the pool, so ``df``
    should carry a key beside the features; the forest then doesn't depend on
    partitioning.
    """
    spark = df.sparkSession
    feats = df.select(F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(2 ** 32)).alias("_draw"),
                      *[F.col(c).cast("double").alias(c) for c in features]).dropna()
    n = feats.count()
    if n == 0:
        raise ValueError("no rows to fit an isolation forest on")
    pool_size = n_trees * sample_size * POOL_FACTOR
    share = int(min(1.0, pool_size / n) * 2 ** 32)
    pool = np.array(sorted(feats.where(F.col("_draw") < share).collect()), dtype=np.float64)[:, 1:]
    psi = min(sample_size, len(pool))
    height = int(math.ceil(math.log2(max(psi, 2))))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for pdf in batches:
            for t in pdf["id"].tolist():
                rng = np.random.default_rng([seed, int(t)])
                idx = rng.choice(len(pool), psi, replace=False)
                tree = _grow(pool[idx], rng, height)
                out.append((int(t), *[tree[k].astype(int if k != "threshold" else float).tolist()
                                      for k in ("feature", "threshold", "left", "right", "size")]))
        yield pd.DataFrame(out, columns=["tree", "feature", "threshold", "left", "right", "size"])

    rows = spark.range(n_trees).mapInPandas(grow, _TREE_SCHEMA).collect()
    trees = [_with_leaf_paths({k: np.array(r[k]) for k in ("feature", "threshold", "left", "right", "size")})
             for r in sorted(rows, key=lambda r: r["tree"])]
    return trees, psi


def score(df: DataFrame, features: Sequence[str], trees: list[dict[str, np.ndarray]], psi: int,
          out: str = "anomaly_score") -> DataFrame:
    """Add the anomaly score of every row (null when a feature is null)."""
    norm = float(c_factor(psi)) if psi > 1 else 1.0
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])
    cols = list(features)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[cols].astype("float64").to_numpy()
            ok = ~np.isnan(x).any(axis=1)
            s = np.full(len(x), np.nan)
            if ok.any():
                mean_path = np.mean([path_lengths(x[ok], t) for t in trees], axis=0)
                s[ok] = np.power(2.0, -mean_path / norm)
            pdf[out] = s
            yield pdf

    return df.mapInPandas(apply, schema)
