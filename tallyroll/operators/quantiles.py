"""Exact, linearly interpolated percentiles that scale.

Spark's ``percentile`` aggregate is exact but merges a map of every distinct
value into the one task that finishes a global aggregate. Its cost therefore
grows with the number of distinct values, not rows: cheap for ages, days or
catalogue prices, fatal for line sales at scale.

``exact_percentiles`` measures the distinct count first (HyperLogLog, one
pass with the row count). Columns with at most ``dense_limit`` distinct
values use ``percentile``. Wider columns use distributed selection: the
order statistics either side of each requested position are found by cutting
values at approximate percentiles, counting per range, and searching on in
the few ranges that hold a wanted position, so no task or driver ever holds
more than a bounded slice. All wide columns are searched together, so the
number of passes doesn't grow with the columns. Interpolation follows the
usual definition: position ``p * (n - 1)`` counted from 0, linear between
neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.operators.materialize import checkpointed

DENSE_LIMIT = 1_000_000
SMALL_SELECT = 2_000_000
SELECT_RANGES = 64


def _positions(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        h = p * (n - 1)
        lo = math.floor(h)
        out.append((lo, min(n - 1, lo + 1), h - lo))
    return out


def _search(pairs: DataFrame, wanted: dict[int, set[int]], sizes: dict[int, int]) -> dict[tuple[int, int], float]:
    """Values at 0-based ascending positions of several groups at once, by (group, position).

    ``pairs`` has a group ``_k`` and a non-null value ``_v`` per row. Groups
    too large to sort are cut at some of their own values. Those values form
    ranges of their own, so a search ends however often one value occurs.
    """
    if not wanted:
        return {}
    if max(sizes.values()) <= SMALL_SELECT:
        places = F.create_map(*[F.lit(x) for k, at in wanted.items() for x in (k, sorted(at))])
        counted = pairs.groupBy("_k", "_v").agg(F.count("*").alias("_c"))
        end = F.sum("_c").over(Window.partitionBy("_k").orderBy("_v"))
        hit = F.filter(F.element_at(places, F.col("_k")), lambda p: (p >= F.col("_end") - F.col("_c")) & (p < F.col("_end")))
        rows = counted.withColumn("_end", end).select("_k", "_v", F.explode(hit).alias("_p")).collect()
        return {(r["_k"], r["_p"]): r["_v"] for r in rows}
    shares = [i / SELECT_RANGES for i in range(1, SELECT_RANGES)]
    cuts = pairs.groupBy("_k").agg(F.array_distinct(F.percentile_approx("_v", shares)).alias("_cuts"))
    value = F.col("_v")
    place = 2 * F.size(F.filter("_cuts", lambda c: c < value)) + F.array_contains("_cuts", value).cast("int")
    # Stored, as a later pass may choose other approximate cuts.
    ranged = pairs.join(F.broadcast(checkpointed(cuts)), "_k").select("_k", place.alias("_r"), "_v")
    ranges = ranged.groupBy("_k", "_r").agg(F.count("*").alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).collect()
    found, inside, starts = {}, {}, dict.fromkeys(wanted, 0)
    for r in sorted(ranges, key=lambda r: (r["_k"], r["_r"])):
        k, start = r["_k"], starts[r["_k"]]
        starts[k] += r["_c"]
        here = {p for p in wanted[k] if start <= p < start + r["_c"]}
        if r["_lo"] == r["_hi"]:
            found |= {(k, p): r["_lo"] for p in here}
        elif here:
            inside[k, r["_r"]] = (start, r["_c"], {p - start for p in here})
    if not inside:
        return found
    groups = list(inside)
    number = F.create_map(*[F.lit(x) for i, (k, r) in enumerate(groups) for x in (2 * SELECT_RANGES * k + r, i)])
    rest = ranged.select(F.try_element_at(number, 2 * SELECT_RANGES * F.col("_k") + F.col("_r")).alias("_k"), "_v").where(F.col("_k").isNotNull())
    deeper = _search(rest, {i: inside[g][2] for i, g in enumerate(groups)}, {i: inside[g][1] for i, g in enumerate(groups)})
    return found | {(groups[i][0], p + inside[groups[i]][0]): v for (i, p), v in deeper.items()}


def _values_at(df: DataFrame, column: str, positions: set[int], n: int) -> dict[int, float]:
    """Values at 0-based ascending positions among the non-null ``column``."""
    pairs = df.select(F.lit(0).alias("_k"), F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    return {p: v for (_, p), v in _search(pairs, {0: positions}, {0: n}).items()}


def exact_percentiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                      dense_limit: int = DENSE_LIMIT, strategy: str = "auto",
                      sizes: dict[str, tuple[int, int]] | None = None) -> dict[str, list[float | None]]:
    """Exact percentiles of several numeric columns, as Python floats.

    Returns ``{column: [value per prob]}``; a column without non-null values
    gives ``None``s. ``strategy`` is ``auto``, ``dense`` (Spark's
    ``percentile``) or ``select`` (distributed selection). ``sizes`` may pass
    in each column's (non-null count, approximate distinct count) when an
    earlier pass already measured them.
    """
    columns = list(columns)
    if sizes is not None and all(c in sizes for c in columns):
        sized = {f"n_{i}": sizes[c][0] for i, c in enumerate(columns)}
        sized.update({f"d_{i}": sizes[c][1] for i, c in enumerate(columns)})
    else:
        sized = df.agg(*[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)],
                       *[F.approx_count_distinct(c).alias(f"d_{i}") for i, c in enumerate(columns)]
                       ).first()
    result: dict[str, list[float | None]] = {}
    dense, wide, sizes_of = [], {}, {}
    for i, c in enumerate(columns):
        n = sized[f"n_{i}"]
        if n == 0:
            result[c] = [None] * len(probs)
        elif strategy == "dense" or (strategy == "auto" and sized[f"d_{i}"] <= dense_limit):
            dense.append(c)
        else:
            wide[i], sizes_of[i] = _positions(n, probs), n
    if wide:
        pairs = df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_k"), F.col(columns[i]).cast("double").alias("_v")) for i in wide]))).where(F.col("_v").isNotNull())
        found = _search(pairs, {i: {p for lo, hi, _ in pos for p in (lo, hi)} for i, pos in wide.items()}, sizes_of)
        for i, pos in wide.items():
            ends = [(found[i, lo], found[i, hi], frac) for lo, hi, frac in pos]
            result[columns[i]] = [a + (b - a) * frac if frac else a for a, b, frac in ends]
    if dense:
        row = df.agg(*[F.percentile(F.col(c).cast("double"), list(probs)).alias(f"p_{i}")
                       for i, c in enumerate(dense)]).first()
        for i, c in enumerate(dense):
            result[c] = [float(v) for v in row[f"p_{i}"]]
    return result


def value_at_position(df: DataFrame, column: str, position: int, n: int | None = None):
    """The value at 0-based ascending ``position`` among non-null ``column``.

    Returned with its Spark type (a decimal stays a decimal), so it can be
    compared exactly with the column.
    """
    if n is None:
        n = df.where(F.col(column).isNotNull()).count()
    if not 0 <= position < n:
        raise IndexError(f"position {position} outside 0..{n - 1}")
    return _values_at(df, column, {position}, n)[position]
