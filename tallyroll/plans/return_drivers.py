"""What drives returns: each factor's effect on the return rate, apart from the others'.

Heavy discounts may be returned more often because they are given on other
categories. A logistic regression on all factors at once separates such
effects. Lines with the same levels are alike to it, so Spark counts them and
the model is fitted to the counts: as many rows as there are combinations of
levels, however many lines the table has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions import bands, measures
from tallyroll.sources import tables

FACTORS = ["category", "discount_band", "shipping_mode", "delivery_bucket"]
SCHEMA = "factor string, level string, lines long, returned_lines long, return_rate_pct double, adjusted_rate_pct double"


def chance(score: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -score))


def fit_effects(design: np.ndarray, n: np.ndarray, hits: np.ndarray, steps: int = 100) -> np.ndarray:
    """Maximum-likelihood effects of a logistic regression on counts, by Newton's method.

    Each row of ``design`` stands for ``n`` trials with ``hits`` successes. Its
    columns may depend on each other; of equally good effects the step of least
    length is taken. A step that makes the fit worse, by more than rounding, is
    halved.
    """
    def likelihood(effects: np.ndarray) -> float:
        score = design @ effects
        return float((hits * score - n * np.logaddexp(0, score)).sum())

    effects = np.zeros(design.shape[1])
    best = likelihood(effects)
    for _ in range(steps):
        p = chance(design @ effects)
        curve = design.T @ (design * (n * p * (1 - p))[:, None])
        step = np.linalg.lstsq(curve, design.T @ (hits - n * p), rcond=1e-12)[0]
        least = best - 1e-12 * abs(best)
        while (new := likelihood(effects + step)) < least and np.abs(step).max() > 1e-12:
            step = step / 2
        if new < least:
            break
        effects, best = effects + step, new
        if np.abs(step).max() < 1e-11:
            break
    return effects


def adjusted_rates(cells: pd.DataFrame) -> pd.DataFrame:
    """One row per factor and level from the ``lines`` and ``returned_lines`` of each combination of levels."""
    codes = {f: pd.factorize(cells[f], use_na_sentinel=False) for f in FACTORS}
    design = np.column_stack([np.eye(len(levels))[code] for code, levels in codes.values()])
    n, hits = cells["lines"].to_numpy(float), cells["returned_lines"].to_numpy(float)
    effects = fit_effects(design, n, hits)
    score, rows, at = design @ effects, [], 0
    for factor, (code, levels) in codes.items():
        own = effects[at:at + len(levels)]
        at += len(levels)
        for i, level in enumerate(levels):
            lines, returned = int(n[code == i].sum()), int(hits[code == i].sum())
            expected = 100 * float(n @ chance(score - own[code] + own[i])) / n.sum()
            if returned in (0, lines):  # its best effect is without bound
                expected = 100.0 * returned / lines
            rows.append((factor, None if pd.isna(level) else level, lines, returned, 100 * returned / lines, expected))
    return pd.DataFrame(rows, columns=["factor", "level", "lines", "returned_lines", "return_rate_pct", "adjusted_rate_pct"])


def return_drivers(lines: DataFrame) -> DataFrame:
    """Return rate of every level of four factors, as it is and adjusted for the other three.

    ``adjusted_rate_pct`` is the rate to expect if every line had this level
    and kept its other factors. A level without returned lines gets 0, one
    with only returned lines 100.
    """
    cells = (lines.select("category", bands.discount_report_band().alias("discount_band"), "shipping_mode",
                          bands.delivery_bucket().alias("delivery_bucket"), measures.is_returned().alias("back"))
             .groupBy(*FACTORS).agg(F.count("*").alias("lines"), F.count_if("back").alias("returned_lines"))).toPandas()
    if cells.empty:
        return lines.sparkSession.createDataFrame([], SCHEMA)
    order = cells.sort_values(FACTORS, ignore_index=True)
    return lines.sparkSession.createDataFrame([tuple(r) for r in adjusted_rates(order).astype(object).itertuples(index=False)], SCHEMA)


def return_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return return_drivers(tables.order_lines(spark, folder))
