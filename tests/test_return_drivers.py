"""Adjusted return rates: the fit solves its own equations, and each factor stands apart from the others."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyroll.plans.return_drivers import FACTORS, chance, fit_effects, return_drivers
from tallyroll.sources import tables


def test_fit_leaves_no_level_with_an_unexplained_rest():
    rng = np.random.default_rng(5)
    code = rng.integers(0, 4, (60, 2))
    design = np.hstack([np.eye(4)[code[:, 0]], np.eye(4)[code[:, 1]]])
    n = rng.integers(1, 500, 60).astype(float)
    hits = rng.binomial(n.astype(int), chance(design @ rng.normal(0, 1, 8))).astype(float)
    p = chance(design @ fit_effects(design, n, hits))
    assert np.abs(design.T @ (hits - n * p)).max() < 1e-6


def test_levels_add_up(spark, sf_dir):
    lines = tables.order_lines(spark, sf_dir)
    rows = return_drivers(lines).toPandas()
    assert not rows.duplicated(["factor", "level"]).any()
    total, returned = lines.count(), lines.where("returned = 'Yes'").count()
    sums = rows.groupby("factor")[["lines", "returned_lines"]].sum()
    assert set(sums.index) == set(FACTORS) and (sums["lines"] == total).all() and (sums["returned_lines"] == returned).all()
    assert rows.adjusted_rate_pct.between(0, 100).all()


def test_a_confounded_factor_is_separated(spark, sf_dir):
    """Made-up returns: only the category matters, but one category is mostly shipped in one way."""
    lines = tables.order_lines(spark, sf_dir).limit(1).drop("category", "shipping_mode", "returned")
    made = spark.range(12_000).select(
        F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("category"),
        F.when((F.col("id") % 2 == 0) == (F.col("id") % 12 < 10), "slow").otherwise("fast").alias("shipping_mode"),
        F.when(F.floor(F.col("id") / 12) % 10 < F.when(F.col("id") % 2 == 0, 4).otherwise(1), "Yes").otherwise("No").alias("returned"))
    rows = return_drivers(made.crossJoin(lines)).toPandas().set_index(["factor", "level"])
    modes = rows.loc["shipping_mode"]
    assert modes.return_rate_pct.max() - modes.return_rate_pct.min() > 10
    assert modes.adjusted_rate_pct.values == pytest.approx([25, 25], abs=1e-6)
    assert rows.loc[("category", "A"), "adjusted_rate_pct"] == pytest.approx(40)
    single = rows.loc["discount_band"]
    assert single.adjusted_rate_pct.values == pytest.approx([25]) and single.return_rate_pct.values == pytest.approx([25])


def test_levels_without_returns_and_empty_tables(spark, sf_dir):
    lines = tables.order_lines(spark, sf_dir)
    kept = lines.withColumn("returned", F.when(F.col("category") == lines.first()["category"], "No").otherwise(F.col("returned")))
    rows = return_drivers(kept).toPandas()
    none = rows[rows.returned_lines == 0]
    assert len(none) == 1 and (none.adjusted_rate_pct == 0).all()
    assert return_drivers(lines.limit(0)).count() == 0
