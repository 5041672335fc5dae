import math
import random

import numpy as np
import pytest
from tallyroll.operators.quantiles import exact_percentiles, value_at_position
import tallyroll.operators.quantiles as Q


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of the rows share one hot value
        v = 100 if i % 3 == 0 else rnd.randint(0, 400)
        rows.append((f"id{i:05d}", v))
    return rows


@pytest.mark.parametrize("strategy", ["dense", "select"])
def test_exact_percentiles_match_numpy(spark, strategy, monkeypatch):
    monkeypatch.setattr(Q, "SMALL_SELECT", 200)
    rows = [(float(v),) for _, v in _skewed_rows()] + [(None,)]
    df = spark.createDataFrame(rows, "x double")
    got = exact_percentiles(df, ["x"], [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0], strategy=strategy)["x"]
    data = np.array([r[0] for r in rows if r[0] is not None])
    for g, p in zip(got, [0, 20, 25, 50, 75, 80, 100]):
        assert math.isclose(g, np.percentile(data, p), rel_tol=1e-12)


def test_value_at_position_select_path(spark, monkeypatch):
    monkeypatch.setattr(Q, "SMALL_SELECT", 100)
    rows = _skewed_rows(2000)
    df = spark.createDataFrame(rows, "id string, v int")
    values = sorted(v for _, v in rows)
    for pos in (0, 1, 999, 1500, 1999):
        assert value_at_position(df, "v", pos) == values[pos]


def test_percentiles_of_empty_column(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_percentiles(df, ["x"], [0.5]) == {"x": [None]}


def test_wide_columns_share_their_passes(spark, monkeypatch):
    monkeypatch.setattr(Q, "SMALL_SELECT", 100)
    n, columns = 5_000, {"a": "id * 7919 % 5000", "b": "if(id % 3 = 0, 5, id)", "c": "if(id % 10 = 0, null, -id / 8)", "d": "if(id < 2, id, null)", "e": "null"}
    df = spark.range(n).selectExpr(*[f"cast({x} as double) as {c}" for c, x in columns.items()])
    rows, probs = df.toPandas(), [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    searches, search = [], Q._search
    monkeypatch.setattr(Q, "_search", lambda *args: searches.append(1) or search(*args))
    got = exact_percentiles(df, list(columns), probs, strategy="select")
    shared = len(searches)
    for c in "abcd":
        assert got[c] == pytest.approx(rows[c].quantile(probs).tolist())
    assert got["e"] == [None] * len(probs)
    searches.clear()
    exact_percentiles(df, ["a"], probs, strategy="select")
    assert shared == len(searches)
