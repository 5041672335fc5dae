import numpy as np

from tallyroll.plans import approximate
from tallyroll.sources import tables
from tests.oracle import duck


def test_price_fences_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = approximate.approx_price_fences(tables.raw_order_lines(spark, d)).first()
    _, rows = duck(d, "SELECT unit_price FROM raw_order_lines WHERE quantity > 0 AND unit_price > 0")
    v = np.array([r[0] for r in rows])
    assert got["rows"] == len(v)
    for name, p in (("q1", 0.25), ("q3", 0.75)):
        lo, hi = np.quantile(v, p - 0.001), np.quantile(v, p + 0.001)
        assert lo <= got[name] <= hi


def test_monthly_distinct_counts_close(spark, sf_dir):
    got = {r["order_month"]: r for r in approximate.approx_monthly_distinct_counts(tables.order_lines(spark, sf_dir)).collect()}
    _, rows = duck(sf_dir, "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT order_id), "
                           "count(DISTINCT customer_id), count(*) FROM order_lines GROUP BY 1")
    assert len(got) == len(rows)
    for m, o, c, n in rows:
        r = got[m]
        assert r["lines"] == n
        for est, exact in ((r["orders"], o), (r["customers"], c)):
            if exact < 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.02 * exact
