import pandas as pd
import pytest

from tallyroll.plans import star as star_schema
from tallyroll.sources import tables
from tests.oracle import assert_same, duck

CASES = [
    (lambda st, l: star_schema.dim_customer(l), star_schema.DIM_CUSTOMER_SQL, "dim_customer"),
    (lambda st, l: star_schema.dim_product(l), star_schema.DIM_PRODUCT_SQL, "dim_product"),
    (lambda st, l: star_schema.dim_date(l), star_schema.DIM_DATE_SQL, "dim_date"),
    (lambda st, l: star_schema.fact_sales(l), star_schema.FACT_SALES_SQL, "fact_sales"),
    (lambda st, l: star_schema.core_measures(st), star_schema.SLICED_CORE_MEASURES_SQL, "core_measures"),
    (lambda st, l: star_schema.order_return_rate(st), star_schema.ORDER_RETURN_RATE_SQL, "order_return_rate"),
    (lambda st, l: star_schema.repeat_customers(st), star_schema.REPEAT_CUSTOMERS_IN_SLICE_SQL, "repeat_customers"),
    (lambda st, l: star_schema.sales_yoy(st), star_schema.SALES_YOY_SQL, "sales_yoy"),
    (lambda st, l: star_schema.sales_mtd(st), star_schema.SALES_MTD_SQL, "sales_mtd"),
    (lambda st, l: star_schema.sales_rolling_3m(st), star_schema.SALES_ROLLING_3M_SQL, "sales_rolling_3m"),
    (lambda st, l: star_schema.rank_products(st), star_schema.PRODUCT_SALES_RANK_SQL, "rank_products"),
    (lambda st, l: star_schema.sales_lost_to_returns(st), star_schema.SALES_LOST_TO_RETURNS_SQL, "sales_lost"),
    (lambda st, l: star_schema.category_drilldown(st), star_schema.CATEGORY_DRILLDOWN_SQL, "category_drilldown"),
    (lambda st, l: star_schema.bottom_products_by_orders(st), star_schema.BOTTOM_PRODUCTS_BY_ORDERS_SQL, "bottom_by_orders"),
    (lambda st, l: star_schema.sales_by_dimension(st), star_schema.SALES_BY_DIMENSION_SQL, "sales_by_dimension"),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("build,sql,name", CASES, ids=[c[2] for c in CASES])
def test_star_matches_sql(spark, request, folder, build, sql, name):
    d = request.getfixturevalue(folder)
    lines = tables.order_lines(spark, d)
    assert_same(build(star_schema.build_star(lines), lines), d, sql)


def _brute(folder):
    _, rows = duck(folder, "SELECT * FROM order_lines")
    cols, _ = duck(folder, "SELECT * FROM order_lines LIMIT 0")
    lines = pd.DataFrame(rows, columns=cols)
    lines["order_date"] = pd.to_datetime(lines["order_date"])
    first = lines.sort_values(["order_date", "order_id", "customer_name", "customer_segment", "gender", "age",
                               "city", "state", "region"]).drop_duplicates("customer_id")
    return lines, first.set_index("customer_id")


def test_sliced_measures_against_pandas(spark, sf_dir):
    filters = {"customer_segment": ["Consumer", "Corporate"], "payment_method": ["UPI"], "year": [2024],
               "quarter": ["Q4"]}
    st = star_schema.build_star(tables.order_lines(spark, sf_dir))
    got = {r["region"]: r for r in star_schema.core_measures(st, ["region"], filters).collect()}
    lines, cust = _brute(sf_dir)
    lines = lines.join(cust[["customer_segment", "region"]], on="customer_id", rsuffix="_dim")
    keep = lines[lines["customer_segment_dim"].isin(filters["customer_segment"])
                 & lines["payment_method"].isin(["UPI"]) & (lines["order_date"].dt.year == 2024)
                 & (lines["order_date"].dt.quarter == 4)]
    for region, g in keep.groupby("region_dim"):
        r = got[region]
        assert r["total_orders"] == g["order_id"].nunique()
        assert r["total_customers"] == g["customer_id"].nunique()
        assert abs(r["total_sales"] - float(g["sales"].sum())) < 1e-6
    assert set(got) == set(keep["region_dim"])


def test_rank_ignores_name_filter(spark, sf_dir):
    st = star_schema.build_star(tables.order_lines(spark, sf_dir))
    full = star_schema.rank_products(st).collect()
    pick = [full[3]["product_name"], full[0]["product_name"]]
    sub = star_schema.rank_products(st, {"product_name": pick}).collect()
    assert [(r["product_name"], r["sales_rank"]) for r in sub] == \
        [(r["product_name"], r["sales_rank"]) for r in full if r["product_name"] in pick]


def test_write_star_round_trip(spark, sf_dir, scratch):
    import os
    lines = tables.order_lines(spark, sf_dir)
    out = os.path.join(scratch, "star")
    for _ in range(2):
        written = star_schema.write_star(star_schema.build_star(lines), out)
    assert written.fact.count() == lines.count()
    assert written.customers.count() == lines.select("customer_id").distinct().count()


def test_date_filters_apply_after_time_intelligence(spark, sf_dir):
    st = star_schema.build_star(tables.order_lines(spark, sf_dir))
    full = {r["year_month"]: r["sales_rolling_3m"] for r in star_schema.sales_rolling_3m(st).collect()}
    only = {r["year_month"]: r["sales_rolling_3m"] for r in star_schema.sales_rolling_3m(st, {"year": [2024]}).collect()}
    assert set(only) == {m for m in full if m.startswith("2024")}
    assert only["2024-01"] == full["2024-01"]
    mtd = star_schema.sales_mtd(st, {"year": [2025], "quarter": ["Q2"]}).collect()
    assert {r["date"].month for r in mtd} == {4, 5, 6}
    yoy = {r["period"]: r for r in star_schema.sales_yoy(st, "month", filters={"year": [2024]}).collect()}
    all_yoy = {r["period"]: r for r in star_schema.sales_yoy(st, "month").collect()}
    assert yoy["2024-03"]["prior_sales"] == all_yoy["2024-03"]["prior_sales"] > 0


@pytest.mark.parametrize("grain", ["quarter", "year"])
def test_yoy_grains_against_pandas(spark, sf_dir, grain):
    st = star_schema.build_star(tables.order_lines(spark, sf_dir))
    got = {r["period"]: r for r in star_schema.sales_yoy(st, grain).collect()}
    lines, _ = _brute(sf_dir)
    lines["y"] = lines["order_date"].dt.year
    lines["q"] = lines["order_date"].dt.quarter
    keys = ["y", "q"] if grain == "quarter" else ["y"]
    sums = lines.groupby(keys)["sales"].sum()
    for key, total in sums.items():
        key = key if isinstance(key, tuple) else (key,)
        period = f"{key[0]}-Q{key[1]}" if grain == "quarter" else str(key[0])
        prior_key = (key[0] - 1,) + key[1:]
        prior = float(sums.get(prior_key if len(prior_key) > 1 else prior_key[0], 0))
        r = got[period]
        assert abs(r["sales"] - float(total)) < 1e-6 and abs(r["prior_sales"] - prior) < 1e-6
        expected = (float(total) - prior) / prior if prior else 0.0
        assert abs(r["sales_yoy"] - expected) < 1e-9
