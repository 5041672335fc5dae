"""Hand-made lines for cases the generated tables never trigger."""

import datetime as dt
from decimal import Decimal

import numpy as np

from tallyroll.functions import bands
from tallyroll.plans import customer_reports
from tallyroll.plans import sales_reports
from tallyroll.plans import star as star_schema
from tallyroll.sources.schemas import CLEAN_SCHEMA

# A clean order line made up for these tests; each case overrides a few fields.
_BASE = dict(order_id="O1", order_date=dt.date(2024, 1, 10), ship_date=dt.date(2024, 1, 12), customer_id="C1",
             customer_name="Ann Lee", customer_segment="Consumer", gender="Female", age=30, city="Vespen",
             state="Ithuri", region="North", product_id="P1", product_name="Alpha", category="Electronics",
             sub_category="Phones", brand="nexaBand", quantity=1, unit_price=Decimal("100.00"),
             discount=Decimal("0.0000"), cost_price=Decimal("60.00"), sales=Decimal("100.00"),
             profit=Decimal("40.00"), profit_margin=0.4, payment_method="UPI", shipping_mode="Standard",
             delivery_days=2, returned="No")


def lines(spark, *rows):
    out = []
    for i, over in enumerate(rows):
        row = dict(_BASE, product_id=f"P{i}")
        row.update(over)
        out.append(tuple(row[f.name] for f in CLEAN_SCHEMA.fields))
    return spark.createDataFrame(out, CLEAN_SCHEMA)


def test_age_bands(spark):
    df = spark.createDataFrame([(24,), (25,), (101,)], "age int")
    got = df.select(bands.age_feature_band().alias("f"), bands.age_report_band().alias("r")).collect()
    assert [(r["f"], r["r"]) for r in got] == [("18-24", "18-24"), ("25-34", "25-34"), (None, "55+")]


def test_discount_bands(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("0", "0.10", "0.20", "0.21")], "discount decimal(5,4)")
    got = df.select(bands.discount_report_band().alias("r"), bands.discount_feature_band().alias("f")).collect()
    assert [r["r"] for r in got] == ["No Discount", "1-10%", "11-20%", "20%+"]
    assert [r["f"] for r in got] == ["No Discount", "1-10%", "11-20%", "20%+"]


def test_order_value_and_return_rate_variants(spark):
    df = lines(spark, dict(sales=Decimal("100.00"), returned="Yes"), dict(sales=Decimal("300.00")))
    k = sales_reports.overall_kpis(df).first()
    assert k["avg_order_value"] == 400.0 and k["return_rate_pct"] == 50.0
    assert sales_reports.segment_performance(df).first()["avg_order_value"] == 200.0
    assert star_schema.order_return_rate(star_schema.build_star(df)).first()["return_rate"] == 1.0


def test_growth_over_a_missing_year(spark):
    df = lines(spark, dict(order_date=dt.date(2023, 6, 1), sales=Decimal(100)),
               dict(order_date=dt.date(2025, 6, 1), sales=Decimal(150)))
    a3 = {r["yr"]: r["yoy_growth_pct"] for r in sales_reports.yoy_growth(df).collect()}
    p9 = {r["period"]: r["sales_yoy"] for r in star_schema.sales_yoy(star_schema.build_star(df), "year").collect()}
    assert a3 == {"2023": None, "2025": 50.0} and p9["2025"] == 0.0


def test_cohorts_and_returning_sales(spark):
    df = lines(spark, dict(customer_id="X", order_id="1", order_date=dt.date(2024, 1, 3)),
               dict(customer_id="X", order_id="2", order_date=dt.date(2024, 1, 20)),
               dict(customer_id="Y", order_id="3", order_date=dt.date(2024, 1, 9)),
               dict(customer_id="Y", order_id="4", order_date=dt.date(2024, 3, 9), sales=Decimal(70)))
    c4 = customer_reports.cohort_retention(df).collect()
    assert [(r["cohort_month"], r["cohort_size"], r["retained_customers"]) for r in c4] == [("2024-01", 2, 1)]
    d10 = {r["order_month"]: r for r in customer_reports.new_vs_returning_sales(df).collect()}
    assert d10["2024-03"]["returning_customer_sales"] == 70.0 and d10["2024-01"]["returning_customer_sales"] == 0


def test_champions_include_ties_at_the_cut(spark):
    df = lines(spark, *[dict(customer_id=c, order_id=c, sales=Decimal(v)) for c, v in
                        (("A", 100), ("B", 100), ("C", 50), ("D", 10))])
    assert sorted(r["customer_id"] for r in customer_reports.champion_customers(df).collect()) == ["A", "B"]
