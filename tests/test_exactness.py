"""Exact rounding, exact percentiles under heavy repeats, and running sales by group."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tallyroll.functions.measures import rounded_ratio
from tallyroll.operators import quantiles
from tallyroll.plans import star as star_schema
from tallyroll.sources import tables


def test_ratios_round_exact_ties_away_from_zero(spark):
    pairs = [("192121.11", 18), ("-192121.11", 18), ("0.01", 2), ("1.00", 3), ("5.00", 0)]
    rows = spark.createDataFrame([(Decimal(p), n) for p, n in pairs], "p decimal(18,2), n long")
    got = [r[0] for r in rows.select(rounded_ratio("p", "n")).collect()]

    def expected(p, n):
        cents = Fraction(p) * 100 / n
        whole = int(abs(cents) + Fraction(1, 2))
        return float(Decimal(whole if cents > 0 else -whole) / 100)
    assert got == [expected(p, n) if n else None for p, n in pairs]
    assert Decimal("10673.395").quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal(str(got[0]))


def test_percentile_search_ends_on_one_frequent_value(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SMALL_SELECT", 100)
    rows = spark.range(20_000).select(F.when(F.col("id") == 7, 1.0).when(F.col("id") < 19_990, 5.0).otherwise(F.col("id") * 1.0).alias("v"))
    assert quantiles._values_at(rows, "v", {0, 1, 10_000, 19_999}, 20_000) == {0: 1.0, 1: 5.0, 10_000: 5.0, 19_999: 19_999.0}


def test_running_sales_by_region_add_up(spark, small_dir):
    star = star_schema.build_star(tables.order_lines(spark, small_dir))
    for measure, key, value in ((star_schema.sales_mtd, "date", "sales_mtd"), (star_schema.sales_rolling_3m, "year_month", "sales_rolling_3m")):
        whole = {r[key]: r[value] for r in measure(star).collect()}
        parts = measure(star, by=["region"])
        assert parts.columns == ["region", key, value]
        summed = {r[key]: r["s"] for r in parts.groupBy(key).agg(F.sum(value).alias("s")).collect()}
        assert whole.keys() == summed.keys() and all(abs(whole[k] - summed[k]) < 1e-4 for k in whole)
