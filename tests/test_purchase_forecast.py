"""Purchase forecasts: complete, blind to the test period, and better than one rate for everyone."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyroll.plans.purchase_forecast import export_purchase_forecast, purchase_forecast
from tallyroll.sources import tables


def test_forecast_beats_one_rate_for_everyone(spark, data_root, scratch):
    lines = tables.order_lines(spark, os.path.join(data_root, "sf0.1"))
    path = os.path.join(scratch, "purchases")
    rows = export_purchase_forecast(lines, path).toPandas()
    error = spark.read.parquet(f"{path}/error").first()
    assert not rows.duplicated(["part", "customer_id"]).any() and rows.p_buy.between(0, 1).all()
    cut = lines.agg(F.max("order_date")).first()[0] - dt.timedelta(days=90)
    ids = lambda df: {r[0] for r in df.select("customer_id").distinct().collect()}
    before, after = ids(lines.where(F.col("order_date") <= F.lit(cut))), ids(lines.where(F.col("order_date") > F.lit(cut)))
    test, future = rows[rows.part == "test"], rows[rows.part == "future"]
    assert set(test.customer_id) == before and set(test[test.bought == True].customer_id) == before & after
    assert set(future.customer_id) == before | after and future.bought.isna().all()
    assert error["squared_error"] < 0.97 * error["squared_error_of_share"]
    assert abs(error["forecast_share"] - error["bought_share"]) < 0.03


def test_lines_after_the_cut_off_do_not_change_test_forecasts(spark, sf_dir):
    lines = tables.order_lines(spark, sf_dir)
    last = lines.agg(F.max("order_date")).first()[0]
    late = F.col("order_date") > F.lit(last - dt.timedelta(days=90))
    changed = lines.where(~late | (F.col("order_date") == F.lit(last)) | F.col("customer_id").endswith("7"))
    get = lambda df, part: {r["customer_id"]: r["p_buy"] for r in purchase_forecast(df).where(F.col("part") == part).collect()}
    assert get(lines, "test") == get(changed, "test")
    assert get(lines, "future") != get(changed, "future")


def test_odd_short_and_empty_tables(spark, odd_dir):
    lines = tables.order_lines(spark, odd_dir)
    assert purchase_forecast(lines).where("p_buy IS NULL OR isnan(p_buy) OR p_buy NOT BETWEEN 0 AND 1").isEmpty()
    first = lines.agg(F.min("order_date")).first()[0]
    one = lines.limit(1)
    for days, parts in ((0, {"future"}), (179, {"future"}), (180, {"test", "future"})):
        some = one.withColumn("order_date", F.lit(first)).union(one.withColumn("order_date", F.lit(first + dt.timedelta(days=days))))
        rows = purchase_forecast(some).collect()
        assert {r["part"] for r in rows} == parts and all(0 < r["p_buy"] < 1 for r in rows)
    assert purchase_forecast(lines.limit(0)).count() == 0
