"""Sales forecasts: complete, blind to the test days, and better than the mean."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from tallyroll.plans.forecast import backtest_errors, export_sales_forecast, sales_forecast, seasonal_forecast
from tallyroll.sources import tables


def test_forecast_beats_the_mean(spark, data_root, scratch):
    lines = tables.order_lines(spark, os.path.join(data_root, "sf0.1"))
    path = os.path.join(scratch, "forecast")
    rows = export_sales_forecast(lines, path).toPandas()
    low, high = lines.agg(F.min("order_date"), F.max("order_date")).first()
    series = lines.select("region", "category").distinct().count()
    assert len(rows) == 180 * series == len(rows.drop_duplicates(["region", "category", "ds"]))
    test, future = rows[rows.part == "test"], rows[rows.part == "future"]
    assert (test.ds.min(), test.ds.max()) == (high - dt.timedelta(days=89), high)
    assert (future.ds.min(), future.ds.max()) == (high + dt.timedelta(days=1), high + dt.timedelta(days=90))
    assert np.isfinite(rows.yhat).all() and (rows.yhat >= 0).all() and future.y.isna().all()
    start = test.ds.min()
    actual = lines.where(F.col("order_date") >= F.lit(start)).agg(F.sum("sales").cast("double")).first()[0]
    assert abs(test.y.sum() - actual) < 1
    means = lines.where(F.col("order_date") < F.lit(start)).groupBy("region", "category").agg(
        (F.sum("sales").cast("double") / (start - low).days).alias("mean")).toPandas()
    test = test.merge(means, on=["region", "category"])
    assert ((test.yhat - test.y) ** 2).mean() < ((test["mean"] - test.y) ** 2).mean()
    errors = spark.read.parquet(f"{path}/errors").toPandas()
    assert len(errors) == series and (errors.days == 90).all()


def test_sales_on_test_days_do_not_change_test_forecasts(spark, sf_dir):
    lines = tables.order_lines(spark, sf_dir)
    last = lines.agg(F.max("order_date")).first()[0]
    late = F.col("order_date") > F.lit(last - dt.timedelta(days=90))
    changed = lines.withColumn("sales", F.when(late, F.col("sales") * 7).otherwise(F.col("sales")).cast("decimal(18,2)"))
    get = lambda df, part: {(r["region"], r["category"], r["ds"]): r["yhat"] for r in sales_forecast(df).where(F.col("part") == part).collect()}
    assert get(lines, "test") == get(changed, "test")
    assert get(lines, "future") != get(changed, "future")


def test_short_and_empty_tables(spark, sf_dir):
    lines = tables.order_lines(spark, sf_dir)
    first = lines.agg(F.min("order_date")).first()[0]
    for days, parts in ((179, {"future"}), (180, {"test", "future"}), (1, {"future"})):
        some = lines.limit(1).withColumn("order_date", F.lit(first)).union(lines.limit(1).withColumn("order_date", F.lit(first + dt.timedelta(days=days - 1))))
        assert {r["part"] for r in sales_forecast(some).collect()} == parts
    nothing = sales_forecast(lines.limit(0))
    assert nothing.count() == 0 and backtest_errors(nothing).count() == 0


def test_weekly_pattern_is_learned():
    week = np.array([0, 10, 20, 30, 40, 50, 60.0])
    assert np.allclose(seasonal_forecast(np.tile(week, 20), 0, 14), np.tile(week, 2), atol=0.1)
