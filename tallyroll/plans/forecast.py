"""Forecast daily sales of every region and category, and back-test the model.

Each series gets a seasonal model of its own: level, trend, weekday and time
of year, fitted by ridge regression. How far the model may follow the data is
chosen by generalised cross-validation on the training days alone, so a series
of mere noise is forecast by its mean. Series are trained side by side as
groups of at most one row a day.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.session import output_root
from tallyroll.sources import tables
from tallyroll.sources.files import write_table

HORIZON = 90
SERIES = ["region", "category"]
FORECAST_SCHEMA = "region string, category string, ds date, part string, y double, yhat double"
YEAR = 365.25
PENALTIES = np.logspace(-3, 6, 37)


def seasonal_features(days: np.ndarray, trained: int) -> np.ndarray:
    """Weekday, and given two seasons to learn from, trend and three waves a year. ``days`` count from a Monday."""
    columns = [days % 7 == i for i in range(7)]
    if trained >= YEAR:
        columns += [days / YEAR]
        columns += [wave(2 * np.pi * k * days / YEAR) for k in (1, 2, 3) for wave in (np.sin, np.cos)]
    return np.column_stack(columns).astype(float)


def seasonal_forecast(y: np.ndarray, first: int, ahead: int) -> np.ndarray:
    """The ``ahead`` days after the series ``y``, whose first day is ``first``; never negative."""
    features = seasonal_features(np.arange(first, first + len(y) + ahead), len(y))
    known, mean = features[:len(y)], y.mean()
    middle, spread = known.mean(axis=0), known.std(axis=0)
    features = (features - middle) / np.where(spread > 0, spread, 1)
    u, s, v = np.linalg.svd(features[:len(y)], full_matrices=False)
    part, rest = u.T @ (y - mean), ((y - mean) ** 2).sum()

    def error(penalty: float) -> float:
        shrink = s ** 2 / (s ** 2 + penalty)
        return (rest - ((1 - (1 - shrink) ** 2) * part ** 2).sum()) / (len(y) - 1 - shrink.sum()) ** 2

    penalty = min(PENALTIES, key=error)
    return np.maximum(mean + features[len(y):] @ (v.T @ (s / (s ** 2 + penalty) * part)), 0)


def sales_forecast(lines: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts for the last ``horizon`` days of the table (part ``test``) and for those after it (``future``).

    There is one series for each region and category, 0 on days without lines.
    Test forecasts are made from the days before the test. A table that spans
    less than twice the horizon has no test; lines without a date don't count.
    """
    lines = lines.where(F.col("order_date").isNotNull())
    bounds = lines.agg(F.min("order_date").cast("date").alias("low"), F.max("order_date").cast("date").alias("high")).first()
    if bounds["low"] is None:
        return lines.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    low, n = bounds["low"], (bounds["high"] - bounds["low"]).days + 1
    daily = lines.groupBy(*SERIES, F.datediff("order_date", F.lit(low)).alias("day")).agg(F.sum("sales").cast("double").alias("y"))

    def forecast(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        y = np.zeros(n)
        y[rows["day"]] = rows["y"]
        parts = [("future", n, np.full(horizon, np.nan), y)]
        if n >= 2 * horizon:
            parts.insert(0, ("test", n - horizon, y[n - horizon:], y[:n - horizon]))
        return pd.concat([pd.DataFrame({
            "region": key[0], "category": key[1], "ds": [low + dt.timedelta(days=start + i) for i in range(horizon)],
            "part": part, "y": actual, "yhat": seasonal_forecast(known, low.weekday(), horizon)}) for part, start, actual, known in parts])

    out = daily.groupBy(*SERIES).applyInPandas(forecast, FORECAST_SCHEMA)
    return out.withColumn("y", F.when(F.col("part") == "test", F.col("y")))


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Each series' error over its test days: root mean square, mean absolute, and the bias."""
    off = F.col("yhat") - F.col("y")
    return forecasts.where("part = 'test'").groupBy(*SERIES).agg(
        F.count("*").alias("days"), F.sqrt(F.avg(off * off)).alias("rmse"), F.avg(F.abs(off)).alias("mae"), F.avg(off).alias("bias"))


def export_sales_forecast(lines: DataFrame, path: str, horizon: int = HORIZON) -> DataFrame:
    """Write the forecasts and each series' back-test error, replacing earlier output; returns the forecasts."""
    root, spark = path.rstrip("/"), lines.sparkSession
    write_table(sales_forecast(lines, horizon), f"{root}/forecasts")
    forecasts = spark.read.parquet(f"{root}/forecasts")
    write_table(backtest_errors(forecasts).coalesce(1), f"{root}/errors")
    return forecasts.orderBy(*SERIES, "ds")


def sales_forecast_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_sales_forecast(tables.order_lines(spark, folder), f"{output_root(spark)}/sales_forecast")
