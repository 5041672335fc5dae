"""Forecast each customer's chance to buy again, and back-test the model.

Time is cut into periods of 90 days, counted back from the last order. Each
period start in the past serves as an example: what was known of the customers
then, and who bought in the period after it. A logistic regression learns from
the periods of the year before the forecast. Customers alike in what it looks
at are counted together in Spark, so it is fitted to a small table of counts
however many customers there are, and applied as a Spark expression.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.plans.return_drivers import fit_effects
from tallyroll.session import output_root
from tallyroll.sources import tables
from tallyroll.sources.files import write_table

HORIZON = 90
SEASONS = 4
FEATURES = ["recent_orders", "yearly_orders", "idle", "new"]
FORECAST_SCHEMA = "part string, customer_id string, bought boolean, p_buy double"


def order_periods(lines: DataFrame, horizon: int) -> DataFrame:
    """Each customer's orders per period as an array; period 0 ends with the table's last order date."""
    last = lines.select(F.max("order_date")).scalar()
    period = F.floor(F.datediff(last, "order_date") / horizon).cast("int")
    orders = lines.groupBy("customer_id", "order_id", period.alias("period")).agg(F.lit(1).alias("one"))
    return orders.groupBy("customer_id", "period").agg(F.count("*").alias("orders")).groupBy("customer_id").agg(
        F.collect_list(F.struct("period", "orders")).alias("bought_in"))


def known_customers(periods: DataFrame, cuts: int, age: int) -> DataFrame:
    """What was known of every customer at each of the last ``cuts`` period ends, and whether they bought in the period after.

    ``cut`` is the number of periods between that moment and the table's end,
    ``age`` the table's number of periods. All orders so far count per year of
    the table, so that a longer history alone doesn't raise them. Order counts
    enter as logarithms with one decimal.
    """
    def total(first: Column | int, end: Column | None = None) -> Column:
        inside = F.filter("bought_in", lambda p: (p["period"] >= first) & (F.lit(True) if end is None else p["period"] < end))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda n, p: n + p["orders"])

    cut = F.col("cut")
    size = lambda n: F.round(F.log2(1 + n), 1)
    seen = F.filter(F.transform("bought_in", lambda p: p["period"]), lambda p: p >= cut)
    at = periods.withColumn("cut", F.explode(F.array(*[F.lit(i) for i in range(cuts)]))).withColumn("seen", seen)
    return at.where(F.size("seen") > 0).select(
        "customer_id", "cut", size(total(cut, cut + SEASONS)).alias("recent_orders"), size(total(cut) * SEASONS / (age - cut)).alias("yearly_orders"),
        F.least(F.array_min("seen") - cut, F.lit(SEASONS)).cast("double").alias("idle"),
        (F.array_max("seen") == cut).cast("double").alias("new"),
        F.when(cut > 0, total(cut - 1, cut) > 0).alias("bought"))


def learn(examples: pd.DataFrame) -> tuple[float, np.ndarray]:
    """Intercept and effects for the forecast that follows the periods in ``examples``.

    Every period has a level of its own. The forecast takes that of the same
    season a year before, or of the latest period while there is no full year.
    One customer who buys at the overall rate is added to each group, so that
    few examples don't give certainty. Without examples every chance is even.
    """
    if examples.empty:
        return 0.0, np.zeros(len(FEATURES))
    cuts = sorted(examples["cut"].unique())
    level = np.column_stack([examples["cut"] == c for c in cuts]).astype(float)
    n, hits = examples["customers"].to_numpy(float), examples["buyers"].to_numpy(float)
    rate = (hits.sum() + 0.5) / (n.sum() + 1)
    effects = fit_effects(np.hstack([level, examples[FEATURES].to_numpy(float)]), n + 1, hits + rate)
    return effects[len(cuts) - 1 if len(cuts) == SEASONS else 0], effects[len(cuts):]


def purchase_forecast(lines: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Chance that each customer buys within ``horizon`` days after the table's end (part ``future``) and after the day ``horizon`` before it (``test``).

    Test forecasts are made from lines up to their own cut-off. A table whose
    first and last order lie less than twice the horizon apart has no test;
    lines without a date don't count.
    """
    spark, lines = lines.sparkSession, lines.where(F.col("order_date").isNotNull())
    span = lines.select(F.datediff(F.max("order_date"), F.min("order_date"))).first()[0]
    if span is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    age = span // horizon + 1
    known = known_customers(order_periods(lines, horizon), min(SEASONS + 2, age), age)
    counts = known.where("cut > 0").groupBy("cut", *FEATURES).agg(
        F.count("*").alias("customers"), F.count_if("bought").alias("buyers")).toPandas().sort_values(["cut", *FEATURES])
    parts = {0: "future"} | ({1: "test"} if span >= 2 * horizon else {})
    chance = F.lit(None).cast("double")
    for cut in parts:
        start, effects = learn(counts[counts["cut"].between(cut + 1, cut + SEASONS)])
        score = sum((F.lit(float(e)) * F.col(f) for e, f in zip(effects, FEATURES)), F.lit(float(start)))
        chance = F.when(F.col("cut") == cut, 1 / (1 + F.exp(-score))).otherwise(chance)
    name = F.when(F.col("cut") == 0, "future").otherwise("test")
    return known.where(F.col("cut").isin(list(parts))).select(name.alias("part"), "customer_id", "bought", chance.alias("p_buy"))


def backtest_error(forecasts: DataFrame) -> DataFrame:
    """Mean squared error over the test customers, beside that of giving everyone the share who bought."""
    bought = F.col("bought").cast("double")
    return forecasts.where("part = 'test'").agg(
        F.count("*").alias("customers"), F.avg(bought).alias("bought_share"), F.avg("p_buy").alias("forecast_share"),
        F.avg((F.col("p_buy") - bought) ** 2).alias("squared_error"), F.var_pop(bought).alias("squared_error_of_share"))


def export_purchase_forecast(lines: DataFrame, path: str, horizon: int = HORIZON) -> DataFrame:
    """Write the forecasts and the back-test error, replacing earlier output; returns the forecasts."""
    root, spark = path.rstrip("/"), lines.sparkSession
    write_table(purchase_forecast(lines, horizon), f"{root}/forecasts")
    forecasts = spark.read.parquet(f"{root}/forecasts")
    write_table(backtest_error(forecasts), f"{root}/error")
    return forecasts


def customer_purchase_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_purchase_forecast(tables.order_lines(spark, folder), f"{output_root(spark)}/purchase_forecast")
