import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyroll.plans import timeseries
from tallyroll.sources import tables
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_daily_series_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(timeseries.daily_sales_series(tables.order_lines(spark, d)), d, timeseries.DAILY_SALES_SERIES_SQL, ordered=True)


def test_daily_series_gap_fill(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 10), (dt.date(2024, 1, 3), 20)],
                               "order_date date, sales int").withColumn("sales", F.col("sales").cast("decimal(18,2)"))
    rows = timeseries.daily_sales_series(df).collect()
    assert [float(r["y"]) for r in rows] == [10.0, 0.0, 20.0]
    assert [r["rolling_7d_avg"] for r in rows] == [10.0, 5.0, 10.0]
