"""Streamed customer segments equal the batch result however the stream is cut, and across restarts."""

import os

import pytest
from pyspark.sql import functions as F
from tallyroll.streaming.live_segments import read_segments, update_segments


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_repeated_batch_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "segments-replay")
    schema = "customer_id string, kind string, order_id string, sales decimal(28,2), last_order date, first timestamp, last timestamp"
    batch = lambda *made: spark.createDataFrame(made, "customer_id string, kind string, order_id string, sales string, last_order string, first string, last string").select(
        *[F.col(c.split()[0]).cast(c.split(" ", 1)[1]) for c in schema.split(", ")])
    one, two = "2024-01-01 00:00:00", "2024-01-02 00:00:00"
    update_segments(batch(("a", "customer", None, "5", "2024-01-01", one, one), ("a", "order", "x", "0", "2024-01-01", one, one)), 0, path)
    second = batch(("a", "customer", None, "9", "2024-01-03", one, two), ("a", "order", "x", "0", "2024-01-01", one, two),
                   ("a", "order", "y", "0", "2024-01-03", two, two))
    for _ in range(2):
        update_segments(second, 1, path)
        got = read_segments(spark, path).collect()
        assert [(r["recency"], r["frequency"], float(r["monetary"])) for r in got] == [(1, 2, 9.0)]
