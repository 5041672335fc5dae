"""Segments per month: equal to a fresh scoring of the lines known by then, and blind to later ones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tallyroll.plans.segment_history import SEGMENT_HISTORY_SQL, segment_history
from tallyroll.sources import tables
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "sf_dir"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(segment_history(tables.order_lines(spark, path)), path, SEGMENT_HISTORY_SQL)


def test_gaps_late_lines_and_empty_tables(spark, small_dir):
    """Made-up orders: one customer pauses for months in which nobody buys; one order has lines in two months."""
    line = tables.order_lines(spark, small_dir).limit(1).drop("customer_id", "order_id", "order_date", "sales")
    made = spark.createDataFrame([
        ("a", "1", dt.date(2024, 1, 31), 5.0), ("a", "1", dt.date(2024, 2, 1), 5.0), ("b", "2", dt.date(2024, 2, 29), 90.0),
        ("a", "3", dt.date(2024, 6, 1), 1.0), ("c", "4", None, 1.0)], "customer_id string, order_id string, order_date date, sales double")
    lines = made.withColumn("sales", F.col("sales").cast("decimal(18,2)")).crossJoin(line)
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in segment_history(lines).collect()}
    assert set(rows) == {(f"2024-0{m}", "a") for m in range(1, 7)} | {(f"2024-0{m}", "b") for m in range(2, 7)}
    assert rows["2024-03", "a"][:2] == rows["2024-05", "a"][:2] and rows["2024-01", "a"][2] is None
    early = {tuple(r)[:2]: tuple(r)[2:] for r in segment_history(lines.where("order_date < '2024-06-01'")).collect()}
    assert early and all(rows[k] == v for k, v in early.items())
    assert segment_history(lines.limit(0)).count() == 0


def _made_lines(spark, rows):
    """Made-up order lines with only the columns that the history reads."""
    return spark.createDataFrame(rows, "customer_id string, order_id string, order_date date, sales double").withColumn(
        "sales", F.col("sales").cast("decimal(18,2)"))


def test_lines_without_customer_order_or_sales(spark):
    lines = _made_lines(spark, [
        (None, "1", dt.date(2024, 1, 5), 7.0), (None, "2", dt.date(2024, 3, 5), 9.0), ("a", None, dt.date(2024, 1, 9), 5.0),
        ("a", None, dt.date(2024, 2, 9), 5.0), ("b", "3", dt.date(2024, 2, 1), None), ("b", "3", dt.date(2024, 2, 1), None),
        ("c", "4", dt.date(2024, 2, 3), 50.0), ("d", "5", dt.date(2024, 3, 3), 60.0)])
    rows = {(r["month"], r["customer_id"]): r for r in segment_history(lines).collect()}
    assert {k: r["rfm_score"] for k, r in rows.items()} == {
        ("2024-01", None): 7, ("2024-01", "a"): 11,
        ("2024-02", None): 3, ("2024-02", "a"): 10, ("2024-02", "b"): 7, ("2024-02", "c"): 14,
        ("2024-03", None): 12, ("2024-03", "a"): 5, ("2024-03", "b"): 4, ("2024-03", "c"): 9, ("2024-03", "d"): 13}
    months = ["2024-01", "2024-02", "2024-03"]
    for (month, customer), row in rows.items():
        before = rows.get((months[months.index(month) - 1], customer)) if month != months[0] else None
        assert row["previous_segment"] == (before and before["segment"])
