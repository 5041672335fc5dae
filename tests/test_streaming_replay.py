"""Replaying a micro-batch (as after a crash before commit) changes nothing."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyroll.sources import tables
from tallyroll.sources.files import ORDER_COLUMNS
from tallyroll.sources.schemas import RAW_COLUMNS, RAW_SCHEMA
from tallyroll.streaming import extract_dedup, monthly_trend
from tallyroll.streaming.versioned import read_all, write_version


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_dedup_batch_replay_is_idempotent(spark, odd_dir, scratch):
    out = os.path.join(scratch, "replay-dedup")
    raw = tables.raw_order_lines_ordered(spark, odd_dir).select(*RAW_COLUMNS, *ORDER_COLUMNS)
    first, second = raw.where(F.col("_pos") < 8000), raw.where(F.col("_pos") >= 8000)
    extract_dedup.dedupe_micro_batch(first, 0, out)
    extract_dedup.dedupe_micro_batch(second, 1, out)
    before = _rows(extract_dedup.read_dedup_output(spark, out))
    extract_dedup.dedupe_micro_batch(second, 1, out)
    assert _rows(extract_dedup.read_dedup_output(spark, out)) == before


def test_trend_upsert_replay_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "replay-trend", "money")
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    b0 = spark.createDataFrame([(jan, Decimal("10.00"), Decimal("2.00"))], monthly_trend.MONEY_SCHEMA)
    b1 = spark.createDataFrame([(jan, Decimal("15.00"), Decimal("3.00")), (feb, Decimal("4.00"), Decimal("1.00"))],
                               monthly_trend.MONEY_SCHEMA)
    monthly_trend._upsert(b0, 0, table, monthly_trend.MONEY_SCHEMA)
    monthly_trend._upsert(b1, 1, table, monthly_trend.MONEY_SCHEMA)
    from tallyroll.streaming.versioned import read_latest_before
    once = _rows(read_latest_before(spark, table, 2 ** 62, monthly_trend.MONEY_SCHEMA))
    monthly_trend._upsert(b1, 1, table, monthly_trend.MONEY_SCHEMA)
    again = _rows(read_latest_before(spark, table, 2 ** 62, monthly_trend.MONEY_SCHEMA))
    assert once == again == [(jan, Decimal("15.00"), Decimal("3.00")), (feb, Decimal("4.00"), Decimal("1.00"))]


def _extract_rows(spark, rows):
    """Made-up extract rows: order, product, customer, order date as text, position; other columns are null."""
    lines = spark.createDataFrame(rows, "order_id string, product_id string, customer_id string, order_date string, _pos long")
    rest = {f.name: F.lit(None).cast(f.dataType) for f in RAW_SCHEMA.fields if f.name not in lines.columns}
    return lines.withColumns(rest | {"_src": F.lit("a")}).select(*RAW_COLUMNS, *ORDER_COLUMNS)


def test_dedup_of_lines_without_keys_or_readable_dates(spark, scratch):
    out = os.path.join(scratch, "odd-dedup")
    rows = [("o1", "p", "c", "2024-01-05"), ("o1", "p", "c", "05/01/2024"), ("o1", "p", "c", "no date"), ("o1", "p", "c", None),
            ("o1", "p", "c", "1970-01-01"), (None, "p", "c", "2024-01-05"), (None, "p", "c", "2024-01-05")]
    for n in (0, 1):
        extract_dedup.dedupe_micro_batch(_extract_rows(spark, [(*r, 10 * n + i) for i, r in enumerate(rows)]), n, out)
    extract_dedup.dedupe_micro_batch(_extract_rows(spark, []), 2, out)
    # Unreadable days are one day of their own. A line without an order is compared within its batch only.
    emitted = read_all(spark, f"{out}/rows", T.StructType([T.StructField("_pos", T.LongType())]))
    assert sorted(r["_pos"] for r in emitted.collect()) == [0, 2, 4, 5, 15]


def test_dedup_works_out_a_batch_once(spark, scratch, monkeypatch):
    out, plans = os.path.join(scratch, "once-dedup"), []

    def write(df, root, batch_id, partition_by=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_version(df, root, batch_id, partition_by)

    monkeypatch.setattr(extract_dedup, "write_version", write)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for n in (0, 1):
            extract_dedup.dedupe_micro_batch(_extract_rows(spark, [("o1", "p", "c", "2024-01-05", n)]), n, out)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows, keys = plans[2:]
    # The lines and the keys emitted earlier are each shuffled once; the new keys come from the written lines.
    assert "SortMergeJoin" in rows and rows.count("Exchange hashpartitioning") == 2
    assert "Exchange" not in keys and "Join" not in keys
