import os

import pytest
from pyspark.sql import functions as F

from tallyroll.plans import quality
from tallyroll.sources import tables
from tallyroll.sources.schemas import RAW_SCHEMA
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_profiles_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(quality.extract_blank_profile(tables.raw_order_lines(spark, d)), d, quality.EXTRACT_BLANK_PROFILE_SQL)
    assert_same(quality.customer_attribute_drift(tables.order_lines(spark, d)), d, quality.CUSTOMER_ATTRIBUTE_DRIFT_SQL,
                ordered=True)
    assert_same(quality.product_price_drift(tables.order_lines(spark, d)), d, quality.PRODUCT_PRICE_DRIFT_SQL, ordered=True)


def test_csv_round_trip_is_exact(spark, odd_dir, scratch):
    raw = tables.raw_order_lines(spark, odd_dir)
    back = quality.csv_round_trip(raw, os.path.join(scratch, "csv_trip"))
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_csv_files_stay_small_enough_for_a_task(spark, scratch, monkeypatch):
    monkeypatch.setattr("tallyroll.sources.files.CSV_ROWS_PER_FILE", 10)
    # Made-up lines: every column holds the row's number.
    raw = spark.range(95, numPartitions=1).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])
    back = quality.csv_round_trip(raw, f"{scratch}/small-csv-files")
    assert len(back.inputFiles()) == 10
    assert sorted(map(str, back.collect())) == sorted(map(str, raw.select(*back.columns).collect()))
