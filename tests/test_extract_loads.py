import pytest
from tallyroll.plans import  extract_loads
from tallyroll.session import scratch_path
from tallyroll.sources import tables


def test_loading_an_extract_again_adds_nothing(spark, small_dir):
    store = scratch_path(spark, "load-twice")
    table, quarantine = f"{store}/lines", f"{store}/undated"
    tables.order_lines(spark, small_dir).write.parquet(table)
    sizes = []
    for _ in range(2):
        extract_loads.load_extract(tables.raw_order_lines_ordered(spark, small_dir), table, quarantine)
        sizes.append((spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()))
    assert sizes[0] == sizes[1]
