import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyroll.plans import checks as table_checks
from tallyroll.sources import tables


def test_rule_counts_on_broken_lines(spark, sf_dir):
    lines = tables.order_lines(spark, sf_dir)
    ids = [r["order_id"] for r in lines.select("order_id").distinct().orderBy("order_id").limit(3).collect()]
    # Deliberately corrupted copy of real lines, made up for this test.
    broken = (lines
              .withColumn("quantity", F.when(F.col("order_id") == ids[0], F.lit(-1)).otherwise(F.col("quantity")))
              .withColumn("sales", F.when(F.col("order_id") == ids[1], F.col("sales") + F.lit(Decimal("0.01")))
                          .otherwise(F.col("sales")))
              .withColumn("returned", F.when(F.col("order_id") == ids[2], F.lit("Maybe"))
                          .otherwise(F.col("returned"))))
    broken = broken.unionByName(lines.limit(2))
    n0 = lines.where(F.col("order_id") == ids[0]).count()
    n1 = lines.where(F.col("order_id") == ids[1]).count()
    n2 = lines.where(F.col("order_id") == ids[2]).count()
    got = {r["rule"]: r["violations"] for r in table_checks.clean_table_checks(broken).collect()}
    assert set(got) == set(table_checks.RULES)
    assert got["quantity_positive"] == n0 and got["returned_values"] == n2
    assert got["duplicate_key"] == 2
    assert got["sales_formula"] >= n1 and got["profit_formula"] >= n1
    assert got["no_nulls"] == 0 and got["price_positive"] == 0
    with pytest.raises(table_checks.CleanTableError):
        table_checks.assert_clean_table(broken)
    assert all(v == 0 for v in {r["rule"]: r["violations"] for r in table_checks.clean_table_checks(lines).collect()}.values())


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_checks_match_sql(spark, request, folder):
    from tests.oracle import assert_same
    d = request.getfixturevalue(folder)
    assert_same(table_checks.clean_table_checks(tables.order_lines(spark, d)), d, table_checks.CLEAN_TABLE_CHECKS_SQL)


def test_margin_halfway_may_be_rounded_to_either_side(spark, small_dir):
    line = tables.order_lines(spark, small_dir).limit(1)
    # Amounts made up for this test: 13.56 / 96.00 is exactly 0.14125.
    for margin, broken in ((0.1412, 0), (0.1413, 0), (0.14125, 1), (0.1411, 1), (0.1414, 1)):
        made = line.withColumns({"sales": F.lit(Decimal("96.00")), "profit": F.lit(Decimal("13.56")), "profit_margin": F.lit(margin)})
        got = {r["rule"]: r["violations"] for r in table_checks.clean_table_checks(made).collect()}
        assert got["margin_formula"] == broken, margin
