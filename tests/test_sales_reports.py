import pytest

from tallyroll.plans import sales_reports
from tallyroll.sources import tables
from tests.oracle import assert_same

CASES = [
    (sales_reports.overall_kpis, sales_reports.OVERALL_KPIS_SQL),
    (sales_reports.monthly_trend, sales_reports.MONTHLY_TREND_SQL),
    (sales_reports.yoy_growth, sales_reports.YOY_GROWTH_SQL),
    (sales_reports.region_performance, sales_reports.REGION_PERFORMANCE_SQL),
    (sales_reports.top_states, sales_reports.TOP_STATES_SQL),
    (sales_reports.subcategory_performance, sales_reports.SUBCATEGORY_PERFORMANCE_SQL),
    (sales_reports.payment_distribution, sales_reports.PAYMENT_DISTRIBUTION_SQL),
    (sales_reports.shipping_performance, sales_reports.SHIPPING_PERFORMANCE_SQL),
    (sales_reports.returns_by_category, sales_reports.RETURNS_BY_CATEGORY_SQL),
    (sales_reports.seasonal_sales, sales_reports.SEASONAL_SALES_SQL),
    (sales_reports.segment_performance, sales_reports.SEGMENT_PERFORMANCE_SQL),
    (sales_reports.gender_pattern, sales_reports.GENDER_PATTERN_SQL),
    (sales_reports.age_band_sales, sales_reports.AGE_BAND_SALES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(tables.order_lines(spark, sf_dir)), sf_dir, sql,
                ordered="ORDER BY" in sql and "gender" not in sql)


@pytest.mark.parametrize("query,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(tables.order_lines(spark, odd_dir)), odd_dir, sql)
