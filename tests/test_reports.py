"""Reports against their check SQL on the sf0.01 warehouse tables."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, run_sql

from martkit.operators import reports
from martkit.plans import reports as jobs

CASES = [
    ("revenue_by_region", reports.REVENUE_BY_REGION_SQL, False),
    ("monthly_sales", reports.MONTHLY_SALES_SQL, False),
    ("top_products", reports.TOP_PRODUCTS_SQL, True),
    ("category_quarter_rollup", reports.CATEGORY_QUARTER_ROLLUP_SQL, False),
    ("running_revenue", reports.RUNNING_REVENUE_SQL, False),
    ("product_rank_in_category", reports.PRODUCT_RANK_IN_CATEGORY_SQL, False),
    ("segment_performance", reports.SEGMENT_PERFORMANCE_SQL, False),
    ("weekend_vs_weekday", reports.WEEKEND_VS_WEEKDAY_SQL, False),
    ("monthly_sales_summary", reports.MONTHLY_SALES_SUMMARY_SQL, False),
    ("kpis", reports.KPIS_SQL, False),
    ("top_cities", reports.TOP_CITIES_SQL, True),
    ("yoy_growth", reports.YOY_GROWTH_SQL, False),
    ("monthly_trend", reports.MONTHLY_TREND_SQL, False),
    ("day_type_share", reports.DAY_TYPE_SHARE_SQL, False),
    ("category_performance", reports.CATEGORY_PERFORMANCE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder, name, sql, ordered):
    where = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, where).toPandas()
    expected = run_sql(sql, where)
    assert len(actual) > 0
    assert_same_rows(actual, expected, ordered=ordered)


def test_revenue_by_region_is_sorted(spark, sf001):
    rows = jobs.revenue_by_region(spark, sf001).collect()
    revs = [r.total_revenue for r in rows]
    assert revs == sorted(revs, reverse=True)


def test_rollup_on_empty_input_gives_total_row(spark, sf001):
    from martkit.sources.warehouse import load_warehouse

    wh = load_warehouse(spark, sf001)
    empty = wh.fact_sales.where("1 = 0")
    rows = reports.category_quarter_rollup(empty, wh.dim_product).collect()
    assert [(r.level, r.category, r.quarter, r.revenue) for r in rows] == [("total", None, None, None)]


def test_monthly_sales_pushes_year_filter(spark, sf001):
    plan = jobs.monthly_sales(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "date_key" in plan
