"""Physical plan checks: no nested-loop or Cartesian joins on lines, no Python
UDFs, filters and column pruning reach the parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tillspark import jobs
from tillspark.plans import reports as R
from tillspark.plans.context import Sales
from tillspark.plans.pricing import price_sale_lines
from tillspark.sources.tables import SalesData


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


LINE_LEVEL = ["price_sale_lines", "units_by_category", "units_by_province", "revenue_by_store",
              "sales_wide", "customer_spend", "product_pair_counts", "price_change_effect",
              "category_share", "approx_top_products", "rfm_scores", "units_rollup_geo",
              "store_revenue_7day_average", "weekly_demand_forecast", "frequent_itemsets",
              "quality_report", "check_orphans", "cohort_retention", "web_only_provinces",
              "top_products_per_category", "category_month_growth"]


@pytest.mark.parametrize("name", LINE_LEVEL)
def test_no_nested_loop_or_python(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in text, f"{bad} in {name}"


def test_store_reports_read_no_web_tables(spark, sf0001):
    sales = Sales(SalesData(spark, sf0001))
    for report in (R.units_by_region_retail, R.revenue_by_store, R.units_rollup_geo):
        text = plan_text(report(sales))
        for table in ("web_lines.parquet", "web_orders.parquet", "shoppers.parquet"):
            assert table not in text, (report.__name__, table)


def test_unit_reports_skip_price_lookup(spark, sf0001):
    sales = Sales(SalesData(spark, sf0001))
    for report in (R.units_by_province, R.category_units):
        assert "price_changes.parquet" not in plan_text(report(sales)), report.__name__


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = jobs.price_sale_lines(spark, sf0001)
    plan = price_sale_lines(SalesData(spark, sf0001))
    text = plan_text(plan)
    assert "GreaterThan(quantity,0)" in text
    assert "first_name" not in text
    assert df.count() > 0
