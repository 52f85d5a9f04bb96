"""Laws that tie the reports together, checked on the sf0.01 tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillspark.plans import reports as R
from tillspark.plans.context import Sales
from tillspark.sources.tables import SalesData


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return Sales(SalesData(spark, sf001))


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_discounted_never_exceeds_units(sales):
    for df in (R.units_by_category(sales), R.units_by_product(sales),
               R.units_by_region_retail(sales), R.units_by_province_retail(sales)):
        assert df.filter(F.col("discounted_units") > F.col("units")).count() == 0


def test_category_reports_agree(sales):
    a = {r.merchandise: r.units for r in R.units_by_category(sales).collect()}
    b = {r.merchandise: r.units for r in R.category_units(sales).collect()}
    assert a == b


def test_region_and_province_totals_agree(sales):
    assert total(R.units_by_region_retail(sales), "units") == \
        total(R.units_by_province_retail(sales), "units")


def test_province_units_cover_all_lines(sales):
    assert total(R.units_by_province(sales), "units") == total(sales.priced, "quantity")


def test_month_and_day_revenue_agree(sales):
    assert total(R.revenue_by_month(sales), "revenue") == total(R.revenue_by_day(sales), "revenue")
    by_month_number = {}
    for r in R.revenue_by_year_month(sales).collect():
        by_month_number[r.month] = by_month_number.get(r.month, Decimal(0)) + (r.revenue or 0)
    assert sum(by_month_number.values()) == total(R.revenue_by_month(sales), "revenue")


def test_shares_sum_to_hundred(sales):
    rows = R.category_share(sales).collect()
    assert abs(sum(r.share_pct for r in rows) - 100) <= Decimal("0.05") * len(rows)


def test_rollup_levels_sum_to_total(sales):
    rows = R.units_rollup_geo(sales).collect()
    grand = [r.units for r in rows if r.level == 0]
    assert len(grand) == 1
    for level in (1, 2, 3):
        assert sum(r.units for r in rows if r.level == level) == grand[0]


def test_cube_subtotals(sales):
    rows = R.units_cube_channel_category(sales).collect()
    grand = [r.units for r in rows if r.channel is None and r.merchandise is None][0]
    assert sum(r.units for r in rows if r.channel and r.merchandise) == grand
    assert sum(r.units for r in rows if r.channel and r.merchandise is None) == grand


def test_tier_mix_counts_every_line(sales):
    rows = R.discount_tier_mix(sales).collect()
    assert sum(r.lines for r in rows) == sales.priced.count()
    assert {r.discount_pct for r in rows} <= {None, 10, 20, 30}


def test_discount_cost_non_negative_for_positive_prices(sales):
    rows = R.discount_cost_by_category(sales).collect()
    assert all(r.discount_amount >= 0 for r in rows if r.gross > 0)


def test_empty_tables_give_zero_rows_not_nulls(spark):
    from .builders import dataset
    empty = Sales(dataset(spark))
    assert R.loyalty_cards(empty).collect()[0].cards == 0
    rollup = R.units_rollup_geo(empty).collect()
    assert [(r.level, r.units) for r in rollup] == [(0, 0)]
    cube = R.units_cube_channel_category(empty).collect()
    assert [(r.channel, r.merchandise, r.units) for r in cube] == [(None, None, 0)]
    assert R.category_share(empty).count() == 0
    assert R.top_selling_category(empty).count() == 0
