"""Approximate and random queries checked against exact results and bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillspark.functions.pricing import line_revenue
from tillspark.plans import baskets as B
from tillspark.plans.context import Sales
from tillspark.sources.tables import SalesData

from .builders import dataset, ts


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def sales(request, spark):
    return Sales(SalesData(spark, request.getfixturevalue(request.param)))


def test_basket_value_quantiles_within_rank_bounds(sales):
    values = (sales.priced.filter(F.col("unit_price").isNotNull())
              .groupBy("channel", "doc_id")
              .agg(F.sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("v")))
    by_channel: dict[str, list[float]] = {}
    for r in values.collect():
        by_channel.setdefault(r.channel, []).append(float(r.v))
    rows = B.approx_basket_value_quantiles(sales).collect()
    assert len(rows) == 3 * len(by_channel)
    for r in rows:
        vals = sorted(by_channel[r.channel])
        n = len(vals)
        assert r.value_est in vals
        lo = sum(1 for v in vals if v < r.value_est)
        hi = sum(1 for v in vals if v <= r.value_est)
        assert lo <= (r.q + 0.01) * n and hi >= (r.q - 0.01) * n


def test_approx_top_products_bounds(sales):
    exact = {r.product_id: r.u for r in sales.priced.groupBy("product_id")
             .agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    rows = B.approx_top_products(sales).collect()
    got = {r.product_id: r.units_est for r in rows}
    for pid, u in exact.items():
        if u >= 0.02 * total:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.01 * total
        assert abs(est - exact[pid]) <= 0.01 * exact[pid]


def test_no_best_seller_is_left_out(spark):
    """Thirty products with 2 % of the units each, and forty with 1 % or less."""
    lines = [(1, p, 20, ts(0)) for p in range(30)] + [(2, 100 + p, 10 if p % 2 else 9, ts(0)) for p in range(40)]
    found = B.approx_top_products(Sales(dataset(spark, store_lines=lines)))
    assert [r.product_id for r in found.collect()] == [*range(30), *range(101, 140, 2)]


def test_sample_is_reproducible_and_sized(sales):
    a = B.sample_lines_by_channel(sales, 0.01, seed=42)
    b = B.sample_lines_by_channel(sales, 0.01, seed=42)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    counts = {r.channel: r["count"] for r in sales.priced.groupBy("channel").count().collect()}
    got = {}
    for r in rows_a:
        got[r[0]] = got.get(r[0], 0) + 1
    for channel, n in counts.items():
        mean = 0.01 * n
        assert abs(got.get(channel, 0) - mean) <= 4 * math.sqrt(0.01 * 0.99 * n)
    other = B.sample_lines_by_channel(sales, 0.01, seed=7).collect()
    assert sorted(map(tuple, other)) != rows_a


def test_sample_rows_are_priced_lines(sales):
    sample = B.sample_lines_by_channel(sales, 0.01, seed=42)
    full = sales.priced.select(*sample.columns)
    assert sample.exceptAll(full).count() == 0
