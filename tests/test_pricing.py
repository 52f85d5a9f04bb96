"""Discount and unit-price rules on hand-built rows, including the odd cases."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillspark.functions.pricing import discount_pct, unit_price
from tillspark.plans.pricing import price_sale_lines

from .builders import dataset, sample_tables


@pytest.fixture(scope="module")
def priced(spark):
    rows = price_sale_lines(dataset(spark, **sample_tables())).collect()
    return {(r.channel, r.doc_id, r.product_id): r for r in rows}


EXPECTED = {
    # (channel, doc, product): (quantity, base_price, discount_pct, unit_price)
    ("retail", 5001, 2001): (2, D("60.00"), 20, D("48.00")),
    ("retail", 5001, 2002): (1, D("50.00"), 20, D("40.00")),
    ("retail", 5001, 2003): (1, D("99.99"), 20, D("79.99")),
    ("retail", 5001, 2004): (3, D("100.00"), 10, D("90.00")),
    ("retail", 5002, 2005): (4, D("19.99"), 30, D("13.99")),
    ("retail", 5002, 2099): (1, None, None, None),
    ("retail", 5003, 2003): (5, D("120.00"), None, D("120.00")),
    ("retail", 5004, 2002): (2, D("50.00"), None, D("50.00")),
    ("retail", 5999, 2001): (1, D("60.00"), None, D("60.00")),
    ("online", 6001, 2002): (1, D("50.00"), 20, D("40.00")),
    ("online", 6001, 2004): (1, D("100.00"), 10, D("90.00")),
    ("online", 6002, 2004): (2, D("100.00"), None, D("100.00")),
    ("online", 6003, 2001): (1, D("60.00"), 30, D("42.00")),
    ("online", 6003, 2006): (1, D("70.00"), 30, D("49.00")),
    ("online", 6004, 2002): (1, D("50.00"), None, D("50.00")),
}


def test_one_row_per_current_line(priced):
    assert set(priced) == set(EXPECTED)


@pytest.mark.parametrize("key", sorted(EXPECTED))
def test_priced_values(priced, key):
    row = priced[key]
    assert (row.quantity, row.base_price, row.discount_pct, row.unit_price) == EXPECTED[key]


def test_truth_table_at_price_bounds(spark):
    prices = ["49.99", "50.00", "99.99", "100.00"]
    rows = [(p, promo, loyal) for p in prices for promo in (True, False, None)
            for loyal in (True, False, None)]
    df = spark.createDataFrame(rows, "price string, promo boolean, loyal boolean")
    out = df.select("price", "promo", "loyal", discount_pct(
        F.col("promo"), F.col("loyal"), F.col("price").cast("decimal(10,2)"), F.lit(True))
        .alias("d")).collect()
    for r in out:
        if r.promo is True:
            want = 30
        elif r.promo is False and r.loyal is True:
            want = {"49.99": None, "50.00": 20, "99.99": 20, "100.00": 10}[r.price]
        else:
            want = None
        assert r.d == want, r


def test_not_eligible_gets_no_discount(spark):
    df = spark.createDataFrame([(True,)], "promo boolean")
    r = df.select(discount_pct(F.col("promo"), F.lit(True), F.lit(D("70.00")),
                               F.lit(False)).alias("d")).first()
    assert r.d is None


@pytest.mark.parametrize("price,pct,want", [
    ("19.99", 30, "13.99"), ("0.05", 30, "0.04"), ("-0.05", 30, "-0.04"),
    ("99.99", 20, "79.99"), ("10.00", None, "10.00"), ("99999999.99", 10, "89999999.99"),
])
def test_unit_price_rounds_half_away_from_zero(spark, price, pct, want):
    df = spark.createDataFrame([(price, pct)], "price string, pct int")
    got = df.select(unit_price(F.col("price").cast("decimal(10,2)"), F.col("pct"))
                    .alias("u")).first().u
    assert got == D(want)


def test_null_price_gives_null_unit_price(spark):
    df = spark.createDataFrame([(None, 30)], "price string, pct int")
    got = df.select(unit_price(F.col("price").cast("decimal(10,2)"), F.col("pct"))
                    .alias("u")).first().u
    assert got is None
