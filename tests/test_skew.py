"""Hot keys: one customer with a third of the headers, a line re-sent many
times, a best-selling product.  Results must not change when every join is
a sort-merge join and adaptive skew handling runs with tiny thresholds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillspark.plans.context import Sales
from tillspark.plans.pricing import PRICE_SALE_LINES_SQL, price_sale_lines
from tillspark.plans.reports import UNITS_BY_CATEGORY_SQL, units_by_category
from tillspark.sources.tables import SalesData

from .builders import dataset, sample_tables, write_dataset
from .comparing import diff, duckdb_for

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skewed_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture()
def hot_folder(spark, scratch):
    t = sample_tables()
    start = dt.datetime(2025, 4, 1, 9, 0)
    # Made-up extra rows: customer 4001 on many receipts, one line re-sent
    # many times, and product 2001 on every new receipt.
    for i in range(300):
        doc = 7000 + i
        when = start + dt.timedelta(hours=i)
        t["receipts"].append((doc, when.date(), i % 3 == 0, 4001, 3001, when))
        t["store_lines"].append((doc, 2001, 1 + i % 4, when + dt.timedelta(minutes=5)))
        t["store_lines"].append((doc, 2004, 1, when + dt.timedelta(minutes=5)))
    t["store_lines"].extend([(5001, 2002, 1, dt.datetime(2025, 3, 1, 11, 0))] * 200)
    folder = f"{scratch}/hot"
    write_dataset(dataset(spark, **t), folder)
    return folder


def test_pricing_with_hot_keys_and_split_partitions(spark, hot_folder, skewed_conf):
    data = SalesData(spark, hot_folder)
    con = duckdb_for(hot_folder)
    problem = diff(price_sale_lines(data), con, PRICE_SALE_LINES_SQL)
    assert not problem, problem
    problem = diff(units_by_category(Sales(data)), con, UNITS_BY_CATEGORY_SQL)
    assert not problem, problem


def test_hot_line_copies_collapse_to_one_line(spark, hot_folder, skewed_conf):
    rows = price_sale_lines(SalesData(spark, hot_folder)) \
        .filter("channel = 'retail' AND doc_id = 5001 AND product_id = 2002").collect()
    assert len(rows) == 1 and rows[0].quantity == 1 and rows[0].unit_price == Decimal("40.00")
