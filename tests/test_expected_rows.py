"""Reports on the small sample tables against rows worked out by hand.

Current lines of the sample with their unit prices: receipt 5001 has 2 x 48.00,
40.00, 79.99 and 3 x 90.00; 5002 has 4 x 13.99 and an unknown product; 5003 has
5 x 120.00; 5004 has 2 x 50.00; a line without receipt costs 60.00; order 6001
has 40.00 and 90.00; 6002 has 2 x 100.00; 6003 has 42.00 and 49.00; the undated
order 6004 has 50.00.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillspark.plans import closings, geography, quality
from tillspark.plans import wide as wide_table
from tillspark.plans.context import Sales

from .builders import dataset, sample_tables, ts

MARCH, APRIL = dt.date(2025, 3, 1), dt.date(2025, 4, 1)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_card_used_in_two_provinces_on_one_day(spark):
    tables = sample_tables()
    tables["receipts"] += [(5005, MARCH, True, 4001, 3002, ts(0)), (5006, MARCH, True, 4001, 3001, ts(0)),
                           (5007, MARCH, True, 4002, 3001, ts(0)), (5008, MARCH, True, 4002, 3002, ts(0)),
                           (5009, None, True, 4001, 3002, ts(0))]
    found = geography.card_use_across_provinces(dataset(spark, **tables))
    assert rows(found) == [(4001, MARCH, 3, 2, 2, 2)]


def test_late_header_moves_its_line_to_the_month_of_sale(spark, scratch):
    tables = sample_tables()
    tables["receipts"].append((5999, dt.date(2025, 2, 27), True, None, 3001, ts(40)))  # its line came in March
    data = dataset(spark, **tables)
    expected = sorted([
        (MARCH, MARCH, 11, D("1571.95")), (MARCH, None, 2, D("110.00")),
        (APRIL, dt.date(2025, 2, 1), 1, D("42.00")), (APRIL, MARCH, 11, D("1571.95")), (APRIL, APRIL, 2, D("91.00")),
        (APRIL, None, 1, D("50.00"))], key=str)
    assert rows(closings.monthly_closings(data, scratch)) == expected
    assert rows(closings.monthly_closings(data, scratch)) == expected  # loading again changes nothing
    stored = {name for kind in ("staged", "others") for name in data.spark.read.parquet(f"{scratch}/{kind}").columns}
    assert not stored & {"first_name", "last_name", "mail", "phone"}  # figures need no personal details


def test_wide_table_of_sample(spark):
    """Lines of unknown products or categories drop out; a missing header, store or customer leaves nulls."""
    wide = wide_table.sales_wide(Sales(dataset(spark, **sample_tables())))
    columns = ["doc_id", "product_id", "merchandise", "quantity", "unit_price", "discount_pct", "first_name", "store_province",
               "customer_region"]
    assert rows(wide.select(*columns)) == sorted([
        (5001, 2001, "tops", 2, D("48.00"), 20, "Name1", "Alfa", "North"),
        (5001, 2002, "tops", 1, D("40.00"), 20, "Name1", "Alfa", "North"),
        (5001, 2003, "footwear", 1, D("79.99"), 20, "Name1", "Alfa", "North"),
        (5001, 2004, "footwear", 3, D("90.00"), 10, "Name1", "Alfa", "North"),
        (5002, 2005, "tops", 4, D("13.99"), 30, None, "Alfa", None),
        (5003, 2003, "footwear", 5, D("120.00"), None, None, "Alfa", None),
        (5004, 2002, "tops", 2, D("50.00"), None, "Name1", None, "North"),
        (5999, 2001, "tops", 1, D("60.00"), None, None, None, None),
        (6001, 2002, "tops", 1, D("40.00"), 20, "Name1", None, "North"),
        (6001, 2004, "footwear", 1, D("90.00"), 10, "Name1", None, "North"),
        (6002, 2004, "footwear", 2, D("100.00"), None, "Name2", None, "South"),
        (6003, 2001, "tops", 1, D("42.00"), 30, "Name3", None, "North"),
        (6004, 2002, "tops", 1, D("50.00"), None, None, None, None)], key=str)
    boots = wide.where("doc_id = 5001 and product_id = 2003").first()
    assert tuple(boots) == (
        "retail", 5001, 2003, "Boot", "B2", D("99.99"), 1002, "Shoes", "donna", "footwear", 1, D("79.99"), 20, MARCH, False,
        4001, "Name1", "Last1", "c1@example.com", "000 1", True, 2, "Beta", "North", 3001, "Main street 1", 1, "Alfa", "North")


def flawed_tables() -> dict[str, list[tuple]]:
    """The sample with one more flaw of every kind that the checks look for."""
    tables = sample_tables()
    tables["categories"] += [(1004, "Shirts", "uomo", "tops"), (1005, "Bags", "bimbo", "bags"), (1006, None, "donna", "bags")]
    tables["products"] += [(2007, "N" * 101, "B1", D("0.00"), 1001), (2008, None, "B1", D("-1.00"), 1001)]
    tables["receipts"] += [(5005, dt.date(2024, 12, 31), True, 4002, 3001, ts(0)), (5006, dt.date(2025, 9, 30), True, 4999, 3999, ts(0))]
    return tables


def test_quality_checks_of_flawed_sample(spark):
    data = dataset(spark, **flawed_tables())
    nulls = {(r.table_name, r.column_name): r.null_count for r in quality.check_not_null(data).collect() if r.null_count}
    assert nulls == {("categories", "category_name"): 1, ("products", "product_name"): 1, ("receipts", "promo"): 1,
                     ("shoppers", "last_name"): 1, ("shoppers", "mail"): 1, ("shoppers", "phone"): 2, ("shoppers", "has_card"): 1,
                     ("store_lines", "quantity"): 1, ("web_orders", "sale_date"): 1}
    assert rows(quality.check_pk_lines(data)) == [("retail", 5001, 2004, 2, 1), ("retail", 5003, 2003, 2, 2)]
    assert rows(quality.check_pk_tables(data)) == [("shoppers", 4002, 2, 1)]
    assert rows(quality.check_unique_pair(data)) == [("Shirts", "uomo", 2)]
    assert rows(quality.check_orphans(data)) == [
        ("products.category_id", 1999, 1), ("receipts.customer_id", 4999, 1), ("receipts.store_id", 3999, 1),
        ("store_lines.product_id", 2099, 1), ("store_lines.receipt_id", 5999, 1), ("stores.province_id", 9, 1),
        ("web_orders.customer_id", 4999, 1)]
    assert rows(quality.check_length(data)) == [("products", "product_name", 2007, 101)]
    assert rows(quality.check_domain(data)) == [
        ("categories", "gender", 1), ("products", "price", 2), ("receipts", "date", 1), ("store_lines", "quantity", 1),
        ("web_lines", "quantity", 1), ("web_orders", "date", 0)]
    assert rows(quality.check_loyalty_receipts(data)) == [(5005, 4002, 3001)]
    assert rows(quality.quality_report(data)) == [("card", 1), ("domain", 6), ("length", 1), ("not_null", 10), ("orphans", 7),
                                                  ("pk", 2), ("unique_pair", 1)]
