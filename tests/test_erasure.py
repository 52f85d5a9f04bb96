"""Erasure of inactive customers; all names and addresses are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tillspark.plans import erasure, reports
from tillspark.plans.context import Sales
from tillspark.plans.wide import sales_wide
from tillspark.sources.tables import SalesData

from .builders import dataset, sample_tables
from .comparing import diff, duckdb_for, normalise


def test_details_of_inactive_customers_are_in_no_file(spark, scratch):
    tables = sample_tables()
    tables["shoppers"].append((4009, "Never", "Bought", "never@example.com", "000 9", True, 1))
    sales = Sales(dataset(spark, **tables))
    found = {r.customer_id: r for r in erasure.erase_inactive_customers(sales, "2025-03-09", scratch).collect()}
    assert tuple(found[4001]) == (4001, None, None, None, None, True, 2, True)  # last purchase on 3 March
    assert found[4002].mail == "c2@example.com" and not found[4002].erased      # on the day itself
    assert found[4003].first_name == "Name3" and found[4009].mail == "never@example.com" and len(found) == 4
    cells = {str(v) for f in Path(scratch).rglob("*.parquet") if f.is_file()
             for column in pq.read_table(f).to_pydict().values() for v in column}
    assert "c2@example.com" in cells and not cells & {"Name1", "Last1", "c1@example.com", "000 1"}
    run, = Path(scratch).glob("2025-03-09-*")
    assert spark.read.parquet(f"{run}/erasures.parquet").first().customers == 1


def test_only_the_details_change(spark, odd_dir, scratch):
    sales = Sales(SalesData(spark, odd_dir))
    stored = erasure.erase_inactive_customers(sales, "2025-04-01", scratch)
    assert not diff(stored, duckdb_for(odd_dir), erasure.ERASED_SHOPPERS_SQL)
    assert stored.where("erased").count() and stored.where("not erased").count()
    run, = Path(scratch).glob("2025-04-01-*")
    wide = spark.read.parquet(f"{run}/sales_wide.parquet")
    gone = stored.where("erased").select("customer_id")
    before = sales_wide(sales)
    assert normalise(wide.drop(*erasure.PERSONAL).collect()) == normalise(before.drop(*erasure.PERSONAL).collect())
    assert normalise(wide.join(gone, "customer_id", "anti").collect()) == normalise(before.join(gone, "customer_id", "anti").collect())
    assert not wide.join(gone, "customer_id", "semi").where("coalesce(first_name, last_name, mail, phone) is not null").count()
    after = Sales(sales.data.replace(shoppers=stored.drop("erased")))
    for report in (reports.revenue_by_month, reports.loyalty_cards):
        assert normalise(report(after).collect()) == normalise(report(sales).collect())
