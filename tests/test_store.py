"""The typed store, the priced-line table merge and whole-batch acceptance."""

from __future__ import annotations

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from tillspark.plans import quality as Q
from tillspark.plans.pricing import price_sale_lines

from .builders import dataset, sample_tables, write_dataset


def rows(df):
    return sorted(map(tuple, df.collect()))


def _contents(folder):
    """Every file under a folder with its bytes."""
    return {str(p): p.read_bytes() for p in pathlib.Path(folder).rglob("*") if p.is_file()}


def _one_line(spark, quantity, day, doc_id=5001):
    return spark.createDataFrame(
        [("retail", doc_id, 2002, quantity, dt.datetime(2025, 3, day))],
        "channel string, doc_id bigint, product_id bigint, quantity int, loaded_at timestamp")


def test_jobs_write_where_the_caller_says(spark, scratch):
    from tillspark import jobs
    source, out = f"{scratch}/data", f"{scratch}/store"
    write_dataset(dataset(spark, **sample_tables()), source)
    first = rows(jobs.load_typed_tables(spark, source, out))
    assert rows(jobs.load_typed_tables(spark, source, out)) == first
    assert {(p.name[:-len(".parquet")], spark.read.parquet(str(p)).count())
            for p in pathlib.Path(out).iterdir()} == set(first)


def test_batch_rejected_as_a_whole(spark, scratch):
    tables = sample_tables()
    # Receipt naming shopper 4002, who holds no card.
    tables["receipts"] = tables["receipts"] + [
        (5005, dt.date(2025, 3, 4), False, 4002, 3001, dt.datetime(2025, 3, 4))]
    data = dataset(spark, **tables)
    out = Q.accept_receipt_batch(data, target=f"{scratch}/accepted").first()
    assert (out.accepted, out.violations) == (False, 1)
    import os
    assert not os.path.exists(f"{scratch}/accepted")
    good = dataset(spark, **sample_tables())
    out = Q.accept_receipt_batch(good, target=f"{scratch}/accepted").first()
    assert (out.accepted, out.violations) == (True, 0)
    assert spark.read.parquet(f"{scratch}/accepted").count() == 4


def test_report_json_round_trip_keeps_order(spark, sf0001, scratch):
    import glob
    import json
    from tillspark.plans.context import Sales
    from tillspark.plans.export import DASHBOARD_REPORTS, serve_reports_json
    from tillspark.sources.tables import SalesData
    sales = Sales(SalesData(spark, sf0001))
    counts = {r.report: r.rows for r in serve_reports_json(sales, scratch).collect()}
    for name, build in DASHBOARD_REPORTS.items():
        expected = [r.asDict() for r in build(sales).collect()]
        records = []
        for part in sorted(glob.glob(f"{scratch}/{name}/part-*")):
            with open(part, encoding="utf-8") as fh:
                records.extend(json.loads(line) for line in fh if line.strip())
        assert counts[name] == len(records) == len(expected)
        if name == "revenue_by_month":
            continue  # served without an order
        for got, want in zip(records, expected):
            assert list(got) == list(want)
            for key in want:
                w = want[key]
                if w is None or isinstance(w, (str, bool, int)):
                    assert got[key] == w, (name, key)
                else:
                    assert str(got[key]) == str(w) or float(got[key]) == float(w), (name, key)
    cards = [json.loads(line) for part in glob.glob(f"{scratch}/loyalty_cards/part-*")
             for line in open(part, encoding="utf-8") if line.strip()]
    assert len(cards) == 1 and isinstance(cards[0]["cards"], int)
