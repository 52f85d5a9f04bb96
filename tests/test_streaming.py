"""Streaming jobs on a small made-up feed: stop, restart, and batch equality."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillspark.operators.lines import tag_lines
from tillspark.plans import reports as R
from tillspark.plans.context import Sales
from tillspark.plans.pricing import price_sale_lines
from tillspark.streaming import jobs as S

from .builders import dataset, frame, sample_tables, write_dataset

SPLIT = dt.datetime(2025, 3, 2, 12, 0)


def rows(df):
    return sorted(map(tuple, df.collect()))


class Feed:
    """Dimension folder plus two landing folders, filled in two arrivals."""

    def __init__(self, spark, root):
        self.spark = spark
        self.tables = sample_tables()
        self.dims = f"{root}/dims"
        self.retail = f"{root}/landing/store_lines"
        self.online = f"{root}/landing/web_lines"
        self.work = f"{root}/work"

    def arrive(self, first: bool) -> None:
        def part(rows_, col):
            return [r for r in rows_ if (r[col] < SPLIT) == first]

        t = self.tables
        if first:
            static = {k: v for k, v in t.items() if k not in ("receipts", "store_lines",
                                                              "web_lines")}
            # Receipt 5002 lands late: its line arrives before it.
            static["receipts"] = [r for r in t["receipts"] if r[0] != 5002]
            write_dataset(dataset(self.spark, **static), self.dims)
        else:
            frame(self.spark, "receipts", [r for r in t["receipts"] if r[0] == 5002]) \
                .write.mode("append").parquet(f"{self.dims}/receipts.parquet")
        frame(self.spark, "store_lines", part(t["store_lines"], 3)).coalesce(1) \
            .write.mode("append").parquet(self.retail)
        frame(self.spark, "web_lines", part(t["web_lines"], 3)).coalesce(1) \
            .write.mode("append").parquet(self.online)


@pytest.fixture()
def feed(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)  # so that the few batches of a test are compacted as well
    return Feed(spark, scratch)


def test_a_batch_is_read_from_its_files_once(spark, feed, monkeypatch):
    kept, price = [], S.current_lines
    monkeypatch.setattr(S, "current_lines", lambda raw: kept.append((raw, raw.storageLevel)) or price(raw))
    feed.arrive(first=True)
    S.stream_price_lines(spark, feed.dims, feed.retail, feed.online, feed.work)
    assert kept and all(level.useDisk and not level.useMemory for _, level in kept)
    assert not any(raw.storageLevel.useDisk for raw, _ in kept)  # nothing stays behind


def test_stream_pricing_survives_restart_and_late_header(spark, feed):
    expected = rows(price_sale_lines(dataset(spark, **feed.tables)))
    feed.arrive(first=True)
    S.stream_price_lines(spark, feed.dims, feed.retail, feed.online, feed.work)
    mid = {(r.channel, r.doc_id, r.product_id): r for r in S.priced_table(spark, feed.work)
           .collect()}
    assert mid[("retail", 5002, 2005)].discount_pct is None
    feed.arrive(first=False)
    S.stream_price_lines(spark, feed.dims, feed.retail, feed.online, feed.work)
    assert rows(S.priced_table(spark, feed.work)) == expected
    # Running again on the same input changes nothing.
    S.stream_price_lines(spark, feed.dims, feed.retail, feed.online, feed.work)
    assert rows(S.priced_table(spark, feed.work)) == expected


def test_stream_units_by_category_equals_batch(spark, feed):
    feed.arrive(first=True)
    S.stream_units_by_category(spark, feed.dims, feed.retail, feed.online, feed.work)
    feed.arrive(first=False)
    S.stream_units_by_category(spark, feed.dims, feed.retail, feed.online, feed.work)
    want = rows(R.units_by_category(Sales(dataset(spark, **feed.tables))))
    assert rows(S.latest_report(spark, feed.work).orderBy("merchandise")) == want


def test_large_batches_store_each_line_once(spark, feed, monkeypatch):
    monkeypatch.setattr(S, "FEW_ROWS", 0)
    feed.arrive(first=True)
    feed.arrive(first=False)
    S.stream_units_by_category(spark, feed.dims, feed.retail, feed.online, feed.work)
    want = rows(R.units_by_category(Sales(dataset(spark, **feed.tables))))
    assert rows(S.latest_report(spark, feed.work).orderBy("merchandise")) == want
    holding = {f.relative_to(feed.work).parts[0] for f in Path(feed.work).rglob("*.parquet")
               if f.is_file() and "quantity" in pq.read_schema(f).names and pq.read_metadata(f).num_rows}
    assert holding <= {"priced_lines", "pending"}


def test_stream_revenue_by_day_drops_too_late_rows(spark, feed):
    # Made-up correction of line (5001, 2001) arriving 40 days after the sale.
    feed.tables["store_lines"] = feed.tables["store_lines"] + [
        (5001, 2001, 9, dt.datetime(2025, 4, 10, 9, 0))]
    feed.arrive(first=True)
    S.stream_revenue_by_day(spark, feed.dims, feed.retail, feed.online, feed.work)
    feed.arrive(first=False)
    S.stream_revenue_by_day(spark, feed.dims, feed.retail, feed.online, feed.work)
    got = {r.sale_date: r.revenue for r in S.latest_report(spark, feed.work).collect()}
    on_time = dict(feed.tables)
    on_time["store_lines"] = [r for r in on_time["store_lines"] if r[2] != 9]
    want = {r.sale_date: r.revenue for r in R.revenue_by_day(Sales(dataset(spark, **on_time)))
            .collect() if r.sale_date is not None}
    assert got == want
    late = spark.read.parquet(f"{feed.work}/late")
    assert late.filter(F.col("quantity") == 9).count() == 1


def test_stream_dedup_delivers_each_row_once(spark, feed):
    feed.arrive(first=True)
    S.stream_dedup_lines(spark, feed.retail, feed.online, feed.work)
    feed.arrive(first=False)
    S.stream_dedup_lines(spark, feed.retail, feed.online, feed.work)
    got = rows(S.delivered_lines(spark, feed.work))
    data = dataset(spark, **feed.tables)
    want = rows(tag_lines(data.store_lines, data.web_lines).distinct())
    assert got == want


def test_stream_dedup_delivers_rows_far_behind_the_feed(spark, feed):
    feed.arrive(first=True)
    feed.arrive(first=False)
    S.stream_dedup_lines(spark, feed.retail, feed.online, feed.work)
    before = rows(S.delivered_lines(spark, feed.work))
    # Made-up row that comes months late, twice, and a copy of a delivered one.
    old = (5001, 2001, 4, dt.datetime(2024, 12, 1))
    frame(spark, "store_lines", [old, old, feed.tables["store_lines"][0]]).coalesce(1) \
        .write.mode("append").parquet(feed.retail)
    S.stream_dedup_lines(spark, feed.retail, feed.online, feed.work)
    got = rows(S.delivered_lines(spark, feed.work))
    assert got == sorted(before + [("retail", *old)])


def test_header_after_the_last_line_file_prices_its_lines(spark, feed):
    feed.arrive(first=True)
    feed.arrive(first=False)
    # Made-up line whose receipt lands 90 days after it, when no more lines come.
    receipt = (5090, dt.date(2025, 3, 5), True, None, 3001, dt.datetime(2025, 6, 5))
    line = (5090, 2001, 2, dt.datetime(2025, 3, 5))
    frame(spark, "store_lines", [line]).coalesce(1).write.mode("append").parquet(feed.retail)
    S.stream_price_lines(spark, feed.dims, feed.retail, feed.online, feed.work)
    price = S.priced_table(spark, feed.work).where("doc_id = 5090")
    assert [r.discount_pct for r in price.collect()] == [None]
    frame(spark, "receipts", [receipt]).write.mode("append").parquet(f"{feed.dims}/receipts.parquet")
    S.stream_price_lines(spark, feed.dims, feed.retail, feed.online, feed.work)
    price = S.priced_table(spark, feed.work).where("doc_id = 5090")
    assert [r.discount_pct for r in price.collect()] == [30]


def test_report_before_the_first_batch_says_so(spark, scratch):
    with pytest.raises(LookupError, match="no batch"):
        S.latest_report(spark, scratch)


def _forget_last_commit(work: str) -> int:
    """Drop the stream's last commit record, as a crash before the commit would."""
    import os
    commits = os.path.join(work, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)
    return last


def test_replayed_batch_is_not_counted_twice(spark, feed):
    feed.arrive(first=True)
    feed.arrive(first=False)
    S.stream_units_by_category(spark, feed.dims, feed.retail, feed.online, feed.work)
    _forget_last_commit(feed.work)
    S.stream_units_by_category(spark, feed.dims, feed.retail, feed.online, feed.work)
    want = rows(R.units_by_category(Sales(dataset(spark, **feed.tables))))
    assert rows(S.latest_report(spark, feed.work).orderBy("merchandise")) == want


def test_replayed_batch_prices_the_same(spark, feed):
    expected = rows(price_sale_lines(dataset(spark, **feed.tables)))
    feed.arrive(first=True)
    feed.arrive(first=False)
    S.stream_price_lines(spark, feed.dims, feed.retail, feed.online, feed.work)
    _forget_last_commit(feed.work)
    S.stream_price_lines(spark, feed.dims, feed.retail, feed.online, feed.work)
    assert rows(S.priced_table(spark, feed.work)) == expected


def test_large_batches_read_few_headers_of_others(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "FEW_ROWS", 0)
    at = dt.datetime(2025, 3, 1)
    write_dataset(dataset(spark, receipts=[(i, at.date(), False, None, 1, at) for i in range(2000)]), scratch)
    raw = spark.createDataFrame([("retail", i, 1, 1, at) for i in range(0, 2000, 99)], S.RAW_SCHEMA)
    job = S._PricingBatch(spark, scratch, S.StreamPaths(f"{scratch}/work"), S.DEFAULT_TIERS)
    kept = {r.receipt_id for r in job.dims_for(raw).receipts.collect()}
    assert kept >= set(range(0, 2000, 99)) and len(kept) < 1000
