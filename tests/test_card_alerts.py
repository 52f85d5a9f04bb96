"""Card alerts from made-up receipts: moments split over batches, restarts, late receipts."""

from __future__ import annotations

import datetime as dt

from tillspark.streaming import card_alerts

from .builders import dataset, frame, sample_tables, ts, write_dataset

DAY = dt.date(2025, 3, 1)


def test_alert_is_raised_once_at_the_moment_it_shows(spark, scratch):
    tables = sample_tables() | {"receipts": []}
    tables["stores"].append((3004, 4, "Harbour 4"))
    write_dataset(dataset(spark, **tables), f"{scratch}/dims")
    landing, work = f"{scratch}/receipts", f"{scratch}/work"
    close = dt.datetime(2025, 4, 2)
    arrivals = [
        [(1, DAY, True, 4001, 3001, ts(0)), (2, DAY, True, 4001, 3001, ts(1)), (3, DAY, True, 4002, 3001, ts(1)),
         (4, None, True, 4001, 3002, ts(1))],
        [(5, DAY, True, 4001, 3002, ts(2)), (6, DAY, True, 4002, 3002, ts(2)), (7, DAY, True, 4001, 3003, ts(2))],
        [(8, DAY, True, 4001, 3004, ts(2)), (9, DAY, True, 4001, 3001, ts(3))],  # 8: the moment of the alert goes on
        [(10, dt.date(2025, 4, 1), True, 4001, 3001, ts(31)), (11, dt.date(2025, 4, 1), False, 4001, 3002, close)],
        [(12, DAY, True, 4001, 3002, close), (13, dt.date(2025, 2, 27), True, 4001, 3002, close)]]
    seen = []
    for rows in arrivals:  # every arrival is a run of its own, restarted from the checkpoint
        frame(spark, "receipts", rows).coalesce(1).write.mode("append").parquet(landing)
        card_alerts.stream_card_alerts(spark, f"{scratch}/dims", landing, work)
        seen.append(sorted(map(tuple, card_alerts.card_alerts(spark, work).collect())))
    first = (4001, DAY, ts(2), 4, 3)
    assert seen == [[], [(4001, DAY, ts(2), 3, 2)], [first], [first, (4001, dt.date(2025, 4, 1), close, 2, 2)],
                    [first, (4001, dt.date(2025, 4, 1), close, 2, 2)]]
    assert sorted(r.receipt_id for r in spark.read.parquet(f"{work}/late").collect()) == [12, 13]


def test_closed_days_are_no_longer_carried_along(spark, scratch):
    write_dataset(dataset(spark, **(sample_tables() | {"receipts": []})), f"{scratch}/dims")
    landing, work = f"{scratch}/receipts", f"{scratch}/work"
    later = DAY + dt.timedelta(days=60)
    remembered = []
    for rows in ([(1, DAY, True, 4001, 3001, ts(1)), (2, DAY, True, 4001, 3001, ts(1))],
                 [(3, later, True, 4001, 3001, ts(60))], [(4, later, True, 4001, 3002, ts(61))]):
        frame(spark, "receipts", rows).coalesce(1).write.mode("append").parquet(landing)
        card_alerts.stream_card_alerts(spark, f"{scratch}/dims", landing, work)
        seen = spark.read.parquet(f"{work}/seen/number={len(remembered)}")
        remembered.append({r.sale_date: r.n for r in seen.groupBy("sale_date").agg({"receipts": "sum"}).toDF("sale_date", "n").collect()})
    assert remembered == [{DAY: 2}, {DAY: 2, later: 1}, {later: 2}]
    assert [tuple(r) for r in card_alerts.card_alerts(spark, work).collect()] == [(4001, later, ts(61), 2, 2)]
