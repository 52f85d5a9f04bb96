"""Current lines against a brute-force Python reading of the same rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillspark.operators import lines
from tillspark.operators.lines import current_lines

SCHEMA = "channel string, doc_id bigint, product_id bigint, quantity int, loaded_at timestamp"


def brute_force(rows):
    best = {}
    for channel, doc, product, qty, at in rows:
        if qty is None or qty <= 0:
            continue
        key = (channel, doc, product)
        if key not in best or at > best[key][1]:
            best[key] = (qty, at)
    return sorted((k[0], k[1], k[2], v[0], v[1]) for k, v in best.items())


def test_random_feed_matches_brute_force(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2025, 2, 1)
    rows = []
    for _ in range(2000):
        at = t0 + dt.timedelta(minutes=rnd.randint(0, 5000))
        qty = rnd.choice([None, -1, 0, 1, 2, 3, 5])
        row = (rnd.choice(["retail", "online"]), rnd.randint(1, 60), rnd.randint(1, 8), qty, at)
        rows.append(row)
        if rnd.random() < 0.2:
            rows.append(row)  # re-sent copy
    got = sorted(map(tuple, current_lines(spark.createDataFrame(rows, SCHEMA))
                     .select("channel", "doc_id", "product_id", "quantity", "loaded_at")
                     .collect()))
    assert got == brute_force(rows)


def test_later_zero_quantity_does_not_remove_the_line(spark):
    t0 = dt.datetime(2025, 2, 1)
    rows = [("retail", 1, 1, 4, t0), ("retail", 1, 1, 0, t0 + dt.timedelta(days=1)),
            ("retail", 1, 1, None, t0 + dt.timedelta(days=2)),
            ("online", 1, 1, 2, t0), ("online", 1, 1, 3, t0 + dt.timedelta(days=1))]
    got = sorted(map(tuple, current_lines(spark.createDataFrame(rows, SCHEMA))
                     .select("channel", "quantity").collect()))
    assert got == [("online", 3), ("retail", 4)]


def test_current_lines_of_a_header_stay_together(spark):
    """Whatever follows per header, such as the join with the headers, needs no further shuffle of the lines."""
    raw = spark.range(2000).selectExpr("if(id % 2 = 0, 'retail', 'online') AS channel", "id % 50 AS doc_id", "id AS product_id", "1 AS quantity",
                                       "timestamp'2025-03-01 10:00:00' AS loaded_at")
    plan = current_lines(raw).groupBy("channel", "doc_id").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_lines_of_shared_headers_stay_and_most_others_go(spark):
    stored = spark.range(20_000).select(F.lit("retail").alias("channel"), F.col("id").alias("doc_id"))
    named = stored.where("doc_id % 100 = 0")
    kept = {r.doc_id for r in lines.sharing_headers(stored, named).collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 5_000
