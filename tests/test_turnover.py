"""Customer turnover from stored summaries."""

from __future__ import annotations

import datetime as dt

from tillspark.plans import turnover
from tillspark.plans.context import Sales
from tillspark.session import list_names
from tillspark.sources.tables import SalesData

from .comparing import diff, duckdb_for
from .test_repurchase import visits
from .builders import dataset

FEBRUARY, MARCH, APRIL = (dt.date(2025, m, 1) for m in (2, 3, 4))


def test_equals_exact_counts_while_summaries_hold_everyone(spark, sf001, scratch):
    turnover.summarise_months(Sales(SalesData(spark, sf001)), scratch)
    problem = diff(turnover.customer_turnover(spark, scratch), duckdb_for(sf001), turnover.EXACT_TURNOVER_SQL)
    assert not problem, problem


def test_a_month_replaces_only_its_own_summary(spark, scratch):
    store = f"{scratch}/store"
    assert turnover.customer_turnover(spark, store).count() == 0
    first = Sales(dataset(spark, **visits({1: [(0, [1]), (30, [1])], 2: [(0, [1])], 3: [(60, [1])]})))
    turnover.summarise_months(first, store)
    assert [tuple(r) for r in turnover.customer_turnover(spark, store).collect()] == [
        (FEBRUARY, MARCH, 1, 0, 1), (FEBRUARY, APRIL, 0, 1, 2), (MARCH, APRIL, 0, 1, 1)]
    assert tuple(turnover.turnover_between(spark, store, [FEBRUARY], [MARCH, APRIL]).first()) == (1, 1, 1)
    corrected = Sales(dataset(spark, **visits({4: [(30, [1])], 9: [(60, [1])]})))
    turnover.summarise_months(corrected, store, [MARCH])
    assert [tuple(r) for r in turnover.customer_turnover(spark, store).collect()] == [
        (FEBRUARY, MARCH, 0, 1, 2), (FEBRUARY, APRIL, 0, 1, 2), (MARCH, APRIL, 0, 1, 1)]
    assert sum(name.startswith("month=") for name in list_names(spark, store)) == 3


def test_estimates_beyond_the_size_of_a_summary(spark, scratch):
    """500,000 and 400,000 customers, 200,000 of them in both months."""
    buyers = spark.range(500_000).selectExpr("id as customer_id", "date'2025-02-01' as month") \
        .union(spark.range(300_000, 700_000).selectExpr("id", "date'2025-03-01'"))
    buyers.groupBy("month").agg(turnover.F.theta_sketch_agg("customer_id", turnover.LOG_SIZE).alias("buyers")) \
        .write.partitionBy("month").parquet(f"{scratch}/large")
    row = turnover.customer_turnover(spark, f"{scratch}/large").first()
    for estimate, exact in zip(row[2:], (200_000, 200_000, 300_000)):
        assert abs(estimate - exact) <= 0.03 * 700_000
