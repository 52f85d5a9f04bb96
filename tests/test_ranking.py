"""Global positions without a single-partition window, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillspark.operators.ranking import weight_before


def test_weight_before_matches_brute_force(spark):
    rnd = random.Random(5)
    # Made-up values with one hot value holding a third of the weight.
    rows = [(i, rnd.randint(1, 5)) for i in range(300)] + [(10_000, 400)]
    df = spark.createDataFrame(rows, "v bigint, w bigint")
    got = {r.v: r.before for r in weight_before(df, [F.col("v")], "w", ranges=7).collect()}
    for v, _ in rows:
        assert got[v] == sum(w for u, w in rows if u < v)


def test_descending_order(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v bigint")
    got = {r.v: r.before for r in weight_before(df, [F.col("v").desc()]).collect()}
    assert got == {3: 0, 2: 1, 1: 2}


def test_number_of_ranges_does_not_matter(spark):
    rows = [(i % 37, 1 + i % 4) for i in range(400)]
    df = spark.createDataFrame(rows, "v bigint, w bigint").groupBy("v").agg(
        F.sum("w").alias("w"))
    one = {r.v: r.before for r in weight_before(df, [F.col("v")], "w", ranges=1).collect()}
    many = {r.v: r.before for r in weight_before(df, [F.col("v")], "w", ranges=5).collect()}
    assert one == many
