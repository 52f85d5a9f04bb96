"""Report shaping: month position, percent of total, euro labels."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillspark.functions.shaping import euro_text, month_index, share_pct, store_label


@pytest.mark.parametrize("name,want", [
    ("January", 0), (" Gennaio ", 0), ("MARCH", 2), ("dicembre", 11), ("\tjune\n", 5),
    ("foo", 99), (None, 99), ("", 99),
])
def test_month_index(spark, name, want):
    df = spark.createDataFrame([(name,)], "m string")
    assert df.select(month_index(F.col("m")).alias("i")).first().i == want


@pytest.mark.parametrize("part,total,want", [
    (1, 3, "33.3"), (2, 3, "66.7"), (1, 8, "12.5"), (1, 16, "6.3"), (0, 0, "0.0"),
    (5, 5, "100.0"), (1, 2000, "0.1"), (1, 2001, "0.0"),
])
def test_share_pct(spark, part, total, want):
    df = spark.createDataFrame([(part, total)], "p bigint, t bigint")
    assert df.select(share_pct("p", "t").alias("s")).first().s == D(want)


@pytest.mark.parametrize("amount,want", [
    ("1234567.49", "1.234.567 €"), ("1234567.50", "1.234.568 €"), (None, "0 €"),
    ("0.49", "0 €"), ("-2.50", "-3 €"), ("999.50", "1.000 €"), ("12.00", "12 €"),
])
def test_euro_text(spark, amount, want):
    df = spark.createDataFrame([(amount,)], "a string")
    got = df.select(euro_text(F.col("a").cast("decimal(38,2)")).alias("t")).first().t
    assert got == want


def test_store_label_null_when_part_missing(spark):
    df = spark.createDataFrame([("Alfa", "Main 1"), (None, "Main 2"), ("Beta", None)],
                               "p string, a string")
    got = [r.l for r in df.select(store_label(F.col("p"), F.col("a")).alias("l")).collect()]
    assert got == ["Alfa - Main 1", None, None]
