"""Customers kept, gained and lost between periods, from one small summary per month.

A month's summary is a theta sketch of its buyers: at most ``2**LOG_SIZE`` hashes,
however many customers there are.  Summaries can be united, intersected and
subtracted, so any two periods, of one month or several, are compared without
reading the sales again.  With the size used here an estimate is off by more than
3 % of all customers involved about once in 10**13 cases, and exact while those
are fewer than the sketch holds.

Layout below the store's folder: ``month=<yyyy-mm-01>``.  Summarising a month
again replaces its own folder only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import list_names
from .context import Sales
from .customers import MONTHLY_BUYERS_SQL, monthly_buyers

LOG_SIZE = 16
_SUMMARY = "buyers binary, month date"


def summarise_months(s: Sales, store: str, months: list[dt.date] | None = None) -> None:
    """Write the summaries of the given months, or of all months with purchases."""
    buyers = monthly_buyers(s)
    if months is not None:
        buyers = buyers.where(F.col("month").isin(months))
    (buyers.groupBy("month").agg(F.theta_sketch_agg("customer_id", LOG_SIZE).alias("buyers"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store))


def summaries(spark: SparkSession, store: str) -> DataFrame:
    """(buyers, month): the stored summaries."""
    if not any(name.startswith("month=") for name in list_names(spark, store)):
        return spark.createDataFrame([], _SUMMARY)
    return spark.read.schema(_SUMMARY).parquet(store)


def _compared(a: Column, b: Column) -> list[Column]:
    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return [size(F.theta_intersection(a, b)).alias("kept"), size(F.theta_difference(b, a)).alias("gained"),
            size(F.theta_difference(a, b)).alias("lost")]


def customer_turnover(spark: SparkSession, store: str) -> DataFrame:
    """Every pair of summarised months with the customers kept, gained and lost from the first to the second."""
    stored = summaries(spark, store)
    months = sorted(r.month for r in stored.select("month").collect())  # one row a month
    later = spark.createDataFrame([(a, b) for a in months for b in months if a < b], "month_a date, month_b date")
    first = stored.select(F.col("month").alias("month_a"), F.col("buyers").alias("a"))
    second = stored.select(F.col("month").alias("month_b"), F.col("buyers").alias("b"))
    return later.join(first, "month_a").join(second, "month_b") \
        .select("month_a", "month_b", *_compared(F.col("a"), F.col("b"))).orderBy("month_a", "month_b")


def turnover_between(spark: SparkSession, store: str, before: list[dt.date], after: list[dt.date]) -> DataFrame:
    """One row: customers kept, gained and lost from one set of months to another."""
    stored = summaries(spark, store)
    union = [F.theta_union_agg(F.when(F.col("month").isin(months), F.col("buyers")), LOG_SIZE).alias(name)
             for name, months in (("a", before), ("b", after))]
    return stored.agg(*union).select(*_compared(F.col("a"), F.col("b")))


#: DuckDB statement of the exact figures that the summaries estimate.
EXACT_TURNOVER_SQL = MONTHLY_BUYERS_SQL + """,
months AS (SELECT customer_id, list(month) AS active FROM mb GROUP BY customer_id),
pairs AS (SELECT DISTINCT a.month AS month_a, b.month AS month_b
          FROM (SELECT DISTINCT month FROM mb) a JOIN (SELECT DISTINCT month FROM mb) b ON a.month < b.month)
SELECT month_a, month_b,
       count(*) FILTER (WHERE list_contains(active, month_a) AND list_contains(active, month_b)) AS kept,
       count(*) FILTER (WHERE list_contains(active, month_b) AND NOT list_contains(active, month_a)) AS gained,
       count(*) FILTER (WHERE list_contains(active, month_a) AND NOT list_contains(active, month_b)) AS lost
FROM pairs, months GROUP BY ALL"""
