"""List price in force at a point in time (as-of lookup).

A product's list price starts at its catalog ``base_price`` and changes at
each ``valid_from`` of its price_changes rows.  The lookup turns that history
into half-open validity intervals ``[valid_from, valid_to)`` - one per change
plus an open-start interval for the catalog price - and joins lines to the
interval containing their time with an equi-join on product_id plus a range
condition.  Every line matches at most one interval, so the join never
multiplies rows; the interval table has one row per product and change,
independent of the number of lines, and Spark broadcasts it when its size
estimate is under the broadcast threshold (else a sort-merge join, where
adaptive execution splits a best-selling product's skewed partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_intervals(products: DataFrame, price_changes: DataFrame) -> DataFrame:
    """product_id, valid_from (NULL = since ever), valid_to (NULL = still), price."""
    catalog = products.select("product_id", F.lit(None).cast("timestamp").alias("valid_from"),
                              F.col("base_price").alias("price"))
    changes = (price_changes.dropDuplicates(["product_id", "valid_from"])
               .join(products.select("product_id"), "product_id", "left_semi")
               .select("product_id", "valid_from", F.col("base_price").alias("price")))
    history = catalog.unionByName(changes)
    by_time = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    return history.withColumn("valid_to", F.lead("valid_from").over(by_time))


def price_as_of(lines: DataFrame, intervals: DataFrame, at: str = "loaded_at",
                price_name: str = "base_price") -> DataFrame:
    """Add the price in force at column ``at`` and ``product_known``.

    Lines of unknown products keep a NULL price and ``product_known`` false.
    """
    iv = intervals.select(F.col("product_id").alias("_pid"), F.col("valid_from").alias("_from"),
                          F.col("valid_to").alias("_to"), F.col("price").alias("_price"))
    t = lines[at]
    cond = ((lines["product_id"] == iv["_pid"])
            & (iv["_from"].isNull() | (iv["_from"] <= t))
            & (iv["_to"].isNull() | (t < iv["_to"])))
    joined = lines.join(iv, cond, "left")
    return joined.select(*lines.columns, F.col("_price").alias(price_name),
                         F.col("_pid").isNotNull().alias("product_known"))
