"""Global order positions without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task.  ``weight_before`` computes the same information for any size:

1. range-partition the rows on the order columns (Spark samples the compound
   key, so even a hot leading value is split across ranges) and record each
   row's range number;
2. cut the lineage with a reliable ``checkpoint()`` so the range assignment
   is fixed and survives executor loss (a recomputation could resample);
3. sum the weights per range (one row per range, size bounded by the number
   of ranges), turn them into running offsets and broadcast that tiny table;
4. inside each range, a window ordered by the keys adds the weights of the
   earlier rows of the same range.

The rows must be unique in the order columns (aggregate duplicates into a
weight first).  The result adds ``before``: the total weight of all rows that
sort strictly earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def weight_before(df: DataFrame, order: list[Column | str], weight: str | None = None,
                  ranges: int | None = None) -> DataFrame:
    """Add ``before`` = sum of ``weight`` (1 per row if None) over earlier rows."""
    spark = df.sparkSession
    w = F.col(weight) if weight else F.lit(1)
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    tagged = (df.withColumn("_w", w.cast("bigint"))
              .repartitionByRange(ranges, *order)
              .withColumn("_range", F.spark_partition_id()))
    fixed = reliable_checkpoint(tagged)
    totals = fixed.groupBy("_range").agg(F.sum("_w").alias("_range_w"))
    # One row per range: a window over it is tiny and safe in one partition.
    offsets = totals.select(
        "_range",
        (F.coalesce(F.sum("_range_w").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    within = fixed.withColumn("_within", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    joined = within.join(F.broadcast(offsets), "_range", "inner")
    return (joined.withColumn("before", (F.col("_offset") + F.col("_within")).cast("bigint"))
            .drop("_w", "_range", "_offset", "_within"))
