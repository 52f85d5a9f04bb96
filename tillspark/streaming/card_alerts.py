"""Alerts on loyalty cards used on one day in stores of different provinces.

Receipts are watched as they arrive, in the order of ``loaded_at``.  Every batch
writes down the receipts of all card days still open, its own and those of the
batch before, and raises the alerts of the days that it brought receipts for: the
moment at which a second province turned up, with what had arrived by then.  A day is
closed ``allowed_days`` after it ended: later batches no longer carry it along, and
receipts that come later go to a side table and change nothing.

Receipts of one moment may be split over two batches.  An alert raised at that
moment is then written again with the full count, and readers see the latest
state of each alert, once.  Batches write to folders of their own, named by batch,
so one that is repeated after a crash replaces its own rows.  Of ``seen`` only the
newest folder is ever read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import complete_numbers, shared_dir
from ..sources.tables import SalesData
from .feeds import receipt_feed
from .jobs import start_stream

CARD_DAY = ["customer_id", "sale_date"]
_ALERT = "customer_id bigint, sale_date date, moment bigint, receipts bigint, provinces bigint"
_SEEN = "customer_id bigint, sale_date date, deadline timestamp, loaded_at timestamp, province_id bigint, receipts bigint, batch bigint"
#: Receipts may arrive this much out of order before a day is taken for closed.
SLACK = "1 day"


def _open_days(seen: DataFrame) -> DataFrame:
    """What was seen of the card days that were not closed when the last of it arrived."""
    latest = seen.agg(F.max("loaded_at").alias("_latest"))
    return seen.join(F.broadcast(latest), F.col("deadline") > F.col("_latest") - F.expr(f"interval {SLACK}")).drop("_latest")


def _alerts(seen: DataFrame, batch_id: int) -> DataFrame:
    """Alerts of the card days for which the batch brought receipts."""
    entered = seen.groupBy(*CARD_DAY, "province_id").agg(F.min("loaded_at").alias("entered"), F.max("batch").alias("batch"))
    raised = (entered.groupBy(*CARD_DAY)
              .agg(F.get(F.sort_array(F.collect_list("entered")), F.lit(1)).alias("alerted_at"), F.max("batch").alias("_batch"))
              .where((F.col("_batch") == batch_id) & F.col("alerted_at").isNotNull()))
    return (seen.join(raised, CARD_DAY).where("loaded_at <= alerted_at").groupBy(*CARD_DAY, F.unix_micros("alerted_at").alias("moment"))
            .agg(F.sum("receipts").alias("receipts"), F.count_distinct("province_id").alias("provinces")))


def _card_receipts(receipts: DataFrame, data: SalesData, allowed_days: int) -> DataFrame:
    """Dated receipts of card holders in stores of a known province, with the time at which their day closes."""
    holders = data.shoppers.where("has_card").select("customer_id").distinct()
    stores = data.stores.join(data.provinces, "province_id").select("store_id", "province_id")
    return (receipts.where("sale_date is not null").join(stores, "store_id").join(holders, "customer_id")
            .withColumn("deadline", F.date_add("sale_date", allowed_days + 1).cast("timestamp")))


def stream_card_alerts(spark: SparkSession, dims_dir: str, receipts_dir: str, work: str, allowed_days: int = 31,
                       max_files_per_trigger: int = 2, available_now: bool = True) -> list[StreamingQuery]:
    """Watch arriving receipts; alerts and too-late receipts are written below ``work``."""
    shared_dir(spark)
    receipts = _card_receipts(receipt_feed(spark, receipts_dir, max_files_per_trigger), SalesData(spark, dims_dir), allowed_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CARD_DAY, "deadline", "loaded_at", "province_id", F.lit(1).cast("bigint").alias("receipts"),
                            F.lit(batch_id).cast("bigint").alias("batch"))
        for earlier in [n for n in complete_numbers(spark, f"{work}/seen", "number") if n < batch_id][-1:]:
            rows = rows.unionByName(_open_days(spark.read.schema(_SEEN).parquet(f"{work}/seen/number={earlier}")))
        (rows.groupBy(*CARD_DAY, "deadline", "loaded_at", "province_id").agg(F.sum("receipts").alias("receipts"), F.max("batch").alias("batch"))
         .write.mode("overwrite").parquet(f"{work}/seen/number={batch_id}"))
        seen = spark.read.schema(_SEEN).parquet(f"{work}/seen/number={batch_id}")
        _alerts(seen, batch_id).write.mode("overwrite").parquet(f"{work}/alerts/batch={batch_id}")

    watching = receipts.where("loaded_at < deadline").writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    late = receipts.where("loaded_at >= deadline").drop("deadline").writeStream.format("parquet") \
        .option("path", f"{work}/late").option("checkpointLocation", f"{work}/late-checkpoint")
    return [start_stream(writer, available_now) for writer in (watching, late)]


def card_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The alerts raised so far: one row per card and day, with what was known when it was raised."""
    batches = complete_numbers(spark, f"{work}/alerts", "batch")
    written = spark.read.schema(f"{_ALERT}, batch int").option("basePath", f"{work}/alerts") \
        .parquet(*[f"{work}/alerts/batch={n}" for n in batches]) if batches else spark.createDataFrame([], f"{_ALERT}, batch int")
    latest = written.groupBy("customer_id", "sale_date").agg(F.max_by(F.struct("moment", "receipts", "provinces"), "batch").alias("alert"))
    return latest.select("customer_id", "sale_date", F.timestamp_micros("alert.moment").alias("alerted_at"), "alert.receipts", "alert.provinces")


#: DuckDB statement of the alerts over receipts that have all arrived.
CARD_ALERTS_SQL = """
WITH counting AS (
  SELECT r.customer_id, r.sale_date, r.loaded_at, st.province_id
  FROM receipts r
  JOIN stores st ON st.store_id = r.store_id
  JOIN provinces p ON p.province_id = st.province_id
  WHERE r.sale_date IS NOT NULL AND r.loaded_at < r.sale_date + 32
    AND r.customer_id IN (SELECT customer_id FROM shoppers WHERE has_card)),
entered AS (
  SELECT customer_id, sale_date, province_id, min(loaded_at) AS loaded_at FROM counting GROUP BY ALL),
alerts AS (
  SELECT customer_id, sale_date, loaded_at AS alerted_at FROM entered
  QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY loaded_at) = 2)
SELECT a.customer_id, a.sale_date, a.alerted_at, count(*)::BIGINT AS receipts,
       count(DISTINCT c.province_id)::BIGINT AS provinces
FROM alerts a
JOIN counting c ON c.customer_id = a.customer_id AND c.sale_date = a.sale_date AND c.loaded_at <= a.alerted_at
GROUP BY ALL"""
