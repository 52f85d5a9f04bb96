"""Streaming pricing, live reports and exactly-once delivery of the line feeds.

* ``stream_price_lines``: every micro-batch is priced and merged into the
  priced-line table by line key (latest ``loaded_at`` wins).  Lines whose
  header or web shopper is not there yet are kept in a small *pending* set
  and priced again in later batches until the header arrives.
* ``stream_units_by_category``: the same merge, plus the change each batch
  makes to units and discounted units per category (new contribution minus
  the replaced one), summed into the report after every batch.
* ``stream_revenue_by_day``: rows arriving 32 or more days after their sale
  date (a 31-day lateness allowance in event time) go to a side table and
  never change a result; the others update daily revenue the same way.
* ``stream_dedup_lines``: every batch appends the rows that the table of
  delivered rows lacks.

``foreachBatch`` sinks are at-least-once; every batch writes to folders named
by its batch id and the merge is idempotent.  Each batch's report change is
stored once and compares the batch with earlier versions of the table only,
so a replayed batch neither loses nor double counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.pricing import DEFAULT_TIERS, DiscountTiers, line_revenue
from ..operators.asof import price_intervals
from ..operators.lines import HEADER_KEY, LINE_KEY, ONLINE, RETAIL, by_header, current_lines, id_bounds, sharing_headers
from ..plans.pricing import PRICED_COLUMNS, attach_headers, price_attached, price_lines, pricing_headers
from ..plans.store import PricedLineTable
from ..session import complete_numbers, is_complete, shared_dir
from ..sources.tables import SalesData
from .feeds import line_feed, with_header_arrivals

RAW_COLUMNS = ["channel", "doc_id", "product_id", "quantity", "loaded_at"]
RAW_SCHEMA = "channel string, doc_id bigint, product_id bigint, quantity int, loaded_at timestamp"
NO_IDS = (1, 0)  # an empty range
#: Batches after which the priced-line table is compacted, so a lookup reads at most so many folders.
COMPACT_EVERY = 20
#: Rows of a batch up to which its header ids are sent to every task.
FEW_ROWS = 200_000
#: States of a row in the daily revenue.
WAITING, LATE, COUNTED = "waiting", "late", "counted"


@dataclass
class StreamPaths:
    """Folders of one streaming job, all under one work folder."""

    work: str

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.work}/priced_lines"

    def batch_dir(self, kind: str, batch_id: int) -> str:
        return f"{self.work}/{kind}/batch={batch_id}"


def _add_to_report(spark: SparkSession, paths: "StreamPaths", batch_id: int,
                   delta: DataFrame, keys: list[str], measures: list[str]) -> None:
    """report(batch) = report(previous batch) + this batch's change.

    Constant work per batch; a replay recomputes the same sum because the
    previous report and this batch's change are both stored.
    """
    folder = f"{paths.work}/report"
    parts = delta.select(*keys, *measures)
    earlier = [n for n in complete_numbers(spark, folder, "batch") if n < batch_id]
    if earlier:
        parts = parts.unionByName(
            spark.read.parquet(f"{folder}/batch={earlier[-1]}").select(*keys, *measures))
    summed = parts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    summed.write.mode("overwrite").parquet(paths.batch_dir("report", batch_id))


class _PricingBatch:
    """Price one micro-batch (plus pending rows) and merge it into the table.

    A row stays pending until its header lands, however long that takes.
    """

    def __init__(self, spark: SparkSession, dims_dir: str, paths: StreamPaths,
                 tiers: DiscountTiers, extra: tuple[str, ...] = ("waiting",), valid: str = "true"):
        self.spark = spark
        self.dims_dir = dims_dir
        self.paths = paths
        self.tiers = tiers
        self.table = PricedLineTable(spark, paths.table, extra, valid)

    def pending_before(self, batch_id: int) -> DataFrame:
        """Raw rows still waiting for a header after the previous batch."""
        earlier = [n for n in complete_numbers(self.spark, f"{self.paths.work}/pending", "batch") if n < batch_id]
        if earlier:
            return self.spark.read.schema(RAW_SCHEMA).parquet(self.paths.batch_dir("pending", earlier[-1]))
        return self.spark.createDataFrame([], RAW_SCHEMA)

    def once(self, path: str, build, schema: str | None = None) -> DataFrame:
        """Write ``build()`` to ``path`` unless an earlier attempt of this batch
        did, then read it.  A replayed batch thus reuses what its first attempt
        decided, even if dimension tables changed in between."""
        if not is_complete(self.spark, path):
            build().write.mode("overwrite").option("compression", "zstd").parquet(path)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def raw_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch plus pending rows, read where they landed."""
        return batch.select(*RAW_COLUMNS).unionByName(self.pending_before(batch_id))

    def dims_for(self, raw: DataFrame) -> SalesData:
        """Dimension tables, with the header tables cut to the ids of the batch.

        Their range skips files.  A small batch also sends its ids to every task, so
        header tables are not shuffled; a large one sends a bitmap of its headers, so
        hardly any others are.
        """
        data = SalesData(self.spark, self.dims_dir)
        bounds = id_bounds(raw)
        few = raw.count() <= FEW_ROWS

        def cut(headers: DataFrame, channel: str, key: str) -> DataFrame:
            headers = headers.where(F.col(key).between(*bounds.get(channel, NO_IDS)))
            if not few:
                keyed = headers.withColumns({"channel": F.lit(channel), "doc_id": F.col(key)})
                return sharing_headers(keyed, raw.select(*HEADER_KEY)).select(*headers.columns)
            ids = raw.filter(F.col("channel") == channel).select(F.col("doc_id").alias(key))
            return headers.join(F.broadcast(ids), key, "left_semi")

        return data.replace(receipts=cut(data.receipts, RETAIL, "receipt_id"),
                            web_orders=cut(data.web_orders, ONLINE, "order_id"))

    def keep_pending(self, waiting: DataFrame, batch_id: int) -> None:
        self.once(self.paths.batch_dir("pending", batch_id), lambda: waiting.select(*RAW_COLUMNS), RAW_SCHEMA)

    def price(self, batch: DataFrame, batch_id: int) -> int:
        """Price the batch into the table, as the version returned; rows without
        header or web shopper are written for the next batch as well."""
        version = batch_id + 1
        if not self.table.has(version):
            # The rows are counted, looked up and priced: kept on disk meanwhile, their files are read once.
            raw = self.raw_rows(batch, batch_id).persist(StorageLevel.DISK_ONLY)
            try:
                data = self.dims_for(raw)
                priced = price_lines(current_lines(raw), pricing_headers(data),
                                     price_intervals(data.products, data.price_changes), self.tiers)
                waiting = ~F.col("header_found") | ((F.col("channel") == ONLINE) & ~F.col("shopper_found"))
                self.table.merge(priced.withColumn("waiting", waiting), version, in_ranges=False)
            finally:
                raw.unpersist()
        self.keep_pending(self.table.change(version).filter("waiting"), batch_id)
        return version

    def finish(self, batch_id: int) -> None:
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.table.compact()


def start_stream(writer, available_now: bool) -> StreamingQuery:
    """Start a stream.  ``available_now`` processes what has landed, in
    batches of the configured size, and returns when done; otherwise the
    query keeps running (default micro-batch trigger) and is returned."""
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def stream_price_lines(spark: SparkSession, dims_dir: str, retail_dir: str,
                       online_dir: str, work: str, max_files_per_trigger: int = 2,
                       tiers: DiscountTiers = DEFAULT_TIERS,
                       available_now: bool = True) -> StreamingQuery:
    """Price line rows as they arrive and merge them into the priced-line table."""
    paths = StreamPaths(work)
    shared_dir(spark)
    job = _PricingBatch(spark, dims_dir, paths, tiers)

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.price(batch, batch_id)
        job.finish(batch_id)

    feed = line_feed(spark, retail_dir, online_dir, max_files_per_trigger)
    writer = (with_header_arrivals(feed, dims_dir)
              .writeStream.foreachBatch(handle)
              .option("checkpointLocation", paths.checkpoint))
    return start_stream(writer, available_now)


def priced_table(spark: SparkSession, work: str) -> DataFrame:
    return PricedLineTable(spark, StreamPaths(work).table).read()


def _units_change(data: SalesData, table: PricedLineTable, version: int) -> DataFrame:
    """What the lines that a merge changed add to the units of each category."""
    discounted = F.when(F.col("discount_pct").isNotNull(), F.col("quantity")).otherwise(0)
    changed = table.changed_lines(version, product_id=F.col("product_id"), units=F.col("quantity"),
                                  discounted_units=discounted)
    measures = ["units", "discounted_units"]
    per_product = changed.groupBy("product_id").agg(
        *[F.sum(F.col(m) - F.coalesce(f"old.{m}", F.lit(0))).alias(m) for m in measures])
    products = data.products.select("product_id", "category_id")
    cats = data.categories.select("category_id", "merchandise")
    return (per_product.join(products, "product_id").join(cats, "category_id")
            .groupBy("merchandise").agg(*[F.sum(m).alias(m) for m in measures]))


def stream_units_by_category(spark: SparkSession, dims_dir: str, retail_dir: str,
                             online_dir: str, work: str, max_files_per_trigger: int = 2,
                             tiers: DiscountTiers = DEFAULT_TIERS,
                             available_now: bool = True) -> StreamingQuery:
    """Keep units and discounted units per category current as lines stream in."""
    paths = StreamPaths(work)
    shared_dir(spark)
    job = _PricingBatch(spark, dims_dir, paths, tiers)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = job.price(batch, batch_id)
        delta = job.once(paths.batch_dir("deltas", batch_id),
                         lambda: _units_change(SalesData(spark, dims_dir), job.table, version))
        _add_to_report(spark, paths, batch_id, delta, ["merchandise"], ["units", "discounted_units"])
        job.finish(batch_id)

    feed = line_feed(spark, retail_dir, online_dir, max_files_per_trigger)
    writer = (with_header_arrivals(feed, dims_dir)
              .writeStream.foreachBatch(handle)
              .option("checkpointLocation", paths.checkpoint))
    return start_stream(writer, available_now)


def latest_report(spark: SparkSession, work: str) -> DataFrame:
    """The report written by the most recent batch, in its published columns."""
    folder = f"{work}/report"
    batches = complete_numbers(spark, folder, "batch")
    if not batches:
        raise LookupError(f"no batch has written a report to {folder} yet")
    report = spark.read.parquet(f"{folder}/batch={batches[-1]}")
    if "priced" in report.columns:
        # Daily revenue: NULL for a day none of whose lines has a unit price.
        return report.select("sale_date", F.when(F.col("priced") > 0, F.col("revenue"))
                             .cast("decimal(38,2)").alias("revenue"))
    return report.select("merchandise", F.col("units").cast("bigint").alias("units"),
                         F.col("discounted_units").cast("bigint").alias("discounted_units"))


def _dated_rows(data: SalesData, raw: DataFrame, allowed_days: int, tiers: DiscountTiers) -> DataFrame:
    """Priced rows with their sale date and ``state``: waiting for a header, too late, or counted.

    Of the counted rows only the latest of each line is kept.  Undated rows are left out.
    """
    deadline = F.date_add("sale_date", allowed_days + 1).cast("timestamp")
    state = (F.when(~F.col("header_found"), WAITING).when(F.col("sale_date").isNull(), None)
             .when(F.col("loaded_at") >= deadline, LATE).when(F.col("quantity") > 0, COUNTED))
    latest_first = Window.partitionBy(*LINE_KEY, "state").orderBy(F.col("loaded_at").desc())
    rows = (attach_headers(by_header(raw), pricing_headers(data)).withColumn("state", state).where("state is not null")
            .withColumn("_place", F.row_number().over(latest_first))
            .where((F.col("state") != COUNTED) | (F.col("_place") == 1)))
    priced = price_attached(rows, price_intervals(data.products, data.price_changes), tiers)
    return priced.select(*PRICED_COLUMNS, "sale_date", "state")


def _revenue_change(table: PricedLineTable, version: int) -> DataFrame:
    """What the lines that a merge changed add to the revenue and the number of priced lines of each day."""
    # A line keeps its sale date, so days that no row of the merge belongs to are not read.
    first, last = table.change(version).where(table.valid).agg(F.min("sale_date"), F.max("sale_date")).first()
    changed = table.changed_lines(
        version, F.col("sale_date").between(F.lit(first), F.lit(last)), sale_date=F.col("sale_date"),
        revenue=line_revenue(F.col("quantity"), F.col("unit_price")).cast("decimal(18,2)"))
    measures = {"revenue": lambda c: F.coalesce(F.col(c), F.lit(0)), "priced": lambda c: F.col(c).isNotNull().cast("int")}
    return changed.groupBy("sale_date").agg(
        *[(F.sum(of("revenue")) - F.sum(of("old.revenue"))).alias(m) for m, of in measures.items()])


def stream_revenue_by_day(spark: SparkSession, dims_dir: str, retail_dir: str,
                          online_dir: str, work: str, allowed_days: int = 31,
                          max_files_per_trigger: int = 2,
                          tiers: DiscountTiers = DEFAULT_TIERS,
                          available_now: bool = True) -> StreamingQuery:
    """Daily revenue from the line feeds with a lateness allowance of ``allowed_days``.

    A row is too late when ``loaded_at >= sale_date + (allowed_days + 1)``
    days at midnight; it is written to the ``late`` side table and ignored.
    Rows whose header is missing or undated are ignored as well.  Revenue
    per day is kept with the number of priced lines, so a day whose lines
    all lack a price shows NULL revenue.
    """
    paths = StreamPaths(work)
    shared_dir(spark)
    job = _PricingBatch(spark, dims_dir, paths, tiers, ("sale_date", "state"), f"state = '{COUNTED}'")
    table = job.table

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if not table.has(version):
            raw = job.raw_rows(batch, batch_id)
            table.merge(_dated_rows(job.dims_for(raw), raw, allowed_days, tiers), version, in_ranges=False)
        rows = table.change(version)
        # Rows whose header has not landed yet wait for a later batch.
        job.keep_pending(rows.filter(F.col("state") == WAITING), batch_id)
        job.once(paths.batch_dir("late", batch_id),
                 lambda: rows.filter(F.col("state") == LATE).select(*RAW_COLUMNS), RAW_SCHEMA)
        delta = job.once(paths.batch_dir("deltas", batch_id), lambda: _revenue_change(table, version))
        _add_to_report(spark, paths, batch_id, delta, ["sale_date"], ["revenue", "priced"])
        job.finish(batch_id)

    feed = line_feed(spark, retail_dir, online_dir, max_files_per_trigger)
    writer = (with_header_arrivals(feed, dims_dir)
              .writeStream.foreachBatch(handle)
              .option("checkpointLocation", paths.checkpoint))
    return start_stream(writer, available_now)


def stream_dedup_lines(spark: SparkSession, retail_dir: str, online_dir: str, work: str,
                       max_files_per_trigger: int = 2,
                       available_now: bool = True) -> StreamingQuery:
    """Each distinct raw line row exactly once, appended to the table of delivered rows.

    A batch delivers the rows that no earlier batch did, however old they
    are.  It looks only at delivered rows of its own span of ``loaded_at``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        target = f"{work}/distinct_lines/batch={batch_id}"
        if is_complete(spark, target):
            return
        rows = batch.select(*RAW_COLUMNS).distinct()
        first, last = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        delivered = delivered_lines(spark, work)
        if first is not None:
            delivered = delivered.where(F.col("loaded_at").isNull() | F.col("loaded_at").between(first, last))
        delivered = delivered.select(*[F.col(c).alias(f"_{c}") for c in RAW_COLUMNS])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RAW_COLUMNS]
        rows.join(delivered, same, "left_anti").write.mode("overwrite").parquet(target)

    writer = (line_feed(spark, retail_dir, online_dir, max_files_per_trigger)
              .writeStream.foreachBatch(handle)
              .option("checkpointLocation", StreamPaths(work).checkpoint))
    return start_stream(writer, available_now)


def delivered_lines(spark: SparkSession, work: str) -> DataFrame:
    """The rows that ``stream_dedup_lines`` has delivered."""
    folder = f"{work}/distinct_lines"
    batches = [f"{folder}/batch={n}" for n in complete_numbers(spark, folder, "batch")]
    if not batches:
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(*batches)


__all__ = ["stream_price_lines", "stream_units_by_category", "stream_revenue_by_day",
           "stream_dedup_lines", "priced_table", "delivered_lines", "latest_report", "RAW_SCHEMA"]
