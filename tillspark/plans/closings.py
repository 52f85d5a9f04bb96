"""Monthly deliveries into a lasting sales store, with the revenue restated after each.

A delivery is everything the feeds brought in one calendar month.  It changes
only its own lines and the stored lines whose header it brings, so the store
gets just these rows and the figures just their difference: what the lines are
worth now less what they counted for before.

A header comes once.  So the lines of the delivery's own headers are new, or were
waiting for them; only the rest, mostly late corrections, is looked up among earlier
headers and stored lines.

Layout below the store's folder: ``priced_lines`` (see ``PricedLineTable``),
``staged/delivery=<yyyymm>`` with a delivery's lines priced by its own headers,
``unmatched`` and ``others`` with the rest, before and after the look at earlier headers, and
``closings/delivery=<yyyymm>`` with the figures after it.  The figures are
written before the lines are merged, and both only once, so a delivery that is
loaded again, or repeated after a crash, changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pricing import line_revenue
from ..operators.lines import LINE_KEY, ONLINE, RETAIL, tag_lines
from ..session import complete_numbers, is_complete
from ..sources.tables import SalesData
from .pricing import PRICED_COLUMNS
from .store import PricedLineTable, price_rows

FEEDS = ("store_lines", "web_lines", "receipts", "web_orders")
LINE_COLUMNS = ["channel", "doc_id", "product_id", "quantity", "loaded_at"]


def _feeds(data: SalesData, condition: str) -> SalesData:
    """The same data with the four feeds cut to the rows that meet ``condition``."""
    return data.replace(**{name: data.table(name).where(condition) for name in FEEDS})


def delivery_months(data: SalesData) -> list[dt.date]:
    """First days of the months in which any feed was loaded."""
    months = None
    for name in FEEDS:
        found = data.table(name).select(F.trunc(F.col("loaded_at").cast("date"), "month").alias("month")).distinct()
        months = found if months is None else months.union(found)
    return sorted(row.month for row in months.distinct().collect() if row.month)


def _worth(lines: DataFrame, sign: int) -> DataFrame:
    revenue = F.coalesce(line_revenue(F.col("quantity"), F.col("unit_price")), F.lit(0))
    return lines.select(F.trunc("sale_date", "month").alias("sale_month"), F.lit(sign).cast("bigint").alias("lines"),
                        (revenue * sign).cast("decimal(38,2)").alias("revenue"))


def _with_headers_of(data: SalesData, lines: DataFrame) -> SalesData:
    """The same data with the headers cut to those of the lines."""
    def ids(channel: str, name: str) -> DataFrame:
        return lines.where(F.col("channel") == channel).select(F.col("doc_id").alias(name))

    return data.replace(receipts=data.receipts.join(ids(RETAIL, "receipt_id"), "receipt_id", "left_semi"),
                        web_orders=data.web_orders.join(ids(ONLINE, "order_id"), "order_id", "left_semi"))


def load_delivery(data: SalesData, store: str, month: dt.date) -> None:
    """Apply the delivery of one month to the store that the earlier ones left."""
    spark, number = data.spark, month.year * 100 + month.month
    table = PricedLineTable(spark, f"{store}/priced_lines")
    staged, others, closing = (f"{store}/{kind}/delivery={number}" for kind in ("staged", "others", "closings"))

    def price(known: SalesData, lines: DataFrame, path: str) -> DataFrame:
        price_rows(known, lines, detail=True).select(*PRICED_COLUMNS, "sale_date", "header_found").write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    if not is_complete(spark, closing):
        start, end = (f"timestamp'{day} 00:00:00'" for day in (month, (month + dt.timedelta(days=31)).replace(day=1)))
        brought = _feeds(data, f"loaded_at >= {start} and loaded_at < {end}")
        lines = tag_lines(brought.store_lines, brought.web_lines)
        earlier = [n for n in complete_numbers(spark, f"{store}/closings", "delivery") if n < number][-1:]
        waiting = [spark.read.parquet(f"{store}/others/delivery={n}").where("not header_found") for n in earlier]
        for w in waiting:
            lines = lines.union(w.select(*LINE_COLUMNS))
        own = price(brought, lines, staged)
        own.where("not header_found").select(*LINE_COLUMNS).write.mode("overwrite").parquet(f"{store}/unmatched/delivery={number}")
        rest = spark.read.parquet(f"{store}/unmatched/delivery={number}")
        rest = price(_with_headers_of(_feeds(data, f"loaded_at < {start}"), rest), rest, others)

        late = rest.where("header_found")
        replaced = table.previous_rows(late).join(late.select(*LINE_KEY, "sale_date"), LINE_KEY)
        figures = _worth(own.where("header_found"), 1).union(_worth(rest, 1)).union(_worth(replaced, -1))
        for w in waiting:
            figures = figures.union(_worth(w, -1))
        for n in earlier:
            figures = figures.union(spark.read.parquet(f"{store}/closings/delivery={n}").select("sale_month", "lines", "revenue"))
        (figures.groupBy("sale_month").agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
         .where("lines > 0").select(F.lit(month).alias("delivery_month"), "*").coalesce(1)
         .write.mode("overwrite").parquet(closing))
    table.merge(spark.read.parquet(staged).where("header_found").union(spark.read.parquet(others)), version=number)


def monthly_closings(data: SalesData, store: str) -> DataFrame:
    """Load all deliveries in order; lines and revenue per month of sale as known after each."""
    for month in delivery_months(data):
        load_delivery(data, store, month)
    folders = [f"{store}/closings/delivery={n}" for n in complete_numbers(data.spark, f"{store}/closings", "delivery")]
    if not folders:
        return data.spark.createDataFrame([], "delivery_month date, sale_month date, lines bigint, revenue decimal(38,2)")
    return data.spark.read.parquet(*folders).orderBy("delivery_month", "sale_month")
