"""Sale lines and sale headers of both channels as one model.

The two line feeds (store receipts and web orders) become one DataFrame with a
``channel`` tag ('retail' or 'online') and a ``doc_id`` (receipt or order id),
so every job keys a header as ``(channel, doc_id)`` with a plain equi-join.
The feeds are dirty: rows are re-sent, corrected later, or carry a quantity
that is null or not positive.  A *current line* is, per line key
``(channel, doc_id, product_id)``, the row with the latest ``loaded_at`` among
rows with a positive quantity.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETAIL = "retail"
ONLINE = "online"
LINE_KEY = ["channel", "doc_id", "product_id"]
HEADER_KEY = ["channel", "doc_id"]
#: Line rows that one task gets on average, at most, so its memory does not grow with the feeds.
TASK_ROWS = 1_000_000
#: Bits of the bitmap in ``mark_headers``: for each row, and at most.
ROW_BITS, MOST_BITS = 8, 1 << 30


def tag_lines(store_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Raw line rows of both feeds: channel, doc_id, product_id, quantity, loaded_at."""
    retail = store_lines.select(F.lit(RETAIL).alias("channel"),
                                F.col("receipt_id").alias("doc_id"),
                                "product_id", "quantity", "loaded_at")
    online = web_lines.select(F.lit(ONLINE).alias("channel"),
                              F.col("order_id").alias("doc_id"),
                              "product_id", "quantity", "loaded_at")
    return retail.unionByName(online)


def by_header(raw: DataFrame, expected: int | None = None) -> DataFrame:
    """Line rows dealt out by header, over more tasks than usual if the feeds need them.

    Unless their ``expected`` number is given, the rows are counted first, which
    Parquet files answer from their footers.
    """
    tasks = math.ceil((raw.count() if expected is None else expected) / TASK_ROWS)
    usual = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(tasks, *HEADER_KEY) if tasks > usual else raw.repartition(*HEADER_KEY)


def current_lines(raw: DataFrame) -> DataFrame:
    """Latest valid row per line key.

    Rows are shuffled once, by header, and sorted once: the choice of the latest
    row, a join with the headers and figures per header all find them in place.
    Copies of a line stream past one another in the sorted rows, so no task holds
    more than it sorts.  Rows with the same key and ``loaded_at`` are identical,
    so the quantity at the latest ``loaded_at`` is well defined.
    """
    latest_first = Window.partitionBy(*LINE_KEY).orderBy(F.col("loaded_at").desc())
    return (by_header(raw).filter(F.col("quantity") > 0)
            .withColumn("_place", F.row_number().over(latest_first))
            .filter("_place = 1")
            .select(*LINE_KEY, "quantity", "loaded_at"))


def distinct_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw rows with exact copies removed (any quantity)."""
    return raw.dropDuplicates(["channel", "doc_id", "product_id", "loaded_at"])


def unique_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per customer_id; repeated shopper rows are exact copies."""
    return shoppers.dropDuplicates(["customer_id"])


def sale_headers(receipts: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Headers of both channels keyed by (channel, doc_id).

    Columns: channel, doc_id, sale_date, promo, customer_id, store_id
    (NULL for web orders), header_loaded_at.
    """
    retail = receipts.select(F.lit(RETAIL).alias("channel"),
                             F.col("receipt_id").alias("doc_id"),
                             "sale_date", "promo", "customer_id", "store_id",
                             F.col("loaded_at").alias("header_loaded_at"))
    online = web_orders.select(F.lit(ONLINE).alias("channel"),
                               F.col("order_id").alias("doc_id"),
                               "sale_date", "promo", "customer_id",
                               F.lit(None).cast("bigint").alias("store_id"),
                               F.col("loaded_at").alias("header_loaded_at"))
    return retail.unionByName(online)


def headers_with_shopper(receipts: DataFrame, web_orders: DataFrame,
                         shoppers: DataFrame) -> DataFrame:
    """Headers plus the named shopper's card flag and province.

    Adds ``shopper_found``, ``has_card``, ``customer_province_id`` and the
    shopper's name and contact columns (pruned by Catalyst when unused).  The
    shopper join is keyed on customer_id; one corporate account may hold a
    large share of the headers, which adaptive execution splits as a skewed
    join partition (the shopper side is unique per key).
    """
    shop = unique_shoppers(shoppers).select(
        F.col("customer_id").alias("_cid"), "has_card",
        F.col("province_id").alias("customer_province_id"),
        "first_name", "last_name", "mail", "phone")
    headers = sale_headers(receipts, web_orders)
    # Anonymous headers (nearly half of all receipts) cannot match a shopper:
    # they bypass the join instead of hashing into one NULL-key partition.
    named = headers.filter(F.col("customer_id").isNotNull())
    anonymous = headers.filter(F.col("customer_id").isNull())
    joined = named.join(shop, named["customer_id"] == shop["_cid"], "left")
    shopper_columns = [("has_card", "boolean"), ("customer_province_id", "bigint"),
                       ("first_name", "string"), ("last_name", "string"),
                       ("mail", "string"), ("phone", "string")]
    matched = joined.select(*headers.columns,
                            F.col("_cid").isNotNull().alias("shopper_found"),
                            *[c for c, _ in shopper_columns])
    unmatched = anonymous.select(*headers.columns, F.lit(False).alias("shopper_found"),
                                 *[F.lit(None).cast(t).alias(c) for c, t in shopper_columns])
    return matched.unionByName(unmatched)


def id_bounds(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """Lowest and highest header id of each channel among ``rows``.

    As a filter on a stored table they let parquet statistics skip files.
    """
    found = rows.groupBy("channel").agg(F.min("doc_id"), F.max("doc_id")).collect()
    return {channel: (low, high) for channel, low, high in found if low is not None}


def mark_headers(stored: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``stored`` with the column ``name``: true for lines whose header a line in ``rows`` has, and for few others.

    Headers are hashed to the bits of a bitmap that goes to every task, so nothing is shuffled.
    """
    place = F.pmod(F.xxhash64(*HEADER_KEY), F.lit(min(ROW_BITS * rows.count() + 1, MOST_BITS))) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    named = rows.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.ascii(F.decode(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return stored.join(F.broadcast(named), bucket == F.col("_bucket"), "left").withColumn(name, found).drop("_bucket", "_bits")


def sharing_headers(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """``stored`` without most of the lines whose header no line in ``rows`` has.

    What is dropped is never shuffled.  Lines of the headers in ``rows`` all stay.
    """
    return mark_headers(stored, rows, "_shared").where("_shared").drop("_shared")
