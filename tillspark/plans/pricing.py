"""Price every current sale line of both channels.

For each current line (latest valid row per line key) the job looks up the
header (promo code, customer, sale date, store), for web orders the shopper's
card flag, and the product's list price in force when the line arrived; then
it derives the discount percent and the discounted unit price.

Plan shape: the line feeds are deduplicated by an aggregate (partial
aggregation before the shuffle), joined to the headers on (channel, doc_id)
(sort-merge at scale, both sides shuffled on the header key) and to the small
price-interval table (broadcast when small).  Headers are joined to shoppers
once, before meeting the much larger line table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.pricing import DEFAULT_TIERS, DiscountTiers, discount_pct, unit_price
from ..operators.asof import price_as_of, price_intervals
from ..operators.lines import (HEADER_KEY, ONLINE, RETAIL, current_lines,
                               headers_with_shopper, sale_headers, tag_lines)
from ..sources.tables import SalesData

PRICED_COLUMNS = ["channel", "doc_id", "product_id", "quantity", "loaded_at",
                  "base_price", "discount_pct", "unit_price"]


def attach_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Left-join lines to ``headers_with_shopper`` rows on (channel, doc_id).

    Adds header_found and shopper_found (never NULL) and the header columns:
    sale_date, promo, customer_id, store_id, has_card, customer_province_id.
    """
    joined = lines.join(headers.withColumn("header_found", F.lit(True)), HEADER_KEY, "left")
    return (joined
            .withColumn("header_found", F.coalesce(F.col("header_found"), F.lit(False)))
            .withColumn("shopper_found", F.coalesce(F.col("shopper_found"), F.lit(False))))


def is_loyal() -> Column:
    """Whether the loyalty rule holds: a named customer in stores, a card online."""
    return F.when(F.col("channel") == RETAIL, F.col("customer_id").isNotNull()).otherwise(F.col("has_card"))


def price_attached(lines: DataFrame, intervals: DataFrame,
                   tiers: DiscountTiers = DEFAULT_TIERS) -> DataFrame:
    """Add base_price, product_known, discount_pct and unit_price to lines
    that already carry their header attributes."""
    with_price = price_as_of(lines, intervals)
    channel = F.col("channel")
    loyal = F.col("loyal") if "loyal" in lines.columns else is_loyal()
    eligible = (F.col("product_known") & F.col("header_found")
                & ((channel == RETAIL) | F.col("shopper_found")))
    pct = discount_pct(F.col("promo"), loyal, F.col("base_price"), eligible, tiers)
    return (with_price.withColumn("discount_pct", pct)
            .withColumn("unit_price", unit_price(F.col("base_price"), F.col("discount_pct"))))


def price_lines(lines: DataFrame, headers: DataFrame, intervals: DataFrame,
                tiers: DiscountTiers = DEFAULT_TIERS) -> DataFrame:
    """Price line rows (channel, doc_id, product_id, quantity, loaded_at).

    ``headers`` comes from ``headers_with_shopper``.  The result keeps the
    header attributes next to the priced columns: header_found, sale_date,
    promo, customer_id, store_id, shopper_found, has_card,
    customer_province_id, product_known.
    """
    return price_attached(attach_headers(lines, headers), intervals, tiers)


def current_lines_detail(data: SalesData) -> DataFrame:
    """Current lines with header attributes, without prices.

    Reports that need units, headers or locations but no price read this and
    skip the price lookup altogether.
    """
    raw = tag_lines(data.store_lines, data.web_lines)
    headers = headers_with_shopper(data.receipts, data.web_orders, data.shoppers)
    return attach_headers(current_lines(raw), headers)


def priced_lines_detail(data: SalesData, tiers: DiscountTiers = DEFAULT_TIERS,
                        raw: DataFrame | None = None) -> DataFrame:
    """Current priced lines with their header attributes (see ``price_lines``)."""
    if raw is None:
        raw = tag_lines(data.store_lines, data.web_lines)
    headers = headers_with_shopper(data.receipts, data.web_orders, data.shoppers)
    intervals = price_intervals(data.products, data.price_changes)
    return price_lines(current_lines(raw), headers, intervals, tiers)


def receipt_headers(data: SalesData) -> DataFrame:
    """Store headers in the columns of ``headers_with_shopper``, the shopper's being NULL."""
    headers = sale_headers(data.receipts, data.web_orders).filter(F.col("channel") == RETAIL)
    return headers.select(
        *headers.columns, F.lit(False).alias("shopper_found"),
        F.lit(None).cast("boolean").alias("has_card"),
        F.lit(None).cast("bigint").alias("customer_province_id"),
        *[F.lit(None).cast("string").alias(c) for c in ("first_name", "last_name", "mail",
                                                        "phone")])


def pricing_headers(data: SalesData) -> DataFrame:
    """Headers with their date and what prices depend on, in few bytes.

    Shoppers are looked up for web orders only.
    """
    online = headers_with_shopper(data.receipts, data.web_orders, data.shoppers).filter(F.col("channel") == ONLINE)
    return receipt_headers(data).unionByName(online).select(
        *HEADER_KEY, "sale_date", "promo", is_loyal().alias("loyal"), "shopper_found")


def priced_store_lines(data: SalesData, tiers: DiscountTiers = DEFAULT_TIERS) -> DataFrame:
    """Current store lines only, priced; same columns as ``priced_lines_detail``.

    Store pricing needs only receipts (loyalty is "the receipt names a
    customer"), so web orders and shoppers are neither read nor joined; the
    shopper columns are NULL here.
    """
    raw = tag_lines(data.store_lines, data.web_lines).filter(F.col("channel") == RETAIL)
    headers = receipt_headers(data)
    intervals = price_intervals(data.products, data.price_changes)
    return price_lines(current_lines(raw), headers, intervals, tiers)


def price_sale_lines(data: SalesData, tiers: DiscountTiers = DEFAULT_TIERS) -> DataFrame:
    """The priced-line table: one row per current line, priced-line columns only."""
    return priced_lines_detail(data, tiers).select(*PRICED_COLUMNS)


def write_priced_lines(priced: DataFrame, path: str) -> None:
    """Write the priced-line table partitioned by channel (overwrite)."""
    priced.write.mode("overwrite").partitionBy("channel").parquet(path)


__all__ = ["PRICED_COLUMNS", "price_lines", "priced_lines_detail", "price_sale_lines",
           "write_priced_lines", "RETAIL", "ONLINE"]


# DuckDB statement of the priced current lines (with header attributes), the
# common table expressions every report oracle starts from.  Tables are
# views named as the raw tables.
PRICED_LINES_CTE = """
raw_lines AS (
  SELECT 'retail' AS channel, receipt_id AS doc_id, product_id, quantity, loaded_at
  FROM store_lines
  UNION ALL
  SELECT 'online', order_id, product_id, quantity, loaded_at FROM web_lines),
cur AS (
  SELECT channel, doc_id, product_id, quantity, loaded_at FROM raw_lines
  WHERE quantity > 0
  QUALIFY row_number() OVER (PARTITION BY channel, doc_id, product_id
                             ORDER BY loaded_at DESC) = 1),
hdr AS (
  SELECT 'retail' AS channel, receipt_id AS doc_id, sale_date, promo, customer_id, store_id
  FROM receipts
  UNION ALL
  SELECT 'online', order_id, sale_date, promo, customer_id, NULL::BIGINT FROM web_orders),
shop AS (SELECT DISTINCT * FROM shoppers),
pc AS (SELECT DISTINCT * FROM price_changes),
priced_base AS (
  SELECT c.*, h.doc_id IS NOT NULL AS header_found, h.sale_date, h.promo, h.customer_id,
         h.store_id, s.customer_id IS NOT NULL AS shopper_found, s.has_card,
         s.province_id AS customer_province_id, p.product_id IS NOT NULL AS product_known,
         CASE WHEN p.product_id IS NULL THEN NULL
              ELSE coalesce((SELECT arg_max(pc.base_price, pc.valid_from) FROM pc
                             WHERE pc.product_id = c.product_id
                               AND pc.valid_from <= c.loaded_at), p.base_price)
         END AS base_price
  FROM cur c
  LEFT JOIN hdr h ON h.channel = c.channel AND h.doc_id = c.doc_id
  LEFT JOIN shop s ON s.customer_id = h.customer_id
  LEFT JOIN products p ON p.product_id = c.product_id),
priced_pct AS (
  SELECT *,
    CASE WHEN NOT product_known OR NOT header_found
              OR (channel = 'online' AND NOT shopper_found) THEN NULL
         WHEN promo THEN 30
         WHEN NOT promo AND (CASE WHEN channel = 'retail' THEN customer_id IS NOT NULL
                                  ELSE has_card END)
              AND base_price >= 50 AND base_price < 100 THEN 20
         WHEN NOT promo AND (CASE WHEN channel = 'retail' THEN customer_id IS NOT NULL
                                  ELSE has_card END)
              AND base_price >= 100 THEN 10
    END::INTEGER AS discount_pct
  FROM priced_base),
priced AS (
  SELECT *, CAST(round(base_price * (100 - coalesce(discount_pct, 0)) * 0.01, 2)
                 AS DECIMAL(10,2)) AS unit_price
  FROM priced_pct)
"""

PRICE_SALE_LINES_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT channel, doc_id, product_id, quantity, loaded_at, base_price, discount_pct, unit_price
FROM priced
"""
