"""The sales reports: units, discounted units, revenue and loyalty cards.

The nine dashboard reports (units and discounted units by merchandise
category, product, region and province; units by province over both
channels; category units; revenue by month name and by store; the loyalty
card count) plus their derived and finer-grained companions.  Each is a
function of a ``Sales`` context returning a DataFrame in the report's order.

All measures are sums, so Spark aggregates partially on each partition
before shuffling: a hot product or store never concentrates raw lines in
one task.  Windows only run over already-aggregated rows whose partitions are
bounded by the calendar or the catalog (days per store or per year, products
per category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.pricing import line_revenue, money_sum
from ..functions.shaping import (euro_text, month_index, ratio_tenths, share_pct,
                                 store_label)
from ..operators.lines import RETAIL, distinct_raw_lines, sale_headers, tag_lines
from ..session import reliable_checkpoint
from .context import Sales
from .pricing import PRICED_LINES_CTE


def _units() -> F.Column:
    return F.sum("quantity").cast("bigint").alias("units")


def _discounted_units() -> F.Column:
    return F.sum(F.when(F.col("discount_pct").isNotNull(), F.col("quantity"))
                 .otherwise(F.lit(0))).cast("bigint").alias("discounted_units")


def _revenue(name: str = "revenue") -> F.Column:
    return money_sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias(name)


# --- the nine dashboard reports --------------------------------------------

def units_by_category(s: Sales) -> DataFrame:
    """Units and discounted units per merchandise category, both channels."""
    return (s.with_category.groupBy("merchandise")
            .agg(_units(), _discounted_units()).orderBy("merchandise"))


def units_by_product(s: Sales) -> DataFrame:
    """Units and discounted units per product id (same-named products stay apart)."""
    names = s.data.products.select("product_id", "product_name")
    agg = s.priced.groupBy("product_id").agg(_units(), _discounted_units())
    return (agg.join(names, "product_id", "inner")
            .select("product_id", "product_name", "units", "discounted_units")
            .orderBy("product_name", "product_id"))


def units_by_region_retail(s: Sales) -> DataFrame:
    """Store-sale units per region of the store's province (known products only)."""
    lines = s.retail_located.filter(F.col("product_known"))
    return (lines.groupBy(F.col("loc_region_name").alias("region_name"))
            .agg(_units(), _discounted_units()).orderBy("region_name"))


def units_by_province_retail(s: Sales) -> DataFrame:
    """Store-sale units per province id of the store (known products only)."""
    lines = s.retail_located.filter(F.col("product_known"))
    return (lines.groupBy(F.col("loc_province_id").alias("province_id"),
                          F.col("loc_province_name").alias("province_name"),
                          F.col("loc_region_name").alias("region_name"))
            .agg(_units(), _discounted_units())
            .orderBy("region_name", "province_name", "province_id"))


def units_by_province(s: Sales) -> DataFrame:
    """Units per province over both channels; unlocated lines in one NULL group."""
    return (s.current_located.groupBy(F.col("loc_province_id").alias("province_id"),
                              F.col("loc_province_name").alias("province_name"),
                              F.col("loc_region_name").alias("region_name"))
            .agg(_units())
            .orderBy(F.desc("units"), F.asc_nulls_first("province_id")))


def category_units(s: Sales) -> DataFrame:
    """Units per merchandise category for the category chart."""
    return (s.lines_with_category.groupBy("merchandise").agg(_units())
            .orderBy(F.desc("units"), "merchandise"))


def revenue_by_month(s: Sales) -> DataFrame:
    """Revenue per English month name, years merged; undated lines in a NULL group."""
    month = F.date_format("sale_date", "MMMM")
    return s.priced.groupBy(month.alias("month")).agg(_revenue())


def revenue_by_store(s: Sales) -> DataFrame:
    """Store-sale revenue per store with its address, province and region."""
    return (s.retail_located
            .groupBy("store_id", F.col("store_address").alias("address"),
                     F.col("loc_province_name").alias("province_name"),
                     F.col("loc_region_name").alias("region_name"))
            .agg(_revenue())
            .orderBy(F.desc_nulls_last("revenue"), "store_id"))


def loyalty_cards(s: Sales) -> DataFrame:
    """Distinct registered customers holding a card; one row, 0 when none.

    Counted per distinct customer (repeated rows once) without a shuffle of
    whole rows: the distinct ids are aggregated partially, then counted.
    """
    holders = s.data.shoppers.filter(F.col("has_card") == F.lit(True)) \
        .select("customer_id").distinct()
    return holders.agg(F.count(F.lit(1)).cast("bigint").alias("cards"))


# --- finer grains and variants ----------------------------------------------

def revenue_by_day(s: Sales) -> DataFrame:
    """Revenue per sale date, both channels; undated lines in a NULL row."""
    return s.priced.groupBy("sale_date").agg(_revenue()).orderBy("sale_date")


def revenue_by_year_month(s: Sales) -> DataFrame:
    """Revenue per calendar year and month number (years kept apart)."""
    return (s.priced.groupBy(F.year("sale_date").alias("year"),
                             F.month("sale_date").alias("month"))
            .agg(_revenue()).orderBy("year", "month"))


def revenue_by_month_calendar(s: Sales) -> DataFrame:
    """Month revenue in calendar order, NULL revenue shown as 0.00."""
    by_month = revenue_by_month(s)
    return (by_month.select("month", month_index(F.col("month")).alias("month_index"),
                            F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))
                            .cast("decimal(38,2)").alias("revenue"))
            .orderBy("month_index", "month"))


def revenue_by_store_labelled(s: Sales) -> DataFrame:
    """Store revenue with a 'province - address' label and a whole-euro text."""
    by_store = revenue_by_store(s)
    return (by_store.select("store_id",
                            store_label(F.col("province_name"), F.col("address")).alias("label"),
                            "revenue", euro_text(F.col("revenue")).alias("revenue_text"))
            .orderBy(F.desc_nulls_last("revenue"), "store_id"))


def running_revenue_by_day(s: Sales) -> DataFrame:
    """Daily revenue with the year-to-date running total (window per year)."""
    daily = (revenue_by_day(s).filter(F.col("sale_date").isNotNull())
             .select("sale_date", F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))
                     .cast("decimal(38,2)").alias("revenue")))
    ytd = (Window.partitionBy(F.year("sale_date")).orderBy("sale_date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.withColumn("running_revenue",
                             F.sum("revenue").over(ytd).cast("decimal(38,2)"))
            .orderBy("sale_date"))


def _top_rows(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose measure equals the maximum (all ties); none if df is empty."""
    best = df.agg(F.max(measure).alias("_best"))
    return df.join(F.broadcast(best), df[measure] == best["_best"], "inner").drop("_best")


def top_selling_category(s: Sales) -> DataFrame:
    """The merchandise category (or tied categories) with the most units."""
    return _top_rows(category_units(s), "units").orderBy("merchandise")


def most_profitable_month(s: Sales) -> DataFrame:
    """The month name(s) with the highest revenue."""
    months = revenue_by_month(s).filter(F.col("month").isNotNull()
                                        & F.col("revenue").isNotNull())
    return _top_rows(months, "revenue").orderBy("month")


def most_profitable_store(s: Sales) -> DataFrame:
    """The store(s) with the highest store-sale revenue."""
    stores = revenue_by_store(s).filter(F.col("revenue").isNotNull())
    return _top_rows(stores, "revenue").orderBy("store_id")


def category_share(s: Sales) -> DataFrame:
    """Each category's percent of all units, one decimal, exact halves up."""
    # One row per category: small, kept so the total and the shares read it once.
    units = reliable_checkpoint(s.lines_with_category.groupBy("merchandise").agg(_units()))
    total = units.agg(F.sum("units")).first()[0] or 0
    shared = units.withColumn("_total", F.lit(total).cast("bigint"))
    return (shared.select("merchandise", "units", share_pct("units", "_total").alias("share_pct"))
            .orderBy(F.desc("units"), "merchandise"))


def revenue_by_channel_region(s: Sales) -> DataFrame:
    """Units and revenue per channel and region of sale (NULL region = unlocated)."""
    return (s.located.groupBy("channel", F.col("loc_region_name").alias("region_name"))
            .agg(_units(), _revenue()).orderBy("channel", "region_name"))


def discount_cost_by_category(s: Sales) -> DataFrame:
    """Gross (list price), net (discounted) and given-away revenue per category."""
    lines = s.with_category.filter(F.col("base_price").isNotNull())
    gross = money_sum(line_revenue(F.col("quantity"), F.col("base_price")))
    net = money_sum(line_revenue(F.col("quantity"), F.col("unit_price")))
    agg = lines.groupBy("merchandise").agg(gross.alias("gross"), net.alias("net"))
    return (agg.withColumn("discount_amount",
                           (F.col("gross") - F.col("net")).cast("decimal(38,2)"))
            .orderBy("merchandise"))


def loyalty_revenue_split(s: Sales) -> DataFrame:
    """Units and revenue by loyalty status, each channel by its own loyalty rule."""
    retail_status = (F.when(~F.col("header_found"), F.lit("unknown"))
                     .when(F.col("customer_id").isNotNull(), F.lit("card"))
                     .otherwise(F.lit("no_card")))
    online_status = (F.when(~F.col("header_found"), F.lit("unknown"))
                     .when(F.col("shopper_found") & (F.col("has_card") == F.lit(True)),
                           F.lit("card"))
                     .otherwise(F.lit("no_card")))
    status = F.when(F.col("channel") == RETAIL, retail_status).otherwise(online_status)
    return (s.priced.groupBy("channel", status.alias("status"))
            .agg(_units(), _revenue()).orderBy("channel", "status"))


def discount_tier_mix(s: Sales) -> DataFrame:
    """Lines and units per channel and discount tier (NULL = no discount)."""
    return (s.priced.groupBy("channel", "discount_pct")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), _units())
            .orderBy("channel", "discount_pct"))


def promo_mix_by_category(s: Sales) -> DataFrame:
    """Lines, units and average quantity with and without promo code."""
    lines = s.current_with_category.filter(F.col("header_found") & F.col("promo").isNotNull())
    agg = lines.groupBy("merchandise", "channel", "promo").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), _units())
    return (agg.withColumn("avg_quantity", F.col("units") / F.col("lines"))
            .orderBy("merchandise", "channel", "promo"))


def units_rollup_geo(s: Sales) -> DataFrame:
    """Store-sale units rolled up store -> province -> region -> grand total.

    ``rollup`` expands each partially aggregated row into its four grouping
    levels; the grand total is re-derived from the region rows so that it
    exists (as 0) even when there are no lines.
    """
    lines = s.retail_located.select(F.col("loc_region_name").alias("region_name"),
                                    F.col("loc_province_id").alias("province_id"),
                                    "store_id", "quantity")
    rolled = (lines.rollup("region_name", "province_id", "store_id")
              .agg(_units(), F.grouping_id().alias("_gid")))
    levels = rolled.filter(F.col("_gid") < 7).select(
        (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
        "region_name", "province_id", "store_id", "units")
    total = (levels.filter(F.col("level") == 1)
             .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
             .select(F.lit(0).alias("level"), F.lit(None).cast("string").alias("region_name"),
                     F.lit(None).cast("bigint").alias("province_id"),
                     F.lit(None).cast("bigint").alias("store_id"), "units"))
    return (levels.unionByName(total)
            .orderBy("level", "region_name", "province_id", "store_id"))


def units_cube_channel_category(s: Sales) -> DataFrame:
    """Units by channel and category with every subtotal and a grand total."""
    cubed = (s.lines_with_category.cube("channel", "merchandise")
             .agg(_units(), F.grouping_id().alias("_gid")))
    parts = cubed.filter(F.col("_gid") < 3).select("channel", "merchandise", "units")
    total = (cubed.filter(F.col("_gid") == 1)
             .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
             .select(F.lit(None).cast("string").alias("channel"),
                     F.lit(None).cast("string").alias("merchandise"), "units"))
    return parts.unionByName(total).orderBy("channel", "merchandise")


def top_products_per_category(s: Sales, top: int = 10) -> DataFrame:
    """Best-selling products of each category by units; ties at the border kept."""
    per_product = s.lines_with_category.groupBy("merchandise", "product_id").agg(_units())
    by_units = Window.partitionBy("merchandise").orderBy(F.desc("units"))
    return (per_product.withColumn("rank", F.rank().over(by_units).cast("int"))
            .filter(F.col("rank") <= top)
            .orderBy("merchandise", "rank", "product_id"))


def category_month_growth(s: Sales) -> DataFrame:
    """Month-over-month revenue change per category, percent to one decimal."""
    lines = s.with_category.filter(F.col("sale_date").isNotNull())
    monthly = (lines.groupBy("merchandise", F.trunc("sale_date", "month").alias("month"))
               .agg(F.coalesce(_revenue("_r"), F.lit(0).cast("decimal(38,2)"))
                    .cast("decimal(38,2)").alias("revenue")))
    prev = monthly.select(F.col("merchandise").alias("_m"),
                          F.add_months("month", 1).alias("_next"),
                          F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, (monthly["merchandise"] == prev["_m"])
                          & (monthly["month"] == prev["_next"]), "left")
    diffs = joined.withColumn("_diff", F.col("revenue") - F.col("prev_revenue"))
    growth = (ratio_tenths("_diff", "prev_revenue", 1000).cast("decimal(20,0)") / F.lit(10)) \
        .cast("decimal(12,1)")
    return (diffs.select("merchandise", "month", "revenue", "prev_revenue",
                         growth.alias("growth_pct"))
            .orderBy("merchandise", "month"))


def web_only_provinces(s: Sales) -> DataFrame:
    """Provinces buying online with no store: web units and distinct customers."""
    lines = s.current_located.filter((F.col("channel") != RETAIL) & F.col("header_found")
                             & F.col("shopper_found") & F.col("loc_province_id").isNotNull())
    with_store = s.data.stores.select(F.col("province_id").alias("loc_province_id")).distinct()
    lines = lines.join(with_store, "loc_province_id", "left_anti")
    # Two-level count of distinct customers: partial per (province, customer) first.
    per_customer = lines.groupBy("loc_province_id", "loc_province_name", "loc_region_name",
                                 "customer_id").agg(F.sum("quantity").alias("_u"))
    return (per_customer.groupBy(F.col("loc_province_id").alias("province_id"),
                                 F.col("loc_province_name").alias("province_name"),
                                 F.col("loc_region_name").alias("region_name"))
            .agg(F.sum("_u").cast("bigint").alias("online_units"),
                 F.count(F.lit(1)).cast("bigint").alias("customers"))
            .orderBy(F.desc("online_units"), "province_id"))


def store_revenue_7day_average(s: Sales) -> DataFrame:
    """Per store and day: revenue and the trailing seven-calendar-day average.

    Lines are first summed per (store, day); the range window then runs per
    store over at most one row per calendar day.
    """
    lines = s.store_priced.filter(F.col("sale_date").isNotNull())
    stores = s.data.stores.select("store_id")
    lines = lines.join(stores, "store_id", "left_semi")
    daily = lines.groupBy("store_id", "sale_date").agg(_revenue())
    day_no = F.datediff("sale_date", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("store_id").orderBy(day_no).rangeBetween(-6, 0)
    week_sum = F.sum(F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))).over(week)
    return (daily.withColumn("avg_7d", (week_sum / F.lit(7)).cast("double"))
            .orderBy("store_id", "sale_date"))


def price_change_effect(s: Sales, days: int = 14) -> DataFrame:
    """Units of a product in the two weeks before and after each list price change.

    Lines are summed per (product, sale day) first; each change is expanded
    into its 2 x ``days`` calendar days and equi-joined to those sums, so the
    join never pairs a change with more than 2 x ``days`` rows.
    """
    changes = s.data.price_changes.dropDuplicates(["product_id", "valid_from"])
    catalog = s.data.products.select("product_id", F.col("base_price").alias("_catalog"))
    order = Window.partitionBy("product_id").orderBy("valid_from")
    changes = (changes.withColumn("_prev", F.lag("base_price").over(order))
               .join(catalog, "product_id", "left")
               .select("product_id", "valid_from",
                       F.coalesce("_prev", "_catalog").alias("old_price"),
                       F.col("base_price").alias("new_price"),
                       F.to_date("valid_from").alias("_d")))
    daily = (s.current.filter(F.col("sale_date").isNotNull())
             .groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("_u")))
    window_days = changes.select(
        "product_id", "valid_from", "_d",
        F.explode(F.sequence(F.date_sub("_d", days), F.date_add("_d", days - 1)))
        .alias("sale_date"))
    hits = window_days.join(daily, ["product_id", "sale_date"], "inner")
    sums = hits.groupBy("product_id", "valid_from").agg(
        F.sum(F.when(F.col("sale_date") < F.col("_d"), F.col("_u")).otherwise(0))
        .cast("bigint").alias("units_before"),
        F.sum(F.when(F.col("sale_date") >= F.col("_d"), F.col("_u")).otherwise(0))
        .cast("bigint").alias("units_after"))
    return (changes.join(sums, ["product_id", "valid_from"], "left")
            .select("product_id", "valid_from", "old_price", "new_price",
                    F.coalesce("units_before", F.lit(0)).cast("bigint").alias("units_before"),
                    F.coalesce("units_after", F.lit(0)).cast("bigint").alias("units_after"))
            .orderBy("product_id", "valid_from"))


def price_in_force_daily(s: Sales, first_day: str = "2025-01-01", last_day: str = "2025-09-30") -> DataFrame:
    """List price of every product at the end of every day of the trading window.

    Each price is spread over the days it holds, so no product meets a change
    that is not its own; a product without changes keeps its catalog price.
    """
    per_day = (s.data.price_changes.select("product_id", F.to_date("valid_from").alias("_from"),
                                           F.struct("valid_from", "base_price").alias("_p"))
               .filter(F.col("_from") <= F.lit(last_day).cast("date"))
               .groupBy("product_id", "_from").agg(F.max_by("_p.base_price", "_p.valid_from").alias("base_price")))
    catalog = s.data.products.select("product_id", F.lit("0001-01-01").cast("date").alias("_from"), "base_price")
    known = s.data.products.select("product_id")
    prices = catalog.union(per_day.join(known, "product_id", "left_semi").select("product_id", "_from", "base_price"))
    following = F.lead("_from").over(Window.partitionBy("product_id").orderBy("_from"))
    start = F.greatest("_from", F.lit(first_day).cast("date"))
    end = F.coalesce(F.date_sub("_next", 1), F.lit(last_day).cast("date"))
    return (prices.withColumn("_next", following).filter(start <= end)
            .select("product_id", F.explode(F.sequence(start, end)).alias("day"), "base_price")
            .orderBy("product_id", "day"))


def late_arrival_profile(s: Sales) -> DataFrame:
    """Distinct raw rows per channel and days between sale date and feed arrival."""
    raw = distinct_raw_lines(tag_lines(s.data.store_lines, s.data.web_lines))
    headers = sale_headers(s.data.receipts, s.data.web_orders) \
        .filter(F.col("sale_date").isNotNull()).select("channel", "doc_id", "sale_date")
    rows = raw.join(headers, ["channel", "doc_id"], "inner")
    days = F.datediff(F.to_date("loaded_at"), F.col("sale_date")).cast("int")
    return (rows.groupBy("channel", days.alias("days_late"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
            .orderBy("channel", "days_late"))


def store_card_share(s: Sales) -> DataFrame:
    """Per store: revenue, revenue from receipts naming a card holder, and its share.

    Some receipts name a customer without a card, so the customer is looked up,
    once per store: lines are added up first, as most receipts name nobody.
    Lines count when their receipt and store exist.
    """
    lines = s.store_priced.filter(F.col("header_found"))
    lines = lines.join(s.data.stores.select("store_id"), "store_id", "left_semi")
    holders = s.data.shoppers.filter("has_card").select(F.col("customer_id").alias("_holder")).distinct()
    spent = lines.groupBy("store_id", "customer_id").agg(
        money_sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("_spent"))
    agg = spent.join(holders, F.col("customer_id") == F.col("_holder"), "left").groupBy("store_id").agg(
        F.coalesce(money_sum(F.col("_spent")), F.lit(0).cast("decimal(38,2)")).alias("revenue"),
        F.coalesce(money_sum(F.when(F.col("_holder").isNotNull(), F.col("_spent"))),
                   F.lit(0).cast("decimal(38,2)")).alias("card_revenue"))
    share = (ratio_tenths("card_revenue", "revenue", 1000).cast("decimal(20,0)") / F.lit(10)) \
        .cast("decimal(5,1)")
    return (agg.select("store_id", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                       F.col("card_revenue").cast("decimal(38,2)").alias("card_revenue"),
                       share.alias("card_share_pct"))
            .orderBy(F.desc("card_share_pct"), "store_id"))


def promo_lift_by_price_band(s: Sales) -> DataFrame:
    """Lines, units and units per line with and without promo code per list-price band.

    Bands follow the loyalty tiers: below 50, 50 to 100, 100 and more, and
    'unknown' for lines without a list price.  Lines need a header with a
    known promo flag.
    """
    bp = F.col("base_price")
    band = (F.when(bp.isNull(), F.lit("unknown"))
            .when(bp < F.lit(50), F.lit("below_50"))
            .when(bp < F.lit(100), F.lit("50_to_100"))
            .otherwise(F.lit("100_plus")))
    lines = s.priced.filter(F.col("header_found") & F.col("promo").isNotNull())
    agg = lines.groupBy("channel", band.alias("price_band"), "promo").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), _units())
    return (agg.withColumn("units_per_line", F.col("units") / F.col("lines"))
            .orderBy("channel", "price_band", "promo"))


def discount_by_rule(s: Sales) -> DataFrame:
    """Units and revenue given away per discount rule and channel.

    The rule is read off the discount percent: 30 comes only from a promo
    code, 20 and 10 from the two loyalty tiers, NULL is no discount.  Lines
    need a list price so that the gross amount is known.
    """
    pct = F.col("discount_pct")
    rule = (F.when(pct == s.tiers.promo_pct, F.lit("promo"))
            .when(pct == s.tiers.mid_pct, F.lit("loyalty_mid"))
            .when(pct == s.tiers.high_pct, F.lit("loyalty_high"))
            .otherwise(F.lit("none")))
    lines = s.priced.filter(F.col("base_price").isNotNull())
    gross = money_sum(line_revenue(F.col("quantity"), F.col("base_price")))
    net = money_sum(line_revenue(F.col("quantity"), F.col("unit_price")))
    agg = lines.groupBy("channel", rule.alias("rule")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), _units(),
        gross.alias("gross"), net.alias("net"))
    return (agg.withColumn("given_away", (F.col("gross") - F.col("net")).cast("decimal(38,2)"))
            .orderBy("channel", "rule"))


def sale_lines_with_header(s: Sales) -> DataFrame:
    """Current lines of both channels with their header's attributes (no price).

    The header is found by (channel, doc_id); lines without header keep NULL
    header columns and header_found false.
    """
    return s.current.select("channel", "doc_id", "product_id", "quantity", "loaded_at",
                            "header_found", "sale_date", "promo", "customer_id", "store_id")


def sale_location(s: Sales) -> DataFrame:
    """Where each current line was sold: the store's province for store sales,
    the shopper's province for web sales; NULL when a link is missing."""
    return s.current_located.select(
        "channel", "doc_id", "product_id", "quantity",
        F.col("loc_province_id").alias("province_id"),
        F.col("loc_province_name").alias("province_name"),
        F.col("loc_region_name").alias("region_name"))


# --- DuckDB statements of what the reports compute (test oracles) ------------
# Views are named as the raw tables; PRICED_LINES_CTE defines ``priced``.

_WITH_CATEGORY = """,
with_cat AS (
  SELECT l.*, cat.merchandise FROM priced l
  JOIN products p ON p.product_id = l.product_id
  JOIN categories cat ON cat.category_id = p.category_id)"""

_LOCATED = """,
located AS (
  SELECT l.*, st.address AS store_address, pv.province_id AS loc_province_id,
         pv.province_name AS loc_province_name, pv.region_name AS loc_region_name
  FROM priced l
  LEFT JOIN stores st ON st.store_id = l.store_id
  LEFT JOIN provinces pv ON pv.province_id =
       CASE WHEN l.channel = 'retail' THEN st.province_id ELSE l.customer_province_id END)"""

_CTE = "WITH " + PRICED_LINES_CTE
_DISC = "sum(CASE WHEN discount_pct IS NULL THEN 0 ELSE quantity END)::BIGINT"
_REV = "CAST(sum(quantity * unit_price) AS DECIMAL(38,2))"

UNITS_BY_CATEGORY_SQL = f"""{_CTE}{_WITH_CATEGORY}
SELECT merchandise, sum(quantity)::BIGINT AS units, {_DISC} AS discounted_units
FROM with_cat GROUP BY merchandise"""

UNITS_BY_PRODUCT_SQL = f"""{_CTE}
SELECT p.product_id, p.product_name, sum(l.quantity)::BIGINT AS units,
       sum(CASE WHEN l.discount_pct IS NULL THEN 0 ELSE l.quantity END)::BIGINT
         AS discounted_units
FROM priced l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.product_name"""

UNITS_BY_REGION_RETAIL_SQL = f"""{_CTE}{_LOCATED}
SELECT loc_region_name AS region_name, sum(quantity)::BIGINT AS units,
       {_DISC} AS discounted_units
FROM located
WHERE channel = 'retail' AND loc_province_id IS NOT NULL AND product_known
GROUP BY loc_region_name"""

UNITS_BY_PROVINCE_RETAIL_SQL = f"""{_CTE}{_LOCATED}
SELECT loc_province_id AS province_id, loc_province_name AS province_name,
       loc_region_name AS region_name, sum(quantity)::BIGINT AS units,
       {_DISC} AS discounted_units
FROM located
WHERE channel = 'retail' AND loc_province_id IS NOT NULL AND product_known
GROUP BY ALL"""

UNITS_BY_PROVINCE_SQL = f"""{_CTE}{_LOCATED}
SELECT loc_province_id AS province_id, loc_province_name AS province_name,
       loc_region_name AS region_name, sum(quantity)::BIGINT AS units
FROM located GROUP BY ALL"""

CATEGORY_UNITS_SQL = f"""{_CTE}{_WITH_CATEGORY}
SELECT merchandise, sum(quantity)::BIGINT AS units FROM with_cat GROUP BY merchandise"""

REVENUE_BY_MONTH_SQL = f"""{_CTE}
SELECT monthname(sale_date) AS month, {_REV} AS revenue FROM priced GROUP BY ALL"""

REVENUE_BY_STORE_SQL = f"""{_CTE}{_LOCATED}
SELECT store_id, store_address AS address, loc_province_name AS province_name,
       loc_region_name AS region_name, {_REV} AS revenue
FROM located WHERE channel = 'retail' AND loc_province_id IS NOT NULL
GROUP BY ALL"""

LOYALTY_CARDS_SQL = """
SELECT count(DISTINCT customer_id)::BIGINT AS cards FROM shoppers WHERE has_card"""

REVENUE_BY_DAY_SQL = f"""{_CTE}
SELECT sale_date, {_REV} AS revenue FROM priced GROUP BY sale_date"""

REVENUE_BY_YEAR_MONTH_SQL = f"""{_CTE}
SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
       {_REV} AS revenue
FROM priced GROUP BY ALL"""

REVENUE_BY_MONTH_CALENDAR_SQL = f"""{_CTE},
by_month AS (SELECT monthname(sale_date) AS month, {_REV} AS revenue
             FROM priced GROUP BY ALL)
SELECT month,
       coalesce(list_position(['january','february','march','april','may','june','july',
                'august','september','october','november','december'], lower(trim(month))),
                list_position(['gennaio','febbraio','marzo','aprile','maggio','giugno',
                'luglio','agosto','settembre','ottobre','novembre','dicembre'],
                lower(trim(month))), 100)::INTEGER - 1 AS month_index,
       coalesce(revenue, 0)::DECIMAL(38,2) AS revenue
FROM by_month"""

RUNNING_REVENUE_BY_DAY_SQL = f"""{_CTE},
daily AS (SELECT sale_date, coalesce({_REV}, 0)::DECIMAL(38,2) AS revenue
          FROM priced WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT d.sale_date, d.revenue,
       (SELECT sum(e.revenue) FROM daily e WHERE year(e.sale_date) = year(d.sale_date)
          AND e.sale_date <= d.sale_date)::DECIMAL(38,2) AS running_revenue
FROM daily d"""

TOP_SELLING_CATEGORY_SQL = f"""{_CTE}{_WITH_CATEGORY},
cu AS (SELECT merchandise, sum(quantity)::BIGINT AS units FROM with_cat GROUP BY merchandise)
SELECT * FROM cu WHERE units = (SELECT max(units) FROM cu)"""

MOST_PROFITABLE_MONTH_SQL = f"""{_CTE},
m AS (SELECT monthname(sale_date) AS month, {_REV} AS revenue FROM priced GROUP BY ALL)
SELECT * FROM m WHERE month IS NOT NULL AND revenue IS NOT NULL
  AND revenue = (SELECT max(revenue) FROM m WHERE month IS NOT NULL)"""

MOST_PROFITABLE_STORE_SQL = f"""{_CTE}{_LOCATED},
r AS ({REVENUE_BY_STORE_SQL.split(_LOCATED, 1)[1]})
SELECT * FROM r WHERE revenue = (SELECT max(revenue) FROM r)"""

CATEGORY_SHARE_SQL = f"""{_CTE}{_WITH_CATEGORY},
cu AS (SELECT merchandise, sum(quantity)::BIGINT AS units FROM with_cat GROUP BY merchandise),
t AS (SELECT coalesce(sum(units), 0)::BIGINT AS total FROM cu)
SELECT merchandise, units,
       CAST(CASE WHEN total = 0 THEN 0
                 ELSE (2000 * units + total) // (2 * total) END / 10.0 AS DECIMAL(4,1))
         AS share_pct
FROM cu, t"""

REVENUE_BY_CHANNEL_REGION_SQL = f"""{_CTE}{_LOCATED}
SELECT channel, loc_region_name AS region_name, sum(quantity)::BIGINT AS units,
       {_REV} AS revenue
FROM located GROUP BY ALL"""

DISCOUNT_COST_BY_CATEGORY_SQL = f"""{_CTE}{_WITH_CATEGORY}
SELECT merchandise, CAST(sum(quantity * base_price) AS DECIMAL(38,2)) AS gross,
       {_REV} AS net,
       CAST(sum(quantity * base_price) - sum(quantity * unit_price) AS DECIMAL(38,2))
         AS discount_amount
FROM with_cat WHERE base_price IS NOT NULL GROUP BY merchandise"""

LOYALTY_REVENUE_SPLIT_SQL = f"""{_CTE}
SELECT channel,
       CASE WHEN NOT header_found THEN 'unknown'
            WHEN channel = 'retail' AND customer_id IS NOT NULL THEN 'card'
            WHEN channel = 'online' AND shopper_found AND has_card THEN 'card'
            ELSE 'no_card' END AS status,
       sum(quantity)::BIGINT AS units, {_REV} AS revenue
FROM priced GROUP BY ALL"""

DISCOUNT_TIER_MIX_SQL = f"""{_CTE}
SELECT channel, discount_pct, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units
FROM priced GROUP BY ALL"""

PROMO_MIX_BY_CATEGORY_SQL = f"""{_CTE}{_WITH_CATEGORY}
SELECT merchandise, channel, promo, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       sum(quantity) / count(*) AS avg_quantity
FROM with_cat WHERE header_found AND promo IS NOT NULL GROUP BY ALL"""

UNITS_ROLLUP_GEO_SQL = f"""{_CTE}{_LOCATED},
r AS (SELECT loc_region_name AS region_name, loc_province_id AS province_id, store_id,
             quantity FROM located WHERE channel = 'retail' AND loc_province_id IS NOT NULL)
SELECT 3 AS level, region_name, province_id, store_id, sum(quantity)::BIGINT AS units
FROM r GROUP BY region_name, province_id, store_id
UNION ALL
SELECT 2, region_name, province_id, NULL, sum(quantity)::BIGINT FROM r
GROUP BY region_name, province_id
UNION ALL
SELECT 1, region_name, NULL, NULL, sum(quantity)::BIGINT FROM r GROUP BY region_name
UNION ALL
SELECT 0, NULL, NULL, NULL, coalesce(sum(quantity), 0)::BIGINT FROM r"""

UNITS_CUBE_CHANNEL_CATEGORY_SQL = f"""{_CTE}{_WITH_CATEGORY}
SELECT channel, merchandise, sum(quantity)::BIGINT AS units FROM with_cat
GROUP BY channel, merchandise
UNION ALL
SELECT channel, NULL, sum(quantity)::BIGINT FROM with_cat GROUP BY channel
UNION ALL
SELECT NULL, merchandise, sum(quantity)::BIGINT FROM with_cat GROUP BY merchandise
UNION ALL
SELECT NULL, NULL, coalesce(sum(quantity), 0)::BIGINT FROM with_cat"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_CTE}{_WITH_CATEGORY},
pu AS (SELECT merchandise, product_id, sum(quantity)::BIGINT AS units FROM with_cat
       GROUP BY ALL)
SELECT a.merchandise, a.product_id, a.units,
       (1 + (SELECT count(*) FROM pu b WHERE b.merchandise = a.merchandise
                                         AND b.units > a.units))::INTEGER AS rank
FROM pu a
WHERE (SELECT count(*) FROM pu b WHERE b.merchandise = a.merchandise
                                   AND b.units > a.units) < 10"""

CATEGORY_MONTH_GROWTH_SQL = f"""{_CTE}{_WITH_CATEGORY},
mr AS (SELECT merchandise, date_trunc('month', sale_date)::DATE AS month,
              coalesce({_REV}, 0)::DECIMAL(38,2) AS revenue
       FROM with_cat WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT a.merchandise, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE (sign(a.revenue - b.revenue) * sign(b.revenue)
                  * ((abs((a.revenue - b.revenue) * 100)::HUGEINT * 2000
                      + abs(b.revenue * 100)::HUGEINT)
                     // (2 * abs(b.revenue * 100)::HUGEINT)) / 10)::DECIMAL(12,1)
       END AS growth_pct
FROM mr a LEFT JOIN mr b ON b.merchandise = a.merchandise
                        AND b.month = (a.month - INTERVAL 1 MONTH)::DATE"""

WEB_ONLY_PROVINCES_SQL = f"""{_CTE}{_LOCATED}
SELECT loc_province_id AS province_id, loc_province_name AS province_name,
       loc_region_name AS region_name, sum(quantity)::BIGINT AS online_units,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM located
WHERE channel = 'online' AND header_found AND shopper_found AND loc_province_id IS NOT NULL
  AND loc_province_id NOT IN (SELECT province_id FROM stores WHERE province_id IS NOT NULL)
GROUP BY ALL"""

STORE_REVENUE_7DAY_AVERAGE_SQL = f"""{_CTE},
d AS (SELECT store_id, sale_date, {_REV} AS revenue FROM priced
      WHERE channel = 'retail' AND sale_date IS NOT NULL
        AND store_id IN (SELECT store_id FROM stores)
      GROUP BY ALL)
SELECT a.store_id, a.sale_date, a.revenue,
       (SELECT coalesce(sum(b.revenue), 0) FROM d b WHERE b.store_id = a.store_id
          AND b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date)::DOUBLE / 7 AS avg_7d
FROM d a"""

PRICE_CHANGE_EFFECT_SQL = f"""{_CTE},
ch AS (SELECT DISTINCT product_id, valid_from, base_price FROM price_changes),
daily AS (SELECT product_id, sale_date, sum(quantity) AS u FROM priced
          WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT c.product_id, c.valid_from,
       coalesce((SELECT arg_max(e.base_price, e.valid_from) FROM ch e
                 WHERE e.product_id = c.product_id AND e.valid_from < c.valid_from),
                (SELECT p.base_price FROM products p WHERE p.product_id = c.product_id))
         AS old_price,
       c.base_price AS new_price,
       coalesce((SELECT sum(u) FROM daily x WHERE x.product_id = c.product_id
                 AND x.sale_date BETWEEN c.valid_from::DATE - 14 AND c.valid_from::DATE - 1),
                0)::BIGINT AS units_before,
       coalesce((SELECT sum(u) FROM daily x WHERE x.product_id = c.product_id
                 AND x.sale_date BETWEEN c.valid_from::DATE AND c.valid_from::DATE + 13),
                0)::BIGINT AS units_after
FROM ch c"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH raw_lines AS (
  SELECT DISTINCT 'retail' AS channel, receipt_id AS doc_id, product_id, quantity, loaded_at
  FROM store_lines
  UNION
  SELECT DISTINCT 'online', order_id, product_id, quantity, loaded_at FROM web_lines),
hdr AS (
  SELECT 'retail' AS channel, receipt_id AS doc_id, sale_date FROM receipts
  UNION ALL SELECT 'online', order_id, sale_date FROM web_orders)
SELECT r.channel, (r.loaded_at::DATE - h.sale_date)::INTEGER AS days_late,
       count(*)::BIGINT AS lines
FROM raw_lines r JOIN hdr h ON h.channel = r.channel AND h.doc_id = r.doc_id
WHERE h.sale_date IS NOT NULL GROUP BY ALL"""

PRICE_IN_FORCE_DAILY_SQL = """
SELECT p.product_id, d.day::DATE AS day,
       CASE WHEN count(c.valid_from) = 0 THEN any_value(p.base_price)
            ELSE arg_max(c.base_price, c.valid_from) END AS base_price
FROM products p CROSS JOIN range(DATE '2025-01-01', DATE '2025-10-01', INTERVAL 1 DAY) d(day)
LEFT JOIN price_changes c ON c.product_id = p.product_id AND c.valid_from < d.day + INTERVAL 1 DAY
GROUP BY p.product_id, d.day"""

STORE_CARD_SHARE_SQL = f"""{_CTE},
st AS (SELECT store_id,
              coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS revenue,
              coalesce(sum(quantity * unit_price) FILTER (
                WHERE customer_id IN (SELECT customer_id FROM shoppers WHERE has_card)), 0)
                ::DECIMAL(38,2) AS card_revenue
       FROM priced WHERE channel = 'retail' AND header_found
         AND store_id IN (SELECT store_id FROM stores)
       GROUP BY store_id)
SELECT store_id, revenue, card_revenue,
       CASE WHEN revenue = 0 THEN NULL
            ELSE (sign(card_revenue) * sign(revenue)
                  * ((abs(card_revenue * 100)::HUGEINT * 2000 + abs(revenue * 100)::HUGEINT)
                     // (2 * abs(revenue * 100)::HUGEINT)) / 10)::DECIMAL(5,1) END
         AS card_share_pct
FROM st"""

PROMO_LIFT_BY_PRICE_BAND_SQL = f"""{_CTE}
SELECT channel,
       CASE WHEN base_price IS NULL THEN 'unknown' WHEN base_price < 50 THEN 'below_50'
            WHEN base_price < 100 THEN '50_to_100' ELSE '100_plus' END AS price_band,
       promo, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       sum(quantity) / count(*) AS units_per_line
FROM priced WHERE header_found AND promo IS NOT NULL GROUP BY ALL"""

REVENUE_BY_STORE_LABELLED_SQL = f"""{_CTE}{_LOCATED},
r AS ({REVENUE_BY_STORE_SQL.split(_LOCATED, 1)[1]})
SELECT store_id, province_name || ' - ' || address AS label, revenue,
       replace(format('{{:,}}', round(coalesce(revenue, 0), 0)::HUGEINT), ',', '.') || ' €'
         AS revenue_text
FROM r"""

DISCOUNT_BY_RULE_SQL = f"""{_CTE}
SELECT channel,
       CASE discount_pct WHEN 30 THEN 'promo' WHEN 20 THEN 'loyalty_mid'
                         WHEN 10 THEN 'loyalty_high' ELSE 'none' END AS rule,
       count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       CAST(sum(quantity * base_price) AS DECIMAL(38,2)) AS gross, {_REV} AS net,
       CAST(sum(quantity * base_price) - sum(quantity * unit_price) AS DECIMAL(38,2))
         AS given_away
FROM priced WHERE base_price IS NOT NULL GROUP BY ALL"""

SALE_LINES_WITH_HEADER_SQL = f"""{_CTE}
SELECT channel, doc_id, product_id, quantity, loaded_at, header_found, sale_date, promo,
       customer_id, store_id
FROM priced"""

SALE_LOCATION_SQL = f"""{_CTE}{_LOCATED}
SELECT channel, doc_id, product_id, quantity, loc_province_id AS province_id,
       loc_province_name AS province_name, loc_region_name AS region_name
FROM located"""
