"""Runnable jobs: each takes a SparkSession and a data folder, returns a DataFrame.

The data folder holds one ``<table>.parquet`` per raw sales table.  Jobs that
write tables (the typed store, the priced-line table, quarantines, JSON
exports) write under a fresh folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from .plans import assortment
from .plans import baskets as B
from .plans import closings
from .plans import customers as C
from .plans import effects
from .plans import erasure
from .plans import geography as G
from .plans import models as M
from .plans import quality as Q
from .plans import reports as R
from .plans import repurchase
from .plans import store as S
from .plans import turnover
from .plans.context import Sales
from .plans.export import serve_reports_json as _serve
from .plans.export import write_report_json
from .plans.pricing import price_sale_lines as _price
from .plans.pricing import write_priced_lines
from .plans.wide import sales_wide as _wide
from .session import new_work_dir
from .sources.tables import SalesData

log = logging.getLogger(__name__)

REPRICE_CUTOFF = "2025-07-01 00:00:00"
SCORING_DAY = "2025-08-31"
INACTIVE_BEFORE = "2025-04-01"


def _sales(spark: SparkSession, data_dir: str) -> Sales:
    return Sales(SalesData(spark, data_dir))


def _data(spark: SparkSession, data_dir: str) -> SalesData:
    return SalesData(spark, data_dir)


def _output(spark: SparkSession, out: str | None, name: str) -> str:
    """The folder a job writes to: the caller's, or a fresh one, named in the log."""
    path = out or new_work_dir(spark, name)
    log.info("%s: writing to %s", name, path)
    return path


# --- pricing and the typed store ---------------------------------------------

def price_sale_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Priced current lines; also written as the priced-line table."""
    priced = _price(_data(spark, data_dir))
    path = _output(spark, out, "priced-lines")
    write_priced_lines(priced, path)
    return spark.read.parquet(path).select(*priced.columns)


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per current line: product, category, header, store, customer
    and both province roles (the control table)."""
    return _wide(_sales(spark, data_dir))


def load_typed_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Read every raw table with its declared schema and write it to a fresh typed store."""
    return S.load_typed_tables(spark, data_dir, _output(spark, out, "typed-store"))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts numbered from 5001 in load order (loaded_at, then receipt_id)."""
    return S.surrogate_keys(_data(spark, data_dir), seed=5001)


def reprice_changed_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the priced-line table from rows loaded up to the cut-off, then merge later rows."""
    return S.reprice_changed_lines(_data(spark, data_dir), _output(spark, out, "reprice"),
                                   REPRICE_CUTOFF)


def ingest_sale_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate raw lines; merge accepted rows into the priced table, quarantine the rest."""
    return S.ingest_sale_lines(_data(spark, data_dir), _output(spark, out, "ingest"))


def monthly_closings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the feeds month by month into a lasting store; revenue per month of sale as known after each."""
    return closings.monthly_closings(_data(spark, data_dir), _output(spark, out, "closings"))


def erase_inactive_customers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store shoppers and control table without the personal details of customers who stopped buying."""
    return erasure.erase_inactive_customers(_sales(spark, data_dir), INACTIVE_BEFORE, _output(spark, out, "erasure"))


def serve_reports_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the nine dashboard reports as JSON record folders; one row per report."""
    return _serve(_sales(spark, data_dir), _output(spark, out, "reports-json"))


# --- the nine dashboard reports -------------------------------------------------
# Each is written as JSON records in its served order and returned as read back.

def _served(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    path = new_work_dir(spark, f"report-{name}")
    if name == "loyalty_cards":
        report = report.coalesce(1)
    return write_report_json(report, path)


def units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and discounted units per merchandise category, both channels."""
    report = R.units_by_category(_sales(spark, data_dir))
    return _served(spark, "units_by_category", report)


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and discounted units per product id (same-named products stay apart)."""
    report = R.units_by_product(_sales(spark, data_dir))
    return _served(spark, "units_by_product", report)


def units_by_region_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-sale units per region of the store's province (known products only)."""
    report = R.units_by_region_retail(_sales(spark, data_dir))
    return _served(spark, "units_by_region_retail", report)


def units_by_province_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-sale units per province id of the store (known products only)."""
    report = R.units_by_province_retail(_sales(spark, data_dir))
    return _served(spark, "units_by_province_retail", report)


def units_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per province over both channels; unlocated lines in one NULL group."""
    report = R.units_by_province(_sales(spark, data_dir))
    return _served(spark, "units_by_province", report)


def category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per merchandise category for the category chart."""
    report = R.category_units(_sales(spark, data_dir))
    return _served(spark, "category_units", report)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per English month name, years merged; undated lines in a NULL group."""
    report = R.revenue_by_month(_sales(spark, data_dir))
    return _served(spark, "revenue_by_month", report)


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-sale revenue per store with its address, province and region."""
    report = R.revenue_by_store(_sales(spark, data_dir))
    return _served(spark, "revenue_by_store", report)


def loyalty_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registered customers holding a card; one row, 0 when none."""
    report = R.loyalty_cards(_sales(spark, data_dir))
    return _served(spark, "loyalty_cards", report)


# --- further reports --------------------------------------------------------------

def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sale date, both channels; undated lines in a NULL row."""
    return R.revenue_by_day(_sales(spark, data_dir))


def revenue_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar year and month number (years kept apart)."""
    return R.revenue_by_year_month(_sales(spark, data_dir))


def revenue_by_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month revenue in calendar order, NULL revenue shown as 0.00."""
    return R.revenue_by_month_calendar(_sales(spark, data_dir))


def revenue_by_store_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue with a 'province - address' label and a whole-euro text."""
    return R.revenue_by_store_labelled(_sales(spark, data_dir))


def running_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with the year-to-date running total (window per year)."""
    return R.running_revenue_by_day(_sales(spark, data_dir))


def top_selling_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchandise category (or tied categories) with the most units."""
    return R.top_selling_category(_sales(spark, data_dir))


def most_profitable_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month name(s) with the highest revenue."""
    return R.most_profitable_month(_sales(spark, data_dir))


def most_profitable_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store(s) with the highest store-sale revenue."""
    return R.most_profitable_store(_sales(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's percent of all units, one decimal, exact halves up."""
    return R.category_share(_sales(spark, data_dir))


def revenue_by_channel_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per channel and region of sale (NULL region = unlocated)."""
    return R.revenue_by_channel_region(_sales(spark, data_dir))


def discount_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross (list price), net (discounted) and given-away revenue per category."""
    return R.discount_cost_by_category(_sales(spark, data_dir))


def loyalty_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue by loyalty status, each channel by its own loyalty rule."""
    return R.loyalty_revenue_split(_sales(spark, data_dir))


def discount_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and units per channel and discount tier (NULL = no discount)."""
    return R.discount_tier_mix(_sales(spark, data_dir))


def promo_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and average quantity with and without promo code."""
    return R.promo_mix_by_category(_sales(spark, data_dir))


def units_rollup_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-sale units rolled up store -> province -> region -> grand total."""
    return R.units_rollup_geo(_sales(spark, data_dir))


def units_cube_channel_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units by channel and category with every subtotal and a grand total."""
    return R.units_cube_channel_category(_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling products of each category by units; ties at the border kept."""
    return R.top_products_per_category(_sales(spark, data_dir))


def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change per category, percent to one decimal."""
    return R.category_month_growth(_sales(spark, data_dir))


def web_only_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces buying online with no store: web units and distinct customers."""
    return R.web_only_provinces(_sales(spark, data_dir))


def store_revenue_7day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: revenue and the trailing seven-calendar-day average."""
    return R.store_revenue_7day_average(_sales(spark, data_dir))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of a product in the two weeks before and after each list price change."""
    return R.price_change_effect(_sales(spark, data_dir))


def price_in_force_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price of every product on every day of the trading window."""
    return R.price_in_force_daily(_sales(spark, data_dir))


def store_card_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: revenue, revenue from receipts naming a card holder, and its share."""
    return R.store_card_share(_sales(spark, data_dir))


def promo_lift_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and units per line with and without promo code per list-price band."""
    return R.promo_lift_by_price_band(_sales(spark, data_dir))


def sale_lines_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines of both channels with their header's attributes (no price)."""
    return R.sale_lines_with_header(_sales(spark, data_dir))


def sale_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each current line was sold: the store's province for store sales,"""
    return R.sale_location(_sales(spark, data_dir))


def discount_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue given away per discount rule and channel."""
    return R.discount_by_rule(_sales(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows per channel and days between sale date and feed arrival."""
    return R.late_arrival_profile(_sales(spark, data_dir))


# --- customers and baskets -------------------------------------------------------

def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: purchases, units, spend and first and last purchase date."""
    return C.customer_spend(_sales(spark, data_dir))


def customer_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who buy in stores, online or in both: number, purchases, units and spend."""
    return C.customer_channel_mix(_sales(spark, data_dir))


def card_use_across_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty cards used on one day in stores of different provinces."""
    return G.card_use_across_provinces(_data(spark, data_dir))


def store_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home provinces from which the stores of each province draw customers and revenue."""
    return G.store_catchment(_sales(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer."""
    return C.rfm_scores(_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-purchase month buying again k months later."""
    return C.cohort_retention(_sales(spark, data_dir))


def customer_turnover(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Customers kept, gained and lost between any two months, estimated from a lasting summary per month."""
    store = _output(spark, out, "customer-summaries")
    turnover.summarise_months(_sales(spark, data_dir), store)
    return turnover.customer_turnover(spark, store)


def time_to_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers not yet back after so many days, with and without loyalty card."""
    return repurchase.time_to_next_purchase(_sales(spark, data_dir))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least one in a hundred customers buys one after another on later days."""
    return repurchase.purchase_sequences(_sales(spark, data_dir))


def promo_effect_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of promo baskets against those of like baskets without a code, per channel."""
    return effects.promo_effect_matched(_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in units, in percent, per percent of list price, per merchandise category."""
    return effects.price_elasticity(_sales(spark, data_dir))


def store_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which each store's revenue moved to a lasting new level."""
    return effects.store_level_changes(_sales(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: buying customers, those with two or more purchases, and the rate."""
    return C.repeat_purchase_rate(_sales(spark, data_dir))


def distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buying customers per month, both channels together."""
    return C.distinct_customers_by_month(_sales(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month."""
    return C.approx_distinct_customers_by_month(_sales(spark, data_dir))


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: baskets, lines, units, average lines and units, largest basket."""
    return B.basket_stats(_sales(spark, data_dir))


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same basket held by at least 10 baskets."""
    return B.product_pair_counts(_sales(spark, data_dir), min_baskets=10)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of 1..3 products contained together in >= min_support of all baskets."""
    return B.frequent_itemsets(_sales(spark, data_dir), min_support=0.005)


def core_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which products can be delisted while 80% of the baskets are still served."""
    return assortment.core_range(_sales(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers tend to put in the same basket."""
    return assortment.product_communities(_sales(spark, data_dir))


def approx_basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate basket-value quantiles per channel (Greenwald-Khanna sketches)."""
    return B.approx_basket_value_quantiles(_sales(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling products by units, at most 20 rows, one pass over lines."""
    return B.approx_top_products(_sales(spark, data_dir))


def sample_lines_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible Bernoulli sample of priced lines, drawn per channel."""
    return B.sample_lines_by_channel(_sales(spark, data_dir), fraction=0.01, seed=42)


# --- data quality ---------------------------------------------------------------

def check_domain(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Violation count per domain rule; optionally writes offenders per source."""
    return Q.check_domain(_data(spark, data_dir), quarantine=_output(spark, out, "domain"))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than the declared maximum (in characters)."""
    return Q.check_length(_data(spark, data_dir))


def check_loyalty_receipts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Receipts naming a customer without a loyalty card, written to a quarantine table."""
    offenders = Q.check_loyalty_receipts(_data(spark, data_dir))
    path = _output(spark, out, "card-quarantine")
    offenders.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("receipt_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every mandatory column, one aggregate pass per table."""
    return Q.check_not_null(_data(spark, data_dir))


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign key, each missing parent id and the number of child rows citing it."""
    return Q.check_orphans(_data(spark, data_dir))


def check_pk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line keys (channel, doc_id, product_id) held by two or more feed rows."""
    return Q.check_pk_lines(_data(spark, data_dir))


def check_pk_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids shared by several rows of a table that one column should identify."""
    return Q.check_pk_tables(_data(spark, data_dir))


def check_unique_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category_name, gender) pairs used by more than one category."""
    return Q.check_unique_pair(_data(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rule with its number of violations."""
    return Q.quality_report(_data(spark, data_dir))


def accept_receipt_batch(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Accept or reject a receipt batch as a whole by the loyalty-card rule."""
    target = _output(spark, out, "receipts-accepted") + "/receipts"
    return Q.accept_receipt_batch(_data(spark, data_dir), target=target)


# --- models ----------------------------------------------------------------------

def card_propensity_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Scores every shopper; the held-out AUC is logged and written as metrics."""
    result = M.card_propensity_model(_data(spark, data_dir))
    log.warning("card propensity held-out AUC: %.4f", result.holdout_auc)
    metrics = spark.createDataFrame([("holdout_auc", result.holdout_auc)],
                                    "metric string, value double")
    metrics.coalesce(1).write.mode("overwrite").json(_output(spark, out, "propensity-metrics"))
    return result.scores


def repurchase_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Who buys again within 30 days; the area under the ROC curve is logged and written as metrics."""
    result = M.repurchase_model(_data(spark, data_dir), SCORING_DAY)
    log.warning("repurchase AUC: %.4f", result.auc)
    metrics = spark.createDataFrame([("auc", result.auc)], "metric string, value double")
    metrics.coalesce(1).write.mode("overwrite").json(_output(spark, out, "repurchase-metrics"))
    return result.scores


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means segments of registered customers on recency, frequency and spend."""
    return M.customer_segments(_sales(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top products per registered customer from implicit-feedback ALS."""
    return M.product_recommendations(_data(spark, data_dir))


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per merchandise category for the weeks after the data ends."""
    return M.weekly_demand_forecast(_sales(spark, data_dir))
