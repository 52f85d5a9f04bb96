"""DuckDB statements of what each query returns, used to test the Spark jobs.

Each statement runs over views named as the raw tables and is written
independently of the Spark plan (window ``QUALIFY``, correlated subqueries,
explicit unions instead of rollup and cube), so agreement between the two
is a real check.  Queries whose result is approximate, random or learned
have no statement here; their tests check bounds instead.
"""

from __future__ import annotations

from .plans import baskets as B
from .plans import erasure
from .plans import effects
from .plans import export as E
from .plans import geography as G
from .plans import pricing as P
from .plans import quality as Q
from .plans import reports as R
from .plans import repurchase
from .plans import wide as W

ORACLE_SQL: dict[str, str] = {
    "price_sale_lines": P.PRICE_SALE_LINES_SQL,
    "sales_wide": W.SALES_WIDE_SQL,
    "erase_inactive_customers": erasure.ERASED_SHOPPERS_SQL,
    "serve_reports_json": E.SERVE_REPORTS_JSON_SQL,
    "units_by_category": R.UNITS_BY_CATEGORY_SQL,
    "units_by_product": R.UNITS_BY_PRODUCT_SQL,
    "units_by_region_retail": R.UNITS_BY_REGION_RETAIL_SQL,
    "units_by_province_retail": R.UNITS_BY_PROVINCE_RETAIL_SQL,
    "units_by_province": R.UNITS_BY_PROVINCE_SQL,
    "category_units": R.CATEGORY_UNITS_SQL,
    "revenue_by_month": R.REVENUE_BY_MONTH_SQL,
    "revenue_by_store": R.REVENUE_BY_STORE_SQL,
    "loyalty_cards": R.LOYALTY_CARDS_SQL,
    "revenue_by_day": R.REVENUE_BY_DAY_SQL,
    "revenue_by_year_month": R.REVENUE_BY_YEAR_MONTH_SQL,
    "revenue_by_month_calendar": R.REVENUE_BY_MONTH_CALENDAR_SQL,
    "revenue_by_store_labelled": R.REVENUE_BY_STORE_LABELLED_SQL,
    "running_revenue_by_day": R.RUNNING_REVENUE_BY_DAY_SQL,
    "top_selling_category": R.TOP_SELLING_CATEGORY_SQL,
    "most_profitable_month": R.MOST_PROFITABLE_MONTH_SQL,
    "most_profitable_store": R.MOST_PROFITABLE_STORE_SQL,
    "category_share": R.CATEGORY_SHARE_SQL,
    "revenue_by_channel_region": R.REVENUE_BY_CHANNEL_REGION_SQL,
    "discount_cost_by_category": R.DISCOUNT_COST_BY_CATEGORY_SQL,
    "loyalty_revenue_split": R.LOYALTY_REVENUE_SPLIT_SQL,
    "discount_tier_mix": R.DISCOUNT_TIER_MIX_SQL,
    "promo_mix_by_category": R.PROMO_MIX_BY_CATEGORY_SQL,
    "units_rollup_geo": R.UNITS_ROLLUP_GEO_SQL,
    "units_cube_channel_category": R.UNITS_CUBE_CHANNEL_CATEGORY_SQL,
    "top_products_per_category": R.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "category_month_growth": R.CATEGORY_MONTH_GROWTH_SQL,
    "web_only_provinces": R.WEB_ONLY_PROVINCES_SQL,
    "store_revenue_7day_average": R.STORE_REVENUE_7DAY_AVERAGE_SQL,
    "price_change_effect": R.PRICE_CHANGE_EFFECT_SQL,
    "late_arrival_profile": R.LATE_ARRIVAL_PROFILE_SQL,
    "price_in_force_daily": R.PRICE_IN_FORCE_DAILY_SQL,
    "store_card_share": R.STORE_CARD_SHARE_SQL,
    "promo_lift_by_price_band": R.PROMO_LIFT_BY_PRICE_BAND_SQL,
    "discount_by_rule": R.DISCOUNT_BY_RULE_SQL,
    "sale_lines_with_header": R.SALE_LINES_WITH_HEADER_SQL,
    "sale_location": R.SALE_LOCATION_SQL,
    "card_use_across_provinces": G.CARD_USE_ACROSS_PROVINCES_SQL,
    "store_catchment": G.STORE_CATCHMENT_SQL,
    "time_to_next_purchase": repurchase.TIME_TO_NEXT_PURCHASE_SQL,
    "promo_effect_matched": effects.PROMO_EFFECT_MATCHED_SQL,
    "basket_stats": B.BASKET_STATS_SQL,
    "product_pair_counts": B.PRODUCT_PAIR_COUNTS_SQL,
    "frequent_itemsets": B.FREQUENT_ITEMSETS_SQL,
    "check_loyalty_receipts": Q.CHECK_LOYALTY_RECEIPTS_SQL,
    "accept_receipt_batch": Q.ACCEPT_RECEIPT_BATCH_SQL,
    "check_not_null": Q.CHECK_NOT_NULL_SQL,
    "check_pk_lines": Q.CHECK_PK_LINES_SQL,
    "check_pk_tables": Q.CHECK_PK_TABLES_SQL,
    "check_unique_pair": Q.CHECK_UNIQUE_PAIR_SQL,
    "check_orphans": Q.CHECK_ORPHANS_SQL,
    "check_length": Q.CHECK_LENGTH_SQL,
    "check_domain": Q.CHECK_DOMAIN_SQL,
    "quality_report": Q.QUALITY_REPORT_SQL,
}
