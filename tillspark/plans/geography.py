"""Where customers live and where they buy.

* ``card_use_across_provinces``: loyalty cards used on one day in stores of
  different provinces, a sign of lent, lost or stolen cards.
* ``store_catchment``: from which home provinces the stores of each province
  draw their registered customers and revenue.

Distinct counts are two plain aggregations, the first down to one row per
store or customer, so a corporate account with very many receipts is combined
partially on every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pricing import line_revenue, money_sum
from ..operators.lines import unique_shoppers
from ..sources.tables import SalesData
from .context import Sales
from .pricing import PRICED_LINES_CTE


def card_use_across_provinces(data: SalesData) -> DataFrame:
    """Per card holder and day with receipts in several provinces: receipts, stores, provinces, regions."""
    holders = data.shoppers.filter("has_card").select("customer_id").distinct()
    stores = data.stores.join(data.provinces, "province_id").select("store_id", "province_id", "region_name")
    per_store = (data.receipts.filter(F.col("sale_date").isNotNull())
                 .groupBy("customer_id", "sale_date", "store_id").agg(F.count(F.lit(1)).alias("receipts")))
    days = (per_store.join(stores, "store_id").groupBy("customer_id", "sale_date")
            .agg(F.sum("receipts").alias("receipts"), F.countDistinct("store_id").alias("stores"),
                 F.countDistinct("province_id").alias("provinces"),
                 F.countDistinct("region_name").alias("regions"))
            .filter("provinces >= 2"))
    return days.join(holders, "customer_id", "left_semi").orderBy("customer_id", "sale_date")


def store_catchment(s: Sales) -> DataFrame:
    """Per store province and home province: customers, receipts and revenue of registered shoppers."""
    homes = unique_shoppers(s.data.shoppers).select("customer_id", F.col("province_id").alias("home_province_id"))
    names = s.data.provinces.select(F.col("province_id").alias("home_province_id"),
                                    F.col("province_name").alias("home_province"))
    per_receipt = (s.retail_located.filter(F.col("customer_id").isNotNull())
                   .groupBy("doc_id", "customer_id", F.col("loc_province_id").alias("store_province_id"),
                            F.col("loc_province_name").alias("store_province"))
                   .agg(money_sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("revenue")))
    place = ["store_province_id", "store_province", "home_province_id", "home_province"]
    per_customer = (per_receipt.join(homes, "customer_id").join(names, "home_province_id")
                    .groupBy(*place, "customer_id")
                    .agg(F.count(F.lit(1)).alias("receipts"), F.sum("revenue").alias("revenue")))
    return (per_customer.groupBy(*place)
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("receipts").alias("receipts"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
            .orderBy("store_province_id", "home_province_id"))


# --- DuckDB statements of the same results (test oracles) ----------------------

CARD_USE_ACROSS_PROVINCES_SQL = """
SELECT r.customer_id, r.sale_date, count(*)::BIGINT AS receipts,
       count(DISTINCT r.store_id)::BIGINT AS stores, count(DISTINCT p.province_id)::BIGINT AS provinces,
       count(DISTINCT p.region_name)::BIGINT AS regions
FROM receipts r
JOIN stores st ON st.store_id = r.store_id
JOIN provinces p ON p.province_id = st.province_id
WHERE r.sale_date IS NOT NULL
  AND r.customer_id IN (SELECT customer_id FROM shoppers WHERE has_card)
GROUP BY ALL
HAVING count(DISTINCT p.province_id) >= 2"""

STORE_CATCHMENT_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT sp.province_id AS store_province_id, sp.province_name AS store_province,
       hp.province_id AS home_province_id, hp.province_name AS home_province,
       count(DISTINCT l.customer_id)::BIGINT AS customers, count(DISTINCT l.doc_id)::BIGINT AS receipts,
       coalesce(sum(l.quantity * l.unit_price), 0)::DECIMAL(38,2) AS revenue
FROM priced l
JOIN stores st ON st.store_id = l.store_id
JOIN provinces sp ON sp.province_id = st.province_id
JOIN provinces hp ON hp.province_id = l.customer_province_id
WHERE l.channel = 'retail'
GROUP BY ALL"""
