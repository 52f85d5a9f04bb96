"""The control table: one wide row per current sale line.

Product and category (inner: lines of unknown products or categories are
dropped), header, store and customer, and both province roles - the store's
and the customer's - as separate, role-prefixed columns.  All lookups except
the header are dimension joins that Spark broadcasts while they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .context import Sales
from .pricing import PRICED_LINES_CTE

WIDE_COLUMNS = [
    "channel", "doc_id", "product_id", "product_name", "brand", "base_price", "category_id",
    "category_name", "gender", "merchandise", "quantity", "unit_price", "discount_pct",
    "sale_date", "promo", "customer_id", "first_name", "last_name", "mail", "phone",
    "has_card", "customer_province_id", "customer_province", "customer_region", "store_id",
    "store_address", "store_province_id", "store_province", "store_region"]


def sales_wide(s: Sales) -> DataFrame:
    lines = s.priced.drop("base_price")
    products = s.data.products.select("product_id", "product_name", "brand", "base_price",
                                      "category_id")
    cats = s.data.categories.select("category_id", "category_name", "gender", "merchandise")
    stores = s.data.stores.select("store_id", F.col("address").alias("store_address"),
                                  F.col("province_id").alias("store_province_id"))
    prov = s.data.provinces

    def province_role(prefix: str) -> DataFrame:
        return prov.select(F.col("province_id").alias(f"_{prefix}_pid"),
                           F.col("province_name").alias(f"{prefix}_province"),
                           F.col("region_name").alias(f"{prefix}_region"))

    x = lines.join(products, "product_id", "inner").join(cats, "category_id", "inner")
    x = x.join(stores, "store_id", "left")
    cp = province_role("customer")
    x = x.join(cp, x["customer_province_id"] == cp["_customer_pid"], "left")
    sp = province_role("store")
    x = x.join(sp, x["store_province_id"] == sp["_store_pid"], "left")
    return x.select(*WIDE_COLUMNS)


# DuckDB statement of the control table (test oracle).
SALES_WIDE_SQL = "WITH " + PRICED_LINES_CTE + """
SELECT l.channel, l.doc_id, l.product_id, p.product_name, p.brand, p.base_price,
       p.category_id, c.category_name, c.gender, c.merchandise, l.quantity, l.unit_price,
       l.discount_pct, l.sale_date, l.promo, l.customer_id, s.first_name, s.last_name,
       s.mail, s.phone, s.has_card, s.province_id AS customer_province_id,
       cp.province_name AS customer_province, cp.region_name AS customer_region,
       l.store_id, st.address AS store_address, st.province_id AS store_province_id,
       sp.province_name AS store_province, sp.region_name AS store_region
FROM priced l
JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
LEFT JOIN shop s ON s.customer_id = l.customer_id
LEFT JOIN provinces cp ON cp.province_id = s.province_id
LEFT JOIN stores st ON st.store_id = l.store_id
LEFT JOIN provinces sp ON sp.province_id = st.province_id"""
