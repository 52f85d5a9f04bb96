"""Erasure of the personal details of customers who stopped buying.

The details live in the shoppers table and, copied, in the control table
(``sales_wide``).  Both are stored from sources in which the details are already
gone: first the shoppers, then the control table computed from those stored
shoppers.  So no file ever holds what is to be erased, not even after a run that
stopped half-way, and both tables agree.  Customer ids, card flags and provinces
stay, and with them every figure on units, revenue and cards.

Each run writes its own folder and leaves all others alone; a run counts once its
``erasures`` record is there.  Stores of earlier runs, with an earlier date, still
hold details of customers who have become inactive since: delete them once readers
have moved on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lines import unique_shoppers
from ..sources.schemas import SCHEMAS
from .context import Sales
from .customers import purchase_dates
from .pricing import PRICED_LINES_CTE
from .wide import sales_wide

PERSONAL = ("first_name", "last_name", "mail", "phone")


def without_details(s: Sales, before: str) -> DataFrame:
    """One row per shopper; those whose latest purchase is dated before ``before`` lose their details.

    Shoppers who never bought anything stay as they are.
    """
    inactive = purchase_dates(s).groupBy("customer_id").agg(F.max("sale_date").alias("_last")) \
        .where(F.col("_last") < F.lit(before).cast("date")).select("customer_id", F.lit(True).alias("_inactive"))
    shoppers = unique_shoppers(s.data.shoppers).join(inactive, "customer_id", "left") \
        .withColumn("erased", F.coalesce("_inactive", F.lit(False)))
    return shoppers.select(*(F.when(~F.col("erased"), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                             for c in SCHEMAS["shoppers"].fieldNames()), "erased")


def erase_inactive_customers(s: Sales, before: str, store: str) -> DataFrame:
    """Store shoppers and control table without the details of inactive customers; return the stored shoppers."""
    spark = s.data.spark
    run = f"{store.rstrip('/')}/{before}-{uuid.uuid4().hex[:12]}"
    without_details(s, before).write.parquet(f"{run}/shoppers.parquet")
    stored = spark.read.parquet(f"{run}/shoppers.parquet")
    sales_wide(Sales(s.data.replace(shoppers=stored.drop("erased")), s.tiers)).write.parquet(f"{run}/sales_wide.parquet")
    stored.agg(F.lit(before).cast("date").alias("inactive_before"), F.count_if("erased").alias("customers")) \
        .write.parquet(f"{run}/erasures.parquet")
    return stored


# DuckDB statement of the shoppers after erasure, for 2025-04-01.
ERASED_SHOPPERS_SQL = "WITH " + PRICED_LINES_CTE + """, latest AS (SELECT customer_id, max(sale_date) AS last_date FROM priced
             WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY customer_id),
marked AS (SELECT s.*, coalesce(l.last_date < DATE '2025-04-01', false) AS erased
           FROM (SELECT DISTINCT * FROM shoppers) s LEFT JOIN latest l USING (customer_id))
SELECT customer_id, CASE WHEN NOT erased THEN first_name END AS first_name,
       CASE WHEN NOT erased THEN last_name END AS last_name, CASE WHEN NOT erased THEN mail END AS mail,
       CASE WHEN NOT erased THEN phone END AS phone, has_card, province_id, erased
FROM marked"""
