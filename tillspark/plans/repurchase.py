"""When customers come back, and for what.

* ``time_to_next_purchase``: Kaplan-Meier estimate of the share of purchase days
  not yet followed by another one, with those still open counted as such.
* ``purchase_sequences``: products that many customers buy one after another on
  later days, grown product by product.  A customer's state for a sequence is the
  earliest day on which it can be complete, so no customer's history is ever
  expanded into its subsequences.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.lines import HEADER_KEY, sale_headers, unique_shoppers
from ..session import new_work_dir, reliable_checkpoint
from .context import Sales
from .customers import PURCHASES_SQL, purchase_dates

FIRST_DAY, LAST_DAY = "2025-01-01", "2025-09-30"


def time_to_next_purchase(s: Sales, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Per kind of customer and number of days: purchase days still at risk, returns, open ones, share not back."""
    last = F.lit(last_day).cast("date")
    days = purchase_dates(s).where(F.col("sale_date").between(F.lit(first_day).cast("date"), last)) \
        .select("customer_id", "sale_date").distinct()
    following = F.lead("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))  # at most one row a day
    cards = unique_shoppers(s.data.shoppers).select("customer_id", "has_card")
    lengths = (days.withColumn("next", following).join(cards, "customer_id", "left")
               .groupBy("has_card", F.datediff(F.coalesce("next", last), "sale_date").alias("days"))
               .agg(F.count("next").alias("returned"), F.count_if(F.col("next").isNull()).alias("still_open")))
    every_day = lengths.groupBy("has_card").agg(F.max("days").alias("longest")).where("longest > 0") \
        .select(F.col("has_card").alias("_card"), F.explode(F.expr("sequence(1, longest)")).alias("_days"))
    table = every_day.join(lengths, F.col("_card").eqNullSafe(F.col("has_card")) & (F.col("_days") == F.col("days")), "left") \
        .select(F.col("_card").alias("has_card"), F.col("_days").alias("days"),
                F.coalesce("returned", F.lit(0)).alias("returned"), F.coalesce("still_open", F.lit(0)).alias("still_open"))
    group = Window.partitionBy("has_card")  # one row a day
    table = table.withColumn("at_risk", F.sum(F.col("returned") + F.col("still_open")).over(group.orderBy(F.desc("days"))))
    not_back = F.product(1 - F.col("returned") / F.col("at_risk")).over(group.orderBy("days"))
    return table.select("has_card", "days", "at_risk", "returned", "still_open", not_back.alias("not_back")).orderBy("has_card", "days")


def _by_customer(rows: DataFrame) -> DataFrame:
    """The rows kept on disk, dealt out and sorted by customer: joins of such rows on the customer shuffle nothing."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = rows.repartition(tasks, "customer_id").sortWithinPartitions("customer_id").persist(StorageLevel.DISK_ONLY)
    kept.count()  # Spark relies on the order of kept rows only once they are there
    return kept


def _common(rows: DataFrame, key: str, least: int, path: str) -> DataFrame:
    """Keys of at least ``least`` rows, with their number, as files: Spark knows their size and broadcasts them only if small."""
    rows.groupBy(key).agg(F.count("*").alias("customers")).where(F.col("customers") >= least).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def purchase_sequences(s: Sales, least_share: float = 0.01) -> DataFrame:
    """Sequences of two or more products that at least ``least_share`` of all customers follow."""
    headers = sale_headers(s.data.receipts, s.data.web_orders).where("customer_id is not null and sale_date is not null")
    dated = s.valid_rows.join(headers.select(*HEADER_KEY, "customer_id", "sale_date"), HEADER_KEY)
    bought = reliable_checkpoint(dated.groupBy("customer_id", "product_id")
                                 .agg(F.array_sort(F.collect_set("sale_date")).alias("dates")))  # at most one a day
    least = max(1, math.ceil(least_share * bought.select("customer_id").distinct().count() - 1e-9))
    work = new_work_dir(s.spark, "sequences")
    common = _common(bought, "product_id", least, f"{work}/products").select("product_id")
    bought = _by_customer(bought.join(common, "product_id", "left_semi"))

    follows = bought.select("customer_id", F.array("product_id").alias("items"), F.col("dates")[0].alias("complete"))
    frequent, levels = common.select(F.array("product_id").alias("items")), []
    while True:
        # A sequence can only be common if it still is without its first product.
        endings = frequent.select(F.slice("items", 1, F.size("items") - 1).alias("start"), F.element_at("items", -1).alias("product_id"))
        shorter = F.slice("items", 2, F.size("items") - 1)
        grown = (follows.join(bought, "customer_id").where(F.element_at("dates", -1) > F.col("complete"))
                 .withColumn("start", shorter).join(endings, ["start", "product_id"], "left_semi")
                 .withColumn("complete", F.array_min(F.filter("dates", lambda day: day > F.col("complete"))))
                 .select("customer_id", F.concat("items", F.array("product_id")).alias("items"), "complete"))
        # Most sequences are rare: they are counted, not stored, and only the common ones are followed further.
        found = _common(grown, "items", least, f"{work}/sequences-{len(levels) + 2}")
        levels.append(found)
        if found.isEmpty():
            break
        frequent = found.select("items")
        longer = reliable_checkpoint(grown.join(frequent, "items", "left_semi"))
        follows.unpersist()
        follows = _by_customer(longer)
    for kept in (follows, bought):
        kept.unpersist()
    result = levels[0]
    for level in levels[1:]:
        result = result.union(level)
    return result.orderBy(F.size("items"), "items")


#: DuckDB statement of ``time_to_next_purchase``.
TIME_TO_NEXT_PURCHASE_SQL = PURCHASES_SQL + """,
days AS (SELECT DISTINCT customer_id, sale_date FROM purchases
         WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'),
follow AS (
  SELECT s.has_card, d.sale_date,
         (SELECT min(n.sale_date) FROM days n WHERE n.customer_id = d.customer_id AND n.sale_date > d.sale_date) AS next
  FROM days d LEFT JOIN shop s ON s.customer_id = d.customer_id),
spells AS (SELECT has_card, coalesce(next, DATE '2025-09-30') - sale_date AS length, next IS NOT NULL AS back FROM follow),
grid AS (SELECT has_card, unnest(range(1, max(length) + 1)) AS days FROM spells GROUP BY has_card),
steps AS (
  SELECT g.has_card, g.days, count(*) FILTER (WHERE s.length >= g.days) AS at_risk,
         count(*) FILTER (WHERE s.length = g.days AND s.back) AS returned,
         count(*) FILTER (WHERE s.length = g.days AND NOT s.back) AS still_open
  FROM grid g JOIN spells s ON s.has_card IS NOT DISTINCT FROM g.has_card GROUP BY ALL)
SELECT has_card, days::INTEGER AS days, at_risk::BIGINT AS at_risk, returned::BIGINT AS returned, still_open::BIGINT AS still_open,
       product(1 - returned / at_risk) OVER (PARTITION BY has_card ORDER BY days) AS not_back
FROM steps"""
