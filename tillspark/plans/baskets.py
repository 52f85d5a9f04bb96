"""Basket analytics: basket sizes, product pairs, frequent itemsets, value
quantiles, best sellers and reproducible samples.

A basket is a header (channel, doc_id) holding at least one current line.
Pair and itemset counting follows Apriori level by level: only products that
are frequent on their own can be part of a frequent pair, and only triples
whose three pairs are frequent are counted, so candidate pairs are limited to
frequent products before any basket self-join.  The self-join is an
equi-join on the basket key; a very large basket becomes a skewed join
partition that adaptive execution splits across tasks, and pair counts are
aggregated partially before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pricing import line_revenue, money_sum
from ..session import reliable_checkpoint
from .context import Sales
from .pricing import PRICED_COLUMNS, PRICED_LINES_CTE

BASKET = ["channel", "doc_id"]


def basket_items(s: Sales) -> DataFrame:
    """(channel, doc_id, product_id): one row per current line."""
    return s.lines.select(*BASKET, "product_id")


def basket_stats(s: Sales) -> DataFrame:
    """Per channel: baskets, lines, units, average lines and units, largest basket."""
    per_basket = s.lines.groupBy(*BASKET).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"))
    return (per_basket.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_units").cast("bigint").alias("units"),
        F.max("_lines").cast("bigint").alias("max_lines"))
        .select("channel", "baskets", "lines", "units",
                (F.col("lines") / F.col("baskets")).alias("avg_lines"),
                (F.col("units") / F.col("baskets")).alias("avg_units"), "max_lines")
        .orderBy("channel"))


def _frequent_products(items: DataFrame, min_count: int) -> DataFrame:
    return (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
            .filter(F.col("baskets") >= min_count))


def _pair_occurrences(items: DataFrame, frequent: DataFrame) -> DataFrame:
    """(basket, product_a, product_b) for frequent products a < b in one basket."""
    keep = items.join(frequent.select("product_id"), "product_id", "left_semi")
    left = keep.select(*BASKET, F.col("product_id").alias("product_a"))
    right = keep.select(*BASKET, F.col("product_id").alias("product_b"))
    return left.join(right, BASKET, "inner").filter(F.col("product_a") < F.col("product_b"))


def product_pair_counts(s: Sales, min_baskets: int = 10) -> DataFrame:
    """Pairs of products in the same basket held by at least ``min_baskets`` baskets."""
    items = basket_items(s)
    frequent = _frequent_products(items, min_baskets)
    pairs = _pair_occurrences(items, frequent)
    return (pairs.groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).cast("bigint").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
            .orderBy(F.desc("baskets"), "product_a", "product_b"))


def frequent_itemsets(s: Sales, min_support: float = 0.005, max_size: int = 3) -> DataFrame:
    """Sets of 1..3 products contained together in >= min_support of all baskets."""
    items = reliable_checkpoint(basket_items(s))
    n_baskets = items.select(*BASKET).distinct().count()
    min_count = max(1, math.ceil(min_support * n_baskets - 1e-9))
    singles = _frequent_products(items, min_count)
    levels = [singles.select(F.array("product_id").alias("items"),
                             F.lit(1).alias("size"), "baskets")]
    if max_size >= 2:
        pair_occ = _pair_occurrences(items, singles)
        pairs = reliable_checkpoint(pair_occ.groupBy("product_a", "product_b")
                                    .agg(F.count(F.lit(1)).alias("baskets"))
                                    .filter(F.col("baskets") >= min_count))
        levels.append(pairs.select(F.array("product_a", "product_b").alias("items"),
                                   F.lit(2).alias("size"), "baskets"))
        if max_size >= 3:
            # Candidate triples a < b < c: (a,b), (a,c) and (b,c) all frequent.
            ab = pairs.select(F.col("product_a").alias("a"), F.col("product_b").alias("b"))
            ac = pairs.select(F.col("product_a").alias("a"), F.col("product_b").alias("c"))
            bc = pairs.select(F.col("product_a").alias("b"), F.col("product_b").alias("c"))
            candidates = (ab.join(ac, "a").filter(F.col("b") < F.col("c"))
                          .join(bc, ["b", "c"], "left_semi"))
            occ = (pair_occ.join(pairs.select("product_a", "product_b"),
                                 ["product_a", "product_b"], "left_semi")
                   .select(*BASKET, F.col("product_a").alias("a"),
                           F.col("product_b").alias("b")))
            third = items.join(singles.select("product_id"), "product_id", "left_semi") \
                .select(*BASKET, F.col("product_id").alias("c"))
            triples = (occ.join(third, BASKET).filter(F.col("c") > F.col("b"))
                       .join(candidates, ["a", "b", "c"], "left_semi")
                       .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("baskets"))
                       .filter(F.col("baskets") >= min_count))
            levels.append(triples.select(F.array("a", "b", "c").alias("items"),
                                         F.lit(3).alias("size"), "baskets"))
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return (result.select(F.col("items").cast("array<bigint>").alias("items"),
                          F.col("size").cast("int").alias("size"),
                          F.col("baskets").cast("bigint").alias("baskets"))
            .orderBy("size", "items"))


def approx_basket_value_quantiles(s: Sales, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate basket-value quantiles per channel (Greenwald-Khanna sketches).

    ``percentile_approx`` merges per-partition sketches, so one pass over the
    baskets suffices and the rank error is at most n / accuracy.
    """
    priced = s.priced.filter(F.col("unit_price").isNotNull())
    values = priced.groupBy(*BASKET).agg(
        money_sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("value"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = values.groupBy("channel").agg(
        F.percentile_approx(F.col("value").cast("double"), qs, accuracy).alias("_est"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("_est").alias("value_est"))
    return (est.select("channel", F.explode(pairs).alias("_p"))
            .select("channel", F.col("_p.q").alias("q"),
                    F.col("_p.value_est").cast("double").alias("value_est"))
            .orderBy("channel", "q"))


def approx_top_products(s: Sales, keep_share: float = 0.01) -> DataFrame:
    """Every product that makes up at least ``keep_share`` of all units, best sellers first, from one pass over lines.

    Units per product are summed with partial aggregation (the per-product
    state is bounded by the catalog), which makes the estimate exact.
    """
    per_product = reliable_checkpoint(
        s.lines.groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    total = per_product.agg(F.sum("_units")).first()[0] or 0
    return (per_product.filter(F.col("_units") >= F.lit(total * keep_share))
            .orderBy(F.desc("_units"), "product_id")
            .select("product_id", F.col("_units").cast("double").alias("units_est")))


def sample_lines_by_channel(s: Sales, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of priced lines, drawn per channel.

    Inclusion is decided by a seeded 64-bit hash of the line key, so the same
    seed and input give the same rows whatever the partitioning.
    """
    h = F.xxhash64(F.col("channel"), F.col("doc_id"), F.col("product_id"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)
    return s.priced.filter(u < F.lit(fraction)).select(*PRICED_COLUMNS)


# --- DuckDB statements of what the basket analytics compute (test oracles) ----

BASKET_STATS_SQL = "WITH " + PRICED_LINES_CTE + """,
b AS (SELECT channel, doc_id, count(*) AS lines, sum(quantity) AS units FROM priced
      GROUP BY ALL)
SELECT channel, count(*)::BIGINT AS baskets, sum(lines)::BIGINT AS lines,
       sum(units)::BIGINT AS units, sum(lines) / count(*) AS avg_lines,
       sum(units) / count(*) AS avg_units, max(lines)::BIGINT AS max_lines
FROM b GROUP BY channel"""

PRODUCT_PAIR_COUNTS_SQL = "WITH " + PRICED_LINES_CTE + """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS baskets
FROM priced a JOIN priced b ON a.channel = b.channel AND a.doc_id = b.doc_id
                           AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 10"""

FREQUENT_ITEMSETS_SQL = "WITH " + PRICED_LINES_CTE + """,
n AS (SELECT count(DISTINCT (channel, doc_id)) AS b FROM priced),
s1 AS (SELECT [product_id] AS items, count(*) AS baskets FROM priced GROUP BY product_id),
s2 AS (SELECT [a.product_id, b.product_id] AS items, count(*) AS baskets
       FROM priced a JOIN priced b ON a.channel = b.channel AND a.doc_id = b.doc_id
                                  AND a.product_id < b.product_id
       GROUP BY ALL),
f1 AS (SELECT items[1] AS p FROM s1, n WHERE baskets >= 0.005 * n.b),
s3 AS (SELECT [a.product_id, b.product_id, c.product_id] AS items, count(*) AS baskets
       FROM priced a
       JOIN priced b ON a.channel = b.channel AND a.doc_id = b.doc_id
                    AND a.product_id < b.product_id
       JOIN priced c ON a.channel = c.channel AND a.doc_id = c.doc_id
                    AND b.product_id < c.product_id
       WHERE a.product_id IN (SELECT p FROM f1) AND b.product_id IN (SELECT p FROM f1)
         AND c.product_id IN (SELECT p FROM f1)
       GROUP BY ALL)
SELECT items::BIGINT[] AS items, len(items)::INTEGER AS size, baskets::BIGINT AS baskets
FROM (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3), n
WHERE baskets >= 0.005 * n.b"""
