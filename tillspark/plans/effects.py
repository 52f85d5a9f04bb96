"""What promo codes, list prices and stores' own fortunes do to sales.

* ``promo_effect_matched`` compares each basket bought with a promo code only
  with baskets without one from the same channel, month, place and standing of
  the customer.
* ``price_elasticity`` fits ln(units) = b ln(price) with a constant per product and
  per week.  Product constants are removed by subtracting each product's mean, and
  what remains enters as sums per week and pair of weeks, so the fit itself works
  on tables the size of the calendar.
* ``store_level_changes`` finds the weeks in which a store's share of all sales
  moved to a new level, by the cheapest division of its weeks into runs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.pricing import line_revenue, money_sum
from ..operators.lines import RETAIL
from ..session import reliable_checkpoint
from .context import Sales
from .pricing import PRICED_LINES_CTE

FIRST_DAY, WEEKS = "2025-01-01", 39


def promo_effect_matched(s: Sales) -> DataFrame:
    """Per channel the promo baskets, those with a like basket without code, and the mean units of both sides."""
    baskets = s.current.where("header_found and sale_date is not null") \
        .groupBy("channel", "doc_id", "sale_date", "promo", "customer_id", "store_id", "customer_province_id") \
        .agg(F.sum("quantity").alias("units"))
    baskets = reliable_checkpoint(baskets)
    first = baskets.where("customer_id is not null").groupBy("customer_id").agg(F.min("sale_date").alias("first_date"))
    named = baskets.where("customer_id is not null").join(first, "customer_id") \
        .withColumn("standing", F.when(F.col("sale_date") == F.col("first_date"), "first").otherwise("later"))
    unnamed = baskets.where("customer_id is null").withColumn("standing", F.lit("anonymous"))
    place = F.when(F.col("channel") == RETAIL, F.col("store_id")).otherwise(F.col("customer_province_id"))
    alike = (named.select(*unnamed.columns).union(unnamed).where("promo is not null")
             .groupBy("channel", F.trunc("sale_date", "month"), place.alias("place"), "standing")
             .agg(F.count_if("promo").alias("n"), F.sum(F.when(F.col("promo"), F.col("units"))).alias("units"),
                  F.avg(F.when(~F.col("promo"), F.col("units"))).alias("control")))
    matched = F.col("control").isNotNull()
    sums = alike.groupBy("channel").agg(
        F.sum("n").alias("promo_baskets"), F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("matched_baskets"),
        F.sum(F.when(matched, F.col("units"))).alias("promo_units"), F.sum(F.col("n") * F.col("control")).alias("control_units"))
    n = F.nullif("matched_baskets", F.lit(0))
    return sums.select("channel", "promo_baskets", "matched_baskets", (F.col("promo_units") / n).alias("units_promo"),
                       (F.col("control_units") / n).alias("units_control"),
                       ((F.col("promo_units") - F.col("control_units")) / n).alias("effect")).orderBy("channel")


def _week(date: Column) -> Column:
    """Number of the seven-day run from ``FIRST_DAY``, null outside the ``WEEKS``."""
    days = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
    return F.when((days >= 0) & (days < 7 * WEEKS), F.floor(days / 7).cast("int"))


def _fit(moments: dict) -> tuple[float | None, float | None]:
    """Coefficient and standard error of price, weeks partialled out; None where the observations don't determine it."""
    sums, together = moments["weeks"], moments["together"]
    place = {w["week"]: i for i, w in enumerate(sums)}
    weeks = np.diag([float(w["n"]) for w in sums])
    for pair in together:
        weeks[place[pair["week"]], place[pair["other"]]] -= pair["share"]
    x, y = (np.array([w[name] for w in sums]) for name in ("x", "y"))
    solve = np.linalg.pinv(weeks, rcond=1e-10, hermitian=True)
    xx, xy, yy = moments["xx"] - x @ solve @ x, moments["xy"] - x @ solve @ y, moments["yy"] - y @ solve @ y
    if xx <= 1e-9 * moments["xx"] + 1e-15:
        return None, None
    free = moments["observations"] - moments["products"] - np.linalg.matrix_rank(weeks, tol=1e-10 * max(weeks.max(), 1), hermitian=True) - 1
    slope = xy / xx
    return float(slope), float(np.sqrt(max(yy - slope * xy, 0) / free / xx)) if free > 0 else None


def price_elasticity(s: Sales) -> DataFrame:
    """Per merchandise category the change in units, in percent, when the list price rises by one percent."""
    lines = s.with_category.where("header_found and base_price > 0").withColumn("week", _week(F.col("sale_date")))
    units, value = F.sum("quantity"), F.sum(F.col("quantity") * F.col("base_price"))
    product = Window.partitionBy("merchandise", "product_id")  # at most one row a week
    observed = lines.where("week is not null").groupBy("merchandise", "product_id", "week") \
        .agg(F.log(units.cast("double")).alias("y"), F.log(value.cast("double") / units).alias("x"))
    observed = reliable_checkpoint(observed.select(
        "merchandise", "product_id", "week", F.count("*").over(product).alias("n"),
        (F.col("x") - F.avg("x").over(product)).alias("x"), (F.col("y") - F.avg("y").over(product)).alias("y")))
    kind = F.col("merchandise").alias("kind")
    weekly = observed.groupBy("merchandise", "week").agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y")) \
        .groupBy("merchandise").agg(F.collect_list(F.struct("week", "n", "x", "y")).alias("weeks"))
    other = observed.select(kind, "product_id", F.col("week").alias("other"))
    together = (observed.join(other, (F.col("merchandise").eqNullSafe(F.col("kind"))) & (observed["product_id"] == other["product_id"]))
                .groupBy("merchandise", "week", "other").agg(F.sum(1 / F.col("n")).alias("share"))
                .groupBy(kind).agg(F.collect_list(F.struct("week", "other", "share")).alias("together")))
    totals = observed.groupBy(F.col("merchandise").alias("name")).agg(
        F.count("*").alias("observations"), F.sum(1 / F.col("n")).alias("products"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("y") * F.col("y")).alias("yy"))
    moments = totals.join(weekly, F.col("name").eqNullSafe(F.col("merchandise"))).join(together, F.col("name").eqNullSafe(F.col("kind"))) \
        .withColumn("products", F.round("products").cast("bigint"))

    def fit(batches):
        for rows in batches:
            fitted = [(r["name"], r["observations"], *_fit(r)) for r in rows.to_dict("records")]
            yield pd.DataFrame(fitted, columns=["merchandise", "observations", "elasticity", "std_error"])

    columns = ["name", "observations", "products", "xx", "xy", "yy", "weeks", "together"]
    return moments.select(*columns).mapInPandas(fit, "merchandise string, observations bigint, elasticity double, std_error double") \
        .orderBy("merchandise")


def level_starts(ranks: list[float], price: int) -> list[int]:
    """First positions of the runs that make the squared distances from their means, plus ``price`` per cut, least.

    Of equal divisions the one with the fewest, then the earliest cuts.
    """
    doubled = [round(2 * r) for r in ranks]
    best: list[tuple] = [()] * len(ranks) + [(Fraction(0), 0, ())]
    for start in range(len(ranks) - 1, -1, -1):
        total = squares = 0
        choices = []
        for end in range(start + 1, len(ranks) + 1):
            total, squares = total + doubled[end - 1], squares + doubled[end - 1] ** 2
            cost, cuts, places = best[end]
            spread = Fraction(squares * (end - start) - total * total, 4 * (end - start))
            cut = end < len(ranks)
            choices.append((cost + spread + price * cut, cuts + cut, ((end,) if cut else ()) + places))
        best[start] = min(choices)
    return [0, *best[0][2]] if ranks else []


def store_level_changes(s: Sales, price: int = 1400) -> DataFrame:
    """Per store the runs of weeks with a level of their own, and the mean weekly revenue of each."""
    lines = s.store_priced.where("header_found").withColumn("week", _week(F.col("sale_date"))).where("week is not null")
    weekly = reliable_checkpoint(lines.groupBy("store_id", "week").agg(
        money_sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("revenue"), F.sum("quantity").alias("units")))
    units = weekly.groupBy("week").agg(F.sum("units").alias("all_units"))
    stores = s.data.stores.select("store_id").withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")
    weeks = stores.join(weekly.drop("units"), ["store_id", "week"], "left").join(units, "week", "left").select(
        "store_id", "week", revenue.alias("revenue"),
        F.coalesce((revenue * 100).cast("bigint") / F.col("all_units"), F.lit(0.0)).alias("level"))
    store = Window.partitionBy("store_id")
    equals = F.count("*").over(Window.partitionBy("store_id", "level"))
    ranked = weeks.withColumn("rank", F.rank().over(store.orderBy("level")) + (equals - 1) / 2)

    @F.pandas_udf("array<int>")
    def starts(ranks: pd.Series) -> pd.Series:
        return ranks.map(lambda r: level_starts(list(r), price))

    runs = ranked.groupBy("store_id").agg(F.array_sort(F.collect_list(F.struct("week", "rank", "revenue"))).alias("weeks")) \
        .withColumn("starts", starts("weeks.rank")) \
        .select("store_id", "weeks", F.posexplode("starts").alias("run", "start"), F.size("starts").alias("runs"), "starts")
    end = F.coalesce(F.get("starts", F.col("run") + 1), F.lit(WEEKS))
    day = lambda week: F.date_add(F.lit(FIRST_DAY).cast("date"), 7 * week)
    total = F.aggregate(F.slice("weeks.revenue", F.col("start") + 1, end - F.col("start")), F.lit(0).cast("decimal(38,2)"),
                        lambda a, b: (a + b).cast("decimal(38,2)"))
    return runs.select("store_id", day(F.col("start")).alias("first_week"), day(end - 1).alias("last_week"),
                       (total.cast("double") / (end - F.col("start"))).alias("avg_revenue")).orderBy("store_id", "first_week")


#: DuckDB statement of ``promo_effect_matched``: every promo basket with the mean of its like baskets.
PROMO_EFFECT_MATCHED_SQL = f"""
WITH {PRICED_LINES_CTE},
baskets AS (
  SELECT channel, doc_id, sale_date, promo, customer_id, sum(quantity) AS units,
         CASE WHEN channel = 'retail' THEN store_id ELSE customer_province_id END AS place
  FROM priced WHERE header_found AND sale_date IS NOT NULL GROUP BY ALL),
standing AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 0
                 WHEN sale_date = min(sale_date) OVER (PARTITION BY customer_id) THEN 1 ELSE 2 END AS standing
  FROM baskets),
matched AS (
  SELECT b.channel, b.units,
         (SELECT avg(c.units) FROM standing c
          WHERE NOT c.promo AND c.channel = b.channel AND date_trunc('month', c.sale_date) = date_trunc('month', b.sale_date)
            AND c.place IS NOT DISTINCT FROM b.place AND c.standing = b.standing) AS control
  FROM standing b WHERE b.promo)
SELECT c.channel, count(m.units)::BIGINT AS promo_baskets, count(m.control)::BIGINT AS matched_baskets,
       avg(m.units) FILTER (WHERE m.control IS NOT NULL) AS units_promo, avg(m.control) AS units_control,
       avg(m.units - m.control) AS effect
FROM (SELECT DISTINCT channel FROM standing WHERE promo IS NOT NULL) c LEFT JOIN matched m ON m.channel = c.channel
GROUP BY c.channel"""
