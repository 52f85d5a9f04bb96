"""Promo effect, price elasticity and level changes against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from tillspark.plans import effects
from tillspark.plans.context import Sales
from tillspark.plans.pricing import PRICED_LINES_CTE
from tillspark.sources.tables import SalesData

from .builders import dataset, sample_tables, ts
from .comparing import duckdb_for
from .test_repurchase import visits

OBSERVATIONS = f"""
WITH {PRICED_LINES_CTE}
SELECT c.merchandise, l.product_id, (l.sale_date - DATE '2025-01-01') // 7 AS week,
       sum(l.quantity)::DOUBLE AS units, sum(l.quantity * l.base_price)::DOUBLE AS value
FROM priced l JOIN products p USING (product_id) JOIN categories c USING (category_id)
WHERE l.base_price > 0 AND l.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'
GROUP BY ALL"""


def direct_fit(rows):
    """Ordinary least squares with a column for every product and week."""
    products, weeks = ({v: i for i, v in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    design = np.zeros((len(rows), len(products) + len(weeks) + 1))
    for i, (product, week, units, value) in enumerate(rows):
        design[i, products[product]] = design[i, len(products) + weeks[week]] = 1
        design[i, -1] = np.log(value / units)
    y = np.log([r[2] for r in rows])
    solution, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    if np.linalg.matrix_rank(design[:, :-1]) == rank:
        return None, None
    residual = ((y - design @ solution) ** 2).sum() / (len(rows) - rank)
    return solution[-1], np.sqrt(residual * np.linalg.pinv(design.T @ design)[-1, -1])


def test_elasticity_equals_a_direct_fit(spark, sf0001):
    observed = defaultdict(list)
    for merchandise, *row in duckdb_for(sf0001).execute(OBSERVATIONS).fetchall():
        observed[merchandise].append(row)
    found = {r.merchandise: r for r in effects.price_elasticity(Sales(SalesData(spark, sf0001))).collect()}
    assert set(found) == set(observed)
    for merchandise in sorted(observed)[:4]:
        slope, error = direct_fit(observed[merchandise])
        assert found[merchandise].observations == len(observed[merchandise])
        assert found[merchandise].elasticity == pytest.approx(slope, rel=1e-6)
        assert found[merchandise].std_error == pytest.approx(error, rel=1e-6)


def test_constant_prices_determine_no_elasticity(spark):
    tables = sample_tables() | visits({c: [(7 * c, [2002, 2004]), (7 * c + 9, [2002])] for c in range(6)})
    tables["price_changes"] = []
    found = effects.price_elasticity(Sales(dataset(spark, **tables))).collect()
    assert sorted((r.merchandise, r.elasticity, r.std_error) for r in found) == [("footwear", None, None), ("tops", None, None)]


def test_one_more_unit_in_every_promo_basket(spark, sf0001):
    data = SalesData(spark, sf0001)
    more = {}
    for lines, headers, key in (("store_lines", "receipts", "receipt_id"), ("web_lines", "web_orders", "order_id")):
        extra = data.table(headers).where("promo").join(data.table(lines).where("quantity > 0").select(key).distinct(), key) \
            .selectExpr(key, "-1L as product_id", "1 as quantity", "loaded_at")
        more[lines] = data.table(lines).unionByName(extra)
    before, after = (effects.promo_effect_matched(Sales(d)).collect() for d in (data, data.replace(**more)))
    assert [r.effect + 1 for r in before] == pytest.approx([r.effect for r in after])


def cost(ranks, cuts, price):
    edges = [0, *cuts, len(ranks)]
    return sum(np.var(ranks[a:b]) * (b - a) for a, b in zip(edges, edges[1:])) + price * len(cuts)


@pytest.mark.parametrize("seed", range(6))
def test_levels_equal_the_best_of_all_divisions(seed):
    rng = random.Random(seed)
    ranks = [rng.choice([1.0, 2.5, 4.0, 6.0]) + (3 if i > 5 else 0) for i in range(9)]
    every = [cuts for n in range(9) for cuts in itertools.combinations(range(1, 9), n)]
    best = min(every, key=lambda cuts: (round(cost(ranks, cuts, 4), 9), len(cuts), cuts))
    assert effects.level_starts(ranks, 4) == [0, *best]
    assert effects.level_starts([1.0] * 9, 0) == [0] and effects.level_starts([], 4) == []


def test_planted_level_changes(spark):
    """A store whose revenue triples for good is found; one that follows the season, and an idle one, are not."""
    tables = sample_tables() | {"store_lines": [], "receipts": []}
    for week in range(39):
        day = dt.date(2025, 1, 4) + dt.timedelta(weeks=week)
        season = 10 + week % 7
        for store, quantity in ((3001, season * (3 if week >= 20 else 1)), (3002, 2 * season)):
            number = 100 * week + store
            tables["receipts"].append((number, day, True, None, store, ts(0)))
            tables["store_lines"].append((number, 2002, quantity, ts(0)))
    found = effects.store_level_changes(Sales(dataset(spark, **tables))).collect()
    runs = {store: [str(r.first_week) for r in found if r.store_id == store] for store in (3001, 3002, 3003)}
    assert runs[3001] == ["2025-01-01", "2025-05-21"] and runs[3003] == ["2025-01-01"]
    assert [r.avg_revenue for r in found if r.store_id == 3003] == [0.0]
