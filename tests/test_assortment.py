"""Core range against a plain greedy run; communities against every single move and merge."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tillspark.plans import assortment
from tillspark.plans.context import Sales

from .builders import dataset
from .test_repurchase import visits


def greedy(baskets, share):
    served, products, drops = list(baskets), {p for b in baskets for p in b}, []
    left = set(products)
    while left:
        product = min(left, key=lambda p: (sum(p in b for b in served), -p))
        kept = [b for b in served if product not in b]
        if len(kept) < share * len(baskets):
            break
        served = kept
        left.remove(product)
        drops.append((product, len(drops) + 1, len(served)))
    return sorted([*drops, *((p, None, None) for p in left)])


@pytest.mark.parametrize("seed, share, round_baskets", [(1, 0.8, 5), (2, 0.5, 0), (3, 0.8, 10**6), (4, 0.0, 20)])
def test_core_range_equals_a_greedy_run(spark, seed, share, round_baskets):
    rng = random.Random(seed)
    popular = [max(1, int(60 / (1 + rng.expovariate(0.1)))) for _ in range(60)]
    baskets = [set(rng.choices(range(60), popular, k=rng.randint(1, 6))) for _ in range(250)]
    sales = Sales(dataset(spark, **visits({c: [(1, sorted(b))] for c, b in enumerate(baskets)})))
    found = assortment.core_range(sales, share, round_baskets)
    assert sorted(map(tuple, found.collect())) == greedy(baskets, share)


def test_no_sales(spark):
    assert assortment.core_range(Sales(dataset(spark))).count() == 0
    assert assortment.product_communities(Sales(dataset(spark))).count() == 0


def modularity(weights, group):
    total, degree, inside = sum(weights.values()), Counter(), 0
    for (a, b), w in weights.items():
        degree[group[a]] += w
        degree[group[b]] += w
        inside += w * (group[a] == group[b])
    return inside / total - sum((d / (2 * total)) ** 2 for d in degree.values())


@pytest.mark.parametrize("seed, apart", [(1, True), (2, False)])
def test_no_move_or_merge_improves_the_communities(spark, seed, apart):
    """Baskets mostly from one of four shelves (``apart``), or from anywhere."""
    rng = random.Random(seed)
    shelves = [list(range(i, 40, 4)) for i in range(4)]
    baskets = [set(rng.choices(rng.choice(shelves) if apart and rng.random() < 0.95 else range(40), k=3)) for _ in range(400)] + [{77}]
    sales = Sales(dataset(spark, **visits({c: [(1, sorted(b))] for c, b in enumerate(baskets)})))
    group = {r.product_id: r.community for r in assortment.product_communities(sales).collect()}
    weights = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    quality = modularity(weights, group)
    moves = [group | {p: g} for p in group for g in {*group.values(), -1}]
    merges = [{p: a if g == b else g for p, g in group.items()} for a, b in itertools.combinations(set(group.values()), 2)]
    assert max(modularity(weights, other) for other in moves + merges) <= quality + 1e-6
    assert all(g == min(p for p in group if group[p] == g) for g in group.values()) and group[77] == 77
    if apart:
        assert [group[p] for p in range(40)] == [p % 4 for p in range(40)]


def test_groups_without_links_are_parted():
    graph = assortment.BasketGraph(4, *map(assortment.np.array, ([0, 2], [1, 3], [5, 5])))
    graph.group[:] = 0
    assert graph.split_groups() and graph.group.tolist() == [0, 0, 2, 2]
