"""Pair counts and frequent itemsets against brute-force counting in Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

from tillspark.plans import baskets as B
from tillspark.plans.context import Sales

from .builders import dataset


def made_up_baskets():
    """Made-up store and web lines: many small baskets, one very large one,
    re-sent copies and a zero-quantity row."""
    rnd = random.Random(21)
    t0 = dt.datetime(2025, 3, 1)
    store, web = [], []
    for doc in range(1, 400):
        size = rnd.randint(1, 6)
        for p in rnd.sample(range(2001, 2016), size):
            (store if doc % 2 else web).append((doc, p, rnd.randint(1, 3), t0))
    store += [(999, p, 1, t0) for p in range(2001, 2041)]  # one large basket
    store += store[:30]  # copies
    store.append((1, 2099, 0, t0))
    return store, web


def brute(store, web):
    baskets: dict[tuple, set] = {}
    for channel, rows in (("retail", store), ("online", web)):
        for doc, p, q, _ in rows:
            if q > 0:
                baskets.setdefault((channel, doc), set()).add(p)
    return baskets


def test_pairs_and_itemsets_match_brute_force(spark):
    store, web = made_up_baskets()
    data = dataset(spark, store_lines=store, web_lines=web)
    s = Sales(data)
    baskets = brute(store, web)
    pairs = Counter(pair for items in baskets.values()
                    for pair in itertools.combinations(sorted(items), 2))
    want_pairs = {k: v for k, v in pairs.items() if v >= 10}
    got_pairs = {(r.product_a, r.product_b): r.baskets
                 for r in B.product_pair_counts(s, min_baskets=10).collect()}
    assert got_pairs == want_pairs

    min_count = math.ceil(0.05 * len(baskets) - 1e-9)
    sets = Counter(combo for items in baskets.values() for k in (1, 2, 3)
                   for combo in itertools.combinations(sorted(items), k))
    want_sets = {combo: n for combo, n in sets.items() if n >= min_count}
    got_sets = {tuple(r["items"]): r.baskets
                for r in B.frequent_itemsets(s, min_support=0.05).collect()}
    assert got_sets == want_sets
