"""Hard negatives against a plain ranking of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillspark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id int, rank string"


def expected(rows, every):
    usable = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    result = []
    for a in usable:
        if a % every:
            continue
        ranked = sorted((-score(a, b), b) for b in usable if b != a)
        positives = [(-s, b) for s, b in ranked if usable[b][0] == usable[a][0]][:5]
        for ps, p in positives:
            negatives = [(-s, b) for s, b in ranked if usable[b][0] != usable[a][0] and 80 * ps <= -100 * s <= 100 * ps][:5]
            result += [(a, p, k, b, ps, ns) for k, (ns, b) in enumerate(negatives, 1)]
    return sorted(result)


def vectors(seed, n, dimensions):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(4)]
    rows = [(i, [round(c + rng.gauss(0, 0.8), 1) for c in rng.choice(centres)], rng.randrange(4)) for i in range(n)]
    rows += [(n + i, rows[7][1], i % 4) for i in range(40)]  # equal vectors under many labels
    rows += [(-100, [0.0] * dimensions, 1), (n + 50, None, 1), (n + 51, [None] * dimensions, 1), (n + 52, rows[0][1], None),
             (n + 53, [float("nan")] * dimensions, 1), (n + 54, [float("inf")] * dimensions, 2), (None, rows[0][1], 1),
             (n + 55, rows[3][1][:2], 3), (n + 56, [], 3)]
    return rows


@pytest.mark.parametrize("dimensions, blocks", [(3, 1), (12, 3)])
def test_matches_a_plain_ranking(spark, monkeypatch, dimensions, blocks):
    rows = vectors(dimensions, 700, dimensions)
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", dimensions * 75 // blocks)
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows] + [(*rows[5], 1, "clash")], SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_search_stops_early_and_handles_large_numbers():
    rng = np.random.default_rng(3)
    values = rng.integers(-300, 300, (5000, 2))
    values[0] = [2**40, -2**40]
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000), values)
    anchor = np.array([2**41, 5])
    (ids, scores), = lists.best(anchor, np.ones(5000, bool), [(-np.inf, np.inf)], 3)
    exact = sorted(((-(int(a) * 2**41 + int(b) * 5), i) for i, (a, b) in enumerate(values)))[:3]
    assert ids.tolist() == [i for _, i in exact] and scores[0] == 2**63 - 1 and scores[1] == -exact[1][0]


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
