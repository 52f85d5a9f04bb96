"""Purchase sequences against a plain search, and a hand-worked survival table."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import random
import re

import pytest

from tillspark.plans import repurchase
from tillspark.plans.context import Sales

from .builders import dataset, ts

START = dt.date(2025, 2, 1)


def visits(history: dict[int, list[tuple[int, list[int]]]]) -> dict[str, list[tuple]]:
    """Receipts and web orders from (day, products) per customer, alternating channels."""
    tables: dict[str, list[tuple]] = {"receipts": [], "web_orders": [], "store_lines": [], "web_lines": []}
    for customer, days in history.items():
        for day, products in days:
            number = len(tables["receipts"]) + len(tables["web_orders"]) + 1
            date = START + dt.timedelta(days=day)
            if number % 2:
                tables["receipts"].append((number, date, False, customer, 3001, ts(0)))
            else:
                tables["web_orders"].append((number, date, False, customer, ts(0)))
            tables["store_lines" if number % 2 else "web_lines"] += [(number, p, 1, ts(0)) for p in products]
    return tables


def follows(days: list[tuple[int, list[int]]], items: tuple[int, ...]) -> bool:
    at = -1
    for item in items:
        later = [d for d, products in days if d > at and item in products]
        if not later:
            return False
        at = min(later)
    return True


@pytest.mark.parametrize("seed", [1, 2])
def test_sequences_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    history = {c: [(rng.randrange(6), rng.sample(range(1, 6), rng.randint(1, 3))) for _ in range(rng.randint(1, 6))] for c in range(25)}
    history[99] = [(d, [1, 2, 7]) for d in range(8)]
    least, expected, level = 3, {}, [(p,) for p in range(1, 8)]
    while level:
        level = [(*items, p) for items in level for p in range(1, 8)]
        counts = {items: sum(follows(days, items) for days in history.values()) for items in level}
        level = [items for items, n in counts.items() if n >= least]
        expected |= {items: counts[items] for items in level}
    found = repurchase.purchase_sequences(Sales(dataset(spark, **visits(history))), least_share=least / len(history))
    assert {tuple(r["items"]): r.customers for r in found.collect()} == expected
    assert max(map(len, expected)) >= 3


def shuffles(df) -> int:
    """Shuffles in a plan, without those that made the kept rows it reads."""
    out, kept_at, found = io.StringIO(), math.inf, 0
    with contextlib.redirect_stdout(out):
        df.explain()
    for line in out.getvalue().splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        if depth <= kept_at:
            kept_at = depth if line[depth:].startswith("InMemoryRelation") else math.inf
            found += line[depth:].startswith("Exchange")
    return found


def test_sequences_grow_without_another_shuffle(spark, monkeypatch):
    """Purchases are dealt out by customer once, however long the sequences get."""
    plans, keep = [], repurchase.reliable_checkpoint
    monkeypatch.setattr(repurchase, "reliable_checkpoint", lambda df: plans.append((df.columns, shuffles(df))) or keep(df))
    history = {c: [(d, [1, 2]) for d in range(4)] for c in range(4)}
    found = repurchase.purchase_sequences(Sales(dataset(spark, **visits(history))), least_share=0.5)
    assert found.count() == 4 + 8 + 16
    assert [n for columns, n in plans if "complete" in columns] == [0, 0, 0]


def test_sequences_pass_over_rows_without_customer_date_or_quantity(spark):
    tables = visits({c: [(0, [1]), (1, [2]), (2, [3])] for c in range(3)})
    tables["receipts"] += [(90, None, False, 1, 3001, ts(0)), (91, START, False, None, 3001, ts(0)), (92, START, None, None, 3001, ts(0))]
    tables["store_lines"] += [(n, p, 1, ts(0)) for n in (90, 91, 92, 93) for p in (1, 4)] + [(1, 3, 0, ts(0)), (1, 2, None, ts(0))]
    tables["store_lines"] += tables["store_lines"]
    found = repurchase.purchase_sequences(Sales(dataset(spark, **tables)), least_share=1)
    assert [tuple(r) for r in found.collect()] == [([1, 2], 3), ([1, 3], 3), ([2, 3], 3), ([1, 2, 3], 3)]


def test_time_to_next_purchase_by_hand(spark):
    """One customer returns after 2 days and then stays open for 3; a second is open for 2; a third, without card, for 0."""
    end = (dt.date(2025, 9, 30) - START).days
    history = {4001: [(end - 5, [1]), (end - 5, [2]), (end - 3, [1])], 4002: [(end - 2, [1])], 4003: [(end, [1])]}
    shoppers = [(4001, "A", "A", None, None, True, 1), (4001, "A", "A", None, None, True, 1), (4002, "B", "B", None, None, True, 1),
                (4003, "C", "C", None, None, False, 1)]
    found = repurchase.time_to_next_purchase(Sales(dataset(spark, shoppers=shoppers, **visits(history))))
    assert [tuple(r) for r in found.collect()] == [
        (True, 1, 3, 0, 0, 1.0), (True, 2, 3, 1, 1, pytest.approx(2 / 3)), (True, 3, 1, 0, 1, pytest.approx(2 / 3))]


def test_no_purchases(spark):
    empty = Sales(dataset(spark))
    assert repurchase.purchase_sequences(empty).count() == 0 and repurchase.time_to_next_purchase(empty).count() == 0
