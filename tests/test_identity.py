"""Record linkage on made-up accounts: learned weights against all pairs, and planted second accounts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tillspark.plans import identity

from .builders import frame

NAMES = ["".join(p) for p in itertools.product(["Ba", "Ko", "Ri", "Te"], ["lo", "ma", "ni", "su"], ["ra", "vo", "ze"])]


def people(n: int, seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, rng.choice(NAMES), rng.choice(NAMES) + rng.choice(NAMES).lower(), f"person{i}@example.org",
             f"+99 55{i:05d}", rng.random() < 0.6, rng.randint(1, 9)) for i in range(1, n + 1)]


def second_accounts(rows: list[tuple]) -> list[tuple]:
    """Another account for every eighth person, each written in one of four ways."""
    made = []
    for i, first, last, mail, phone, card, province in rows[::8]:
        made.append([(1000 + i, first.upper(), f" {last} ", None, None, card, province),
                     (1000 + i, first, None, f" {mail.upper()}", None, card, province),
                     (1000 + i, first[0] + first[2] + first[1] + first[3:], last, None, phone.replace("+", "00").replace(" ", "-"), card, province),
                     (1000 + i, first, last, mail, None, not card, 9 - province)][i // 8 % 4])
    return made


def test_finds_second_accounts(spark):
    rows = people(900)
    second = second_accounts(rows)
    shoppers = frame(spark, "shoppers", [*rows, *second, second[0], (5000, None, None, None, None, None, None),
                                         (5001, "", "", " ", "-", None, None)])
    pairs = identity.same_person_accounts(shoppers)
    found = {(r.id_a, r.id_b): r.p_same for r in pairs.collect()}
    true = {(r[0] - 1000, r[0]) for r in second}
    assert len(found) == pairs.count() and all(0.9 <= p <= 1 for p in found.values())
    assert len(true & set(found)) >= 0.95 * len(true) and len(true & set(found)) >= 0.95 * len(found)
    known = spark.createDataFrame(sorted(true), "id_a long, id_b long")
    precision, recall = identity.linkage_quality(pairs, known)
    assert precision == pytest.approx(len(true & set(found)) / len(found))
    assert recall == pytest.approx(len(true & set(found)) / len(true))


def test_chance_agreements_equal_those_of_all_pairs(spark):
    rows = [*people(60), *second_accounts(people(60))]
    accounts = identity.comparable_accounts(frame(spark, "shoppers", rows))
    found = identity._chance_agreements(accounts)
    values = [r.asDict() for r in accounts.collect()]
    for name, (present, equal) in found.items():
        both = [(a[name], b[name]) for a, b in itertools.combinations(values, 2) if a[name] is not None and b[name] is not None]
        assert (present, equal) == (len(both), sum(a == b for a, b in both))


def test_crowded_value_needs_a_finer_key(spark):
    """A mail address of the till itself, on every account, makes no pair; equal accounts still do."""
    rows = [(i, f"{a}{b}".title(), f"{b}{a}x{i}", "till@example.org", None, True, 1) for i, (a, b) in enumerate(zip(NAMES, NAMES[5:]), 1)]
    rows += [(900, *rows[0][1:]), (901, *rows[0][1:])]
    accounts = identity.comparable_accounts(frame(spark, "shoppers", rows))
    pairs = identity._candidate_pairs(accounts, crowd=10).select("a.customer_id", "b.customer_id").collect()
    assert sorted(map(tuple, pairs)) == [(1, 900), (1, 901), (900, 901)]


def test_weights_follow_planted_probabilities():
    rng = np.random.default_rng(1)
    n, people_pairs = 400_000, 2_000
    truth = np.array([0.9, 0.8, 0.95, 0.7, 0.9, 0.97])
    chance = np.array([0.01, 0.005, 0.0001, 0.0001, 0.1, 0.5])
    levels = np.concatenate([rng.random((people_pairs, 6)) < truth, rng.random((n - people_pairs, 6)) < chance]) * identity.EQUAL
    patterns, counts = np.unique(levels, axis=0, return_counts=True)
    agreements = {f: (float(n), float((levels[:, i] == identity.EQUAL).sum())) for i, f in enumerate(identity.FIELDS)}
    agreements |= {letters: agreements[f] for f, letters in identity.LETTERS.items()}
    model = identity.learn_weights(patterns, counts, agreements, float(n))
    assert np.allclose(model.same[:, identity.EQUAL], truth, atol=0.03)
    assert model.prior == pytest.approx(people_pairs / n, rel=0.05)


def test_no_accounts(spark):
    assert identity.same_person_accounts(frame(spark, "shoppers", [])).count() == 0
