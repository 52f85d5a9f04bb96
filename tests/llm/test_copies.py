"""Near duplicates and repeated passages against brute force over all pairs and windows."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from tillspark.llm import near_duplicates, repeated_passages
from tillspark.llm.components import components

from .rows import corpus, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(spark):
    rows = corpus()
    sets = {i: _shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
    assert len({g for i, g in group.items() if 12 <= i < 24}) < 12


def test_preparation_drops_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles; each changed word changes five
    near, far = list(words), list(words)
    for i in (20, 60):
        near[i] = "changed"
    for i in (20, 40, 60):
        far[i] = "other"
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))])
    assert [len(_shingles(" ".join(words)) & _shingles(" ".join(x))) for x in (near, far)] == [90, 85]
    assert 80 * 110 <= 100 * 90 < 85 * 110 and 100 * 85 < 80 * 115
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]


@pytest.mark.parametrize("percent", [50, 80, 85, 99, 100])
def test_bands_miss_hardly_any_pair_at_the_threshold(percent):
    bands, rows = near_duplicates.banding(percent)
    assert bands * rows <= near_duplicates.VALUES and (1 - (percent / 100)**rows)**bands <= 1e-6


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, corpus()).limit(0)).count() == 0


@pytest.mark.parametrize("block", [2, 5])
def test_blocks_of_a_large_group_meet(spark, monkeypatch, block):
    rows = corpus()
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    assert whole == {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}


def test_members_of_different_groups_meet_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    known = {**dict.fromkeys(range(10), 0), **dict.fromkeys(range(10, 14), 10), 20: 20, 21: 20, 22: 22, 23: 23, 24: 24}
    members = spark.createDataFrame([(0, n, k) for n, k in known.items()], "component long, node long, known long")
    met = {}
    for r in near_duplicates._meetings(members).collect():
        met.setdefault((r.low, r.high), []).append((r.node, r.side))
    pairs = [tuple(sorted((a, b))) for (low, high), rows in met.items() for a, s in rows for b, t in rows
             if a < b and known[a] != known[b] and (low == high or s != t)]
    assert sorted(pairs) == [(a, b) for a in known for b in known if a < b and known[a] != known[b]]


def test_components_of_a_chain_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 50), (7, 7), (61, 60), (62, 60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 40: 40, 50: 40, 60: 60, 61: 60, 62: 60}


def test_passages_removed_as_by_brute_force(spark):
    rows = corpus(2)
    first, size = {}, 50
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        for j in range(len(words) - size + 1):
            first.setdefault(tuple(words[j:j + size]), i)
    expected = []
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for j in range(len(words) - size + 1 if i is not None else 0):
            if first[tuple(words[j:j + size])] < i:
                gone |= set(range(j, j + size))
        expected.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    found = [tuple(r) for r in repeated_passages.remove_repeats(documents(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in expected) > 150


def test_passages_of_an_empty_table(spark):
    assert repeated_passages.remove_repeats(documents(spark, corpus()).limit(0)).count() == 0
