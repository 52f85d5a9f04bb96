"""Merkle manifest against a tree built in plain Python; the texts are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillspark.llm import merkle_manifest

from .rows import SCHEMA, corpus


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])])


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def steps(levels, at):
    for level in levels[:-1]:
        yield at % 2, level[at ^ 1] if at ^ 1 < len(level) else ""
        at //= 2


def expected(rows, amend):
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {}
    for lang in order:
        trees[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        grown[lang] = tree([leaf(r) for r in trees[lang]])
    top = tree([grown[lang][-1][0] for lang in order])
    result = []
    for k, lang in enumerate(order):
        for i, row in enumerate(trees[lang]):
            way = [*steps(grown[lang], i), *steps(top, k)]
            path = [leaf(amend(row) or row)]
            for is_right, other in way:
                path.append(digest(other, path[-1]) if is_right else digest(path[-1], other))
            result.append((row[0], leaf(row), [s for _, s in way if s], grown[lang][-1][0], path[-1],
                           path if amend(row) else None, top[-1][0]))
    return sorted(result, key=str)


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_proofs_and_versions(spark, levels):
    langs = [None, "de", "fr", "é", "Z"]
    rows = [(i, t, langs[(i or 0) % 5] if (i or 0) % 3 else "en", None if i == 3 else "s", len(t) if t else None) for i, t in corpus()]
    rows.append((77, "alone", "xx", None, 5))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' AS digest", "1 AS tree", "2 AS block")
    found = merkle_manifest.manifest(docs, {"n_chars": F.col("n_chars") + 1}, F.col("doc_id") % 4 == 0, levels)
    amend = lambda r: (*r[:4], None if r[4] is None else r[4] + 1) if r[0] is not None and r[0] % 4 == 0 else None
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows, amend)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "x", "en", "s", 1)], SCHEMA)
    row = merkle_manifest.manifest(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.siblings == [] and row.version is None
    assert merkle_manifest.manifest(docs.limit(0)).count() == 0
