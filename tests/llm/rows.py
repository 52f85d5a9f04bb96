"""Small corpora for the tests; all text, addresses and credentials are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ba", "ko", "ri", "Ze", "tu", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def corpus(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Originals, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = []
    base = sentence(rng, 160)
    for i in range(12):
        rows.append((i, " ".join(sentence(rng, rng.randint(60, 200)))))
    for i in range(12, 24):  # a group of near copies, some closer to the base than others
        words = list(base)
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = "changed" + str(i)
        rows.append((i, " ".join(words)))
    passage = " ".join(sentence(rng, 55))
    rows += [(30 + i, " ".join(sentence(rng, 20)) + "\n" + passage + "  " + " ".join(sentence(rng, 20))) for i in range(4)]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "one two"), (44, "One TWO"), (45, rows[0][1]), (45, rows[0][1]),
             (46, "ab " * 3000), (47, "日本 語 x  y   z"), (None, rows[1][1]), (None, None)]
    rng.shuffle(rows)
    return rows


def documents(spark, rows):
    """Rows as a documents table, with a column name that also occurs inside the operators."""
    full = [(i, t, None if i is None else "xx", None if i == 3 else f"s{(i or 0) % 3}", None) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).selectExpr("*", "'clash' AS component", "1 AS hash", "2 AS value")
