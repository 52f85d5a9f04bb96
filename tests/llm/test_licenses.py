"""License phrases and notices against a plain search of every block."""

from __future__ import annotations

import re

from tillspark.llm import license_scan

from .rows import corpus, documents

PHRASES = {"mit license": "mit", "cc by": "cc-by", "the the": "double"}
NOTICES = {"one two three four five six seven eight nine ten": "ten", "ba ko ri": "syllables"}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, half=10, share=0.9):
    w = words(text)
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(w))
                    if w[i:i + len(phrase.split())] == phrase.split())
    notices = {}
    for notice, label in NOTICES.items():
        bag = set(notice.split())
        for at in range(0, len(w), half):
            part = len(bag & set(w[at:at + 2 * half])) / len(bag)
            if part >= share:
                notices[label] = max(part, notices.get(label, 0))
    return len(w), places, sorted(notices.items())


def test_places_and_notices(spark):
    rows = [*corpus(), (60, "MIT\nLicense, " * 30 + "cc-by CC BY"), (61, "the the the MIT"), (62, "x " * 9 + "mit license"),
            (63, "y " * 37 + "ten nine eight seven six FIVE four three two end"), (64, "one two three four five six seven eight"),
            (65, "ri ba " * 5 + "ko"), (65, "MIT license"), (65, "MIT license"), (None, "MIT license"), (None, "cc by")]
    found = license_scan.find_licenses(documents(spark, rows), PHRASES, NOTICES).collect()
    got = [(r.doc_id, r.n_words, [tuple(p) for p in r.places], [tuple(n) for n in r.notices]) for r in found]
    assert sorted(got, key=str) == sorted([(i, *expected(t)) for i, t in rows], key=str)
    assert any(n for *_, n in got) and any(len(p) > 25 for _, _, p, _ in got)


def test_no_documents_and_no_templates(spark):
    assert license_scan.find_licenses(documents(spark, [])).count() == 0
    assert license_scan.find_licenses(documents(spark, [(1, "mit license")]), {}, {}).first()["places"] == []


def test_common_notices(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, "Licensed under CC BY-NC 4.0."),
            (3, "This work is licensed under the GNU General Public License, version 3."), (4, "no license given")]
    found = license_scan.find_licenses(documents(spark, rows))
    assert {r.doc_id: [n.label for n in r.notices] for r in found.collect()} == {
        1: ["apache-2.0"], 2: ["cc-by-nc-4.0"], 3: ["gpl-3.0"], 4: []}
