"""Token store and packing: exact round trips through the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillspark.llm import packing, staging, token_store, tokenizing

from .rows import corpus, documents


def _ids(rows, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [end]) for i, t in rows]


def test_store_returns_every_document_in_order(spark):
    rows = corpus()
    path = staging.new_path(spark, "store")
    token_store.write_store(documents(spark, rows), path)
    found = sorted(token_store.read_store(spark, path).collect(), key=lambda r: r.start)
    at = 0
    for row in found:
        assert row.start == at
        at += row.n_tokens
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known)
    got = [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in found]
    assert sorted(got, key=str) == sorted(_ids(rows, token_store.END_ID), key=str)

    few = {r.doc_id: r.start for r in token_store.read_store(spark, path, [43, 44, 999]).collect()}
    assert few == {r.doc_id: r.start for r in found if r.doc_id in (43, 44)}


def test_ids_equal_those_of_the_library():
    """Random mixes of all white space, words and the string of a special token."""
    definition = tokenizing.tokenizer_json()
    tokenizer, encoder = Tokenizer.from_str(definition), tokenizing.Encoder(definition)
    rng = random.Random(4)
    spaces = [c for c in map(chr, range(0x3001)) if c.isspace()]
    parts = [" "] * 40 + spaces + ["a", "é", "don't", "12", "½", "...", "<|endoftext|>", "日本"] * 5
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)]
    for at in range(0, len(texts), 500):
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts[at:at + 500])]
        assert got == [e.ids for e in tokenizer.encode_batch(texts[at:at + 500], add_special_tokens=False)]
    assert encoder.encode([None, "", " "]) == [b"", b"", encoder.encode([" "])[0]]


def test_store_of_an_empty_table(spark):
    path = staging.new_path(spark, "store")
    token_store.write_store(documents(spark, corpus()).limit(0), path)
    assert token_store.read_store(spark, path).count() == 0


def _first_fit(lengths, capacity):
    """Sequences that first-fit decreasing needs for the same pieces."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        place = next((i for i, free in enumerate(room) if free >= length), None)
        if place is None:
            room.append(capacity - length)
        else:
            room[place] -= length
    return len(room)


def test_every_id_lies_in_one_place_of_a_sequence(spark):
    rows = [(i, t) for i, t in dict(corpus()).items() if i is not None]
    pieces = packing.pack(documents(spark, rows), capacity=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert {i: sum((ids for _, ids in sorted(parts)), []) for i, parts in texts.items()} == dict(_ids(rows, packing.END_ID))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= _first_fit([p.length for p in pieces], 256)


def test_packing_an_empty_table(spark):
    assert packing.pack(documents(spark, corpus()).limit(0)).count() == 0


def test_fill_finds_the_closest_total():
    assert packing.fill({7: 1, 5: 2, 4: 1}, 12) == {7: 1, 5: 1}
    assert packing.fill({9: 1, 6: 3, 2: 1}, 12) == {9: 1, 2: 1}
    assert packing.fill({3: 1000}, 12) == {3: 4}
