"""Whole texts to token ids with a byte-level BPE file of the tokenizers library.

The library spends most of its time on words it has seen before.  Its split
pattern starts a new piece at a space unless more white space follows, so a text
cut before each space encodes to the same ids word by word; each distinct word is
encoded once and its ids are reused.  Texts with a space before other white space,
or with the string of a special token, are encoded in one go.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

#: Distinct words after which a Python worker starts a new memory; words still
#: in use move over from the one before.
REMEMBERED_WORDS = 150_000
WORDS_PER_CALL = 400


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.n_bytes[number] = len(token)  # byte-level tokens have one character a byte
        self.before: dict[str, bytes | None] = {}
        self.known: dict[str, bytes | None] = {}  # None: depends on what stands around the word

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words, each with the space before it, many to a call, and cut the ids apart."""
        bound = {w for w in words if not w or w[0].isspace() or any(s in w for s in self.special)}
        self.known.update(dict.fromkeys(bound))
        words = [w for w in words if w not in bound]
        groups = [words[i:i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        texts = [" " + " ".join(group) for group in groups]
        for group, text, ids in zip(groups, texts, self._whole(texts)):
            text = np.frombuffer(text.encode("utf-8"), np.uint8)
            ends = np.append(np.flatnonzero(text == 32)[1:], len(text))
            token_ends = np.cumsum(self.n_bytes[np.frombuffer(ids, "<u4")])
            cuts = ((np.searchsorted(token_ends, ends) + 1) * 4).tolist()
            self.known.update(zip(group, map(ids.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null or empty text has none."""
        parts = [t.split(" ") if t else [""] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.before, self.known = self.known, {}
        new = set().union(*(p[1:] for p in parts)).difference(self.known)
        again = new.intersection(self.before)
        self.known.update(zip(again, map(self.before.__getitem__, again)))
        self._learn(list(new.difference(again)))
        get, found, whole = self.known.__getitem__, [], []
        for i, (first, part) in enumerate(zip(self._whole([p[0] for p in parts]), parts)):
            try:
                found.append(first + b"".join(map(get, part[1:])))
            except TypeError:  # a word without ids of its own
                found.append(b"")
                whole.append(i)
        for i, ids in zip(whole, self._whole([texts[i] for i in whole])):
            found[i] = ids
        return found


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder of this Python worker for a tokenizer definition."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]
