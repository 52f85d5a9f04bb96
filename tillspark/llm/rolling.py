"""Word hashes and Rabin-Karp window hashes of many texts at once, in numpy.

A batch of texts becomes one byte array.  Prefix sums of ``value * base**i``
modulo 2**64 give the hash of any byte span (a word) or word span (a window)
as one subtraction and one multiplication, so a text of any length costs the
same per byte.  Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = bytes(int(b in SPACES) for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
BATCH_BYTES = 1 << 20


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n - 1).bit_length()
            self.up = _geometric(_BASE, size)
            self.down = _geometric(pow(_BASE, -1, 2**64), size)
        return self.up, self.down


def _geometric(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the word offset of each text (one more than texts)."""
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    joined = b" ".join(encoded) + b" "
    if lower:
        joined = joined.translate(_LOWER)
    space = np.frombuffer(joined.translate(_IS_SPACE), np.bool_)
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=text_starts[1:])
    return hashes, np.searchsorted(starts, text_starts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` consecutive words (empty if there are fewer)."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    n = len(words) - size + 1
    return mix((sums[size:] - sums[:n]) * down[:n])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_batches(texts: list[str | None], limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``limit`` characters (at least one text each)."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and held + n > limit:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(texts):
        yield start, len(texts)
