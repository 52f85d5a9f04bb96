"""Removal of long passages that an earlier document already holds.

Every window of 50 consecutive words gets a Rabin-Karp hash, and Spark finds
each hash's first document.  Words under a window that starts in a document
with a smaller id are removed; overlapping windows merge into maximal spans.

Most windows occur once, and shuffling them all would move several times the
input.  So each window also gets an anchor, the smallest hash of the 20-word
runs inside it.  Equal windows have equal anchors, neighbouring windows mostly
share theirs, and only windows whose anchor occurs in two documents are
counted.  This is exact: it leaves out no window that can repeat.

Neighbouring windows with one anchor form a stretch, and copies share whole
stretches.  A stretch that an earlier document holds goes as a whole, so only
one copy of each different stretch is taken apart into its windows.  Texts cross
the network compressed.

Null texts have no words.  A document without an id removes nothing and keeps
its words.  Exact repeats of a row (same id) do not remove each other.  Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import rolling, staging

WINDOW = 50
ANCHOR_WORDS = 20
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _windows(texts: list[str | None], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the hash and the anchor of each window."""
    width = min(ANCHOR_WORDS, size)
    for start, end in rolling.text_batches(texts):
        words, offsets = rolling.word_hashes(texts[start:end])
        hashes = rolling.window_hashes(words, size)
        anchors = sliding_min(rolling.window_hashes(words, width), size - width + 1) if len(hashes) else hashes
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = slice(a, max(a, b - size + 1))
            yield hashes[own].view(np.int64), anchors[own].view(np.int64)


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [np.unique(a) for _, a in _windows(part.column(2).to_pylist(), size)]
                counts = [len(f) for f in found]
                yield pa.record_batch([pa.array(np.concatenate(found)),
                                       pa.array(np.repeat(part.column(0).to_numpy(), counts))],
                                      names=["anchor", "doc_id"])
    return run


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with the last column, a text, compressed."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        packed = [None if t is None else pack(t.encode()) for t in batch.column(2).to_pylist()]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                              names=["doc_id", "text_key", "packed"])


def _texts(packed: pa.Array) -> list[str | None]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [None if t is None else unpack(t).decode() for t in packed.to_pylist()]


def _stretches(size: int):
    """The runs of windows that share a marked anchor: a hash of the run, its place, and its windows' hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                marked = part.column(3)
                for i, (hashes, anchors) in enumerate(_windows(_texts(part.column(2)), size)):
                    edges = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1], append=~anchors[-1:]))
                    starts, ends = edges[:-1], edges[1:]
                    known = np.isin(anchors[starts], marked[i].values.to_numpy())
                    starts, ends = starts[known], ends[known]
                    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
                    inside = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
                    runs = rolling.span_hashes(hashes.view(np.uint64), starts, ends).view(np.int64)
                    yield pa.record_batch([
                        pa.array(runs), pa.repeat(part.column(0)[i], len(runs)), pa.repeat(part.column(1)[i], len(runs)),
                        pa.array(starts, pa.int32()), pa.array(ends - starts, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[inside]))],
                        names=["run", "doc_id", "text_key", "start", "n", "windows"])
    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for key, text, starts, lengths in zip(part.column(0).to_pylist(), _texts(part.column(1)),
                                                      part.column(2).to_pylist(), part.column(3).to_pylist()):
                    words = _WORD.findall(text or "")
                    n = len(words)
                    if starts:
                        change = np.zeros(n + 1, np.int64)
                        np.add.at(change, starts, 1)
                        np.add.at(change, np.add(starts, lengths) + (size - 1), -1)
                        keep = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                        words = [words[i] for i in keep]
                    rows.append((key, n, n - len(words), " ".join(words)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def repeated_spans(stretches: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, n): runs of windows that also start in a document with a smaller id."""
    different = stretches.groupBy("run").agg(F.min("doc_id").alias("owner"), F.any_value("windows").alias("windows"))
    windows = staging.stored(different.select("run", "owner", F.posexplode("windows").alias("i", "hash")), "windows")
    first = windows.groupBy("hash").agg(F.min("owner").alias("first"), F.max("owner").alias("last")) \
        .where("first < last").select("hash", "first")
    inside = windows.join(first, "hash").where("owner > first").groupBy("run").agg(F.collect_list("i").alias("inside"))
    owners = windows.where("i = 0").select("run", "owner").join(inside, "run", "left")
    whole = F.array(F.struct("start", "n"))
    parts = F.transform("inside", lambda i: F.struct((F.col("start") + i).alias("start"), F.lit(1).alias("n")))
    return stretches.select("run", "doc_id", "text_key", "start", "n").join(owners, "run") \
        .where("doc_id > owner or inside is not null") \
        .select("doc_id", "text_key", F.inline(F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(parts)))


def remove_repeats(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the words it had, how many went, and the words kept, joined by one space."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")) \
        .select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    known = docs.where("doc_id is not null and text is not null")
    anchors = staging.stored(known.mapInArrow(_anchors(size), "anchor bigint, doc_id bigint"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")) \
        .where("a < b").select("anchor")
    marks = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("marked"))
    packed = "doc_id bigint, text_key bigint, packed binary"
    stretches = staging.stored(
        known.mapInArrow(_compress, packed).join(marks, "doc_id").select("doc_id", "text_key", "packed", "marked")
        .mapInArrow(_stretches(size), "run bigint, doc_id bigint, text_key bigint, start int, n int, windows array<bigint>"),
        "stretches")
    spans = repeated_spans(stretches).groupBy("doc_id", "text_key") \
        .agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return docs.mapInArrow(_compress, packed).join(spans, ["doc_id", "text_key"], "left") \
        .select("doc_id", "packed", "spans.start", "spans.n") \
        .mapInArrow(_remove(size), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def removal_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What removal leaves of each of the ``documents``, as counts and a checksum of the kept words."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
