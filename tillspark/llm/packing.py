"""Packing documents into fixed-length training sequences with minimum bin slack.

Each document is cut into full sequences and one remainder.  Remainders are
described by their length alone, so the whole corpus shrinks to a histogram
with at most ``capacity`` rows, whatever its size.  A subset-sum dynamic
program over bitsets finds the multiset of lengths that fills a sequence
closest to capacity and is repeated as often as the counts allow; every
repetition uses up at least one length, so there are few such patterns.  Spark
then hands the pieces of each length to the patterns' places by their rank.

Null and empty texts are documents of the end id alone.  Repeated rows are
packed as often as they occur.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import staging, tokenizing

CAPACITY = 2048
END_ID = 1

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "part int, nth bigint, token_ids binary")


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, the longest left included, that comes closest to ``capacity``.

    ``reach[i]`` has bit ``t`` set if the first ``i`` items can sum to ``t``;
    items are powers of two of a length, so large counts need few of them.
    """
    longest = max(counts)
    full = (1 << (capacity + 1)) - 1
    items, reach = [], [1 << longest]
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), (capacity - longest) // length)
        take = 1
        while left > 0:
            take = min(take, left)
            items.append((length, take))
            reach.append((reach[-1] | reach[-1] << length * take) & full)
            left -= take
            take *= 2
        if reach[-1] >> capacity & 1:
            break
    total = reach[-1].bit_length() - 1
    chosen = {longest: 1}
    for i in range(len(items) - 1, -1, -1):
        if not reach[i] >> total & 1:
            length, take = items[i]
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, end rank, first sequence, pieces a sequence, offset)."""
    counts = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(counts, 0)
    places, sequence = [], 0
    while counts:
        chosen = fill(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            places.append((length, used[length], used[length] + n * times, sequence, n, offset))
            used[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return places


def _cut(definition: str, end_id: int, capacity: int, with_ids: bool):
    """Texts to pieces; ``nth`` numbers the pieces of each length within this task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizing.encoder(definition), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                rows = []
                for key, ids in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    for start in range(0, n, capacity):
                        own = ids[4 * start:4 * (start + capacity)]
                        length = len(own) // 4
                        rows.append((key, start, length, zlib.crc32(own), n, part, seen[length],
                                     own if with_ids else None))
                        seen[length] += 1
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)
    return run


_NAMES = [c.split()[0] for c in PIECES.split(", ")]
_TYPES = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.binary()]


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, capacity: int = CAPACITY,
         with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents: one row per piece with its sequence, its offset there and its ids."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = staging.stored(
        docs.mapInArrow(_cut(tokenizing.tokenizer_json(tokenizer), end_id, capacity, with_ids), PIECES), "pieces")

    # A task's share of each length: at most ``capacity`` rows a task.
    shares = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = staging.stored(shares.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "lengths")
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # Bounded by the capacity, not by the corpus.
    places = spark.createDataFrame(
        plan(counts, capacity),
        "length bigint, from_rank bigint, to_rank bigint, first_sequence bigint, each bigint, first_offset bigint")

    ranked = pieces.join(shares.select("part", "length", "before"), ["part", "length"]) \
        .withColumn("rank", F.col("before") + F.col("nth"))
    placed = ranked.join(F.broadcast(places), (ranked["length"] == places["length"])
                         & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    within = F.col("rank") - F.col("from_rank")
    return placed.select(
        "doc_id", "start", ranked["length"], "ids_crc32", "doc_tokens",
        F.expr("first_sequence + (rank - from_rank) div each").alias("sequence_id"),
        (F.col("first_offset") + within % F.col("each") * ranked["length"]).alias("offset"),
        *(["token_ids"] if with_ids else []))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of ``documents`` with its sequence, offset and checksum."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), with_ids=False)
