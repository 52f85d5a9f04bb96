"""Token ids on disk: every document its own zstandard frame with a shared dictionary.

Format.  A store is a folder with two Parquet tables.  ``dictionary`` holds
the compression dictionary and its SHA-256.  ``blocks`` holds the documents in
ascending id order; a row is one block: the dictionary's hash, the documents'
ids, their token counts, the offset index (one more entry than documents) and
the payload, the frames one after the other.  A frame is the document's ids as
little-endian unsigned integers of 16 bits, or 32 for a larger vocabulary.  ``first_id`` and ``last_id`` let
Parquet skip blocks, and the offset index leads to one short document without
decompressing its neighbours.

Rows without an id come first.  A null or empty text holds only the end id.
Repeated ids are kept, ordered by their frames.  Columns other than the id and
the text are ignored.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import staging, tokenizing

END_ID = 2
#: Documents and characters of each that the dictionary learns from.
DICTIONARY_DOCUMENTS = 1000
DICTIONARY_CHARS = 4000
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 1000

ENCODED = "id bigint, shard int, n_tokens bigint, frame binary"
BLOCKS = ("shard int, block int, tokens_before bigint, tokens bigint, first_id bigint, last_id bigint, "
          "dictionary_sha256 string, ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, "
          "payload binary")
DECODED = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def train_dictionary(texts: list[str], definition: str, end_id: int) -> bytes:
    """A zstandard dictionary from serialized id arrays; empty if there is too little to learn from."""
    encoder, end = tokenizing.encoder(definition), np.array([end_id], "<u4").tobytes()
    samples = [_narrow(ids + end, encoder) for ids in encoder.encode(texts) if len(ids) > 32]
    if len(samples) < 20 or sum(map(len, samples)) < 8 * 1024:
        return b""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    return zstandard.train_dictionary(size, samples).as_bytes()


def _narrow(ids: bytes, encoder: tokenizing.Encoder) -> bytes:
    return np.frombuffer(ids, "<u4").astype("<u2").tobytes() if len(encoder.n_bytes) <= 1 << 16 else ids


def _wide(ids: bytes, count: int) -> bytes:
    return np.frombuffer(ids, "<u2").astype("<u4").tobytes() if len(ids) == 2 * count else ids


def _compressor(dictionary: bytes):
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _decompressor(dictionary: bytes):
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _encode(definition: str, dictionary: bytes, end_id: int, bounds: list[int]):
    """Texts to frames, each with the shard of its id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = tokenizing.encoder(definition), _compressor(dictionary)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [x + end for x in encoder.encode(part.column(1).to_pylist())]
                keys = part.column(0)
                shards = np.searchsorted(bounds, keys.fill_null(-2**63).to_numpy(), side="left")
                yield pa.record_batch([
                    keys, pa.array(shards, pa.int32()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([packer.compress(_narrow(x, encoder)) for x in ids], pa.binary())],
                    names=["id", "shard", "n_tokens", "frame"])
    return run


def _build_blocks(dictionary_hash: str):
    """Sorted documents to blocks; a block never spans two shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, before, held, size = None, 0, 0, [], 0

        def flush() -> pa.RecordBatch:
            ids, counts, frames = zip(*held)
            known = [i for i in ids if i is not None]
            row = {"shard": shard, "block": block, "tokens_before": before, "tokens": sum(counts),
                   "first_id": min(known, default=None), "last_id": max(known, default=None),
                   "dictionary_sha256": dictionary_hash, "ids": ids, "n_tokens": counts,
                   "offsets": [0, *np.cumsum([len(f) for f in frames]).tolist()], "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for key, its_shard, count, frame in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (its_shard != shard or size + len(frame) > BLOCK_BYTES or len(held) == BLOCK_DOCUMENTS):
                    yield flush()
                    before, block, held, size = before + sum(c for _, c, _ in held), block + 1, [], 0
                if its_shard != shard:
                    shard, block, before = its_shard, 0, 0
                held.append((key, count, frame))
                size += len(frame)
        if held:
            yield flush()
    return run


_BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("tokens_before", pa.int64()), ("tokens", pa.int64()),
    ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary_sha256", pa.string()),
    ("ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
    ("payload", pa.binary())])


def _sample(docs: DataFrame) -> list[str]:
    """A span of each of the ``DICTIONARY_DOCUMENTS`` texts whose ids hash lowest; only hashes are ranked."""
    some = docs.where("length(text) > 0").withColumn("at", F.xxhash64("id"))
    last = [row[0] for row in some.select("at").orderBy("at").limit(DICTIONARY_DOCUMENTS).collect()][-1:]
    start = 1 + F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - DICTIONARY_CHARS + 1, F.lit(1)))
    span = F.col("text").substr(start.cast("int"), F.lit(DICTIONARY_CHARS))
    return [row[0] for row in some.where(F.col("at") <= (last[0] if last else 0)).select(span).limit(DICTIONARY_DOCUMENTS).collect()]


def write_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the store at ``path`` (which must not exist yet)."""
    spark = docs.sparkSession
    definition = tokenizing.tokenizer_json(tokenizer)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    dictionary = train_dictionary(_sample(docs), definition, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / shards for i in range(1, shards)] or [0.5]
    bounds = sorted(set(docs.agg(F.percentile_approx("id", cuts, 10_000)).first()[0] or []))
    encoded = docs.mapInArrow(_encode(definition, dictionary, end_id, bounds), ENCODED)
    (encoded.repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("shard", "id", "frame")
     .select("id", "shard", "n_tokens", "frame")
     .mapInArrow(_build_blocks(digest), BLOCKS).write.parquet(f"{path}/blocks"))


def _dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])


def _decode(dictionary: bytes, wanted: frozenset[int] | None, digest_only: bool):
    expected = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = _decompressor(dictionary)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != expected:
                    raise ValueError("a block was written with another dictionary")
                starts = row["start"] + np.cumsum([0, *row["n_tokens"]])
                chosen = [i for i, key in enumerate(row["ids"]) if wanted is None or key in wanted]
                payload, offsets = memoryview(row["payload"]), row["offsets"]
                ids = [_wide(unpacker.decompress(payload[offsets[i]:offsets[i + 1]]), row["n_tokens"][i]) for i in chosen]
                last = pa.array([zlib.crc32(x) for x in ids], pa.int64()) if digest_only else pa.array(ids, pa.binary())
                yield pa.record_batch([
                    pa.array([row["ids"][i] for i in chosen], pa.int64()), pa.array(starts[chosen], pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()), last],
                    names=["doc_id", "start", "n_tokens", "ids_crc32" if digest_only else "token_ids"])
    return run


def _read(spark: SparkSession, path: str, doc_ids: list[int] | None, digest_only: bool) -> DataFrame:
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per shard, and shards are as many as shuffle partitions: a single window may order them.
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    if doc_ids is not None:
        hit = F.lit(False)
        for key in doc_ids:
            hit = hit | ((F.col("first_id") <= key) & (F.col("last_id") >= key))
        blocks = blocks.where(hit)
    rows = blocks.join(F.broadcast(shards), "shard").select(
        (F.col("shard_start") + F.col("tokens_before")).alias("start"),
        "dictionary_sha256", "ids", "n_tokens", "offsets", "payload")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    schema = DECODED.replace("token_ids binary", "ids_crc32 bigint") if digest_only else DECODED
    return rows.mapInArrow(_decode(_dictionary(spark, path), wanted, digest_only), schema)


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store with their ids; ``doc_ids`` reads and decompresses only those (a short list)."""
    return _read(spark, path, doc_ids, digest_only=False)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` as a token store and return each one's place, length and checksum read back from it."""
    path = staging.new_path(spark, "tokens")
    write_store(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return _read(spark, path, None, digest_only=True)
