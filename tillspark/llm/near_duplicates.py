"""Near-duplicate texts: MinHash candidates, sequential Bayesian pruning, exact verification.

A text is the set of its distinct five-word shingles.  Steps:

1. Each text gets a set hash, a MinHash signature and band hashes (one pass).
   Texts with equal sets form a class; only its smallest id goes on.
2. Representatives that share a band are linked to the band's smallest member;
   connected components of these links hold all candidates together.
3. A component's members are compared in blocks of bounded size, its smallest
   member in each of them.  Signatures are compared batch by batch; after each
   batch the pairs whose posterior probability of reaching the threshold falls
   below ``miss_probability`` are dropped (Satuluri and Parthasarathy 2012, with
   a uniform prior).  Survivors not yet connected are verified on the full sets.
   This connects a large group of copies with work in proportion to its size.
4. What a component of several blocks still holds apart is compared across
   blocks: only members that share a band with another group, and never two
   blocks of one group.
5. Components of the verified links are the groups of near duplicates.

A task returns at most one link per member, never all pairs of a group.  Bands
and rows follow from the threshold, so that two texts at the threshold share no
band with a probability of at most ``MISS_PROBABILITY``.

Null texts and texts without words have an empty set and are linked with
nothing.  A row without an id belongs to no group and is kept.  Repeated rows
are classed together.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import rolling, staging
from .components import components

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
VALUES = 180
BATCH = 30
MISS_PROBABILITY = 1e-6
BLOCK = 256

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**31, VALUES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCH = "doc_id bigint, n_shingles bigint, set_hash binary, bands array<bigint>"
_LINK = "a bigint, b bigint"


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (A-Z lower-cased; few words make one shingle)."""
    for start, end in rolling.text_batches(texts):
        words, offsets = rolling.word_hashes(texts[start:end], lower=True)
        shingles = rolling.window_hashes(words, SHINGLE_WORDS)
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
            else:
                yield rolling.window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values under ``VALUES`` multiplicative permutations of 32-bit hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 128):
        np.minimum(least, (low[at:at + 128, None] * _FACTORS).min(axis=0), out=least)
    return least


def banding(percent: int) -> tuple[int, int]:
    """(bands, rows): the longest bands that still miss hardly any pair at the threshold."""
    for rows in range(VALUES, 0, -1):
        bands = VALUES // rows
        if (1 - (percent / 100)**rows)**bands <= MISS_PROBABILITY:
            return bands, rows
    raise ValueError(f"{VALUES} MinHash values cannot find pairs that share only {percent} %")


def _band_hashes(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    parts = values[:bands * rows].reshape(bands, rows).astype(np.uint64)
    h = np.arange(bands, dtype=np.uint64) + np.uint64(1)
    for row in range(rows):
        h = rolling.mix(h * np.uint64(31) + parts[:, row])
    return h.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], n_bands: int, n_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            counts, hashes, bands = [], [], []
            for shingles in shingle_sets(part.column(1).to_pylist()):
                counts.append(len(shingles))
                if len(shingles):
                    two = np.array([shingles.sum(), rolling.mix(shingles ^ np.uint64(0x5BD1E995)).sum()], np.uint64)
                    hashes.append(two.tobytes())
                    bands.append(_band_hashes(signature(shingles), n_bands, n_rows))
                else:
                    hashes.append(None)
                    bands.append(None)
            yield pa.record_batch([part.column(0), pa.array(counts, pa.int64()), pa.array(hashes, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))],
                                  names=["doc_id", "n_shingles", "set_hash", "bands"])


def least_matches(threshold: float, miss_probability: float) -> list[int]:
    """After each batch, the fewest equal values with which a pair can still reach the threshold.

    With a uniform prior the similarity has a Beta posterior; its tail at an
    integer shape equals a binomial sum.
    """
    bounds = []
    for n in range(BATCH, VALUES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss_probability:  # P(s >= t | m of n) = P(Binomial(n + 1, t) <= m)
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        bounds.append(m)
    return bounds


class _Union:
    def __init__(self, known: np.ndarray) -> None:
        self.up = np.unique(known, return_inverse=True)[1]

    def join(self, a: int, members: np.ndarray) -> None:
        self.up[np.isin(self.up, self.up[members])] = self.up[a]


def verified_links(ids: np.ndarray, known: np.ndarray, sides: np.ndarray, texts: list[str],
                   percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever truly similar pairs connect among these texts.

    Texts with an equal number in ``known`` are connected already.  ``sides``
    tells two blocks apart: pairs within one block are left to the task that
    holds the block alone, where all sides are equal.
    """
    sets = list(shingle_sets(texts))
    sizes = np.array([len(s) for s in sets])
    signatures = np.stack([signature(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, columns = np.unique(flat, return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    bounds = least_matches(percent / 100, MISS_PROBABILITY)
    alone, groups, links = len(np.unique(sides)) == 1, _Union(known), []
    marked = np.zeros(columns.max() + 1, bool)
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        rest = rest[(100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest]))
                    & (groups.up[rest] != groups.up[i])]
        if not alone:
            rest = rest[sides[rest] != sides[i]]
        equal = np.zeros(len(rest), np.int64)
        for k, bound in enumerate(bounds):
            batch = slice(k * BATCH, (k + 1) * BATCH)
            equal = equal + (signatures[rest, batch] == signatures[i, batch]).sum(axis=1)
            rest, equal = rest[equal >= bound], equal[equal >= bound]
        if not len(rest):
            continue
        marked[columns[starts[i]:starts[i + 1]]] = True
        shared = np.array([np.count_nonzero(marked[columns[starts[j]:starts[j + 1]]]) for j in rest])
        marked[columns[starts[i]:starts[i + 1]]] = False
        similar = rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]
        _, first = np.unique(groups.up[similar], return_index=True)  # one link to each group joins it
        links += [(int(ids[i]), int(ids[j])) for j in similar[first]]
        if len(similar):
            groups.join(i, similar)
    return links


def _verify(percent: int):
    def run(table: pa.Table) -> pa.Table:
        links = verified_links(*(table[c].to_numpy() for c in ("doc_id", "known", "side")), table["text"].to_pylist(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _groups(docs: DataFrame, candidates: DataFrame, banded: DataFrame, percent: int) -> DataFrame:
    """(node, component) of verified near duplicates among the candidates."""
    blocks = _blocks(candidates.withColumn("known", F.col("node")), 0).hint("merge")  # they grow with the texts
    groups = components(_compare(docs, blocks, percent))
    wide = staging.stored(candidates.join(
        candidates.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "component")
        .join(banded, F.col("node") == F.col("rep")).select("component", "node", "band"), "wide")
    # New blocks join groups that the first ones kept apart by chance; what is left is compared across blocks.
    for place in (lambda members: _blocks(members, 1), _meetings):
        bands = wide.join(groups.select("node", F.col("component").alias("known")), "node", "left") \
            .withColumn("known", F.coalesce("known", "node"))
        mixed = bands.groupBy("band").agg(F.min("known").alias("a"), F.max("known").alias("b")).where("a < b").select("band")
        apart = staging.stored(bands.join(mixed, "band").select("component", "node", "known").distinct(), "apart")
        if apart.isEmpty():
            break
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                            .union(_compare(docs, place(apart), percent)))
    return groups


def _compare(docs: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Links among the members that meet in (component, low, high)."""
    return placed.join(docs, F.col("node") == F.col("doc_id")) \
        .select("component", "low", "high", "side", "known", "doc_id", "text") \
        .groupBy("component", "low", "high").applyInArrow(_verify(percent), _LINK)


def _blocks(members: DataFrame, seed: int) -> DataFrame:
    """Each member in one block of its component, and the component's smallest member in all of them."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    one = F.array(F.pmod(F.xxhash64("node", F.lit(seed)), F.col("blocks")).cast("int"))
    block = F.explode(F.when(F.col("node") == F.col("component"), F.expr("sequence(0, blocks - 1)")).otherwise(one))
    return members.join(sizes, "component").select("component", "node", "known", block.alias("low")) \
        .withColumns({"high": F.col("low"), "side": F.lit(0)})


def _meetings(members: DataFrame) -> DataFrame:
    """Each member once for every block of its component that may hold a near duplicate of another group.

    A group that fills a block has blocks of its own, which need not meet each
    other; smaller groups share blocks, which also meet among themselves.
    """
    groups = members.groupBy("component", "known").agg(F.count("*").alias("n")).withColumn("large", F.col("n") >= BLOCK) \
        .withColumn("lot", F.when(F.col("large"), F.col("known")).otherwise(F.col("component")))
    lot = ["component", "large", "lot"]
    whole = Window.partitionBy("component")  # at most one row for each full block
    lots = groups.groupBy(lot).agg(F.ceil(F.sum("n") / BLOCK).alias("blocks")).select(
        *lot, "blocks", F.sum("blocks").over(whole).alias("total"),
        (F.sum("blocks").over(whole.orderBy("large", "lot")) - F.col("blocks")).alias("first"))
    block = F.col("first") + F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (members.join(groups.join(lots, lot).drop("n"), ["component", "known"])
            .select("*", block.alias("side"), F.explode(F.expr("sequence(0, total - 1)")).alias("other"))
            .where("not large or other < first or other >= first + blocks")
            .select("component", "node", "known", "side", F.least("side", "other").alias("low"),
                    F.greatest("side", "other").alias("high")))


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its shingle count, its group (the smallest id reachable) and whether it stays."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    bands, rows = banding(percent)
    sketches = staging.stored(docs.mapInArrow(lambda batches: _sketch(batches, bands, rows), _SKETCH), "sketches")
    classes = staging.stored(sketches.where("set_hash is not null and doc_id is not null").groupBy("set_hash")
                             .agg(F.min(F.struct("doc_id", "bands")).alias("r"))
                             .select("set_hash", F.col("r.doc_id").alias("rep"), F.col("r.bands").alias("bands")), "classes")

    banded = classes.select("rep", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("rep").alias("head"), F.max("rep").alias("last")).where("head <> last")
    candidates = components(banded.join(heads, "band").where("rep <> head")
                            .select(F.col("rep").alias("a"), F.col("head").alias("b")))

    candidates = staging.stored(candidates, "candidates")
    groups = _groups(docs, candidates, banded, percent)

    grouped = classes.join(groups, classes["rep"] == groups["node"], "left") \
        .select("set_hash", F.coalesce("component", "rep").alias("component_id"))
    return (sketches.join(grouped, "set_hash", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``; one document of each group is kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
