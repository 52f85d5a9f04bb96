"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

Scores are inner products of whole numbers (each component times ``SCALE``,
rounded down), so they are exact and ties are real.  An anchor's positives are
the best other rows of its label; for each of them its hard negatives are the
best rows of other labels that score nearly as high, but not higher.

Anchors are taken in blocks of bounded size, each sent to all rows.  A task keeps
its rows in one list per dimension, sorted by value.  For an anchor it reads all
lists from the end that the anchor's sign favours, scores each row when it first
shows up, and knows from the last values read a threshold that no unseen row can
pass.  It stops once the threshold lies strictly below the score that each window
needs; equal scores are still read, as the smaller id wins.  The tasks' best rows
are merged by Spark.

Rows with a null id, label or vector, or with any null or non-finite component,
take no part.  Of several rows with one id the one with the smallest label, then
vector, counts.  A shorter vector counts as filled up with zeros.  Scores outside
the range of a long are reported as its nearest end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import staging

SCALE = 256
#: Components that a block of anchors, and a task's sorted lists, may hold.
ANCHOR_VALUES = 1 << 18
LIST_VALUES = 1 << 20
FIRST_DEPTH = 64

_LONG = np.iinfo(np.int64)
_FOUND = "anchor_id bigint, window bigint, found_id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows, the short ones filled up with zeros."""
    column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), dimensions), np.int64)
    rows[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


class SortedLists:
    """Some rows with one list per dimension, sorted by value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.labels, self.values = ids, labels, values
        self.by_value = np.ascontiguousarray(np.argsort(values, axis=0).T)
        self.floats = values.astype(np.float64)
        self.largest = np.abs(self.floats).max(initial=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (least, greatest) score the ids and scores of the ``k`` best allowed rows within it."""
        n, dimensions = self.values.shape
        exact = self.largest * np.abs(anchor.astype(np.float64)).max(initial=0) * dimensions < 2**53
        values, weights = (self.floats, anchor.astype(np.float64)) if exact else (self.values.astype(object), anchor.astype(object))
        rising, falling = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, seen = np.zeros(n, weights.dtype), np.full(n, not np.any(anchor))  # a zero anchor scores 0 everywhere
        start, end = 0, min(n, FIRST_DEPTH)
        while not seen.all():
            fresh = np.zeros(n, bool)
            fresh[self.by_value[rising, n - end:n - start]] = True
            fresh[self.by_value[falling, start:end]] = True
            fresh &= ~seen
            scores[fresh] = values[fresh] @ weights
            seen |= fresh
            threshold = (values[self.by_value[rising, n - end], rising] @ weights[rising]
                         + values[self.by_value[falling, end - 1], falling] @ weights[falling])
            known = scores[seen & allowed]
            if all(self._settled(known, window, k, threshold) for window in windows):
                break
            start, end = end, min(n, 2 * end)
        return [self._top(np.flatnonzero(seen & allowed & (scores >= low) & (scores <= high)), scores, k) for low, high in windows]

    @staticmethod
    def _settled(known: np.ndarray, window: tuple[float, float], k: int, threshold: float) -> bool:
        low, high = window
        inside = known[(known >= low) & (known <= high)]
        return threshold < low or (len(inside) >= k and threshold < np.partition(inside, len(inside) - k)[len(inside) - k])

    def _top(self, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > k:
            rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - k)[len(rows) - k]]
        rows = rows[np.lexsort((self.ids[rows], -scores[rows]))[:k]]
        return self.ids[rows], np.array([min(max(int(s), _LONG.min), _LONG.max) for s in scores[rows]], np.int64)


def _searcher(anchors: pa.Table, windows: dict[int, list[tuple[int, float, float]]], same_label: bool, k: int, dimensions: int):
    """A function over Arrow batches that returns each window's best rows among those of a task."""
    ids, labels = anchors["vec_id"].to_pylist(), anchors["label"].to_pylist()
    vectors = _matrix(anchors["vector"], dimensions)

    def search(lists: SortedLists) -> pa.RecordBatch:
        found: list[tuple[np.ndarray, ...]] = []
        for anchor_id, label, vector in zip(ids, labels, vectors):
            wanted = windows.get(anchor_id, [])
            allowed = (lists.labels == label) == same_label
            allowed &= lists.ids != anchor_id
            best = lists.best(vector, allowed, [(low, high) for _, low, high in wanted], k) if wanted else []
            for (window, _, _), (rows, scores) in zip(wanted, best):
                found.append((np.full(len(rows), anchor_id), np.full(len(rows), window), rows, scores))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.record_batch(columns, names=["anchor_id", "window", "found_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        most = max(1, LIST_VALUES // max(1, dimensions))
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                if held and sum(b.num_rows for b in held) + part.num_rows > most:
                    yield search(_lists(held, dimensions))
                    held = []
                held.append(part)
        if held:
            yield search(_lists(held, dimensions))
    return run


def _lists(batches: list[pa.RecordBatch], dimensions: int) -> SortedLists:
    rows = pa.Table.from_batches(batches)
    return SortedLists(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], dimensions))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, components as whole numbers."""
    limit = float("inf")
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < limit), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .groupBy(F.col(id_col).cast("bigint").alias("vec_id"))
            .agg(F.min(F.struct(F.col(label_col).alias("label"), whole.alias("vector"))).alias("row")).select("vec_id", "row.*"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives`` the best ``negatives`` that score at least
    ``least_percent`` of the positive's score and at most all of it.

    ``is_anchor`` is a condition on ``vec_id`` and ``label``.
    """
    rows = staging.stored(usable_vectors(vectors, id_col, vector_col, label_col), "vectors")
    n_anchors, dimensions = rows.agg(F.count_if(is_anchor), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = max(1, -(-n_anchors * dimensions // ANCHOR_VALUES))
    results = None
    for block in range(blocks):  # about ANCHOR_VALUES components each
        anchors = rows.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
        everything = {i: [(0, -np.inf, np.inf)] for i in anchors["vec_id"].to_pylist()}
        same = _ranked(rows.mapInArrow(_searcher(anchors, everything, True, positives, dimensions), _FOUND), positives)
        windows: dict[int, list[tuple[int, float, float]]] = {}
        scores = []
        for r in same.collect():  # at most ``positives`` for each anchor of the block
            windows.setdefault(r.anchor_id, []).append((r.found_id, -(-least_percent * r.score // 100), r.score))
            scores.append((r.anchor_id, r.found_id, r.score))
        other = _ranked(rows.mapInArrow(_searcher(anchors, windows, False, negatives, dimensions), _FOUND), negatives)
        known = rows.sparkSession.createDataFrame(scores, "anchor_id bigint, window bigint, positive_score bigint")
        found = staging.stored(other.join(known, ["anchor_id", "window"]).select(
            "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives")
        results = found if results is None else results.union(found)
    return results
