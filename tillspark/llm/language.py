"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions, gives every
position a probability for each language, and a document gets the mean over
all its positions.  It is trained in numpy by backpropagation through time on
a bounded sample: ``SAMPLE_DOCUMENTS`` labelled texts of each language (those
with the smallest hashed ids), ``SAMPLE_SPANS`` spans of each.  Every text is
then labelled whole, in spans of ``SPAN`` bytes that run side by side.

A null text, or one without a letter, is ``und`` with score 0.  Without any
labelled text everything is ``und``.  Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 300
SAMPLE_SPANS = 5
SPAN = 64
HIDDEN = 8
STEPS = 150
BATCH = 256
UNDETERMINED = "und"


class ByteGru:
    """Two gated recurrent layers, one for each direction, and a softmax over both at every position.

    Arrays are (features, sequences), so gates are contiguous row blocks.
    """

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.hidden, self.weights = hidden, {}
        for side in ("ahead", "back"):
            self.weights[f"{side}_input"] = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)
            self.weights[f"{side}_state"] = rng.normal(0, 0.3, (3 * hidden, hidden)).astype(np.float32)
        self.weights["output"] = rng.normal(0, 0.3, (classes, 2 * hidden)).astype(np.float32)
        self.weights["bias"] = np.zeros((classes, 1), np.float32)

    def _states(self, side: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (steps, hidden, sequences) along ``data`` (steps, sequences)."""
        given, recurrent, n = self.weights[f"{side}_input"], self.weights[f"{side}_state"], self.hidden
        state = np.zeros((n, data.shape[1]), np.float32)
        states = np.empty((len(data), n, data.shape[1]), np.float32)
        order = range(len(data)) if side == "ahead" else range(len(data) - 1, -1, -1)
        for t in order:
            from_state = recurrent @ state
            from_input = given.take(data[t], axis=1)
            gates = from_input[:2 * n] + from_state[:2 * n]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:n], gates[n:]
            new = reset * from_state[2 * n:]
            new += from_input[2 * n:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, state, gates, new, from_state[2 * n:]))
            np.subtract(new, state, out=states[t])
            states[t] *= update
            states[t] += state
            state = states[t]
        return states

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        n, w = self.hidden, self.weights
        scores = np.matmul(w["output"][:, :n], ahead) + np.matmul(w["output"][:, n:], back) + w["bias"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def predict(self, data: np.ndarray) -> np.ndarray:
        """Class probabilities (steps, classes, sequences) at every position."""
        return self._probabilities(self._states("ahead", data), self._states("back", data))

    def gradients(self, data: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions in ``mask``."""
        n, w = self.hidden, self.weights
        kept = {"ahead": [], "back": []}
        states = {side: self._states(side, data, kept[side]) for side in kept}
        error = self._probabilities(states["ahead"], states["back"])
        error[:, labels, np.arange(len(labels))] -= 1
        error *= mask[:, None, :] / mask.sum()
        both = np.concatenate([states["ahead"], states["back"]], axis=1)
        found = {"output": np.einsum("tcn,thn->ch", error, both, optimize=True),
                 "bias": error.sum(axis=(0, 2))[:, None]}
        for i, side in enumerate(kept):
            from_output = np.matmul(w["output"][:, i * n:(i + 1) * n].T, error)
            later = np.zeros_like(from_output[0])
            inputs = np.empty((len(data), 3 * n, data.shape[1]), np.float32)
            recurrent = np.zeros_like(w[f"{side}_state"])
            for t, state, gates, new, candidate in reversed(kept[side]):
                update, reset = gates[:n], gates[n:]
                later = later + from_output[t]
                d_new = later * update * (1 - new * new)
                d_gates = np.concatenate([later * (new - state), d_new * candidate]) * gates * (1 - gates)
                inputs[t, :2 * n], inputs[t, 2 * n:] = d_gates, d_new
                d_state = np.concatenate([d_gates, d_new * reset])
                recurrent += d_state @ state.T
                later = later * (1 - update) + w[f"{side}_state"].T @ d_state
            found[f"{side}_state"] = recurrent
            flat = data.ravel()
            found[f"{side}_input"] = np.stack([
                np.bincount(flat, weights=inputs[:, k].ravel(), minlength=256) for k in range(3 * n)])
        return found

    def train(self, spans: list[bytes], labels: np.ndarray, steps: int = STEPS, rate: float = 0.03, seed: int = 5) -> None:
        """Adam over random batches with equal weight for every position."""
        rng = np.random.default_rng(seed)
        data, mask = side_by_side(spans)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(spans), BATCH)
            for k, g in self.gradients(data[:, chosen], mask[:, chosen], labels[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= (rate * (1 - 0.9 * step / steps) * change).astype(np.float32)


def side_by_side(spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Spans as columns of byte values, padded with zero, and a mask of the real positions."""
    joined = np.frombuffer(b"".join(s.ljust(SPAN, b"\0") for s in spans), np.uint8).reshape(-1, SPAN)
    lengths = np.array([len(s) for s in spans])
    return np.ascontiguousarray(joined.T), (np.arange(SPAN)[:, None] < lengths).astype(np.float32)


def label_texts(model: ByteGru, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Best class of each text and its mean probability; class -1 where there is no letter."""
    sums, lengths = np.zeros((len(texts), len(model.weights["bias"]))), np.zeros(len(texts))
    spans, owners = [], []

    def flush() -> None:
        if spans:
            data, mask = side_by_side(spans)
            pooled = np.einsum("tcn,tn->nc", model.predict(data), mask, optimize=True)
            np.add.at(sums, owners, pooled)
            spans.clear()
            owners.clear()

    for i, text in enumerate(texts):
        if text and any(map(str.isalpha, text)):
            data = text.encode("utf-8", "surrogatepass")
            lengths[i] = len(data)
            for at in range(0, len(data), SPAN):
                spans.append(data[at:at + SPAN])
                owners.append(i)
                if len(spans) == 2048:
                    flush()
    flush()
    best = np.where(lengths > 0, sums.argmax(axis=1), -1)
    return best, np.minimum(sums.max(axis=1) / np.maximum(lengths, 1), 1.0)


def train_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                lang_col: str = "lang") -> tuple[ByteGru | None, list[str]]:
    """Fit the network on a bounded sample of ``labelled``; None if there is nothing to learn from."""
    start = "1 + pmod(xxhash64(id, k), greatest(length(text) - {0} + 1, 1))".format(SPAN)
    spans = F.expr(f"transform(sequence(1, {SAMPLE_SPANS}), k -> substring(text, cast({start} as int), {SPAN}))")
    nearest = Window.partitionBy("lang").orderBy("at", "id")
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("lang is not null and text rlike '\\\\p{L}'")
            .select("lang", "id", F.xxhash64("id").alias("at"), spans.alias("spans"))
            .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= SAMPLE_DOCUMENTS)
            .orderBy("lang", "nth").select("lang", "spans").collect())
    languages = sorted({row["lang"] for row in rows})
    if not languages:
        return None, []
    model = ByteGru(len(languages))
    pairs = [(span.encode("utf-8")[:SPAN], languages.index(row["lang"])) for row in rows for span in row["spans"] if span]
    model.train([span for span, _ in pairs], np.array([label for _, label in pairs]))
    return model, languages


def identify(docs: DataFrame, model: ByteGru | None, languages: list[str], text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, which replace any of these names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNDETERMINED], object)
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            if model is None:
                best, score = np.full(len(texts), -1), np.zeros(len(texts))
            else:
                best, score = label_texts(model, texts)
            yield pa.record_batch([*batch.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                                  names=[*batch.schema.names, "lang_pred", "score"])

    schema = docs.drop("lang_pred", "score").schema
    return docs.drop("lang_pred", "score").mapInArrow(run, schema.add("lang_pred", "string").add("score", "double"))


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each of the ``documents``, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model, languages = train_model(docs.where(~held_out))
    return identify(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model, languages) \
        .select("doc_id", "held_out", "lang_pred", "score")
