"""Quality scores by a factorisation machine over hashed words and text structure."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.tables import materialize
from placeflow.llm.wordbytes import ASCII_LOWER, slices, split_words, text_bytes

# Labelled rows used to fit, at most; the first by a hash of their ids.
MAX_TRAINING_ROWS = 6000
WORD_FEATURES = 1 << 14
STEPS = 16            # each structure figure falls into one of so many steps
FACTORS = 8
EPOCHS = 12

# Bytes by class: letter, capital, digit, white space, punctuation of prose, other
# symbol, part of a non-ASCII character.
_CLASS = np.full(256, 5, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 6
_CLASS[[32, 9, 10, 11, 12, 13]] = 3
_CLASS[[ord(c) for c in ".,;:'\"-()"]] = 4
FIGURES = 10


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return running[ends[1:]] - running[ends[:-1]]


def features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of each text as (row, feature, value).

    Words count by presence, hashed and scaled so that a text's words have length 1.
    Structure figures (shares of byte classes, word length, repeated words, text and
    line length) are each one feature of ``STEPS``.
    """
    rows = len(offsets) - 1
    words = split_words(ASCII_LOWER[raw], offsets)
    slot = (words.hash >> np.uint64(50)).astype(np.int64)
    used = np.unique(words.doc * WORD_FEATURES + slot)
    row, feature = used // WORD_FEATURES, used % WORD_FEATURES
    kinds = np.bincount(row, minlength=rows)
    counts = np.bincount(words.doc, minlength=rows)
    distinct = _distinct(words.doc, words.hash, rows)
    size = np.maximum(np.diff(offsets), 1)
    shares = [_sums(_CLASS[raw] == k, offsets) / size for k in (1, 2, 4, 5, 6)]
    lines = 1 + _sums(raw == 10, offsets)
    figures = np.stack([
        *(np.sqrt(s) for s in shares),
        np.minimum(size / np.maximum(counts, 1) / 20, 1),
        1 - distinct / np.maximum(counts, 1),
        np.log1p(counts) / 12,
        np.log1p(size / lines) / 12,
        distinct / np.maximum(np.sqrt(counts), 1) / 30], axis=1)
    step = np.minimum((figures * STEPS).astype(np.int64), STEPS - 1)
    structure = WORD_FEATURES + np.arange(FIGURES) * STEPS + step
    return (np.concatenate([row, np.repeat(np.arange(rows), FIGURES)]),
            np.concatenate([feature, structure.reshape(-1)]),
            np.concatenate([1 / np.sqrt(kinds[row]), np.ones(rows * FIGURES)]))


def _distinct(doc: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Number of different hashes of each row (of at most 1,024 rows)."""
    keys = np.unique((doc.astype(np.uint64) << np.uint64(54)) | (hashes >> np.uint64(10)))
    return np.bincount((keys >> np.uint64(54)).astype(np.int64), minlength=rows)


class FactorisationMachine:
    """Bias, a weight per feature, and a vector per feature for pairwise interactions."""

    def __init__(self, size: int = WORD_FEATURES + FIGURES * STEPS, factors: int = FACTORS):
        self.bias = 0.0
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(3).normal(0, 0.05, (size, factors))

    def margins(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int):
        """Log-odds per row, and the sums its gradient needs.

        All pairs of a row's features interact; the square of their summed vectors
        less the sum of their squares is twice that, in time linear in the features.
        """
        scaled = self.vectors[feature] * value[:, None]
        total = np.stack([np.bincount(row, scaled[:, f], rows) for f in range(scaled.shape[1])], 1)
        squares = np.bincount(row, (scaled**2).sum(axis=1), rows)
        linear = np.bincount(row, self.weights[feature] * value, rows)
        return self.bias + linear + ((total**2).sum(axis=1) - squares) / 2, total

    def fit(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray,
            label: np.ndarray) -> FactorisationMachine:
        """Fit by adaptive gradient steps on batches of 256 rows; both labels weigh alike."""
        order = np.argsort(row, kind="stable")
        row, feature, value = row[order], feature[order], value[order]
        ends = np.searchsorted(row, np.arange(len(label) + 1))
        ones = max(label.mean(), 1e-6)
        weight = np.where(label == 1, 0.5 / ones, 0.5 / max(1 - ones, 1e-6))
        squares_w, squares_v = np.full(self.weights.shape, 1e-6), np.full(self.vectors.shape, 1e-6)
        draw = np.random.default_rng(5)
        for _ in range(EPOCHS):
            shuffled = draw.permutation(len(label))
            for batch in np.array_split(shuffled, max(1, len(label) // 256)):
                at = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in batch])
                own = np.repeat(np.arange(len(batch)), ends[batch + 1] - ends[batch])
                f, x = feature[at], value[at]
                margin, total = self.margins(own, f, x, len(batch))
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[batch]) \
                    * weight[batch] / len(batch)
                step = error[own] * x
                used, place = np.unique(f, return_inverse=True)
                slope_w = np.bincount(place, step, len(used)) + 1e-5 * self.weights[used]
                pull = step[:, None] * (total[own] - self.vectors[f] * x[:, None])
                slope_v = np.stack([np.bincount(place, pull[:, k], len(used))
                                    for k in range(pull.shape[1])], 1) + 1e-5 * self.vectors[used]
                squares_w[used] += slope_w**2
                squares_v[used] += slope_v**2
                self.weights[used] -= 0.2 * slope_w / np.sqrt(squares_w[used])
                self.vectors[used] -= 0.05 * slope_v / np.sqrt(squares_v[used])
                self.bias -= 0.2 * error.sum()
        return self


def _rows_of(texts: pa.Array) -> Iterator[tuple[int, int, tuple]]:
    raw, offsets = text_bytes(texts)
    for first, part, ends in slices(raw, offsets):
        yield first, len(ends) - 1, features(part, ends)


def fit_quality(docs: DataFrame, labels: DataFrame,
                max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``
    0 or 1) marks; other labels are ignored.

    At most ``max_rows`` labels are used, the first by a hash of their ids.  Tasks turn
    texts into features; only those reach the driver.  Without labels every score is 0.5.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, (row, feature, value) in _rows_of(batch.column("text")):
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[first:first + rows],
                    batch.column("quality")[first:first + rows],
                    pa.ListArray.from_arrays(ends, pa.array(feature[order].astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(value[order].astype(np.float32)))],
                    names=["doc_id", "quality", "feature", "value"])

    chosen = materialize(labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                         .select("doc_id", F.col("quality").cast("int").alias("quality"))
                         .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows),
                         "training-labels")
    chosen = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = chosen.mapInArrow(encoded, "doc_id bigint, quality int, feature array<int>, "
                                       "value array<float>").toArrow().sort_by("doc_id")
    model = FactorisationMachine()
    if len(table):
        feature, value = table["feature"].combine_chunks(), table["value"].combine_chunks()
        row = np.repeat(np.arange(len(table)), feature.value_lengths().to_numpy())
        model.fit(row, feature.flatten().to_numpy().astype(np.int64),
                  value.flatten().to_numpy().astype(np.float64), table["quality"].to_numpy())
    else:
        model.vectors[:] = 0  # random starting values would favour some texts
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``: the chance, 0 to 1, that a text is of good quality.

    Whole texts are read; other columns pass through unseen.  Null and empty texts get the
    score of a text without words.  The model has a fixed size and goes to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, (row, feature, value) in _rows_of(batch.column("text")):
                margin, _ = shared.value.margins(row, feature, value, rows)
                part = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept),
                     pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], names=[*kept, "score"])

    schema = docs.select(*kept).withColumn("score", F.lit(0.0)).schema
    return docs.select(*kept).mapInArrow(scored, schema)
