"""Quality scores learned from preferences between pairs of documents.

In each pair one document is labelled good and the other poor. The Bradley-Terry
model says that the odds of the poor one to win are exp(its score - the good one's
score); a score is a weighted sum of a document's measures. The weights make the
mean of these odds over all pairs smallest. That mean is a product of two sums,
one over good and one over poor documents, so all pairs count although none is
formed, and each step of the search adds up one pass over the labelled documents.
Pairs tell which document is better, not which is good enough. That is set by a quantile of the
scores: as large a share of the labelled documents lies below it as is labelled poor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm.words import shingles, split_words
from wxspark.sources.staging import settle

#: Measures of a text, in the order of the columns of ``measure``.
MEASURES = (
    "length", "word_length", "word_spread", "line_length", "distinct_words", "repeated_runs", "repeated_lines",
    "lower", "upper", "digit", "sentence_mark", "other_mark", "beyond_ascii")
_CLASS = np.full(256, 5, np.int64)  # of bytes; white space and control characters come last
_CLASS[[*range(97, 123)]] = 0
_CLASS[[*range(65, 91)]] = 1
_CLASS[[*range(48, 58)]] = 2
_CLASS[[*b"#$%&*+/<=>@\\^_`{|}~!"]] = 4
_CLASS[[*b".,;:?'\"()-[]"]] = 3
_CLASS[128:192] = 6  # later bytes of a character
_CLASS[192:] = 7
#: No measure counts for more than so many standard deviations.
FARTHEST = 4.0


def _distinct(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """The number of distinct values of each row."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return np.bincount(row[new], minlength=rows)


def measure(texts: pa.Array) -> np.ndarray:
    """The measures of each whole text, one row each; a text without words has only zeros."""
    texts = texts.cast(pa.large_string()).fill_null("")
    out = np.zeros((len(texts), len(MEASURES)))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else None
    for words in split_words(texts):
        rows = len(words.row) - 1
        at = offsets[words.first:words.first + rows + 1]
        of_byte = np.repeat(np.arange(rows), np.diff(at))
        kinds = np.bincount(of_byte * 8 + _CLASS[data[at[0]:at[-1]]], minlength=rows * 8).reshape(rows, 8)
        count = np.diff(words.row)
        row = np.repeat(np.arange(rows), count)
        n = np.maximum(count, 1)
        size = (words.end - words.start).astype(float)
        mean = np.bincount(row, size, rows) / n
        spread = np.sqrt(np.maximum(np.bincount(row, size * size, rows) / n - mean * mean, 0))
        # Runs of three words that lie in one text, and lines as sums of their words by place.
        whole = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
        runs = np.bincount(row[whole], minlength=rows)
        again = runs - _distinct(row[whole], shingles(words.hash, 3)[whole], rows) if len(whole) else runs
        first = np.flatnonzero(words.newline)
        lines = np.bincount(row[first], minlength=rows)
        place = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
        digest = np.add.reduceat(words.hash * (2 * place + 1).astype(np.uint64), first) if len(first) else first
        chars = np.maximum(kinds[:, [0, 1, 2, 3, 4, 7]].sum(1), 1)
        part = slice(words.first, words.first + rows)
        out[part] = np.column_stack([
            np.log1p(count), mean, spread, np.log1p(count / np.maximum(lines, 1)), np.log(_distinct(row, words.hash, rows) + 1) / np.log(n + 1),
            again / np.maximum(runs, 1), 1 - _distinct(row[first], digest, rows) / np.maximum(lines, 1), kinds[:, [0, 1, 2, 3, 4, 7]] / chars[:, None]])
        out[part][count == 0] = 0
    return out


@dataclass(frozen=True)
class Model:
    """Weights of the measures, and the score that is just good enough."""

    mean: np.ndarray
    spread: np.ndarray
    weight: np.ndarray
    cut: float = 0.0

    def scaled(self, measures: np.ndarray) -> np.ndarray:
        return np.clip((measures - self.mean) / self.spread, -FARTHEST, FARTHEST)

    def raw(self, measures: np.ndarray) -> np.ndarray:
        return self.scaled(measures) @ self.weight

    def score(self, measures: np.ndarray, threshold: float) -> np.ndarray:
        """Scores from 0 to 1; ``threshold`` is that of a document that is just good enough. Texts without words score 0."""
        raw = self.raw(measures) - self.cut + np.log(threshold / (1 - threshold))
        return np.where(measures.any(1), 1 / (1 + np.exp(-np.clip(raw, -500, 500))), 0.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))


def _totals(known: DataFrame, terms: Callable[[np.ndarray, bool], np.ndarray]) -> np.ndarray:
    """Sums of ``terms`` over all poor (row 0) and all good documents (row 1); each task sends only its own sums."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            good, measures = batch.column(1).to_numpy(zero_copy_only=False) == 1, _matrix(batch.column(0))
            sums = sums + np.stack([terms(measures[good == kind], kind) for kind in (False, True)])
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], ["sums"])

    parts = [r["sums"] for r in known.select("measures", "good").mapInArrow(convert, "sums array<double>").collect()]
    return np.sum(parts, 0).reshape(2, -1) if parts else np.zeros((2, 1))


def _moments(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The sums of the weights, of the weighted rows, and of their weighted products, in one row."""
    heavy = x * weight[:, None]
    return np.concatenate([[weight.sum()], heavy.sum(0), (heavy.T @ x).ravel()])


def train(known: DataFrame, penalty: float = 1e-3, steps: int = 30) -> Model | None:
    """Fit the weights to all pairs of a good and a poor document of ``known`` (measures, good); None unless there are both."""
    size = len(MEASURES)
    plain = _totals(known, lambda x, good: np.concatenate([[len(x)], x.sum(0)]))
    if not plain[:, 0].all():
        return None
    count = plain[:, 0].sum()
    mean = plain[:, 1:].sum(0) / count
    spread = np.sqrt(_totals(known, lambda x, good: ((x - mean) ** 2).sum(0)).sum(0) / count)
    model = Model(mean, np.maximum(spread, 1e-9), np.zeros(size))
    weight, best, step = model.weight, np.inf, np.zeros(size)
    for _ in range(steps):  # Newton's method on the mean odds, with shorter steps where one leads up
        def odds(x: np.ndarray, good: bool, at: np.ndarray = weight + step) -> np.ndarray:
            x = model.scaled(x)
            return _moments(x, np.exp(np.clip(x @ at * (-1 if good else 1), -300, 300)))

        sums, at = _totals(known, odds), weight + step
        mean_odds = np.prod(sums[:, 0] / plain[:, 0])
        loss = mean_odds + penalty / 2 * at @ at
        if loss > best:
            step = step / 2
            continue
        near, weight, best = best - loss < 1e-9, at, loss
        means = sums[:, 1:size + 1] / sums[:, :1]
        slope = means[0] - means[1]
        curve = np.outer(slope, slope) + sum(s[size + 1:].reshape(size, size) / s[0] - np.outer(m, m) for s, m in zip(sums, means))
        step = -np.linalg.solve(mean_odds * curve + penalty * np.eye(size), mean_odds * slope + penalty * weight)
        if near:
            break
    model = Model(model.mean, model.spread, weight)
    return Model(model.mean, model.spread, weight, _cut(known, model, plain[0, 0] / count))


def _cut(known: DataFrame, model: Model, poor: float) -> float:
    """The score below which the share ``poor`` of all labelled documents lies."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch.column(0))))], ["raw"])

    # Off by a millionth of the documents at most.
    return known.select("measures").mapInArrow(convert, "raw double").agg(F.percentile_approx("raw", float(poor), 1_000_000)).first()[0]


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model | None:
    """Train on all labelled documents.

    ``labels`` has ``id_col`` and quality (0 or 1). Other values and nulls are
    ignored, and so are documents labelled both ways and texts without words. Only
    sums of measures reach the driver. None if either kind is missing.
    """
    known = labels.where("quality in (0, 1)").groupBy(labels[id_col].alias("id")).agg(F.min("quality").alias("good"), F.max("quality").alias("other"))
    known = known.where("id is not null and good = other").select("id", F.col("good").cast("int").alias("good"))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).where("text is not null")
    # Measured before the join, which then moves a few numbers instead of texts.
    found = _measured(rows).where(F.exists("measures", lambda x: x != 0)).join(known, "id")
    return train(settle(found.select("measures", "good")))


def _measured(rows: DataFrame) -> DataFrame:
    """id and measures (an array of doubles) of rows with an id and a text."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = measure(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(values), pa.list_(pa.float64()))], ["id", "measures"])

    return rows.select("id", "text").mapInArrow(convert, f"id {rows.schema['id'].dataType.simpleString()}, measures array<double>")


def score(docs: DataFrame, model: Model | None, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and score (0 to 1) of each whole text, one row per input row.

    A document is good enough from ``threshold`` on. Null texts, texts without
    words and, without a model, all texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = own.score(measure(batch.column(1)), threshold) if own else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(convert, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
