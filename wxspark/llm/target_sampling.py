"""Drawing documents that resemble a target collection, by importance resampling.

Texts are described by hashed runs of words. A run that the target collection
holds more often than the corpus speaks for a document, one that it holds less
often against it; the sum is the logarithm of how much likelier the document is
in the target collection. With Gumbel noise added to it, taking the highest
scores draws documents without replacement, in proportion to that likelihood.
The noise depends on the document's id and a seed only, so a draw can be repeated.

The texts of a batch are joined into one, with a separator that no word can
hold, and one regular expression finds all words. Runs that would reach from one
text into the next are left out by comparing the texts of their first and last words.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.operators.ranking import add_rank
from wxspark.sources.staging import settle

#: In lower-cased UTF-8: digits, letters and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BETWEEN = b"\n"
_IN_WORD = np.array([bool(WORD.match(bytes([b]))) for b in range(256)])
#: Bytes of text that are joined at once; a longer text is read alone.
BLOCK = 1 << 20


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in groups of about BLOCK bytes, with the place of each group's first text; null texts are empty."""
    first, size, group = 0, 0, []
    for i, text in enumerate(texts.cast(pa.large_binary())):
        text = text.as_py() or b""
        if group and size + len(text) > BLOCK:
            yield first, group
            first, size, group = i, 0, []
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def features(texts: list[bytes], max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of 1 to ``max_words`` neighbouring words: its text's place in ``texts`` and its bucket; and each text's number of words."""
    joined = BETWEEN.join(texts).lower()
    words = WORD.findall(joined)
    inside = np.zeros(len(joined) + 1, bool)
    inside[1:] = _IN_WORD[np.frombuffer(joined, np.uint8)]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])  # of the same words
    offsets = np.cumsum([0, *(len(t) + len(BETWEEN) for t in texts)])
    text = np.searchsorted(offsets, starts, "right") - 1
    sums = list(map(zlib.crc32, words))
    of_text, bucket = [text], [np.array(sums, np.int64) % buckets]
    later = [b" " + w for w in words] if max_words > 1 else []
    for n in range(1, min(max_words, len(words))):
        # The checksum of a run goes on from that of the run without its last word.
        sums = list(map(zlib.crc32, later[n:], sums))
        inside = text[n:] == text[:-n]
        of_text.append(text[n:][inside])
        bucket.append(np.array(sums, np.int64)[inside] % buckets)
    return np.concatenate(of_text), np.concatenate(bucket), np.bincount(text, minlength=len(texts))


def count_features(docs: DataFrame, max_words: int = 1, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in _blocks(batch.column(0)):
                total += np.bincount(features(texts, max_words, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight: thousandths of the log ratio of its smoothed shares."""
    corpus_size, target_size, n = float(corpus.sum()), float(target.sum()), len(corpus)
    pairs = zip(corpus.astype(float).tolist(), target.astype(float).tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * (corpus_size + n) / ((s + 1) * (target_size + n)))) for s, t in pairs], np.int64)


def noise(seed: int, doc_id: object) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the id only."""
    share = (int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(share)))


def weigh(docs: DataFrame, gain: np.ndarray, max_words: int = 1, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_words, n_features, weight (the sum of its features' gains) and score (with noise), one row per input row."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            for first, texts in _blocks(batch.column(1)):
                ids = batch.column(0).slice(first, len(texts))
                text, bucket, words = features(texts, max_words, len(gain))
                count = np.bincount(text, minlength=len(texts))
                weight = np.bincount(text, gain[bucket], len(texts)).astype(np.int64)
                score = weight + np.array([noise(seed, i) for i in ids.to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (words, count, weight, score))], ["id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(convert, f"id {kind}, n_words long, n_features long, weight long, score long").withColumnRenamed("id", id_col)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1, buckets: int = 10_000, seed: int = 2024,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` percent of the documents with ``min_words`` words or more, those that resemble ``target`` first in line.

    One row per input row: ``id_col``, n_words, n_features, weight, score, and
    rank, the document's place in the draw (null if undrawn). Equal scores are
    drawn by the smaller id. Null and empty texts have no features and weigh 0; an
    empty corpus gives no rows, and with an empty target all features count as
    equally rare there. Ids may repeat or be null; each row is drawn for itself.
    """
    gain = gains(count_features(docs, max_words, buckets, text_col), count_features(target, max_words, buckets, target_text_col))
    scored = settle(weigh(docs, gain, max_words, seed, id_col, text_col))
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = add_rank(scored.where(long_enough), F.col("score").desc(), id_col)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
