"""Benchmark items that training texts hold, word for word or edited.

Runs of three words lead from a text to the items it may hold. Every run of an
item counts, as an edited copy may keep any of them. Around such seeds the text
and the item are aligned word by word (Smith-Waterman), which bears words that
were changed, put in or left out; the share of the item that is matched is the
score. Common runs lead to many items that are not there: where the text has too
few of an item's words for the least score, no alignment is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm.words import Words, shingles, split_words

SEED = 3
#: Seeds that are looked for at once (8 MB on each executor); more items take more passes over the texts.
SEEDS_PER_PASS = 1_000_000


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Score, begin and end in ``text`` of the best local alignment: 1 for equal words, -1 for a change or a gap."""
    place = np.arange(len(text) + 1)
    above = np.zeros(len(text) + 1, np.int64)
    starts = place.copy()
    best = (0, 0, 0)
    for word in item:
        across = above[:-1] + np.where(text == word, 1, -1)
        score, start = np.maximum(above - 1, 0), np.where(above > 1, starts, place)
        better = across > score[1:]
        score[1:][better], start[1:][better] = across[better], starts[:-1][better]
        # A gap in the item: the best score to the left, less its distance.
        reach = np.maximum.accumulate(score + place)
        source = np.maximum.accumulate(np.where(score + place == reach, place, 0))
        above, starts = reach - place, start[source]
        at = int(above.argmax())
        if above[at] > best[0]:
            best = (int(above[at]), int(starts[at]), at)
    return best


def _member(sorted_: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)
    return sorted_[at] == values, at


def _items(benchmark: DataFrame, id_col: str, text_col: str, min_words: int) -> list[tuple[int, np.ndarray]]:
    found = []
    rows = benchmark.where(benchmark[id_col].isNotNull()).select(benchmark[id_col].cast("long").alias("id"), benchmark[text_col].cast("string").alias("text"))
    table = rows.toArrow()
    for chunk in table.to_batches():
        ids = chunk.column("id").to_pylist()
        for words in split_words(chunk.column("text"), marks=False):
            found += [(ids[words.first + i], words.hash[a:b]) for i, (a, b) in enumerate(zip(words.row[:-1], words.row[1:])) if b - a >= min_words]
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, min_words: int = 8, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items in training texts: one row per part of a text that holds an item.

    Columns: ``id_col``, ``item_id_col``, score (0 to 1: equal words less changes,
    by the item's number of words), begin and end (characters of the text).
    Case, punctuation and white space don't matter. Items of fewer than
    ``min_words`` words prove nothing and are left out. A copy must keep
    three neighbouring words somewhere. Null texts hold nothing; ids are
    integers, and rows without one are left out.

    The benchmark is read on the driver and must fit there; the texts can be of any size.
    """
    rows = docs.where(docs[id_col].isNotNull()).select(docs[id_col].cast("long").alias("doc"), docs[text_col].cast("string").alias("text"))
    items = _items(benchmark, item_id_col, item_text_col, min_words)
    found = rows.limit(0).select("doc", *[F.lit(0).cast(kind).alias(name) for name, kind in (("item", "long"), ("score", "double"), ("begin", "long"), ("end", "long"))])
    group: list[tuple[int, np.ndarray]] = []
    for i, item in enumerate(items):
        group.append(item)
        if i + 1 == len(items) or sum(len(w) for _, w in group) > SEEDS_PER_PASS:
            found = found.unionByName(_scan(rows, group, min_score))
            group = []
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "score", "begin", "end")


def copies(text: np.ndarray, item: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
    """Score, begin and end of each part of ``text`` that holds ``item`` with a score of ``least`` or more."""
    parts = [(0, len(text))]
    while parts:
        a, b = parts.pop()
        # Each point of the score needs a word of the item that the text has too.
        if np.isin(item, text[a:b]).sum() < max(least, 1):
            continue
        score, begin, end = align(text[a:b], item)
        if score >= max(least, 1):
            yield score, a + begin, a + end
            parts += [(a, a + begin), (a + end, b)]


def _scan(rows: DataFrame, items: list[tuple[int, np.ndarray]], min_score: float) -> DataFrame:
    runs = [np.unique(shingles(words, SEED)) for _, words in items]
    seeds, holders = np.concatenate(runs), np.repeat(np.arange(len(items)), [len(r) for r in runs])
    order = np.argsort(seeds, kind="stable")
    # No copy is longer: each word put in costs a point.
    reach = np.array([int((2 - min_score) * len(words)) + 1 for _, words in items])
    shared = rows.sparkSession.sparkContext.broadcast((seeds[order], holders[order], reach, items))

    def held(words: Words) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, item, score, begin and end of each item held by a block's texts."""
        seeds, holders, reach, items = shared.value
        grams = shingles(words.hash, SEED) if len(words.hash) >= SEED else np.zeros(0, np.uint64)
        places = np.flatnonzero(_member(seeds, grams)[0])
        places = places[places + SEED <= words.row[np.searchsorted(words.row, places, "right")]]
        if not len(places):
            return
        low, high = (np.searchsorted(seeds, grams[places], side) for side in ("left", "right"))
        times = high - low
        item = holders[np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)]
        place = np.repeat(places, times)
        order = np.lexsort((place, item))
        item, place = item[order], place[order]
        row = np.searchsorted(words.row, place, "right") - 1
        # Seeds of an item that one copy, or two that touch, could hold are aligned together.
        apart = (np.diff(item) > 0) | (np.diff(row) != 0) | (np.diff(place) > 2 * reach[item[1:]] + SEED)
        first = np.flatnonzero(np.append(True, apart))
        last = np.append(first[1:], len(item)) - 1
        begins = np.maximum(words.row[row[first]], place[first] - reach[item[first]])
        ends = np.minimum(words.row[row[first] + 1], place[last] + SEED + reach[item[first]])
        for at, i, a, b in zip(row[first], item[first], begins, ends):
            name, wanted = items[i]
            for score, begin, end in copies(words.hash[a:b], wanted, min_score * len(wanted)):
                yield int(at), name, score / len(wanted), int(words.start[a + begin]), int(words.end[a + end - 1])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_pylist()
            out = [(ids[w.first + at], *rest) for w in split_words(batch.column("text"), marks=False) for at, *rest in held(w)]
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), pa.float64() if i == 2 else pa.int64()) for i, c in enumerate(columns)], ["doc", "item", "score", "begin", "end"])

    return rows.mapInArrow(convert, "doc long, item long, score double, begin long, end long")
