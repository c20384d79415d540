"""Documents whose word n-gram sets are nearly equal, by an exact Jaccard join.

Two sets with a Jaccard similarity of ``percent`` or more must share one of their
first elements, if all sets are sorted alike. Sorted by frequency, rare ones
first, those few elements are hardly ever shared by chance. So documents are
joined on their first elements, filtered by length and by place, and the pairs
left are compared in full, once each.

A group of thousands of near copies has millions of links, but to know who
belongs together few are needed. First each element's documents are compared
only with one of them, the one for which the element comes first. Other pairs are
compared only if those links don't connect them yet, so no link between
different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxspark.llm.components import components
from wxspark.llm.select_ids import select_ids
from wxspark.llm.words import mix, shingles, split_words

#: Elements are counted by this many groups of hashes. More groups tell their frequencies apart better; the join is exact with any number.
GROUPS = 1 << 18
#: Parts of the range of hashes for which each set's elements are counted.
PARTS = 64


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for words in split_words(texts):
        for begin, end in zip(words.row[:-1], words.row[1:]):
            yield np.unique(shingles(words.hash[begin:end], size))


def _arrays(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)))


def count_groups(rows: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall into each group of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GROUPS, np.int64)
        for batch in batches:
            for words in split_words(batch.column("text")):
                each = [shingles(words.hash[begin:end], size) for begin, end in zip(words.row[:-1], words.row[1:])]
                at = (np.concatenate(each) & np.uint64(GROUPS - 1)).astype(np.int64)
                np.add.at(total, at, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["at", "n"])

    summed = rows.select("text").mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()  # GROUPS rows at most
    frequency = np.zeros(GROUPS, np.int64)
    frequency[summed["at"]] = summed["n"]
    return frequency


def _first_elements(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """id, n (set size), d1 and d2 (equal sets have equal ones), first (elements one of which a similar set must share), profile (elements by part of the range of hashes)."""
    frequency = rows.sparkSession.sparkContext.broadcast(count_groups(rows, size))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sizes, sums, others, firsts, profiles = [], [], [], [], []
                for found in _sets(batch.column("text"), size):
                    n = len(found)
                    order = np.lexsort((found, frequency.value[found & np.uint64(GROUPS - 1)]))
                    firsts.append(found[order[:n - -(-percent * n // 100) + 1]])
                    profiles.append(np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=PARTS).astype(np.int32))
                    sizes.append(n)
                    sums.append(found.sum(dtype=np.uint64))
                    others.append(np.bitwise_xor.reduce(mix(found)) if n else np.uint64(0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(sizes, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sums, others)), _arrays(firsts), pa.array(profiles, pa.list_(pa.int32()))],
                    ["id", "n", "d1", "d2", "first", "profile"])

    return rows.mapInArrow(convert, "id long, n long, d1 long, d2 long, first array<long>, profile array<int>")


def _may_match(n: Column, place: Column, n2: Column, place2: Column, percent: int) -> Column:
    """Length and place filter: whether two sets that share no element before these places can be similar enough."""
    return (100 * F.least(n, n2) >= percent * F.greatest(n, n2)) & ((100 + percent) * F.least(n - place, n2 - place2) >= percent * (n + n2))


def _verify(pairs: DataFrame, profiles: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    Two sets share no more elements than their profiles allow. That rules most
    pairs out before whole sets are compared.
    """
    for side in "ab":
        pairs = pairs.join(profiles.select(F.col("class").alias(side), F.col("n").alias(f"n_{side}"), F.col("profile").alias(f"profile_{side}")), side)
    most = F.aggregate(F.zip_with("profile_a", "profile_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    pairs = pairs.where((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b").checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([batch.column("id"), _arrays([*_sets(batch.column("text"), size)])], ["id", "found"])

    sets = select_ids(rows, needed, "id").mapInArrow(convert, "id long, found array<long>").checkpoint()
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("found").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("found").alias("y")), "b")
    both = both.select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("common"))
    return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b").distinct()


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by similar sets of ``size``-word shingles: ``id_col``, n_shingles, component_id.

    Words are runs without white space, A-Z lower-cased. A text with fewer words
    is one shingle; null texts and texts without words have none and are linked
    with nothing. Two documents are linked if their sets' Jaccard similarity is
    ``percent`` / 100 or more; component_id is the smallest id reachable over
    links, the document's own included. Ids are integers; rows without one are
    left out, and rows that repeat an id should have equal texts.
    """
    rows = docs.where(docs[id_col].isNotNull()).select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    parts = _first_elements(rows, size, percent).checkpoint()
    key = ["n", "d1", "d2"]
    same = parts.where("n > 0").groupBy(*key).agg(F.min("id").alias("class"))
    parts = parts.join(same, key, "left").select("id", "n", F.coalesce("class", "id").alias("class"), *[F.when(F.col("id") == F.col("class"), F.col(c)).alias(c) for c in ("first", "profile")])
    parts = parts.checkpoint()
    profiles = parts.where("first is not null").select("class", "n", "profile")

    entries = parts.where("first is not null").select(F.col("class").alias("doc"), "n", F.posexplode("first").alias("place", "element"))
    # Dealt once, for both counting and joining; place and set size share a number on the way.
    entries = entries.select("doc", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("n")).alias("at"), "element").repartition("element")
    hubs = entries.groupBy("element").agg(F.count("*").alias("shared"), F.min(F.struct("at", "doc")).alias("hub")).where("shared > 1")
    shared = entries.join(hubs.select("element", F.col("hub.doc").alias("hub_doc"), F.col("hub.at").alias("hub_at")), "element")

    def apart(at: str) -> list[Column]:
        return [F.shiftright(at, 32).alias("place"), F.col(at).bitwiseAND(F.lit(0xFFFFFFFF)).alias("n")]

    shared = shared.select("element", "doc", *apart("at"), F.struct(F.col("hub_doc").alias("doc"), *apart("hub_at")).alias("hub")).checkpoint()
    hub = F.col("hub")
    pairs = shared.where((F.col("doc") != hub["doc"]) & _may_match(F.col("n"), F.col("place"), hub["n"], hub["place"], percent))
    pairs = pairs.select(F.least("doc", hub["doc"]).alias("a"), F.greatest("doc", hub["doc"]).alias("b")).distinct()
    links = _verify(pairs, profiles, rows, size, percent).checkpoint()

    joined = components(links)
    labelled = shared.select("element", "doc", "n", "place").join(joined, F.col("doc") == F.col("node"), "left")
    labelled = labelled.select("element", "doc", "n", "place", F.coalesce("component", "doc").alias("group"))
    # Elements whose documents are not all connected yet, and the group that has most to do with them.
    unfinished = labelled.groupBy("element").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min(F.struct("place", "doc", "group"))["group"].alias("main")).where("low < high").select("element", "main")
    open_ = labelled.join(unfinished, "element").checkpoint()
    other = open_.where("group <> main").select("element", *[F.col(c).alias(f"{c}2") for c in ("doc", "n", "place", "group")])
    rest = open_.join(other, "element").where(
        (F.col("group") != F.col("group2")) & _may_match(F.col("n"), F.col("place"), F.col("n2"), F.col("place2"), percent))
    rest = rest.select(F.least("doc", "doc2").alias("a"), F.greatest("doc", "doc2").alias("b")).distinct()
    rest = rest.join(pairs, ["a", "b"], "left_anti")
    groups = components(links.unionByName(_verify(rest, profiles, rows, size, percent)))
    return parts.join(groups, F.col("class") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id"))

