"""Passages that repeat across documents, found by hashing pieces of lines.

Lines are cut into units, the units' digests grouped over all documents, and the
earliest occurrence of each kept. Shared passages often stand inside a line, so
whole lines would miss them: a line is also cut between words, at the pair with
the smallest hash of every few neighbouring pairs. The same passage is then cut
alike wherever it stands, but for its first and last words. Neighbouring repeated
units are put together again, and only runs of a least number of words count, as
short ones repeat by chance. Both texts are then compared word by word around
each run, to find where the passage really begins and ends.
Whole lines are also compared with whole lines, and count whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wxspark.sources.staging import settle
from wxspark.llm.words import BASE, Words, mix, shingles, split_words

#: Of so many neighbouring pairs of words in a line, one at least is parted by a cut.
REACH = 12
#: A digest is frequent if it has more than so many of a million repeated units.
FREQUENT = 1000
#: Tasks among which the units of a frequent digest are dealt.
PARTS = 64
#: Digests are marked as repeated by this many of their last bits (27: 16 MB of marks).
MARK_BITS = 27


def _cuts(words: Words) -> np.ndarray:
    """Whether a piece begins at each word; the cuts of a line depend on that line only."""
    new = words.newline.copy()
    if len(new) > REACH:
        line = np.cumsum(new)
        lowest = np.lib.stride_tricks.sliding_window_view(shingles(words.hash, 2), REACH).argmin(1)
        at = np.arange(len(lowest)) + lowest + 1
        new[at[line[:-REACH] == line[REACH:]]] = True
    return new


def _marks(digests: DataFrame) -> Broadcast[np.ndarray]:
    """One bit for each group of digests with equal last bits: whether ``digests`` has one of the group."""
    group = F.col("digest").bitwiseAND(F.lit((1 << MARK_BITS) - 1)) + 1
    found = digests.groupBy(F.bitmap_bucket_number(group).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(group)).alias("bits"))
    marks = np.zeros(1 << MARK_BITS - 3, np.uint8)
    for row in found.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        marks[(row["at"] - 1) * len(bits):][:len(bits)] = bits
    return digests.sparkSession.sparkContext.broadcast(marks)


def _units(rows: DataFrame, marks: Broadcast[np.ndarray] | None = None) -> DataFrame:
    """Whole lines, and the pieces of lines: doc, place, size and digest.

    A place holds the words before the unit (upper half) and the characters before
    it, a size the words and characters of the unit. Digests of lines are odd, those
    of pieces even. All units are sent to other machines, so rows are kept short. With
    ``marks``, units whose digest is not marked are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for words in split_words(batch.column("text")):
                count = len(words.hash)
                if not count:
                    continue
                for line, starts in ((False, _cuts(words)), (True, words.newline)):
                    first = np.flatnonzero(starts)
                    size = np.diff(np.append(first, count))
                    place = np.arange(count) - np.repeat(first, size)
                    weight = np.cumprod(np.full(size.max(), BASE, np.uint64))
                    digest = mix(np.add.reduceat(words.hash * weight[place], first)) & ~np.uint64(1) | np.uint64(line)
                    row = np.searchsorted(words.row, first, "right") - 1
                    begin = words.start[first]
                    at = (first - words.row[row] << 32) + begin
                    span = (size << 32) + words.end[first + size - 1] - begin
                    columns = [ids[words.first + row], at, span, digest.view(np.int64)]
                    if marks:
                        group = digest & np.uint64((1 << MARK_BITS) - 1)
                        marked = marks.value[group >> np.uint64(3)] >> (group & np.uint64(7)).astype(np.uint8) & 1 > 0
                        columns = [c[marked] for c in columns]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "at", "size", "digest"])

    return rows.mapInArrow(convert, "doc long, at long, size long, digest long")


def _high(x: Column) -> Column:
    return F.shiftright(x, 32).cast("int")


def _low(x: Column) -> Column:
    return x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def _repeated(rows: DataFrame) -> DataFrame:
    """Units that are not the first with their digest: doc, line, word, last, begin, end, and first (doc, word, begin, last) of the first one.

    A digest of which there are more than FREQUENT per million is dealt to PARTS
    tasks. At most a million / FREQUENT digests are that frequent, so they are sent to all tasks.
    Most units occur once; nearly all of these are left out before units are joined with the first ones.
    """
    earliest = _units(rows).groupBy("digest").agg(F.count("*").alias("times"), F.min(F.struct("doc", "at")).alias("first")).where("times > 1")
    earliest = settle(earliest.select("digest", "times", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at")))
    total = earliest.agg(F.sum("times")).first()[0] or 0
    is_frequent = F.col("times") > total * FREQUENT // 1_000_000
    frequent = earliest.where(is_frequent).select("digest", F.lit(True).alias("frequent"))
    units = _units(rows, _marks(earliest)).join(F.broadcast(frequent), "digest", "left").withColumn("deal", F.when(F.col("frequent"), F.pmod(F.xxhash64("doc", "at"), F.lit(PARTS))).otherwise(0).cast("int"))
    deals = F.when(is_frequent, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    again = units.drop("frequent").join(earliest.select("digest", "first_doc", "first_at", F.explode(deals).alias("deal")), ["digest", "deal"])
    again = again.where((F.col("doc") != F.col("first_doc")) | (F.col("at") != F.col("first_at")))
    again = again.select("doc", "at", "size", (F.col("digest").bitwiseAND(F.lit(1)) == 1).alias("line"), "first_doc", "first_at").repartition("doc")
    word, begin, first_word = _high(F.col("at")), _low(F.col("at")), _high(F.col("first_at"))
    words = _high(F.col("size"))
    first = F.struct(F.col("first_doc").alias("doc"), first_word.alias("word"), _low(F.col("first_at")).alias("begin"), (first_word + words).alias("last"))
    return again.select(
        "doc", "line", word.alias("word"), (word + words).alias("last"),
        begin.alias("begin"), (begin + _low(F.col("size"))).alias("end"), first.alias("first"))


def _joined(spans: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Spans with equal ``keys`` that touch or overlap, put together; ``more`` are further aggregates."""
    order = Window.partitionBy(*keys).orderBy("word", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", (F.col("word") > F.coalesce(before, F.lit(-1))).cast("int"))
    spans = spans.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy(*keys, "run").agg(
        F.min("word").alias("word"), F.max("last").alias("last"), F.min("begin").alias("begin"), F.max("end").alias("end"), *more).drop("run")


def _around(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The words next to each place (doc, at, right) of the texts, nearest first, and the characters where they end, or on the left begin.

    Half of each word's hash is enough here, as only the next words of two runs that are equal already are compared.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column("doc").to_pylist(), batch.column("places").to_pylist()
            for words in split_words(batch.column("text")):
                out = []
                for i, (a, b) in enumerate(zip(words.row[:-1], words.row[1:]), words.first):
                    for place in places[i]:
                        at, right = a + place["at"], place["right"]
                        near = np.arange(at, min(at + 2 * REACH, b)) if right else np.arange(at - 1, max(at - 2 * REACH, a) - 1, -1)
                        out.append((ids[i], place["at"], right, words.hash[near].astype(np.uint32).view(np.int32), (words.end if right else words.start)[near].astype(np.int32)))
                kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.int32())]
                columns = zip(*out) if out else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], ["doc", "at", "right", "hashes", "chars"])

    wanted = places.distinct().groupBy("doc").agg(F.collect_list(F.struct("at", "right")).alias("places"))
    return rows.join(wanted, "doc").select("doc", "text", "places").mapInArrow(convert, "doc long, at int, right boolean, hashes array<int>, chars array<int>")


def _ends(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The words before and after each run that the earlier text has there too, as spans."""
    left = F.struct(F.col("word").alias("at"), F.lit(False).alias("right"), F.col("begin").alias("edge"), F.col("first.doc").alias("other"), F.col("first.word").alias("other_at"))
    right = F.struct(F.col("last").alias("at"), F.lit(True).alias("right"), F.col("end").alias("edge"), F.col("final.doc").alias("other"), F.col("final.last").alias("other_at"))
    ends = runs.select("doc", F.explode(F.array(left, right)).alias("x")).select("doc", "x.*")
    around = _around(rows, ends.select("doc", "at", "right").union(ends.select("other", "other_at", "right")))
    around = around.checkpoint()
    there = around.select(F.col("doc").alias("other"), F.col("at").alias("other_at"), "right", F.col("hashes").alias("other_hashes"), F.col("chars").alias("other_chars"))
    both = ends.join(around, ["doc", "at", "right"]).join(there, ["other", "other_at", "right"])
    same = F.zip_with("hashes", "other_hashes", lambda a, b: F.coalesce(a == b, F.lit(False)))
    both = both.withColumn("same", same).withColumn("n", F.array_position("same", False).cast("int"))
    both = both.withColumn("n", F.when(F.col("n") == 0, F.size("same")).otherwise(F.col("n") - 1)).where("n > 0")
    n, right, at = F.col("n"), F.col("right"), F.col("at")
    far = F.get("chars", n - 1)
    return both.select(
        "doc", F.when(right, at).otherwise(at - n).alias("word"), F.when(right, at + n).otherwise(at).alias("last"),
        F.when(right, F.col("edge")).otherwise(far).alias("begin"), F.when(right, far).otherwise(F.col("edge")).alias("end"))


def find_repeats(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repeated passages, less their earliest occurrence: one row per passage.

    Columns: ``id_col``, begin and end (characters of the text, from 0), words,
    first_doc_id and first_begin (the document where most of the passage's units
    stand first, and where the first of these begins there).
    The order is that of ids, then of places. A-Z count as a-z, and white space
    within a unit does not matter. Whole lines count whatever their length;
    passages inside lines of fewer than ``min_words`` words are left alone, and
    those with ``min_words + 2 * REACH`` words or more are always found. Null
    and empty texts have no passages. Ids are integers; rows without one are left
    out, and rows that repeat an id count as one document.
    """
    rows = docs.where(docs[id_col].isNotNull()).select(docs[id_col].cast("long").alias("doc"), docs[text_col].cast("string").alias("text"))
    runs = _joined(
        _repeated(rows), ["doc", "line"], F.min(F.struct("word", "first"))["first"].alias("first"), F.max(F.struct("last", "first"))["first"].alias("final"),
        F.mode("first.doc", True).alias("main"), F.collect_list("first").alias("every"))
    runs = runs.where(F.col("line") | (F.col("last") - F.col("word") >= min_words))
    runs = runs.withColumn("source", F.array_min(F.filter("every", lambda x: x["doc"] == F.col("main")))).drop("main", "every").checkpoint()
    spans = runs.drop("line", "first", "final").unionByName(_ends(rows, runs.where("not line")), allowMissingColumns=True)
    source = F.min(F.when(F.col("source").isNotNull(), F.struct("word", "source")))["source"]
    return _joined(spans, ["doc"], source.alias("source")).select(
        F.col("doc").alias(id_col), "begin", "end", (F.col("last") - F.col("word")).cast("long").alias("words"),
        F.col("source.doc").alias("first_doc_id"), F.col("source.begin").alias("first_begin"))


def _without(text: str, spans: list[dict]) -> str:
    kept, at = [], 0
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        kept.append(text[at:begin])
        at = end
    return "".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; all rows and columns stay."""
    found = find_repeats(docs, min_words, id_col, text_col)
    spans = found.groupBy(F.col(id_col).alias("at")).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(spans, F.col("doc")[id_col] == F.col("at"), "left").select("doc", "spans")
    names = docs.columns
    place = [n.lower() for n in names].index(text_col.lower())

    # Like the step that finds the units, so that both share their Python workers and the memory these take.
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("doc").flatten()
            texts = columns[place].to_pylist()
            left = [t if s is None else _without(t, s) for t, s in zip(texts, batch.column("spans").to_pylist())]
            columns[place] = pa.array(left, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(cut, docs.schema)
