"""Quality rules: documents whose make-up diverges from that of their language.

Two histograms describe a document: its characters by class, and its words, with
a bin for each of a language's most common words and one for all others. Each is
compared with the same histogram of every language of the corpus by Jensen-Shannon
distance (0: equal, 1: nothing shared), and the nearest language counts. Short
documents have noisy histograms, so each test applies from a minimum number of
characters or words on.

All work is done by built-in column functions, within each row; the references
are counts of words over all documents of a language.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wxspark.sources.staging import settle

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Character classes of the characters in words; every other character is in a last class.
CLASSES = {
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "mark": "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~",
}


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules."""

    min_words: int = 50
    max_repeat_percent: int = 50  # of words in three-word windows found more than once
    min_chars: int = 200  # for the test of character classes
    max_class_distance: float = 0.3
    min_words_compared: int = 50  # words of any kind, for the test of common words
    max_word_distance: float = 0.25


@dataclass(frozen=True)
class Reference:
    """What is usual in a language."""

    classes: list[float]  # share of each class of characters
    words: list[str]  # the most common words, lower-cased
    word_shares: list[float]  # share of each of them, and of all other words


def _class_sizes(text: str) -> list[Column]:
    """How many characters of a column fall into each class."""
    sizes = [F.length(text) - F.length(F.translate(text, c, "")) for c in CLASSES.values()]
    return [*sizes, F.length(F.translate(text, "".join(CLASSES.values()), ""))]


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", common: int = 12) -> dict[str, Reference]:
    """What is usual in each language of ``lang_col``, over all its documents, with its ``common`` most frequent words.

    Documents without a language are left out, and so is a language without any
    word. Common words have a letter; of equally frequent ones, the first in the alphabet counts.
    """
    words = docs.select(docs[lang_col].cast("string").alias("lang"), F.explode(F.split(docs[text_col].cast("string"), BLANK)).alias("word"))
    counts = settle(words.where("lang is not null and word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")))
    sums = counts.groupBy("lang").agg(F.sum("n").alias("n"), F.array(*[F.sum(size * F.col("n")) for size in _class_sizes("word")]).alias("classes"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    frequent = counts.where(F.col("word").rlike(r"\p{L}")).groupBy("lang", F.lower("word").alias("word")).agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") <= common)
    # Both results have a few rows for each language.
    found: dict[str, dict[str, int]] = {}
    for row in frequent.orderBy("lang", "place").collect():
        found.setdefault(row["lang"], {})[row["word"]] = row["n"]
    learned = {}
    for row in sums.orderBy("lang").collect():
        top = found.get(row["lang"], {})
        learned[row["lang"]] = Reference(
            [x / sum(row["classes"]) for x in row["classes"]], [*top], [x / row["n"] for x in (*top.values(), row["n"] - sum(top.values()))])
    return learned


def _histograms(docs: DataFrame, text_col: str, listed: list[str]) -> DataFrame:
    """doc (the whole input row), text, words, dense (all words joined), classes, listed (how often each listed word occurs)."""
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", BLANK), ""))
    rows = rows.withColumn("dense", F.array_join("words", ""))
    rows = rows.withColumn("found", F.filter(F.transform("words", F.lower), lambda w: w.isin(listed)))
    found = F.col("found")
    times = F.transform(F.array(*[F.lit(w) for w in listed]), lambda w: F.size(found) - F.size(F.array_remove(found, w)))
    return rows.select("doc", "text", "words", "dense", F.array(*_class_sizes("dense")).alias("classes"), times.alias("listed"))


def _distance(counts: Column, total: Column, shares: list[float]) -> Column:
    """Jensen-Shannon distance between ``counts``, whose sum is ``total``, and ``shares``."""

    def part(p: Column, middle: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)

    def term(count: Column, q: Column) -> Column:
        p = count / total
        return part(p, (p + q) / 2) + part(q, (p + q) / 2)

    terms = F.zip_with(counts, F.array(*[F.lit(q) for q in shares]), term)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words covered by three-word windows that the text holds twice or more."""
    word, n = F.col("words"), F.size("words")
    rows = rows.withColumn("grams", F.when(n >= 3, F.transform(
        F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)))))
    grams = F.col("grams")
    placed = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct(grams)) < F.size(grams), placed))
    placed = F.col("placed")
    again = F.filter(placed, lambda x, k: ((k > 0) & (F.get(placed, k - 1)["h"] == x["h"])) | F.coalesce(F.get(placed, k + 1)["h"] == x["h"], F.lit(False)))
    rows = rows.withColumn("starts", F.sort_array(F.transform(again, lambda x: x["i"])))
    starts = F.col("starts")
    covered = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
    count = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(count, F.lit(0).cast("long"))).drop("grams", "placed", "starts")


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """Measure and judge each document: one row per input row.

    Columns: doc (the whole input row, so any column names may occur in it),
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    class_distance and word_distance (to the nearest language, null where the
    document is too short for the test or no reference exists), kept.
    A null text has no words; a document without words is never kept.
    """
    references = learn_references(docs, text_col, lang_col).values()
    listed = sorted({w for r in references for w in r.words})
    rows = _repeated_words(_histograms(docs, text_col, listed))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.regexp_replace(x, BLANK, "")) > 0)
    rows = rows.withColumn("lines", lines)
    rows = rows.select(
        "doc", "classes", "listed", "n_repeat_words",
        F.size("words").cast("long").alias("n_words"), F.length("dense").cast("long").alias("word_chars"),
        F.regexp_count("dense", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))

    def common_words(reference: Reference) -> Column:
        times = [F.get("listed", F.lit(listed.index(w))) for w in reference.words]
        return F.array(*times, F.col("n_words") - sum(times))

    by_class = [_distance(F.col("classes"), F.col("word_chars"), r.classes) for r in references]
    by_word = [_distance(common_words(r), F.col("n_words"), r.word_shares) for r in references]
    for name, distances, enough in (
            ("class_distance", by_class, F.col("word_chars") >= limits.min_chars), ("word_distance", by_word, F.col("n_words") >= limits.min_words_compared)):
        rows = rows.withColumn(name, F.when(enough, F.array_min(F.array(*distances)) if distances else F.lit(None).cast("double")))
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    diverges = (F.coalesce("class_distance", F.lit(0.0)) > limits.max_class_distance) | (F.coalesce("word_distance", F.lit(0.0)) > limits.max_word_distance)
    return rows.withColumn("kept", ~F.col("base_failed") & ~diverges).select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept")
