"""How far the sources of each language differ in their words.

A language keeps the terms that enough of its documents hold. Each source's
smoothed shares of these terms are compared with those of every other source of
the language, and with those of the whole language. Shares are whole numbers
(billionths), so all results are exact and do not depend on how rows are split.

Comparing all sources with each other is a cube of work: source by source by
term. It is cut along all three axes. A task owns one cell, the terms of one
block and the sources of two, and adds up its part of each pair's divergence;
the parts are then summed over the blocks of terms. So a task's memory does not
grow with the number of terms, sources or documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxspark.sources.staging import settle

#: In UTF-8 with A-Z lower-cased: letters and all characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
SCALE = 1_000_000_000
#: Terms counted by a task before it hands them on.
HELD_TERMS = 200_000


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold it), summed over parts of the table only.

    ``docs`` has lang, source and text without nulls.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[tuple[str, str], Counter] = {}
        holders: dict[tuple[str, str], Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), by_term in times.items():
                terms = pa.array(by_term.keys(), pa.binary()).cast(pa.string())
                size = len(terms)
                held = holders[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), size), pa.repeat(pa.scalar(source, pa.string()), size), terms,
                     pa.array(by_term.values(), pa.int64()), pa.array([held[t] for t in by_term], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            times.clear()
            holders.clear()

        held = 0
        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for group, text in zip(zip(langs, sources), batch.column(2).cast(pa.large_binary())):
                terms = TERM.findall(text.as_py().lower())
                if not terms:
                    continue
                by_term = times.setdefault(group, Counter())
                held -= len(by_term)
                by_term.update(terms)
                held += len(by_term)
                holders.setdefault(group, Counter()).update(set(terms))
                if held > HELD_TERMS:
                    yield from counted()
                    held = 0
        yield from counted()

    return docs.select("lang", "source", "text").mapInArrow(convert, "lang string, source string, term string, n long, docs long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1 on; decimals keep the product exact. Without terms it is never used."""
    top = (n + 2).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", top, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_cell(key: tuple, cell: pa.Table) -> pa.Table:
    """Part of the divergence of each pair of sources in a cell, over the terms of its block.

    Rows without a term name the cell's sources, with their share of a term that
    they lack and the number of terms in the block; the others hold shares of single terms.
    """
    lang, left, right = key[0].as_py(), key[1].as_py(), key[2].as_py()
    heads, cells = cell.filter(pc.is_null(cell["term"])), cell.filter(pc.is_valid(cell["term"]))
    sources = heads["source"].combine_chunks()
    terms = cells["term"].combine_chunks().dictionary_encode()
    width = len(terms.dictionary)
    share = np.repeat(heads["share"].to_numpy()[:, None], width + 1, 1)
    share[pc.index_in(cells["source"], sources).to_numpy(), terms.indices.to_numpy(zero_copy_only=False)] = cells["share"].to_numpy()
    times = np.ones(width + 1, np.int64)
    times[width] = heads["terms"][0].as_py() - width if len(heads) else 0  # terms that none of these sources has
    block = heads["block"].to_numpy()
    names = sources.to_pylist()
    out = []
    for a in np.flatnonzero(block == left):
        others = np.flatnonzero(block == right)
        others = others[others > a] if left == right else others
        apart = share[others] - share[a]
        parts = (apart * apart // (share[others] + share[a]) * times).sum(1)
        out += [(lang, names[a], names[b], int(v)) for b, v in zip(others, parts)]
    columns = list(zip(*out)) or [()] * 4
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("lang", "source", "item", "value"), columns, (*[pa.string()] * 3, pa.int64()))})


def _pairs(kept: DataFrame, groups: DataFrame, sources_in_block: int, terms_in_block: int) -> DataFrame:
    """lang, source, item (another source), value: both orders of each pair."""
    blocks = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / sources_in_block).cast("int").alias("source_blocks"),
        F.greatest(F.ceil(F.max("terms") / terms_in_block), F.lit(1)).cast("int").alias("term_blocks"))
    placed = groups.join(F.broadcast(blocks), "lang").withColumn("block", F.pmod(F.hash("source"), "source_blocks"))
    part = F.pmod(F.hash("term"), "term_blocks").alias("part")
    rows = kept.join(placed.drop("lang_total"), ["lang", "source"]).select(
        "lang", "source", "term", "first", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"), "block", "source_blocks", part)
    sizes = rows.where("first").groupBy("lang", "part").agg(F.count("*").alias("terms"))
    heads = placed.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), _share(F.lit(0).cast("long"), F.col("total"), F.col("terms")).alias("share"),
        "block", "source_blocks", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("part"))
    heads = heads.join(sizes, ["lang", "part"], "left").fillna(0, ["terms"])
    rows = heads.unionByName(rows.drop("first").withColumn("terms", F.lit(None).cast("long")))
    other = F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)).alias("other")
    cells = rows.select("*", other).select(
        "lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "part", "source", "term", "share", "block", "terms")
    parts = cells.groupBy("lang", "left", "right", "part").applyInArrow(compare_cell, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return pairs.select("lang", F.explode(both).alias("x"), "value").select("lang", "x.source", "x.item", "value")


def audit(
    docs: DataFrame, min_docs: int = 10, top_terms: int = 10, sources_in_block: int = 32, terms_in_block: int = 4096,
    text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """Compare each source of a language with every other one, and list the terms that set it apart.

    Columns: lang, source, part, item, value, rank (from 1, by value descending,
    then by item). In part ``pair``, item is another source of the language, and
    value their divergence over all terms that at least ``min_docs`` documents of
    the language hold. In part ``term``, item is one of the ``top_terms`` terms that
    the source uses more than its language does, and value its share of their divergence.
    Null texts, languages and sources count as empty ones. A language without such
    terms has pairs of value 0, a language with one source none; repeated rows count each time.
    """
    rows = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = count_terms(rows).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same_term = Window.partitionBy("lang", "term")  # a row for each source
    kept = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(same_term).alias("lang_n"), F.sum("docs").over(same_term).alias("lang_docs"),
        (F.min("source").over(same_term) == F.col("source")).alias("first"))
    kept = settle(kept.where(F.col("lang_docs") >= min_docs).drop("lang_docs"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    whole = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    groups = settle(rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(whole, "lang", "left").fillna(0))
    pairs = _pairs(kept, groups, sources_in_block, terms_in_block)
    p, q = F.col("p"), F.col("q")
    terms = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    terms = terms.where(p > q).select("lang", "source", "item", _distance(p, q).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("part", F.lit("pair")).select(*columns[:-1], place)
    return pairs.unionByName(terms.withColumn("part", F.lit("term")).select(*columns[:-1], place).where(F.col("rank") <= top_terms))
