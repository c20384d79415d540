"""License scans: finding license names and license texts by diagonal voting.

The hash of every two neighbouring words in a document is joined with the places
where a template holds the same two words. A hit's diagonal is its place in the document less its
place in the template, so the hits of one copied passage share a diagonal, or
lie on neighbouring ones where words were put in or left out. Hits are counted
by diagonal, near diagonals merged to spans, and the spans verified: only hits
that stand in the template's order count, each place of the template once.

Short names (``apache license``) count where all their words follow each other.
Longer texts count where enough of the template's words are found in order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.window import Window

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Names that label a text wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Opening passages of common license texts, by label.
TEXTS = {
    "apache": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def longest_in_order(places: list[int]) -> int:
    """The most places that can be picked from left to right so that each is larger than the one before."""
    ends: list[int] = []  # the smallest last place of a pick of each length
    for place in places:
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


@F.pandas_udf(IntegerType())
def _in_order(places: pd.Series) -> pd.Series:
    return places.map(longest_in_order)


def _with_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.translate(F.coalesce(docs[text_col].cast("string"), F.lit("")), UPPER, LOWER)
    return docs.select(docs[id_col].alias("id"), F.array_remove(F.split(text, NOT_WORD), "").alias("words"))


def templates(docs: DataFrame, phrases: Mapping[str, str], texts: Mapping[str, str]) -> DataFrame:
    """Places of word pairs in the templates: pair, place, template, label, exact, size (words). A few hundred rows."""
    rows = [(i, label, exact, t.split()) for i, (t, label, exact) in enumerate(
        [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for label, t in texts.items()])]
    if any(len(r[3]) < 2 for r in rows):
        raise ValueError("a template needs two words at least")
    made = docs.sparkSession.createDataFrame(rows, "template int, label string, exact boolean, words array<string>")
    pairs = F.transform(F.slice("words", 1, F.size("words") - 1), lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    return made.select("template", "label", "exact", F.size("words").alias("size"), F.posexplode(pairs).alias("place", "pair"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
         texts: Mapping[str, str] = TEXTS, max_shift: int = 3, min_share: float = 0.5) -> DataFrame:
    """The spans of each text that match a template: one row per span.

    Columns: ``id_col``, label, exact (a name of ``phrases``, found word for
    word), first_word, last_word (where the span starts and ends, words counted
    from 0) and share (of the template's word pairs found, 0 to 1).

    Diagonals up to ``max_shift`` words apart make one span of a text template;
    it counts where ``min_share`` of the template is found in order. Null and empty texts give no row. Rows that
    repeat an id are scanned together, so ids should be unique.
    """
    words = _with_words(docs, id_col, text_col)
    # Only pairs of template words get through, so few rows are left before the first shuffle.
    pairs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    places = F.broadcast(templates(docs, phrases, texts))
    hits = words.select("id", F.posexplode(pairs).alias("at", "pair")).join(places, "pair")
    # A diagonal holds each place of a template once, so its list is never longer than the template.
    diagonal = hits.groupBy("id", "template", "label", "exact", "size", (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("at").alias("hits"))
    diagonal = diagonal.select("*", F.size("hits").alias("votes"), F.array_min("hits").alias("first"), F.array_max("hits").alias("last"))
    names = diagonal.where(F.col("exact") & (F.col("votes") == F.col("size") - 1))
    names = names.select("id", "label", "exact", "first", "last", F.lit(1.0).alias("share"))

    order = Window.partitionBy("id", "template").orderBy("diagonal")
    near = diagonal.where(~F.col("exact")).withColumn("starts", (F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order), F.lit(max_shift + 1)) > max_shift).cast("int"))
    near = near.withColumn("span", F.sum("starts").over(order))
    whole = Window.partitionBy("id", "template", "span")
    near = near.withColumns({"votes": F.sum("votes").over(whole), "first": F.min("first").over(whole), "last": F.max("last").over(whole)})
    # Only spans that can reach the share, and are about as long as their template, are gathered and verified.
    near = near.where((F.col("votes") >= min_share * (F.col("size") - 1)) & (F.col("last") - F.col("first") < 2 * F.col("size")))
    # At one word of the text, later places of the template come first, so no more than one of them counts.
    read = F.transform("hits", lambda at: F.struct(at.alias("at"), (F.col("diagonal") - at).alias("back")))
    spans = near.groupBy("id", "template", "label", "exact", "size", "span", "first", "last").agg(F.sort_array(F.flatten(F.collect_list(read))).alias("read"))
    places = F.transform("read", lambda hit: -hit["back"])
    spans = spans.withColumn("share", _in_order(places) / (F.col("size") - 1)).where(F.col("share") >= min_share)
    found = names.unionByName(spans.select("id", "label", "exact", "first", "last", "share"))
    return found.select(F.col("id").alias(id_col), "label", "exact", F.col("first").cast("long").alias("first_word"), (F.col("last") + 1).cast("long").alias("last_word"), "share")


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and n_words, counted as in scan()."""
    return _with_words(docs, id_col, text_col).select(F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"))


def label_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: the licenses found in it.

    Columns: ``id_col``, n_words, n_base (places of license names), first_word and
    last_word (the smallest and largest start of these), base_labels, labels
    (those of license texts too; both sorted and comma-joined, empty if none) and
    score (the best share of a template found, 0 if none).
    """
    found = scan(docs, id_col, text_col, **options)
    start = F.when(F.col("exact"), F.col("first_word"))
    by_doc = found.groupBy(found[id_col].alias("found_in")).agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    counted = count_words(docs, id_col, text_col)
    return counted.join(by_doc, counted[id_col].eqNullSafe(F.col("found_in")), "left").select(
        counted[id_col], "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
