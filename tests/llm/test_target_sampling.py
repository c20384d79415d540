"""Importance resampling against a plain version that looks at one document at a time."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from wxspark.llm import target_sampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_features(text, max_words, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def plain_draw(docs, target, percent, min_words, max_words, buckets, seed):
    seen = {i: plain_features(t, max_words, buckets) for i, t in docs}
    corpus = Counter(b for _, f in seen.values() for b in f)
    wanted = Counter(b for t in target for b in plain_features(t, max_words, buckets)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = {}
    for i, (n, f) in seen.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows[i] = (n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((i for i, r in rows.items() if r[0] >= min_words), key=lambda i: (-rows[i][3], i))
    rank = {i: n for n, i in enumerate(order[:len(order) * percent // 100], 1)}
    return {i: (*r, rank.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("max_words", [1, 3])
def test_same_as_one_document_at_a_time(spark, odd_docs, max_words):
    texts = [f"Row {i} says {'sun and rain' if i % 3 else 'snow, ÄRGER, snow!'} {i % 5}\n" * (1 + i % 4) for i in range(90)]
    docs = odd_docs.select("doc_id", "text", "score").union(spark.createDataFrame([(i + 100, t, 0.0) for i, t in enumerate(texts)]))
    target = ["Snow and snow", None, "", "ÄRGER says row"]
    found = target_sampling.resample(
        docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=5, max_words=max_words, buckets=500, seed=7)
    rows = {r["doc_id"]: (r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in found.collect()}
    assert rows == plain_draw([(r["doc_id"], r["text"]) for r in docs.collect()], target, 30, 5, max_words, 500, 7)


def test_repeated_rows_and_rows_without_an_id_are_drawn_for_themselves(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (None, "a b")], "doc_id long, text string")
    found = target_sampling.resample(docs, docs.limit(0), percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in found if r["doc_id"] != 2) == [1, 2, 3]
    assert [r["rank"] for r in found if r["doc_id"] == 2] == [None]


def test_an_empty_corpus_has_no_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_sampling.resample(none, none).collect() == []
