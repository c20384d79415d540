"""License scans against plain searches, and spans that only look like a license text."""

import re
from itertools import combinations

from wxspark.llm import licenses


def test_names_equal_a_plain_search(spark, odd_docs):
    made = ["The Apache License, or the MIT-license; apache license", "cc by cc by", "mit\n\nLICENSE gnu general public license", "gnu general public", "x cc by" * 3]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(made)], "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = licenses.label_documents(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        found = [(i, label) for name, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
        starts = [i for i, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))


def test_longest_pick_in_order_equals_trying_all():
    for places in ([], [3], [3, 2, 1], [1, 1, 2], [5, 1, 6, 2, 3, 3, 9, 4], [2, 0, 1, 3, 1]):
        picks = [p for n in range(len(places) + 1) for p in combinations(places, n) if all(a < b for a, b in zip(p, p[1:]))]
        assert licenses.longest_in_order(places) == max(map(len, picks))


def test_a_text_counts_only_in_the_order_of_its_template(spark):
    text = licenses.TEXTS["bsd"].split()
    edited = text[:8] + ["clearly"] + text[8:14] + text[15:]  # one word put in, one left out
    pairs = [text[i:i + 2] for i in range(0, len(text) - 1, 2)]
    shuffled = [w for pair in reversed(pairs) for w in pair]  # made up: the same word pairs, back to front
    repeated = text[:5] * 5  # made up: one quarter of the text, over and over
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([text, edited, shuffled, repeated, ["so", *text, "and", "then"] * 2])], "doc_id long, text string")
    spans = licenses.scan(docs).where("not exact").collect()
    found = sorted((r.doc_id, r.label, r.first_word, r.last_word) for r in spans)
    n = len(text)
    assert found == [(0, "bsd", 0, n - 1), (1, "bsd", 0, n - 1), (4, "bsd", 1, n), (4, "bsd", n + 4, 2 * n + 3)]
    assert max(r.share for r in spans) == 1.0 and {r.share for r in spans if r.doc_id == 1} == {(n - 1 - 3) / (n - 1)}
