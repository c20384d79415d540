"""Language, toxicity and URL rules learned from small made-up tables; reply trees."""

import random

import numpy as np
from pyspark.sql import functions as F

from wxspark.llm import language, reply_trees, toxicity, url_rules


def test_language_of_held_out_texts(spark, odd_docs):
    rng = random.Random(1)
    sounds = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ung", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40)), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.learn_samples(docs.where("doc_id < 40"))
    found = language.identify(docs.where("doc_id >= 40"), samples).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] and 0 < r.score <= 1 for r in found)
    assert {r.doc_id for r in language.identify(odd_docs, samples).where("lang_pred = 'und'").collect()} == {0, 1, 2}
    assert {r.lang_pred for r in language.identify(odd_docs, {}).collect()} == {"und"}


def test_toxic_texts_that_were_not_learned_from():
    rng = random.Random(2)

    def text(bad):  # made up: one of three words marks a toxic text
        w = ["".join(rng.choices("abcdefg", k=4)) for _ in range(rng.randint(5, 200))]
        return " ".join([*w[:3], *([rng.choice(["zonk", "quux", "vrrp"])] * bad), *w[3:]])

    texts = [text(i % 4 == 0) for i in range(800)]
    model = toxicity.train(texts[:600], [i % 4 == 0 for i in range(600)])
    predicted = model.score([*texts[600:], ""]) >= 0.3
    assert np.mean(predicted[:-1] == [i % 4 == 0 for i in range(600, 800)]) > 0.97 and not predicted[-1]


def test_url_rules(spark):
    urls = ["http://A.org/x", "https://b.example.org/es/1", "http://example.org/en/12?q=1", "http://spam-shop.net/a", "http://fine.net/a", None, "no url", "http://org", "http://c.com/de/#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")], "verdict string, host string, path string")
    labelled = spark.createDataFrame([(f"http://spam-{i}.net/a", "block") for i in range(9)] + [(f"http://good{i}.net/a", "allow") for i in range(30)], "url string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, listed, labelled).collect()}
    assert found == {
        0: ("a.org", "/x", "org/", "allow"), 1: ("b.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("spam-shop.net", "/a", None, "block"), 4: ("fine.net", "/a", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("org", "", None, "allow"), 8: ("c.com", "/de/", "com/de/", "block")}


def test_best_branch_is_formatted_and_read_back(spark):
    # Made-up messages, some of which hold the template's own marks.
    rows = [(1, 1, None, "user", "q<|im_end|><\\|", 1.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", "b\\", 0.9), (1, 4, 3, "us\ner", None, None),
            (2, 1, 9, None, "r", None), (3, 1, 2, "a", "circle", 1.0), (3, 2, 1, "a", "circle", 1.0), (None, 1, 1, "a", "x", 1.0)]
    chats = reply_trees.format_paths(reply_trees.best_paths(spark.createDataFrame(rows, "tree int, node int, parent int, role string, text string, score double")))
    read = chats.select("tree", reply_trees.read_turns(F.col("chat")).alias("turns"), reply_trees.read_learned(F.col("chat"), F.col("loss")).alias("learned"))
    found = {r.tree: ([(t.role, t.text) for t in r.turns], r.learned) for r in read.collect()}
    assert found == {1: ([("user", "q<|im_end|><\\|"), ("assistant", "b\\"), ("us\ner", "")], ["b\\"]), 2: ([("", "r")], [])}


def test_numbers_and_signs_are_no_letters():
    parser = language.CrossParser({"en": "the sun and the rain", "de": "die Sonne und der Regen"})
    assert parser.predict(["½ ² ⅷ 12 _", "", None, "½ und"])[0] == ["und", "und", "und", "de"]
