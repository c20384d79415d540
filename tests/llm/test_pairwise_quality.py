"""Quality scores: measures against plain counts, and documents that were not learned from."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wxspark.llm import pairwise_quality as quality


def test_measures_of_a_text():
    text = "The Sun rose.\nthe sun rose.\n\nthe sun rose. 42 ###\nÉté"
    row = dict(zip(quality.MEASURES, quality.measure(pa.array([None, text, " \n"]))[1]))
    words = text.split()
    chars = [c for w in words for c in w]
    sizes = [len(w) for w in words]
    assert np.isclose(row["length"], np.log1p(len(words)))
    assert np.isclose(row["word_length"], np.mean(sizes)) and np.isclose(row["word_spread"], np.std(sizes))
    assert np.isclose(row["line_length"], np.log1p(len(words) / 4))
    assert np.isclose(row["distinct_words"], np.log(len({w.lower() for w in words}) + 1) / np.log(len(words) + 1))
    runs = [tuple(w.lower() for w in words[i:i + 3]) for i in range(len(words) - 2)]
    assert np.isclose(row["repeated_runs"], 1 - len(set(runs)) / len(runs))
    assert np.isclose(row["repeated_lines"], 1 / 4)
    assert np.isclose(row["upper"], 2 / len(chars)) and np.isclose(row["digit"], 2 / len(chars))
    assert np.isclose(row["other_mark"], 3 / len(chars)) and np.isclose(row["beyond_ascii"], 2 / len(chars))


def test_a_text_measures_the_same_in_any_batch():
    texts = ["a b c a b c", "", "One.\nOne.", "x" * 300_000, None, "ß 漢字 😀"]
    together = quality.measure(pa.array(texts).slice(1))
    assert np.array_equal(together, np.concatenate([quality.measure(pa.array([t], pa.string())) for t in texts[1:]]))
    assert quality.measure(pa.array([], pa.string())).shape == (0, len(quality.MEASURES))


def _made_up(spark):
    """Made-up texts: good ones are sentences, poor ones are word scraps with signs."""
    rng = random.Random(3)
    words = "the a sun rain falls over hills rivers and we walk home in time for tea".split()
    rows = []
    for i in range(400):
        picked = [rng.choice(words) for _ in range(rng.randint(5, 80))]
        good = i % 4 > 0
        rows.append((i, " ".join(picked).capitalize() + "." if good else "".join(w[:3] + rng.choice(["*** ", "| ", "## "]) for w in picked), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_documents_that_were_not_learned_from(spark):
    docs = _made_up(spark)
    model = quality.learn(docs.drop("quality"), docs.where("doc_id % 5 > 0").select("doc_id", "quality"))
    found = quality.score(docs.where("doc_id % 5 = 0"), model, 0.3).join(docs, "doc_id").collect()
    assert sum((r["score"] >= 0.3) == (r["quality"] == 1) for r in found) >= 0.97 * len(found)


def test_all_pairs_of_labelled_documents_count(spark):
    docs = _made_up(spark)
    model = quality.learn(docs.drop("quality"), docs.select("doc_id", "quality"))
    rows = docs.collect()
    x, good = quality.measure(pa.array([r["text"] for r in rows])), np.array([r["quality"] == 1 for r in rows])
    assert np.allclose(model.mean, x.mean(0)) and np.allclose(model.spread, np.maximum(x.std(0), 1e-9))
    x = np.clip((x - model.mean) / model.spread, -quality.FARTHEST, quality.FARTHEST)
    apart = (x[good][:, None] - x[~good][None]).reshape(-1, x.shape[1])  # each good document against each poor one
    odds = np.exp(-apart @ model.weight)
    assert np.allclose(odds @ apart / len(odds), 1e-3 * model.weight, atol=1e-5)  # no other weights make the odds smaller
    assert np.isclose((x @ model.weight < model.cut).mean(), (~good).mean(), atol=2 / len(rows))


def test_odd_rows(spark, odd_docs):
    docs = _made_up(spark)
    labels = docs.select("doc_id", "quality")
    odd = labels.unionByName(labels.limit(3)).unionByName(spark.createDataFrame([(None, 1), (1, 0), (2, None), (3, 7)], labels.schema))
    model = quality.learn(docs, odd)
    scores = {r["doc_id"]: r["score"] for r in quality.score(odd_docs, model).collect()}
    assert len(scores) == odd_docs.count() and scores[0] == scores[1] == scores[2] == 0 and all(0 <= s <= 1 for s in scores.values())
    assert quality.learn(docs, labels.where("quality = 1")) is None and quality.learn(docs.limit(0), labels) is None
    assert quality.score(docs, None).agg(F.max("score")).first()[0] == 0
