"""Near duplicates, repeated passages and benchmark leaks on made-up texts."""

import random
import re

from wxspark.llm import benchmark_leaks, repeats, set_join


def words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def test_groups_equal_those_of_all_pairs(spark, odd_docs):
    rng = random.Random(3)
    base = words(rng, 120)
    texts = [r.text for r in odd_docs.collect()]
    for _ in range(60):
        edited = base[:]
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(120)] = rng.choice(words(rng, 1))
        texts.append(" ".join(edited))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        k = min(3, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(docs, 3, 90).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert set_join.similar_groups(docs.limit(0)).count() == 0


def test_repeated_passage_inside_other_lines_is_cut(spark, odd_docs):
    rng = random.Random(4)
    passage = " ".join(words(rng, 70))
    texts = [" ".join(words(rng, 30)) + " " + passage + " " + " ".join(words(rng, 30)) for _ in range(3)] + [" ".join(words(rng, 90)), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = repeats.find_repeats(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(1, 0), (2, 0)}
    assert all(texts[r.doc_id][r.begin:r.end] in passage and r.words >= 30 for r in found)
    left = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    assert [left[i] for i in (0, 3, 4)] == [texts[i] for i in (0, 3, 4)] and len(left[1]) < len(texts[1]) - 150
    assert repeats.remove_repeats(odd_docs).columns == odd_docs.columns


def test_every_passage_of_forty_words_is_cut_from_its_first_to_its_last_word(spark):
    rng = random.Random(7)
    passages = [" ".join(words(rng, 40)) for _ in range(300)]
    texts = [" ".join([*words(rng, 20), p, *words(rng, 20)]) for p in passages * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: texts[r.doc_id][r.begin:r.end] for r in repeats.find_repeats(docs).collect()}
    assert found == {300 + i: p for i, p in enumerate(passages)}


def test_short_lines_stay_only_where_they_stand_first(spark):
    texts = ["Read more\nsome first text here", "other words\nread  more\nlast words", "we read more\nRead more", "x\ny\nx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    assert left == {0: texts[0], 1: "other words\n\nlast words", 2: "we read more\n", 3: "x\ny\n"}


def test_edited_items_are_found_and_other_texts_are_not(spark, odd_docs):
    rng = random.Random(5)
    items = [words(rng, 40) for _ in range(5)]
    edited = items[1][:]
    edited[7], edited[20] = "changed", "words"
    del edited[30]
    texts = [" ".join(words(rng, 50) + edited + words(rng, 50)), "X " + " ".join(items[2]).upper() + ".", " ".join(words(rng, 200)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(0, 1), (1, 2)} and found[1, 2].score == 1 and 0.8 < found[0, 1].score < 1
    assert texts[0][found[0, 1].begin:found[0, 1].end] == " ".join(edited)
    assert benchmark_leaks.find_leaks(odd_docs, benchmark.limit(0)).count() == 0


def test_item_with_every_fifth_word_changed_is_found_beside_exact_copies(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in (20, 40, 60)]
    edited = [[w if i % 5 != 4 else "changed" for i, w in enumerate(item)] for item in items]
    texts = [" ".join(words(rng, 80) + item + words(rng, 300) + item + words(rng, 9)) for item in edited] + [" ".join(item) for item in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect())
    assert found == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 2), (2, 2), (3, 0), (4, 1), (5, 2)]


def test_frequent_lines_are_dealt_to_many_tasks(spark, monkeypatch):
    rows = spark.createDataFrame([(i, f"Line {i} alone\nThe same line in all\n{i // 2} in two") for i in range(40)], "doc_id long, text string")

    def found():
        return sorted(tuple(r) for r in repeats.find_repeats(rows).collect())

    whole = found()
    monkeypatch.setattr(repeats, "FREQUENT", 1_000_000)
    assert whole == found() and len(whole) == 39  # the last two lines of a document touch


def test_units_that_occur_once_are_left_out_before_the_join(spark):
    texts = [f"The same line in all\n{' '.join(words(random.Random(i), 60))}" for i in range(30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    units = repeats._units(rows)
    again = units.groupBy("digest").count().where("count > 1")
    marked = sorted(tuple(r) for r in repeats._units(rows, repeats._marks(again)).collect())
    assert marked == sorted(tuple(r) for r in units.join(again, "digest").select(*units.columns).collect())
    assert 60 == len(marked) < units.count()
