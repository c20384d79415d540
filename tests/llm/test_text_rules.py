"""Quality rules and license scans against plain counts."""

import re

from wxspark.llm import licenses, quality


def test_measures_equal_plain_counts(odd_docs):
    judged = quality.judge(odd_docs).collect()
    assert len(judged) == odd_docs.count()
    for row in judged:
        text = row.doc.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_texts_unlike_their_language_are_dropped(spark):
    good = " ".join(f"the{'abcdefghij'[i % 10]}{'klmnop'[i % 6]} of word{chr(97 + i % 26)}{chr(97 + i % 7)}" for i in range(90))
    odd = " ".join(f"#{i}$%&*" for i in range(90))
    docs = spark.createDataFrame([(i, good, "en") for i in range(20)] + [(99, odd, "en")], "doc_id long, text string, lang string")
    assert {r.doc.doc_id for r in quality.judge(docs).where("not kept").collect()} == {99}


def test_long_texts_almost_without_common_words_are_dropped(spark):
    names = [f"{a}{b}o{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    good = " ".join(f"the {a} of {b} is" for a, b in zip(names[::2], names[1::2]))
    scraps = " ".join(["the", *names, "of", *(n + "a" for n in names)])  # made up: words without sentences
    docs = spark.createDataFrame([(i, good, "en") for i in range(20)] + [(99, scraps, "en")], "doc_id long, text string, lang string")
    assert {r.doc.doc_id for r in quality.judge(docs).where("not kept").collect()} == {99}


def test_good_texts_of_rare_languages_are_kept(spark):
    # Made-up prose, one text for each of two languages beside many English ones.
    italian = """La mattina presto il mercato del paese si riempie di gente che viene dalle colline con la frutta e il pane.
        Mia nonna comprava sempre le pesche da un vecchio contadino, perché diceva che erano le più dolci della valle. Poi tornavamo a casa
        lungo il fiume, e lei mi raccontava di quando era giovane e il ponte non c'era ancora."""
    polish = """Wczesnym rankiem wyszliśmy z domu, żeby zdążyć na pierwszy pociąg do Krakowa. Na peronie było zimno i prawie pusto,
        tylko stary kolejarz pił herbatę z termosu i patrzył na tory. Kiedy pociąg wreszcie przyjechał, znaleźliśmy miejsca przy oknie
        i przez całą drogę oglądaliśmy pola, które powoli budziły się w słońcu, oraz małe wioski za lasem."""
    english = "The road to the village was long and the rain had made it soft, so that we walked in the grass beside it for most of the way. " * 2
    english += "It is said that a man of the old mill still waits for the river to turn, and on quiet nights he can be heard at the wheel."
    docs = spark.createDataFrame([(i, english, "en") for i in range(20)] + [(50, italian, "it"), (51, polish, "pl"), (52, english, None)], "doc_id long, text string, lang string")
    judged = {r.doc.doc_id: r for r in quality.judge(docs, limits=quality.Limits(max_repeat_percent=100)).collect()}
    assert judged[50].kept and judged[51].kept and judged[52].kept
    assert judged[50].word_distance < 0.01


def test_without_any_known_language_only_the_base_rules_count(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)), None), (2, "too short", None), (3, None, None)], "doc_id long, text string, lang string")
    assert {r.doc.doc_id: (r.kept, r.word_distance) for r in quality.judge(docs).collect()} == {1: (True, None), 2: (False, None), 3: (False, None)}
    assert quality.judge(docs.limit(0)).count() == 0


def test_license_names_and_texts(spark):
    quoted = licenses.TEXTS["mit"].split()
    del quoted[9]  # a word is missing
    texts = ["MIT license. Under the Apache-License, apache license", "cc_by; CC by", "mit x license", " ".join(quoted), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.label_documents(docs).collect()}
    assert found == {
        0: (8, 3, 0, 6, "apache,mit", "apache,mit"), 1: (4, 2, 0, 2, "cc-by", "cc-by"), 2: (3, 0, None, None, "", ""),
        3: (len(quoted), 0, None, None, "", "mit"), 4: (0, 0, None, None, "", ""), 5: (0, 0, None, None, "", "")}
