"""The comparison of sources against a plain version of its definition."""

import re
from collections import Counter, defaultdict

import pytest

from wxspark.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_audit(docs, min_docs, top):
    groups, holders, langs = defaultdict(Counter), Counter(), defaultdict(Counter)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(LOWER))
        groups[lang, source].update(terms)
        langs[lang].update(terms)
        holders.update((lang, t) for t in set(terms))
    kept = {lang: sorted(t for t in c if holders[lang, t] >= min_docs) for lang, c in langs.items()}

    def shares(count, lang):
        total = sum(count[t] for t in kept[lang]) + 2 * len(kept[lang])
        return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept[lang]}

    def f(p, q):
        return (p - q) ** 2 // (p + q)

    p = {g: shares(c, g[0]) for g, c in groups.items()}
    out = set()
    for (lang, source), own in p.items():
        whole = shares(langs[lang], lang)
        pairs = [(-sum(f(own[t], q[t]) for t in own), other) for (l, other), q in p.items() if l == lang and other != source]
        terms = [(-f(own[t], whole[t]), t) for t in own if groups[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
            out |= {(lang, source, part, item, -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of two languages and nine sources, with nulls, empty texts and a repeated row."""
    words = ["sun", "RAIN", "wind", "Élan", "snow", "漢字", "fog"]
    rows = [(" ".join(words[(i * k) % 7] for k in range(i % 11)) + f" 12 w{i % 3}!", "en" if i % 4 else "fr", f"s{i * i % 9}") for i in range(160)]
    rows += [(None, "en", "s1"), ("", None, "only"), ("sun sun", "en", None), ("sun sun", "en", None), ("rare", "de", "a"), (None, "de", "b")]
    return spark.createDataFrame(rows, "text string, lang string, source string")


@pytest.mark.parametrize("blocks", [(32, 4096), (2, 3)])
def test_same_as_the_definition_however_the_work_is_cut(docs, blocks):
    found = source_divergence.audit(docs.repartition(3), 10, 3, *blocks).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_audit([tuple(r) for r in docs.collect()], 10, 3)


def test_terms_are_handed_on_when_many_are_held(docs, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 5)
    assert {tuple(r) for r in source_divergence.audit(docs, 2, 3).collect()} == plain_audit([tuple(r) for r in docs.collect()], 2, 3)


def test_an_empty_table_has_no_rows(docs):
    assert source_divergence.audit(docs.limit(0)).collect() == []
