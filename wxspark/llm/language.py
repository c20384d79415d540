"""Language identification by cross-parsing entropy.

A text is cut into the longest phrases that also occur in a sample of a
language, one after the other; the language that needs the fewest phrases per
character wins. A suffix automaton of each sample finds the phrases. Texts are
walked side by side, one character of thousands of pieces of text at a time, so
the work is done by array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters of text that are parsed as one piece; a phrase ends at its end.
PIECE = 512
ENDS = np.int32(1 << 30)


def learn_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 64, max_doc_chars: int = 20_000) -> dict[str, str]:
    """Sample text by language: up to ``docs_per_language`` whole documents of up to ``max_doc_chars`` characters each.

    Documents are dealt to that many groups by a hash of their id, and one is
    taken from each group, so the sample does not depend on how the table is
    stored. Rows with a null text or language and texts without a letter are left out.
    """
    key = F.xxhash64(docs[id_col].cast("string"))
    rows = docs.select(docs[lang_col].alias("lang"), key.alias("key"), docs[text_col].alias("text")).where(
        F.col("lang").isNotNull() & (F.length("text") <= max_doc_chars) & F.col("text").rlike(r"\p{L}"))
    picked = rows.groupBy("lang", F.pmod("key", F.lit(docs_per_language)).alias("group")).agg(F.min("key").alias("key"))
    keys = [r["key"] for r in picked.collect()]  # docs_per_language for each language
    texts: dict[str, dict[int, str]] = {}
    for r in rows.where(F.col("key").isin(keys)).collect() if keys else []:
        texts.setdefault(r["lang"], {})[r["key"]] = r["text"]
    return {lang: "\n".join(t for _, t in sorted(by_key.items())) for lang, by_key in sorted(texts.items())}


class CrossParser:
    """Counts the phrases of texts in each language's sample."""

    def __init__(self, samples: dict[str, str], sample_chars: int = 60_000):
        """Every language is heard at equal length, so that phrase counts compare."""
        self.languages = sorted(samples)
        size = min([sample_chars, *(len(s) for s in samples.values())])
        cut = {lang: samples[lang][:size].lower() for lang in self.languages}
        chars = sorted({c for s in cut.values() for c in s if c.isalpha()})
        #: Symbols: 0 pads, 1 is white space and all else that is no known letter.
        self.symbol = np.ones(0x110000, np.uint8 if len(chars) < 250 else np.uint16)
        for i, c in enumerate(chars):
            self.symbol[ord(c)] = i + 2
        self.width = len(chars) + 2
        tables, self.roots = [], []
        for lang in self.languages:
            table = self._automaton(self.symbols(cut[lang]).tolist())
            offset = sum(len(t) for t in tables)
            # Where no phrase goes on, one ends and the next begins with this character.
            begins = np.where(table[0] >= 0, table[0], 0) + offset
            table = np.where(table >= 0, table + offset, begins | ENDS)
            table[:, 0] = np.arange(len(table)) + offset
            self.roots.append(offset)
            tables.append(table.astype(np.int32))
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def symbols(self, text: str) -> np.ndarray:
        return self.symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def _automaton(self, text: list[int]) -> np.ndarray:
        """The suffix automaton's next state by state and symbol, or -1."""
        steps: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for symbol in text:
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and symbol not in steps[at]:
                steps[at][symbol] = new
                at = link[at]
            if at >= 0:
                to = steps[at][symbol]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(steps)
                    steps.append(dict(steps[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    link[to] = link[new] = copy
                    while at >= 0 and steps[at].get(symbol) == to:
                        steps[at][symbol] = copy
                        at = link[at]
            last = new
        table = np.full((len(steps), self.width), -1, np.int64)
        for state, by_symbol in enumerate(steps):
            table[state, list(by_symbol)] = list(by_symbol.values())
        return table

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per character, by text and language."""
        symbols = [self.symbols(t.lower()) for t in texts]
        pieces = np.array([-(-len(s) // PIECE) for s in symbols], np.int64)
        of_text = np.repeat(np.arange(len(texts)), pieces)
        grid = np.zeros((len(of_text), PIECE), self.symbol.dtype)
        first = 0
        for s, n in zip(symbols, pieces):
            grid[first:first + n].reshape(-1)[:len(s)] = s
            first += n
        steps = np.ascontiguousarray(grid.T)
        state = np.repeat(np.array(self.roots, np.int64)[:, None], len(of_text), 1)
        count = np.ones(state.shape, np.int32)
        for symbol in steps:
            to = self.table.take(state * self.width + symbol)
            count += to >= ENDS
            state = (to & (ENDS - 1)).astype(np.int64)
        total = np.zeros((len(self.languages), len(texts)))
        for i, row in enumerate(count):
            total[i] = np.bincount(of_text, row, len(texts))
        return (total / np.maximum([len(s) for s in symbols], 1)).T

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text, and by what share it beats the next one."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            rate = self.phrases([texts[i] for i in known])
            order = np.argsort(rate, axis=1, kind="stable")
            for i, row, by in zip(known, rate, order):
                names[i] = self.languages[by[0]]
                scores[i] = float(1 - row[by[0]] / row[by[1]]) if len(by) > 1 else 1.0
        return names, scores


_built: dict[int, CrossParser] = {}


def identify(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text", und: str = UNKNOWN) -> DataFrame:
    """The language of each whole text: ``id_col``, lang_pred, score; one row per input row.

    ``und`` and score 0 where the text is null or has no letter, or no samples
    are given. Of languages that need equally many phrases the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(shared.value.items()))
        if key not in _built:
            _built.clear()
            _built[key] = CrossParser(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                names, scores = _built[key].predict(batch.column(1).to_pylist())
                names = [und if n == UNKNOWN else n for n in names]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(convert, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.crc32(doc_id.cast("string")) % folds == fold
