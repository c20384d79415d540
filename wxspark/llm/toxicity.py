"""Toxicity scores by a small recurrent network that reads texts in overlapping windows.

Each word comes in as three numbers: how much more often labelled toxic texts
hold the word itself, and its character runs (their mean and their highest). A
gated recurrent network reads a window of words in both directions, attention
pools its states, and a logistic unit gives the window's score. A text scores as
its highest window. A label says only that some window is toxic, so in training
each text is represented by the window that scores highest at that time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
WINDOW, STEP = 64, 48  # words in a window, and from one window's start to the next
INPUTS, HIDDEN = 3, 8
KEPT_WORDS = 500_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _runs(word: str) -> list[str]:
    """Runs of four characters, the word's ends marked."""
    word = f"^{word}$"
    return [word[i:i + 4] for i in range(max(1, len(word) - 3))]


def _odds(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int, least: int = 3) -> dict[str, float]:
    """Log odds of a text being toxic that holds a feature, by the texts that have it; few texts count little."""
    prior = n_toxic / (n_toxic + n_clean)
    odds = {}
    for key in toxic.keys() | clean.keys():
        a, b = toxic[key], clean[key]
        if a + b >= least:
            odds[key] = float(np.log((a + prior) / (b + 1 - prior) * (1 - prior) / prior))
    return odds


class Network:
    """Two gated recurrent layers (one per direction), attention pooling and a logistic unit."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def made(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"attend": made(2 * HIDDEN), "out": made(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"{way}x": made(INPUTS, 3 * HIDDEN), f"{way}h": made(HIDDEN, 3 * HIDDEN), f"{way}0": np.zeros(3 * HIDDEN, np.float32)}

    def _read(self, way: str, x: np.ndarray, used: np.ndarray, kept: list | None) -> np.ndarray:
        """States by step for inputs x (step, window, input); padded steps keep the state before."""
        wx, wh, w0 = (self.weights[way + k] for k in "xh0")
        n = HIDDEN
        state = np.zeros((x.shape[1], n), np.float32)
        states = np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)):
            a, b = x[t] @ wx + w0, state @ wh
            gates = _sigmoid(a[:, :2 * n] + b[:, :2 * n])
            reset, keep = gates[:, :n], gates[:, n:]
            new = np.tanh(a[:, 2 * n:] + reset * b[:, 2 * n:])
            after = np.where(used[t][:, None], new + keep * (state - new), state)
            if kept is not None:
                kept.append((state, reset, keep, new, b[:, 2 * n:]))
            state = states[t] = after
        return states

    def _pool(self, states: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.where(used, states @ self.weights["attend"], -np.inf)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return _sigmoid(pooled @ self.weights["out"] + self.weights["bias"]), weight, pooled

    def score(self, x: np.ndarray, used: np.ndarray) -> np.ndarray:
        """The score of each window; every window has at least one word."""
        states = np.concatenate([self._read("f", x, used, None), self._read("b", x[::-1], used[::-1], None)[::-1]], 2)
        return self._pool(states, used)[0]

    def gradient(self, x: np.ndarray, used: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss."""
        w, kept = self.weights, {"f": [], "b": []}
        states = np.concatenate([self._read("f", x, used, kept["f"]), self._read("b", x[::-1], used[::-1], kept["b"])[::-1]], 2)
        score, weight, pooled = self._pool(states, used)
        d = (score - label) / len(label)
        grad = {"out": d @ pooled, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * w["out"]
        d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        grad["attend"] = np.einsum("tb,tbh->h", d_weight, states)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * w["attend"]
        n = HIDDEN
        for way, d_way, inputs, on in (("f", d_states[:, :, :n], x, used), ("b", d_states[::-1, :, n:], x[::-1], used[::-1])):
            wh = w[way + "h"]
            gx, gh, g0 = (np.zeros_like(w[way + k]) for k in "xh0")
            later = np.zeros_like(d_way[0])
            for t in range(len(x) - 1, -1, -1):
                before, reset, keep, new, recalled = kept[way][t]
                whole = d_way[t] + later
                changed = np.where(on[t][:, None], whole, 0)
                d_new = changed * (1 - keep) * (1 - new * new)
                d_keep = changed * (before - new) * keep * (1 - keep)
                d_reset = d_new * recalled * reset * (1 - reset)
                from_state = np.concatenate([d_reset, d_keep, d_new * reset], 1)
                to_input = np.concatenate([d_reset, d_keep, d_new], 1)
                gx += inputs[t].T @ to_input
                g0 += to_input.sum(0)
                gh += before.T @ from_state
                later = whole - changed + changed * keep + from_state @ wh.T
            grad |= {way + "x": gx, way + "h": gh, way + "0": g0}
        return grad


@dataclass
class Model:
    """What is learned: odds of words and of character runs, and the network."""

    words: dict[str, float]
    runs: dict[str, float]
    network: Network = field(default_factory=Network)

    def __post_init__(self) -> None:
        self.inputs = _Inputs(self)

    def windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs (step, window, input), which steps are used, and each window's text; texts without words have none."""
        if len(self.inputs) > KEPT_WORDS:
            self.inputs.clear()
        x, used, of_text = [], [], []
        for i, text in enumerate(texts):
            words = WORD.findall(text.lower())
            if not words:
                continue
            values = np.frombuffer(b"".join(map(self.inputs.__getitem__, words)), np.float32).reshape(-1, INPUTS)
            count = 1 + max(0, -(-(len(words) - WINDOW) // STEP))
            place = (np.arange(count) * STEP)[:, None] + np.arange(WINDOW)
            inside = place < len(words)
            x.append(values[np.where(inside, place, 0)] * inside[:, :, None])
            used.append(inside)
            of_text += [i] * count
        if not x:
            return np.zeros((WINDOW, 0, INPUTS), np.float32), np.zeros((WINDOW, 0), bool), np.zeros(0, np.int64)
        return np.concatenate(x).transpose(1, 0, 2), np.concatenate(used).T, np.array(of_text)

    def score(self, texts: list[str]) -> np.ndarray:
        """The highest window's score of each text, 0 without words."""
        x, used, of_text = self.windows(texts)
        scores = np.zeros(len(texts))
        for a in range(0, len(of_text), 4096):
            np.maximum.at(scores, of_text[a:a + 4096], self.network.score(np.ascontiguousarray(x[:, a:a + 4096]), used[:, a:a + 4096]))
        return scores


class _Inputs(dict):
    """The network's packed inputs by word."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> bytes:
        runs = [self.model.runs.get(r, 0.0) for r in _runs(word)]
        value = self[word] = np.array([self.model.words.get(word, 0.0), sum(runs) / len(runs), max(runs)], np.float32).tobytes()
        return value


def train(texts: list[str], toxic: list[bool], rounds: int = 12, seed: int = 7) -> Model | None:
    """Learn from labelled texts: odds from one half, the network from the other; None unless both labels occur in both."""
    label = np.array(toxic, bool)
    first = np.where(label, np.cumsum(label), np.cumsum(~label)) % 2 == 1  # every other text of each label
    if not all((label[part] == kind).any() for part in (first, ~first) for kind in (True, False)):
        return None

    def odds(of) -> dict[str, float]:
        counts = {True: Counter(), False: Counter()}
        for i in np.flatnonzero(first):
            counts[bool(label[i])].update({f for w in set(WORD.findall(texts[i].lower())) for f in of(w)})
        return _odds(counts[True], counts[False], int(label[first].sum()), int((~label[first]).sum()))

    model = Model(odds(lambda w: [w]), odds(_runs), Network(seed))
    part = np.flatnonzero(~first)
    x, used, of_text = model.windows([texts[i] for i in part])
    rng, network = np.random.default_rng(seed), model.network
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square, step = {k: np.zeros_like(v) for k, v in mean.items()}, 0
    scores = x[:, :, 0].max(0)  # to begin with, a text's window with the most telling word
    for _ in range(rounds):
        order = np.lexsort((-scores, of_text))
        top = order[np.unique(of_text[order], return_index=True)[1]]
        yes, no = top[label[part[of_text[top]]]], top[~label[part[of_text[top]]]]
        for _ in range(12):
            batch = np.concatenate([rng.choice(yes, 96), rng.choice(no, 160)])
            grad = network.gradient(x[:, batch], used[:, batch], np.repeat([1.0, 0.0], [96, 160]).astype(np.float32))
            step += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                network.weights[k] -= (0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        scores = np.concatenate([network.score(np.ascontiguousarray(x[:, a:a + 4096]), used[:, a:a + 4096]) for a in range(0, x.shape[1], 4096)])
    return model


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_doc_chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> Model | None:
    """Train on up to ``per_label`` labelled documents of either kind, of up to ``max_doc_chars`` characters each.

    They are picked by a hash of their id. ``labels`` has ``id_col`` and toxic (0 or
    1); other values and nulls are ignored. None if there is too little to learn from.
    """
    known = labels.select(labels[id_col].alias("id"), labels["toxic"].alias("toxic")).where("id is not null and toxic in (0, 1)")
    rows = docs.where((F.length(text_col) > 0) & (F.length(text_col) <= max_doc_chars)).select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    have = rows.select("id").join(known, "id").select("id", "toxic", F.xxhash64(F.col("id").cast("string")).alias("key"))
    picked = [r for kind in (0, 1) for r in have.where(F.col("toxic") == kind).orderBy("key").limit(per_label).collect()]
    if not picked:
        return None
    kinds = {r["id"]: r["toxic"] for r in picked}
    chosen = docs.sparkSession.createDataFrame([(r["id"], r["key"]) for r in picked], have.select("id", "key").schema)
    found = rows.join(F.broadcast(chosen), "id").orderBy("key").collect()  # 2 * per_label texts of limited length
    return train([r["text"] for r in found], [kinds[r["id"]] == 1 for r in found])


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and score (0 to 1) of each whole text, one row per input row.

    Null texts, texts without letters and, without a model, all texts score 0.
    """
    learned = (model.words, model.runs, model.network) if model else None
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value) if shared.value else None
        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                batch = whole.slice(start, 250)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                scores = own.score(texts) if own else np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(convert, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
