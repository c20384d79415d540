"""Encoding text to subword pieces and back, exactly as a merge-type SentencePiece model does.

A merge-type model joins the best-scored neighbouring symbols until none are
left to join. The same result is found here without replaying all merges: take
the longest piece at each position (Aho-Corasick), accept it only if it could
stand beside the piece before it (joining the two pieces' characters anew gives
the same two pieces), and step back where no piece fits, noting the position in
a bitfield so that it is never tried twice.

A text can be cut wherever no piece holds the two characters side by side, as
before each space. So each distinct word is encoded once per worker and reused.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Distinct words, and pairs of pieces, kept per worker; each store starts afresh beyond it. Most words stand in few texts, pairs come back.
KEPT_WORDS = 250_000
KEPT_PAIRS = 300_000


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of a serialized protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, message[at:at + size]
        at += size


class PieceModel:
    """Pieces, scores and kinds of a merge-type model, with its encoder and decoder.

    Only the settings of plain merge models are supported: unchanged characters,
    a space put before the text, all white space kept, unknown characters as bytes.
    """

    def __init__(self, serialized: bytes):
        texts, self.scores, kinds = [], [], []
        for number, value in _fields(serialized):
            if number == 1:
                piece = dict(_fields(value))
                texts.append(piece[1].decode())
                self.scores.append(struct.unpack("<f", piece[2])[0])
                kinds.append(piece.get(3, NORMAL))
            elif number == 3:
                rules = dict(_fields(value))
                if rules.get(2) or not rules.get(3, 1) or rules.get(4, 1) or not rules.get(5, 1):
                    raise ValueError("only models that keep characters and white space as they are")
        if USER_DEFINED in kinds or UNUSED in kinds or kinds.count(BYTE) != 256:
            raise ValueError("only models of plain pieces with all 256 byte pieces")
        self.texts = texts
        self.ids = {t: i for i, t in enumerate(texts) if kinds[i] == NORMAL}
        if any(SPACE in t.lstrip(SPACE) for t in self.ids) or not {c for t in self.ids for c in t} <= self.ids.keys():
            raise ValueError("a piece spans words, or one of its characters is no piece")
        self.begin, self.end = texts.index("<s>"), texts.index("</s>")
        self.byte_ids = {int(t[3:5], 16): i for i, t in enumerate(texts) if kinds[i] == BYTE}
        as_bytes = {i: bytes([b]) for b, i in self.byte_ids.items()}
        as_bytes |= {i: b"" if kinds[i] == CONTROL else " ⁇ ".encode() for i in range(len(texts)) if kinds[i] in (CONTROL, UNKNOWN)}
        self.output = [as_bytes.get(i, t.replace(SPACE, " ").encode()) for i, t in enumerate(texts)]
        self.sizes = [len(t) for t in texts]
        self.neighbours = {t[i:i + 2] for t in self.ids for i in range(len(t) - 1)}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, (len(text) - 1, i))
        self.automaton.make_automaton()
        self.shorter: dict[int, int] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = _Words(self)

    def merge(self, text: str) -> list[int]:
        """The piece ids of ``text``, all of whose characters are pieces, by joining the best pair at a time."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                joined = self.ids.get(parts[i] + parts[i + 1])
                if joined is not None and (best is None or self.scores[joined] > best):
                    best, at = self.scores[joined], i
            if at < 0:
                return [self.ids[p] for p in parts]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, before: int, piece: int) -> bool:
        """Whether ``piece`` can follow ``before`` (-1: nothing), found by merging them anew."""
        if before < 0:
            fit = self.merge(self.texts[piece]) == [piece]
        else:
            fit = self.merge(self.texts[before] + self.texts[piece]) == [before, piece]
        self.pairs[before, piece] = fit
        return fit

    def _next_shorter(self, piece: int) -> int:
        """The longest piece that begins ``piece`` and is shorter, or -1."""
        found = self.shorter.get(piece)
        if found is None:
            text = self.texts[piece]
            found = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
            self.shorter[piece] = found
        return found

    def encode_part(self, text: str) -> list[int]:
        """The ids of a text without safe places to cut it."""
        if len(text) == 1:
            piece = self.ids.get(text)
            return [self.byte_ids[b] for b in text.encode()] if piece is None else [piece]
        longest = [-1] * len(text)
        for last, (back, piece) in self.automaton.iter(text):  # longer pieces with the same start come later
            longest[last - back] = piece
        return self._backtrack(longest)

    def cut(self, text: str) -> list[str]:
        """``text`` in parts that no piece joins; a character that is no piece stands alone."""
        neighbours, parts, start = self.neighbours, [], 0
        for i in range(1, len(text)):
            if text[i - 1:i + 1] not in neighbours:
                parts.append(text[start:i])
                start = i
        return [*parts, text[start:]]

    def _backtrack(self, longest: list[int]) -> list[int]:
        size, at, failed = len(longest), 0, bytearray(len(longest) // 8 + 1)
        sizes, pairs = self.sizes, self.pairs
        ids: list[int] = []
        piece, before = longest[0], -1
        while at < size:
            while piece >= 0:
                end = at + sizes[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    fit = pairs.get((before, piece))
                    if self._fit(before, piece) if fit is None else fit:
                        break
                piece = self._next_shorter(piece)
            if piece >= 0:
                ids.append(piece)
                before, at = piece, end
                piece = longest[at] if at < size else -1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = ids.pop()
                before = ids[-1] if ids else -1
                at -= sizes[piece]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` with the begin and end ids, as little-endian unsigned 32-bit integers."""
        for kept, most in ((self.words, KEPT_WORDS), (self.words.others, KEPT_WORDS), (self.pairs, KEPT_PAIRS)):
            if len(kept) > most:
                kept.clear()
        body = b""
        if text:
            text = SPACE + text.replace(" ", SPACE)
            if SPACE * 2 in text:
                units = [u[1:] for u in UNIT.findall(text)]
            else:
                units = text[1:].split(SPACE)
            body = b"".join(map(self.words.__getitem__, units))
        return struct.pack("<I", self.begin) + body + struct.pack("<I", self.end)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.output.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text[text[:1] == b" ":].decode(errors="replace")


class _Words(dict):
    """Packed ids by word, the space before it left out; ``others`` has parts without a space before them."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.others: dict[str, bytes] = {}

    def pack(self, part: str) -> bytes:
        ids = self.model.encode_part(part)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        first, *rest = self.model.cut(SPACE + word)
        if not rest:
            packed = self.pack(first)
        else:
            packed = self[first[1:]]
            for part in rest:
                if part not in self.others:
                    self.others[part] = self.pack(part)
                packed += self.others[part]
        self[word] = packed
        return packed


_loaded: dict[int, PieceModel] = {}


def _model(serialized: bytes) -> PieceModel:
    """One model per worker process, kept between tasks."""
    key = hash(serialized)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceModel(serialized)
    return _loaded[key]


def encode_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text and decode the ids again: ``id_col``, ids (packed uint32), decoded.

    One row per input row. A null text counts as empty and gives the begin and
    end ids only. Other columns of ``docs`` are ignored. The model is read once,
    on the driver, and sent to the executors (it is under 1 MB).
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = [pieces.encode(t or "") for t in batch.column(1).to_pylist()]
                decoded = [pieces.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])
                del ids, decoded
                pa.default_memory_pool().release_unused()

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(convert, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)
