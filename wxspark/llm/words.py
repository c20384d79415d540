"""Words of whole batches of texts as 64-bit hashes, by array operations on the UTF-8 bytes.

The texts of an Arrow batch lie one behind the other in memory. They are read
there as they are, so no string is made for a word. A word's hash is the sum of a
random number per byte, weighted by the byte's place in the word; equal words
have equal hashes everywhere. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are read at once; a longer text is read whole.
BLOCK = 1 << 18
BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20240607).integers(1, 1 << 64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_MARK = np.ones(256, bool)  # white space and all other ASCII characters but letters and digits
_MARK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE from 0 to n - 1, and of its inverse (both modulo 2**64)."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of rows ``first`` up to ``first + len(row) - 1`` of a batch."""

    first: int
    row: np.ndarray  # where each row's words begin in the arrays below; one more at the end
    hash: np.ndarray
    start: np.ndarray  # character where each word begins, counted in its text from 0
    end: np.ndarray
    newline: np.ndarray  # whether a line ends between the word before and this one, or a text begins


def split_words(texts: pa.Array, marks: bool = True) -> Iterator[Words]:
    """The words ``[^\\x20\\x09-\\x0D]+`` of each text, in blocks of rows; null texts have none.

    Without ``marks``, ASCII punctuation separates words too.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        at = offsets[first:last + 1] - offsets[first]
        block = data[offsets[first]:offsets[last]]
        yield _split(first, at, block, _BLANK if marks else _MARK)
        first = last


def _split(first: int, at: np.ndarray, block: np.ndarray, blank: np.ndarray) -> Words:
    size = len(block)
    inside = ~blank[block]
    after = np.zeros(size + 1, bool)  # whether the byte before belongs to the same word
    after[1:] = inside
    after[at] = False
    starts = np.flatnonzero(inside & ~after[:size])
    goes_on = np.zeros(size, bool)
    goes_on[:-1] = inside[1:] & after[1:size]
    ends = np.flatnonzero(inside & ~goes_on) + 1
    power, inverse = _powers_of_base(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[block] * power[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    row = np.searchsorted(starts, at)
    lines = np.zeros(size + 1, np.int64)
    np.cumsum(block == 10, out=lines[1:])
    newline = np.ones(len(starts), bool)
    newline[1:] = lines[starts[1:]] > lines[starts[:-1]]
    newline[row[:-1][row[:-1] < len(starts)]] = True
    chars = np.zeros(size + 1, np.int64)  # characters before each byte
    np.cumsum((block & 0xC0) != 0x80, out=chars[1:])
    base = np.repeat(chars[at[:-1]], np.diff(row))
    return Words(first, row, hashes, chars[starts] - base, chars[ends] - base, newline)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` neighbouring words; of all words as one where there are fewer, none without words."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + hashes[i:i + count]
    return mix(total)
