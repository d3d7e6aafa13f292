"""Words, lines and hashes of many texts at once, as numpy arrays over UTF-8 bytes.

A batch of texts is laid end to end as bytes.  One running polynomial sum over
the batch then gives the hash of any span (word, line, byte window) by
subtraction, so no Python loop runs over words or characters.  Null texts count
as empty.  Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 19
_MASK = (1 << 64) - 1


def byte_class(members: str | bytes) -> np.ndarray:
    """True for each byte value that belongs to the class."""
    out = np.zeros(256, dtype=bool)
    out[list(members.encode() if isinstance(members, str) else members)] = True
    return out


#: Words end at a space or at one of the control characters tab to carriage return.
SPACED_WORDS = ~byte_class(b" \t\n\v\f\r")
#: Lower-case words of digits, letters and everything beyond ASCII.
PLAIN_WORDS = byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=1)
def _powers(capacity: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(capacity, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions 0 to ``size``."""
    return _powers(max(2 * SLICE_BYTES, 1 << size.bit_length()))


@dataclass
class Words:
    """Where words begin and end, which text they are in, and their hashes."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    #: number of the first word of each text, and the total at the end
    first: np.ndarray


class Texts:
    """A run of texts as one byte array; text ``i`` is ``data[starts[i]:starts[i + 1]]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts = data, starts
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lowered(self) -> Texts:
        """The texts with A to Z in lower case."""
        return Texts(LOWER[self.data], self.starts)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each ``begin`` to its ``end``."""
        up, down = powers(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(CODES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[begin]) * down[begin])

    def words(self, letters: np.ndarray) -> Words:
        """Maximal runs of bytes of the class ``letters`` within a text."""
        inside = letters[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.starts[(self.starts > 0) & (self.starts < len(self.data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        bounds = np.searchsorted(begin, self.starts)
        text = np.repeat(np.arange(len(self)), np.diff(bounds))
        return Words(begin, end, text, self.hashes(begin, end), bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text of every line; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        begin = np.sort(np.concatenate([self.starts[:-1], breaks + 1]))
        end = np.sort(np.concatenate([breaks, self.starts[1:]]))
        counts = np.diff(np.searchsorted(breaks, self.starts)) + 1
        return begin, end, np.repeat(np.arange(len(self)), counts)


def of_column(column: pa.Array) -> Texts:
    """The texts of a string column."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Rows ``low`` to ``high`` and their texts, about ``size`` bytes at a time.

    Bounds the memory of whatever works on a slice; a longer text is a slice
    of its own.
    """
    texts = of_column(column)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(texts.starts, texts.starts[low] + size, "right")) - 1
        high = min(max(high, low + 1), len(texts))
        begin, end = texts.starts[low], texts.starts[high]
        yield low, high, Texts(texts.data[begin:end], texts.starts[low : high + 1] - begin)
        low = high


def shingles(words: Words, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Number of the first word and hash of every window of ``size`` words in a text.

    With ``short``, a text of fewer words (but not none) has all of them as one
    window.
    """
    count = len(words.hash)
    place = np.arange(count)
    room = words.first[words.text + 1] - place if count else place
    total = np.zeros(count, dtype=np.uint64)
    factor = 1
    for step in range(size):
        inside = room > step
        total[inside] += words.hash[place[inside] + step] * np.uint64(factor)
        factor = factor * BASE & _MASK
    whole = room >= size
    if short:
        whole |= place == words.first[words.text] if count else whole
    at = np.flatnonzero(whole)
    return at, mix(total[at])


def within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that also tell the texts of a slice apart."""
    return hashes ^ mix(text.astype(np.uint64) + np.uint64(BASE))
