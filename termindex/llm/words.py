"""Words of a column of texts as hashed numpy arrays.

A word is a maximal run of bytes other than the six ASCII blanks (space, tab,
LF, VT, FF, CR). Texts are hashed many at a time straight from Arrow's
buffers, so the cost is a few nanoseconds a byte and no Python string is made.
Hashes are 64-bit polynomials over fixed constants: equal words get equal
hashes in every process and on every retry.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone. Working memory is about 60 times this.
SLICE_BYTES = 1 << 18

_WORD_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = 0xD1342543DE82EF95
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True

#: Byte tables that texts are passed through first: fold A-Z; the same, with ASCII marks turned into blanks.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD_BASE))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            for k, base in enumerate(self.bases):
                steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
                steps[0] = 1
                self.tables[k] = np.cumprod(steps)
        return self.tables


_WORD_POWERS, _RUN_POWERS = _Powers(_WORD_BASE), _Powers(_RUN_BASE)


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of values[start:end] for every range, from one running sum."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words(NamedTuple):
    """Words of consecutive texts; ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words that stays in one text."""
        firsts = np.arange(max(0, len(self.hashes) - length + 1))
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        firsts = firsts[text[firsts] == text[firsts + length - 1]] if len(firsts) else firsts
        return firsts, _ranges(self.hashes, firsts, firsts + length, _RUN_POWERS)


    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``starts[i]:ends[i]`` of the text, as words are hashed."""
        return _ranges(_BYTE_VALUES[self.data], starts, ends, _WORD_POWERS)

    def whole(self) -> np.ndarray:
        """Hash of all words of every text."""
        return _ranges(self.hashes, self.bounds[:-1], self.bounds[1:], _RUN_POWERS)


def hash_words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``, after the byte table ``fold``."""
    if fold is not None:
        data = fold[data]
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = ~_BLANK[data]
    opens, closes = letter[1:-1] & ~letter[:-2], letter[1:-1] & ~letter[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    opens[inner] = letter[1:-1][inner]
    closes[inner - 1] = letter[1:-1][inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = _ranges(_BYTE_VALUES[data], starts, ends, _WORD_POWERS)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices ``(first, last, data, offsets)`` of about SLICE_BYTES.

    Null counts as an empty text. No text is split.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def sliced_words(texts: pa.Array, fold: np.ndarray | None = None) -> Iterator[tuple[int, int, Words]]:
    """Hashed words of a string column, slice by slice: ``(first, last, words)``."""
    for first, last, data, offsets in text_slices(texts):
        yield first, last, hash_words(data, offsets, fold)
