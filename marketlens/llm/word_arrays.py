"""Words of many texts at once, as flat NumPy arrays inside a task.

A batch of texts is one byte array with row offsets.  Words are runs of bytes
other than the ASCII white space characters, so multi-byte characters never
split.  Each word gets a 64-bit hash; sequences of words are hashed from those.
All work is linear in the batch, and a batch is cut into pieces of bounded size
(a single longer text makes a piece of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 500_000
SHINGLE_WORDS = 5

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_UPPER = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_RANDOM = np.random.Generator(np.random.PCG64(20240501))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = np.where(_UPPER, np.roll(_BYTE_VALUES, -32), _BYTE_VALUES)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of the rows of one piece: byte spans, hashes, and each row's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row_first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.row_first) - 1), np.diff(self.row_first))


def text_pieces(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, bytes and row offsets of consecutive pieces of a string column (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (slice(first, last), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
                separators: np.ndarray = SPACE) -> Words:
    """Words of each row; ``fold_case`` hashes A-Z as a-z, ``separators`` marks the bytes between words."""
    inside = ~separators[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, span_hashes(data[inside], end - start, fold_case),
                 np.searchsorted(start, offsets))


def row_sums(values: np.ndarray, row_first: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, given each row's first value."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[row_first[1:]] - sums[row_first[:-1]]


def repeated(keys: np.ndarray, rows: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Marks the keys that occur more than once in their row; ``later_only`` leaves out the first of each."""
    order = np.lexsort((keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    marks = np.zeros(len(keys), bool)
    marks[order[1:][same]] = True
    if not later_only:
        marks[order[:-1][same]] = True
    return marks


def repeated_window_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each row that lie in a window of ``size`` words found twice or more in the row."""
    starts = window_starts(words.row_first, size)
    covered = np.zeros(len(words.hash), bool)
    if len(starts):
        found = starts[repeated(sequence_hashes(words.hash, tuple(range(size)))[starts], words.rows()[starts])]
        for k in range(size):
            covered[found + k] = True
    return row_sums(covered, words.row_first)


def span_hashes(data: np.ndarray, lengths: np.ndarray, fold_case: bool) -> np.ndarray:
    """Hash consecutive spans that together make up ``data``; no span is empty."""
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _STEP)
    powers[0] = 1
    powers = np.cumprod(powers)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * powers[place]
    return mix(np.add.reduceat(values, first))


def sequence_hashes(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``places`` after each position; the last positions have none."""
    n = len(words) - places[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in places:
        total += words[k:k + n] * _PLACES[k]
    return mix(total)


def window_starts(row_first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words lies within one row."""
    counts = np.maximum(np.diff(row_first) - size + 1, 0)
    shift = row_first[:-1] - (np.cumsum(counts) - counts)
    return np.arange(int(counts.sum())) + np.repeat(shift, counts)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, sorted, with each row's first.

    A row of one to four words has one shingle, its whole sequence; a row
    without words has none.
    """
    starts = window_starts(words.row_first, SHINGLE_WORDS)
    hashes = sequence_hashes(words.hash, tuple(range(SHINGLE_WORDS)))[starts]
    counts = np.diff(words.row_first)
    rows = np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE_WORDS + 1, 0))
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        total = np.full(len(short), size, np.uint64)
        for k in range(size):
            total += words.hash[words.row_first[short] + k] * _PLACES[k]
        hashes, rows = np.concatenate([hashes, mix(total)]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(counts) + 1))
