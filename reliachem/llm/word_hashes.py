"""Hashes of words and word shingles, computed for whole Arrow columns at once.

Texts are lower-cased (A-Z only) and split on the bytes outside a word class.
Each word becomes a 64-bit polynomial hash over its UTF-8 bytes; runs of words
become hashes of those hashes.  Work proceeds in pieces of a few megabytes, cut
between words, so memory does not follow the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 16

_BYTES = np.arange(256)
#: Words are runs without ASCII white space.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | (_BYTES >= 0x80)
)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A value for each lower-cased byte, and powers of an odd base and of its inverse."""
    base = 0x5851F42D4C957F2D
    upper = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
    values = mix(np.where(upper, _BYTES + 32, _BYTES).astype(np.uint64))
    powers = np.full(PIECE_BYTES + 1, base, np.uint64)
    inverse = np.full(PIECE_BYTES + 1, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    return values, np.cumprod(powers), np.cumprod(inverse)


@dataclass
class Words:
    """Hashes of all words of a column; row i has those from ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``n`` consecutive words of a row, and the index of each one's first word."""
        if len(self.hashes) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        whole = np.ones(len(self.hashes) - n + 1, bool)
        ends = self.offsets[1:-1]
        for k in range(1, n):  # runs that begin less than n words before the end of a row cross it
            whole[np.clip(ends - k, 0, len(whole) - 1)[(ends >= k) & (ends - k < len(whole))]] = False
        first = np.flatnonzero(whole)
        return hash_runs(self.hashes, n)[first], first


def hash_runs(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of ``n`` consecutive words from each position on."""
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total *= np.uint64(0xD1342543DE82EF95)
        total += words[k : len(words) - n + 1 + k]
    return mix(total)


def row_slices(batch: pa.RecordBatch, text_index: int, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most so many bytes of text (or a single longer one)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_index)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def hash_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash all words of a string column; a null has none."""
    column = column.fill_null("") if column.null_count else column
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[: offsets[-1]] if data is not None and offsets[-1] else np.empty(0, np.uint8)
    hashes, starts, at, end = [], [], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(end, at + PIECE_BYTES)
        if stop < end:
            stop = _cut(data, at, stop, word_bytes, offsets)
        got, where = _hash_piece(data[at:stop], offsets, at, word_bytes)
        hashes.append(got)
        starts.append(where)
        at = stop
    where = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.searchsorted(where, offsets))


def _cut(data: np.ndarray, at: int, stop: int, word_bytes: np.ndarray, offsets: np.ndarray) -> int:
    """The last place up to ``stop`` between two words or rows; within a longer word, its end."""
    row = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
    for step in (4096, stop - at):
        gaps = np.flatnonzero(~word_bytes[data[max(at, stop - step) : stop]])
        if len(gaps):
            return max(row, max(at, stop - step) + int(gaps[-1]) + 1)
    if row > at:
        return row
    next_row = int(offsets[np.searchsorted(offsets, stop)])
    gaps = np.flatnonzero(~word_bytes[data[stop:next_row]])
    return stop + int(gaps[0]) if len(gaps) else next_row


def _hash_piece(piece: np.ndarray, offsets: np.ndarray, at: int, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, powers, inverse = _tables()
    if len(piece) > PIECE_BYTES:  # one word longer than a piece
        powers = np.cumprod(np.concatenate([powers[:1], np.full(len(piece), powers[1])]))
    inside = word_bytes[piece]
    starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
    rows = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, at + len(piece))] - at
    rows = rows[inside[rows]]
    touching = rows[(rows == 0) | inside[rows - 1]]  # words that begin a row right behind another row's word
    if inside[0]:
        starts = np.concatenate([[0], starts])
    if len(touching):
        starts = distinct(np.concatenate([starts, touching]))
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    weighed = np.where(word_bytes, values, np.uint64(0))[piece]
    weighed *= powers[: len(piece)]
    sums = np.add.reduceat(weighed, starts)  # what follows a word up to the next one counts 0
    return mix(sums * inverse[starts]), starts + at
