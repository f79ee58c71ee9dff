"""Hashed features of texts: words and the starts of words, or the shapes of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tablecheck.llm.words import LOWER, SEGMENT, row_blocks, span_hashes, text_bytes

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Case and digits without the letters: runs of one class count once.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[0x80:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[0x09:0x0E] = ord(" ")


def _runs(flags: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, cut at the borders."""
    if not len(flags):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = flags.copy(), flags.copy()
    start[1:] &= ~flags[:-1]
    end[:-1] &= ~flags[1:]
    inner = borders[(borders > 0) & (borders < len(flags))]
    start[inner] = flags[inner]
    end[inner - 1] = flags[inner - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans, a segment of the text at a time."""
    out, lo = np.empty(len(starts), np.uint64), 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + SEGMENT, side="right")))
        base = starts[lo]
        out[lo:hi] = span_hashes(data[base : ends[hi - 1]], starts[lo:hi] - base, ends[lo:hi] - base)
        lo = hi
    return out


def word_features(data: np.ndarray, offsets: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word (letters and digits, A-Z as a-z) and of the starts of longer words."""
    data = LOWER[data]
    starts, ends = _runs(_WORD[data], offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    rows, hashes = [row], [_hashes(data, starts, ends)]
    for n in prefixes:
        long = np.flatnonzero(ends - starts > n)
        rows.append(row[long])
        hashes.append(_hashes(data, starts[long], starts[long] + n) + np.uint64(n))
    return np.concatenate(rows), np.concatenate(hashes)


def shape_features(data: np.ndarray, offsets: np.ndarray, size: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` characters of the text's shape: ``A`` for capitals, ``a``, ``0``, marks as they are."""
    shape = _SHAPE[data]
    first = np.ones(len(shape), bool)
    first[1:] = shape[1:] != shape[:-1]
    first[offsets[:-1][offsets[:-1] < len(shape)]] = True
    at = np.flatnonzero(first)
    row, shape = np.searchsorted(offsets, at, side="right") - 1, shape[at].astype(np.uint64)
    if len(shape) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(shape) - size + 1
    code = np.zeros(n, np.uint64)
    for k in range(size):
        code = code * np.uint64(256) + shape[k : k + n]
    same = row[:n] == row[size - 1 :]
    code, row = code[same], row[:n][same]
    return row, (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row range, bytes and offsets of each block of a text column."""
    data, offsets = text_bytes(column)
    for lo, hi in row_blocks(offsets):
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]


def counted(row: np.ndarray, hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs in order, and how often each occurs."""
    pair, n = np.unique(row * buckets + (hashes % np.uint64(buckets)).astype(np.int64), return_counts=True)
    return pair // buckets, pair % buckets, n
