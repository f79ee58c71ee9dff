"""Byte-level BPE token ids of whole texts, with each distinct stretch of text encoded once.

The tokenizer splits a text before a space or line break that starts a word, and
between a letter and a punctuation mark, so the ids of a text are those of its
stretches between such places. Prose repeats most of them; a Python worker
remembers the ids of the stretches it has seen.
"""

from __future__ import annotations

import os

import numpy as np

from tablecheck.llm.words import SPACE, row_blocks, span_hashes

#: Stretches remembered before a worker starts anew.
REMEMBERED = 1 << 20
#: Bytes of text encoded at once; cutting it and looking it up takes many times its size in memory.
PART = 1 << 19

_JOINS = SPACE.copy()  # bytes after a space that may belong to its run of white space (NBSP and the like)
_JOINS[[0xC2, 0xE1, 0xE2, 0xE3, 0x1C, 0x1D, 0x1E, 0x1F]] = True
_PRINT = np.zeros(256, bool)
_PRINT[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = _PRINT & ~_LETTER
_MARK[0x30:0x3A] = False

_encoders: dict[str, "StretchEncoder"] = {}


def encoder_for(path: str) -> "StretchEncoder":
    """The Python worker's encoder for a tokenizer file, with what earlier tasks have learnt."""
    if path not in _encoders:
        _encoders[path] = StretchEncoder(path)
    return _encoders[path]


class StretchEncoder:
    """Encodes blocks of UTF-8 text with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._clear()

    def _clear(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, texts: list[str], keys: np.ndarray) -> None:
        if len(self.keys) + len(keys) > REMEMBERED:
            self._clear()
        found, size = [], []
        for k in range(0, len(texts), 8192):  # the tokenizer's results are many times larger than the ids
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts[k : k + 8192], add_special_tokens=False)]
            size += map(len, ids)
            found.append(np.array([i for x in ids for i in x], np.uint32))
        size = np.array(size, np.int64)
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *found])
        self.place = np.concatenate([self.place, len(self.size) + np.arange(len(keys))])
        self.start, self.size = np.concatenate([self.start, start]), np.concatenate([self.size, size])
        self.keys = np.concatenate([self.keys, keys])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.place = self.keys[order], self.place[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows in order, and each row's offsets in them (one more than rows)."""
        found, rows, n = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
        for lo, hi in row_blocks(offsets, PART):
            ids, ends = self._part(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            found.append(ids)
            rows.append(ends[1:] + n)
            n += len(ids)
        return np.concatenate(found), np.concatenate(rows)

    def _part(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 0x20) & ~_JOINS[data[2:]]
        cut[1:-1] |= (data[1:-1] == 0x0A) & _PRINT[data[:-2]] & _PRINT[data[2:]]
        cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        known = np.zeros(len(hashes), bool)
        if len(self.keys):
            known = self.keys[np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)] == hashes
        if not known.all():
            if len(self.keys) + (~known).sum() > REMEMBERED:
                self._clear()
                known[:] = False
            raw = data.tobytes()
            self._learn([raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in first[~known]], hashes[~known])
        place = self.place[np.searchsorted(self.keys, hashes)][which]
        size = self.size[place]
        to = np.cumsum(size)
        ids = self.ids[np.repeat(self.start[place] - (to - size), size) + np.arange(int(to[-1]))]
        return ids, np.concatenate([[0], to])[np.searchsorted(starts, offsets)]
