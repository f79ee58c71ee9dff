"""Keep or drop texts by boosted trees over document statistics.

Statistics (length, symbols, repeated lines and words, capitals and so on) are
counted in one pass over the text. The trees are fitted on the driver from the
statistics of a bounded number of labelled texts; a text's quality can only
fall as its share of symbols, repeated lines or repeated words rises. For
scoring, all trees lie in three arrays and every text walks them at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.features import blocks
from tablecheck.llm.words import SEGMENT, SPACE, shingle_hashes, span_hashes, word_spans

#: Labelled rows that the trees are fitted on, at most.
ROWS = 20_000
TREES, DEPTH, BINS, RATE = 80, 3, 32, 0.15
#: Words of a window that counts as repeated when it occurs again.
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and the direction in which quality may go as the value rises (0: either).
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": 0, "digits": 0, "marks": 0, "distinct_words": 0}


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
_CAPITALS, _DIGITS, _MARKS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes("!\"'()+,-./:;=?@[\\]^_`{}~")


def _span_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span, equal for equal bytes; a span longer than a segment is hashed on its own."""
    out, lo = np.empty(len(starts), np.uint64), 0
    while lo < len(starts):
        base = starts[lo]
        if ends[lo] - base > SEGMENT:
            out[lo] = int.from_bytes(hashlib.blake2b(data[base : ends[lo]], digest_size=8).digest(), "little")
            lo += 1
            continue
        hi = int(np.searchsorted(ends, base + SEGMENT, side="right"))
        out[lo:hi] = span_hashes(data[base : ends[hi - 1]], starts[lo:hi] - base, ends[lo:hi] - base)
        lo = hi
    return out


def _counted(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True values between neighbouring offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _in_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that also tell rows apart."""
    return (hashes ^ row.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + row.astype(np.uint64)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    row = np.searchsorted(offsets, starts, side="right") - 1
    _, first = np.unique(_in_row(row, _span_digests(data, starts, ends)), return_index=True)
    n = len(offsets) - 1
    return np.bincount(row, minlength=n) - np.bincount(row[first], minlength=n)


def _repeated_words(words: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Words of each row that lie in a window found at least twice in it."""
    covered = np.zeros(len(words) + 1, np.int32)
    if len(words) >= WINDOW:
        whole = np.flatnonzero(row[: len(words) - WINDOW + 1] == row[WINDOW - 1 :])
        _, group, n = np.unique(_in_row(row[whole], shingle_hashes(words, WINDOW)[whole]), return_inverse=True, return_counts=True)
        again = whole[n[group] > 1]
        covered[again] += 1
        covered[again + WINDOW] -= 1
    return _counted(np.cumsum(covered[:-1]) > 0, at)


def text_statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``FEATURES`` of each text, a row for each; null counts as empty."""
    counts, features = np.zeros((len(column), len(COUNTS)), np.int64), np.zeros((len(column), len(FEATURES)))
    for lo, hi, data, offsets in blocks(column):
        starts, ends = word_spans(data, offsets)
        at = np.searchsorted(starts, offsets)
        row = np.repeat(np.arange(hi - lo), np.diff(at))
        words = _span_digests(data, starts, ends)
        chars = _counted(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)
        n, symbols = np.diff(at), _counted(SYMBOLS[data], offsets)
        lines, repeated = _repeated_lines(data, offsets, starts), _repeated_words(words, row, at)
        counts[lo:hi] = np.stack([n, chars, symbols, lines, repeated], 1)
        distinct = np.bincount(row[np.unique(_in_row(row, words), return_index=True)[1]], minlength=hi - lo)
        all_lines = _counted(data == 0x0A, offsets) + 1
        some, letters = np.maximum(n, 1), np.maximum(chars, 1)
        capitals, digits, marks = (_counted(t[data], offsets) for t in (_CAPITALS, _DIGITS, _MARKS))
        features[lo:hi] = np.stack(
            [np.log1p(n), chars / some, symbols / letters, lines / all_lines, repeated / some, capitals / letters, digits / letters, marks / letters, distinct / some], 1
        )
    return counts, features


@dataclass(frozen=True)
class Trees:
    """Trees of equal depth: the feature and threshold of each inner node and the value of each leaf, a row for each tree."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total, tree = np.full(len(x), self.bias), np.arange(len(self.value))
        for lo in range(0, len(x), 4096):
            part = x[lo : lo + 4096]
            node, each = np.zeros((len(part), len(tree)), np.int64), np.arange(len(part))[:, None]
            for _ in range(DEPTH):
                node = 2 * node + 1 + (part[each, self.feature[tree, node]] > self.threshold[tree, node])
            total[lo : lo + 4096] += self.value[tree, node - (self.value.shape[1] - 1)].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(binned: np.ndarray, edges: np.ndarray, directions: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """One tree of Newton steps, and each row's leaf; no split goes against a feature's direction, and bounds keep later ones to it."""
    inner = (1 << DEPTH) - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(len(binned), np.int64)
    step = lambda g, h, k: np.clip(-g / (h + 1), low[k], high[k])
    gain = lambda g, h, v: -(g * v + (h + 1) * v * v / 2)
    for k in range(inner):
        own = np.flatnonzero(node == k)
        best, last = 1e-6, BINS
        for f in range(binned.shape[1]):
            left = [np.cumsum(np.bincount(binned[own, f], w[own], BINS))[:-1] for w in (gradient, weight)]
            g, h = gradient[own].sum(), weight[own].sum()
            a, b = step(left[0], left[1], k), step(g - left[0], h - left[1], k)
            won = gain(left[0], left[1], a) + gain(g - left[0], h - left[1], b) - gain(g, h, step(g, h, k))
            won[(left[1] < 1) | (h - left[1] < 1) | (directions[f] * (b - a) < 0)] = 0
            cut = int(won.argmax())
            if won[cut] > best:
                best, last, feature[k], threshold[k], middle = won[cut], cut, f, edges[f, cut], (a[cut] + b[cut]) / 2
        for child in (2 * k + 1, 2 * k + 2):
            low[child], high[child] = low[k], high[k]
        if last < BINS and directions[feature[k]]:
            falling = directions[feature[k]] < 0
            low[2 * k + 1 if falling else 2 * k + 2] = high[2 * k + 2 if falling else 2 * k + 1] = middle
        node[own] = 2 * k + 1 + (binned[own, feature[k]] > last)
    leaf = node - inner
    g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, weight))
    return feature, threshold, step(g, h, np.arange(inner, 2 * inner + 1)), leaf


def fit_trees(x: np.ndarray, labels: np.ndarray, directions: np.ndarray) -> Trees:
    """Boosted trees for the labels; without two different labels, every score is their mean (0.5 without any)."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    bias = float(np.log(share / (1 - share)))
    trees = []
    if len(labels) and labels.min() != labels.max():
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T
        binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1)
        total = np.full(len(x), bias)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            *tree, leaf = _tree(binned, edges, directions, p - labels, p * (1 - p))
            total += RATE * tree[-1][leaf]
            trees.append(tree)
    empty = (np.zeros((0, (1 << DEPTH) - 1), np.int64), np.zeros((0, (1 << DEPTH) - 1)), np.zeros((0, 1 << DEPTH)))
    feature, threshold, value = (np.stack(a) for a in zip(*trees, strict=True)) if trees else empty
    return Trees(bias, feature, threshold, RATE * value)


def train_rules(labelled: DataFrame, rows: int = ROWS) -> Trees:
    """Trees from ``labelled(text, label)`` with at most ``rows`` rows; rows with a null label are left out."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_statistics(batch.column(0))[1]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(features), pa.list_(pa.float64()))], ["label", "x"])

    sample = labelled.where("label IS NOT NULL").select("text", F.col("label").cast("int").alias("label"))
    found = sample.mapInArrow(measure, "label int, x array<double>").limit(rows).toArrow()
    x = np.array(found.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    return fit_trees(x, found.column("label").to_numpy(), np.array(list(FEATURES.values())))


def judged_texts(docs: DataFrame, trees: Trees, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """``docs(text, ...)`` with ``COUNTS``, ``base_failed``, ``quality`` and ``kept``; columns of these names are replaced.

    A text fails the base rules with fewer than ``min_words`` words or more than
    ``max_repeated`` percent of them in repeated windows. Others are kept if the
    trees give them a quality of 0.5 or more. Null, empty and blank texts have
    no words and fail.
    """
    added = [*COUNTS, "base_failed", "quality", "kept"]
    docs = docs.drop(*added)
    at, sent = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = text_statistics(batch.column(at))
            failed = (counts[:, 0] < min_words) | (100 * counts[:, 4] > max_repeated * counts[:, 0])
            quality = sent.value.scores(features)
            new = [*counts.T, failed, quality, ~failed & (quality >= 0.5)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.ascontiguousarray(c)) for c in new)], [*batch.schema.names, *added])

    schema = [f"`{c}` {t}" for c, t in docs.dtypes] + [f"{c} long" for c in COUNTS] + ["base_failed boolean", "quality double", "kept boolean"]
    return docs.mapInArrow(judge, ", ".join(schema))
