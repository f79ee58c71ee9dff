"""Find benchmark items in training texts by the SimHash of item-sized windows.

A window as long as an item slides over each text. Its fingerprint is looked up
in a multi-index: the 64 bits are cut into blocks, and each item is listed
under every block value at most one bit away from its own. Fingerprints within
RADIUS bits agree that far in some block, so none is missed. Candidates are
decided by the exact weighted similarity of their word shingles.

Only windows that hold a shingle of some item get a fingerprint: the others
have a similarity of zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecheck.llm.words import row_blocks, row_parts, shingle_hashes, text_bytes, word_hashes

PARTS, PART_BITS = 8, 8
#: Two fingerprints within this many bits differ by at most one bit in one of the parts.
RADIUS = 2 * PARTS - 1
#: Benchmark items that are sent to the tasks at once; more take another pass over the texts.
ITEMS = 20_000
_BITS = np.arange(64, dtype=np.uint64)


def _signs(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted +1 or -1 of each shingle for each bit."""
    return np.where((hashes[:, None] >> _BITS) & np.uint64(1) == 1, weights[:, None], -weights[:, None])


def _fingerprints(totals: np.ndarray) -> np.ndarray:
    return ((totals > 0).astype(np.uint64) << _BITS).sum(1, dtype=np.uint64)


def _popcount(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x)


class ItemIndex:
    """Fingerprints, shingles and weights of benchmark items.

    A shingle weighs more the fewer items hold it, so that a phrase of many
    items counts for little. Items with fewer words than a shingle are left out:
    so short a phrase does not tell a leak.
    """

    def __init__(self, texts: pa.Array, size: int):
        data, offsets = text_bytes(texts)
        words, rows = word_hashes(data, offsets)
        sets = [(k, int(rows[k + 1] - rows[k]), shingle_hashes(words[rows[k] : rows[k + 1]], size)) for k in range(len(texts)) if rows[k + 1] - rows[k] >= size]
        self.rows = np.array([k for k, _, _ in sets], np.int64)
        self.lengths = np.array([n for _, n, _ in sets], np.int64)
        each = [np.unique(x) for _, _, x in sets]
        self.shingles, holders = np.unique(np.concatenate(each or [np.zeros(0, np.uint64)]), return_counts=True)
        self.heaviest = float(np.log1p(len(sets)))
        self.weights = np.log1p(len(sets) / holders)
        self.items = [np.searchsorted(self.shingles, x) for x in each]
        # Lengths of the items that hold each shingle, one after the other.
        held = np.unique(np.stack([np.concatenate(self.items or [[]]), np.repeat(self.lengths, [len(x) for x in self.items])]).astype(np.int64), axis=1)
        self.held_lengths, self.held = held[1], np.searchsorted(held[0], np.arange(len(self.shingles) + 1))
        self.sums = np.array([self.weights[x].sum() for x in self.items])
        self.prints = np.array([_fingerprints(_signs(s, self.weigh(s)).sum(0)[None])[0] for _, _, s in sets], np.uint64)
        near = np.concatenate([[0], 1 << np.arange(PART_BITS)]).astype(np.uint64)
        self.lists: list[dict[int, np.ndarray]] = []
        for part in range(PARTS):
            own = (self.prints >> np.uint64(part * PART_BITS)) & np.uint64((1 << PART_BITS) - 1)
            values, item = (own[:, None] ^ near).ravel(), np.repeat(np.arange(len(sets)), len(near))
            self.lists.append({int(v): item[values == v] for v in np.unique(values)})

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Weights of shingles; those of no item weigh as much as the rarest."""
        if not len(self.shingles):
            return np.full(len(shingles), self.heaviest)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.weights[at], self.heaviest)

    def near(self, fingerprint: int) -> np.ndarray:
        """Items within RADIUS bits of the fingerprint."""
        none = np.zeros(0, np.int64)
        found = np.unique(np.concatenate([self.lists[p].get(fingerprint >> p * PART_BITS & (1 << PART_BITS) - 1, none) for p in range(PARTS)]))
        return found[_popcount(self.prints[found] ^ np.uint64(fingerprint)) <= RADIUS]

    def search(self, words: np.ndarray, size: int, similarity: float) -> Iterator[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item found in a text's words."""
        if len(words) < size or not len(self.shingles):
            return
        shingles = shingle_hashes(words, size)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        hits = np.flatnonzero(self.shingles[at] == shingles)
        if not len(hits):
            return
        longest = int(self.lengths.max())
        best: dict[int, tuple[float, int, int]] = {}
        # Stretches of the text around hits; windows of different stretches share no item's shingle.
        for group in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1):
            for lo in range(int(group[0]), int(group[-1]) + 1, 8 * longest):
                near = group[(group >= lo - longest) & (group < lo + 9 * longest)]
                lengths = np.unique(np.concatenate([self.held_lengths[self.held[k] : self.held[k + 1]] for k in np.unique(at[near])]))
                self._stretch(shingles, near, lengths, max(0, lo - longest), min(len(shingles), lo + 9 * longest), size, similarity, best)
        yield from ((item, start, n, s) for item, (s, start, n) in sorted(best.items()))

    def _stretch(self, shingles, hits, lengths, lo, hi, size, similarity, best) -> None:
        part = shingles[lo:hi]
        totals = np.concatenate([np.zeros((1, 64)), np.cumsum(_signs(part, self.weigh(part)), 0)])
        inside = np.concatenate([[0], np.cumsum(np.isin(np.arange(lo, hi), hits))])
        for n in lengths:
            width = min(int(n) - size + 1, len(part))
            starts = np.flatnonzero(inside[width:] > inside[:-width])
            prints = _fingerprints(totals[starts + width] - totals[starts])
            known: dict[int, np.ndarray] = {}
            for start, fingerprint in zip(starts.tolist(), prints.tolist(), strict=True):
                if fingerprint not in known:
                    near = self.near(fingerprint)
                    known[fingerprint] = near[self.lengths[near] == n]
                for item in known[fingerprint]:
                    s = self._similarity(part[start : start + width], item)
                    if s >= similarity and s > best.get(int(item), (0.0,))[0]:
                        best[int(item)] = (s, lo + start, width + size - 1)

    def _similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window's shingles and an item's."""
        window = np.unique(window)
        weights = self.weigh(window)
        common = weights[np.isin(window, self.shingles[self.items[item]])].sum()
        return float(common / (weights.sum() + self.sums[item] - common))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Benchmark items found in texts: doc_id, item_id, first_word, n_words and similarity of each item's best window.

    Items of fewer than ``size`` words, null and empty texts match nothing.
    Repeated items are reported each; rows with a null doc_id are reported with
    a null doc_id. Other columns are ignored. The benchmark is sent to tasks in
    parts of at most ITEMS items, each with its own pass over the texts.
    """
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_words long, similarity double"

    def search(sent) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, index = sent.value
            for batch in batches:
                found = [(row, *x) for row, words in _texts(batch.column(1)) for x in index.search(words, size, similarity)]
                if found:
                    row, item, start, n, s = (np.array(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), names.take(pa.array(index.rows[item])), pa.array(start, pa.int64()), pa.array(n, pa.int64()), pa.array(s, pa.float64())],
                        ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                    )

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    found = [search(sent) for sent in _indexes(benchmark, size)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs(text, ...)`` in which no benchmark item is found, unchanged."""
    at = docs.columns.index("text")

    def clean(sent):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (part for batch in batches for part in row_parts(batch, at)):
                kept = np.ones(part.num_rows, bool)
                for row, words in _texts(part.column(at)):
                    kept[row] = next(sent.value[1].search(words, size, similarity), None) is None
                yield part.filter(pa.array(kept))

        return keep

    for sent in _indexes(benchmark, size):
        docs = docs.mapInArrow(clean(sent), docs.schema)
    return docs


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each text."""
    data, offsets = text_bytes(column)
    for lo, hi in row_blocks(offsets):
        words, rows = word_hashes(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        for k in range(hi - lo):
            yield lo + k, words[rows[k] : rows[k + 1]]


def _indexes(benchmark: DataFrame, size: int) -> Iterator:
    """Broadcast item ids and index of at most ITEMS benchmark items at a time."""
    spark = benchmark.sparkSession
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[dict(benchmark.dtypes)["item_id"]]
    rows = benchmark.select("item_id", "text").toLocalIterator()
    while held := list(islice(rows, ITEMS)):
        index = ItemIndex(pa.array([r.text for r in held], pa.string()), size)
        yield spark.sparkContext.broadcast((pa.array([r.item_id for r in held], kind), index))
