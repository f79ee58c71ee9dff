"""Quality scores by a vote of the nearest labelled texts.

Texts become latent-semantic vectors: weighted counts of words and of the
shapes of their writing (capitals, digits, marks), projected on the main
directions of a labelled sample. The sample's vectors are sent to all tasks,
which compute the exact cosine of every text with every labelled one, a block
at a time; the nearest vote with their label, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.features import blocks, counted, shape_features, word_features

#: Labelled rows that vote, at most.
ROWS = 4096
#: Hashed terms of either kind (words, shapes), and directions kept.
TERMS, DIRECTIONS = 2048, 48
NEIGHBOURS = 15
#: Similarities are raised to this power as weights, so that a close text outvotes several distant ones.
SHARPNESS = 8


def _counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and share of the text's terms of that kind, damped."""
    out = []
    for k, (row, hashes) in enumerate((word_features(data, offsets, ()), shape_features(data, offsets))):
        row, term, n = counted(row, hashes, TERMS)
        total = np.bincount(row, n, len(offsets) - 1)[row]
        out.append((row, term + k * TERMS, np.sqrt(n / total)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


@dataclass(frozen=True)
class QualityModel:
    """Projection of weighted terms, and vectors and labels of the voters."""

    projection: np.ndarray
    voters: np.ndarray
    labels: np.ndarray

    def vectors(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, term, share = _counts(data, offsets)
        out = np.zeros((len(offsets) - 1, self.projection.shape[1]), np.float32)
        starts = np.argsort(row, kind="stable")
        row, term, share = row[starts], term[starts], share[starts].astype(np.float32)
        at = np.searchsorted(row, np.arange(len(out) + 1))
        for k in range(len(out)):
            own = slice(at[k], at[k + 1])
            out[k] = share[own] @ self.projection[term[own]]
        return _unit(out)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Share of the nearest voters' weight that is for label 1; the mean label where no voter is similar."""
        mean = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(column), mean)
        if not len(self.labels) or not self.projection.shape[1]:
            return out
        k = min(NEIGHBOURS, len(self.labels))
        for lo, _, data, offsets in blocks(column):
            vectors = self.vectors(data, offsets)
            for at in range(0, len(vectors), 1024):
                cosine = vectors[at : at + 1024] @ self.voters.T
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(float) ** SHARPNESS
                total = weight.sum(1)
                out[lo + at : lo + at + len(total)] = np.where(total > 0, (weight * self.labels[near]).sum(1) / np.where(total > 0, total, 1), mean)
        return np.clip(out, 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    size = np.sqrt((x**2).sum(1, keepdims=True))
    return x / np.where(size > 0, size, 1)


def fit_quality(column: pa.Array, labels: np.ndarray) -> QualityModel:
    """Latent directions and voters of labelled texts."""
    dense, at = np.zeros((len(column), 2 * TERMS), np.float32), 0
    for lo, _, data, offsets in blocks(column):
        row, term, share = _counts(data, offsets)
        dense[lo + row, term] = share
    held = (dense > 0).sum(0)
    rarity = np.log((1 + len(column)) / (1 + held)).astype(np.float32) + 1
    dense *= rarity
    dense = _unit(dense)
    if not len(column):
        return QualityModel(np.zeros((2 * TERMS, 0), np.float32), dense[:, :0], labels)
    # Main directions of the terms, by a few rounds of subspace iteration from a fixed start.
    basis = np.random.default_rng(0).standard_normal((2 * TERMS, min(DIRECTIONS, len(column)))).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(dense.T @ (dense @ basis))
    return QualityModel(rarity[:, None] * basis, _unit(dense @ basis), labels.astype(float))


def train_quality(labelled: DataFrame, rows: int = ROWS) -> QualityModel:
    """A model from ``labelled(text, label)`` with at most ``rows`` rows; rows with a null label are left out."""
    texts, labels = [], []
    for r in labelled.where("label IS NOT NULL").select("text", F.col("label").cast("int").alias("label")).limit(rows).toLocalIterator():
        texts.append(r.text)
        labels.append(r.label)
    return fit_quality(pa.array(texts, pa.string()), np.array(labels, np.int64))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs(text, ...)`` with ``quality``, from 0 (like texts labelled 0) to 1; a column of that name is replaced."""
    docs = docs.drop("quality")
    at, sent = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.scores(batch.column(at)))], [*batch.schema.names, "quality"])

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    return docs.mapInArrow(score, f"{schema}, quality double")
