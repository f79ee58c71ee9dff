"""Toxicity scores by a counterfactually regularised linear classifier.

Every labelled text that mentions a group of people gets a twin in which the
mention is swapped for another group. Training penalises any difference
between the two scores, so a text is not called toxic for whom it mentions.

The model is a sparse logistic regression over the words of a text and the
starts of its words. It is fitted on the driver from a bounded number of
labelled rows; scoring all texts is one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.features import blocks, counted, word_features
from tablecheck.llm.words import row_parts

#: Labelled rows that the classifier is fitted on, at most.
ROWS = 12_000
BUCKETS = 1 << 20
#: Features kept: those that tell the labels apart best.
FEATURES = 20_000
PREFIXES = (4, 5, 6)

#: Mentions of groups; a term is swapped for others of its line.
GROUPS: tuple[tuple[str, ...], ...] = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)


def swapped(text: str, groups: tuple[tuple[str, ...], ...], shift: int = 1) -> str | None:
    """The text with each group term replaced by the one ``shift`` places on in its line; None without a term."""
    follows = {t: g[(k + shift) % len(g)] for g in groups for k, t in enumerate(g)}
    if not follows:
        return None
    pattern = r"\b(?:" + "|".join(map(re.escape, sorted(follows, key=len, reverse=True))) + r")\b"
    new, n = re.subn(pattern, lambda m: follows[m[0].lower()] if m[0].lower() in follows else m[0], text, flags=re.I)
    return new if n else None


@dataclass(frozen=True)
class ToxicityModel:
    """Bias and a weight for each feature bucket."""

    bias: float
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null counts as empty."""
        total = np.full(len(column), self.bias)
        for lo, hi, data, offsets in blocks(column):
            row, bucket = _buckets(data, offsets, self.weights)
            total[lo:hi] += np.bincount(row, self.weights[bucket], hi - lo)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _buckets(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs, of weighted buckets only if weights are given."""
    row, hashes = word_features(data, offsets, PREFIXES)
    if weights is not None:
        used = weights[(hashes % np.uint64(BUCKETS)).astype(np.int64)] != 0
        row, hashes = row[used], hashes[used]
    return counted(row, hashes, BUCKETS)[:2]


def text_buckets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature buckets of each text."""
    for lo, hi, data, offsets in blocks(column):
        row, bucket = _buckets(data, offsets)
        yield from np.split(bucket, np.searchsorted(row, np.arange(1, hi - lo)))


def _held(texts: list[np.ndarray]) -> np.ndarray:
    """Texts that hold each bucket; counted a few hundred texts at a time, to keep memory low."""
    out = np.zeros(BUCKETS, np.int32)
    for k in range(0, len(texts), 256):
        out += np.bincount(np.concatenate(texts[k : k + 256]), minlength=BUCKETS).astype(np.int32)
    return out


def _sum_rows(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def fit_toxicity(texts: list[np.ndarray], labels: np.ndarray, twins: list[tuple[int, np.ndarray]], penalty: float = 1.0, sparsity: float = 2e-4, steps: int = 300) -> ToxicityModel:
    """Fit from the feature buckets of texts, their labels, and (text number, buckets) of swapped twins.

    With fewer than two labels there is nothing to learn: all scores are the labels' mean.
    """
    prior = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    bias, weights = float(np.log(prior / (1 - prior))), np.zeros(BUCKETS, np.float32)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(bias, weights)
    ones, zeros = (_held([t for t, y in zip(texts, labels, strict=True) if y == k]) for k in (1, 0))
    n1, n0 = labels.sum(), (labels == 0).sum()
    p = (ones + zeros + 1) / (len(labels) + 2)
    strength = np.abs(ones / n1 - zeros / n0) / np.sqrt(p * (1 - p))
    strength[ones + zeros < 3] = 0
    # Features that a swap changes are always in the model: they are what the penalty is about.
    for k, twin in twins:
        strength[np.setxor1d(texts[k], twin)] = np.inf
    chosen = np.flatnonzero(strength > 0)
    chosen = chosen[np.argsort(-strength[chosen], kind="stable")[:FEATURES]]
    at = np.full(BUCKETS, -1, np.int32)
    at[chosen] = np.arange(len(chosen))

    def rows(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        own = [x[x >= 0] for x in (at[s] for s in sets)]
        return np.concatenate(own or [np.zeros(0, np.int64)]), np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int64)

    x, starts = rows(texts)
    # Both labels weigh the same together, so that common words count for neither.
    weight = np.where(labels == 1, 0.5 / n1, 0.5 / n0)
    bias = 0.0
    of = np.repeat(np.arange(len(texts)), np.diff(starts))
    lost, lost_at = rows([np.setdiff1d(texts[k], t) for k, t in twins])
    won, won_at = rows([np.setdiff1d(t, texts[k]) for k, t in twins])
    # Accelerated proximal gradient; each feature has its own step, so rare words learn as fast as common ones.
    scale = np.bincount(x, weight[of], len(chosen)) * 0.25 * np.sqrt(np.diff(starts).mean() + 1) + 2 * penalty * 8 * np.bincount(np.concatenate([lost, won]), minlength=len(chosen)) / max(1, len(twins))
    rate = 1 / (scale + 1e-3)
    w = z = np.zeros(len(chosen))
    momentum = 1.0
    for _ in range(steps):
        score = bias + _sum_rows(z[x], starts)
        error = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels)
        gradient = np.bincount(x, error[of], len(chosen))
        if twins:
            change = (_sum_rows(z[won], won_at) - _sum_rows(z[lost], lost_at)) * 2 * penalty / len(twins)
            gradient += np.bincount(won, np.repeat(change, np.diff(won_at)), len(chosen)) - np.bincount(lost, np.repeat(change, np.diff(lost_at)), len(chosen))
        new = z - rate * gradient
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        bias -= 2 * float(error.sum())
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        if ((z - new) * (new - w)).sum() > 0:  # start the acceleration anew where it overshoots
            following, momentum = 1.0, 1.0
        z, w, momentum = new + (momentum - 1) / following * (new - w), new, following
    weights[chosen] = w
    # A text without any evidence goes with the more frequent label.
    bias += 0.25 * float(np.log(prior / (1 - prior)))
    return ToxicityModel(bias, weights)


def train_toxicity(labelled: DataFrame, groups: tuple[tuple[str, ...], ...] = GROUPS, rows: int = ROWS) -> ToxicityModel:
    """A model from ``labelled(text, label)`` with at most ``rows`` rows; rows with a null label are left out."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(0).fill_null("").to_pylist()
            twins = [swapped(t, groups) for t in text]
            own, other = (
                [x.astype(np.int32).tobytes() for x in text_buckets(pa.array(side, pa.string()))] for side in (text, twins)
            )
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(own), pa.array([o if t is not None else None for o, t in zip(other, twins, strict=True)], pa.binary())], ["label", "own", "twin"])

    sample = labelled.where("label IS NOT NULL").select("text", F.col("label").cast("int").alias("label"))
    found = sample.mapInArrow(features, "label int, own binary, twin binary").limit(rows).collect()
    read = lambda x: np.frombuffer(x, np.int32)
    twins = [(k, read(r.twin)) for k, r in enumerate(found) if r.twin is not None]
    return fit_toxicity([read(r.own) for r in found], np.array([r.label for r in found], np.int64), twins)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs(text, ...)`` with ``toxicity``, the probability that the text is toxic; a column of that name is replaced."""
    docs = docs.drop("toxicity")
    at, sent = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_parts(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sent.value.scores(part.column(at)))], [*part.schema.names, "toxicity"])

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    return docs.mapInArrow(score, f"{schema}, toxicity double")
