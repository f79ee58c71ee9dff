"""Near-duplicate embeddings with an inverted multi-index.

Each half of a vector has a codebook of its own; the pairs of codewords form a
grid of cells. A vector is stored in the cell of its nearest codewords and is
compared with the vectors of the cells around it, nearest first, until a
partner would lie farther out only with the chance that the target recall
leaves. Every pair found is decided by its exact cosine.

Equal vectors are compared once. Full cells are cut into blocks, and blocks
report counts and a spanning set of links instead of all pairs, so neither a
crowded cell nor a large family of near copies meets in one task or is written
out pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.components import linked_components
from tablecheck.sources.storage import stored

#: Vectors that the codebooks are fitted on, at most; all vectors are indexed.
SAMPLE = 10_000
#: Vectors in a cell that the number of codewords aims at, and codewords in a half at most.
CELL, CODEWORDS = 256, 256
#: Vectors on either side of one comparison, about.
BLOCK = 2048


@dataclass(frozen=True)
class ProductGrid:
    """Codebooks of the two halves, and how far from a cell a partner may lie."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def _margins(self, half: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codewords by growing distance to their region, and the squares of those distances."""
        d = (book**2).sum(1) - 2 * half @ book.T
        near = d.argmin(1)
        apart = np.sqrt(((book[:, None] - book[None]) ** 2).sum(2))[near]
        gap = (d - d[np.arange(len(d)), near][:, None]) / np.where(apart > 0, 2 * apart, np.inf)
        gap[np.arange(len(d)), near] = 0
        order = np.argsort(gap, axis=1, kind="stable")
        return order, np.take_along_axis(gap, order, 1) ** 2

    def cells(self, unit: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Home cell of each vector, and all cells it visits: both sequences are walked in step, nearest first."""
        half = unit.shape[1] // 2
        (a, da), (b, db) = self._margins(unit[:, :half], self.first), self._margins(unit[:, half:], self.second)
        rows, cells = [], []
        for i in range(a.shape[1]):
            if not (da[:, i] <= self.reach**2).any():
                break
            for j in range(b.shape[1]):
                near = np.flatnonzero(da[:, i] + db[:, j] <= self.reach**2)
                if not len(near):
                    break
                rows.append(near)
                cells.append(a[near, i] * len(self.second) + b[near, j])
        row, cell = np.concatenate(rows), np.concatenate(cells)
        order = np.argsort(row, kind="stable")
        visits = np.split(cell[order], np.cumsum(np.bincount(row, minlength=len(unit)))[:-1])
        return a[:, 0] * len(self.second) + b[:, 0], visits


def _codebook(x: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of the rows."""
    centres = x[np.random.default_rng(seed).choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        centres[size > 0] = total[size > 0] / size[size > 0][:, None]
    return centres


def codewords(vectors: int) -> int:
    """Codewords in each half of a grid for so many vectors."""
    return int(np.clip(round((vectors / CELL) ** 0.5), 1, CODEWORDS))


def fit_grid(sample: np.ndarray, vectors: int, cosine: float, recall: float) -> ProductGrid:
    """A grid for ``vectors`` unit vectors, fitted on some of them."""
    k = codewords(vectors)
    half = sample.shape[1] // 2
    # A partner is at most sqrt(2 - 2 cosine) away; across a cell's border it has the share of one direction.
    spread = (2 - 2 * cosine) ** 0.5 / sample.shape[1] ** 0.5
    return ProductGrid(_codebook(sample[:, :half], k, 1), _codebook(sample[:, half:], k, 2), spread * NormalDist().inv_cdf(recall))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # squares of tiny or huge components stay in range
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of n nodes by the edges a-b."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(cosine: float):
    def compare(block: pa.Table) -> pa.Table:
        """Links between the block's queries and its stored vectors: a count for each vector, and a link to its root."""
        query = np.asarray(block.column("query"))
        ids, copies, home = (np.asarray(block.column(c)) for c in ("id", "copies", "home"))
        q, y = np.flatnonzero(query), np.flatnonzero(~query)
        unit = _matrix(block.column("embedding")) if len(query) else np.zeros((0, 1))
        i, j = np.nonzero(unit[q] @ unit[y].T >= cosine)
        i, j = q[i], y[j]
        other = ids[i] != ids[j]
        i, j = i[other], j[other]
        # A stored vector that doesn't visit the query's cell never meets the query from its own side.
        far = np.flatnonzero(home[i] != home[j])
        visits = block.column("visits").combine_chunks()
        seen = {int(k): set(visits[int(k)].as_py()) for k in np.unique(j[far])}
        unseen = np.array([f for f in far if int(home[i[f]]) not in seen[int(j[f])]], np.int64)
        who = np.concatenate([ids[i], ids[j[unseen]]])
        many = np.concatenate([copies[j], copies[i[unseen]]])
        nodes, at = np.unique(np.concatenate([ids[i], ids[j]]), return_inverse=True)
        root = nodes[_roots(len(nodes), at[: len(i)], at[len(i) :])]
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, np.searchsorted(nodes, who), many)
        return pa.table({"id": pa.array(nodes, pa.int64()), "links": pa.array(links), "root": pa.array(root, pa.int64())})

    return compare


def linked_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """``vectors(vec_id, embedding, label, ...)`` -> ``(vec_id, n_links, component_id)``, a row for each row.

    Vectors with equal labels and of equal length are linked at a cosine of at
    least ``cosine``; each length has a grid of its own.
    ``n_links`` counts other rows linked directly, ``component_id`` is the
    smallest vec_id reachable. Rows whose vec_id, label or embedding is null,
    or whose embedding is empty, zero or holds null or non-finite components,
    link with nothing. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", "label")
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    sound &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    good = rows.where(sound)
    classes = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("length", F.size("embedding")))
    fitted = {}
    for length, n in classes.groupBy("length").count().collect():
        if codewords(n) > 1:  # fewer vectors share one cell
            own = classes.where(F.col("length") == length)
            sample = np.array([r.embedding for r in own.orderBy(F.xxhash64("id")).select("embedding").limit(SAMPLE).collect()], np.float64)
            sample /= np.abs(sample).max(1, keepdims=True)
            sample /= np.sqrt((sample**2).sum(1, keepdims=True))
            fitted[length] = fit_grid(sample, n, cosine, recall)
    grids = spark.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("length"))
            for length in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
                home, visits = np.zeros(rows.num_rows, np.int64), [[0]] * rows.num_rows
                if length in grids.value:
                    home, visits = grids.value[length].cells(_matrix(rows.column("embedding")))
                more = [pa.array(home, pa.int64()), pa.array(visits, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *more], [*rows.schema.names, "home", "visits"])

    kinds = ", ".join(f"{c} {t}" for c, t in classes.dtypes)
    placed = stored(classes.mapInArrow(place, f"{kinds}, home long, visits array<long>"))
    queries = placed.withColumn("cell", F.explode("visits")).withColumn("query", F.lit(True))
    held = placed.withColumn("cell", F.col("home")).withColumn("query", F.lit(False))
    key = ["label", "length", "cell"]
    sizes = (
        placed.select("label", "length", F.explode("visits").alias("cell"), "home").groupBy(*key)
        .agg(F.ceil(F.count("*") / BLOCK).alias("across"), F.ceil(F.greatest(F.lit(1), F.count_if(F.col("cell") == F.col("home"))) / BLOCK).alias("down"))
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        side = side.join(sizes, key).withColumn(f"{own}_at", F.pmod(F.xxhash64("id"), own))
        return side.withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    columns = [*key, "across_at", "down_at", "query", "id", "copies", "home", "visits", "embedding"]
    both = dealt(queries, "across", "down").select(*columns).unionByName(dealt(held, "down", "across").select(*columns))
    found = stored(both.groupBy(*key, "across_at", "down_at").applyInArrow(_compare(cosine), "id long, links long, root long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = linked_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    result = classes.join(links, "id", "left").join(components, "id", "left")
    result = result.select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("found"), F.coalesce("component", "id").alias("component"))
    known = good.join(result, ["label", "embedding"]).select("vec_id", F.col("found").alias("n_links"), F.col("component").alias("component_id"))
    rest = rows.where(~F.coalesce(sound, F.lit(False)))
    return known.unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
