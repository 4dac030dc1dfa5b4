"""Find near-duplicate embeddings with inverted lists and product quantisation, without losing a link.

Vectors are scaled to length one, where a cosine is a distance. Each lies in the list of its
nearest coarse centroid, and its offset from there is coded by subspaces. A search probes every
list that can hold a close enough vector, reads distances from tables of the codes, and leaves
out only what the known error of a code rules out; the rest is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.operators.components import connected_components
from cyclelens.session import materialize

BLOCK = 2048  # most rows of a list on either side of one comparison task, on average
LIST_ROWS = 5000  # vectors of a list, above which there are more lists
SLACK = 1e-5  # for rounding in single precision


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * x @ centroids.T).argmin(1)


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, passes: int = 12) -> np.ndarray:
    centroids = x[rng.permutation(len(x))[: min(k, len(x))]].copy()
    for _ in range(passes):
        near = _nearest(x, centroids)
        for i in np.unique(near):
            centroids[i] = x[near == i].mean(0)
    return centroids


@dataclass
class Index:
    """Coarse centroids, and one codebook per subspace for the offsets from them."""

    coarse: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def whole(cls, dim: int) -> Index:
        """One list and one code, for vectors of a length that no sample shows."""
        return cls(np.zeros((1, dim)), [np.zeros((1, dim))])

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, parts: int, codes: int, seed: int = 8) -> Index:
        rng = np.random.default_rng(seed)
        coarse = _k_means(sample, lists, rng)
        offsets = sample - coarse[_nearest(sample, coarse)]
        return cls(coarse, [_k_means(part, codes, rng) for part in np.array_split(offsets, min(parts, sample.shape[1]), axis=1)])

    def split(self, x: np.ndarray) -> list[np.ndarray]:
        return np.split(x, np.cumsum([b.shape[1] for b in self.books])[:-1], axis=1)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes, and the distance between each vector and what its codes stand for."""
        home = _nearest(x, self.coarse)
        parts = self.split(x - self.coarse[home])
        codes = np.stack([_nearest(p, b) for p, b in zip(parts, self.books)], axis=1)
        error = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(parts, self.books, codes.T))
        return home, codes, np.sqrt(error)

    def probes(self, x: np.ndarray, home: np.ndarray, radius: float) -> list[np.ndarray]:
        """All lists that can hold a vector within ``radius``.

        Such a vector lies beyond the plane half-way between two centroids, so the plane itself
        must be within the radius.
        """
        sizes = (self.coarse**2).sum(1)
        squares = sizes - 2 * x @ self.coarse.T  # less the square of x, which drops out below
        own = squares[np.arange(len(x)), home][:, None]
        between = sizes[:, None] + sizes - 2 * self.coarse @ self.coarse.T
        gaps = np.sqrt(np.maximum(between, 0))[home]
        return [np.flatnonzero(row) for row in squares - own <= 2 * (radius + SLACK) * gaps]

    def distances(self, queries: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to coded vectors of one list, added up from a table per subspace."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        for part, book, code in zip(self.split(queries - self.coarse[home]), self.books, codes.T):
            table = (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)
            total += table.astype(np.float32)[:, code]
        return np.sqrt(np.maximum(total, 0))


def _matrix(column: pd.Series) -> np.ndarray:
    """One row per vector, scaled by a power of two, which leaves cosines as they are and squares in range."""
    x = np.stack(column.to_list()).astype(np.float64)
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, initial=0))[1][:, None])


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def _smallest_reached(ids_a: np.ndarray, ids_b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the links between rows i of one side and j of the other, each linked id and the smallest it reaches."""
    nodes, at = np.unique(np.concatenate([ids_a[i], ids_b[j]]), return_inverse=True)
    a, b = at[: len(i)], at[len(i) :]
    low = np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return nodes, nodes[low]
        low = new


def linked_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    min_cosine: float = 0.98,
    sample_rows: int = 20_000,
    lists: int = 64,
    parts: int = 8,
    codes: int = 32,
) -> DataFrame:
    """(key, n_links, component_id, kept): near-duplicates of each vector among those with its label.

    Two vectors are linked if the cosine, in double precision, is ``min_cosine`` or more.
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest key that links
    reach, and ``kept`` marks that row. Rows without a label, and vectors that are null, empty,
    all zero or hold a null or non-finite component, are linked with nothing. Vectors are compared
    with those of their own length, each length with an index of its own. The indexes are fitted on
    up to ``sample_rows`` vectors, picked by a hash of their key; every vector is indexed and
    searched. There are ``lists`` lists, and more of them for more than ``lists`` * ``LIST_ROWS`` rows.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(F.col("label").isNotNull() & F.col("v").isNotNull() & usable(F.col("v")))
    # Only vectors with the same label and length meet.
    rows = rows.withColumn("label", F.concat_ws(":", F.size("v").cast("string"), "label"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toPandas()["v"]
    every = vectors.select(F.col(key).alias("id"))
    if not len(sample):
        return every.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    lists = max(lists, min(rows.count() // LIST_ROWS, len(sample) // 20))
    indexes: dict[int, Index] = {}
    for dim, part in sample.groupby(sample.map(len)):
        x = _matrix(part)
        indexes[dim] = Index.fit(x / np.linalg.norm(x, axis=1, keepdims=True), lists, parts, codes)
    index_of = lambda dim: indexes.get(dim) or Index.whole(dim)
    radius = math.sqrt(2 - 2 * min_cosine)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch["v"].map(len)):
                own, index = _matrix(rows["v"]), index_of(dim)
                unit = own / np.linalg.norm(own, axis=1, keepdims=True)
                home, code, error = index.encode(unit)
                yield rows.assign(home=home, codes=list(code), error=error, probes=index.probes(unit, home, radius))

    placed = materialize(
        rows.mapInPandas(place, "id bigint, label string, v array<double>, home int, codes array<int>, error double, probes array<int>"),
        "placed",
    )
    asking = placed.select("id", "label", "v", F.explode("probes").alias("home"))
    # How many blocks each side of a list needs; every block of one side meets every block of the other.
    blocks = lambda rows, name: rows.groupBy("label", "home").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    split = materialize(blocks(placed, "held").join(blocks(asking, "asked"), ["label", "home"]), "blocks")
    turn = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["label", "home", "row_block", "query_block", "id", "v", "codes", "error"]
    stored = placed.join(split, ["label", "home"]).withColumn("row_block", turn("held")).withColumn("query_block", all_of("asked"))
    queries = (
        asking.join(split, ["label", "home"])
        .withColumns({"query_block": turn("asked"), "codes": F.lit(None).cast("array<int>"), "error": F.lit(None).cast("double")})
        .withColumn("row_block", all_of("held"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        held, asks = rows[rows["error"].notna()], rows[rows["error"].isna()]
        none = pd.DataFrame({"id": [], "links": [], "low": []}).astype("int64")
        if not len(held) or not len(asks):
            return none
        a, b = _matrix(asks["v"]), _matrix(held["v"])
        norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
        ids_a, ids_b = asks["id"].to_numpy(), held["id"].to_numpy()
        near = index_of(a.shape[1]).distances(a / norm_a[:, None], int(held["home"].iloc[0]), np.stack(held["codes"].to_list()))
        i, j = np.nonzero(near <= radius + held["error"].to_numpy() + 1e-3)
        kept = []
        for begin in range(0, len(i), 1 << 17):
            p, q = i[begin : begin + (1 << 17)], j[begin : begin + (1 << 17)]
            cosine = np.einsum("ij,ij->i", a[p], b[q]) / (norm_a[p] * norm_b[q])
            good = (cosine >= min_cosine) & (ids_a[p] != ids_b[q])
            kept.append((p[good], q[good]))
        if not kept:
            return none
        i, j = (np.concatenate(side) for side in zip(*kept))
        counts = pd.Series(np.bincount(i, minlength=len(asks)), index=ids_a)
        nodes, low = _smallest_reached(ids_a, ids_b, i, j)
        return pd.DataFrame({"id": nodes, "links": counts.groupby(level=0).first().reindex(nodes, fill_value=0).to_numpy(), "low": low})

    found = stored.select(columns).union(queries.select(columns)).groupBy("label", "home", "row_block", "query_block")
    found = materialize(found.applyInPandas(compare, "id bigint, links bigint, low bigint"), "found")
    groups = connected_components(found, "id", "low")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    group = F.coalesce("component", "id")
    return (
        every.join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), group.alias("component_id"), (F.col("id") == group).alias("kept"))
    )
