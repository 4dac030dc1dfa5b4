"""Search for the nearest vectors by binary codes, each split into substrings that are indexed.

Vectors are centred, turned by a learned rotation and reduced to their signs. Codes within a radius
of r differing bits agree, in at least one of m substrings, up to r / m bits; looking up all such
substrings retrieves every code within the radius. What is found is ranked on the vectors themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclelens.llm.vectors import usable
from cyclelens.session import materialize

BYTE_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8))
BLOCK_VALUES = 4_000_000  # vector components on either side of one search task, at most on average
SMALL_BLOCK = 1024  # rows below which a block is not split further to occupy more cores


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between rows; a common power of two keeps squares of any size in range."""
    gaps = a - b
    exponent = np.frexp(np.abs(gaps).max(axis=1, initial=0))[1]
    return np.ldexp(np.sqrt((np.ldexp(gaps, -exponent[:, None]) ** 2).sum(axis=1)), exponent)


def _nearest(x: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    squares = (x**2).sum(1) - 2 * queries @ x.T
    return np.argpartition(squares, k - 1, axis=1)[:, :k]


@dataclass
class Codes:
    """A centre, a scale and a rotation whose signs are the code, and the radius of a search in bits."""

    centre: np.ndarray
    scale: float
    rotation: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, bits: int = 64, reach: float = 0.98, passes: int = 20, probes: int = 500, seed: int = 13) -> Codes:
        """Rotate the main axes so that signs lose little, and measure how far apart codes of neighbours are.

        The radius covers the share ``reach`` of the ``k`` nearest vectors of ``probes`` sampled ones.
        """
        scale = float(np.abs(sample).max()) or 1.0
        x = sample / scale
        centre = x.mean(0)
        axes = np.linalg.svd(x - centre, full_matrices=False)[2][:bits].T
        flat = (x - centre) @ axes
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(passes):
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
            turn = left @ right
        made = cls(centre, scale, axes @ turn, 8 * -(-axes.shape[1] // 8))
        if len(x) > k:
            codes = made.encode(sample)
            near = _nearest(x, x[:probes], k + 1)
            apart = np.bitwise_count(codes[:probes, None] ^ codes[near]).sum(-1, dtype=int)
            made.radius = int(np.quantile(np.sort(apart, axis=1)[:, 1:], reach, method="higher"))
        return made

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.packbits((x / self.scale - self.centre) @ self.rotation > 0, axis=1)


class SubstringIndex:
    """The rows of a block by each byte of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(part, kind="stable") for part in codes.T]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(part, minlength=256))]) for part in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in ``radius`` bits or fewer.

        If all of the first radius % m + 1 substrings differed in more than radius // m bits, and
        the others in as many at least, the codes would be farther apart.
        """
        each, extra = divmod(radius, len(code))
        found = np.zeros(len(self.codes), bool)
        for j, own in enumerate(code):
            flips = each if j <= extra else each - 1
            for value in np.flatnonzero(BYTE_BITS[np.arange(256) ^ int(own)] <= flips):
                found[self.order[j][self.starts[j][value] : self.starts[j][value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=int) <= radius]


def nearest_vectors(
    vectors: DataFrame, asks: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", sample_rows: int = 10_000
) -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` nearest vectors of each row for which ``asks`` holds.

    Score is the Euclidean distance, in double precision; ties go to the smaller key. A row is not
    its own neighbour. Where fewer than ``k`` others exist, all are listed. Null, empty and zero
    vectors, those with a null or non-finite component, and rows without a key take no part.
    Vectors are compared with those of their own length.

    Codes are learned from up to ``sample_rows`` vectors, picked by a hash of their key; every
    vector is indexed. A neighbour is missed if its code lies beyond the learned radius. Equal
    vectors are indexed once, with their ``k`` + 1 smallest keys, so that copies cost nothing.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & usable(F.col("v"))).withColumn("dim", F.size("v"))
    same = Window.partitionBy("v").orderBy("id")
    first = rows.select("id", "v", "dim").withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    held = materialize(first.groupBy("v", "dim").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("id", F.get("ids", F.lit(0))), "vectors")
    queries = materialize(rows.where("asks").select("id", "v", "dim"), "queries")

    sample = held.orderBy(F.xxhash64("id")).limit(sample_rows).select("dim", "v").toPandas()
    # A length that the sample lacks has no codes: its few vectors are all compared.
    models = {dim: Codes.fit(np.stack(part.to_list()), k) for dim, part in sample.groupby("dim")["v"]}

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n = F.count("*")
    blocks = lambda name, spread: F.ceil(F.greatest(n * F.col("dim") / BLOCK_VALUES, F.least(n / SMALL_BLOCK, F.lit(spread)))).cast("int").alias(name)
    split = held.groupBy("dim").agg(blocks("blocks", cores)).join(queries.groupBy("dim").agg(blocks("query_blocks", 1)), "dim")
    split = materialize(split, "blocks")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["dim", "block", "query_block", "id", "v", "asks"]
    indexed = held.join(split, "dim").withColumn("block", own("blocks")).withColumn("query_block", all_of("query_blocks")).withColumn("asks", F.lit(False))
    asking = queries.join(split, "dim").withColumn("query_block", own("query_blocks")).withColumn("block", all_of("blocks")).withColumn("asks", F.lit(True))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asked, block = rows[rows["asks"]], rows[~rows["asks"]]
        found = []
        if len(asked) and len(block):
            x, ids = np.stack(block["v"].to_list()), block["id"].to_numpy()
            model = models.get(x.shape[1])
            index = SubstringIndex(model.encode(x)) if model else None
            for query, v in zip(asked["id"], asked["v"]):
                near = np.arange(len(x))
                if model:
                    code, radius = model.encode(v[None])[0], model.radius
                    near = index.within(code, radius)
                    while len(near) < min(k + 1, len(x)):
                        radius += len(code)
                        near = index.within(code, radius)
                apart = distances(x[near], v)
                best = np.lexsort((ids[near], apart))[: k + 1]
                found.append(pd.DataFrame({"query_id": query, "first": ids[near[best]], "score": apart[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "first": [], "score": []})

    kind = held.schema["id"].dataType.simpleString()
    found = indexed.select(columns).union(asking.select(columns)).groupBy("dim", "block", "query_block").applyInPandas(search, f"query_id {kind}, first {kind}, score double")
    order = Window.partitionBy("query_id")
    best = found.withColumn("rank", F.row_number().over(order.orderBy("score", "first"))).where(F.col("rank") <= k + 1).drop("rank")
    members = best.join(held.select(F.col("id").alias("first"), "ids"), "first").select("query_id", F.explode("ids").alias("id"), "score")
    ranked = members.where(F.col("id") != F.col("query_id")).withColumn("rank", F.row_number().over(order.orderBy("score", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
