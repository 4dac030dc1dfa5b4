"""Group near-duplicate texts by the overlap of their word shingles.

MinHash signatures find candidates in bands. Candidates are compared batch by batch of their
signatures and dropped as soon as the posterior chance of a link falls below the accepted miss
probability; the survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.operators.components import connected_components
from cyclelens.session import materialize

CACHED_WORDS = 100_000
# What one block of a band holds, on average.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 2_000_000
BROADCAST_IDS = 2_000_000  # 16 MB of ids


class _WordHashes(dict):
    """Word -> 64-bit hash; bounded in size, and emptied at the end of a task that signs texts."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of a text's runs of ``words`` words, sorted.

    Words end at ASCII white space, and the letters A to Z are lower-cased. A shorter text is one
    shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[i : len(hashed) - width + 1 + i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@dataclass(frozen=True)
class Scheme:
    """How texts are compared: shingles of ``words`` words, linked from ``percent`` per cent overlap on.

    ``miss`` is the accepted chance to miss a link, for the bands and again for the comparison.
    """

    words: int = 5
    percent: int = 80
    miss: float = 1e-6
    batch: int = 32

    @cached_property
    def rows(self) -> int:
        """Hashes per band: as many as fewer than 48 bands allow, so that little else collides."""
        return max(r for r in range(1, 17) if self._bands(r) <= 48)

    def _bands(self, rows: int) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - min(self.percent / 100, 0.999999) ** rows))

    @cached_property
    def bands(self) -> int:
        return self._bands(self.rows)

    @cached_property
    def multipliers(self) -> np.ndarray:
        return np.random.default_rng(4).integers(0, 1 << 32, self.rows * self.bands, np.uint32) | np.uint32(1)

    def signature(self, own: np.ndarray) -> np.ndarray:
        """The least product per multiplier, over all shingles."""
        folded = (own ^ (own >> np.uint64(32))).astype(np.uint32)
        least = np.full(len(self.multipliers), 0xFFFFFFFF, np.uint32)
        for i in range(0, len(folded), 512):
            np.minimum(least, (folded[i : i + 512, None] * self.multipliers).min(0), out=least)
        return least

    def least_matches(self, compared: int) -> int:
        """Matches among ``compared`` hashes below which a link is less likely than ``miss``.

        With a uniform prior, the posterior chance of a similarity above s after m of n matches
        equals that of at most m successes in n + 1 trials with chance s. One in 256 hashes
        matches by accident, since the lowest byte of each is kept; the highest is 0 for long texts.
        """
        s = self.percent / 100
        s += (1 - s) / 256
        total = 0.0
        for m in range(compared + 1):
            total += math.comb(compared + 1, m) * s**m * (1 - s) ** (compared + 1 - m)
            if total >= self.miss:
                return m
        return compared

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared > 0 and 100 * shared >= self.percent * (len(a) + len(b) - shared)


def signatures(docs: DataFrame, scheme: Scheme, key: str, text: str) -> DataFrame:
    """(key, size, content, signature, bands): set size, digest of the set, one byte per hash, band keys."""

    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(sign_all, batches)
        _hashes.clear()

    def sign_all(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            own = shingles(t, scheme.words)
            if not len(own):
                rows.append((0, b"", b"", []))
                continue
            least = scheme.signature(own)
            parts = least.reshape(scheme.bands, scheme.rows)
            bands = [xxhash.xxh64_intdigest(part.tobytes(), i) - (1 << 63) for i, part in enumerate(parts)]
            rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), least.astype(np.uint8).tobytes(), bands))
        return pd.DataFrame(rows, columns=["size", "content", "signature", "bands"])

    kind = "size bigint, content binary, signature binary, bands array<bigint>"
    return docs.select(F.col(key).alias("key"), F.pandas_udf(sign, kind)(text).alias("s")).select("key", "s.*")


def _steps(scheme: Scheme) -> list[tuple[int, int, int]]:
    """(begin, end, least matches up to there) of every batch of hashes."""
    total = scheme.rows * scheme.bands
    ends = [*range(scheme.batch, total, scheme.batch), total]
    return [(begin, end, scheme.least_matches(end)) for begin, end in zip([0, *ends], ends)]


def compare_signatures(x: np.ndarray, y: np.ndarray, steps: list[tuple[int, int, int]]) -> np.ndarray:
    """Matching hashes of each row of x (or of its only row) and y; -1 once a batch rules a link out."""
    found = np.full(len(y), -1)
    open_, matches = np.arange(len(y)), np.zeros(len(y), int)
    for begin, end, least in steps:
        own = x[:, begin:end] if len(x) == 1 else x[open_, begin:end]
        matches = matches + (own == y[open_, begin:end]).sum(1)
        stays = matches >= least
        open_, matches = open_[stays], matches[stays]
    found[open_] = matches
    return found


def _rows_of(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)


def _matches(scheme: Scheme, a: Column, b: Column) -> Column:
    """Matching hashes of two signatures, or null if a link is ruled out."""
    steps = _steps(scheme)

    @F.pandas_udf("int")
    def compare(xs: pd.Series, ys: pd.Series) -> pd.Series:
        found = compare_signatures(_rows_of(xs), _rows_of(ys), steps) if len(xs) else np.empty(0, int)
        return pd.Series(found).astype("Int32").mask(found < 0)

    return compare(a, b)


def _between_groups(mixed: DataFrame, members: DataFrame, scheme: Scheme) -> DataFrame:
    """Confirmed links (a, b) that join all groups which links between rows of a band can join.

    A band is cut into blocks of bounded text, and each task compares two of them in place. A pair
    is compared in the first band it shares, and only while its groups are apart, so a task returns
    fewer links than it has rows.
    """
    steps, percent, words = _steps(scheme), scheme.percent, scheme.words
    heavy = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES)
    blocks = materialize(mixed.groupBy("band").agg(F.ceil(heavy).cast("int").alias("blocks")), "blocks")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "own").alias("low"), F.greatest(i, "own").alias("high")))
    rows = mixed.join(blocks, "band").withColumn("own", own).select("band", "key", "size", "group", "own", F.inline(meets)).join(members, "key")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        marks, bands = _rows_of(rows["signature"]), np.stack(rows["bands"].to_list())
        key, size, own = (rows[c].to_numpy() for c in ("key", "size", "own"))
        group = np.unique(rows["group"], return_inverse=True)[1]
        texts, sets = rows["text"].to_list(), {}
        place = int((bands[0] == rows["band"].iloc[0]).argmax())
        across = rows["low"].iloc[0] != rows["high"].iloc[0]

        def own_set(i: int) -> np.ndarray:
            if i not in sets:
                sets[i] = shingles(texts[i], words)
            return sets[i]

        found = []
        for i in range(len(rows)):
            later = slice(i + 1, None)
            fits = (group[later] != group[i]) & (np.minimum(size[later], size[i]) * 100 >= np.maximum(size[later], size[i]) * percent)
            if across:
                fits &= own[later] != own[i]
            others = np.flatnonzero(fits) + i + 1
            if len(others):
                others = others[(bands[others] == bands[i]).argmax(1) == place]
            if len(others):
                matches = compare_signatures(marks[i : i + 1], marks[others], steps)
                for j in others[np.argsort(-matches, kind="stable")[: (matches >= 0).sum()]]:
                    if group[j] != group[i] and scheme.linked(own_set(i), own_set(j)):
                        found.append((key[i], key[j]))
                        group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"])

    kind = mixed.schema["key"].dataType.simpleString()
    return rows.groupBy("band", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}")


class _Links:
    """Confirms candidate pairs on the texts of the rows that have any."""

    def __init__(self, scheme: Scheme, signed: DataFrame, texts: DataFrame):
        self.scheme, self.signed, self.texts = scheme, signed, texts

    def likely(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that survive the comparison of signatures, with their matches."""
        side = lambda name: self.signed.select(F.col("key").alias(name), F.col("signature").alias(f"_{name}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return both.select("a", "b", _matches(self.scheme, F.col("_a"), F.col("_b")).alias("matches")).where("matches is not null")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose full shingle sets overlap enough."""
        scheme = self.scheme

        @F.pandas_udf("boolean")
        def linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for xs, ys in batches:
                known = {}  # the same few texts stand on one side of many pairs
                for y in ys:
                    known[y] = known.get(y, 0) + 1
                sets = {y: shingles(y, scheme.words) for y, n in known.items() if n > 1}
                yield pd.Series([scheme.linked(shingles(x, scheme.words), sets[y] if y in sets else shingles(y, scheme.words)) for x, y in zip(xs, ys)], dtype=bool)

        side = lambda name: self.texts.select(F.col("key").alias(name), F.col("text").alias(f"_{name}"))
        return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").where(linked("_a", "_b")).select("a", "b")


def near_duplicates(docs: DataFrame, scheme: Scheme = Scheme(), key: str = "doc_id", text: str = "text", rounds: int = 2) -> DataFrame:
    """(key, n_shingles, component_id, kept): the group of near-duplicates that each row belongs to.

    Rows are linked if their shingle sets overlap by ``scheme.percent`` per cent of their union;
    ``component_id`` is the smallest key that a row reaches over links, and ``kept`` marks that
    row. Rows with equal sets are linked. A null, empty or blank text is linked with nothing. Of
    repeated rows with the same key, all are kept or none.

    Large groups are never compared pair by pair. Equal sets count as one member. In each round,
    every band picks a member by chance, the others are compared with it, and groups grow by the
    best confirmed link of each row. What then still lies in different groups of the same band is
    compared in full, in blocks, so no link between groups is lost to the shortcut.
    """
    signed = materialize(signatures(docs, scheme, key, text), "signatures")
    classes = materialize(signed.where("size > 0").groupBy("content").agg(F.min("key").alias("first")), "classes")
    members = signed.join(classes.select(F.col("first").alias("key")), "key", "left_semi").dropDuplicates(["key"])
    banded = members.select("key", "size", F.explode("bands").alias("band"))
    shared = materialize(banded.groupBy("band").count().where("count > 1").select("band"), "bands")
    banded = materialize(banded.join(shared, "band", "left_semi"), "members")

    ids = materialize(banded.select("key").distinct(), "candidates")
    near = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = materialize(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(near, "key", "left_semi").dropDuplicates(["key"]), "texts")
    found = _Links(scheme, signed.join(near, "key", "left_semi").select("key", "signature", "bands").dropDuplicates(["key"]), texts)

    links = None
    groups = ids.select(F.col("key").alias("node"), F.col("key").alias("component")).limit(0)
    fits = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * scheme.percent
    for turn in range(rounds + 1):
        now = materialize(
            banded.join(groups, banded["key"] == groups["node"], "left").select("band", "key", "size", F.coalesce("component", "key").alias("group")), "grouped"
        )
        if turn < rounds:
            chance = F.struct(F.xxhash64("key", "band", F.lit(turn)), "key", "size", "group")
            picked = now.groupBy("band").agg(F.min(chance).alias("p"), F.min("group").alias("low"), F.max("group").alias("high"))
            picked = materialize(picked.where("low != high").select("band", F.col("p.key").alias("b"), F.col("p.size").alias("b_size"), F.col("p.group").alias("b_group")), "picked")
            pairs = now.join(picked, "band").where((F.col("group") != F.col("b_group")) & fits(F.col("size"), F.col("b_size")))
            likely = found.likely(pairs.select(F.col("key").alias("a"), "b").distinct())
            likely = likely.groupBy("a").agg(F.max(F.struct("matches", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
            new = materialize(found.confirmed(likely), "confirmed")
            links = new if links is None else links.union(new)
        else:
            open_ = now.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
            mixed = materialize(now.join(materialize(open_.select("band"), "open"), "band", "left_semi"), "mixed")
            links = links.union(materialize(_between_groups(mixed, found.signed.join(texts, "key"), scheme), "confirmed"))
        groups = connected_components(links)
    group = F.coalesce("component", "first", "key")
    return (
        signed.select("key", "size", "content")
        .join(classes, "content", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), group.alias("component_id"), (F.col("key") == group).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, scheme: Scheme = Scheme(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stand for their group of near-duplicates, unchanged, and every row that has none."""
    gone = materialize(near_duplicates(docs, scheme, key, text).where(~F.col("kept")).select(key).distinct(), "duplicates")
    return docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone, key, "left_anti")
