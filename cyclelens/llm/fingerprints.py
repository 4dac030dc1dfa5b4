"""Fingerprints that stay alike when a text is edited.

A random walk copies each character one or more times before it moves on. All texts share the
same random choices, so after an insertion or deletion two walks soon meet again, and the edit
distance of the texts becomes the Hamming distance of the copies. A fingerprint holds samples of
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = 64  # characters are told apart by a hash of this many values
PHASES = 4096  # the walk's random choices repeat after so many steps
SAMPLES = 32  # samples from each stretch; a stretch is twice as long as the one before
FIRST = 3  # the first two stretches have 2^3 steps each
CHARS_AT_ONCE = 4_000_000


def _choices() -> tuple[np.ndarray, np.ndarray]:
    """For each class and phase, how many steps a character is copied; and the sampled steps, in order."""
    rng = np.random.default_rng(20)
    moves = rng.random((CLASSES, PHASES)) < 0.5
    moves[:, -1] = True
    stay = np.empty((CLASSES, PHASES), np.int32)
    ahead = np.ones(CLASSES, np.int32)
    for phase in range(PHASES - 1, -1, -1):
        ahead = np.where(moves[:, phase], 1, ahead + 1)
        stay[:, phase] = ahead
    stretches = [np.arange(SAMPLES) * (1 << FIRST) // SAMPLES]
    stretches += [np.sort(rng.integers(1 << k, 2 << k, SAMPLES)) for k in range(FIRST, 40)]
    return stay.ravel(), np.concatenate(stretches)


STAY, SAMPLED = _choices()
SYMBOLS = np.frombuffer(b"0123456789abcdefghijklmnopqrstuv", np.uint8)


def fingerprints(texts: list[str]) -> list[str]:
    """One fingerprint per text: for each stretch of its walk, a fixed number of sampled characters.

    All texts walk side by side, one character at a time; the longest ones walk on alone. A step
    beyond a text's end gives ``-``. An empty text has an empty fingerprint.
    """
    found = [""] * len(texts)
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    while order:
        size = taken = 0
        while taken < len(order) and (not taken or size + len(texts[order[taken]]) <= CHARS_AT_ONCE):
            size += len(texts[order[taken]])
            taken += 1
        group, order = [i for i in order[:taken] if texts[i]], order[taken:]
        if not group:
            continue
        lengths = np.array([len(texts[i]) for i in group])
        begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        codes = np.frombuffer("".join([texts[i] for i in group]).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = (codes * np.uint32(2654435761)) >> np.uint32(26)
        rows = codes.astype(np.int32) * PHASES
        times = np.empty(len(rows), np.int32)
        now = np.zeros(len(group), np.int32)
        walking = len(group)
        for step in range(int(lengths[0])):
            while lengths[walking - 1] <= step:
                walking -= 1
            at = begins[:walking] + step
            clock = now[:walking]
            clock += STAY.take(rows.take(at) + (clock & (PHASES - 1)))
            times[at] = clock
        symbols = SYMBOLS[codes & 31]
        for i, begin, length in zip(group, begins, lengths):
            own = times[begin : begin + length]
            seen = int(np.searchsorted(SAMPLED, own[-1]))
            held = symbols[begin + np.searchsorted(own, SAMPLED[:seen], "right")].tobytes().decode()
            found[i] = held + "-" * (-seen % SAMPLES)
    return found


def likeness(a: str, b: str) -> float:
    """Share of the two walks' steps on which they agree, from 0 to 1, estimated from the samples.

    Each stretch weighs as much as it is long, as far as the longer text reaches. Two empty
    texts are alike; an empty text and another are not.
    """
    if a == b:
        return 1.0
    size = max(len(a), len(b))
    x, y = (np.frombuffer(s.ljust(size, "-").encode(), np.uint8).reshape(-1, SAMPLES) for s in (a, b))
    used = (x != 45) | (y != 45)
    weights = 2.0 ** np.maximum(np.arange(len(x)) - 1, 0)
    return float(weights @ ((x == y) & used).sum(1) / (weights @ used.sum(1)))


def compare_texts(text: Column, *others: Column) -> Column:
    """Struct (fingerprint, others): a text's fingerprint, and per other text its fingerprint and likeness.

    ``others`` is an array of (fingerprint, likeness) in the order given. Whole texts are used; a
    null text is taken as empty. Equal texts have equal fingerprints and a likeness of 1. Texts
    that occur several times in a batch of rows are walked once.
    """
    kind = "fingerprint string, others array<struct<fingerprint:string,likeness:double>>"

    @F.pandas_udf(kind)
    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            columns = (columns,) if isinstance(columns, pd.Series) else columns
            columns = [[t or "" for t in column] for column in columns]
            distinct = list(dict.fromkeys(t for column in columns for t in column))
            known = dict(zip(distinct, fingerprints(distinct)))
            own, *rest = ([known[t] for t in column] for column in columns)
            pairs = [[{"fingerprint": y, "likeness": likeness(x, y)} for y in ys] for x, *ys in zip(own, *rest)]
            yield pd.DataFrame({"fingerprint": own, "others": pairs})

    return compare(text, *others)


def _best_in_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """For each text on the left, the most alike one on the right with a smaller key."""
    others = list(zip(right["key"], right["print"]))
    found = []
    for key, own in zip(left["key"], left["print"]):
        best = max(((likeness(own, other), -k) for k, other in others if k < key), default=None)
        if best:
            found.append((key, -best[1], best[0]))
    return pd.DataFrame(found, columns=["key", "copy_of", "likeness"])


def near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_likeness: float = 0.8, bands: int = 24, width: int = 8, block_rows: int = 200
) -> DataFrame:
    """(key, copy_of, likeness): texts that are near copies of another text with a smaller key.

    Each band samples ``width`` places of two neighbouring stretches: the two longest ones, and the
    two before the last, which a slightly shorter text has as its longest. Texts that agree on a band
    are compared with the band's smallest key first, which settles a group of copies at one comparison
    per text. A text that is unlike it is compared with all others of the band, in blocks of about
    ``block_rows`` texts. Each text is listed once, with its best match. Texts without a match, and
    null or empty texts, are not listed.
    """
    own = docs.select(F.col(key).alias("key"), compare_texts(F.col(text))["fingerprint"].alias("print")).where("print != ''")
    rng = np.random.default_rng(21)
    last = 2 * SAMPLES
    places = [rng.integers(1, last + 1, width) for _ in range(bands)]

    def keys(end):
        letters = lambda b: F.concat(*[F.substr("print", F.greatest(F.lit(1), end - last + int(p)), F.lit(1)) for p in places[b]])
        return [F.when(end > 0, F.xxhash64(F.lit(b), end, letters(b))) for b in range(bands)]

    ends = F.length("print"), F.length("print") - SAMPLES
    banded = own.select("key", F.explode(F.array_distinct(F.array_compact(F.array(*keys(ends[0]), *keys(ends[1]))))).alias("band"))
    sizes = banded.groupBy("band").agg(F.min("key").alias("copy_of"), F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"), F.count("*").alias("texts")).where("texts > 1")
    pairs = banded.join(sizes, "band").where(F.col("key") > F.col("copy_of")).select("key", "copy_of").distinct()

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)

    with_first = (
        pairs.join(own, "key")
        .join(own.select(F.col("key").alias("copy_of"), F.col("print").alias("first_print")), "copy_of")
        .select("key", "copy_of", alike("print", "first_print").alias("likeness"))
        .where(F.col("likeness") >= min_likeness)
    )
    # In a band of two, the first comparison was the only one.
    open_rows = banded.join(sizes.where("texts > 2"), "band").where(F.col("key") > F.col("copy_of")).join(with_first.select("key"), "key", "left_anti")
    block = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = open_rows.select("key", "band", block.alias("mine"), every.alias("other")).join(own, "key")
    right = (
        banded.join(sizes, "band")
        .join(open_rows.select("band"), "band", "left_semi")
        .select("key", "band", every.alias("mine"), block.alias("other"))
        .join(own, "key")
    )
    kind = own.schema["key"].dataType.simpleString()
    by = ["band", "mine", "other"]
    # Both sides come from the same rows; toDF gives the columns of one of them an identity of their own.
    in_blocks = left.groupBy(*by).cogroup(right.toDF(*right.columns).groupBy(*by)).applyInPandas(_best_in_block, f"key {kind}, copy_of {kind}, likeness double")
    return (
        with_first.union(in_blocks.where(F.col("likeness") >= min_likeness))
        .groupBy("key")
        .agg(F.max_by(F.struct("copy_of", "likeness"), F.struct("likeness", -F.col("copy_of"))).alias("best"))
        .select(F.col("key").alias(key), "best.copy_of", "best.likeness")
    )
