"""Find periodic runs in texts: stretches of words that repeat themselves at once, again and again.

Suffixes that share their first words form classes. Classes are united by decreasing length of
what they share, and each keeps its positions in order. Two positions that become neighbours at a
distance of no more than the shared length are one period apart: they seed a run.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:binary>"


def _has_repeats(words: list[bytes], width: int) -> bool:
    """Whether any ``width`` words in a row may come twice; never wrong about a text that has such words."""
    if len(words) <= width:
        return False
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + len(mixed)]
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def suffix_classes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and how many words each suffix shares with the next."""
    n = len(words)
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ranks = [np.fromiter(map(number.__getitem__, words), np.int32, n)]
    width = 1
    while width < n and int(ranks[-1].max()) < n - 1:
        after = np.zeros(n, np.int64)
        after[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1].astype(np.int64) * (n + 1) + after, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.argsort(ranks[-1], kind="stable")
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = order[:-1] + shared, order[1:] + shared
        inside = np.maximum(a, b) < n
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        shared += same * (1 << level)
    return order, shared


def find_runs(words: list[bytes], min_repeats: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every longest stretch of ``min_repeats`` periods and ``min_words`` words or more.

    The period is the smallest one, and no neighbouring word extends the stretch. Sorted by start, then period.
    """
    # A run shares all but its first period with itself one period later.
    least = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, max(min_words, 2)))
    if not _has_repeats(words, least):
        return []
    order, shared = suffix_classes(words)
    joins = np.flatnonzero(shared >= least)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    root = list(range(len(words)))
    members: dict[int, list[int]] = {}
    runs = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def seed(i: int, j: int, common: int) -> None:
        period = j - i
        if period * (min_repeats - 1) <= common and common + period >= min_words and (i == 0 or words[i - 1] != words[j - 1]):
            runs.append((i, common + period, period))

    for a, b, common in zip(order[joins].tolist(), order[joins + 1].tolist(), shared[joins].tolist()):
        a, b = find(a), find(b)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        places = [bisect(large, i) for i in small]
        for k, (i, at) in enumerate(zip(small, places)):
            if at and (k == 0 or places[k - 1] < at):
                seed(large[at - 1], i, common)
            if at < len(large) and (k + 1 == len(small) or places[k + 1] > at):
                seed(i, large[at], common)
        for k, (i, at) in enumerate(zip(small, places)):
            large.insert(at + k, i)
        root[b], members[a] = a, large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return [w for w, dropped in zip(words, np.cumsum(gone).tolist()) if not dropped]


def periodic_runs(text: Column, min_repeats: int = 4, min_words: int = 6) -> Column:
    """Struct of a text's periodic ``runs`` and its ``text`` with each run cut to its first period.

    Words end at ASCII white space and are numbered from 0. In ``text`` they are joined by one
    space. A null, empty or blank text has no runs and an empty text. Overlapping runs are all listed.
    """

    @F.pandas_udf(RUNS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = (t or b"").split()
            runs = find_runs(words, min_repeats, min_words)
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(without_repeats(words, runs))))
        return pd.DataFrame(rows, columns=["runs", "text"])

    found = find(text.cast("binary"))
    return F.struct(found["runs"].alias("runs"), found["text"].cast("string").alias("text"))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, by exact comparison; ties go to the smallest start, then period. Null if there is none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
