"""Vocabulary divergence, periodic runs and nearest vectors, each against a plain brute-force version."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclelens.llm import divergence, neighbours, repeats


def plain_divergence(docs, min_docs, top):
    word = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    held, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        found = word.findall((text or "").translate(lower))
        groups[lang].add(source)
        held[lang].update(set(found))
        uses[lang, source].update(found)
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        own = {s: shares(uses[lang, s]) for s in sources}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(o, sum(gap(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s]
            telling = [(t, gap(own[s][t], whole[t])) for t in kept if uses[lang, s][t] and own[s][t] > whole[t]]
            for part, found, last in (("pair", pairs, None), ("term", telling, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                rows |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:last])}
    return rows


@pytest.mark.parametrize("limit, chunk, cells, sources", [(500_000, 1 << 24, 1 << 20, 256), (3, 50, 8, 2)])
def test_divergence_equals_plain_counts(spark, monkeypatch, limit, chunk, cells, sources):
    monkeypatch.setattr(divergence, "SENT_PREFIXES", limit)
    monkeypatch.setattr(divergence, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence, "SOURCES", sources)
    rng = random.Random(11)
    pool = ["Wald", "wälder", "waldweg", "waldwege", "a", "ab", "日本語", "ÉCOLE", "école", "it's", "x1y", "abcdefghijk", "abcdefghijl", "😀"]
    docs = [(" ".join(rng.choices(pool, k=rng.randrange(12))), rng.choice(["de", "en", None]), rng.choice(["s1", "s2", "ß", None])) for _ in range(120)]
    docs += [(None, "de", "empty"), ("", "fr", "only"), ("rare", "fr", "other"), ("waldweg " * 5000, "de", "s1")] + [docs[0]] * 3
    df = spark.createDataFrame([(*d, "clash", 1) for d in docs], "text string, lang string, source string, term string, uses int")
    got = divergence.source_divergence(df, 10, 3).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_divergence(docs, 10, 3)
    assert divergence.source_divergence(df.limit(0)).count() == 0


def plain_runs(words):
    runs = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            whole = words[i : i + length]
            smaller = any(all(whole[k] == whole[k + p] for k in range(length - p)) for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                runs.append((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_all_periods():
    rng = random.Random(12)
    for size in range(400):
        words = [rng.choice([b"a", b"b"]) for _ in range(size % 60)]
        for _ in range(rng.randrange(3)):
            part = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 6))]
            words += part * rng.randrange(1, 8) + part[: rng.randrange(len(part))]
        assert repeats.find_runs(words) == plain_runs(words), words


def test_repeats_are_cut_to_their_first_period(spark):
    texts = ["so " + "go on " * 5 + "now", "x " * 20000, "no repeats\there", None, "", " \n", "a a a a a", "\x1cé é é é é é é\x0b"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = df.select("doc_id", repeats.periodic_runs(F.col("text")).alias("r"), "text").withColumn("best", repeats.strongest_run(F.col("r.runs")))
    got = {r["doc_id"]: (r["r"]["text"], tuple(r["best"]) if r["best"] else None) for r in found.collect()}
    assert got == {
        0: ("so go on now", (1, 10, 2)), 1: ("x", (0, 20000, 1)), 2: ("no repeats here", None), 3: ("", None), 4: ("", None), 5: ("", None),
        6: ("a a a a a", None), 7: ("\x1cé é", (1, 6, 1)),
    }


def brute_force(rows, k):
    usable = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    want = {}
    for i, v in usable:
        if i % 10 == 0:
            apart = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in usable if j != i and len(w) == len(v))
            want[i] = apart[:k]
    return want


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 32))
    rows = [(i, (centres[i % 30] + rng.normal(size=32) * 0.5).tolist()) for i in range(1500)]
    # Copies, another length, and vectors that take no part.
    rows += [(1500 + i, rows[7][1]) for i in range(40)] + [(1600 + i, [float(i), 1.0, 2.0]) for i in range(5)]
    rows += [(1700, None), (1710, [0.0] * 32), (1720, [float("nan")] * 32), (1730, [None] * 32), (1740, []), (1750, [float("inf")] * 32)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, score double")
    got = defaultdict(list)
    for r in sorted(neighbours.nearest_vectors(df, F.col("vec_id") % 10 == 0).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append((r["score"], r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    want = brute_force(rows, 10)
    assert got.keys() == want.keys() and all(len(got[q]) == len(want[q]) for q in want)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    assert [i for _, i in got[1600]] == [1601, 1602, 1603, 1604]
    assert [i for _, i in got[1500]][:10] == [7, *range(1501, 1510)]
    assert neighbours.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_codes_within_a_radius_are_all_retrieved():
    rng = np.random.default_rng(6)
    codes = rng.integers(0, 256, (3000, 8), np.uint8)
    index = neighbours.SubstringIndex(codes)
    for radius in (0, 3, 7, 8, 13, 24, 31, 64):
        near = np.flatnonzero(np.bitwise_count(codes ^ codes[5]).sum(1, dtype=int) <= radius)
        assert index.within(codes[5], radius).tolist() == near.tolist()


def test_distances_of_extreme_sizes():
    a = np.array([[3e200, 4e200], [3e-200, 4e-200], [0.0, 0.0]])
    assert np.allclose(neighbours.distances(a, np.zeros(2)) / [5e200, 5e-200, 1], [1, 1, 0])
