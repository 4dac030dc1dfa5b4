"""Operators that relate rows to each other: near-duplicates, lines, mixing, vectors."""

import heapq
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cyclelens.llm import lines, minhash, mixing, vectors
from cyclelens.operators.components import connected_components


def smallest_reached(ids, links):
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(50, i) for i in range(40, 60)] + [(70, 70), (81, 80), (80, 81)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: low for i, low in smallest_reached({x for l in links for x in l}, links).items() if i != 70}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(500)}" for _ in range(60)]
    texts = [" ".join(w if rng.random() > 0.02 else "new" + str(rng.random()) for w in base) for _ in range(30)]
    texts += [None, "", " \n", "one", "ONE", "one two", texts[3], texts[3].upper(), "x " * 5000, "x " * 4000]
    scheme = minhash.Scheme(words=3, percent=85)
    sets = [set(minhash.shingles(t, 3).tolist()) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] & sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    low = smallest_reached(range(len(sets)), links)
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, size string")
    got = {r["doc_id"]: r for r in minhash.near_duplicates(df, scheme).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(s), low[i], low[i] == i) for i, s in enumerate(sets)}


def test_unrelated_long_texts_are_ruled_out():
    scheme, rng = minhash.Scheme(words=3, percent=85), np.random.default_rng(1)
    signed = [scheme.signature(rng.integers(0, 1 << 63, 3000, np.uint64)).astype(np.uint8) for _ in range(20)]
    steps = minhash._steps(scheme)
    assert (minhash.compare_signatures(np.stack(signed[:1]), np.stack(signed[1:]), steps) == -1).all()
    assert (minhash.compare_signatures(np.stack(signed[:1]), np.stack(signed[:1]), steps) == scheme.rows * scheme.bands).all()


def test_boilerplate_goes_and_copied_documents_stay(spark):
    notice = "All rights are reserved here."
    docs = [(i, f"own line of text number {i}\n{notice}\nthe last line of number {i}", f"s{i % 12}") for i in range(24)]
    docs += [(100 + i, "a copied first line of text\na copied second line of text\na copied third line", f"s{i % 12}") for i in range(24)]
    docs += [(200, None, None), (201, "", "s1"), (202, notice, "s2")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in lines.drop_boilerplate_lines(df, lines.boilerplate_lines(df)).collect()}
    assert got[3]["text"] == "own line of text number 3\nthe last line of number 3" and got[3]["lines_removed"] == 1
    assert got[105]["lines_removed"] == 0 and (got[200]["text"], got[201]["text"], got[202]["text"]) == (None, "", "")
    assert len(got) == len(docs)


def test_shared_lines_equal_an_exact_count_of_sites(spark):
    # Line k stands on k sites, several times on each, so many lines lie at or beside the threshold.
    rng = random.Random(5)
    pages = [(f"s{site}", f"line {k}") for k in range(1, 41) for site in rng.sample(range(60), k) for _ in range(2)]
    rng.shuffle(pages)
    texts = [(site, f"{line}\n \nonly here {i}") for i, (site, line) in enumerate(pages)] + [(None, f"line 7\nno site {i}") for i in range(9)]
    df = spark.createDataFrame([*texts, ("s1", None), ("s2", "")], "source string, text string")
    for min_sites in (3, 8, 20):
        found = lines.shared_lines_found(df, "text", "source", min_sites).select(F.explode("_found").alias("line")).distinct()
        wanted = spark.createDataFrame([(f"line {k}",) for k in range(min_sites, 41)], "line string").select(F.xxhash64("line").alias("line"))
        assert {r["line"] for r in found.collect()} == {r["line"] for r in wanted.collect()}


def test_line_dedup_replaces_a_column_with_its_name(spark):
    df = spark.createDataFrame([(1, "a text", "s", 5)], "doc_id long, text string, source string, lines_removed int")
    assert lines.drop_boilerplate_lines(df, lines.boilerplate_lines(df)).collect() == [(1, "a text", "s", 0)]


def test_whole_notices_go_beside_a_large_group_of_copies(spark):
    # Made-up texts: a notice of two lines, one of them short, at the start or the end.
    notice = "Read on.\nAll rights are reserved here."
    own = lambda i: f"own line of text number {i}\nthe last line of number {i}"
    docs = [(i, f"{notice}\n{own(i)}" if i % 2 else f"{own(i)}\n{notice}", f"s{i % 12}") for i in range(24)]
    docs += [(100 + i, f"a copied first line of text\na copied last line\n{notice}", f"s{i % 12}") for i in range(200)]
    # Edited copies: each has one long line that differs by a word.
    docs += [(400 + i, f"this line is in all edited copies\n{'many words of an extraordinary line ' * 4} w{i}\nand so is this", f"s{i % 12}") for i in range(24)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in lines.drop_boilerplate_lines(df, lines.boilerplate_lines(df)).collect()}
    assert all(got[i]["text"] == own(i) and got[i]["lines_removed"] == 2 for i in range(24))
    assert got[150]["text"] == "a copied first line of text\na copied last line"
    assert all(got[400 + i]["lines_removed"] == 0 for i in range(24))


def test_mixture_stays_within_one_block_of_its_targets(spark):
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    rows = [(i, s) for i, s in enumerate("a" * 600 + "b" * 300 + "c" * 100)]
    df = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mix_sources(df, weights, block_rows=10, slots=100, bins=4).collect()
    assert len({(r["mix_block"], r["mix_row"]) for r in mixed}) == len(rows)
    order = {r["mix_block"]: r["source"] for r in mixed}
    quota = {s: sum(x == s for x in order.values()) / len(order) for s in weights}
    seen = defaultdict(int)
    for slot in sorted(order):
        seen[order[slot]] += 1
        assert all(abs(seen[s] - quota[s] * (slot + 1)) < 1 for s in weights)


def test_mixture_keeps_to_the_given_weights_however_long(spark):
    # One source as large as half of the 19 others together, with the weights that follow from it.
    sizes = {"big": 9500, **{f"s{i:02}": 1000 for i in range(19)}}
    df = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id long, source string")
    order = {r["mix_block"]: r["source"] for r in mixing.mix_sources(df, block_rows=1, slots=100, bins=4).collect()}
    assert len(order) == sum(sizes.values())
    total = sum(n**0.5 for n in sizes.values())
    seen = defaultdict(int)
    # Until the first source runs out, every slot is taken.
    for slot in range(20000):
        seen[order[slot]] += 1
        assert all(abs(seen[s] - n**0.5 / total * (slot + 1)) < 1 for s, n in sizes.items())


def test_slots_dealt_side_by_side_equal_one_sequential_pass(spark):
    # Several slices long; sources run out one after another, and one share is rare.
    blocks = {"big": 3000, "rare": 2, "late": 900, **{f"s{i}": 40 * i + 1 for i in range(9)}}
    units = {"big": 40, "rare": 1, "late": 9, **{f"s{i}": 10 + i for i in range(9)}}
    scale = mixing.UNITS / sum(units.values())
    exact = {s: round(u * scale) for s, u in units.items()}
    flow = lambda s, block: sum(min(Fraction(n), Fraction(exact[k] * block, exact[s])) for k, n in blocks.items())
    place = {s: i for i, s in enumerate(sorted(blocks, key=lambda s: (Fraction(blocks[s], exact[s]), s)))}
    edges = {s: [flow(s, b) for b in range(n + 1)] for s, n in blocks.items()}
    jobs = sorted((int(edges[s][b]), -int(-edges[s][b + 1] // 1), place[s], b, s) for s, n in blocks.items() for b in range(n))
    waiting, expected = [], {}
    for slot in range(len(jobs)):
        while jobs and jobs[0][0] <= slot:
            heapq.heappush(waiting, jobs.pop(0)[1:])
        deadline, _, block, source = heapq.heappop(waiting)
        assert slot < deadline
        expected[slot] = (source, block)
    dealt = mixing.deal_slots(spark, blocks, {s: float(u) for s, u in units.items()}).collect()
    assert len(dealt) == len(expected) and {r["slot"]: (r["source"], r["block"]) for r in dealt} == expected


def test_mixture_replaces_columns_with_its_names(spark):
    df = spark.createDataFrame([(1, "a", 7, 7, 7), (None, "b", 7, 7, 7)], "doc_id long, source string, mix_block int, bin int, slot int")
    mixed = mixing.mix_sources(df)
    assert mixed.columns == ["doc_id", "source", "bin", "slot", "mix_block", "mix_row"]
    assert sorted((r["mix_block"], r["bin"], r["slot"]) for r in mixed.collect()) == [(0, 7, 7), (1, 7, 7)]


def test_mixture_handles_missing_sources_and_no_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "doc_id long, source string")
    assert mixing.in_mixed_order(df).count() == 3
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_linked_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(4, 16))
    v = np.repeat(centre, 40, axis=0) + rng.normal(size=(160, 16)) * 0.12
    rows = [(i, [float(x) for x in a], i % 2) for i, a in enumerate(v)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 0), (904, rows[0][1], None)]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = [(i, j) for i in range(160) for j in range(i) if (i - j) % 2 == 0 and unit[i] @ unit[j] >= 0.98]
    count = defaultdict(int)
    for pair in links:
        for i in pair:
            count[i] += 1
    low = smallest_reached([r[0] for r in rows], links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.linked_vectors(df, lists=8, codes=8).collect()}
    assert links and got == {i: (count[i], low[i], low[i] == i) for i, *_ in rows}
    assert vectors.linked_vectors(df.limit(0)).count() == 0


def test_vectors_of_any_length_and_size_are_linked(spark):
    rows = [(i, [1.0, float(i % 2), 2.0], 1) for i in range(6)] + [(10, [3.0, 4.0], 1), (11, [3.0, 4.0], 1), (12, [3.0, 4.0], 2)]
    rows += [(20, [1e200, 1e200, 0.0], 1), (21, [1e-200, 1e-200, 0.0], 1), (22, [5.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for sample in (20_000, 1):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.linked_vectors(df, sample_rows=sample, lists=2, codes=2).collect()}
        assert got == {0: (2, 0), 2: (2, 0), 4: (2, 0), 1: (2, 1), 3: (2, 1), 5: (2, 1), 10: (1, 10), 11: (1, 10), 12: (0, 12), 20: (1, 20), 21: (1, 20), 22: (0, 22)}


def test_pipeline_keeps_one_of_each_good_document(spark, tmp_path):
    # Made-up documents: prose, a near copy, and spam that the labels reject.
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choice("the quick fox reads a long book in the green garden by the old river".split()) + rng.choice(["", "s"]) for _ in range(80))
    good = {i: prose() for i in range(40)}
    docs = {**good, 50: good[3] + " end", 51: good[4], **{100 + i: "WIN$$$ now!!! " * (20 + i) for i in range(40)}}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 100), 0) for i in docs], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(good) and all(len(r["ids"]) > 0 for r in got.values())
    assert got[7]["decoded"].split() == good[7].split()
