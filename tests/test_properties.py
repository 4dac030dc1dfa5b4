"""Property tests: the join helpers against brute force, episode tiling, partition-count independence."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import data_dir
from cyclelens.operators import regimes
from cyclelens.operators.joins import asof_lookup, band_join, interval_lookup
from cyclelens.plans import analytics

BASE = dt.date(2019, 11, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["A", "B", "C"])
offsets = st.integers(min_value=0, max_value=900)


@SETTINGS
@given(
    rows=st.dictionaries(st.tuples(keys, offsets), st.floats(-100, 100, allow_nan=False), max_size=40),
    probes=st.lists(st.tuples(keys, offsets), max_size=15),
)
def test_asof_lookup_matches_brute_force(spark, rows, probes):
    row_df = spark.createDataFrame(
        [(k, BASE + dt.timedelta(days=o), v) for (k, o), v in rows.items()], "k string, d date, v double"
    )
    probe_df = spark.createDataFrame(
        [(k, BASE + dt.timedelta(days=o), i) for i, (k, o) in enumerate(probes)], "k string, pd date, pid int"
    )
    got = {(r.pid, r.anchor_date, r.anchor_v) for r in asof_lookup(row_df, probe_df, ["k"], "d", "pd", ["v"]).collect()}
    want = set()
    for i, (k, o) in enumerate(probes):
        earlier = [(ro, v) for (rk, ro), v in rows.items() if rk == k and ro <= o]
        if earlier:
            ro, v = max(earlier)
            want.add((i, BASE + dt.timedelta(days=ro), v))
    assert got == want


@SETTINGS
@given(
    rows=st.lists(st.tuples(keys, offsets), max_size=40, unique=True),
    events=st.lists(st.tuples(keys, offsets), max_size=6),
    days=st.integers(min_value=0, max_value=400),
)
def test_band_join_matches_brute_force(spark, rows, events, days):
    row_df = spark.createDataFrame([(k, BASE + dt.timedelta(days=o), o) for k, o in rows], "k string, d date, ro int")
    ev_df = spark.createDataFrame([(k, BASE + dt.timedelta(days=o), i) for i, (k, o) in enumerate(events)], "k string, ed date, eid int")
    got = sorted((r.eid, r.ro) for r in band_join(row_df, ev_df, ["k"], "d", "ed", days).collect())
    want = sorted((i, ro) for i, (ek, eo) in enumerate(events) for rk, ro in rows if rk == ek and abs(ro - eo) <= days)
    assert got == want


@SETTINGS
@given(
    starts=st.dictionaries(keys, st.lists(offsets, min_size=1, max_size=5, unique=True), max_size=3),
    points=st.lists(st.tuples(keys, offsets), max_size=30),
)
def test_interval_lookup_matches_brute_force(spark, starts, points):
    intervals = []
    for k, offs in starts.items():
        offs = sorted(offs)
        for j, o in enumerate(offs):
            last = j == len(offs) - 1
            end = BASE + dt.timedelta(days=offs[j + 1]) if not last else BASE + dt.timedelta(days=o + 1)
            intervals.append((k, BASE + dt.timedelta(days=o), end, j + 1, last))
    iv = spark.createDataFrame(intervals, "k string, s date, e date, n int, open boolean")
    pts = spark.createDataFrame([(k, BASE + dt.timedelta(days=o), i) for i, (k, o) in enumerate(points)], "k string, d date, pid int")
    got = {(r.pid, r.n) for r in interval_lookup(pts, iv, ["k"], "d", "s", "e", ["n"], "open").collect()}
    want = set()
    for i, (k, o) in enumerate(points):
        n = None
        for j, s in enumerate(sorted(starts.get(k, []))):
            if s <= o:
                n = j + 1
        want.add((i, n))
    assert got == want


@SETTINGS
@given(states=st.lists(st.integers(0, 1), min_size=1, max_size=40))
def test_episodes_tile_the_timeline(spark, states):
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(len(states))]
    reg = spark.createDataFrame([("A", d, s) for d, s in zip(months, states)], "area string, obs_date date, state int")
    as_of = dt.date(2010, 6, 15)
    eps = regimes.cycle_episodes(regimes.regime_transitions(reg), as_of).orderBy("episode_number").collect()
    assert eps[0].start_date == months[0]
    assert eps[-1].end_date == as_of and eps[-1].is_ongoing
    for a, b in zip(eps, eps[1:]):
        assert a.end_date == b.start_date and a.state != b.state and not a.is_ongoing
    assert sum(e.duration_months for e in eps) == (as_of.year * 12 + as_of.month) - (months[0].year * 12 + months[0].month)


def test_results_ignore_partition_count(spark):
    landing = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            outs.append(
                {
                    "profile": sorted(map(tuple, analytics.series_profile(spark, landing).collect())),
                    "labels": sorted(map(tuple, analytics.forward_labels_partial(spark, landing).collect())),
                    "anchors": sorted(map(tuple, analytics.asof_anchor(spark, landing).collect())),
                }
            )
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_newest_delivery_is_combined_before_the_shuffle(spark):
    plan = analytics.last_in_month(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # The plan prints top-down: the partial (map-side) max sits below the shuffle on the observation key.
    assert "partial_max(struct(_p" in plan
    assert plan.index("partial_max(struct(_p") > plan.index("Exchange hashpartitioning(area")
