"""Histories, returns, lead times, changes, themes, contributions and the pooled model."""

import datetime as dt
import decimal
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclelens.operators import deliveries, events, metrics, model, panel, regimes, snapshots
from cyclelens.plans import ingestion, modelling
from cyclelens.plans.context import Warehouse
from cyclelens.sources.warehouse import read_csv, read_table, write_csv

DAY = dt.date(2000, 1, 1)
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def landing():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_history_of_records_ties_and_single_values(spark):
    paths = {"high": [1, 2, 3], "tie": [5, 2, 9, 2], "one": [4], "low": [3, 2, 1]}
    rows = [("A", code, DAY + dt.timedelta(days=i), float(v)) for code, path in paths.items() for i, v in enumerate(path)]
    got = snapshots.value_in_history(spark.createDataFrame(rows, "area string, indicator_code string, obs_date date, value double"))
    day = lambda n: DAY + dt.timedelta(days=n)
    assert {r["indicator_code"]: tuple(r)[4:] for r in got.collect()} == {
        "high": (3, 1.0, None, day(1)), "tie": (4, 0.5, day(2), day(1)), "one": (1, 1.0, None, None), "low": (3, 1 / 3, day(1), None),
    }


def test_returns_count_for_the_state_of_their_own_day(spark):
    closes = [("A", "^A", DAY + dt.timedelta(days=i), c) for i, c in enumerate([100.0, 50.0, None, 0.0, 10.0, 5.0, 2.5])]
    spans = [("A", 1, 0, DAY, DAY + dt.timedelta(days=5), False), ("A", 2, 1, DAY + dt.timedelta(days=5), DAY, True)]
    got = regimes.returns_by_regime(
        spark.createDataFrame(closes, "area string, ticker string, trade_date date, close double"),
        spark.createDataFrame(spans, "area string, episode_number int, state int, start_date date, end_date date, is_ongoing boolean"),
    )
    assert {r["state"]: tuple(r)[3:] for r in got.collect()} == {
        0: (2, -0.75, 0.25, -1.0, DAY + dt.timedelta(days=3)), 1: (2, -0.5, 0.0, -0.5, DAY + dt.timedelta(days=5)),
    }


def test_lead_times_of_overlapping_windows(spark):
    month_end = lambda n: dt.date(2000 + n // 12, n % 12 + 1, 1)
    flags = spark.createDataFrame([("A", month_end(n), int(n in (2, 5)), 0) for n in range(12)], "area string, m date, up int, down int")
    flags = flags.select("area", F.last_day("m").alias("month_end"), "up", "down")
    starts = spark.createDataFrame([("A", 2, dt.date(2000, 7, 15)), ("A", 4, dt.date(2000, 9, 1)), ("A", 6, dt.date(2009, 1, 1))], "area string, episode_number int, event_date date")
    series = spark.createDataFrame([("A", "UP"), ("A", "UP"), ("B", "DOWN")], "area string, indicator_code string")
    got = regimes.signal_lead_times(flags, series, starts, {"up": ("up", "UP"), "down": ("down", "DOWN")}, 4)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (2, dt.date(2000, 7, 15), "up", 4, 2, 4, 1), (4, dt.date(2000, 9, 1), "up", 4, 1, 3, 3),
    ]


def test_changes_between_two_loads(spark):
    before, after = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 3, 1, tzinfo=UTC)
    later = after + dt.timedelta(days=1)
    told = {  # code: deliveries as (time, value)
        "same": [(before, 1.0), (after, 1.0)], "back": [(before, 1.0), (after, 2.0), (later, 1.0)], "moved": [(before, 1.0), (after, 2.0)],
        "tiny": [(before, 1.0), (after, 1.00001)], "gone": [(before, 1.0), (after, math.nan)], "new": [(after, 3.0)],
        "came": [(before, None), (after, 3.0)], "late": [(before, 4.0)], "unknown": [(before, 1.0), (after, 2.0)],
    }
    rows = [("A", code, DAY, v, t.day + 100 * t.month, t) for code, all_told in told.items() for t, v in all_told] * 2
    meta = [("A", code, after if code == "late" else before) for code in told if code != "unknown"] * 2
    got = deliveries.observation_changes(
        spark.createDataFrame(rows, "area string, indicator_code string, obs_date date, value double, batch_id long, pulled_at timestamp"),
        spark.createDataFrame(meta, "area string, indicator_code string, pulled_at timestamp"),
        dt.datetime(2026, 2, 1, tzinfo=UTC),
    )
    number = lambda v: None if v is None else float(v)
    assert {r["indicator_code"]: (r["change"], number(r["old_value"]), number(r["new_value"])) for r in got.collect()} == {
        "moved": ("changed", 1, 2), "gone": ("removed", 1, None), "new": ("added", None, 3), "came": ("added", None, 3), "late": ("added", None, 4),
    }


def test_contributions_add_up_to_the_reading(spark, landing):
    readings = {(r["area"], r["obs_date"]): r["predicted_probability"] for r in modelling.score_history(spark, landing).collect()}
    sums, ages = {}, set()
    for r in modelling.risk_contributions(spark, landing).collect():
        sums.setdefault((r["area"], r["obs_date"]), []).append(r["contribution"])
        ages.add(r["age_months"])
    assert readings and {k: 1 / (1 + math.exp(-sum(v))) for k, v in sums.items()} == pytest.approx(readings, abs=1e-9)
    assert all(len(v) == 5 for v in sums.values()) and None in ages and 0 in ages


def test_pooled_fit_equals_newton_on_all_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2)) * [1, 50] + [0, 7]
    y = (x[:, 0] + rng.normal(size=300) > 0.8).astype(int)
    area = np.where(np.arange(300) < 200, "A", "B")
    rows = spark.createDataFrame([(str(a), float(u), float(v), int(t)) for a, (u, v), t in zip(area, x, y)], "area string, u double, v double, label int")
    z = np.concatenate([(x[area == a] - x[area == a].mean(0)) / x[area == a].std(0) for a in "AB"])
    want, _ = model.newton_fit(z, y, np.where(y == 1, 300 / (2 * y.sum()), 300 / (2 * (300 - y.sum()))), 100, 1e-12)
    params = model.fit_pooled_logistic(rows, ["u", "v"]).collect()
    for a in "AB":
        got = {r["term"]: r["coefficient"] for r in params if r["area"] == a}
        assert [got["intercept"], got["u"], got["v"]] == pytest.approx(list(want), abs=1e-7)
    assert model.fit_pooled_logistic(rows.where("label = 1"), ["u", "v"]) is None


def test_areas_borrow_only_what_they_lack_altogether(spark):
    months = [dt.date(2000, 1, 31), dt.date(2000, 2, 29)]
    values = {("NATL", "P"): [1.0, 2.0], ("NATL", "T"): [0.0, 0.0], ("A", "T"): [0.0, 0.0], ("B", "T"): [0.0, 0.0], ("B", "P"): [None, 9.0], ("C", "P"): [5.0, 5.0]}
    rows = [(area, {"P": "CRSPRD", "T": "TRIGRT"}[code], m, v) for (area, code), path in values.items() for m, v in zip(months, path)]
    filled = spark.createDataFrame(rows, "area string, indicator_code string, month_end date, value double")
    flags = panel.threshold_flags(filled)
    got = panel.with_national_features(filled, filled, flags, panel.forward_labels(flags), ["crsprd"])
    assert sorted((r["area"], r["month_end"].month, r["crsprd"]) for r in got.collect()) == [("A", 1, 1.0), ("A", 2, 2.0), ("B", 2, 9.0), ("NATL", 1, 1.0), ("NATL", 2, 2.0)]


def test_pooled_readings_and_their_saved_model(spark, landing):
    wh = Warehouse(spark, landing)
    readings = modelling.pooled_risk_model(spark, landing)
    assert readings.where("label IS NULL").count() > 0 and readings.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0
    saved = read_table(spark, wh.location("pooled_risk_model"))
    covered = {r[0] for r in readings.select("area").distinct().collect()}
    assert saved.where("term = 'intercept'").select("coefficient").distinct().count() == 1
    assert covered == {r[0] for r in read_table(spark, wh.location("pooled_average_precision")).select("area").collect()}


def test_changes_are_published(spark, landing):
    changes = ingestion.warehouse_changes(spark, landing)
    assert changes.count() == read_table(spark, Warehouse(spark, landing).location("observation_changes")).count() > 0


def test_exported_text_keeps_its_blanks_and_earlier_exports(spark, tmp_path):
    rows = spark.createDataFrame([(" A ", DAY, 1.5), ("B", None, None)], "area string, d date, v double")
    write_csv(rows.limit(0), str(tmp_path))
    write_csv(rows, str(tmp_path))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path), rows.schema).collect())) == [(" A ", DAY, 1.5), ("B", None, None)]
    assert len(list(tmp_path.iterdir())) == 2


def test_precision_and_recall_at_each_score(spark):
    rows = [("A", 0.9, 1), ("A", 0.5, 0), ("A", 0.5, 1), ("A", 0.1, 0), ("B", 0.3, 0)]
    curve = metrics.pr_curve(spark.createDataFrame(rows, "area string, probability double, label int"), ["area"])
    assert sorted(map(tuple, curve.collect())) == [("A", 0.1, 0.5, 1.0), ("A", 0.5, 2 / 3, 1.0), ("A", 0.9, 1.0, 0.5)]


def test_coefficients_are_ranked_without_the_intercept(spark):
    terms = [("A", "intercept", -9.0), ("A", "x", 0.5), ("A", "y", -1.0), ("A", "b", 0.0), ("A", "a", 0.0)]
    ranked = model.rank_coefficients(spark.createDataFrame(terms, "area string, term string, coefficient double"))
    assert [tuple(r)[1:] for r in ranked.orderBy("rank").collect()] == [("y", -1.0, 1, -1), ("a", 0.0, 2, 0), ("b", 0.0, 3, 0), ("x", 0.5, 4, 1)]


def test_each_kind_of_index_has_its_own_column(spark):
    rows = [("^B", 0, 100), ("^A", 0, 100), ("^A", 1, 90), ("^CV", 1, 120), ("^CV", 2, 130)]
    study = spark.createDataFrame(
        [("A", 1, DAY, t, DAY, d, decimal.Decimal(p)) for t, d, p in rows],
        "area string, episode_number int, event_date date, ticker string, trade_date date, days_from_event int, normalized_price decimal(12,2)",
    )
    got = {r["days_from_event"]: tuple(r)[3:] for r in events.event_study_side_by_side(study).collect()}
    assert got == {0: (100, None), 1: (90, 120), 2: (None, 130)}
