"""Event calendars, drawdowns, lasting views, backtests, monthly updates and the status board."""

import datetime as dt
import decimal
import os
import random

import pytest
from pyspark.sql import functions as F

from cyclelens import presets
from cyclelens.operators import events, model
from cyclelens.operators.joins import asof_lookup_sliced
from cyclelens.plans import analytics, dashboard, modelling, views
from cyclelens.sources.landing import Landing

DAY = dt.date(2000, 1, 1)


@pytest.fixture(scope="module")
def landing():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_sliced_asof_equals_trying_all_rows(spark):
    rng = random.Random(3)
    day = lambda: DAY + dt.timedelta(days=rng.randrange(4000))
    rows = [(s, d, i if i % 5 else None) for s in "ab" for i, d in enumerate(sorted({day() for _ in range(12)}))]
    rows.append(("old", DAY, 1))
    probes = [(s, day(), n) for n, s in enumerate("ab" * 40)] + [("old", dt.date(2024, 2, 29), 90), ("none", DAY, 91), ("a", None, 92)]
    got = asof_lookup_sliced(
        spark.createDataFrame(rows, "s string, d date, v int"), spark.createDataFrame(probes, "s string, p date, n int"), ["s"], "d", "p", ["v"]
    )
    want = {}
    for s, p, n in probes:
        before = [(d, v) for t, d, v in rows if t == s and p and d <= p]
        if before:
            want[n] = max(before, key=lambda x: x[0])
    assert {r["n"]: (r["anchor_date"], r["anchor_v"]) for r in got.collect()} == want and got.count() == len(want)


def test_events_of_one_day_each_get_their_own_rows(spark):
    bars = [("A", "^A", DAY + dt.timedelta(days=i), c) for i, c in enumerate([50.0, 0.0, 1e12, 75.0])]
    calendar = [(1, "A", DAY), (2, "A", DAY), (3, "A", DAY + dt.timedelta(days=1)), (4, "A", None), (5, "B", DAY), (6, "A", DAY - dt.timedelta(days=1)), (7, "A", DAY + dt.timedelta(days=700))]
    got = events.calendar_event_study(
        spark.createDataFrame(bars, "area string, ticker string, trade_date date, close double"),
        spark.createDataFrame(calendar, "event_id long, area string, event_date date"),
    ).orderBy("event_id", "trade_date").collect()
    assert [(r["event_id"], r["days_from_event"]) for r in got] == [(e, d) for e, first in ((1, 0), (2, 0), (3, -1)) for d in range(first, first + 4)]
    value = lambda r: None if r["normalized_price"] is None else float(r["normalized_price"])
    assert [value(r) for r in got] == [100.0, 0.0, None, 150.0] * 2 + [None] * 4


def test_the_event_calendar_meets_real_prices(spark, landing):
    assert analytics.market_event_study_many_events(spark, landing).limit(1).count() == 1


def test_drawdowns_with_ties_and_without_recovery(spark):
    paths = {"tie": [100, 80, 90, 80, 100, 120, 120], "lost": [100, 90, 99], "up": [100, 101], "late": [90, 110, 70]}
    rows = [("A", 1, DAY, t, i, decimal.Decimal(p)) for t, path in paths.items() for i, p in enumerate(path)]
    rows += [("A", 1, DAY, "tie", -3, decimal.Decimal(1)), ("A", 1, DAY, "tie", 9, None)]
    study = spark.createDataFrame(rows, "area string, episode_number int, event_date date, ticker string, days_from_event int, normalized_price decimal(12,2)")
    got = {r["ticker"]: tuple(map(lambda v: v if v is None else int(v), r[4:])) for r in events.recession_drawdowns(study).collect()}
    assert got == {"tie": (80, 1, 120, 5, 4), "lost": (90, 1, 100, 0, None), "up": (100, 0, 101, 1, None), "late": (70, 2, 110, 1, None)}


def test_lasting_views_are_found_by_name_in_a_new_session(spark):
    landing = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = {r["view_name"]: r["rows"] for r in views.published_views_check(spark, landing).collect()}
    assert set(first) == set(views.VIEW_NAMES) and first["v_economic_cycle_episodes"] == analytics.cycle_episodes(spark, landing).count() > 0
    schema = views.view_schema(spark, landing)
    spark.sql(f"DROP VIEW {schema}.v_latest_indicator_values")
    views.open_views(spark, landing)
    assert spark.newSession().table(f"{schema}.v_latest_indicator_values").count() == first["v_latest_indicator_values"]
    with pytest.raises(LookupError):
        views.open_views(spark, landing + "/never-published")


def test_the_last_fold_of_the_backtest_is_the_hold_out(spark, landing):
    backtest = modelling.walk_forward_backtest(spark, landing).collect()
    assert len({(r["area"], r["month_end"]) for r in backtest}) == len(backtest)
    last = {(r["area"], r["month_end"]): r["probability"] for r in backtest if r["fold"] == 4}
    held_out = {(r["area"], r["month_end"]): r["probability"] for r in modelling.predict_risk(spark, landing).where("role = 'test'").collect()}
    assert last and last == pytest.approx(held_out, abs=1e-9)


def test_readings_stay_where_no_delivery_came(spark, landing, monkeypatch):
    modelling.monthly_risk_update(spark, landing, location=(saved := modelling.Warehouse(spark, landing).location("test_model")))
    monkeypatch.setattr(model, "fit_logistic", None)
    later = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    rows = modelling.score_update(spark, landing, saved, later).collect()
    assert rows and all(r["predicted_probability"] == r["previous_probability"] for r in rows)


def test_status_board_lists_areas_that_lack_everything(spark):
    rows = [("A", "TRIGRT", DAY, 0.7), ("A", "TRIGRT", DAY + dt.timedelta(days=31), 0.2), ("A", "RECFLG", DAY, 1.0), ("B", "CPIX", DAY, 1.0), ("C", "CURV2S", DAY, -0.1)]
    obs = spark.createDataFrame(rows, "area string, indicator_code string, obs_date date, value double")
    readings = spark.createDataFrame([("A", DAY, 0.1), ("A", DAY + dt.timedelta(days=31), 0.3)], "area string, obs_date date, predicted_probability double")
    got = {r["area"]: r for r in dashboard.status_board(obs, readings, presets.DEFAULT_AS_OF).collect()}
    assert (got["A"]["current_state"], got["A"]["trigger_value"], got["A"]["trigger_signal"], got["A"]["risk"]) == (1, 0.2, False, 0.3)
    assert set(got) == {"A", "B", "C"} and all(v is None for v in got["B"][1:]) and got["C"]["is_inverted"]


def test_status_board_reads_published_tables_only(spark, landing, monkeypatch):
    first = dashboard.area_status_board(spark, landing).count()

    def refuse(self, table):
        raise AssertionError(f"the board read {table}")

    monkeypatch.setattr(Landing, "__getattr__", refuse)
    monkeypatch.setattr(model, "fit_logistic", None)
    board = dashboard.area_status_board(spark, landing)
    assert board.count() == first > 0 and board.where(F.col("risk").isNotNull()).count() > 0
