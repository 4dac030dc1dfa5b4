"""Published tables, guarded appends and model use across jobs."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cyclelens.operators import model, pulls
from cyclelens.plans import modelling
from cyclelens.sources.warehouse import read_table, replace_table


def test_earlier_results_stay_readable_after_a_new_publication(spark, tmp_path):
    location = str(tmp_path / "table")
    first = replace_table(spark.range(3), location)
    second = replace_table(spark.range(5), location)
    assert (first.count(), second.count(), read_table(spark, location).count()) == (3, 5, 5)


def test_an_unfinished_publication_is_not_read(spark, tmp_path):
    location = str(tmp_path / "table")
    replace_table(spark.range(3), location)
    (tmp_path / "table" / "version-99999999999999999999-half").mkdir()
    assert read_table(spark, location).count() == 3


def test_guarded_append_follows_a_long_chain(spark):
    """Pull n re-sends a key of pull n - 1, so every second pull is accepted."""
    n = 1000
    start = dt.datetime(2020, 1, 1)
    rows = [("A", "X", dt.date(2020, 1, 1) + dt.timedelta(days=d), 1.0, b, start + dt.timedelta(days=b)) for b in range(n) for d in (b, b + 1)]
    obs = spark.createDataFrame(rows, "area string, indicator_code string, obs_date date, value double, batch_id long, pulled_at timestamp")
    decided = {r["batch_id"]: r["accepted"] for r in pulls.decide_guarded_appends(*pulls.pull_offers(obs)).collect()}
    assert decided == {b: b % 2 == 0 for b in range(n)}


def test_guarded_appends_of_pulls_with_several_series(spark):
    """Pulls that chain series together are still decided in their order; pull 40 has no usable value."""
    rng = random.Random(4)
    start = dt.datetime(2020, 1, 1)
    rows = [
        (f"A{rng.randrange(6)}", f"X{rng.randrange(3)}", dt.date(2020, 1, 1 + rng.randrange(28)), 1.0, b, start + dt.timedelta(days=b % 7))
        for b in range(40) for _ in range(rng.randrange(1, 12))
    ]
    rows += [("A1", "X1", dt.date(2020, 1, 1), None, 40, start), ("A1", "X1", dt.date(2020, 1, 1), float("nan"), 40, start)]
    taken, expected = set(), {40: True}
    for _, b in sorted({(r[5], r[4]) for r in rows if r[4] != 40}):
        keys = {r[:3] for r in rows if r[4] == b}
        expected[b] = taken.isdisjoint(keys)
        taken |= keys if expected[b] else set()
    obs = spark.createDataFrame(rows, "area string, indicator_code string, obs_date date, value double, batch_id long, pulled_at timestamp")
    assert {r["batch_id"]: r["accepted"] for r in pulls.replay_guarded_appends(obs).collect()} == expected


def test_a_fit_that_does_not_converge_is_an_error(spark):
    rows = [("A", float(i % 7), int(i % 3 == 0), 1.0) for i in range(60)]
    train = spark.createDataFrame(rows, "area string, x double, label int, weight double")
    with pytest.raises(RuntimeError, match="did not converge"):
        model.fit_logistic(train, ["x"], max_iter=1)
    assert model.fit_logistic(train, ["x"]).where(F.size("beta") == 2).count() == 1


def test_scoring_uses_the_saved_model(spark, monkeypatch):
    """With a saved model, no scoring job fits again, and the newest reading is the last one published."""
    landing = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    modelling.fit_risk_model(spark, landing)

    def refuse(*args, **kwargs):
        raise AssertionError("a scoring job fitted a model")

    monkeypatch.setattr(model, "fit_scaled_logistic", refuse)
    history = {(r["area"], r["obs_date"]): r["predicted_probability"] for r in modelling.score_history(spark, landing).collect()}
    newest = {}
    for area, date in history:
        newest[area] = max(date, newest.get(area, date))
    current = {r["area"]: (r["obs_date"], r["predicted_probability"]) for r in modelling.current_risk(spark, landing).collect()}
    assert history and current == {a: (d, history[a, d]) for a, d in newest.items()}
    overlay = modelling.risk_overlay(spark, landing).collect()
    assert {(r["area"], r["obs_date"]) for r in overlay} <= set(history)
