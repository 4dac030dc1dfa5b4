"""Hand-worked cases for the operators, on small frames built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cyclelens.operators import events, metrics, model, panel, regimes, snapshots, validation

D = dt.date


def months(start_year, start_month, n):
    out = []
    y, m = start_year, start_month
    for _ in range(n):
        out.append(D(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_resample_month_end_takes_last_non_missing_value(spark):
    loaded = spark.createDataFrame(
        [("A", "X", D(2020, 1, 10), 5.0), ("A", "X", D(2020, 3, 5), 7.0), ("A", "X", D(2020, 3, 20), 8.0)],
        "area string, indicator_code string, obs_date date, value double",
    )
    rows = {r["month_end"]: r["value"] for r in panel.resample_month_end(loaded).collect()}
    assert rows == {D(2020, 1, 31): 5.0, D(2020, 2, 29): None, D(2020, 3, 31): 8.0}


def _lags(spark, values, quarterly):
    dates = months(2000, 1, len(values)) if not quarterly else [D(2000 + i // 4, 1 + 3 * (i % 4), 1) for i in range(len(values))]
    loaded = spark.createDataFrame(
        [("A", "S", d, float(v)) for d, v in zip(dates, values)], "area string, indicator_code string, obs_date date, value double"
    )
    meta = spark.createDataFrame(
        [("A", "S", "S title", "Quarterly" if quarterly else "Monthly")], "area string, indicator_code string, title string, frequency string"
    )
    lags = snapshots.horizon_lags(snapshots.last_in_month(loaded), meta)
    return snapshots.indicator_change(lags, meta).first()


def test_indicator_change_monthly_lags(spark):
    r = _lags(spark, range(1, 122), quarterly=False)
    assert r["current_value"] == 121
    got = [r[f"previous_{m}m_value"] for m in (1, 3, 12, 36, 60, 120)]
    assert got == [120, 118, 109, 85, 61, 1]


def test_indicator_change_quarterly_lags(spark):
    r = _lags(spark, range(1, 42), quarterly=True)
    assert r["current_value"] == 41
    got = [r[f"previous_{m}m_value"] for m in (1, 3, 12, 36, 60, 120)]
    assert got == [None, 40, 37, 29, 21, 1]


def test_lags_count_rows_not_calendar_months(spark):
    loaded = spark.createDataFrame(
        [("A", "S", D(2020, 1, 1), 1.0), ("A", "S", D(2020, 3, 1), 3.0)], "area string, indicator_code string, obs_date date, value double"
    )
    meta = spark.createDataFrame([("A", "S", "t", "Monthly")], "area string, indicator_code string, title string, frequency string")
    lags = snapshots.horizon_lags(snapshots.last_in_month(loaded), meta)
    assert lags.where(F.col("month_date") == D(2020, 3, 1)).first()["prev_1m_value"] == 1.0


def _regime(spark, states, start=(2020, 1)):
    return spark.createDataFrame(
        [("A", d, s) for d, s in zip(months(*start, len(states)), states)], "area string, obs_date date, state int"
    )


def test_cycle_episodes_and_current_regime(spark):
    reg = _regime(spark, [0, 0, 1, 1, 0, 0])
    as_of = D(2020, 8, 15)
    eps = regimes.cycle_episodes(regimes.regime_transitions(reg), as_of).orderBy("episode_number").collect()
    assert [e["state"] for e in eps] == [0, 1, 0]
    assert [e["duration_months"] for e in eps] == [2, 2, 3]
    assert [e["is_ongoing"] for e in eps] == [False, False, True]
    cur = regimes.current_regime(reg, as_of).collect()
    assert [(c["transition_date"], c["current_status"], c["months_since_transition"]) for c in cur] == [(D(2020, 5, 1), 0, 3)]


def test_constant_flag_has_one_episode_and_no_current_change(spark):
    reg = _regime(spark, [0, 0, 0, 0])
    assert regimes.cycle_episodes(regimes.regime_transitions(reg), D(2021, 1, 1)).count() == 1
    assert regimes.current_regime(reg, D(2021, 1, 1)).count() == 0


def test_whole_months_clamp_to_month_end(spark):
    from cyclelens.functions import whole_months_between

    df = spark.createDataFrame([(D(2020, 1, 31), D(2020, 2, 29)), (D(2020, 1, 31), D(2020, 2, 28)), (D(2020, 5, 1), D(2020, 8, 15))], "a date, b date")
    assert [r[0] for r in df.select(whole_months_between("a", "b")).collect()] == [1, 0, 3]


def _ev(spark, area="A", date=D(2020, 3, 1)):
    return spark.createDataFrame([(area, 1, date)], "area string, episode_number int, event_date date")


def test_market_study_anchor_before_weekend_event(spark):
    bars = spark.createDataFrame(
        [("A", "^T", D(2020, 2, 28), 200.0), ("A", "^T", D(2020, 3, 2), 190.0)], "area string, ticker string, trade_date date, close double"
    )
    rows = events.market_event_study(bars, _ev(spark)).orderBy("trade_date").collect()
    assert [r["days_from_event"] for r in rows] == [-2, 1]
    assert [float(r["normalized_price"]) for r in rows] == [100.0, 95.0]
    assert all(float(r["price_at_event"]) == 200.0 for r in rows)


def test_market_study_without_anchor_gives_no_rows(spark):
    bars = spark.createDataFrame([("A", "^T", D(2020, 3, 2), 190.0)], "area string, ticker string, trade_date date, close double")
    assert events.market_event_study(bars, _ev(spark)).count() == 0


def test_indicator_study_window_and_leap_day(spark):
    dates = months(2019, 1, 30)
    loaded = spark.createDataFrame(
        [("A", "CPIX", d, float(i + 1)) for i, d in enumerate(dates)], "area string, indicator_code string, obs_date date, value double"
    )
    themes = spark.createDataFrame([("CPIX", "Inflation")], "indicator_code string, theme string")
    rows = events.indicator_event_study(loaded, _ev(spark), themes).collect()
    offs = sorted(r["months_from_event"] for r in rows)
    assert offs == list(range(-11, 13))
    assert min(r["obs_date"] for r in rows) == D(2019, 4, 1)


@pytest.mark.parametrize("anchor,value,ratio,diff", [(0.0, 2.0, None, 2.0), (-2.0, -1.0, 50.0, 1.0)])
def test_indicator_study_zero_and_negative_anchor(spark, anchor, value, ratio, diff):
    loaded = spark.createDataFrame(
        [("A", "CPIX", D(2020, 3, 1), anchor), ("A", "CPIX", D(2020, 4, 1), value)],
        "area string, indicator_code string, obs_date date, value double",
    )
    themes = spark.createDataFrame([("CPIX", "Inflation")], "indicator_code string, theme string")
    r = events.indicator_event_study(loaded, _ev(spark), themes).where(F.col("obs_date") == D(2020, 4, 1)).first()
    assert (None if r["normalized_value"] is None else float(r["normalized_value"])) == ratio
    d = events.indicator_event_study_diff(loaded, _ev(spark), themes).where(F.col("obs_date") == D(2020, 4, 1)).first()
    assert float(d["diff_from_event"]) == diff


def test_forward_fill(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    df = spark.createDataFrame([("A", "S", i, v) for i, v in enumerate(vals)], "area string, indicator_code string, month_end int, value double")
    got = [r["value"] for r in panel.forward_fill(df, ["area", "indicator_code"], "month_end").orderBy("month_end").collect()]
    assert got == [None, 1.0, 1.0, 1.0, 4.0, 4.0]


def test_threshold_flag_missing_gives_zero(spark):
    vals = [0.49, 0.5, None, float("nan")]
    df = spark.createDataFrame(
        [("A", "TRIGRT", D(2020, i + 1, 28), v) for i, v in enumerate(vals)], "area string, indicator_code string, month_end date, value double"
    )
    got = [r["trigger_flag"] for r in panel.threshold_flags(df).orderBy("month_end").collect()]
    assert got == [0, 1, 0, 0]


def test_forward_labels_full_and_partial(spark):
    flags = spark.createDataFrame([("A", i, f) for i, f in enumerate([0, 0, 0, 1, 0])], "area string, month_end int, trigger_flag int")
    full = [r["label"] for r in panel.forward_labels(flags, [2]).orderBy("month_end").collect()]
    part = [r["label"] for r in panel.forward_labels_partial(flags, 2).orderBy("month_end").collect()]
    assert full == [0, 1, 1, None, None]
    assert part == [0, 1, 1, 0, None]


def test_walk_forward_fold_sizes(spark):
    df = spark.createDataFrame([("A", i) for i in range(433)], "area string, month_end int")
    diag = validation.fold_diagnostics(
        validation.walk_forward_splits(df).withColumn("label", F.lit(0))
    ).orderBy("fold", "role").collect()
    train = [r["rows"] for r in diag if r["role"] == "train"]
    test = [r["rows"] for r in diag if r["role"] == "test"]
    assert train == [73, 145, 217, 289, 361]
    assert test == [72] * 5
    hold = validation.holdout_split(df)
    assert hold.where(F.col("role") == "test").count() == 72


def test_fit_matches_hand_worked_solution(spark):
    df = spark.createDataFrame(
        [("A", float(x), y) for x, y in zip(range(1, 7), [0, 0, 0, 1, 0, 1])], "area string, x double, label int"
    )
    w = {r["label"]: r["weight"] for r in model.balanced_weights(df).collect()}
    assert w == pytest.approx({0: 0.75, 1: 1.5})
    params = {r["term"]: r for r in model.fit_scaled_logistic(df, ["x"]).collect()}
    assert params["x"]["mean"] == pytest.approx(3.5)
    assert params["x"]["scale"] == pytest.approx(1.707825, abs=1e-6)
    assert params["x"]["coefficient"] == pytest.approx(0.848742, abs=1e-6)
    assert params["intercept"]["coefficient"] == pytest.approx(-0.198040, abs=1e-6)


def test_vif_hand_worked(spark):
    df = spark.createDataFrame([("A", 1.0, 1.0), ("A", 2.0, 3.0), ("A", 3.0, 2.0), ("A", 4.0, 4.0)], "area string, a double, b double")
    got = {r["feature"]: r["vif"] for r in model.vif(df, ["a", "b"]).collect()}
    assert got["a"] == pytest.approx(2.777778, abs=1e-6)
    assert got["b"] == pytest.approx(2.777778, abs=1e-6)


def test_vif_exact_collinearity_is_infinite(spark):
    df = spark.createDataFrame([("A", float(i), 2.0 * i, float(i % 3)) for i in range(10)], "area string, a double, b double, c double")
    got = {r["feature"]: r["vif"] for r in model.vif(df, ["a", "b", "c"]).collect()}
    assert math.isinf(got["a"]) and math.isinf(got["b"]) and math.isinf(got["const"])
    assert not math.isinf(got["c"])


def test_ranking_metrics_hand_worked(spark):
    probs = [0.9, 0.8, 0.8, 0.4, 0.3, 0.1]
    ys = [1, 0, 1, 0, 1, 0]
    df = spark.createDataFrame(
        [("A", p, y, 1 if p > 0.5 else 0) for p, y in zip(probs, ys)], "area string, probability double, label int, prediction int"
    )
    assert metrics.average_precision(df, ["area"]).first()["pr_auc"] == pytest.approx(0.755556, abs=1e-6)
    assert metrics.brier_score(df, ["area"]).first()["brier"] == pytest.approx(0.225)
    pr = metrics.precision_recall(df, ["area"]).first()
    assert (pr["precision"], pr["recall"]) == (pytest.approx(2 / 3), pytest.approx(2 / 3))
    assert metrics.roc_auc(df, ["area"]).first()["roc_auc"] == pytest.approx(0.722222, abs=1e-6)
    curve = metrics.roc_curve(df, ["area"]).orderBy(F.col("threshold").desc()).collect()
    assert (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0) and (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)


def test_average_precision_without_positives_is_zero(spark):
    df = spark.createDataFrame([("A", 0.3, 0), ("A", 0.7, 0)], "area string, probability double, label int")
    assert metrics.average_precision(df, ["area"]).first()["pr_auc"] == 0.0


def test_keyed_append_rejects_a_repeated_batch_and_replace_keeps_one_copy(spark, tmp_path):
    from cyclelens.sources.warehouse import append_with_key_guard, read_table, replace_table

    batch = spark.createDataFrame([("A", "X", D(2020, 1, 1), 1.0), ("A", "X", D(2020, 2, 1), 2.0)], "area string, indicator_code string, obs_date date, value double")
    key = ["area", "indicator_code", "obs_date"]
    keyed = str(tmp_path / "keyed")
    assert append_with_key_guard(spark, batch, keyed, key) is True
    assert append_with_key_guard(spark, batch, keyed, key) is False
    assert read_table(spark, keyed).count() == 2
    replaced = str(tmp_path / "replaced")
    replace_table(batch, replaced)
    replace_table(batch, replaced)
    assert read_table(spark, replaced).count() == 2


def test_walk_forward_gap_leaves_rows_out(spark):
    df = spark.createDataFrame([("A", i) for i in range(60)], "area string, month_end int")
    folds = validation.walk_forward_splits(df, gap=3).where(F.col("fold") == 0).collect()
    train = sorted(r["month_end"] for r in folds if r["role"] == "train")
    test = sorted(r["month_end"] for r in folds if r["role"] == "test")
    assert test == list(range(10, 20)) and train == list(range(0, 7))


def test_transitions_without_first_row_and_price_start_dates(spark):
    reg = _regime(spark, [0, 0, 1, 1, 0])
    assert regimes.regime_transitions(reg).count() == 3
    assert [r["obs_date"] for r in regimes.regime_transitions(reg, include_first=False).orderBy("obs_date").collect()] == [
        D(2020, 3, 1),
        D(2020, 5, 1),
    ]
    from cyclelens.operators.ingest import price_fact

    t = dt.datetime(2026, 1, 1)
    bars = spark.createDataFrame(
        [("^A", D(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 5, 1, t), ("^A", D(2021, 1, 1), 2.0, 2.0, 2.0, 2.0, 2.0, 5, 1, t),
         ("^B", D(2020, 1, 1), 3.0, 3.0, 3.0, 3.0, 3.0, 5, 2, t)],
        "ticker string, trade_date date, open double, high double, low double, close double, adj_close double, volume bigint, batch_id bigint, pulled_at timestamp",
    )
    ref = spark.createDataFrame([("^A", "a", None, "X"), ("^B", "b", None, "X")], "ticker string, ticker_name string, source string, area string")
    starts = spark.createDataFrame([("^A", D(2020, 6, 1))], "ticker string, start_date date")
    fact, _ = price_fact(bars, ref, starts)
    assert sorted((r["ticker"], r["trade_date"]) for r in fact.collect()) == [("^A", D(2021, 1, 1)), ("^B", D(2020, 1, 1))]


def test_regularisation_strength_changes_the_fit(spark):
    df = spark.createDataFrame([("A", float(x), y) for x, y in zip(range(1, 7), [0, 0, 0, 1, 0, 1])], "area string, x double, label int")
    weak = {r["term"]: r["coefficient"] for r in model.fit_scaled_logistic(df, ["x"], C=100.0).collect()}
    base = {r["term"]: r["coefficient"] for r in model.fit_scaled_logistic(df, ["x"]).collect()}
    assert abs(weak["x"]) > abs(base["x"]) > 0
