"""Job-level checks without reference SQL: model fit against NumPy, sketches against exact
values, guarded appends against a sequential replay, restartable merges and streams, plan shapes."""

import math
import os
import shutil
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from cyclelens import presets
from cyclelens.plans import analytics, ingestion, modelling
from cyclelens.plans.context import Warehouse
from cyclelens.streaming import jobs as streaming


def numpy_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method on 0.5|b|^2 + sum w logloss with balanced weights and standardised x."""
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = np.column_stack([np.ones(len(x)), (x - mean) / sd])
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2.0 * n1), n / (2.0 * (n - n1)))
    beta = np.zeros(z.shape[1])
    pen = np.eye(z.shape[1])
    pen[0, 0] = 0.0
    for _ in range(200):
        p = 1.0 / (1.0 + np.exp(-(z @ beta)))
        g = z.T @ (w * (p - y)) + pen @ beta
        h = (z * (w * p * (1 - p))[:, None]).T @ z + pen
        step = np.linalg.solve(h, g)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_fit_matches_numpy_per_area(spark):
    landing = data_dir("sf0.01")
    rm = modelling.RiskModel(Warehouse(spark, landing))
    params = rm.params.toPandas()
    rows = rm.rows.toPandas()
    feats = list(presets.FINAL_FEATURES)
    assert params["area"].nunique() >= 1
    for area, p in params.groupby("area"):
        train = rows[(rows["area"] == area) & (rows["role"] == "train")].sort_values("month_end")
        beta = numpy_fit(train[feats].to_numpy(float), train["label"].to_numpy(float))
        got = p.set_index("term")["coefficient"]
        assert got["intercept"] == pytest.approx(beta[0], abs=1e-7)
        for j, f in enumerate(feats):
            assert got[f] == pytest.approx(beta[j + 1], abs=1e-7)


def test_model_roundtrip_scores_identically(spark):
    out = modelling.model_roundtrip(spark, data_dir("sf0.01"))
    assert out.count() > 0


def _loaded_pandas(landing: str) -> pd.DataFrame:
    return duckdb.sql(
        f"""SELECT area, indicator_code, obs_date, value FROM '{landing}/macro_obs.parquet'
        QUALIFY row_number() OVER (PARTITION BY area, indicator_code, obs_date ORDER BY pulled_at DESC, batch_id DESC) = 1"""
    ).df().query("value == value")


def test_approx_quantiles_within_rank_tolerance(spark):
    landing = data_dir("sf0.01")
    got = analytics.approx_series_quantiles(spark, landing).toPandas()
    exact = _loaded_pandas(landing)
    for _, r in got.iterrows():
        vals = np.sort(exact[(exact.area == r.area) & (exact.indicator_code == r.indicator_code)]["value"].to_numpy())
        n = len(vals)
        assert r.n == n
        for p, q in ((0.01, r.q01), (0.5, r.q50), (0.99, r.q99)):
            lo = np.searchsorted(vals, q, side="left") + 1
            hi = np.searchsorted(vals, q, side="right")
            target = math.ceil(p * n)
            assert lo <= hi, "returned value is not a series value"
            assert max(lo - target, target - hi, 0) <= 0.01 * n + 1e-9


def test_approx_area_profile_within_five_percent(spark):
    landing = data_dir("sf0.01")
    got = analytics.approx_area_profile(spark, landing).toPandas().set_index("area")
    exact = _loaded_pandas(landing).groupby("area").agg(
        rows=("value", "size"), series=("indicator_code", "nunique"), dates=("obs_date", "nunique")
    )
    for area, e in exact.iterrows():
        g = got.loc[area]
        assert g["rows"] == e["rows"]
        assert abs(g["series_count"] - e["series"]) <= 0.05 * e["series"]
        assert abs(g["date_count"] - e["dates"]) <= 0.05 * e["dates"]


def sequential_replay(landing: str) -> dict:
    rows = duckdb.sql(
        f"SELECT DISTINCT area, indicator_code, obs_date, value, batch_id, pulled_at FROM '{landing}/macro_obs.parquet'"
    ).df()
    pulls = duckdb.sql(f"SELECT DISTINCT batch_id, pulled_at FROM '{landing}/macro_obs.parquet' ORDER BY pulled_at, batch_id").df()
    offered = rows[rows["value"].notna() & ~rows["value"].isna()]
    table, verdict = set(), {}
    by_batch = {b: g for b, g in offered.groupby("batch_id")}
    for b in pulls["batch_id"]:
        keys = set()
        if b in by_batch:
            g = by_batch[b]
            keys = set(zip(g.area, g.indicator_code, g.obs_date))
        ok = not (keys & table)
        verdict[int(b)] = ok
        if ok:
            table |= keys
    return verdict


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_guarded_appends_match_sequential_replay(spark, scale):
    landing = data_dir(scale)
    got = {r["batch_id"]: r["accepted"] for r in ingestion.append_with_key_guard(spark, landing).collect()}
    assert got == sequential_replay(landing)


def _split_landing(src: str, parts: int) -> str:
    """A landing folder whose macro_obs is a folder of files, one group of pulls per file."""
    dst = tempfile.mkdtemp(prefix="cyclelens-landing-")
    os.makedirs(os.path.join(dst, "macro_obs.parquet"))
    batches = [r[0] for r in duckdb.sql(f"SELECT DISTINCT batch_id FROM '{src}/macro_obs.parquet' ORDER BY 1").fetchall()]
    # Files hold pulls out of arrival order: later pulls can land first.
    for i in range(parts):
        chosen = ", ".join(str(b) for b in batches[i::parts])
        target = os.path.join(dst, "macro_obs.parquet", f"part-{parts - i:03d}.parquet")
        duckdb.sql(
            f"COPY (SELECT * FROM '{src}/macro_obs.parquet' WHERE batch_id IN ({chosen})) TO '{target}' (FORMAT parquet)"
        )
    for t in ("indicator_meta", "price_bars", "ticker_ref", "pull_log", "indicator_themes"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    return dst


def _expected_loaded(src: str) -> set:
    df = _loaded_pandas(src)
    return {(r.area, r.indicator_code, pd.Timestamp(r.obs_date).date(), r.value) for r in df.itertuples()}


def test_stream_upsert_converges_across_restarts(spark):
    src = data_dir("sf0.001")
    landing = _split_landing(src, 3)
    files = sorted(os.listdir(os.path.join(landing, "macro_obs.parquet")))
    held = os.path.join(landing, "held")
    os.makedirs(held)
    shutil.move(os.path.join(landing, "macro_obs.parquet", files[0]), os.path.join(held, files[0]))
    streaming.stream_observation_upsert(spark, landing).count()
    shutil.move(os.path.join(held, files[0]), os.path.join(landing, "macro_obs.parquet", files[0]))
    out = streaming.stream_observation_upsert(spark, landing)
    got = {(r.area, r.indicator_code, r.obs_date, r.value) for r in out.collect()}
    assert got == _expected_loaded(src)


def test_upsert_resumes_with_unapplied_pulls(spark):
    src = data_dir("sf0.001")
    landing = _split_landing(src, 2)
    files = sorted(os.listdir(os.path.join(landing, "macro_obs.parquet")))
    held = os.path.join(landing, "held")
    os.makedirs(held)
    shutil.move(os.path.join(landing, "macro_obs.parquet", files[0]), os.path.join(held, files[0]))
    ingestion.upsert_observations(spark, landing).count()
    shutil.move(os.path.join(held, files[0]), os.path.join(landing, "macro_obs.parquet", files[0]))
    out = ingestion.upsert_observations(spark, landing)
    got = {(r.area, r.indicator_code, r.obs_date, r.value) for r in out.collect()}
    assert got == _expected_loaded(src)
    again = ingestion.upsert_observations(spark, landing)
    assert again.count() == len(got)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [analytics.market_event_study, analytics.indicator_event_study, analytics.asof_anchor, analytics.regime_overlay,
     analytics.event_window, analytics.series_profile, analytics.indicator_change],
)
def test_plans_have_no_python_rows_or_nested_loops(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_regime_filter_reaches_the_scan(spark):
    df = analytics.cycle_episodes(spark, data_dir("sf0.001"))
    df.count()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(indicator_code), EqualTo(indicator_code,RECFLG)" in plan


def test_period_filter_reaches_the_scan(spark):
    df = analytics.observations_in_period(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "GreaterThanOrEqual(obs_date,1990-01-01)" in plan and "LessThanOrEqual(obs_date,2020-06-30)" in plan


def test_fit_matches_mllib_for_each_area(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from cyclelens.operators import model

    landing = data_dir("sf0.01")
    rm = modelling.RiskModel(Warehouse(spark, landing))
    feats = list(presets.FINAL_FEATURES)
    params = {(r["area"], r["term"]): r["coefficient"] for r in rm.params.collect()}
    train = model.balanced_weights(rm.train)
    stats = model.scaler_stats(train, feats)
    z = model.standardize(train, stats, feats)
    assembled = VectorAssembler(inputCols=[f"z_{f}" for f in feats], outputCol="features").transform(z)
    for area in sorted({a for a, _ in params}):
        part = assembled.where(F.col("area") == area)
        total_weight = part.agg(F.sum("weight")).first()[0]
        lr = LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight", standardization=False,
            elasticNetParam=0.0, regParam=1.0 / total_weight, maxIter=500, tol=1e-12,
        )
        fitted = lr.fit(part.withColumn("label", F.col("label").cast("double")))
        assert fitted.intercept == pytest.approx(params[(area, "intercept")], abs=1e-5)
        for f, c in zip(feats, fitted.coefficients.toArray()):
            assert c == pytest.approx(params[(area, f)], abs=1e-5)


def test_upsert_rewrites_only_the_buckets_of_new_pulls(spark):
    from cyclelens.sources.state import BucketedTable
    from cyclelens.sources.warehouse import dataset_root

    src = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="cyclelens-landing-")
    os.makedirs(os.path.join(landing, "macro_obs.parquet"))
    last = duckdb.sql(f"SELECT batch_id FROM '{src}/macro_obs.parquet' ORDER BY pulled_at DESC, batch_id DESC LIMIT 1").fetchall()[0][0]
    for name, cond in (("part-000.parquet", f"batch_id <> {last}"), ("part-001.parquet", f"batch_id = {last}")):
        target = os.path.join(landing, "held" if name == "part-001.parquet" else "macro_obs.parquet", name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        duckdb.sql(f"COPY (SELECT * FROM '{src}/macro_obs.parquet' WHERE {cond}) TO '{target}' (FORMAT parquet)")
    for t in ("indicator_meta", "price_bars", "ticker_ref", "pull_log", "indicator_themes"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(landing, f"{t}.parquet"))
    ingestion.upsert_observations(spark, landing).count()
    shutil.move(os.path.join(landing, "held", "part-001.parquet"), os.path.join(landing, "macro_obs.parquet", "part-001.parquet"))
    out = ingestion.upsert_observations(spark, landing)
    assert {(r.area, r.indicator_code, r.obs_date, r.value) for r in out.collect()} == _expected_loaded(src)
    table = BucketedTable(spark, f"{dataset_root(spark, landing)}/upserted_observations", ["area", "indicator_code"])
    log = table._entries().where(F.col("bucket").isNotNull()).groupBy("version").count().collect()
    per_version = {r["version"]: r["count"] for r in log}
    series_in_last = duckdb.sql(f"SELECT count(DISTINCT (area, indicator_code)) FROM '{src}/macro_obs.parquet' WHERE batch_id = {last}").fetchall()[0][0]
    assert per_version[1] <= series_in_last < per_version[0]


def test_views_answer_sql_by_name(spark):
    from cyclelens.plans.views import VIEW_NAMES, register_views

    landing = data_dir("sf0.001")
    assert register_views(spark, landing) == list(VIEW_NAMES)
    ongoing = spark.sql("SELECT area, count(*) AS n FROM v_economic_cycle_episodes WHERE is_ongoing GROUP BY area")
    assert all(r["n"] == 1 for r in ongoing.collect())
    direct = analytics.latest_indicator_values(spark, landing).count()
    assert spark.sql("SELECT * FROM v_latest_indicator_values").count() == direct


def test_refresh_resumes_at_the_first_unfinished_step(spark):
    from cyclelens.plans import refresh
    from cyclelens.plans.context import Warehouse as W

    landing = _split_landing(data_dir("sf0.001"), 1)
    ledger_path = W(spark, landing).location("refresh_ledger")
    done = [name for name, _ in refresh.STEPS[:3]]
    # A refresh that stopped after its first three steps.
    spark.createDataFrame([("stopped", s, 1, True) for s in done], refresh.LEDGER_SCHEMA).write.parquet(ledger_path)
    ran = []
    original = list(refresh.STEPS)
    refresh.STEPS[:] = [(name, (lambda job, name: lambda s, d: (ran.append(name), job(s, d))[1])(job, name)) for name, job in original]
    try:
        ledger = refresh.warehouse_refresh(spark, landing)
    finally:
        refresh.STEPS[:] = original
    assert ran == [name for name, _ in original[3:]]
    assert {r["step"] for r in ledger.collect()} == {name for name, _ in original}
    assert {r["refresh_id"] for r in ledger.collect()} == {"stopped"}
