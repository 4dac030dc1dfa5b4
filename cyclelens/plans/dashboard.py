"""Dashboards over published tables; a table that was never published is published first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens import presets
from cyclelens.operators import deliveries, regimes, snapshots
from cyclelens.plans import ingestion, modelling
from cyclelens.plans.context import Warehouse
from cyclelens.sources.warehouse import dataset_root, is_published, read_table

PUBLISHERS = {
    "fact_macro_observations": ingestion.ingest_observations,
    "fact_market_prices": ingestion.ingest_prices,
    "risk_readings": modelling.score_history,
}


def published(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """The newest version of a published table."""
    location = f"{dataset_root(spark, landing_dir)}/{table}"
    if not is_published(spark, location):
        PUBLISHERS[table](spark, landing_dir)
    return read_table(spark, location)


def status_board(observations: DataFrame, readings: DataFrame, as_of: dt.date) -> DataFrame:
    """Regime, trigger indicator, yield curve and newest risk reading of every area with observations.

    ``observations``: area, indicator_code, obs_date, value. ``readings``: area, obs_date,
    predicted_probability. What an area lacks is null.
    """
    newest = lambda code: F.max(F.when(F.col("indicator_code") == code, F.struct("obs_date", "value")))
    board = observations.groupBy("area").agg(newest(presets.TRIGGER_CODE).alias("trigger"), newest(presets.SPREAD_CODE).alias("curve"))
    regime = deliveries.regime_rows(observations, presets.REGIME_CODE)
    episodes = regimes.cycle_episodes(regimes.regime_transitions(regime), as_of).where("is_ongoing")
    risk = readings.groupBy("area").agg(F.max(F.struct("obs_date", "predicted_probability")).alias("risk"))
    return board.join(episodes, on="area", how="left").join(risk, on="area", how="left").select(
        "area",
        F.col("state").alias("current_state"),
        F.col("start_date").alias("state_since"),
        F.col("duration_months").alias("months_in_state"),
        F.col("trigger.obs_date").alias("trigger_date"),
        F.col("trigger.value").alias("trigger_value"),
        (F.col("trigger.value") >= presets.TRIGGER_THRESHOLD).alias("trigger_signal"),
        F.col("curve.obs_date").alias("curve_date"),
        F.col("curve.value").alias("curve_value"),
        (F.col("curve.value") < presets.INVERSION_THRESHOLD).alias("is_inverted"),
        F.col("risk.obs_date").alias("risk_date"),
        F.col("risk.predicted_probability").alias("risk"),
    )


def area_status_board(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """The status board from the published facts and risk readings; it reads no deliveries and fits no model."""
    return status_board(published(spark, landing_dir, "fact_macro_observations"), published(spark, landing_dir, "risk_readings"), as_of)


def indicator_in_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each loaded indicator's newest value within its own history."""
    return snapshots.value_in_history(published(spark, landing_dir, "fact_macro_observations"))


def returns_by_regime(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Daily returns of each loaded index in expansions and in recessions of its area."""
    wh = Warehouse(spark, landing_dir, as_of)
    closes = published(spark, landing_dir, "fact_market_prices").join(wh.landing.ticker_ref.select("ticker", "area"), on="ticker")
    return regimes.returns_by_regime(closes, wh.episodes)
