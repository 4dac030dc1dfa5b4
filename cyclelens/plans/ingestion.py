"""Load jobs: conform landed deliveries into warehouse tables and keep the books of the loader.

Jobs that publish a table write it with ``replace_table`` (so reruns add no
duplicates) and return the table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens import presets
from cyclelens.operators import deliveries, ingest, pulls
from cyclelens.plans.context import Warehouse
from cyclelens.session import ensure_checkpoint_dir, materialize
from cyclelens.sources.state import BucketedTable
from cyclelens.sources.warehouse import replace_table


def _publish(wh: Warehouse, df: DataFrame, table: str, sort_within: list[str] | None = None) -> DataFrame:
    return replace_table(df, wh.location(table), sort_within)


def ingest_indicator_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Series dimension from the newest metadata of every series, ids in load order."""
    wh = Warehouse(spark, landing_dir)
    return _publish(wh, wh.catalog, "dim_indicators")


def ingest_observations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Observation fact table of described series; undescribed series go to quarantine.

    Writes the fact table, the quarantine and the load report, and returns the fact table.
    """
    wh = Warehouse(spark, landing_dir)
    catalog = _publish(wh, wh.catalog, "dim_indicators")
    fact, _ = ingest.observation_fact(wh.loaded, catalog)
    fact_table = _publish(wh, fact, "fact_macro_observations", ["area", "indicator_code", "obs_date"])
    replace_table(ingest.quarantined_observations(wh.landing.macro_obs, wh.landing.indicator_meta), wh.location("quarantine_macro_observations"))
    report = ingest.load_report(wh.landing.pull_log, fact_table, wh.landing.macro_obs, wh.landing.indicator_meta)
    replace_table(report, wh.location("load_report"))
    return fact_table


def warehouse_changes(spark: SparkSession, landing_dir: str, cutoff: dt.datetime = presets.UPDATE_CUTOFF) -> DataFrame:
    """What deliveries from ``cutoff`` on changed in the observation fact table; published as ``observation_changes``.

    Applied to the fact table of the load before, the changes give the present one.
    """
    wh = Warehouse(spark, landing_dir)
    return _publish(wh, deliveries.observation_changes(wh.landing.macro_obs, wh.landing.indicator_meta, cutoff), "observation_changes")


def load_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per requested series: pulls, failures, last status, rows loaded and outcome."""
    wh = Warehouse(spark, landing_dir)
    fact, _ = ingest.observation_fact(wh.loaded, wh.catalog)
    return ingest.load_report(wh.landing.pull_log, fact, wh.landing.macro_obs, wh.landing.indicator_meta)


def ingest_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Price fact table of registered tickers; bars of unregistered tickers go to quarantine."""
    wh = Warehouse(spark, landing_dir)
    fact, quarantine = ingest.price_fact(wh.landing.price_bars, wh.landing.ticker_ref)
    replace_table(quarantine, wh.location("quarantine_market_prices"))
    return _publish(wh, fact, "fact_market_prices", ["ticker", "trade_date"])


def conform_ticker_dim(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ticker dimension with the default source filled in."""
    wh = Warehouse(spark, landing_dir)
    return _publish(wh, wh.ticker_dim, "dim_tickers")


def check_constraints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Violation counts of the warehouse's key, reference, not-null and length rules; report written."""
    wh = Warehouse(spark, landing_dir)
    lt = wh.landing
    report = ingest.check_constraints(lt.macro_obs, lt.indicator_meta, lt.price_bars, lt.ticker_ref)
    return _publish(wh, report, "constraint_violations")


def pull_restart_plan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Requests to pull again because their newest pull failed or never finished."""
    return pulls.restart_plan(Warehouse(spark, landing_dir).landing.pull_log)


def pull_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each pull's reported row count against the rows that landed."""
    lt = Warehouse(spark, landing_dir).landing
    return pulls.reconciliation(lt.pull_log, lt.macro_obs, lt.price_bars)


def append_with_key_guard(spark: SparkSession, landing_dir: str, location: str | None = None) -> DataFrame:
    """Replay pulls as guarded appends to a keyed table; report which were accepted.

    The accepted rows are written as the keyed table; rejected pulls add nothing.
    """
    ensure_checkpoint_dir(spark)
    wh = Warehouse(spark, landing_dir)
    macro_obs = wh.landing.macro_obs
    _, offers = pulls.pull_offers(macro_obs)
    # The offers feed the counts, the contested keys and the appended rows: write them once.
    offers = materialize(offers, "append-offers")
    decisions = materialize(pulls.decide_guarded_appends(pulls.pulls_with_offers(macro_obs, offers), offers), "append-decisions")
    replace_table(pulls.accepted_rows(offers, decisions), location or wh.location("keyed_observations"))
    return decisions


def merge_pulls(spark: SparkSession, macro_obs: DataFrame, location: str) -> DataFrame:
    """Merge every pull not yet applied into the bucketed table at ``location``.

    Pulls already in the applied log are skipped, so a rerun or a restart after
    a stop resumes with the first unapplied pull; only the buckets of the
    pending pulls' series are rewritten. Returns the live rows.
    """
    table = BucketedTable(spark, location, ["area", "indicator_code"])
    version = table.current_version()
    pending = macro_obs.join(table.applied().select("batch_id"), on="batch_id", how="left_anti")
    if pending.limit(1).count() > 0:
        pulls.merge_into(table, pending, 0 if version is None else version + 1)
    state = table.read(pulls.STATE_SCHEMA)
    if state is None:
        return spark.createDataFrame([], "area string, indicator_code string, obs_date date, value double, batch_id bigint")
    return pulls.live_rows(state)


def upsert_observations(spark: SparkSession, landing_dir: str, location: str | None = None) -> DataFrame:
    """Observation table after merging every landed pull by key, newest delivery winning."""
    wh = Warehouse(spark, landing_dir)
    return merge_pulls(spark, wh.landing.macro_obs, location or wh.location("upserted_observations"))
