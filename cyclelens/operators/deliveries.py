"""Resolve repeated provider deliveries to the current row per key.

Landed tables carry every delivery of a key: restarted pulls, refresh pulls
with revisions, and pulls that landed twice. The current row of a key is the
one with the latest ``pulled_at``, ties going to the larger ``batch_id``.

This is a grouped ``max`` of a (pulled_at, batch_id, value...) struct, so
Spark aggregates map-side before the shuffle: a key delivered a million times
ships one row per map task, not a million rows to one reducer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.functions import is_missing, to_decimal_half_up

OBS_KEY = ("area", "indicator_code", "obs_date")
SERIES_KEY = ("area", "indicator_code")
BAR_KEY = ("ticker", "trade_date")


def latest_delivery(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    pulled_at: str = "pulled_at",
    batch_id: str = "batch_id",
    keep_order: bool = False,
) -> DataFrame:
    """One row per ``key``: ``columns`` of its newest delivery.

    The newest delivery is the largest (pulled_at, batch_id, ...) struct; the
    two leading fields identify a delivery, and one delivery carries one row
    per key, so the remaining fields never decide. With ``keep_order`` the
    winning ``pulled_at`` and ``batch_id`` are kept too.
    """
    cols = [c for c in columns if c not in key and c not in (pulled_at, batch_id)]
    newest = F.max(F.struct(F.col(pulled_at).alias("_p"), F.col(batch_id).alias("_b"), *[F.col(c) for c in cols]))
    out = df.groupBy(*key).agg(newest.alias("_n"))
    picked = [F.col(f"_n.{c}").alias(c) for c in cols]
    if keep_order or pulled_at in columns:
        picked.append(F.col("_n._p").alias(pulled_at))
    if keep_order or batch_id in columns:
        picked.append(F.col("_n._b").alias(batch_id))
    return out.select(*key, *picked)


def current_observations(macro_obs: DataFrame) -> DataFrame:
    """Newest delivery per (area, indicator_code, obs_date), missing values included."""
    return latest_delivery(macro_obs, OBS_KEY, ["value"])


def loaded_observations(macro_obs: DataFrame, with_batch: bool = False) -> DataFrame:
    """Current observations whose value is neither NULL nor NaN.

    Columns: area, indicator_code, obs_date, value (and batch_id with ``with_batch``).
    """
    cols = ["value", "batch_id"] if with_batch else ["value"]
    cur = latest_delivery(macro_obs, OBS_KEY, cols)
    return cur.where(~is_missing("value"))


def current_metadata(indicator_meta: DataFrame) -> DataFrame:
    """Newest metadata row per series plus the series' first batch id (load order)."""
    cols = ["title", "frequency", "units", "seasonal_adjustment", "observation_start", "notes"]
    newest = F.max(F.struct(F.col("pulled_at").alias("_p"), F.col("batch_id").alias("_b"), *[F.col(c) for c in cols]))
    agg = indicator_meta.groupBy(*SERIES_KEY).agg(newest.alias("_n"), F.min("batch_id").alias("first_batch_id"))
    return agg.select(*SERIES_KEY, *[F.col(f"_n.{c}").alias(c) for c in cols], "first_batch_id")


def current_bars(price_bars: DataFrame) -> DataFrame:
    """Newest delivery per (ticker, trade_date), every price column as delivered."""
    cols = ["open", "high", "low", "close", "adj_close", "volume"]
    return latest_delivery(price_bars, BAR_KEY, cols)


def regime_rows(loaded: DataFrame, regime_code: str) -> DataFrame:
    """Loaded observations of the regime flag as (area, obs_date, state)."""
    return loaded.where(F.col("indicator_code") == regime_code).select(
        "area", "obs_date", F.round("value").cast("int").alias("state")
    )


def revision_report(macro_obs: DataFrame) -> DataFrame:
    """Per series: loaded observations, and how far they moved from the value first delivered.

    The first usable and the newest delivery of a key come from one aggregation. An observation is
    revised if these two differ, whatever lay between; one whose newest value is missing is not loaded.
    """
    delivery = F.struct("pulled_at", "batch_id", "value")
    keyed = macro_obs.groupBy(*OBS_KEY).agg(
        F.max(delivery).alias("newest"), F.min(F.when(~is_missing("value"), delivery)).alias("first")
    )
    loaded = keyed.where(~is_missing("newest.value"))
    moved = F.abs(F.col("newest.value") - F.col("first.value"))
    change = F.when(F.col("newest.value") != F.col("first.value"), moved)
    return loaded.select(*OBS_KEY, change.alias("change")).groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("change").alias("revised"),
        F.avg("change").alias("mean_abs_revision"),
        F.max("change").alias("max_abs_revision"),
        F.max(F.when(F.col("change").isNotNull(), F.col("obs_date"))).alias("last_revised_date"),
    )


def observation_changes(macro_obs: DataFrame, indicator_meta: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Observations that deliveries from ``cutoff`` on added to the fact table, changed in it or removed from it.

    One aggregation finds the newest delivery of a key both at the cutoff and now. A series enters the fact
    table with its first metadata, and a delivery without a value takes its key out. Values are compared as
    the fact table stores them.
    """
    delivery, early = F.struct("pulled_at", "batch_id", "value"), F.col("pulled_at") < F.lit(cutoff)
    keyed = macro_obs.groupBy(*OBS_KEY).agg(F.max(F.when(early, delivery)).alias("old"), F.max(delivery).alias("new"))
    described = indicator_meta.groupBy(*SERIES_KEY).agg(F.min("pulled_at").alias("described_at"))
    both = keyed.join(described, on=list(SERIES_KEY)).select(
        *OBS_KEY,
        ((F.col("described_at") < F.lit(cutoff)) & ~is_missing("old.value")).alias("was"),
        (~is_missing("new.value")).alias("is"),
        to_decimal_half_up("old.value", 14, 4).alias("old"),
        to_decimal_half_up("new.value", 14, 4).alias("new"),
    )
    was, now = F.coalesce("was", F.lit(False)), F.col("is")
    change = (
        F.when(now & ~was, "added").when(was & ~now, "removed").when(was & now & ~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return both.select(
        *OBS_KEY, change.alias("change"), F.when(was, F.col("old")).alias("old_value"), F.when(now, F.col("new")).alias("new_value")
    ).where(F.col("change").isNotNull())
