"""Latest values and multi-horizon comparisons for a current-status dashboard.

Top-1 per series is a grouped ``max_by`` (a hash aggregate with map-side
combining) rather than a ranked window; lags are windows partitioned by series,
one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens import presets

SERIES = ("area", "indicator_code")


def latest_values(loaded: DataFrame, meta: DataFrame) -> DataFrame:
    """Newest loaded observation of every series that has metadata, with the series title."""
    newest = loaded.groupBy(*SERIES).agg(F.max_by(F.struct("obs_date", "value"), "obs_date").alias("_n"))
    return newest.join(meta.select(*SERIES, "title"), on=list(SERIES), how="inner").select(
        *SERIES, F.col("title").alias("indicator_name"), F.col("_n.obs_date").alias("obs_date"), F.col("_n.value").alias("value")
    )


def last_in_month(loaded: DataFrame) -> DataFrame:
    """Last observation of each series in each calendar month, with its real date."""
    return loaded.groupBy(*SERIES, F.trunc("obs_date", "MM").alias("month_date")).agg(
        F.max_by(F.struct("obs_date", "value"), "obs_date").alias("_l")
    ).select(*SERIES, "month_date", F.col("_l.obs_date").alias("obs_date"), F.col("_l.value").alias("value"))


def quarterly_series(meta: DataFrame) -> DataFrame:
    """(area, indicator_code, is_quarterly) from the current frequency, trimmed and lower-cased."""
    return meta.select(*SERIES, F.lower(F.trim("frequency")).startswith("quarterly").alias("is_quarterly"))


def horizon_lags(
    monthly: DataFrame,
    meta: DataFrame,
    months: Sequence[int] = presets.LAG_MONTHS,
    quarters: Sequence[int | None] = presets.LAG_QUARTERS,
) -> DataFrame:
    """Values 1, 3, 12, 36, 60 and 120 rows earlier per series; quarterly series use quarter offsets.

    Offsets count rows, so a missing month shifts them. Lag offsets must be
    constants, so each horizon picks between its two constant lags.
    """
    tagged = monthly.join(quarterly_series(meta), on=list(SERIES), how="left").withColumn(
        "is_quarterly", F.coalesce(F.col("is_quarterly"), F.lit(False))
    )
    w = Window.partitionBy(*SERIES).orderBy("month_date")
    cols = []
    for m, q in zip(months, quarters):
        q_lag = F.lag("value", q).over(w) if q else F.lit(None).cast("double")
        cols.append(F.when(F.col("is_quarterly"), q_lag).otherwise(F.lag("value", m).over(w)).alias(f"prev_{m}m_value"))
    return tagged.select(*SERIES, "month_date", "obs_date", "value", *cols)


def indicator_change(lags: DataFrame, meta: DataFrame, months: Sequence[int] = presets.LAG_MONTHS) -> DataFrame:
    """Newest monthly row of each described series beside its earlier values."""
    fields = ["obs_date", "value", *[f"prev_{m}m_value" for m in months]]
    newest = lags.groupBy(*SERIES).agg(F.max_by(F.struct(*fields), "month_date").alias("_n"))
    return newest.join(meta.select(*SERIES, "title"), on=list(SERIES), how="inner").select(
        *SERIES,
        F.col("title").alias("indicator_name"),
        F.col("_n.obs_date").alias("obs_date"),
        F.col("_n.value").alias("current_value"),
        *[F.col(f"_n.prev_{m}m_value").alias(f"previous_{m}m_value") for m in months],
    )


def horizon_changes(change: DataFrame, months: Sequence[int] = presets.LAG_MONTHS) -> DataFrame:
    """One row per series and horizon: current, previous and their difference."""
    stack = ", ".join(f"{m}, `previous_{m}m_value`" for m in months)
    long = change.selectExpr(
        "area", "indicator_code", "current_value", f"stack({len(months)}, {stack}) AS (horizon_months, previous_value)"
    )
    return long.select(
        "area",
        "indicator_code",
        F.col("horizon_months").cast("int"),
        "current_value",
        "previous_value",
        (F.col("current_value") - F.col("previous_value")).alias("change"),
    )


def value_in_history(observations: DataFrame) -> DataFrame:
    """Newest value of each series within its own history: its percentile, and since when it was not as high or as low.

    The percentile is the share of all observations at or below the newest value. A record high has no
    ``high_since``, a record low no ``low_since``; an equal earlier value ends both. Two aggregations and a
    join with one row per series: no series is sorted.
    """
    newest = observations.groupBy(*SERIES).agg(F.max(F.struct("obs_date", "value")).alias("newest"))
    value, latest = F.col("value"), F.col("newest.value")
    earlier = F.when(F.col("obs_date") < F.col("newest.obs_date"), F.col("obs_date"))
    return observations.join(newest, on=list(SERIES)).groupBy(*SERIES, "newest").agg(
        F.count(F.lit(1)).alias("observations"),
        (F.count_if(value <= latest) / F.count(F.lit(1))).alias("percentile"),
        F.max(F.when(value >= latest, earlier)).alias("high_since"),
        F.max(F.when(value <= latest, earlier)).alias("low_since"),
    ).select(*SERIES, "newest.*", "observations", "percentile", "high_since", "low_since")
