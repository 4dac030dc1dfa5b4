"""Regime flags as episodes: transitions, numbered episodes, current regime.

A regime flag is a monthly 0/1 series per area (1 = recession). Windows are
partitioned by area; one area's flag has one row per month, so a partition
stays small however many areas or other series the warehouse holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions import month_index, whole_months_between
from cyclelens.operators.joins import interval_lookup


def regime_transitions(
    regime: DataFrame, by: Sequence[str] = ("area",), date: str = "obs_date", include_first: bool = True
) -> DataFrame:
    """Rows whose state differs from the previous row of the group, plus (by default) each group's first row.

    Input: ``by``, ``date``, ``state``. Output: ``by``, ``date``, state, previous_state.
    With ``include_first=False`` only real changes are returned.
    """
    w = Window.partitionBy(*by).orderBy(date)
    changed = F.col("previous_state").isNotNull() & (F.col("state") != F.col("previous_state"))
    keep = (F.col("previous_state").isNull() | changed) if include_first else changed
    return regime.withColumn("previous_state", F.lag("state").over(w)).where(keep).select(*by, date, "state", "previous_state")


def cycle_episodes(
    transitions: DataFrame, as_of: dt.date, by: Sequence[str] = ("area",), date: str = "obs_date"
) -> DataFrame:
    """Number each run of one state and give it a half-open span [start_date, end_date).

    The last episode of a group ends at ``as_of`` and is the ongoing one.
    duration_months subtracts 12 * year + month of the two ends, ignoring days.
    """
    w = Window.partitionBy(*by).orderBy(date)
    nxt = F.lead(date).over(w)
    return transitions.select(
        *by,
        F.row_number().over(w).cast("int").alias("episode_number"),
        F.col("state").cast("int").alias("state"),
        F.col(date).alias("start_date"),
        F.coalesce(nxt, F.lit(as_of)).alias("end_date"),
        nxt.isNull().alias("is_ongoing"),
    ).withColumn("duration_months", (month_index("end_date") - month_index("start_date")).cast("int")).select(
        *by, "episode_number", "state", "start_date", "end_date", "duration_months", "is_ongoing"
    )


def current_regime(
    regime: DataFrame, as_of: dt.date, by: Sequence[str] = ("area",), date: str = "obs_date"
) -> DataFrame:
    """Latest change of state per group and whole months completed since it.

    A group's first row is not a change, so a flag that never changes gives no row.
    """
    changes = regime_transitions(regime, by, date, include_first=False)
    latest = changes.groupBy(*by).agg(F.max_by(F.struct(date, "state"), F.col(date)).alias("_c"))
    return latest.select(
        *by,
        F.col(f"_c.{date}").alias("transition_date"),
        F.col("_c.state").cast("int").alias("current_status"),
        whole_months_between(F.col(f"_c.{date}"), F.lit(as_of)).cast("int").alias("months_since_transition"),
    )


def episode_duration_stats(
    episodes: DataFrame, eras: Mapping[str, dt.date], by: Sequence[str] = ("area",)
) -> DataFrame:
    """Mean length of finished episodes per era and state, beside the ongoing one.

    Eras overlap: an episode counts in every era whose start it follows.
    """
    per_era = None
    for name, first in eras.items():
        part = episodes.where(F.col("start_date") >= F.lit(first)).withColumn("era", F.lit(name))
        per_era = part if per_era is None else per_era.unionByName(part)
    finished = ~F.col("is_ongoing")
    return per_era.groupBy(*by, "era", "state").agg(
        F.count_if(finished).alias("finished_episodes"),
        F.avg(F.when(finished, F.col("duration_months"))).alias("avg_months"),
        F.max(F.when(F.col("is_ongoing"), F.col("duration_months"))).cast("int").alias("current_months"),
    )


def regime_overlay(
    points: DataFrame, episodes: DataFrame, date: str, by: Sequence[str] = ("area",)
) -> DataFrame:
    """Tag each dated row with the episode of its group covering it (NULL when none)."""
    return interval_lookup(
        points,
        episodes,
        key=by,
        point_date=date,
        start="start_date",
        end="end_date",
        payload=["episode_number", "state"],
        open_ended="is_ongoing",
    )


def recession_starts(episodes: DataFrame, by: Sequence[str] = ("area",), state: int = 1) -> DataFrame:
    """Event table: the start of every episode in ``state`` as (by, episode_number, event_date)."""
    return episodes.where(F.col("state") == state).select(
        *by, "episode_number", F.col("start_date").alias("event_date")
    )


def recession_breadth(episodes: DataFrame, national: str) -> DataFrame:
    """Share of areas in recession in every month, beside the state of the ``national`` aggregate.

    A month counts by its first day. An episode adds to the months it covers from its first to its
    last; running totals of these starts and ends give the areas of each month, without listing the
    months of every episode. The totals have one row per month, however many areas there are.
    """
    # The first month whose first day is on or after the date.
    month = lambda date: F.when(F.dayofmonth(date) == 1, F.col(date)).otherwise(F.trunc(F.add_months(date, 1), "month"))
    edge = lambda date, step: F.struct(month(date).alias("month_date"), F.lit(step).alias("step"))
    is_national = F.col("area") == national
    edges = episodes.select("area", "state", F.inline(F.array(edge("start_date", 1), edge("end_date", -1))))
    total = lambda which, what: F.sum(F.when(which, what).otherwise(0))
    changes = edges.groupBy("month_date").agg(
        total(~is_national, F.col("step")).alias("areas"),
        total(~is_national, F.col("step") * F.col("state")).alias("in_recession"),
        total(is_national, F.col("step")).alias("national"),
        total(is_national, F.col("step") * F.col("state")).alias("national_state"),
    )
    order = Window.orderBy("month_date")
    until = F.add_months(F.lead("month_date").over(order), -1)
    running = changes.select(
        "month_date", until.alias("until"), *[F.sum(c).over(order).alias(c) for c in ("areas", "in_recession", "national", "national_state")]
    )
    months = F.explode(F.sequence("month_date", "until", F.expr("INTERVAL 1 MONTH")))
    return running.where((F.col("areas") > 0) & F.col("until").isNotNull()).select(
        months.alias("month_date"),
        F.col("areas").cast("bigint").alias("areas"),
        F.col("in_recession").cast("bigint").alias("in_recession"),
        (F.col("in_recession") / F.col("areas")).alias("share"),
        F.when(F.col("national") > 0, F.col("national_state")).cast("int").alias("national_state"),
    )


def returns_by_regime(closes: DataFrame, episodes: DataFrame) -> DataFrame:
    """Mean, spread and worst of each ticker's returns per state of its area.

    ``closes``: area, ticker, trade_date, close. A return compares a close with the ticker's previous one,
    however old, and counts for the state of its own day. A first close, one after a close of 0, and days
    outside every episode give no return.
    """
    close = F.col("close").cast("double")
    previous = F.lag(close).over(Window.partitionBy("ticker").orderBy("trade_date"))
    returns = closes.where(F.col("close").isNotNull()).select(
        "area", "ticker", "trade_date", F.when(previous != 0, close / previous - 1).alias("return")
    ).where(F.col("return").isNotNull())
    tagged = regime_overlay(returns, episodes, "trade_date").where(F.col("state").isNotNull())
    return tagged.groupBy("area", "ticker", "state").agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("return").alias("mean_return"),
        F.stddev_pop("return").alias("volatility"),
        F.min(F.struct("return", "trade_date")).alias("worst"),
    ).select(
        "area", "ticker", "state", "returns", "mean_return", "volatility",
        F.col("worst.return").alias("worst_return"), F.col("worst.trade_date").alias("worst_date"),
    )


def signal_lead_times(
    flags: DataFrame, series: DataFrame, events: DataFrame, signals: Mapping[str, tuple[str, str]], months: int
) -> DataFrame:
    """Months with a signal in the ``months`` before each event, and the longest and shortest lead among them.

    ``flags``: area, month_end and one 0/1 column per signal. ``signals`` maps a signal's name to its column
    and the series behind it; an area without that series (``series``: area, indicator_code) has no such
    signal. Each event meets its months by an equi-join, so overlapping windows each count their own.
    """
    lead = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("lead")
    window = events.select("area", "episode_number", "event_date", lead).withColumn(
        "month_end", F.last_day(F.add_months(F.trunc("event_date", "month"), -F.col("lead")))
    )
    each = F.array(*[
        F.struct(F.lit(name).alias("signal"), F.lit(code).alias("indicator_code"), F.col(flag).alias("flag"))
        for name, (flag, code) in signals.items()
    ])
    seen = window.join(flags, on=["area", "month_end"]).select("area", "episode_number", "event_date", "lead", F.inline(each))
    fired = F.when(F.col("flag") == 1, F.col("lead"))
    return seen.join(series, on=["area", "indicator_code"], how="left_semi").groupBy(
        "area", "episode_number", "event_date", "signal"
    ).agg(
        F.count(F.lit(1)).cast("int").alias("window_months"),
        F.count(fired).cast("int").alias("signal_months"),
        F.max(fired).alias("first_lead"),
        F.min(fired).alias("last_lead"),
    )
