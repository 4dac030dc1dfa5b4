"""Jobs over current observations: profiles, snapshots, regimes, event studies, panels.

Each job takes a session and the landing folder and returns a lazy DataFrame;
the caller decides when to run it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens import presets
from cyclelens.functions import parse_partial_date_end, parse_partial_date_start
from cyclelens.operators import deliveries, events, panel, profile, regimes, snapshots
from cyclelens.operators.deliveries import loaded_observations
from cyclelens.operators.joins import rows_in_event_years
from cyclelens.plans.context import Warehouse
from cyclelens.session import materialize
from cyclelens.sources.warehouse import write_csv

# --- profiles -------------------------------------------------------------


def series_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Observation count, missing count and date span of every landed series, ranked."""
    return profile.series_profile(Warehouse(spark, landing_dir).current_obs)


def series_head_tail(spark: SparkSession, landing_dir: str, n: int = 3) -> DataFrame:
    """First and last ``n`` loaded observations of every series."""
    return profile.series_head_tail(Warehouse(spark, landing_dir).loaded, n)


def observations_in_period(spark: SparkSession, landing_dir: str, start: str = "1990", end: str = "2020-06") -> DataFrame:
    """Loaded observations between two partial dates, both periods included."""
    wh = Warehouse(spark, landing_dir)
    first = dt.date.fromisoformat(parse_partial_date_start(start))
    last = dt.date.fromisoformat(parse_partial_date_end(end))
    # Slicing the landed rows first lets the date bounds reach the Parquet scan;
    # the newest delivery of a key is unaffected since the key includes the date.
    sliced = profile.slice_dates(wh.landing.macro_obs, first, last)
    return loaded_observations(sliced).select("area", "indicator_code", "obs_date", "value")


def price_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bars, missing closes, repeated deliveries and trading-date span of every landed ticker."""
    wh = Warehouse(spark, landing_dir)
    return profile.price_profile(wh.landing.price_bars, wh.landing.ticker_ref)


def approx_series_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of every series' loaded values."""
    return profile.approx_series_quantiles(Warehouse(spark, landing_dir).loaded)


def approx_area_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct series and observation dates per area, with exact row counts."""
    return profile.approx_area_profile(Warehouse(spark, landing_dir).loaded)


# --- snapshots ------------------------------------------------------------


def latest_indicator_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Newest loaded value of every described series, with its name."""
    wh = Warehouse(spark, landing_dir)
    return snapshots.latest_values(wh.loaded, wh.current_meta)


def last_in_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every series reduced to its last observation of each calendar month."""
    return snapshots.last_in_month(Warehouse(spark, landing_dir).loaded)


def horizon_lags(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly rows with their values 1 to 120 months earlier (quarters for quarterly series)."""
    wh = Warehouse(spark, landing_dir)
    lags = snapshots.horizon_lags(snapshots.last_in_month(wh.loaded), wh.current_meta)
    return lags.drop("obs_date")


def indicator_change(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Newest value of each described series beside its values one month to ten years earlier."""
    wh = Warehouse(spark, landing_dir)
    lags = snapshots.horizon_lags(snapshots.last_in_month(wh.loaded), wh.current_meta)
    return snapshots.indicator_change(lags, wh.current_meta)


def horizon_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far each indicator moved over each horizon, one row per series and horizon."""
    return snapshots.horizon_changes(indicator_change(spark, landing_dir))


# --- regimes --------------------------------------------------------------


def regime_transitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Months where an area's regime flag changes state, with the state before."""
    t = Warehouse(spark, landing_dir).transitions
    return t.select("area", "obs_date", F.col("state").cast("int"), F.col("previous_state").cast("int"))


def cycle_episodes(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Numbered expansion and recession episodes per area."""
    return Warehouse(spark, landing_dir, as_of).episodes


def current_regime(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Latest change of state per area and whole months since."""
    return regimes.current_regime(Warehouse(spark, landing_dir, as_of).regime, as_of)


def episode_duration_stats(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Mean length of finished episodes since each era start, beside the ongoing episode."""
    return regimes.episode_duration_stats(Warehouse(spark, landing_dir, as_of).episodes, presets.ERAS)


def regime_overlay(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Every current daily close tagged with its area's episode, for recession shading."""
    wh = Warehouse(spark, landing_dir, as_of)
    tagged = regimes.regime_overlay(wh.priced_bars, wh.episodes, "trade_date")
    return tagged.select("ticker", "trade_date", "close", "episode_number", "state")


# --- event studies ----------------------------------------------------------


def asof_anchor(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Last observation on or before every recession start, per series of the same area."""
    wh = Warehouse(spark, landing_dir, as_of)
    return events.asof_anchor(wh.loaded, wh.events, wh.landed_series)


def event_window(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Every series cut to a 365-day band around each recession start of its area."""
    wh = Warehouse(spark, landing_dir, as_of)
    starts = wh.events
    # All deliveries of an observation share its date, so cutting them to the events' years keeps or drops it whole.
    near = rows_in_event_years(wh.landing.macro_obs, starts, ["area"], "obs_date", "event_date", presets.EVENT_WINDOW_DAYS)
    return events.event_window(loaded_observations(near), starts, presets.EVENT_WINDOW_DAYS)


def market_event_study(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Index closes around each recession start of their area, rebased to 100 at the start."""
    return Warehouse(spark, landing_dir, as_of).market_study


def market_event_study_many_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Index closes around every dated event of the market calendar, rebased to 100 at the event."""
    wh = Warehouse(spark, landing_dir)
    return events.calendar_event_study(wh.priced_bars, wh.landing.market_events, presets.EVENT_WINDOW_DAYS)


def recession_drawdowns(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Depth, speed and recovery of each index's fall in the year after every recession start."""
    return events.recession_drawdowns(Warehouse(spark, landing_dir, as_of).market_study, presets.EVENT_WINDOW_DAYS)


def recession_breadth(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Share of areas in recession in each month, beside the national state."""
    return regimes.recession_breadth(Warehouse(spark, landing_dir, as_of).episodes, presets.NATIONAL_AREA)


def signal_lead_times(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """How many months before each recession the yield curve inverted and the trigger indicator fired."""
    wh = Warehouse(spark, landing_dir, as_of)
    return regimes.signal_lead_times(wh.flags, wh.monthly, wh.events, presets.SIGNALS, presets.LEAD_MONTHS)


def revision_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far later deliveries moved the values of each series that were first published."""
    return deliveries.revision_report(Warehouse(spark, landing_dir).landing.macro_obs)


def indicator_event_study(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Themed indicators around each recession start as a percentage of their value at the start."""
    wh = Warehouse(spark, landing_dir, as_of)
    return events.indicator_event_study(wh.loaded, wh.events, wh.themes, series=wh.landed_series)


def indicator_event_study_diff(
    spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF
) -> DataFrame:
    """Themed indicators around each recession start as a difference from their value at the start."""
    wh = Warehouse(spark, landing_dir, as_of)
    return events.indicator_event_study_diff(wh.loaded, wh.events, wh.themes, series=wh.landed_series)


def event_study_side_by_side(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Equity and volatility index of each area on one event axis."""
    return events.event_study_side_by_side(Warehouse(spark, landing_dir, as_of).market_study)


def event_study_by_theme(
    spark: SparkSession, landing_dir: str, theme: str = presets.DEFAULT_THEME, as_of: dt.date = presets.DEFAULT_AS_OF
) -> DataFrame:
    """One theme of the difference-normalised indicator event study."""
    wh = Warehouse(spark, landing_dir, as_of)
    diff = events.indicator_event_study_diff(wh.loaded, wh.events, wh.themes, series=wh.landed_series)
    return events.event_study_by_theme(diff, wh.themes, theme)


def market_event_average_path(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Average rebased index path around an area's recession starts, per ticker and day offset."""
    return events.market_event_average_path(Warehouse(spark, landing_dir, as_of).market_study)


def event_study_average_path(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Average difference-from-start path of each themed indicator around an area's recession starts."""
    wh = Warehouse(spark, landing_dir, as_of)
    diff = events.indicator_event_study_diff(wh.loaded, wh.events, wh.themes, series=wh.landed_series)
    return events.event_study_average_path(diff)


# --- panels and labels ------------------------------------------------------


def pivot_wide(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The six candidate features of each area, one row per area and observation date."""
    return panel.pivot_wide(Warehouse(spark, landing_dir).loaded)


def resample_month_end(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every series on its area's gap-free month-end grid."""
    return Warehouse(spark, landing_dir).month_values


def monthly_panel(spark: SparkSession, landing_dir: str, csv_path: str | None = None) -> DataFrame:
    """Forward-filled month-end panel from 1990, also saved as a dated CSV."""
    wh = Warehouse(spark, landing_dir)
    write_csv(wh.panel, csv_path or wh.location("monthly_panel_csv"))
    return wh.panel


def threshold_flags(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trigger-signal and yield-curve inversion flags per area and panel month."""
    return Warehouse(spark, landing_dir).flags


def forward_labels(spark: SparkSession, landing_dir: str, csv_path: str | None = None) -> DataFrame:
    """Forward labels at 3, 6 and 12 months; the six-month label is also saved as a dated CSV."""
    wh = Warehouse(spark, landing_dir)
    labels = wh.labels
    path = csv_path or wh.location("target_h6_csv")
    write_csv(labels.where(F.col("horizon") == presets.MODEL_HORIZON).select("area", "month_end", "label"), path)
    return labels


def forward_labels_partial(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Six-month label that accepts a shorter future window near the end of the data."""
    return panel.forward_labels_partial(Warehouse(spark, landing_dir).flags, presets.MODEL_HORIZON)


def feature_label_pairs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every candidate indicator with every label horizon, where both are known."""
    wh = Warehouse(spark, landing_dir)
    return panel.feature_label_pairs(wh.panel_of(presets.SCREENING_CANDIDATES), wh.labels)


def model_input(spark: SparkSession, landing_dir: str, csv_path: str | None = None) -> DataFrame:
    """Training table of the risk model, complete rows only, also saved as a dated CSV."""
    wh = Warehouse(spark, landing_dir)
    rows = materialize(wh.model_input, "model-input")
    write_csv(rows, csv_path or wh.location("model_input_h6_csv"))
    return rows


def panel_missing_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Months of the area grid in which each series has no observation, before filling."""
    return panel.panel_missing_counts(Warehouse(spark, landing_dir).loaded)


def panel_complete_span(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per area: core series and the panel months where all of them have a value."""
    return panel.panel_complete_span(Warehouse(spark, landing_dir).panel)


def class_balance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Class counts and positive rate of the six-month label per area."""
    labels = Warehouse(spark, landing_dir).labels.where(F.col("horizon") == presets.MODEL_HORIZON)
    return panel.class_balance(labels)
