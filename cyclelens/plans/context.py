"""The derived tables every job starts from, built lazily from one landing folder.

``Warehouse`` names the intermediate results (current observations, episodes,
events, the monthly panel, ...) so that a job composes them declaratively.
Nothing is computed until an action runs; Catalyst sees one plan per job and
pushes filters such as ``indicator_code = 'RECFLG'`` into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cyclelens import presets
from cyclelens.operators import deliveries, events, ingest, panel, regimes
from cyclelens.session import ensure_checkpoint_dir, ensure_utc, materialize
from cyclelens.sources.landing import Landing
from cyclelens.sources.warehouse import dataset_root


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        as_of: dt.date = presets.DEFAULT_AS_OF,
        delivered_before: dt.datetime | None = None,
    ):
        ensure_utc(spark)
        self.spark = spark
        self.landing_dir = landing_dir
        self.landing = Landing(spark, landing_dir, delivered_before)
        self.as_of = as_of
        self._panels: dict[tuple[str, ...], DataFrame] = {}

    def location(self, table: str) -> str:
        """Storage folder of a published table built from this landing folder."""
        return f"{dataset_root(self.spark, self.landing_dir)}/{table}"

    # --- current rows -------------------------------------------------------
    @property
    def loaded(self) -> DataFrame:
        """Loaded observations: newest delivery per key, missing values dropped."""
        return deliveries.loaded_observations(self.landing.macro_obs)

    @property
    def landed_series(self) -> DataFrame:
        """Distinct (area, indicator_code) of the landed observations: two columns, one hash aggregate."""
        return self.landing.macro_obs.select("area", "indicator_code").distinct()

    @property
    def current_obs(self) -> DataFrame:
        return deliveries.current_observations(self.landing.macro_obs)

    @property
    def current_meta(self) -> DataFrame:
        return deliveries.current_metadata(self.landing.indicator_meta)

    @property
    def catalog(self) -> DataFrame:
        return ingest.indicator_catalog(self.landing.indicator_meta)

    @property
    def bars(self) -> DataFrame:
        return deliveries.current_bars(self.landing.price_bars)

    @property
    def ticker_dim(self) -> DataFrame:
        return ingest.ticker_dim(self.landing.ticker_ref)

    # --- regimes and events -------------------------------------------------
    @property
    def regime(self) -> DataFrame:
        return deliveries.regime_rows(self.loaded, presets.REGIME_CODE)

    @property
    def transitions(self) -> DataFrame:
        return regimes.regime_transitions(self.regime)

    @property
    def episodes(self) -> DataFrame:
        return regimes.cycle_episodes(self.transitions, self.as_of)

    @property
    def events(self) -> DataFrame:
        return regimes.recession_starts(self.episodes)

    @property
    def priced_bars(self) -> DataFrame:
        return events.registered_bars(self.bars, self.landing.ticker_ref)

    @property
    def market_study(self) -> DataFrame:
        return events.market_event_study(self.priced_bars, self.events, presets.EVENT_WINDOW_DAYS)

    # --- panel and labels ---------------------------------------------------
    @cached_property
    def monthly(self) -> DataFrame:
        """Last loaded value per series and calendar month, written once: the grid reads it three times."""
        ensure_checkpoint_dir(self.spark)
        return materialize(panel.last_value_per_month(self.loaded), "month-values")

    @property
    def month_values(self) -> DataFrame:
        return panel.month_end_grid(self.monthly)

    @cached_property
    def panel(self) -> DataFrame:
        """The filled monthly panel, checkpointed once: flags, labels and features all reread it."""
        ensure_checkpoint_dir(self.spark)
        return materialize(panel.monthly_panel(self.month_values, presets.PANEL_START), "monthly-panel")

    def panel_of(self, codes: tuple[str, ...]) -> DataFrame:
        """The filled monthly panel of these series only, written once; every area keeps all its months."""
        if codes not in self._panels:
            ensure_checkpoint_dir(self.spark)
            grid = panel.month_end_grid(self.monthly, codes)
            self._panels[codes] = materialize(panel.monthly_panel(grid, presets.PANEL_START), "series-panel")
        return self._panels[codes]

    @property
    def model_panel(self) -> DataFrame:
        """Panel of the series behind the flags, the labels and the model's features."""
        series = {presets.SPREAD_CODE, *presets.MODEL_INPUT_SERIES.values(), *presets.PIVOT_FEATURES.values()}
        return self.panel_of((presets.TRIGGER_CODE, *sorted(series - {presets.TRIGGER_CODE})))

    @property
    def flags(self) -> DataFrame:
        return panel.threshold_flags(self.model_panel)

    @property
    def labels(self) -> DataFrame:
        return panel.forward_labels(self.flags, presets.LABEL_HORIZONS)

    @property
    def model_input(self) -> DataFrame:
        return panel.model_input(self.model_panel, self.flags, self.labels)

    @cached_property
    def themes(self) -> DataFrame:
        return self.landing.indicator_themes
