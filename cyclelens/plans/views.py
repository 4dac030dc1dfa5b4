"""The six analytic views, published by name for SQL users.

``publish_lasting_views`` stores what the views return in the warehouse and defines
them in a schema of the session's catalog, where every session finds them.
``open_views`` defines them again from storage, for a catalog that a restart emptied.
``register_views`` binds each view to a lazy DataFrame with
``createOrReplaceTempView``; a SQL query over a view is planned together with
the view's own plan, so filters in the query still reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens import presets
from cyclelens.operators import events, regimes, snapshots
from cyclelens.plans.context import Warehouse
from cyclelens.sources.warehouse import dataset_root, newest_version, replace_table

VIEW_NAMES = (
    "v_latest_indicator_values",
    "v_indicator_change",
    "v_economic_cycle_episodes",
    "v_recession_flag_current",
    "v_market_event_study",
    "v_indicator_event_study",
)


def view_frames(wh: Warehouse) -> dict[str, DataFrame]:
    lags = snapshots.horizon_lags(snapshots.last_in_month(wh.loaded), wh.current_meta)
    return {
        "v_latest_indicator_values": snapshots.latest_values(wh.loaded, wh.current_meta),
        "v_indicator_change": snapshots.indicator_change(lags, wh.current_meta),
        "v_economic_cycle_episodes": wh.episodes,
        "v_recession_flag_current": regimes.current_regime(wh.regime, wh.as_of),
        "v_market_event_study": wh.market_study,
        "v_indicator_event_study": events.indicator_event_study(wh.loaded, wh.events, wh.themes),
    }


def register_views(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> list[str]:
    """Register the six views as temporary views of this session; returns their names."""
    wh = Warehouse(spark, landing_dir, as_of)
    for name, frame in view_frames(wh).items():
        frame.createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def publish_views(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Register the views and report each one's row count, queried through SQL by name."""
    names = register_views(spark, landing_dir, as_of)
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("view_name", F.col("rows").cast("bigint"))


def view_schema(spark: SparkSession, landing_dir: str) -> str:
    """The catalog schema that holds the lasting views of one landing folder."""
    return "cyclelens_" + dataset_root(spark, landing_dir).rsplit("-", 1)[-1]


def open_views(spark: SparkSession, landing_dir: str) -> str:
    """Define the lasting views from their newest published contents; returns their schema."""
    schema = view_schema(spark, landing_dir)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in VIEW_NAMES:
        folder = newest_version(spark, f"{dataset_root(spark, landing_dir)}/{name}")
        if folder is None:
            raise LookupError(f"{name} has not been published")
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{folder}`")
    return schema


def publish_lasting_views(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> str:
    """Publish the six views so that they outlive the session; returns their schema.
    """
    wh = Warehouse(spark, landing_dir, as_of)
    for name, frame in view_frames(wh).items():
        replace_table(frame, wh.location(name))
    return open_views(spark, landing_dir)


def published_views_check(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Row count of each lasting view, read by name in a session that did not create it.

    A view that cannot be found or read is an error.
    """
    schema = publish_lasting_views(spark, landing_dir, as_of)
    reader = spark.newSession()
    reader.catalog.setCurrentDatabase(schema)
    counts = [(name, reader.table(name).count()) for name in VIEW_NAMES]
    return spark.createDataFrame(counts, "view_name string, rows bigint")
