"""Landed provider files, read with explicit schemas.

The loader lands each provider delivery unchanged. Every reader here declares
its schema so that a scan never infers types, and projections and filters on
the returned DataFrame reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MACRO_OBS_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

INDICATOR_META_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("seasonal_adjustment", T.StringType()),
        T.StructField("observation_start", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

PRICE_BARS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

TICKER_REF_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ticker_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

PULL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("request_kind", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("request_code", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_received", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

INDICATOR_THEMES_SCHEMA = T.StructType(
    [
        T.StructField("indicator_code", T.StringType()),
        T.StructField("theme", T.StringType()),
    ]
)

MARKET_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("kind", T.StringType()),
    ]
)

LANDING_SCHEMAS = {
    "macro_obs": MACRO_OBS_SCHEMA,
    "indicator_meta": INDICATOR_META_SCHEMA,
    "price_bars": PRICE_BARS_SCHEMA,
    "ticker_ref": TICKER_REF_SCHEMA,
    "pull_log": PULL_LOG_SCHEMA,
    "indicator_themes": INDICATOR_THEMES_SCHEMA,
    "market_events": MARKET_EVENTS_SCHEMA,
}


def landing_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(landing_path(landing_dir, table))


class Landing:
    """The landed tables of one landing folder, read lazily by name.

    With ``delivered_before``, tables of deliveries hold what had been pulled before that time.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, delivered_before: dt.datetime | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.delivered_before = delivered_before

    def __getattr__(self, table: str) -> DataFrame:
        if table in LANDING_SCHEMAS:
            rows = read_landing(self.spark, self.landing_dir, table)
            if self.delivered_before is not None and "pulled_at" in rows.columns:
                rows = rows.where(F.col("pulled_at") < F.lit(self.delivered_before))
            return rows
        raise AttributeError(table)
