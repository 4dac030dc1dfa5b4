"""Profiles of landed series and tickers, exact and approximate.

Exact profiles are grouped aggregates; the approximate ones use Spark's
mergeable sketches (``percentile_approx``, HyperLogLog++ in
``approx_count_distinct``), which combine map-side and never hold a group's
values in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions import delivery_rank, is_missing
from cyclelens.operators.numbering import global_row_number

SERIES = ("area", "indicator_code")


def series_profile(current_obs: DataFrame) -> DataFrame:
    """Rows, missing values and date span per series, ranked by usable observations."""
    prof = current_obs.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_missing("value")).alias("nulls"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    ).withColumn("non_null", F.col("rows") - F.col("nulls"))
    ranked = global_row_number(prof, [F.col("non_null").desc(), F.col("area"), F.col("indicator_code")], "rank")
    return ranked.select(
        *SERIES,
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("non_null").cast("bigint"),
        "first_date",
        "last_date",
        "rank",
    )


def series_head_tail(loaded: DataFrame, n: int = 3) -> DataFrame:
    """First and last ``n`` observations of each series; position 1 is the earliest / latest.

    Spark turns ``row_number() <= n`` into a per-partition group limit before the sort.
    """
    head_w = Window.partitionBy(*SERIES).orderBy(F.col("obs_date").asc())
    tail_w = Window.partitionBy(*SERIES).orderBy(F.col("obs_date").desc())
    base = loaded.select(*SERIES, "obs_date", "value")
    head = base.withColumn("position", F.row_number().over(head_w)).where(F.col("position") <= n).withColumn(
        "side", F.lit("head")
    )
    tail = base.withColumn("position", F.row_number().over(tail_w)).where(F.col("position") <= n).withColumn(
        "side", F.lit("tail")
    )
    return head.unionByName(tail).select(*SERIES, "side", F.col("position").cast("int"), "obs_date", "value")


def slice_dates(df: DataFrame, start: dt.date, end: dt.date, date: str = "obs_date") -> DataFrame:
    """Inclusive date slice; on a scan the bounds reach the Parquet reader as pushed filters."""
    return df.where(F.col(date).between(F.lit(start), F.lit(end)))


def price_profile(price_bars: DataFrame, ticker_ref: DataFrame) -> DataFrame:
    """Per landed ticker: current bars, missing closes, landed rows with repeats, span, registration."""
    rank = delivery_rank()
    per_day = price_bars.groupBy("ticker", "trade_date").agg(
        F.max_by("close", rank).alias("close"), F.count(F.lit(1)).alias("_copies")
    )
    prof = per_day.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(is_missing("close")).alias("missing_close"),
        F.sum("_copies").alias("landed_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    registered = ticker_ref.select("ticker").distinct().withColumn("_reg", F.lit(True))
    return prof.join(registered, on="ticker", how="left").select(
        "ticker",
        F.col("bars").cast("bigint"),
        F.col("missing_close").cast("bigint"),
        F.col("landed_rows").cast("bigint"),
        "first_date",
        "last_date",
        F.col("_reg").isNotNull().alias("registered"),
    )


def approx_series_quantiles(loaded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each series, with the exact count."""
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    return loaded.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *SERIES,
        F.col("n").cast("bigint"),
        F.col("_q")[0].alias("q01"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q99"),
    )


def approx_area_profile(loaded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per area: exact rows and HyperLogLog estimates of distinct series and dates."""
    return loaded.groupBy("area").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("indicator_code", rsd).cast("bigint").alias("series_count"),
        F.approx_count_distinct("obs_date", rsd).cast("bigint").alias("date_count"),
    )
