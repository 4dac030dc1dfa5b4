"""Conform landed deliveries into the warehouse's dimension and fact tables.

* ``indicator_catalog``: one row per series from its newest metadata, numbered in load order.
* ``observation_fact``: loaded observations of described series; the rest is quarantined.
* ``price_fact``: newest bar per ticker and day for registered tickers; the rest is quarantined.
* ``ticker_dim``: the ticker registry with the default source filled in.
* ``load_report``: what each requested series ended up as.
* ``check_constraints``: violation counts of the warehouse's key, reference, not-null and length rules,
  built from the generic ``table_violations``.
* ``conform_table``: shape a frame to a declared table schema with types, rounding and defaults.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelens import presets
from cyclelens.functions import delivery_rank, is_missing, to_decimal_half_up
from cyclelens.operators.deliveries import SERIES_KEY, current_bars, current_metadata, loaded_observations
from cyclelens.operators.numbering import global_row_number


# Declared warehouse tables (column types as stored).
FACT_MARKET_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DecimalType(12, 4)),
        T.StructField("high", T.DecimalType(12, 4)),
        T.StructField("low", T.DecimalType(12, 4)),
        T.StructField("close", T.DecimalType(12, 4)),
        T.StructField("adj_close", T.DecimalType(12, 4)),
        T.StructField("volume", T.LongType()),
    ]
)
DIM_TICKERS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ticker_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)


def indicator_catalog(indicator_meta: DataFrame, source: str = presets.DEFAULT_INDICATOR_SOURCE) -> DataFrame:
    """Series dimension: newest metadata per series, ids 1, 2, ... by first delivering batch."""
    meta = current_metadata(indicator_meta)
    numbered = global_row_number(meta, [F.col("first_batch_id"), F.col("area"), F.col("indicator_code")], "indicator_id")
    return numbered.select(
        "indicator_id",
        "area",
        "indicator_code",
        F.col("title").alias("indicator_name"),
        F.lit(source).alias("source"),
        "frequency",
        "units",
        "seasonal_adjustment",
        F.try_to_date(F.col("observation_start"), "yyyy-MM-dd").alias("start_date"),
        "notes",
    )


def observation_fact(loaded: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split loaded observations into the fact table and a per-series quarantine count.

    Returns (fact, quarantine). The fact carries the catalog id and the value as
    DECIMAL(14,4) rounded half up; the quarantine lists series without metadata.
    """
    ids = catalog.select("area", "indicator_code", "indicator_id")
    fact = loaded.join(ids, on=list(SERIES_KEY), how="inner").select(
        "indicator_id", "area", "indicator_code", "obs_date", to_decimal_half_up("value", 14, 4).alias("value")
    )
    quarantine = (
        loaded.join(ids, on=list(SERIES_KEY), how="left_anti")
        .groupBy(*SERIES_KEY)
        .agg(F.count(F.lit(1)).alias("rows_quarantined"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))
    )
    return fact, quarantine


def quarantined_observations(macro_obs: DataFrame, indicator_meta: DataFrame) -> DataFrame:
    """Per series without metadata: its loaded observation count and date span.

    The series are found from the keys alone; only their rows are then resolved
    to the newest delivery (the semi join is pushed below the aggregation).
    """
    undescribed = macro_obs.select(*SERIES_KEY).distinct().join(
        indicator_meta.select(*SERIES_KEY).distinct(), on=list(SERIES_KEY), how="left_anti"
    )
    rows = loaded_observations(macro_obs.join(undescribed, on=list(SERIES_KEY), how="left_semi"))
    return rows.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("rows_quarantined"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date")
    )


def price_fact(
    price_bars: DataFrame, ticker_ref: DataFrame, starts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Newest bar per (ticker, trade_date) of registered tickers, prices as DECIMAL(12,4).

    Returns (fact, quarantine); bars with every price missing or high below low
    are kept. ``starts`` (ticker, start_date) optionally drops bars before a
    ticker's own start date; tickers without a start keep every bar.
    """
    bars = current_bars(price_bars)
    if starts is not None:
        bars = bars.join(starts.select("ticker", "start_date"), on="ticker", how="left").where(
            F.col("start_date").isNull() | (F.col("trade_date") >= F.col("start_date"))
        ).drop("start_date")
    registered = ticker_ref.select("ticker")
    fact = conform_table(bars.join(registered, on="ticker", how="left_semi"), FACT_MARKET_PRICES_SCHEMA)
    quarantine = bars.join(registered, on="ticker", how="left_anti")
    return fact, quarantine


def ticker_dim(ticker_ref: DataFrame, default_source: str = presets.DEFAULT_TICKER_SOURCE) -> DataFrame:
    """The ticker registry with a NULL source replaced by the default (an empty string is kept)."""
    return conform_table(ticker_ref, DIM_TICKERS_SCHEMA, {"source": default_source})


def load_report(pull_log: DataFrame, fact: DataFrame, macro_obs: DataFrame, indicator_meta: DataFrame) -> DataFrame:
    """Per requested series: pulls, failed pulls, last pull status, rows loaded and outcome."""
    rank = delivery_rank("started_at", "batch_id")
    requests = (
        pull_log.where(F.col("request_kind") == "series")
        .groupBy("area", "request_code")
        .agg(
            F.count(F.lit(1)).alias("pulls"),
            F.count_if(F.col("status") == "failed").alias("failed_pulls"),
            F.max_by("status", rank).alias("last_status"),
        )
    )
    loaded = fact.groupBy("area", F.col("indicator_code").alias("request_code")).agg(
        F.count(F.lit(1)).alias("rows_loaded")
    )
    landed = macro_obs.select("area", F.col("indicator_code").alias("request_code")).distinct().withColumn(
        "_landed", F.lit(True)
    )
    described = indicator_meta.select("area", F.col("indicator_code").alias("request_code")).distinct().withColumn(
        "_described", F.lit(True)
    )
    keys = ["area", "request_code"]
    out = (
        requests.join(loaded, on=keys, how="left")
        .join(landed, on=keys, how="left")
        .join(described, on=keys, how="left")
        .withColumn("rows_loaded", F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint"))
    )
    status = (
        F.when(F.col("rows_loaded") > 0, F.lit("loaded"))
        .when(F.col("_landed").isNotNull() & F.col("_described").isNull(), F.lit("no_metadata"))
        .otherwise(F.lit("failed"))
    )
    return out.select(
        "area",
        "request_code",
        F.col("pulls").cast("bigint").alias("pulls"),
        F.col("failed_pulls").cast("bigint").alias("failed_pulls"),
        "last_status",
        "rows_loaded",
        status.alias("status"),
    )


def table_violations(
    df: DataFrame,
    table: str,
    pk: Sequence[str] | None = None,
    fks: Sequence[tuple[Sequence[str], DataFrame]] = (),
    not_null: Sequence[str] = (),
    max_len: Mapping[str, int] | None = None,
) -> DataFrame:
    """Violation counts of declared rules on one table, as (table_name, column_name, rule, violations).

    * ``pk``: rows minus distinct keys (one grouped pass, combined map-side);
    * ``fks``: rows whose key has no match in the parent (an anti join per key);
    * ``not_null``: NULL, or NaN for floating columns;
    * ``max_len``: values longer than n characters (NULL never violates).

    Not-null and length rules are counted together in a single scan.
    """
    parts = []
    if pk:
        counts = df.groupBy(*pk).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            counts.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("violations")).select(
                F.lit("+".join(pk)).alias("column_name"), F.lit("pk").alias("rule"), "violations"
            )
        )
    for cols, parent in fks:
        cols = list(cols)
        # Rows are counted per key before the join, so a key with very many rows moves as one.
        orphans = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).join(parent.select(*cols).distinct(), on=cols, how="left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("violations")).select(
                F.lit("+".join(cols)).alias("column_name"), F.lit("fk").alias("rule"), "violations"
            )
        )
    scalar_rules = []
    aggs = []
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    for c in not_null:
        missing = is_missing(c) if c in floating else F.col(c).isNull()
        aggs.append(F.count_if(missing).alias(f"_r{len(aggs)}"))
        scalar_rules.append((c, "not_null"))
    for c, n in (max_len or {}).items():
        aggs.append(F.count_if(F.char_length(F.col(c)) > n).alias(f"_r{len(aggs)}"))
        scalar_rules.append((c, f"max_len_{n}"))
    if aggs:
        stack = ", ".join(f"'{c}', '{rule}', `_r{i}`" for i, (c, rule) in enumerate(scalar_rules))
        parts.append(df.agg(*aggs).selectExpr(f"stack({len(aggs)}, {stack}) AS (column_name, rule, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(table).alias("table_name"), "column_name", "rule", F.col("violations").cast("bigint").alias("violations")
    )


def check_constraints(
    macro_obs: DataFrame, indicator_meta: DataFrame, price_bars: DataFrame, ticker_ref: DataFrame
) -> DataFrame:
    """Violation counts of the warehouse rules on the landed tables, one row per rule (zeros included)."""
    return (
        table_violations(
            macro_obs,
            "macro_obs",
            pk=["area", "indicator_code", "obs_date"],
            fks=[(SERIES_KEY, indicator_meta)],
            not_null=["value"],
        )
        .unionByName(
            table_violations(
                indicator_meta,
                "indicator_meta",
                max_len={"indicator_code": 20, "title": 200, "frequency": 30, "units": 50, "seasonal_adjustment": 40},
            )
        )
        .unionByName(table_violations(price_bars, "price_bars", pk=["ticker", "trade_date"], fks=[(["ticker"], ticker_ref)]))
        .unionByName(table_violations(ticker_ref, "ticker_ref", max_len={"ticker": 10, "ticker_name": 100, "source": 20}))
    )


def conform_table(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Shape ``df`` to a declared table schema.

    Columns are cast to their declared types (decimals rounded half up, NaN
    becoming NULL); declared columns that ``df`` lacks, and NULLs in columns
    with a default, take the default.
    """
    defaults = dict(defaults or {})
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if isinstance(field.dataType, T.DecimalType):
                c = to_decimal_half_up(c, field.dataType.precision, field.dataType.scale)
            else:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name in defaults:
            c = F.coalesce(c, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)
