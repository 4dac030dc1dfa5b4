"""Monthly panels, threshold flags and forward-looking labels.

Series stay in long form, (area, indicator_code, month_end, value), until the
few model features are pivoted at the end; reducing to months before pivoting
keeps the wide table at one row per area and month. Windows are partitioned by
series or by area, and each partition holds at most one row per month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens import presets
from cyclelens.functions import month_index

SERIES = ("area", "indicator_code")


def month_offsets(first_month_end: Column, last_month_end: Column) -> Column:
    """Array 0, 1, ..., n of month offsets covering the first to the last month.

    Month ends are then ``last_day(add_months(first month start, k))``: stepping a
    date itself by one month from 30 April would land on 30 May, so offsets are
    added to the first day of the month.
    """
    n = (F.year(last_month_end) * 12 + F.month(last_month_end)) - (F.year(first_month_end) * 12 + F.month(first_month_end))
    return F.sequence(F.lit(0), n)


def last_value_per_month(loaded: DataFrame) -> DataFrame:
    """The newest loaded value of each series in each calendar month, keyed by month end."""
    return loaded.groupBy(*SERIES, F.last_day("obs_date").alias("month_end")).agg(
        F.max_by("value", "obs_date").alias("value")
    )


def resample_month_end(loaded: DataFrame) -> DataFrame:
    """Every series of an area on the area's gap-free month-end grid; NULL where a month has no value.

    The grid spans the first to the last month with any loaded observation of the area.
    """
    return month_end_grid(last_value_per_month(loaded))


def month_end_grid(monthly: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Place per-month values (area, indicator_code, month_end, value) on each area's full month grid.

    ``codes`` limits the rows to these series. The grid still spans all series of an
    area, and every area keeps the months of the first code, so none drops out.
    ``monthly`` is read three times (area spans, series list, values), so pass a
    materialised table when it comes from an expensive plan.
    """
    spark = monthly.sparkSession
    span = monthly.groupBy("area").agg(F.min("month_end").alias("_first"), F.max("month_end").alias("_last"))
    series = monthly.select(*SERIES).distinct()
    if codes is not None:
        monthly = monthly.where(F.col("indicator_code").isin(list(codes)))
        every_area = span.select("area", F.lit(codes[0]).alias("indicator_code"))
        series = series.where(F.col("indicator_code").isin(list(codes))).union(every_area).distinct()
    # The series list is small but each row explodes into one row per grid month:
    # spread it by series first so the explode runs in parallel and the later
    # per-series window finds its rows already clustered.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grid = (
        series.join(span, on="area", how="inner")
        .repartition(parts, *SERIES)
        .select(*SERIES, F.trunc("_first", "MM").alias("_start"), F.explode(month_offsets(F.col("_first"), F.col("_last"))).alias("_k"))
        .select(*SERIES, F.last_day(F.add_months("_start", F.col("_k"))).alias("month_end"))
    )
    return grid.join(monthly, on=[*SERIES, "month_end"], how="left").select(*SERIES, "month_end", "value")


def forward_fill(df: DataFrame, by: Sequence[str], order: str, value: str = "value") -> DataFrame:
    """Carry the last non-NULL value forward within each group, with no age limit."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def filled_with_age(month_values: DataFrame, start: dt.date = presets.PANEL_START) -> DataFrame:
    """The monthly panel with ``age_months``: how many months ago the value of a row was observed."""
    w = Window.partitionBy(*SERIES).orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    observed = F.last(F.when(F.col("value").isNotNull(), F.col("month_end")), ignorenulls=True).over(w)
    filled = month_values.select(
        *SERIES,
        "month_end",
        F.last("value", ignorenulls=True).over(w).alias("value"),
        (month_index("month_end") - month_index(observed)).cast("int").alias("age_months"),
    )
    return filled.where(F.col("month_end") >= F.lit(start))


def monthly_panel(month_values: DataFrame, start: dt.date = presets.PANEL_START) -> DataFrame:
    """Forward-filled month-end panel, cut to ``start`` after filling over the whole grid."""
    filled = forward_fill(month_values, SERIES, "month_end")
    return filled.where(F.col("month_end") >= F.lit(start))


def threshold_flags(
    panel: DataFrame,
    trigger_code: str = presets.TRIGGER_CODE,
    trigger_threshold: float = presets.TRIGGER_THRESHOLD,
    spread_code: str = presets.SPREAD_CODE,
    inversion_threshold: float = presets.INVERSION_THRESHOLD,
) -> DataFrame:
    """Per area and panel month: trigger_flag (trigger >= threshold) and is_inverted (spread < 0).

    A NULL or absent value gives 0, as a comparison with a missing value is false.
    """
    code = F.col("indicator_code")
    value = F.col("value")
    fires = (code == trigger_code) & value.isNotNull() & ~F.isnan(value) & (value >= trigger_threshold)
    inverted = (code == spread_code) & value.isNotNull() & ~F.isnan(value) & (value < inversion_threshold)
    return panel.groupBy("area", "month_end").agg(
        F.max(F.when(fires, 1).otherwise(0)).cast("int").alias("trigger_flag"),
        F.max(F.when(inverted, 1).otherwise(0)).cast("int").alias("is_inverted"),
    )


def forward_labels(flags: DataFrame, horizons: Sequence[int] = presets.LABEL_HORIZONS, flag: str = "trigger_flag") -> DataFrame:
    """1 if the flag fires in one of the next h months (t+1..t+h), 0 if not, NULL without h later months."""
    w = Window.partitionBy("area").orderBy("month_end")
    windowed = flags.select(
        "area",
        "month_end",
        *[
            F.when(F.count(flag).over(w.rowsBetween(1, h)) == h, F.max(flag).over(w.rowsBetween(1, h)))
            .cast("int")
            .alias(f"_h{h}")
            for h in horizons
        ],
    )
    per_h = [F.struct(F.lit(h).alias("horizon"), F.col(f"_h{h}").alias("label")) for h in horizons]
    return windowed.select("area", "month_end", F.explode(F.array(*per_h)).alias("_l")).select(
        "area", "month_end", F.col("_l.horizon").alias("horizon"), F.col("_l.label").alias("label")
    )


def forward_labels_partial(flags: DataFrame, horizon: int = presets.MODEL_HORIZON, flag: str = "trigger_flag") -> DataFrame:
    """As ``forward_labels`` for one horizon, but labelled from however many later months exist."""
    frame = Window.partitionBy("area").orderBy("month_end").rowsBetween(1, horizon)
    label = F.when(F.count(flag).over(frame) >= 1, F.max(flag).over(frame))
    return flags.select("area", "month_end", label.cast("int").alias("label"))


def feature_label_pairs(
    panel: DataFrame, labels: DataFrame, candidates: Sequence[str] = presets.SCREENING_CANDIDATES
) -> DataFrame:
    """Every candidate series with every horizon's label, on months where both are known."""
    x = panel.where(F.col("indicator_code").isin(list(candidates)) & F.col("value").isNotNull())
    y = labels.where(F.col("label").isNotNull())
    return x.join(y, on=["area", "month_end"], how="inner").select(
        "area", "indicator_code", "horizon", "month_end", F.col("value").alias("x"), "label"
    )


def wide_features(long: DataFrame, features: Mapping[str, str], date: str) -> DataFrame:
    """Pivot chosen series to one column each: (area, date, <column per feature>).

    The pivot values are given, so Spark plans one conditional aggregation
    without a pass to discover them.
    """
    codes = list(features.values())
    chosen = long.where(F.col("indicator_code").isin(codes))
    wide = chosen.groupBy("area", date).pivot("indicator_code", codes).agg(F.first("value"))
    return wide.select("area", date, *[F.col(code).alias(name) for name, code in features.items()])


def with_national_features(
    panel: DataFrame,
    series: DataFrame,
    flags: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = presets.FINAL_FEATURES,
    national: str = presets.NATIONAL_AREA,
) -> DataFrame:
    """Complete feature rows with their label, of every area with a trigger series.

    A feature whose series the area lacks altogether (``series``: area, indicator_code) takes the national
    value of the month; a series that only starts later does not. The national side has one row a month.
    """
    codes = {f: presets.PIVOT_FEATURES[f] for f in features}
    wide = wide_features(panel, codes, "month_end")
    has = lambda code: F.max(F.col("indicator_code") == code)
    own = series.groupBy("area").agg(
        has(presets.TRIGGER_CODE).alias("has_trigger"), *[has(code).alias(f"has_{f}") for f, code in codes.items()]
    ).where("has_trigger")
    nation = wide.where(F.col("area") == national).select("month_end", *[F.col(f).alias(f"national_{f}") for f in features])
    label = labels.where(F.col("horizon") == presets.MODEL_HORIZON).select("area", "month_end", "label")
    joined = (
        flags.select("area", "month_end")
        .join(own, on="area")
        .join(wide, on=["area", "month_end"], how="left")
        .join(nation, on="month_end", how="left")
        .join(label, on=["area", "month_end"])
    )
    value = lambda f: F.when(F.col(f"has_{f}"), F.col(f)).otherwise(F.col(f"national_{f}")).alias(f)
    return joined.select("area", "month_end", "label", *[value(f) for f in features]).dropna(subset=list(features))


def pivot_wide(loaded: DataFrame, features: Mapping[str, str] = presets.PIVOT_FEATURES) -> DataFrame:
    """Loaded observations of the candidate features, one row per area and observation date."""
    return wide_features(loaded, features, "obs_date")


def model_input(
    panel: DataFrame,
    flags: DataFrame,
    labels: DataFrame,
    series: Mapping[str, str] = presets.MODEL_INPUT_SERIES,
    horizon: int = presets.MODEL_HORIZON,
) -> DataFrame:
    """Training table: the five feature series, the inversion flag and the label, complete rows only."""
    wide = wide_features(panel, series, "month_end")
    y = labels.where((F.col("horizon") == horizon) & F.col("label").isNotNull()).select("area", "month_end", "label")
    out = wide.join(flags.select("area", "month_end", "is_inverted"), on=["area", "month_end"], how="inner").join(
        y, on=["area", "month_end"], how="inner"
    )
    out = out.dropna(subset=list(series.keys()))
    return out.select(
        "area", "month_end", "crsprd", "actidx", "claims", F.col("is_inverted").cast("int"), "payroll", "indprod",
        F.col("label").cast("int"),
    )


def panel_missing_counts(loaded: DataFrame) -> DataFrame:
    """Months of the area grid without an observation, per series, before filling."""
    months = loaded.select(*SERIES, month_index("obs_date").alias("_m"))
    per_series = months.groupBy(*SERIES).agg(F.count_distinct("_m").alias("_have"))
    span = months.groupBy("area").agg((F.max("_m") - F.min("_m") + 1).alias("grid_months"))
    return per_series.join(span, on="area", how="inner").select(
        *SERIES,
        F.col("grid_months").cast("bigint"),
        (F.col("grid_months") - F.col("_have")).cast("bigint").alias("missing_months"),
    )


def panel_complete_span(panel: DataFrame, core: Sequence[str] = presets.CORE_STEMS) -> DataFrame:
    """Per area: number of core series and the months in which all of them have a value."""
    core_rows = panel.where(F.col("indicator_code").isin(list(core)))
    n_core = core_rows.groupBy("area").agg(F.count_distinct("indicator_code").alias("core_series"))
    per_month = core_rows.groupBy("area", "month_end").agg(F.count("value").alias("_known"))
    complete = per_month.join(n_core, on="area", how="inner").where(F.col("_known") == F.col("core_series"))
    spans = complete.groupBy("area").agg(
        F.count(F.lit(1)).alias("complete_months"),
        F.min("month_end").alias("first_month"),
        F.max("month_end").alias("last_month"),
    )
    return n_core.join(spans, on="area", how="left").select(
        "area",
        F.col("core_series").cast("int"),
        F.coalesce(F.col("complete_months"), F.lit(0)).cast("bigint").alias("complete_months"),
        "first_month",
        "last_month",
    )


def class_balance(labels: DataFrame, by: Sequence[str] = ("area",)) -> DataFrame:
    """Counts and share of each label value among the non-NULL labels of a group."""
    counts = labels.where(F.col("label").isNotNull()).groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.select(*by, F.col("label").cast("int"), F.col("n").cast("bigint"), (F.col("n") / total).alias("share"))
