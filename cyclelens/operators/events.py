"""Event studies around recession starts.

Events are the starts of recession episodes of an area. For every event and
series of the same area we find the anchor (the last value on or before the
event, at any age) with an as-of lookup, cut a +-365-day band with a bucketed
band join, and rebase the band to the anchor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.functions import month_index, to_decimal_half_up
from cyclelens.operators.joins import asof_lookup, asof_lookup_sliced, band_join


def series_event_probes(series: DataFrame, events: DataFrame, key: str, by: str = "area") -> DataFrame:
    """One probe per event and series of the same area: (by, key, episode_number, event_date).

    ``series`` lists the distinct series of each area; the join is on the area,
    so its size is events x series of that area, the size of the answer.
    """
    return series.select(by, key).distinct().join(events, on=by, how="inner")


def asof_anchor(loaded: DataFrame, events: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """Last loaded observation on or before each event, per series of the event's area.

    ``series`` lists candidate (area, indicator_code) pairs; by default those of
    ``loaded``. Any superset gives the same result (a series without rows has no
    anchor), so a caller can pass the keys of the landed table, which needs no
    newest-delivery resolution.
    """
    probes = series_event_probes(loaded if series is None else series, events, "indicator_code")
    anchors = asof_lookup(
        loaded.select("area", "indicator_code", "obs_date", "value"),
        probes,
        key=["area", "indicator_code"],
        row_date="obs_date",
        probe_date="event_date",
        values=["value"],
    )
    return anchors.select(
        "area",
        F.col("episode_number").cast("int").alias("episode_number"),
        "event_date",
        "indicator_code",
        "anchor_date",
        F.col("anchor_value").alias("anchor_value"),
    )


def event_window(loaded: DataFrame, events: DataFrame, days: int = 365) -> DataFrame:
    """Observations within ``days`` of each event of their area, with offsets in days and months."""
    banded = band_join(
        loaded.select("area", "indicator_code", "obs_date", "value"),
        events.select("area", "episode_number", "event_date"),
        key=["area"],
        row_date="obs_date",
        event_date="event_date",
        days=days,
    )
    return banded.select(
        "area",
        F.col("episode_number").cast("int").alias("episode_number"),
        "event_date",
        "indicator_code",
        "obs_date",
        "value",
        F.datediff("obs_date", "event_date").cast("int").alias("days_from_event"),
        (month_index("obs_date") - month_index("event_date")).cast("int").alias("months_from_event"),
    )


def registered_bars(bars: DataFrame, ticker_dim: DataFrame) -> DataFrame:
    """Current bars with a usable close, of tickers in the registry, tagged with their area."""
    return (
        bars.where(F.col("close").isNotNull() & ~F.isnan("close"))
        .join(ticker_dim.select("ticker", "area"), on="ticker", how="inner")
        .select("area", "ticker", "trade_date", "close")
    )


def market_event_study(bars: DataFrame, events: DataFrame, days: int = 365) -> DataFrame:
    """Closes within ``days`` of each event of their area, rebased to 100 at the anchor close.

    ``bars``: area, ticker, trade_date, close. The anchor is the last close on or
    before the event; a ticker without one gives no rows for that event.
    """
    priced = bars.select("area", "ticker", "trade_date", to_decimal_half_up("close", 12, 4).alias("price"))
    probes = series_event_probes(priced, events, "ticker")
    anchors = asof_lookup(
        priced, probes, key=["area", "ticker"], row_date="trade_date", probe_date="event_date", values=["price"]
    ).select("area", "ticker", "episode_number", F.col("anchor_price").alias("price_at_event"))
    banded = band_join(
        priced,
        events.select("area", "episode_number", "event_date"),
        key=["area"],
        row_date="trade_date",
        event_date="event_date",
        days=days,
    )
    joined = banded.join(anchors, on=["area", "ticker", "episode_number"], how="inner")
    ratio = F.try_divide(F.col("price"), F.col("price_at_event")) * F.lit(100)
    return joined.select(
        "area",
        F.col("episode_number").cast("int").alias("episode_number"),
        "event_date",
        "ticker",
        "trade_date",
        F.datediff("trade_date", "event_date").cast("int").alias("days_from_event"),
        "price",
        "price_at_event",
        F.round(ratio, 2).cast("decimal(12,2)").alias("normalized_price"),
    )


def calendar_event_study(bars: DataFrame, calendar: DataFrame, days: int = 365) -> DataFrame:
    """Closes around every dated event of a calendar, rebased to 100 at the last close on or before it.

    ``calendar``: event_id, area, event_date. Events of an area on the same day have the same
    anchors and paths, so these are worked out once per day and then handed to each event. An
    undated event, and a ticker without an earlier close, give no rows.
    """
    priced = bars.select("area", "ticker", "trade_date", to_decimal_half_up("close", 12, 4).alias("price"))
    dated = calendar.where(F.col("event_date").isNotNull()).select("event_id", "area", "event_date")
    probes = priced.select("area", "ticker").distinct().join(dated.select("area", "event_date").distinct(), on="area")
    key = ["area", "ticker"]
    anchors = asof_lookup_sliced(priced, probes, key, "trade_date", "event_date", ["price"])
    # Aliases tell the anchors' columns from those of the closes that they were found in.
    anchors = anchors.select(*[F.col(c).alias(c) for c in (*key, "event_date")], F.col("anchor_price").alias("price_at_event"))
    path = band_join(priced, anchors, key, "trade_date", "event_date", days)
    ratio = F.try_divide(F.col("price"), F.col("price_at_event")) * F.lit(100)
    return dated.join(path, on=["area", "event_date"]).select(
        "event_id",
        "area",
        "event_date",
        "ticker",
        "trade_date",
        F.datediff("trade_date", "event_date").cast("int").alias("days_from_event"),
        "price",
        "price_at_event",
        F.round(ratio, 2).try_cast("decimal(12,2)").alias("normalized_price"),
    )


def recession_drawdowns(study: DataFrame, days: int = 365) -> DataFrame:
    """Lowest and highest point of each index in the ``days`` after a recession start, and when it recovered.

    Works on rows of ``market_event_study``. Of equal extremes the first counts. The recovery is the
    first day after the low on which the index is back at 100; an index that never fell below has none.
    A path has one point a day, so it is gathered whole.
    """
    price, day = F.col("normalized_price"), F.col("days_from_event")
    rows = study.where(day.between(0, days) & price.isNotNull())
    paths = rows.groupBy("area", "episode_number", "event_date", "ticker").agg(
        F.min(F.struct(price, day)).alias("lowest"),
        F.max(F.struct(price, (-day).alias("sooner"))).alias("highest"),
        F.collect_list(F.when(price >= 100, day)).alias("above"),
    )
    recovered = F.array_min(F.filter("above", lambda d: d > F.col("lowest.days_from_event")))
    return paths.select(
        "area",
        "episode_number",
        "event_date",
        "ticker",
        F.col("lowest.normalized_price").alias("low"),
        F.col("lowest.days_from_event").alias("low_day"),
        F.col("highest.normalized_price").alias("high"),
        (-F.col("highest.sooner")).alias("high_day"),
        F.when(F.col("lowest.normalized_price") < 100, recovered).alias("recovery_day"),
    )


def _indicator_study_rows(
    loaded: DataFrame, events: DataFrame, themes: DataFrame, days: int, months: int, series: DataFrame | None = None
) -> DataFrame:
    themed = loaded.join(themes.select("indicator_code"), on="indicator_code", how="left_semi")
    window = event_window(themed, events, days).where(F.col("months_from_event").between(-months, months))
    anchors = asof_anchor(themed, events, series).select(
        "area", "episode_number", "indicator_code", "anchor_value"
    )
    joined = window.join(anchors, on=["area", "episode_number", "indicator_code"], how="inner")
    return joined.select(
        "area",
        "episode_number",
        "event_date",
        "indicator_code",
        "obs_date",
        "months_from_event",
        to_decimal_half_up("value", 14, 4).alias("value"),
        to_decimal_half_up("anchor_value", 14, 4).alias("value_at_event"),
    )


def indicator_event_study(
    loaded: DataFrame, events: DataFrame, themes: DataFrame, days: int = 365, months: int = 12, series: DataFrame | None = None
) -> DataFrame:
    """Themed indicators around each event as a percentage of their anchor (NULL for a zero anchor)."""
    rows = _indicator_study_rows(loaded, events, themes, days, months, series)
    ratio = F.try_divide(F.col("value"), F.col("value_at_event")) * F.lit(100)
    return rows.withColumn("normalized_value", F.round(ratio, 2).cast("decimal(18,2)"))


def indicator_event_study_diff(
    loaded: DataFrame, events: DataFrame, themes: DataFrame, days: int = 365, months: int = 12, series: DataFrame | None = None
) -> DataFrame:
    """Themed indicators around each event as a difference from their anchor."""
    rows = _indicator_study_rows(loaded, events, themes, days, months, series)
    return rows.withColumn("diff_from_event", (F.col("value") - F.col("value_at_event")).cast("decimal(15,4)"))


def event_study_side_by_side(study: DataFrame) -> DataFrame:
    """Equity and volatility index of each area on one event axis, one column each.

    A symbol ending in 'V' is the volatility index; of several tickers of one
    kind in an area, the smallest symbol is used.
    """
    kind = F.when(F.col("ticker").endswith("V"), F.lit("volatility")).otherwise(F.lit("equity"))
    tagged = study.withColumn("kind", kind)
    counted = tagged.groupBy("area", "kind").agg(F.min("ticker").alias("ticker"))
    used = tagged.join(counted, on=["area", "kind", "ticker"], how="left_semi")
    return used.groupBy("area", "episode_number", "days_from_event").agg(
        F.max(F.when(F.col("kind") == "equity", F.col("normalized_price"))).alias("equity_normalized"),
        F.max(F.when(F.col("kind") == "volatility", F.col("normalized_price"))).alias("volatility_normalized"),
    )


def event_study_by_theme(diff_study: DataFrame, themes: DataFrame, theme: str) -> DataFrame:
    """Rows of the difference event study whose indicator maps to ``theme``."""
    chosen = themes.where(F.col("theme") == theme).select("indicator_code", "theme")
    return diff_study.join(chosen, on="indicator_code", how="inner").select(
        "theme",
        "area",
        "episode_number",
        "event_date",
        "indicator_code",
        "obs_date",
        "months_from_event",
        "value",
        "value_at_event",
        "diff_from_event",
    )


def event_study_average_path(diff_study: DataFrame) -> DataFrame:
    """Typical path of each indicator around recession starts, per area and month offset.

    Averages the difference from the anchor over all events of the area that
    have rows at that offset; also reports how many events contribute and the
    spread between the lowest and highest event.
    """
    diff = F.col("diff_from_event").cast("double")
    return diff_study.groupBy("area", "indicator_code", "months_from_event").agg(
        F.count_distinct("episode_number").cast("bigint").alias("events"),
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.avg(diff).alias("mean_diff"),
        F.min(diff).alias("min_diff"),
        F.max(diff).alias("max_diff"),
    )


def market_event_average_path(study: DataFrame) -> DataFrame:
    """Typical rebased path of each index around recession starts, per area, ticker and day offset.

    Averages the normalised price (100 at the start) over the events that have
    a bar at that offset, with the event count and the lowest and highest path.
    """
    price = F.col("normalized_price").cast("double")
    return study.groupBy("area", "ticker", "days_from_event").agg(
        F.count_distinct("episode_number").cast("bigint").alias("events"),
        F.avg(price).alias("mean_normalized"),
        F.min(price).alias("min_normalized"),
        F.max(price).alias("max_normalized"),
    )
