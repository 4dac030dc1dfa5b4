"""As-of, band and interval joins composed from equi-joins and windows.

Spark plans non-equi joins as nested loops. These helpers rewrite them so the
equality part carries the work:

* ``asof_lookup``: the last row on or before each probe, by a union of probes
  and rows sorted per series, so cost grows with rows + probes, never with
  rows x probes.
* ``asof_lookup_sliced``: the same answer with every series cut into calendar
  years, so that one long or much-asked series spreads over many tasks.
* ``band_join``: rows within +-``days`` of an event, by bucketing dates into
  calendar years and equi-joining on (key, year); a row meets each event once.
* ``interval_lookup``: the half-open interval that holds each point, with the
  last interval open-ended, again by year buckets, so a hot area still spreads
  over many (area, year) partitions.

No side is force-broadcast: adaptive execution measures both sides at run time
and broadcasts one only when it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    rows: DataFrame,
    probes: DataFrame,
    key: Sequence[str],
    row_date: str,
    probe_date: str,
    values: Sequence[str],
) -> DataFrame:
    """For each probe, the latest row of the same ``key`` dated on or before the probe.

    ``rows`` holds ``key``, ``row_date`` and ``values``; ``probes`` holds ``key``,
    ``probe_date`` and any payload. Returns the probe columns plus ``anchor_date``
    and each value as ``anchor_<value>``; probes without an earlier row are dropped.
    A row dated on the probe's date counts (rows sort before probes on ties).
    """
    key = list(key)
    payload = [c for c in probes.columns if c not in key and c != probe_date]
    row_side = rows.select(
        *key,
        F.col(row_date).alias("_d"),
        F.lit(0).alias("_is_probe"),
        F.struct(F.col(row_date).alias("anchor_date"), *[F.col(v).alias(f"anchor_{v}") for v in values]).alias(
            "_hit"
        ),
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in payload],
    )
    probe_side = probes.select(
        *key,
        F.col(probe_date).alias("_d"),
        F.lit(1).alias("_is_probe"),
        F.lit(None).cast(row_side.schema["_hit"].dataType).alias("_hit"),
        *payload,
    )
    w = (
        Window.partitionBy(*key)
        .orderBy("_d", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        row_side.unionByName(probe_side)
        .withColumn("_anchor", F.last("_hit", ignorenulls=True).over(w))
        .where((F.col("_is_probe") == 1) & F.col("_anchor").isNotNull())
    )
    return found.select(
        *key,
        *payload,
        F.col("_d").alias(probe_date),
        F.col("_anchor.anchor_date").alias("anchor_date"),
        *[F.col(f"_anchor.anchor_{v}").alias(f"anchor_{v}") for v in values],
    )


def asof_lookup_sliced(
    rows: DataFrame,
    probes: DataFrame,
    key: Sequence[str],
    row_date: str,
    probe_date: str,
    values: Sequence[str],
) -> DataFrame:
    """``asof_lookup`` over calendar years: each year of a series is searched on its own.

    A year without a row before the probe needs the last row of an earlier year. Those last rows,
    one per series and year, are carried forward and join each year as its first row, so a probe
    finds rows of any age.
    """
    key = list(key)
    year = lambda date: F.year(F.col(date)).alias("_year")
    last = F.max_by(F.struct(row_date, *values), F.col(row_date)).alias("_last")
    ends = rows.groupBy(*key, year(row_date)).agg(last)
    asked = probes.select(*key, year(probe_date)).distinct()
    before = Window.partitionBy(*key).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ends.join(asked, on=[*key, "_year"], how="full")
        .withColumn("_last", F.last("_last", ignorenulls=True).over(before))
        .where(F.col("_last").isNotNull())
        .select(*key, "_year", "_last.*")
    )
    sliced = rows.select(*key, year(row_date), row_date, *values).unionByName(carried)
    found = asof_lookup(sliced, probes.withColumn("_year", year(probe_date)), [*key, "_year"], row_date, probe_date, values)
    return found.drop("_year")


def band_years(event_date: str, days: int) -> Column:
    """One row per calendar year that the band of ``days`` around an event touches."""
    return F.explode(F.sequence(F.year(F.date_sub(F.col(event_date), days)), F.year(F.date_add(F.col(event_date), days))))


def rows_in_event_years(
    rows: DataFrame, events: DataFrame, key: Sequence[str], row_date: str, event_date: str, days: int
) -> DataFrame:
    """Rows of the calendar years that the band around an event of the same ``key`` touches, each row once."""
    years = events.select(*key, band_years(event_date, days).alias("_year")).distinct()
    return rows.withColumn("_year", F.year(row_date)).join(years, on=[*key, "_year"], how="left_semi").drop("_year")


def band_join(
    rows: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    row_date: str,
    event_date: str,
    days: int,
) -> DataFrame:
    """Every (row, event) pair of the same ``key`` with |row_date - event_date| <= ``days``.

    Events are exploded to the calendar years their band touches (at most
    ``days // 365 + 2`` per event); rows carry one year each, so each pair is
    produced exactly once by an equi-join on (key, year) and a date filter.
    """
    key = list(key)
    ev = events.withColumn("_year", band_years(event_date, days))
    joined = rows.withColumn("_year", F.year(row_date)).join(ev, on=[*key, "_year"])
    near = joined.where(F.abs(F.datediff(row_date, event_date)) <= days)
    return near.select(*key, *[c for c in events.columns if c not in key], *[c for c in rows.columns if c not in key])


def interval_lookup(
    points: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    point_date: str,
    start: str,
    end: str,
    payload: Sequence[str],
    open_ended: str,
) -> DataFrame:
    """Left-tag each point with the interval of its ``key`` that holds it.

    ``intervals`` are half-open ``[start, end)`` and do not overlap per key; the
    one where ``open_ended`` is true has no upper bound. Points outside every
    interval get NULL payload. Closed intervals join on (key, year) buckets;
    the open one, at most one per key, joins on the key alone.
    """
    key = list(key)
    closed = intervals.where(~F.col(open_ended)).select(
        *key,
        F.col(start).alias("_s"),
        F.col(end).alias("_e"),
        *[F.col(p).alias(f"_c_{p}") for p in payload],
        F.explode(F.sequence(F.year(F.col(start)), F.year(F.date_sub(F.col(end), 1)))).alias("_year"),
    )
    # An empty interval [d, d) explodes to a descending sequence; the filter below drops it.
    opened = intervals.where(F.col(open_ended)).select(
        *key, F.col(start).alias("_os"), *[F.col(p).alias(f"_o_{p}") for p in payload]
    )
    pts = points.withColumn("_year", F.year(F.col(point_date)))
    cond = [pts[k] == closed[k] for k in key] + [
        pts["_year"] == closed["_year"],
        closed["_s"] <= pts[point_date],
        pts[point_date] < closed["_e"],
    ]
    tagged = pts.join(closed, on=cond, how="left").select(
        pts["*"], *[closed[f"_c_{p}"] for p in payload]
    )
    cond2 = [tagged[k] == opened[k] for k in key] + [opened["_os"] <= tagged[point_date]]
    both = tagged.join(opened, on=cond2, how="left")
    return both.select(
        *[tagged[c] for c in points.columns],
        *[F.coalesce(F.col(f"_c_{p}"), F.col(f"_o_{p}")).alias(p) for p in payload],
    )
