"""Loader bookkeeping: restart plans, delivery reconciliation, keyed appends and merges.

* ``restart_plan``: requests whose newest pull did not finish well.
* ``reconciliation``: each pull's reported rows against the rows that landed.
* ``replay_guarded_appends``: which pulls a keyed table would accept if every
  pull were appended in arrival order and any repeated key rejected the pull.
* ``merge_newest``: fold a set of pulls into a keyed state table, newest
  delivery winning, keeping deletions as tombstones so a late, older pull
  cannot bring a deleted key back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelens.functions import delivery_rank, is_missing
from cyclelens.operators.components import connected_components
from cyclelens.session import materialize

OBS_KEY = ["area", "indicator_code", "obs_date"]
REPLAY_ROWS = 10_000  # decisions sent back at once


def restart_plan(pull_log: DataFrame) -> DataFrame:
    """Requests whose latest pull (by started_at, then batch_id) is not 'ok'."""
    rank = delivery_rank("started_at", "batch_id")
    last = pull_log.groupBy("request_kind", "area", "request_code").agg(
        F.max_by(F.struct("batch_id", "run_id", "status", "started_at"), rank).alias("_l")
    )
    return last.where(F.col("_l.status") != "ok").select(
        "request_kind",
        "area",
        "request_code",
        F.col("_l.batch_id").alias("last_batch_id"),
        F.col("_l.run_id").alias("last_run_id"),
        F.col("_l.status").alias("last_status"),
        F.col("_l.started_at").alias("last_started_at"),
    )


def landed_counts(landed: DataFrame, kind: str) -> DataFrame:
    """Per batch: distinct landed rows and all landed rows including exact copies."""
    per_row = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_landed"), F.sum("_copies").alias("copies_landed")
    ).withColumn("request_kind", F.lit(kind))


def reconciliation(pull_log: DataFrame, macro_obs: DataFrame, price_bars: DataFrame) -> DataFrame:
    """One row per pull: reported rows against distinct and total landed rows."""
    landed = landed_counts(macro_obs, "series").unionByName(landed_counts(price_bars, "prices"))
    out = pull_log.select("batch_id", "request_kind", "status", "rows_received").join(
        landed, on=["batch_id", "request_kind"], how="left"
    )
    rows_landed = F.coalesce(F.col("rows_landed"), F.lit(0)).cast("bigint")
    return out.select(
        "batch_id",
        "request_kind",
        "status",
        "rows_received",
        rows_landed.alias("rows_landed"),
        F.coalesce(F.col("copies_landed"), F.lit(0)).cast("bigint").alias("copies_landed"),
        (F.col("rows_received").isNotNull() & (F.col("rows_received") == rows_landed)).alias("reconciled"),
    )


def pull_offers(macro_obs: DataFrame, key: Sequence[str] = OBS_KEY) -> tuple[DataFrame, DataFrame]:
    """(pulls, offers) of a guarded-append replay.

    offers: the distinct offered rows (value neither NULL nor NaN; exact copies
    are one offer) with their pull's order, columns key, value, batch_id, _rank.
    pulls: every pull with pulled_at, its order and its number of offers. Pass
    a written copy of ``offers`` when it is read several times.
    """
    rank = delivery_rank()
    offers = macro_obs.where(~is_missing("value")).select(*key, "value", "batch_id", rank.alias("_rank")).distinct()
    return pulls_with_offers(macro_obs, offers), offers


def pulls_with_offers(macro_obs: DataFrame, offers: DataFrame) -> DataFrame:
    """Every pull of the landed rows with its pulled_at, order and offered row count (0 when none)."""
    rank = delivery_rank()
    pulls = macro_obs.groupBy("batch_id").agg(F.max("pulled_at").alias("pulled_at"), F.max(rank).alias("_rank"))
    counts = offers.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_offered"))
    return pulls.join(counts, on="batch_id", how="left").withColumn(
        "rows_offered", F.coalesce(F.col("rows_offered"), F.lit(0)).cast("bigint")
    )


def replay_guarded_appends(macro_obs: DataFrame, key: Sequence[str] = OBS_KEY) -> DataFrame:
    """Decide, for pulls appended in (pulled_at, batch_id) order to a keyed table, which are accepted.

    Returns (batch_id, pulled_at, rows_offered, accepted); see ``decide_guarded_appends``.
    """
    pulls, offers = pull_offers(macro_obs, key)
    return decide_guarded_appends(pulls, offers, key)


def decide_guarded_appends(
    pulls: DataFrame, offers: DataFrame, key: Sequence[str] = OBS_KEY
) -> DataFrame:
    """Accept a pull when none of its keys was added by an earlier accepted pull.

    Pulls that cannot conflict, even through others, are replayed side by side; those that can are
    replayed in order in one pass, however long their chain. Keys that the same pulls offer stand or
    fall together, so the replay sees each such set of keys once. A pull that offers no rows is accepted.
    """

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Decide the pulls of each group in the order in which their rows arrive."""
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch.columns)))
        decided = []
        for _, group in groupby(rows, itemgetter(0)):
            taken = set()
            for batch_id, claims in groupby(group, itemgetter(1)):
                wanted = {claim[2:] for claim in claims}
                accepted = taken.isdisjoint(wanted)
                if accepted:
                    taken |= wanted
                decided.append((batch_id, accepted))
                if len(decided) == REPLAY_ROWS:
                    yield pd.DataFrame(decided, columns=["batch_id", "accepted"])
                    decided = []
        if decided:
            yield pd.DataFrame(decided, columns=["batch_id", "accepted"])

    claims = contested_keys(pulls, offers, list(key))
    ordered = claims.repartition("group").sortWithinPartitions("group", "_rank", "batch_id")
    decided = ordered.select("group", "batch_id", "set_1", "set_2").mapInPandas(replay, "batch_id bigint, accepted boolean")
    return pulls.where(F.col("batch_id").isNotNull()).join(decided, on="batch_id", how="left").select(
        "batch_id", "pulled_at", "rows_offered", F.coalesce("accepted", F.lit(True)).alias("accepted")
    )


def contested_keys(pulls: DataFrame, offers: DataFrame, key: list[str]) -> DataFrame:
    """(group, batch_id, _rank, set_1, set_2): the sets of keys that each pull shares with others.

    A set holds the keys of a series that exactly the same pulls offer; a 128-bit hash of those pulls
    names it. Pulls of a series form a group, and a pull with several series joins their groups.
    """
    offered = offers.select(*key, "batch_id").distinct()
    shared = offered.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_offerers"),
        F.bit_xor(F.xxhash64("batch_id")).alias("set_1"),
        F.bit_xor(F.xxhash64("batch_id", F.lit(1))).alias("set_2"),
    ).where(F.col("_offerers") > 1)
    series = F.xxhash64(*(key[:-1] or key))  # the last column is the date
    claims = offered.join(shared, on=key).select("batch_id", series.alias("series"), "set_1", "set_2").distinct()
    claims = materialize(claims.join(pulls.select("batch_id", "_rank"), on="batch_id"), "append-contested")
    first = claims.groupBy("batch_id").agg(F.min("series").alias("first"), F.max("series").alias("last")).where("first < last")
    links = claims.join(first, on="batch_id").where("first < series").select("first", "series").distinct()
    if links.isEmpty():
        return claims.withColumnRenamed("series", "group")
    joined = connected_components(links, "first", "series").withColumnRenamed("node", "series")
    return claims.join(joined, on="series", how="left").withColumn("group", F.coalesce("component", "series"))


def accepted_rows(offers: DataFrame, decisions: DataFrame, key: Sequence[str] = OBS_KEY) -> DataFrame:
    """The offered rows of accepted pulls: the keyed table after the replay."""
    ok = decisions.where(F.col("accepted")).select("batch_id")
    return offers.join(ok, on="batch_id", how="left_semi").select(*key, "value", "batch_id")


def newest_per_key(rows: DataFrame, key: Sequence[str] = OBS_KEY) -> DataFrame:
    """Newest delivery per key with its rank; a missing value marks a deletion (tombstone)."""
    rank = delivery_rank()
    return rows.groupBy(*key).agg(
        F.max_by("value", rank).alias("value"),
        F.max_by("batch_id", rank).alias("batch_id"),
        F.max(rank).alias("rank"),
    ).withColumn("deleted", is_missing("value"))


def merge_newest(state: DataFrame | None, incoming: DataFrame, key: Sequence[str] = OBS_KEY) -> DataFrame:
    """Merge newest-per-key rows into a state table of the same shape; the higher rank wins."""
    if state is None:
        return incoming
    key = list(key)
    s = state.alias("s")
    i = incoming.alias("i")
    joined = s.join(i, on=key, how="full_outer")
    take_incoming = F.col("s.rank").isNull() | (F.col("i.rank").isNotNull() & (F.col("i.rank") > F.col("s.rank")))
    cols = ["value", "batch_id", "rank", "deleted"]
    return joined.select(
        *key, *[F.when(take_incoming, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols]
    )


def live_rows(state: DataFrame, key: Sequence[str] = OBS_KEY) -> DataFrame:
    """Rows of a merge state that hold a value."""
    return state.where(~F.col("deleted")).select(*key, "value", "batch_id")


STATE_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("rank", T.DecimalType(38, 0)),
        T.StructField("deleted", T.BooleanType()),
    ]
)


def merge_into(table, pending: DataFrame, version: int) -> set[int]:
    """Merge pending pulls into a bucketed state table as commit ``version``; returns the touched buckets.

    Only the buckets the pending rows hash to are read, merged and rewritten;
    the list of touched bucket ids (at most the bucket count) is the only thing
    collected.
    """
    incoming = newest_per_key(pending).withColumn("_bucket", table.bucket_of())
    touched = {int(r[0]) for r in incoming.select("_bucket").distinct().collect()}
    state = table.read(STATE_SCHEMA, only=touched)
    merged = merge_newest(state, incoming.drop("_bucket")).withColumn("_bucket", table.bucket_of())
    # One writer per bucket: each rewritten bucket becomes one file, not one per task.
    table.commit(merged.repartition("_bucket"), touched, pending.select("batch_id").distinct(), version)
    return touched
