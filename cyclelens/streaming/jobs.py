"""Structured Streaming jobs over landed pulls.

Each job reads a landed table as a file stream and, in ``foreachBatch``,
merges the micro-batch into a bucketed state table (see
``cyclelens.sources.state``): only the hash buckets of the series in the
micro-batch are read and rewritten. The micro-batch id is the commit version;
a micro-batch replayed after its commit is recognised and not applied twice,
and merges are idempotent anyway because the newest delivery wins by its rank,
whatever the arrival order. Stream progress lives in a checkpoint beside the tables the
stream writes, so a restarted job neither loses nor repeats rows.

The jobs run with ``availableNow``: they process everything that has landed
and stop, which is how a scheduled refresh runs them; the same code runs
continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclelens import presets
from cyclelens.operators import pulls
from cyclelens.session import ensure_checkpoint_dir
from cyclelens.sources.landing import LANDING_SCHEMAS, landing_path
from cyclelens.sources.state import BucketedTable, CommittedTable
from cyclelens.sources.warehouse import dataset_root

SERIES = ["area", "indicator_code"]


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream a landed table: a folder of Parquet files, or one file picked from the landing folder."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = landing_path(landing_dir, table)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(landing_dir)


def _stream_dir(spark: SparkSession, landing_dir: str, name: str) -> str:
    """Stream progress lives beside the tables the stream writes, so the two always agree."""
    return f"{dataset_root(spark, landing_dir)}/{name}/_stream_progress"


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every landed row through ``handler`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _committed(table, epoch: int) -> bool:
    """Whether micro-batch ``epoch`` is already in ``table`` (a replay after a failure)."""
    version = table.current_version()
    return version is not None and version >= epoch


def _observation_stream(spark: SparkSession, landing_dir: str, name: str, on_merge=None) -> BucketedTable:
    ensure_checkpoint_dir(spark)
    base = f"{dataset_root(spark, landing_dir)}/{name}"
    table = BucketedTable(spark, f"{base}/observations", SERIES)

    def handle(batch: DataFrame, epoch: int) -> None:
        # The micro-batch is read by the emptiness check, the merge and the
        # touched-group lookups; keep it for the handler instead of rescanning.
        batch = batch.persist()
        try:
            if batch.limit(1).count() == 0:
                return
            current = table.current_version()
            if current is None or epoch > current:
                touched = pulls.merge_into(table, batch, epoch)
            else:
                # A replay of a committed micro-batch: the merge is already in the table.
                touched = {int(r[0]) for r in batch.select(table.bucket_of()).distinct().collect()}
            if on_merge is not None:
                on_merge(batch, table, touched, epoch)
        finally:
            batch.unpersist()

    run_available(read_landing_stream(spark, landing_dir, "macro_obs"), handle, _stream_dir(spark, landing_dir, name))
    return table


def stream_observation_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Observation table kept current as pulls land: newest delivery per key, deletions applied."""
    table = _observation_stream(spark, landing_dir, "stream_observation_upsert")
    state = table.read(pulls.STATE_SCHEMA)
    if state is None:
        return spark.createDataFrame([], "area string, indicator_code string, obs_date date, value double, batch_id bigint")
    return pulls.live_rows(state)


def _replace_groups(old: DataFrame | None, fresh: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` outside the touched groups, plus the recomputed rows of those groups."""
    if old is None:
        return fresh
    return old.join(touched, on=keys, how="left_anti").unionByName(fresh)


def latest_per_series(live: DataFrame) -> DataFrame:
    newest = live.groupBy(*SERIES).agg(F.max_by(F.struct("obs_date", "value"), "obs_date").alias("_n"))
    return newest.select(*SERIES, "_n.obs_date", "_n.value")


def stream_latest_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Newest value of every series, recomputed for the series each micro-batch touches."""
    name = "stream_latest_values"
    latest = CommittedTable(spark, f"{dataset_root(spark, landing_dir)}/{name}/latest")

    def on_merge(batch: DataFrame, table: BucketedTable, buckets: set[int], epoch: int) -> None:
        if _committed(latest, epoch):
            return
        touched = batch.select(*SERIES).distinct()
        # The touched series live in the touched buckets; only those are read.
        state = table.read(pulls.STATE_SCHEMA, only=buckets)
        live = pulls.live_rows(state).join(touched, on=SERIES, how="left_semi")
        old = latest.read()
        latest.commit(_replace_groups(old, latest_per_series(live), touched, SERIES), batch.select("batch_id").distinct(), epoch)

    _observation_stream(spark, landing_dir, name, on_merge)
    out = latest.read()
    if out is None:
        return spark.createDataFrame([], "area string, indicator_code string, obs_date date, value double")
    return out


def trigger_onsets(live: DataFrame, code: str = presets.TRIGGER_CODE, threshold: float = presets.TRIGGER_THRESHOLD) -> DataFrame:
    """Observations at or above the threshold whose previous observation was below it (or absent)."""
    trig = live.where(F.col("indicator_code") == code)
    prev = F.lag("value").over(Window.partitionBy("area").orderBy("obs_date"))
    return (
        trig.withColumn("_prev", prev)
        .where((F.col("value") >= threshold) & (F.col("_prev").isNull() | (F.col("_prev") < threshold)))
        .select("area", "obs_date", "value")
    )


def stream_trigger_onsets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Alert feed of trigger onsets, recomputed for the areas each micro-batch touches."""
    name = "stream_trigger_onsets"
    onsets = CommittedTable(spark, f"{dataset_root(spark, landing_dir)}/{name}/onsets")

    def on_merge(batch: DataFrame, table: BucketedTable, buckets: set[int], epoch: int) -> None:
        if _committed(onsets, epoch):
            return
        touched = batch.where(F.col("indicator_code") == presets.TRIGGER_CODE).select("area").distinct()
        # Trigger series of a touched area may sit in any bucket; the code filter reaches the scan.
        state = table.read(pulls.STATE_SCHEMA).where(F.col("indicator_code") == presets.TRIGGER_CODE)
        live = pulls.live_rows(state).join(touched, on="area", how="left_semi")
        old = onsets.read()
        onsets.commit(_replace_groups(old, trigger_onsets(live), touched, ["area"]), batch.select("batch_id").distinct(), epoch)

    _observation_stream(spark, landing_dir, name, on_merge)
    out = onsets.read()
    if out is None:
        return spark.createDataFrame([], "area string, obs_date date, value double")
    return out


def stream_run_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Running per-run counts of pulls by outcome, kept by a stateful streaming aggregation."""
    ensure_checkpoint_dir(spark)
    name = "stream_run_summary"
    location = f"{dataset_root(spark, landing_dir)}/{name}/summary"
    stream = read_landing_stream(spark, landing_dir, "pull_log")
    status = F.col("status")
    agg = stream.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pulls"),
        F.sum(F.when(status == "ok", 1).otherwise(0)).cast("bigint").alias("ok"),
        F.sum(F.when(status == "failed", 1).otherwise(0)).cast("bigint").alias("failed"),
        F.sum(F.when(status == "running", 1).otherwise(0)).cast("bigint").alias("running"),
        F.sum(F.coalesce(F.col("rows_received"), F.lit(0))).cast("bigint").alias("rows_received"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
    )
    table = CommittedTable(spark, location)

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.limit(1).count() == 0 or _committed(table, epoch):
            return
        old = table.read()
        touched = batch.select("run_id").distinct()
        table.commit(_replace_groups(old, batch, touched, ["run_id"]), spark.createDataFrame([], "batch_id bigint"), epoch)

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", _stream_dir(spark, landing_dir, name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = table.read()
    if out is None:
        return spark.createDataFrame(
            [],
            "run_id bigint, pulls bigint, ok bigint, failed bigint, running bigint, rows_received bigint, "
            "first_started_at timestamp, last_started_at timestamp",
        )
    return out.select(
        "run_id", F.col("pulls").cast("bigint"), "ok", "failed", "running", "rows_received", "first_started_at", "last_started_at"
    )


__all__ = [
    "read_landing_stream",
    "stream_latest_values",
    "stream_observation_upsert",
    "stream_run_summary",
    "stream_trigger_onsets",
]
