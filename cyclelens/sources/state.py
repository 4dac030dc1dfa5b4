"""A keyed table that is merged into in commits and survives restarts.

Layout under ``location``:

* ``snapshots/v=<n>/``: the table after commit ``n`` (Parquet);
* ``applied/``: an append-only log of (version, batch_id) of applied pulls.

A commit first writes the new snapshot, then appends its pulls to the log.
The log decides which snapshot is current, so a job stopped between the two
writes simply redoes that commit: the half-written snapshot is overwritten and
no pull is applied twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelens.sources.warehouse import table_exists

APPLIED_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("batch_id", T.LongType())])


class CommittedTable:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.location}/applied"

    def _snapshot(self, version: int) -> str:
        return f"{self.location}/snapshots/v={version}"

    def applied(self) -> DataFrame:
        """(version, batch_id) of every committed pull (NULL batch: version marker)."""
        if not table_exists(self.spark, self._log):
            return self.spark.createDataFrame([], APPLIED_SCHEMA)
        return self.spark.read.schema(APPLIED_SCHEMA).parquet(self._log)

    def current_version(self) -> int | None:
        row = self.applied().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self._snapshot(v))

    def commit(self, table: DataFrame, batch_ids: DataFrame, version: int) -> None:
        """Write snapshot ``version`` and then record ``batch_ids`` as applied in it."""
        table.write.mode("overwrite").parquet(self._snapshot(version))
        # One row with a NULL batch marks the version even when no pull is recorded.
        marker = self.spark.createDataFrame([(version, None)], APPLIED_SCHEMA)
        entries = batch_ids.select(F.lit(version).cast("long").alias("version"), F.col("batch_id").cast("long"))
        entries.unionByName(marker).write.mode("append").parquet(self._log)


BUCKET_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


class BucketedTable:
    """A keyed merge table stored as hash buckets; a commit rewrites only the buckets it touches.

    Layout under ``location``:

    * ``snapshots/v=<n>/_bucket=<b>/``: bucket ``b`` as rewritten by commit ``n``;
    * ``applied/``: log rows (version, batch_id, NULL) for applied pulls and
      (version, NULL, bucket) for rewritten buckets.

    The current table is, for every bucket, its folder of the latest commit
    that rewrote it. Rows are assigned to buckets by a hash of ``bucket_cols``
    (for observations: the series), so a pull that carries one series touches
    one bucket and a merge costs the size of those buckets, not of the table.
    A commit writes its buckets first and logs them last; a job stopped in
    between redoes the commit. Size ``buckets`` so that one bucket is a
    comfortable task (a few hundred MB): thousands of buckets for a large
    warehouse, the default for small ones.
    """

    def __init__(self, spark: SparkSession, location: str, bucket_cols: list[str], buckets: int = 256):
        self.spark = spark
        self.location = location.rstrip("/")
        self.bucket_cols = list(bucket_cols)
        self.buckets = buckets

    @property
    def _log(self) -> str:
        return f"{self.location}/applied"

    def bucket_of(self) -> "F.Column":
        return F.pmod(F.hash(*[F.col(c) for c in self.bucket_cols]), F.lit(self.buckets)).cast("int")

    def _entries(self) -> DataFrame:
        if not table_exists(self.spark, self._log):
            return self.spark.createDataFrame([], BUCKET_LOG_SCHEMA)
        return self.spark.read.schema(BUCKET_LOG_SCHEMA).parquet(self._log)

    def applied(self) -> DataFrame:
        return self._entries().where(F.col("batch_id").isNotNull()).select("version", "batch_id")

    def current_version(self) -> int | None:
        row = self._entries().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def _latest_paths(self, only: set[int] | None = None) -> list[str]:
        """Folder of the newest rewrite of each bucket (one row per bucket reaches the driver)."""
        latest = (
            self._entries()
            .where(F.col("bucket").isNotNull())
            .groupBy("bucket")
            .agg(F.max("version").alias("version"))
            .collect()
        )
        paths = []
        for r in latest:
            if only is not None and r["bucket"] not in only:
                continue
            path = f"{self.location}/snapshots/v={r['version']}/_bucket={r['bucket']}"
            if table_exists(self.spark, path):
                paths.append(path)
        return paths

    def read(self, schema: T.StructType, only: set[int] | None = None) -> DataFrame | None:
        """The current rows (of the given buckets only, when ``only`` is set); None before any commit."""
        if self.current_version() is None:
            return None
        paths = self._latest_paths(only)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, rows: DataFrame, buckets: set[int], batch_ids: DataFrame, version: int) -> None:
        """Write the rewritten buckets of ``rows`` (with a ``_bucket`` column) and log the commit."""
        rows.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.location}/snapshots/v={version}")
        bucket_rows = [(version, None, int(b)) for b in sorted(buckets)] or [(version, None, None)]
        marks = self.spark.createDataFrame(bucket_rows, BUCKET_LOG_SCHEMA)
        entries = batch_ids.select(
            F.lit(version).cast("long").alias("version"), F.col("batch_id").cast("long"), F.lit(None).cast("int").alias("bucket")
        )
        entries.unionByName(marks).write.mode("append").parquet(self._log)
