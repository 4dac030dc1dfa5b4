"""Warehouse tables and file exchange: replace, guarded append, CSV in and out.

Tables are Parquet folders. ``replace_table`` publishes each version in a folder of
its own, so reruns add no duplicates and results already read stay readable;
``append_with_key_guard`` reproduces a keyed table's all-or-nothing insert of
a batch. Every write is done by Spark's parallel writers; nothing passes
through the driver.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelens.session import warehouse_root


VERSION_PREFIX = "version-"


def dataset_root(spark: SparkSession, landing_dir: str) -> str:
    """Warehouse folder for the tables built from one landing folder."""
    tag = hashlib.sha1(landing_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark).rstrip('/')}/cyclelens/ds-{tag}"


def table_exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    return fs.exists(path)


def newest_version(spark: SparkSession, location: str) -> str | None:
    """The newest completely written version of a published table, or None if it has none."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [str(s.getPath().getName()) for s in fs.listStatus(path) if s.isDirectory()]
    for name in sorted((n for n in names if n.startswith(VERSION_PREFIX)), reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{location}/{name}/_SUCCESS")):
            return f"{location}/{name}"
    return None


def is_published(spark: SparkSession, location: str) -> bool:
    """Whether a table has a complete version; one that a stopped job left half-written does not count."""
    return newest_version(spark, location) is not None


def new_version(location: str) -> str:
    """A folder for the next version of a table; later ones sort behind earlier ones."""
    return f"{location.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, location: str, sort_within: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the table's new contents and return the table as written.

    Every publication is a new version folder, which readers see once it is complete. Results
    read from an earlier version stay valid, and jobs that publish the same table side by side
    do not disturb each other; the last to start writing wins.

    ``sort_within`` orders rows inside each written file (no shuffle), so the
    Parquet row-group statistics let readers skip data on those columns.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    version = new_version(location)
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest version of a published table, or a plain Parquet folder."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(newest_version(spark, location) or location)


def write_csv(df: DataFrame, path: str) -> None:
    """Save a dated CSV with a header; dates as YYYY-MM-DD, missing values empty, blanks as they are.

    Like a table, every export is a new version folder under ``path``: a stopped export leaves the last one whole.
    """
    (
        df.write.option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(new_version(path))
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the newest export under ``path``, or a plain dated CSV with a header; an empty field is missing."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(newest_version(spark, path) or path)
    )


def append_with_key_guard(spark: SparkSession, batch: DataFrame, location: str, key: list[str]) -> bool:
    """Append ``batch`` to the table at ``location`` unless one of its keys is present.

    The check is a semi join on the key, so only keys move; a repeated key
    rejects the whole batch, leaving the table unchanged. Returns whether the
    batch was appended.
    """
    if table_exists(spark, location):
        existing = spark.read.parquet(location).select(*key)
        clash = batch.select(*key).join(existing, on=key, how="left_semi").limit(1).count()
        if clash:
            return False
    inner_dupes = batch.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
    if inner_dupes:
        return False
    batch.write.mode("append").parquet(location)
    return True


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table of an existing relational database through Spark's JDBC source.

    The database's JDBC driver must be on the cluster's classpath.
    """
    return spark.read.jdbc(url=url, table=table, properties=properties or {})


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace the contents of a database table, keeping its definition (truncate, then insert)."""
    df.write.option("truncate", "true").jdbc(url=url, table=table, mode="overwrite", properties=properties or {})
