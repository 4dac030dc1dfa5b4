"""Consecutive numbering in a global order without a single-partition window.

``Window.orderBy`` without a partition moves every row into one task. Instead
rows are range-partitioned on the order, numbered inside each partition, and
shifted by the row count of all earlier partitions. Only one count per
partition (at most ``spark.sql.shuffle.partitions`` rows) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.session import materialize


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order of the rows."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    # Partition ids come from the range shuffle; write the locally numbered rows
    # once so the counts and the final join see the very same assignment.
    local = materialize(
        ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))), "numbering"
    )
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), on="_pid", how="inner")
    return numbered.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_pid", "_local", "_offset"
    )
