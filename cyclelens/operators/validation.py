"""Expanding-window walk-forward folds and the chronological hold-out.

With n rows in a group and k splits, t = n // (k + 1); fold i (0-based) tests
rows [n - (k - i) t, n - (k - i - 1) t) and trains on every earlier row, with
no gap. Row numbers come from a window partitioned by the group, which holds
one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens import presets


def _indexed(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn("_idx", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*by)))


def walk_forward_splits(
    df: DataFrame,
    by: Sequence[str] = ("area",),
    order: str = "month_end",
    n_splits: int = presets.N_SPLITS,
    gap: int = 0,
) -> DataFrame:
    """Every row of every fold it belongs to, with role 'train' or 'test'; groups with n <= k give no rows.

    ``gap`` leaves that many rows out between the end of training and the start
    of the test range; with a label looking h rows ahead, ``gap=h`` keeps the
    last training labels from seeing the test period.
    """
    k = n_splits
    ix = _indexed(df, by, order).where(F.col("_n") > k).withColumn("_t", F.floor(F.col("_n") / (k + 1)))
    ix = ix.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    test_start = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_t")
    test_end = F.col("_n") - (F.lit(k - 1) - F.col("fold")) * F.col("_t")
    role = F.when(F.col("_idx") < test_start - gap, F.lit("train")).when(
        (F.col("_idx") >= test_start) & (F.col("_idx") < test_end), F.lit("test")
    )
    out = ix.withColumn("role", role).where(F.col("role").isNotNull())
    return out.drop("_idx", "_n", "_t").withColumn("fold", F.col("fold").cast("int"))


def holdout_split(
    df: DataFrame,
    by: Sequence[str] = ("area",),
    order: str = "month_end",
    n_splits: int = presets.N_SPLITS,
    gap: int = 0,
) -> DataFrame:
    """The last walk-forward fold: its last t rows are 'test', every earlier row 'train'.

    With ``gap`` the ``gap`` rows just before the test range are left out.
    """
    k = n_splits
    ix = _indexed(df, by, order).where(F.col("_n") > k).withColumn("_t", F.floor(F.col("_n") / (k + 1)))
    start = F.col("_n") - F.col("_t")
    role = F.when(F.col("_idx") >= start, F.lit("test")).when(F.col("_idx") < start - gap, F.lit("train"))
    return ix.withColumn("role", role).where(F.col("role").isNotNull()).drop("_idx", "_n", "_t")


def fold_diagnostics(splits: DataFrame, by: Sequence[str] = ("area",), label: str = "label", order: str = "month_end") -> DataFrame:
    """Rows, positives and date span of every fold's training and test part."""
    return splits.groupBy(*by, "fold", "role").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
        F.min(order).alias("first_month"),
        F.max(order).alias("last_month"),
    )
