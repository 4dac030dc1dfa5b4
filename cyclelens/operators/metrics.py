"""Ranking and calibration metrics of scored rows, per group.

Curves are built from running sums over distinct scores, high to low: rows are
first reduced to (group, score, rows, positives), so tied scores form one step
and a window only sorts the distinct scores of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _steps(scored: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """Per group and distinct score: cumulative selected rows and positives at score >= threshold."""
    per_score = scored.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(label) == 1).alias("_pos")
    )
    w = Window.partitionBy(*by).orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    return per_score.select(
        *by,
        "threshold",
        F.sum("_rows").over(w).alias("sel"),
        F.sum("_pos").over(w).alias("tp"),
        F.sum("_pos").over(whole).alias("P"),
        (F.sum("_rows").over(whole) - F.sum("_pos").over(whole)).alias("N"),
    )


def pr_curve(scored: DataFrame, by: Sequence[str], score: str = "probability", label: str = "label") -> DataFrame:
    """Precision and recall of the rule score >= threshold, per distinct score; groups with a positive."""
    s = _steps(scored, by, score, label).where(F.col("P") > 0)
    return s.select(
        *by,
        F.col("threshold").cast("double"),
        (F.col("tp") / F.col("sel")).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"),
    )


def average_precision(scored: DataFrame, by: Sequence[str], score: str = "probability", label: str = "label") -> DataFrame:
    """Sum over distinct scores, high to low, of the recall gain times the precision; 0 without positives."""
    s = _steps(scored, by, score, label)
    w = Window.partitionBy(*by).orderBy(F.col("threshold").desc())
    gain = F.col("tp") - F.coalesce(F.lag("tp").over(w), F.lit(0))
    term = F.when(F.col("P") > 0, gain / F.col("P") * (F.col("tp") / F.col("sel"))).otherwise(F.lit(0.0))
    return s.withColumn("_term", term).groupBy(*by).agg(F.sum("_term").cast("double").alias("pr_auc"))


def roc_curve(scored: DataFrame, by: Sequence[str], score: str = "probability", label: str = "label") -> DataFrame:
    """(threshold, fpr, tpr) per distinct score plus the (+Infinity, 0, 0) start; groups with both classes."""
    s = _steps(scored, by, score, label).where((F.col("P") > 0) & (F.col("N") > 0))
    points = s.select(
        *by,
        F.col("threshold").cast("double"),
        ((F.col("sel") - F.col("tp")) / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )
    starts = s.select(*by).distinct().select(
        *by, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return starts.unionByName(points)


def roc_auc(scored: DataFrame, by: Sequence[str], score: str = "probability", label: str = "label") -> DataFrame:
    """Trapezoid area under the ROC curve; ties between classes count one half."""
    curve = roc_curve(scored, by, score, label)
    w = Window.partitionBy(*by).orderBy(F.col("threshold").desc())
    area = (F.col("fpr") - F.lag("fpr").over(w)) * (F.col("tpr") + F.lag("tpr").over(w)) / 2
    return curve.withColumn("_a", area).groupBy(*by).agg(F.coalesce(F.sum("_a"), F.lit(0.0)).alias("roc_auc"))


def brier_score(scored: DataFrame, by: Sequence[str], score: str = "probability", label: str = "label") -> DataFrame:
    """Mean squared difference between probability and label."""
    return scored.groupBy(*by).agg(F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))


def precision_recall(scored: DataFrame, by: Sequence[str], prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Counts of true positives, false positives and false negatives; precision and recall (0 when undefined)."""
    pred, y = F.col(prediction), F.col(label)
    counts = scored.groupBy(*by).agg(
        F.count_if((pred == 1) & (y == 1)).cast("bigint").alias("tp"),
        F.count_if((pred == 1) & (y == 0)).cast("bigint").alias("fp"),
        F.count_if((pred == 0) & (y == 1)).cast("bigint").alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        *by,
        "tp",
        "fp",
        "fn",
        F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0)).alias("recall"),
    )
