"""Walk-forward screening of single indicators.

A one-feature, class-balanced, L2-penalised logistic model ranks test rows by
``sign(slope) * x``, and the sign of the fitted slope equals the sign of
``mean(x | y=1) - mean(x | y=0)`` on the training rows (the convex loss has a
gradient proportional to that difference at slope 0). Average precision only
depends on that ranking, so every (series, horizon, fold) is scored with
grouped means and running sums, with no solver and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens import presets
from cyclelens.operators.metrics import average_precision
from cyclelens.operators.validation import walk_forward_splits


def cross_validate(
    pairs: DataFrame,
    group: Sequence[str] = ("area", "indicator_code", "horizon"),
    n_splits: int = presets.N_SPLITS,
) -> DataFrame:
    """Average precision per group and walk-forward fold; NULL when a fold trains on one class."""
    group = list(group)
    splits = walk_forward_splits(pairs, by=group, order="month_end", n_splits=n_splits)
    keys = [*group, "fold"]
    train = splits.where(F.col("role") == "train")
    means = train.groupBy(*keys).agg(
        F.avg(F.when(F.col("label") == 1, F.col("x"))).alias("_m1"),
        F.avg(F.when(F.col("label") == 0, F.col("x"))).alias("_m0"),
    )
    direction = means.select(
        *keys,
        F.when(F.col("_m1").isNull() | F.col("_m0").isNull(), F.lit(None)).otherwise(
            F.signum(F.col("_m1") - F.col("_m0"))
        ).alias("_sign"),
    )
    test = splits.where(F.col("role") == "test").join(direction, on=keys, how="inner")
    score = F.when(F.col("_sign") == 0, F.lit(0.0)).otherwise(F.col("_sign") * F.col("x"))
    scored = test.where(F.col("_sign").isNotNull()).withColumn("score", score)
    ap = average_precision(scored, keys, score="score", label="label")
    return direction.join(ap, on=keys, how="left").select(
        *group, F.col("fold").cast("int"), F.when(F.col("_sign").isNotNull(), F.col("pr_auc")).alias("pr_auc")
    )


def screen(cv: DataFrame, group: Sequence[str] = ("area", "indicator_code", "horizon"), n_splits: int = presets.N_SPLITS) -> DataFrame:
    """Mean, population deviation and worst fold of PR-AUC per group, ranked best mean first per area."""
    group = list(group)
    summary = cv.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_folds"),
        F.count("pr_auc").alias("_known"),
        F.avg("pr_auc").alias("_mean"),
        F.stddev_pop("pr_auc").alias("_std"),
        F.min("pr_auc").alias("_min"),
    ).where(F.col("_folds") == n_splits)
    complete = F.col("_known") == F.col("_folds")
    out = summary.select(
        *group,
        F.when(complete, F.col("_mean")).alias("mean_pr_auc"),
        F.when(complete, F.col("_std")).alias("std_pr_auc"),
        F.when(complete, F.col("_min")).alias("min_pr_auc"),
    )
    w = Window.partitionBy("area").orderBy(F.col("mean_pr_auc").desc_nulls_last(), "indicator_code", "horizon")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def stability_ranking(screening: DataFrame) -> DataFrame:
    """Gap between mean and worst-fold PR-AUC, smallest first per area."""
    gap = F.col("mean_pr_auc") - F.col("min_pr_auc")
    w = Window.partitionBy("area").orderBy(F.col("stability_gap").asc_nulls_last(), "indicator_code", "horizon")
    return screening.select(
        "area", "indicator_code", "horizon", "mean_pr_auc", "min_pr_auc", gap.alias("stability_gap")
    ).withColumn("stability_rank", F.row_number().over(w).cast("int"))


def screen_by_theme(cv: DataFrame, themes: DataFrame) -> DataFrame:
    """Mean, spread and worst fold of PR-AUC over all indicators of a theme, ranked per area and horizon.

    An indicator with a fold that could not be scored counts among ``indicators`` but not in the figures.
    """
    folds = Window.partitionBy("area", "indicator_code", "horizon")
    complete = cv.join(themes.select("indicator_code", "theme").distinct(), on="indicator_code").withColumn(
        "complete", F.count_if(F.col("pr_auc").isNull()).over(folds) == 0
    )
    first, pr_auc = F.col("fold") == 0, F.when(F.col("complete"), F.col("pr_auc"))
    summary = complete.groupBy("area", "theme", "horizon").agg(
        F.count_if(first).alias("indicators"),
        F.count_if(first & F.col("complete")).alias("scored"),
        F.avg(pr_auc).alias("mean_pr_auc"),
        F.stddev_pop(pr_auc).alias("std_pr_auc"),
        F.min(pr_auc).alias("min_pr_auc"),
    )
    best = Window.partitionBy("area", "horizon").orderBy(F.round("mean_pr_auc", 9).desc_nulls_last(), "theme")
    return summary.withColumn("rank", F.row_number().over(best).cast("int"))
