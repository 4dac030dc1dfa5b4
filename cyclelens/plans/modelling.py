"""Jobs of the recession-risk model: folds, screening, fitting, scoring, evaluation, publication.

The training table (one row per area and month) is written once per job to the checkpoint folder,
so the iterative fit and the scoring passes reread it from the checkpoint
folder instead of rebuilding it from the landed observations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens import presets
from cyclelens.functions import to_decimal_half_up
from cyclelens.operators import metrics, model, panel, regimes, screening, validation
from cyclelens.plans.context import Warehouse
from cyclelens.session import ensure_checkpoint_dir, materialize
from cyclelens.sources.warehouse import is_published, read_table, replace_table, write_csv

SCORED_COLUMNS = ["area", "month_end", "role", "label", "margin", "probability", "prediction"]


class RiskModel:
    """Training rows, fitted parameters and scores of one landing folder."""

    def __init__(self, wh: Warehouse, features: Sequence[str] = presets.FINAL_FEATURES):
        self.wh = wh
        self.features = list(features)
        ensure_checkpoint_dir(wh.spark)

    @cached_property
    def rows(self) -> DataFrame:
        """model_input rows of areas with a hold-out, with role 'train' or 'test'."""
        return materialize(validation.holdout_split(self.wh.model_input), "training-rows")

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("role") == "train")

    @cached_property
    def params(self) -> DataFrame:
        return materialize(model.fit_scaled_logistic(self.train, self.features), "model-params")

    def score(self, params: DataFrame) -> DataFrame:
        return model.predict(self.rows, params, self.features).select(*SCORED_COLUMNS)

    @property
    def test_scores(self) -> DataFrame:
        return self.score(self.params).where(F.col("role") == "test")

    def save(self, location: str) -> DataFrame:
        """Write the parameter table (the saved model) and return it as read back from storage."""
        replace_table(self.params, location)
        return load_model(self.wh.spark, location)

    def saved_params(self, location: str | None = None) -> DataFrame | None:
        """Parameters of the model saved by an earlier fit, or None if there is none."""
        location = location or self.wh.location("risk_model")
        return load_model(self.wh.spark, location) if is_published(self.wh.spark, location) else None


def load_model(spark: SparkSession, location: str) -> DataFrame:
    """Read a saved parameter table: one row per (area, term)."""
    return read_table(spark, location, model.PARAMS_SCHEMA)


def _risk(spark: SparkSession, landing_dir: str, features: Sequence[str] = presets.FINAL_FEATURES) -> RiskModel:
    return RiskModel(Warehouse(spark, landing_dir), features)


# --- folds and diagnostics ------------------------------------------------------


def walk_forward_splits(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expanding-window folds over each area's training table."""
    mi = Warehouse(spark, landing_dir).model_input
    return validation.walk_forward_splits(mi.select("area", "month_end")).select("area", "fold", "month_end", "role")


def fold_diagnostics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows, positives and date span of each fold's training and test part."""
    mi = Warehouse(spark, landing_dir).model_input.select("area", "month_end", "label")
    return validation.fold_diagnostics(validation.walk_forward_splits(mi))


def holdout_split(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The last walk-forward fold as a chronological hold-out."""
    mi = Warehouse(spark, landing_dir).model_input.select("area", "month_end")
    return validation.holdout_split(mi).select("area", "month_end", "role")


def standardize_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Z-scores of the final features from each area's hold-out training statistics."""
    rows = validation.holdout_split(Warehouse(spark, landing_dir).model_input)
    feats = list(presets.FINAL_FEATURES)
    stats = model.scaler_stats(rows.where(F.col("role") == "train"), feats)
    z = model.standardize(rows, stats, feats)
    return z.select("area", "month_end", "role", *[f"z_{f}" for f in feats])


def balanced_weights(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Class-balancing weights of each area's hold-out training rows."""
    rows = validation.holdout_split(Warehouse(spark, landing_dir).model_input)
    w = model.balanced_weights(rows.where(F.col("role") == "train"))
    return w.select("area", "month_end", "label", "weight")


def vif(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Variance inflation factors of the six candidate features per area."""
    return model.vif(Warehouse(spark, landing_dir).model_input, presets.CANDIDATE_FEATURES)


def target_rate_by_inversion(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Positive six-month label rate with and without an inverted yield curve."""
    return model.target_rate_by(Warehouse(spark, landing_dir).model_input, "is_inverted")


# --- screening -------------------------------------------------------------------


def _screening_pairs(wh: Warehouse) -> DataFrame:
    """Candidate-label pairs, written once: the folds are read by both the training means and the test scoring."""
    return materialize(panel.feature_label_pairs(wh.panel_of(presets.SCREENING_CANDIDATES), wh.labels), "screening-pairs")


def cross_validate_indicators(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Walk-forward PR-AUC of every candidate indicator, horizon and fold, per area."""
    return screening.cross_validate(_screening_pairs(Warehouse(spark, landing_dir)))


def screen_indicators(spark: SparkSession, landing_dir: str, csv_path: str | None = None) -> DataFrame:
    """Mean, spread and worst fold of walk-forward PR-AUC per indicator and horizon; saved as CSV."""
    wh = Warehouse(spark, landing_dir)
    cv = screening.cross_validate(_screening_pairs(wh))
    result = materialize(screening.screen(cv), "screening")
    write_csv(result, csv_path or wh.location("indicator_screening_csv"))
    return result


def stability_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Screened indicators ranked by the gap between mean and worst-fold PR-AUC."""
    cv = screening.cross_validate(_screening_pairs(Warehouse(spark, landing_dir)))
    return screening.stability_ranking(screening.screen(cv))


def screening_by_theme(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Walk-forward PR-AUC of all indicators of a theme together, per area and horizon."""
    wh = Warehouse(spark, landing_dir)
    return screening.screen_by_theme(screening.cross_validate(_screening_pairs(wh)), wh.themes)


# --- fitting and scoring ------------------------------------------------------------


def holdout_report(scored_test: DataFrame) -> DataFrame:
    """PR-AUC, ROC-AUC, Brier score, precision and recall of hold-out scores per area."""
    by = ["area"]
    counts = scored_test.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("test_positives"),
    )
    return (
        counts.join(metrics.average_precision(scored_test, by), on=by, how="left")
        .join(metrics.roc_auc(scored_test, by), on=by, how="left")
        .join(metrics.brier_score(scored_test, by), on=by, how="left")
        .join(metrics.precision_recall(scored_test, by).select(*by, "precision", "recall"), on=by, how="left")
        .select("area", "test_rows", "test_positives", "pr_auc", "roc_auc", "brier", "precision", "recall")
    )


def fit_risk_model(spark: SparkSession, landing_dir: str, location: str | None = None) -> DataFrame:
    """Fit the per-area risk model, save it, and record collinearity and hold-out reports.

    Before fitting, the VIF report of the candidate features is written; after
    fitting, the parameter table is saved and the hold-out metrics are written.
    Returns the saved parameter table as read back.
    """
    rm = _risk(spark, landing_dir)
    wh = rm.wh
    replace_table(model.vif(rm.rows, presets.CANDIDATE_FEATURES), wh.location("vif_report"))
    saved = rm.save(location or wh.location("risk_model"))
    replace_table(holdout_report(rm.score(saved).where(F.col("role") == "test")), wh.location("holdout_metrics"))
    return saved


def rank_coefficients(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each area's standardised coefficients from most negative to most positive."""
    return model.rank_coefficients(_risk(spark, landing_dir).params)


def predict_risk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Margin, probability and predicted class of every training-table month of modelled areas."""
    rm = _risk(spark, landing_dir)
    return rm.score(rm.params)


def holdout_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hold-out PR-AUC, ROC-AUC, Brier score, precision and recall per area."""
    return holdout_report(_risk(spark, landing_dir).test_scores)


def holdout_average_precision(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve of the hold-out probabilities."""
    return metrics.average_precision(_risk(spark, landing_dir).test_scores, ["area"])


def holdout_brier_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean squared error of the hold-out probabilities."""
    return metrics.brier_score(_risk(spark, landing_dir).test_scores, ["area"])


def holdout_precision_recall(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Precision and recall of the predicted class on the hold-out."""
    return metrics.precision_recall(_risk(spark, landing_dir).test_scores, ["area"])


def holdout_roc_curve(spark: SparkSession, landing_dir: str) -> DataFrame:
    """ROC curve points of the hold-out probabilities."""
    return metrics.roc_curve(_risk(spark, landing_dir).test_scores, ["area"])


def holdout_roc_auc(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Area under the ROC curve of the hold-out probabilities."""
    return metrics.roc_auc(_risk(spark, landing_dir).test_scores, ["area"])


def holdout_pr_curve(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Precision-recall curve points of the hold-out probabilities."""
    return metrics.pr_curve(_risk(spark, landing_dir).test_scores, ["area"])


def model_roundtrip(spark: SparkSession, landing_dir: str, location: str | None = None) -> DataFrame:
    """Save the fitted model, read it back and score with the reloaded parameters.

    Raises if the reloaded model does not score bit-for-bit like the fitted one.
    """
    rm = _risk(spark, landing_dir)
    reloaded = rm.save(location or rm.wh.location("risk_model_roundtrip"))
    fresh = rm.score(rm.params)
    again = rm.score(reloaded)
    cols = ["area", "month_end", "margin", "probability"]
    diff = fresh.select(*cols).exceptAll(again.select(*cols)).limit(1).count()
    diff += again.select(*cols).exceptAll(fresh.select(*cols)).limit(1).count()
    if diff:
        raise AssertionError("the reloaded model scores differently from the fitted model")
    return again


def walk_forward_backtest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Probability of every tested month from a model trained on the months before its fold only.

    Scales, class weights and coefficients come from each fold's own training rows. Folds that
    were trained on one class give no rows. The average precision of each area and fold is
    published as ``backtest_average_precision``.
    """
    wh = Warehouse(spark, landing_dir)
    features, by = list(presets.FINAL_FEATURES), ["area", "fold"]
    rows = materialize(validation.walk_forward_splits(wh.model_input), "backtest-rows")
    params = model.fit_scaled_logistic(rows.where(F.col("role") == "train"), features, by)
    scored = materialize(model.predict(rows.where(F.col("role") == "test"), params, features, by), "backtest-scores")
    replace_table(metrics.average_precision(scored, by), wh.location("backtest_average_precision"))
    return scored.select("area", "month_end", "fold", "label", "probability")


def monthly_risk_update(
    spark: SparkSession, landing_dir: str, cutoff: dt.datetime = presets.UPDATE_CUTOFF, location: str | None = None
) -> DataFrame:
    """Score the newest deliveries with the model of the previous load, beside that load's own scores.

    The model is fitted and saved on what had been delivered before ``cutoff``; ``score_update`` then
    loads it and fits nothing. Areas without a model then are left out.
    """
    previous = RiskModel(Warehouse(spark, landing_dir, delivered_before=cutoff))
    location = location or previous.wh.location("previous_risk_model")
    previous.save(location)
    return score_update(spark, landing_dir, location, cutoff)


def score_update(spark: SparkSession, landing_dir: str, model_location: str, cutoff: dt.datetime) -> DataFrame:
    """Readings of a saved model on all deliveries and on those before ``cutoff``; published as ``risk_update``."""
    params = load_model(spark, model_location)
    readings = lambda wh: score_panel(wh.model_panel, params, presets.FINAL_FEATURES)
    new = Warehouse(spark, landing_dir)
    before = readings(Warehouse(spark, landing_dir, delivered_before=cutoff))
    before = before.withColumnRenamed("predicted_probability", "previous_probability")
    update = readings(new).join(before, on=["area", "obs_date"], how="left")
    return replace_table(update.select("area", "obs_date", "predicted_probability", "previous_probability"), new.location("risk_update"))


def score_history(spark: SparkSession, landing_dir: str, location: str | None = None) -> DataFrame:
    """Score every panel month since 1990 with complete features using the saved model.

    A model is fitted and saved only if none has been saved yet. The probability
    table is published with the probability as DECIMAL(5,4), and in full precision as
    ``risk_readings``.
    """
    rm = _risk(spark, landing_dir)
    wh = rm.wh
    saved = rm.saved_params(location)
    if saved is None:
        saved = rm.save(location or wh.location("risk_model"))
    scores = replace_table(score_panel(wh.model_panel, saved, rm.features), wh.location("risk_readings"))
    published = scores.select("area", "obs_date", to_decimal_half_up("predicted_probability", 5, 4).alias("predicted_probability"))
    replace_table(published, wh.location("fact_recession_probability"))
    return scores


def score_panel(panel_df: DataFrame, params: DataFrame, features: Sequence[str]) -> DataFrame:
    """Probability for every panel month whose feature series are all known, labelled or not."""
    series = {f: presets.PIVOT_FEATURES[f] for f in features}
    wide = panel.wide_features(panel_df, series, "month_end").dropna(subset=list(features))
    scored = model.predict(wide, params, features)
    return scored.select("area", F.col("month_end").alias("obs_date"), F.col("probability").alias("predicted_probability"))


def _risk_readings(wh: Warehouse) -> DataFrame:
    """The rows of ``score_history``, without writing a model or a published table."""
    rm = RiskModel(wh, presets.FINAL_FEATURES)
    saved = rm.saved_params()
    return score_panel(wh.model_panel, rm.params if saved is None else saved, rm.features)


def current_risk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The newest risk reading of each area."""
    hist = _risk_readings(Warehouse(spark, landing_dir))
    newest = hist.groupBy("area").agg(F.max_by(F.struct("obs_date", "predicted_probability"), "obs_date").alias("_n"))
    return newest.select("area", "_n.obs_date", "_n.predicted_probability")


def risk_overlay(spark: SparkSession, landing_dir: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Monthly risk readings tagged with their area's episode, for shading."""
    wh = Warehouse(spark, landing_dir, as_of)
    hist = _risk_readings(wh)
    tagged = regimes.regime_overlay(hist, wh.episodes, "obs_date")
    return tagged.select("area", "obs_date", "predicted_probability", "episode_number", "state")


def risk_contributions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What each feature adds to the log-odds of every risk reading, and how old its value is.

    Uses the saved model; ``score_history`` saves one first if there is none.
    """
    wh = Warehouse(spark, landing_dir)
    location = wh.location("risk_model")
    if not is_published(spark, location):
        score_history(spark, landing_dir)
    series = {f: presets.PIVOT_FEATURES[f] for f in presets.FINAL_FEATURES}
    values = panel.filled_with_age(panel.month_end_grid(wh.monthly, tuple(series.values())))
    term = F.coalesce(*[F.when(F.col("indicator_code") == code, f) for f, code in series.items()])
    parts = model.contributions(values.withColumn("term", term), load_model(spark, location), presets.FINAL_FEATURES)
    return parts.select("area", F.col("month_end").alias("obs_date"), "term", "value", "contribution", "age_months")


def pooled_risk_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Tested risk readings from one model for all areas, from the first held-out month on.

    An area that lacks a feature's series altogether borrows the national one. The newest sixth of the
    labelled months is held out in every area. The model is saved as ``pooled_risk_model``, each area's average
    precision on its held-out months as ``pooled_average_precision``.
    """
    wh = Warehouse(spark, landing_dir)
    features = list(presets.FINAL_FEATURES)
    rows = materialize(panel.with_national_features(wh.model_panel, wh.monthly, wh.flags, wh.labels), "pooled-months")
    months = [r[0] for r in rows.where("label IS NOT NULL").select("month_end").distinct().orderBy("month_end").collect()]
    held_out = len(months) // (presets.N_SPLITS + 1)
    nothing = rows.select("area", "month_end", "label", F.lit(None).cast("double").alias("probability")).limit(0)
    if not held_out:
        return nothing
    first = F.lit(months[-held_out])
    params = model.fit_pooled_logistic(rows.where(F.col("label").isNotNull() & (F.col("month_end") < first)), features)
    if params is None:
        return nothing
    params = replace_table(params, wh.location("pooled_risk_model"))
    readings = materialize(model.predict(rows.where(F.col("month_end") >= first), params, features), "pooled-readings")
    tested = readings.where(F.col("label").isNotNull())
    replace_table(metrics.average_precision(tested, ["area"]), wh.location("pooled_average_precision"))
    return readings.select("area", "month_end", "label", "probability")


def feature_set_comparison(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hold-out PR-AUC and ROC-AUC of the initial five-feature and the final four-feature model."""
    wh = Warehouse(spark, landing_dir)
    rows = materialize(validation.holdout_split(wh.model_input), "training-rows")
    out = None
    for name, feats in (("initial", presets.INITIAL_FEATURES), ("final", presets.FINAL_FEATURES)):
        params = materialize(model.fit_scaled_logistic(rows.where(F.col("role") == "train"), list(feats)), "model-params")
        test = model.predict(rows, params, list(feats)).where(F.col("role") == "test")
        res = (
            params.select("area").distinct()
            .join(metrics.average_precision(test, ["area"]), on="area", how="left")
            .join(metrics.roc_auc(test, ["area"]), on="area", how="left")
            .select("area", F.lit(name).alias("feature_set"), "pr_auc", "roc_auc")
        )
        out = res if out is None else out.unionByName(res)
    return out
