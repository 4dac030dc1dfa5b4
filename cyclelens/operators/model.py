"""Per-group logistic risk model: scaling, class weights, fitting, scoring, diagnostics.

The fit minimises ``0.5 * |beta|^2 + sum_i w_i * logloss_i`` (intercept not
penalised) by damped Newton steps. Groups are areas, or areas and folds, with one
row a month; Spark deals them out, and each is solved by one task in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelens.functions import sigmoid
from cyclelens.session import materialize

MODEL_INPUT_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("crsprd", T.DoubleType()),
        T.StructField("actidx", T.DoubleType()),
        T.StructField("claims", T.DoubleType()),
        T.StructField("is_inverted", T.IntegerType()),
        T.StructField("payroll", T.DoubleType()),
        T.StructField("indprod", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)


# --- scaling and weights -------------------------------------------------------


def scaler_stats(train: DataFrame, features: Sequence[str], by: Sequence[str] = ("area",)) -> DataFrame:
    """Training mean and population deviation per group and feature; a zero deviation becomes 1."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"mean_{f}"), F.stddev_pop(x).alias(f"_sd_{f}")]
    stats = train.groupBy(*by).agg(*aggs)
    for f in features:
        sd = F.col(f"_sd_{f}")
        stats = stats.withColumn(f"scale_{f}", F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)).drop(f"_sd_{f}")
    return stats


def standardize(rows: DataFrame, stats: DataFrame, features: Sequence[str], by: Sequence[str] = ("area",)) -> DataFrame:
    """Add z_<feature> = (feature - mean) / scale using the group's statistics."""
    joined = rows.join(stats, on=list(by), how="inner")
    for f in features:
        joined = joined.withColumn(f"z_{f}", (F.col(f).cast("double") - F.col(f"mean_{f}")) / F.col(f"scale_{f}"))
    return joined.drop(*[c for c in stats.columns if c not in by])


def balanced_weights(train: DataFrame, by: Sequence[str] = ("area",), label: str = "label") -> DataFrame:
    """weight = n / (2 * n_label) per training row; groups holding one class are dropped."""
    counts = train.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == 1).alias("_n1"),
        F.count_if(F.col(label) == 0).alias("_n0"),
    ).where((F.col("_n1") > 0) & (F.col("_n0") > 0))
    weight = F.col("_n") / (F.lit(2.0) * F.when(F.col(label) == 1, F.col("_n1")).otherwise(F.col("_n0")))
    return train.join(counts, on=list(by), how="inner").withColumn("weight", weight).drop("_n", "_n1", "_n0")


# --- fitting ---------------------------------------------------------------------


def newton_fit(x: np.ndarray, y: np.ndarray, w: np.ndarray, max_iter: int, tol: float) -> tuple[np.ndarray, bool]:
    """Coefficients, intercept first, and whether the last Newton step was smaller than ``tol``."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.ones(x.shape[1])
    penalty[0] = 0.0

    def objective(beta: np.ndarray) -> float:
        margin = x @ beta
        return float(w @ (np.logaddexp(0.0, margin) - y * margin) + 0.5 * penalty @ beta**2)

    beta = np.zeros(x.shape[1])
    value = objective(beta)
    for _ in range(max_iter):
        p = np.exp(-np.logaddexp(0.0, -(x @ beta)))
        gradient = x.T @ (w * (p - y)) + penalty * beta
        hessian = (x * (w * p * (1.0 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < tol:
            return beta, True
        size = 1.0
        while size > 1e-12 and objective(beta - size * step) > value + 1e-12 * max(1.0, abs(value)):
            size /= 2.0
        beta = beta - size * step
        value = objective(beta)
    return beta, False


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = ("area",),
    label: str = "label",
    weight: str = "weight",
    max_iter: int = 100,
    tol: float = 1e-10,
) -> DataFrame:
    """Fit L2-penalised weighted logistic regression per group on the given (already scaled) columns.

    Each group is fitted whole by one task, all groups side by side: a group has at most one row
    a month. Returns (by..., beta) with beta = [intercept, coefficient per feature]. Raises an
    error that names groups whose fit has not converged after ``max_iter`` steps.
    """
    by = list(by)
    columns = [f"_x{j}" for j in range(len(features))]
    rows = train.select(
        *by,
        *[F.col(f).cast("double").alias(c) for f, c in zip(features, columns)],
        F.col(label).cast("double").alias("_y"),
        F.col(weight).cast("double").alias("_w"),
    )

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, sums and so the coefficients are the same on every run.
        group = group.sort_values([*columns, "_y", "_w"])
        beta, done = newton_fit(group[columns].to_numpy(), group["_y"].to_numpy(), group["_w"].to_numpy(), max_iter, tol)
        return pd.DataFrame([[*key, beta, done]], columns=[*by, "beta", "done"])

    schema = T.StructType([train.schema[b] for b in by]).add("beta", T.ArrayType(T.DoubleType())).add("done", T.BooleanType())
    fitted = materialize(rows.groupBy(*by).applyInPandas(fit, schema), "fits")
    open_groups = fitted.where(~F.col("done")).select(*by).limit(5).collect()
    if open_groups:
        raise RuntimeError(f"the fit did not converge in {max_iter} steps for {[tuple(r) for r in open_groups]} and maybe others")
    return fitted.select(*by, "beta")


def model_params(beta: DataFrame, stats: DataFrame, features: Sequence[str], by: Sequence[str] = ("area",)) -> DataFrame:
    """Long parameter table (by..., term, mean, scale, coefficient); the intercept has no mean or scale."""
    joined = beta.join(stats, on=list(by), how="inner")
    terms = [F.struct(F.lit("intercept").alias("term"), F.lit(None).cast("double").alias("mean"),
                      F.lit(None).cast("double").alias("scale"), F.col("beta")[0].alias("coefficient"))]
    for j, f in enumerate(features):
        terms.append(
            F.struct(F.lit(f).alias("term"), F.col(f"mean_{f}").alias("mean"), F.col(f"scale_{f}").alias("scale"),
                     F.col("beta")[j + 1].alias("coefficient"))
        )
    return joined.select(*by, F.explode(F.array(*terms)).alias("_t")).select(
        *by, "_t.term", "_t.mean", "_t.scale", "_t.coefficient"
    )


def fit_scaled_logistic(
    train: DataFrame, features: Sequence[str], by: Sequence[str] = ("area",), label: str = "label", C: float = 1.0
) -> DataFrame:
    """Scale on training rows, weight the classes, fit; returns the long parameter table.

    Minimises ``0.5 * |beta|^2 + C * sum(weight * logloss)``; ``C`` is the inverse
    regularisation strength (larger C, weaker penalty).
    """
    weighted = balanced_weights(train, by, label).withColumn("weight", F.col("weight") * F.lit(float(C)))
    stats = scaler_stats(weighted, features, by)
    z = standardize(weighted, stats, features, by)
    beta = fit_logistic(z, [f"z_{f}" for f in features], by, label, "weight")
    return model_params(beta, stats, features, by)


def predict(rows: DataFrame, params: DataFrame, features: Sequence[str], by: Sequence[str] = ("area",)) -> DataFrame:
    """Add margin, probability = 1 / (1 + exp(-margin)) and prediction (margin > 0) from a parameter table."""
    term = F.col("term")
    wide = params.groupBy(*by).agg(
        F.max(F.when(term == "intercept", F.col("coefficient"))).alias("_b0"),
        *[F.max(F.when(term == f, F.col("coefficient"))).alias(f"_c_{f}") for f in features],
        *[F.max(F.when(term == f, F.col("mean"))).alias(f"_m_{f}") for f in features],
        *[F.max(F.when(term == f, F.col("scale"))).alias(f"_s_{f}") for f in features],
    )
    joined = rows.join(wide, on=list(by), how="inner")
    margin = F.col("_b0")
    for f in features:
        margin = margin + F.col(f"_c_{f}") * ((F.col(f).cast("double") - F.col(f"_m_{f}")) / F.col(f"_s_{f}"))
    out = joined.withColumn("margin", margin)
    out = out.withColumn("probability", sigmoid("margin")).withColumn(
        "prediction", F.when(F.col("margin") > 0, F.lit(1)).otherwise(F.lit(0))
    )
    return out.drop(*[c for c in wide.columns if c not in by])


def contributions(values: DataFrame, params: DataFrame, features: Sequence[str]) -> DataFrame:
    """Split the log-odds of each area and month into the intercept and what each feature adds.

    ``values``: area, month_end, term, value, age_months with one row per feature; months that lack a
    feature have no reading and are left out. The contributions of a reading add up to its margin.
    """
    amount = F.col("coefficient") * ((F.col("value") - F.col("mean")) / F.col("scale"))
    known = values.where(F.col("value").isNotNull() & F.col("term").isin(list(features)))
    terms = known.join(params, on=["area", "term"]).groupBy("area", "month_end").agg(
        F.collect_list(F.struct("term", "value", amount.alias("contribution"), "age_months")).alias("terms")
    ).where(F.size("terms") == len(features))
    intercept = params.where(F.col("term") == "intercept").select("area", "coefficient")
    constant = F.struct(
        F.lit("intercept").alias("term"), F.lit(None).cast("double").alias("value"),
        F.col("coefficient").alias("contribution"), F.lit(None).cast("int").alias("age_months"),
    )
    return terms.join(intercept, on="area").select("area", "month_end", F.inline(F.concat("terms", F.array(constant))))


def fit_pooled_logistic(train: DataFrame, features: Sequence[str], max_iter: int = 500) -> DataFrame | None:
    """One set of coefficients for all areas, each area's features scaled by its own training rows.

    Minimises the objective of ``fit_scaled_logistic`` over all rows together. MLlib adds up the loss of
    every step where the rows lie, so no task holds them all. Its objective is that one divided by the sum
    of the weights, so its penalty is too. Returns a parameter table per area, with shared coefficients, or None if all
    labels are equal.
    """
    stats = scaler_stats(train, features)
    n, positives = train.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    if positives in (0, n):
        return None
    weight = F.when(F.col("label") == 1, n / (2.0 * positives)).otherwise(n / (2.0 * (n - positives)))
    weighted = train.withColumn("weight", weight)
    z = [f"z_{f}" for f in features]
    rows = VectorAssembler(inputCols=z, outputCol="features").transform(standardize(weighted, stats, features))
    rows = materialize(rows.select("features", F.col("label").cast("double"), "weight"), "pooled-rows")
    # The weights add up to n.
    solver = LogisticRegression(weightCol="weight", regParam=1.0 / n, standardization=False, maxIter=max_iter, tol=1e-14)
    fitted = solver.fit(rows)
    beta = F.array(*[F.lit(float(b)) for b in (fitted.intercept, *fitted.coefficients)])
    return model_params(stats.select("area", beta.alias("beta")), stats, features)


def rank_coefficients(params: DataFrame, by: Sequence[str] = ("area",)) -> DataFrame:
    """Feature coefficients ranked ascending per group (ties by name), with their sign."""
    from pyspark.sql import Window

    from cyclelens.functions import sign_int

    feats = params.where(F.col("term") != "intercept")
    w = Window.partitionBy(*by).orderBy("coefficient", "term")
    return feats.select(
        *by,
        F.col("term").alias("feature"),
        "coefficient",
        F.row_number().over(w).cast("int").alias("rank"),
        sign_int("coefficient").cast("int").alias("sign"),
    )


# --- diagnostics -------------------------------------------------------------------


def vif(df: DataFrame, features: Sequence[str], by: Sequence[str] = ("area",)) -> DataFrame:
    """Variance inflation factors per group, plus the 'const' row 1 + m' C^-1 m.

    One grouped pass computes means and population covariances; the small
    matrices are inverted in a vectorised batch. Exact collinearity gives
    +Infinity; a group with a zero-variance feature gives no rows.
    """
    k = len(features)
    feats = list(features)
    pairs = [(a, b) for a in range(k) for b in range(a, k)]
    cols = {f: F.col(f).cast("double") for f in feats}
    moments = df.groupBy(*by).agg(
        *[F.avg(cols[f]).alias(f"m{j}") for j, f in enumerate(feats)],
        *[F.covar_pop(cols[feats[a]], cols[feats[b]]).alias(f"c{n}") for n, (a, b) in enumerate(pairs)],
    )
    by_cols = list(by)
    out_schema = T.StructType(
        [moments.schema[b] for b in by_cols] + [T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType())]
    )

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                cov = np.zeros((k, k))
                for n, (a, b) in enumerate(pairs):
                    cov[a, b] = cov[b, a] = r[f"c{n}"]
                mean = np.array([r[f"m{j}"] for j in range(k)], dtype=float)
                var = np.diag(cov)
                if np.any(~(var > 0)):
                    continue
                key = [r[b] for b in by_cols]
                scale = np.sqrt(var)
                corr = cov / np.outer(scale, scale)
                rank = np.linalg.matrix_rank(corr, tol=1e-10)
                for j, f in enumerate(feats):
                    others = [i for i in range(k) if i != j]
                    sub = corr[np.ix_(others, others)]
                    v = corr[others, j]
                    resid = 1.0 - v @ np.linalg.pinv(sub, rcond=1e-12) @ v
                    rows.append(key + [f, float(np.inf) if resid <= 1e-12 else float(1.0 / resid)])
                if rank < k:
                    const = float(np.inf)
                else:
                    const = float(1.0 + mean @ np.linalg.solve(cov, mean))
                rows.append(key + ["const", const])
            yield pd.DataFrame(rows, columns=[*by_cols, "feature", "vif"])

    return moments.mapInPandas(compute, out_schema)


def target_rate_by(df: DataFrame, group: str, by: Sequence[str] = ("area",), label: str = "label") -> DataFrame:
    """Rows, positives and positive rate per group and value of ``group``."""
    return df.groupBy(*by, group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
    ).withColumn("rate", F.col("positives") / F.col("rows"))
