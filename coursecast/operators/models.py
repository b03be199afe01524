"""Regression models for demand and revenue: estimators, fitting, metrics,
selection and feature importance, all on MLlib.

The five candidates and the objective each one minimises:

- Linear: least squares with an intercept.  The one-hot blocks are collinear, so
  the minimum-norm solution is taken; fitted values are the projection.
- Ridge: sum of squared errors + alpha * ||w||^2 (alpha 1), intercept free.
- Lasso: squared error / (2n) + alpha * ||w||_1 (alpha 0.1), intercept free,
  by coordinate descent (MLlib's OWL-QN needs thousands of distributed
  iterations to reach the exact optimum).
- RandomForest: 100 bootstrap trees of depth <= 5, every feature at every split.
- GradientBoosting: 100 rounds of depth-3 trees with learning rate 0.1.

The three linear models share one distributed pass that sums the Gram matrix
of [1, x, y] (exactly what MLlib's normal-equation solver aggregates); the small
slot-by-slot system is then solved exactly on the driver, including the
collinear and constant-slot cases where MLlib falls back to an inexact
quasi-Newton solve.  Each fit is saved as a SQL stage scoring b + x.w.  MLlib's
boosting fits each tree to twice the residual, so a step size of 0.05 is a
learning rate of 0.1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_NAMES = ["Linear", "Ridge", "Lasso", "RandomForest", "GradientBoosting"]
LINEAR_MODELS = {"Linear", "Ridge", "Lasso"}
TREE_MODELS = {"RandomForest", "GradientBoosting"}
# Enrollment winners must explain less than this share of variance on the
# holdout; a near-perfect score means a target leaked into the features.
ENROLLMENT_MAX_R2 = 0.999


def make_estimator(name: str, train: DataFrame, label: str, features: str = "features",
                   prediction: str = "prediction", seed: int = 42, max_bins: int = 64):
    """An unfitted MLlib estimator for candidate ``name`` on ``label``.

    Trees choose among at most ``max_bins - 1`` split points a feature.  The
    first boosted tree has full weight, the others the learning rate 0.1.
    """
    common = dict(featuresCol=features, labelCol=label, predictionCol=prediction)
    if name in LINEAR_MODELS:
        raise ValueError("linear models are solved from Gram statistics; use fit_linear_models")
    if name == "RandomForest":
        return RandomForestRegressor(numTrees=100, maxDepth=5, featureSubsetStrategy="all",
                                     subsamplingRate=1.0, bootstrap=True, maxBins=max_bins, seed=seed, **common)
    if name == "GradientBoosting":
        return GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.05, maxBins=max_bins, seed=seed,
                            featureSubsetStrategy="all", **common)
    raise ValueError(f"unknown model {name!r}")


FOREST_PARTITIONS = 32
BOOSTING_ROWS = 50_000


def in_fixed_order(rows: DataFrame, name: str, key: str) -> DataFrame:
    """Rows dealt by key and sorted, so that a tree fit depends on data and seed alone.

    A forest draws its samples by partition, so it has the same number of them
    at every size.  Boosting runs hundreds of small jobs and draws none, so its
    partitions follow the row count.
    """
    parts = FOREST_PARTITIONS if name == "RandomForest" else rows.count() // BOOSTING_ROWS + 1
    return rows.repartition(parts, key).sortWithinPartitions(key)


def regression_metrics(df: DataFrame, label: str, prediction: str,
                       group_cols: list[str] | None = None) -> DataFrame:
    """mae, rmse and r2 = 1 - SSE/SST per group (SST 0: r2 is 1 if SSE is 0, else 0)."""
    y = F.col(label).cast("double")
    e = y - F.col(prediction)
    grouped = df.groupBy(*(group_cols or []))
    agg = grouped.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
                      F.sum(e * e).alias("sse"),
                      (F.var_pop(y) * F.count(y)).alias("sst"))
    r2 = (F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
          .when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(*(group_cols or []), "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def select_winners(board: DataFrame) -> DataFrame:
    """Mark per target the lowest rmse (ties to the lower position).

    For EnrollmentCount only models with r2 below ENROLLMENT_MAX_R2 qualify.
    ``board`` is the ten-row leaderboard.
    """
    qualifies = (F.col("target") != F.lit("EnrollmentCount")) | (F.col("r2") < ENROLLMENT_MAX_R2)
    best = (board.where(qualifies).groupBy("target")
            .agg(F.min_by("position", F.struct("rmse", "position")).alias("_best")))
    return (board.join(best, "target", "left")
            .withColumn("selected", F.coalesce(F.col("position") == F.col("_best"), F.lit(False)))
            .drop("_best"))


def importance_of(name: str, fitted) -> list[float]:
    """Tree impurity importances (normalised to 1) or absolute coefficients."""
    if hasattr(fitted, "featureImportances"):
        return [float(v) for v in fitted.featureImportances.toArray()]
    if hasattr(fitted, "coefficients"):
        coefs = fitted.coefficients
        values = coefs.toArray() if hasattr(coefs, "toArray") else coefs
        return [abs(float(v)) for v in values]
    raise ValueError(f"model {name!r} exposes neither feature importances nor coefficients")


class LinearFit:
    """A linear model fitted outside MLlib, scored by a persisted SQL stage."""

    def __init__(self, intercept: float, coefficients, stage):
        self.intercept = float(intercept)
        self.coefficients = [float(v) for v in coefficients]
        self.stage = stage

    def transform(self, df: DataFrame) -> DataFrame:
        return self.stage.transform(df)


def solve_linear(gram: "np.ndarray", label_index: int, n_slots: int, name: str) -> tuple[float, "np.ndarray"]:
    """Intercept and slot weights of candidate ``name`` from the Gram matrix of [1, x, y].

    Linear: minimum-norm least squares (pseudo-inverse of the slot covariance);
    Ridge: (X'X + alpha I) w = X'y on centred data with alpha 1; Lasso:
    coordinate descent with alpha 0.1.
    """
    import numpy as np

    if name == "Lasso":
        return lasso_from_gram(gram, label_index, n_slots, 0.1)
    n = gram[0, 0]
    mu, ybar = gram[0, 1:1 + n_slots] / n, gram[0, label_index] / n
    cov = gram[1:1 + n_slots, 1:1 + n_slots] / n - np.outer(mu, mu)
    cxy = gram[1:1 + n_slots, label_index] / n - mu * ybar
    if name == "Ridge":
        w = np.linalg.solve(cov + (1.0 / n) * np.eye(n_slots), cxy)
    elif name == "Linear":
        w = np.linalg.pinv(cov, rcond=1e-10, hermitian=True) @ cxy
    else:
        raise ValueError(f"{name!r} is not a linear model")
    return float(ybar - mu @ w), w


def fit_linear_models(enc_train: DataFrame, labels: list[str], numeric: list[str],
                      categorical: list[str], levels: list[int],
                      names: tuple[str, ...] = ("Linear", "Ridge", "Lasso")) -> dict[tuple[str, str], LinearFit]:
    """All linear candidates for every label from one distributed Gram pass."""
    from pyspark.ml.feature import SQLTransformer

    n_slots = len(numeric) + sum(levels)
    g = gram_statistics(enc_train, "features", labels)
    fits = {}
    for i, label in enumerate(labels):
        for name in names:
            b, w = solve_linear(g, 1 + n_slots + i, n_slots, name)
            stage = SQLTransformer(statement=linear_prediction_sql(b, w, numeric, categorical, levels))
            fits[(name, label)] = LinearFit(b, w, stage)
    return fits


def gram_statistics(df: DataFrame, features: str, labels: list[str]) -> "np.ndarray":
    """Sum of z z^T over rows, z = [1, x, labels...]: one pass, combined by Spark.

    Each task folds its rows into one small matrix with NumPy; the partial
    matrices are summed by a grouped aggregation over their flattened cells, so
    the driver only ever receives (d + 1 + len(labels))^2 numbers.
    """
    import numpy as np
    import pandas as pd
    from pyspark.ml.functions import vector_to_array

    rows = df.select(vector_to_array(F.col(features)).alias("x"),
                     *[F.col(c).cast("double").alias(f"_y{i}") for i, c in enumerate(labels)])

    def partial(batches):
        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy())
            ys = [pdf[f"_y{i}"].to_numpy(dtype=float) for i in range(len(labels))]
            z = np.column_stack([np.ones(len(pdf)), x, *ys])
            g = z.T @ z
            acc = g if acc is None else acc + g
        if acc is not None:
            yield pd.DataFrame({"g": [acc.ravel()]})

    cells = (rows.mapInPandas(partial, "g array<double>")
             .select(F.posexplode("g").alias("cell", "v"))
             .groupBy("cell").agg(F.sum("v").alias("v"))
             .collect())
    size = int(round(len(cells) ** 0.5))
    out = np.zeros(size * size)
    for r in cells:
        out[r["cell"]] = r["v"]
    return out.reshape(size, size)


def lasso_from_gram(gram: "np.ndarray", label_index: int, n_slots: int, alpha: float,
                    max_steps: int = 100_000) -> tuple[float, "np.ndarray"]:
    """Exact lasso (squared error / 2n + alpha * ||w||_1, free intercept) by an active-set search.

    Works on the centred covariance implied by the Gram matrix, so its cost does
    not depend on the number of rows.  The weights in use are solved for their
    present signs; one that would change its sign leaves, and the unused slot
    that most violates optimality enters, until none does.  Collinear slots
    leave a direction that costs no error: it is followed until a weight is 0.
    """
    import numpy as np

    n = gram[0, 0]
    mu, ybar = gram[0, 1:1 + n_slots] / n, gram[0, label_index] / n
    cov = gram[1:1 + n_slots, 1:1 + n_slots] / n - np.outer(mu, mu)
    cxy = gram[1:1 + n_slots, label_index] / n - mu * ybar
    w, sign = np.zeros(n_slots), np.zeros(n_slots)
    slack = 1e-10 * max(1.0, float(np.abs(cxy).max(initial=0.0)))
    for _ in range(max_steps):
        used = np.flatnonzero(sign)
        pull = cxy - cov @ w
        push = pull[used] - alpha * sign[used]
        if np.all(np.abs(push) <= slack):
            excess = np.where(sign == 0, np.abs(pull) - alpha, 0.0)
            if not np.any(excess > slack):
                return float(ybar - mu @ w), w
            sign[excess.argmax()] = np.sign(pull[excess.argmax()])
            continue
        matrix = cov[np.ix_(used, used)]
        step = np.linalg.lstsq(matrix, push, rcond=1e-10)[0]
        flat = push - matrix @ step
        endless = np.abs(flat).max() > 1e-7 * np.abs(push).max()
        if endless:
            step = flat
        shrinking = np.flatnonzero(step * sign[used] < 0)
        reach = -w[used][shrinking] / step[shrinking]
        if len(shrinking) and (endless or reach.min() < 1):
            w[used] += reach.min() * step
            gone = used[shrinking[reach.argmin()]]
            w[gone] = sign[gone] = 0.0
        else:
            w[used] += step
    raise ArithmeticError(f"the lasso did not settle within {max_steps} steps")


def linear_prediction_sql(intercept: float, coefficients, numeric: list[str],
                          categorical: list[str], levels: list[int], output: str = "prediction") -> str:
    """SQL that scores a fitted linear model from the encoding's helper columns.

    Numeric slots use the standardized ``<col>__z`` columns; one-hot slots use
    the level index ``<col>__idx`` (an unseen level's index matches no slot).
    """
    def lit(v: float) -> str:
        return f"CAST('{float(v)!r}' AS DOUBLE)"
    terms = [lit(intercept)]
    pos = 0
    for c in numeric:
        terms.append(f"{lit(coefficients[pos])} * `{c}__z`")
        pos += 1
    for c, k in zip(categorical, levels):
        whens = " ".join(f"WHEN {i} THEN {lit(coefficients[pos + i])}" for i in range(k)
                         if coefficients[pos + i] != 0.0)
        if whens:
            terms.append(f"(CASE CAST(`{c}__idx` AS INT) {whens} ELSE CAST(0.0 AS DOUBLE) END)")
        pos += k
    return f"SELECT *, ({' + '.join(terms)}) AS `{output}` FROM __THIS__"
