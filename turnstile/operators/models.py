"""Demand and price models: scaling, linear family, tree ensembles, selection, storage.

Linear models (least squares, ridge, lasso, degree-2 polynomial) are fitted from
sufficient statistics: one distributed aggregation computes the row count, feature
sums, the Gram matrix and the feature-label products over the training rows, and the
small p x p problem is solved exactly on the driver. That is one pass over the data
whatever its size, and scoring is a single column expression (no UDF, no vector).
Tree ensembles use MLlib. Every fitted model is a ``FittedModel`` that scores a
DataFrame, saves to and loads from shared storage.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.tables import folder_names, path_exists

SEED = 42

#: Forest and boosting settings: 100 trees considering all features at each split;
#: 100 boosting stages of depth-3 trees at learning rate 0.1 with squared loss.
FOREST_TREES = 100
FOREST_MAX_DEPTH = 8
BOOST_STAGES, BOOST_DEPTH, BOOST_RATE = 100, 3, 0.1

RIDGE_ALPHA = 1.0
LASSO_ALPHA = 0.1


# ---------------------------------------------------------------- scaling


@dataclass
class Scaler:
    """Per-feature mean and population deviation (0 counts as 1) of training rows."""

    features: list[str]
    means: list[float]
    scales: list[float]

    def column(self, name: str, source: Column | None = None) -> Column:
        """The z-score of feature ``name``, read from ``source`` when given."""
        i = self.features.index(name)
        x = F.col(name) if source is None else source
        return (x.cast("double") - F.lit(self.means[i])) / F.lit(self.scales[i])


def require_rows(train: DataFrame) -> None:
    """Fail clearly when there is nothing to fit on."""
    if train.limit(1).count() == 0:
        raise ValueError("no usable training rows: every row lacks a feature or the label")


def fit_scaler(train: DataFrame, features: Sequence[str]) -> Scaler:
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")), F.stddev_pop(F.col(f).cast("double"))]
    row = train.agg(*aggs).first()
    means = [row[2 * i] if row[2 * i] is not None else 0.0 for i in range(len(features))]
    scales = [row[2 * i + 1] if row[2 * i + 1] else 1.0 for i in range(len(features))]
    return Scaler(list(features), means, scales)


def complete(features: Sequence[str], label: str | None = None) -> Column:
    """True when every feature (and the label) is non-null."""
    cols = [*features, *([label] if label else [])]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- linear family


def design_terms(scaler: Scaler, degree: int, sources: dict[str, Column] | None = None) -> list[tuple[str, Column]]:
    """Named design columns: scaled features, and for degree 2 their squares and
    pairwise products. ``sources`` maps features to expressions read in their place."""
    sources = sources or {}
    z = [(f, scaler.column(f, sources.get(f))) for f in scaler.features]
    if degree == 1:
        return z
    terms = list(z)
    for i in range(len(z)):
        for j in range(i, len(z)):
            terms.append((f"{z[i][0]}*{z[j][0]}", z[i][1] * z[j][1]))
    return terms


def gram_statistics(train: DataFrame, terms: Sequence[Column], label: str) -> tuple[int, np.ndarray, float, np.ndarray, np.ndarray]:
    """(n, term sums, label sum, Gram matrix, term-label products) in one aggregation.

    Each row contributes one vector of [1, y, x, upper triangle of x x', x y]; the
    vectors are summed by MLlib's ``Summarizer`` (partial sums per partition, then a
    merge), a single aggregate whatever the number of design terms.
    """
    x = [t.cast("double") for t in terms]
    y = F.col(label).cast("double")
    p = len(x)
    entries = [F.lit(1.0), y, *x, *[x[i] * x[j] for i in range(p) for j in range(i, p)], *[t * y for t in x]]
    vec = train.select(array_to_vector(F.array(*entries)).alias("_v"))
    row = vec.select(Summarizer.sum(F.col("_v"))).first()[0]
    vals = row.toArray() if row is not None else np.zeros(len(entries))
    n, sy = int(round(vals[0])), float(vals[1])
    sx = np.array(vals[2 : 2 + p], dtype=float)
    gram = np.zeros((p, p))
    k = 2 + p
    for i in range(p):
        for j in range(i, p):
            gram[i, j] = gram[j, i] = vals[k]
            k += 1
    sxy = np.array(vals[k : k + p], dtype=float)
    return n, sx, sy, gram, sxy


def _centered(n: int, sx: np.ndarray, sy: float, gram: np.ndarray, sxy: np.ndarray):
    mx, my = sx / n, sy / n
    cxx = gram - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    return mx, my, cxx, cxy


def solve_least_squares(stats, penalty: str = "none", alpha: float = 0.0) -> tuple[np.ndarray, float]:
    """Coefficients and intercept (the intercept is never penalised).

    - ``none``: least squares; a rank-deficient design gets the minimum-norm solution,
      whose fitted values are the unique least-squares fit.
    - ``ridge``: minimises SSR + alpha |b|^2.
    - ``lasso``: minimises SSR / (2n) + alpha |b|_1 by exact coordinate descent.
    """
    n, sx, sy, gram, sxy = stats
    if n == 0:
        raise ValueError("no training rows")
    mx, my, cxx, cxy = _centered(n, sx, sy, gram, sxy)
    p = len(sx)
    if penalty == "none":
        b = np.linalg.lstsq(cxx, cxy, rcond=None)[0]
    elif penalty == "ridge":
        b = np.linalg.solve(cxx + alpha * np.eye(p), cxy)
    elif penalty == "lasso":
        b = _lasso(cxx / n, cxy / n, alpha)
    else:
        raise ValueError(f"unknown penalty {penalty!r}")
    return b, float(my - mx @ b)


def _lasso(c: np.ndarray, r: np.ndarray, lam: float, tol: float = 1e-13, max_sweeps: int = 100_000) -> np.ndarray:
    """Minimise b'Cb/2 - r'b + lam |b|_1 (covariance form) by cyclic coordinate descent."""
    p = len(r)
    b = np.zeros(p)
    for _ in range(max_sweeps):
        largest = 0.0
        for j in range(p):
            if c[j, j] <= 0:
                continue
            rho = r[j] - c[j] @ b + c[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / c[j, j]
            largest = max(largest, abs(new - b[j]))
            b[j] = new
        if largest < tol:
            break
    return b


# ---------------------------------------------------------------- fitted models


@dataclass
class FittedModel:
    """A fitted model with what it needs to score: features, scaling and either linear
    coefficients or an MLlib pipeline. ``extras`` carries values saved beside it
    (bounds, elasticity, medians)."""

    kind: str
    features: list[str]
    scaler: Scaler | None = None
    degree: int = 1
    coefficients: list[float] | None = None
    intercept: float | None = None
    pipeline: PipelineModel | None = None
    extras: dict = field(default_factory=dict)

    def prediction(self, sources: dict[str, Column] | None = None) -> Column:
        """Prediction as a column expression (linear models only)."""
        terms = design_terms(self.scaler, self.degree, sources)
        out = F.lit(self.intercept)
        for (_, t), b in zip(terms, self.coefficients):
            out = out + F.lit(float(b)) * t
        return out

    def predict(self, df: DataFrame, output: str = "prediction", sources: dict[str, Column] | None = None) -> DataFrame:
        """Add ``output``; null where any feature is null.

        ``sources`` maps features to expressions read in their place, so rows can be
        scored without first renaming or replacing their columns.
        """
        sources = sources or {}
        cols = [sources.get(f, F.col(f)) for f in self.features]
        ok = F.lit(True)
        for c in cols:
            ok = ok & c.isNotNull()
        if self.pipeline is None:
            return df.withColumn(output, F.when(ok, self.prediction(sources)))
        vec_inputs = _vector_inputs(self, sources)
        staged = df.withColumns({f"_z_{f}": c for f, c in vec_inputs.items()})
        scored = self.pipeline.transform(staged)
        return scored.withColumn(output, F.when(ok, F.col("_prediction"))).drop(
            "_prediction", "_features", *[f"_z_{f}" for f in vec_inputs]
        )

    # storage --------------------------------------------------------------

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as the newest version under ``path``. Earlier versions stay, and
        the newest stays in use until this one is complete."""
        version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        meta = {
            "kind": self.kind,
            "features": self.features,
            "scaler": None if self.scaler is None else self.scaler.__dict__,
            "degree": self.degree,
            "coefficients": self.coefficients,
            "intercept": self.intercept,
            "extras": self.extras,
        }
        if self.pipeline is not None:
            self.pipeline.write().save(f"{version}/pipeline")
        # Written last: a version with metadata is complete.
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{version}/meta")

    @staticmethod
    def newest(spark: SparkSession, path: str) -> str | None:
        """The folder of the newest complete version under ``path``."""
        versions = (f"{path}/{name}" for name in reversed(folder_names(spark, path)))
        return next((v for v in versions if path_exists(spark, f"{v}/meta/_SUCCESS")), None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        version = cls.newest(spark, path)
        if version is None:
            raise FileNotFoundError(f"no complete model under {path}")
        meta = json.loads(spark.read.text(f"{version}/meta").first()[0])
        scaler = Scaler(**meta["scaler"]) if meta["scaler"] else None
        pipeline = PipelineModel.load(f"{version}/pipeline") if meta["kind"] in TREE_KINDS else None
        return cls(
            kind=meta["kind"],
            features=meta["features"],
            scaler=scaler,
            degree=meta["degree"],
            coefficients=meta["coefficients"],
            intercept=meta["intercept"],
            pipeline=pipeline,
            extras=meta["extras"],
        )


#: Partitions of a tree learner's training rows: as many as their number asks for.
MIN_TREE_PARTS = 8
ROWS_PER_TREE_PART = 250_000

TREE_KINDS = ("random_forest", "gradient_boosting", "forest_unscaled")


def _vector_inputs(model: FittedModel, sources: dict[str, Column] | None = None) -> dict[str, Column]:
    sources = sources or {}
    if model.scaler is None:
        return {f: sources.get(f, F.col(f)).cast("double") for f in model.features}
    return {f: model.scaler.column(f, sources.get(f)) for f in model.features}


LINEAR_KINDS = ("linear", "ridge", "lasso", "polynomial")
_PENALTY = {"linear": ("none", 0.0), "polynomial": ("none", 0.0), "ridge": ("ridge", RIDGE_ALPHA), "lasso": ("lasso", LASSO_ALPHA)}


def fit_linear_models(
    train: DataFrame, features: Sequence[str], label: str, kinds: Sequence[str], scaler: Scaler | None = None
) -> dict[str, FittedModel]:
    """Fit several of ``linear``, ``ridge``, ``lasso`` and ``polynomial`` on z-scored
    features, sharing work: one scaling pass, one Gram pass for all degree-1 models and
    one for the polynomial."""
    require_rows(train)
    scaler = scaler or fit_scaler(train, features)
    stats_by_degree: dict[int, tuple] = {}
    models = {}
    for kind in kinds:
        degree = 2 if kind == "polynomial" else 1
        if degree not in stats_by_degree:
            terms = design_terms(scaler, degree)
            stats_by_degree[degree] = gram_statistics(train, [t for _, t in terms], label)
        penalty, alpha = _PENALTY[kind]
        b, c = solve_least_squares(stats_by_degree[degree], penalty, alpha)
        models[kind] = FittedModel(kind, list(features), scaler, degree, [float(v) for v in b], c)
    return models


def fit_linear_model(train: DataFrame, features: Sequence[str], label: str, kind: str = "linear") -> FittedModel:
    """Fit ``linear``, ``ridge``, ``lasso`` or ``polynomial`` on z-scored features."""
    return fit_linear_models(train, features, label, [kind])[kind]


def fit_tree_model(
    train: DataFrame, features: Sequence[str], label: str, kind: str, scaled: bool = True, scaler: Scaler | None = None
) -> FittedModel:
    """Fit an MLlib forest (``random_forest``) or boosted trees (``gradient_boosting``).

    The training rows are persisted for the fit, as tree learners pass over them once
    per level or stage, and released afterwards.
    """
    require_rows(train)
    if scaled and scaler is None:
        scaler = fit_scaler(train, features)
    probe = FittedModel(kind, list(features), scaler if scaled else None)
    inputs = _vector_inputs(probe)
    # Tree learners draw their samples by partition and position. Equal rows always get
    # equal places here, so the same table gives the same trees on any cluster.
    parts = max(MIN_TREE_PARTS, -(-train.count() // ROWS_PER_TREE_PART))
    placed = [F.col(c) for c in dict.fromkeys([*features, label])]
    train = train.repartition(parts, *placed).sortWithinPartitions(*placed)
    staged = train.select(*[c.alias(f"_z_{f}") for f, c in inputs.items()], F.col(label).cast("double").alias("_label"))
    assembler = VectorAssembler(inputCols=[f"_z_{f}" for f in inputs], outputCol="_features", handleInvalid="keep")
    if kind == "gradient_boosting":
        learner = GBTRegressor(
            featuresCol="_features", labelCol="_label", predictionCol="_prediction",
            maxIter=BOOST_STAGES, maxDepth=BOOST_DEPTH, stepSize=BOOST_RATE, lossType="squared",
            subsamplingRate=1.0, seed=SEED, maxMemoryInMB=512,
        )
    else:
        # With cached node ids, no level sends every row down all trees from their roots again.
        learner = RandomForestRegressor(
            featuresCol="_features", labelCol="_label", predictionCol="_prediction",
            numTrees=FOREST_TREES, featureSubsetStrategy="all", maxDepth=FOREST_MAX_DEPTH,
            maxBins=64, seed=SEED, maxMemoryInMB=512, cacheNodeIds=True,
        )
    staged = staged.persist()
    try:
        pipeline = Pipeline(stages=[assembler, learner]).fit(staged)
    finally:
        staged.unpersist()
    probe.pipeline = pipeline
    return probe


def fit_model(train: DataFrame, features: Sequence[str], label: str, kind: str) -> FittedModel:
    if kind in ("random_forest", "gradient_boosting"):
        return fit_tree_model(train, features, label, kind)
    return fit_linear_model(train, features, label, kind)


# ---------------------------------------------------------------- evaluation


def metric_columns(label: str, prediction: str, prefix: str = "") -> list[Column]:
    """Aggregates rows, mse, rmse, mae and r2 (1 - SSE/SST, SST about the rows' own
    mean; null when SST is 0) of one prediction column."""
    y, p = F.col(label).cast("double"), F.col(prediction)
    e = y - p
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    return [
        n.alias(f"{prefix}rows"),
        (sse / n).alias(f"{prefix}mse"),
        F.sqrt(sse / n).alias(f"{prefix}rmse"),
        (F.sum(F.abs(e)) / n).alias(f"{prefix}mae"),
        (F.lit(1.0) - F.try_divide(sse, sst)).alias(f"{prefix}r2"),
    ]


def metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row of held-out metrics of a prediction column."""
    return scored.agg(*metric_columns(label, prediction))


def feature_importance(model: FittedModel) -> list[tuple[str, float]]:
    imp = model.pipeline.stages[-1].featureImportances.toArray()
    return sorted(zip(model.features, (float(v) for v in imp)), key=lambda t: -t[1])
