"""Claim-risk model over policy-holder tables.

Training rows carry ``id``, ``target`` (1 = filed a claim) and the numeric
features; test rows carry ``id`` and the same features.  Features go in as
stored: ``-1`` missing codes stay, with no imputing or encoding, and no scaling
before PCA unless asked for.  Principal components are fitted on training rows only and
projected without centring; logistic regression runs on the components.

Everything heavy is a Spark ML fit or transform; the driver only holds
models (a k x 57 matrix, k + 1 coefficients) and per-candidate metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import PCA, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.scores import positive_probability

ID = "id"
TARGET = "target"
LABEL = "label"
RAW = "raw_features"
SCALED = "scaled_features"
PCS = "features"

# Tuning grid: regularization strengths and iteration caps, in grid order.
REG_PARAMS = (0.003, 0.1, 0.05, 0.01, 0.3, 0.5)
MAX_ITERS = (5, 10)


def feature_columns(df: DataFrame) -> list[str]:
    """The feature columns in table order: every column but id and target."""
    return [c for c in df.columns if c not in (ID, TARGET)]


def index_label(train: DataFrame, column: str = TARGET) -> PipelineModel:
    """Number classes by descending frequency (ties by the value's text), so
    the rarer class gets label 1.0.  The fitted labels are
    ``model.stages[0].labels``."""
    indexer = StringIndexer(inputCol=column, outputCol=LABEL, stringOrderType="frequencyDesc")
    return Pipeline(stages=[indexer]).fit(train)


def assembler(cols: Sequence[str]) -> VectorAssembler:
    """Pack the feature columns, in order, into one vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=RAW)


def feature_vectors(train: DataFrame, test: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``id, split, features`` for training and test rows, features as doubles."""
    cols = list(cols or feature_columns(train))
    va = assembler(cols)
    parts = [va.transform(df.select(ID, *cols)).select(ID, F.lit(name).alias("split"),
                                                        vector_to_array(RAW).alias("features"))
             for name, df in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


def assemble_features(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``raw_features``: the feature columns, in order, packed as a vector."""
    return assembler(cols or feature_columns(df)).transform(df)


def fit_pca(train: DataFrame, k: int = 30, cols: Sequence[str] | None = None, standardize: bool = False) -> PipelineModel:
    """Assembler plus PCA fitted on training rows.

    With ``standardize``, each feature first loses its training mean and is divided by its
    sample standard deviation; constant features become 0."""
    cols = list(cols or feature_columns(train))
    scaler = [StandardScaler(inputCol=RAW, outputCol=SCALED, withMean=True, withStd=True)] if standardize else []
    pca = PCA(k=k, inputCol=SCALED if standardize else RAW, outputCol=PCS)
    return Pipeline(stages=[assembler(cols), *scaler, pca]).fit(train.select(*cols))


def pca_projection(train: DataFrame, test: DataFrame, k: int = 30) -> DataFrame:
    """``id, split, pcs``: raw vectors (not centred) times the top-k components."""
    model = fit_pca(train, k)
    parts = [model.transform(df).select(ID, F.lit(name).alias("split"),
                                        vector_to_array(PCS).alias("pcs"))
             for name, df in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


def param_grid(lr: LogisticRegression, reg_params=REG_PARAMS, max_iters=MAX_ITERS):
    """Candidates in grid order: each regParam with each maxIter."""
    return (ParamGridBuilder().addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.maxIter, list(max_iters)).build())


def logistic() -> LogisticRegression:
    """Binary logistic regression: L2 penalty, intercept, standardized inputs."""
    return LogisticRegression(featuresCol=PCS, labelCol=LABEL, elasticNetParam=0.0,
                              fitIntercept=True, standardization=True)


def fit_logistic(train: DataFrame, reg_param: float, max_iter: int):
    """One logistic-regression fit on ``features`` and ``label``."""
    return logistic().setRegParam(reg_param).setMaxIter(max_iter).fit(train)


@dataclass
class Prepared:
    """Training and test rows with ``label`` (train only) and components."""

    train: DataFrame
    test: DataFrame
    labels: list[str]
    pca: PipelineModel


def prepare(train: DataFrame, test: DataFrame, k: int = 30, standardize: bool = False) -> Prepared:
    indexer = index_label(train)
    labelled = indexer.transform(train)
    pca = fit_pca(train, k, standardize=standardize)
    return Prepared(
        train=pca.transform(labelled).select(ID, TARGET, LABEL, PCS),
        test=pca.transform(test).select(ID, PCS),
        labels=list(indexer.stages[0].labels),
        pca=pca,
    )


@dataclass
class Tuned:
    """A tuned model refit on all training rows, with every candidate's
    ``(reg_param, max_iter, metric)`` in grid order and the chosen index."""

    model: object
    candidates: list[tuple[float, int, float]] = field(default_factory=list)
    chosen: int = 0


def _candidates(grid, metrics, lr):
    return [(float(pm[lr.regParam]), int(pm[lr.maxIter]), float(m)) for pm, m in zip(grid, metrics)]


def _run_all(tasks, parallelism: int) -> list:
    """Run independent fit-and-evaluate tasks, several at a time.

    Each task submits its own Spark jobs, which are distributed in turn; up
    to ``parallelism`` run at once so small fits do not leave cores idle.
    Plain pool threads are used: in
    PySpark's pinned-thread mode each gets its own JVM thread with its own
    local properties, so concurrent jobs never share per-thread execution
    state.
    """
    if parallelism <= 1:
        return [task() for task in tasks]
    with ThreadPool(min(parallelism, len(tasks))) as pool:
        return pool.map(lambda task: task(), tasks)


def _grid_metrics(lr, grid, splits, evaluator, parallelism) -> list[float]:
    """Mean validation metric of every candidate over ``(fit, validate)`` splits."""
    def task(params, fit_rows, check_rows):
        return lambda: evaluator.evaluate(lr.fit(fit_rows, params).transform(check_rows))

    tasks = [task(params, f, v) for f, v in splits for params in grid]
    values = _run_all(tasks, parallelism)
    n = len(grid)
    return [sum(values[k * n + j] for k in range(len(splits))) / len(splits) for j in range(n)]


def _hash_bucket(seed: int, buckets: int):
    return F.pmod(F.xxhash64(F.col(ID), F.lit(seed)), F.lit(buckets))


def cross_validate(train: DataFrame, folds: int = 5, seed: int = 42, reg_params=REG_PARAMS,
                   max_iters=MAX_ITERS, parallelism: int = 8) -> Tuned:
    """k-fold tuning by mean validation ROC area, then a refit on all
    training rows with the best candidate (first in grid order on ties).

    Folds come from a hash of ``id`` and the seed rather than a random
    split, so they do not depend on how the input is partitioned and a
    re-run (or a retried task) sees the same folds.  The projected rows are
    cached for the duration of the search and released after it.
    """
    lr = logistic()
    grid = param_grid(lr, reg_params, max_iters)
    with_folds = train.withColumn("_fold", _hash_bucket(seed, folds)).persist()
    splits = [(with_folds.filter(F.col("_fold") != k), with_folds.filter(F.col("_fold") == k))
              for k in range(folds)]
    try:
        evaluator = BinaryClassificationEvaluator(labelCol=LABEL, metricName="areaUnderROC", numBins=0)
        metrics = _grid_metrics(lr, grid, splits, evaluator, parallelism)
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        model = lr.fit(with_folds, grid[best])
    finally:
        with_folds.unpersist()
    return Tuned(model, _candidates(grid, metrics, lr), best)


def held_out_scores(train: DataFrame, tuned: Tuned, folds: int = 5, seed: int = 42, parallelism: int = 8) -> DataFrame:
    """``id``, ``label`` and ``score`` of every training row: the probability of
    label 1 from the chosen candidate, fitted on the folds without that row.
    The folds are those of ``cross_validate``."""
    reg_param, max_iter, _ = tuned.candidates[tuned.chosen]
    with_folds = train.withColumn("_fold", _hash_bucket(seed, folds)).persist()
    try:
        models = _run_all([lambda k=k: fit_logistic(with_folds.filter(F.col("_fold") != k), reg_param, max_iter)
                           for k in range(folds)], parallelism)
    finally:
        with_folds.unpersist()
    fold = _hash_bucket(seed, folds)
    return reduce(DataFrame.unionByName, [
        model.transform(train.filter(fold == k)).select(ID, LABEL, positive_probability("probability").alias("score"))
        for k, model in enumerate(models)])


def feature_weights(prepared: Prepared, model) -> list[tuple[str, float]]:
    """Each raw feature with the change in the log odds of label 1 when its
    stored value rises by one: the model's weights traced back through the components."""
    stages = prepared.pca.stages
    weights = stages[-1].pc.toArray() @ model.coefficients.toArray()
    if len(stages) == 3:  # standardized before the components were found
        spread = stages[1].std.toArray()
        weights = np.divide(weights, spread, out=np.zeros_like(weights), where=spread > 0)
    return list(zip(stages[0].getInputCols(), map(float, weights)))


def holdout_validate(train: DataFrame, ratio: float = 0.8, seed: int = 42, reg_params=REG_PARAMS,
                     max_iters=MAX_ITERS, parallelism: int = 8) -> Tuned:
    """One seeded split into ``ratio`` fit rows and the rest for validation
    (by a hash of ``id``, so it does not depend on partitioning); the
    candidate with the lowest RMSE of its 0/1 prediction wins (first in grid
    order on ties) and is refit on all rows."""
    lr = logistic()
    grid = param_grid(lr, reg_params, max_iters)
    cut = int(round(ratio * 10_000))
    bucket = _hash_bucket(seed, 10_000)
    fit_rows = train.filter(bucket < cut).persist()
    check_rows = train.filter(bucket >= cut).persist()
    try:
        evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse")
        metrics = _grid_metrics(lr, grid, [(fit_rows, check_rows)], evaluator, parallelism)
        best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
        model = lr.fit(train, grid[best])
    finally:
        fit_rows.unpersist()
        check_rows.unpersist()
    return Tuned(model, _candidates(grid, metrics, lr), best)


def score_probabilities(model, test: DataFrame) -> DataFrame:
    """``id, target``: the probability of label 1 per test row."""
    return model.transform(test).select(ID, positive_probability("probability").alias(TARGET))


def predict_classes(model, test: DataFrame) -> DataFrame:
    """``id, prediction``: the hard class (0.0 or 1.0) per test row."""
    return model.transform(test).select(ID, "prediction")


def curve_areas_spark(scored: DataFrame, score: str, label: str = LABEL) -> tuple[float, float]:
    """Unbinned ROC and precision-recall areas with Spark's evaluator."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0)
    roc = ev.setMetricName("areaUnderROC").evaluate(scored)
    pr = ev.setMetricName("areaUnderPR").evaluate(scored)
    return roc, pr
