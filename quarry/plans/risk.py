"""Claim-risk jobs over ``driver_train`` and ``driver_test``."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import risk
from quarry.operators import evaluation as ev
from quarry.session import new_run_dir
from quarry.sources.csv import write_csv
from quarry.tables import read_table


def _train(spark, tables_dir):
    return read_table(spark, tables_dir, "driver_train")


def _test(spark, tables_dir):
    return read_table(spark, tables_dir, "driver_test")


def claim_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per claim class in the training set."""
    return ev.class_counts(_train(spark, tables_dir), "target")


def claim_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim classes numbered by descending frequency: the rarer class gets label 1."""
    train = _train(spark, tables_dir)
    return risk.index_label(train).transform(train).select("id", "target", "label")


def driver_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver features packed in table order into one vector per row."""
    return risk.feature_vectors(_train(spark, tables_dir), _test(spark, tables_dir))


def driver_pca_projection(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Training and test vectors projected on the top-k training components."""
    return risk.pca_projection(_train(spark, tables_dir), _test(spark, tables_dir), k)


def _prepared(spark, tables_dir, k, standardize=False):
    return risk.prepare(_train(spark, tables_dir), _test(spark, tables_dir), k, standardize)


def cv_claim_scores(spark: SparkSession, tables_dir: str, k: int = 30, folds: int = 5, seed: int = 42,
                    output_dir: str | None = None) -> DataFrame:
    """Test-set claim probabilities from the cross-validated model, also
    written as CSV with header ``id,target``."""
    prep = _prepared(spark, tables_dir, k)
    tuned = risk.cross_validate(prep.train, folds, seed)
    scores = risk.score_probabilities(tuned.model, prep.test).checkpoint(eager=True)
    write_csv(scores, new_run_dir(spark, "cv_claim_scores", output_dir))
    return scores


def cv_candidate_metrics(spark: SparkSession, tables_dir: str, k: int = 30, folds: int = 5,
                         seed: int = 42) -> DataFrame:
    """Mean cross-validated ROC area of every tuning candidate; the chosen one flagged."""
    prep = _prepared(spark, tables_dir, k)
    tuned = risk.cross_validate(prep.train, folds, seed)
    rows = [(r, i, m, n == tuned.chosen) for n, (r, i, m) in enumerate(tuned.candidates)]
    return spark.createDataFrame(rows, "reg_param double, max_iter int, avg_auroc double, chosen boolean")


def holdout_claim_predictions(spark: SparkSession, tables_dir: str, k: int = 30, ratio: float = 0.8,
                              seed: int = 42) -> DataFrame:
    """Hard claim class per test driver from the holdout-tuned model."""
    prep = _prepared(spark, tables_dir, k)
    tuned = risk.holdout_validate(prep.train, ratio, seed)
    return risk.predict_classes(tuned.model, prep.test)


def _training_areas(prep, cv_model, holdout_model):
    train = prep.train
    cv_scored = cv_model.transform(train).select(
        "label", risk.positive_probability("probability").alias("score"))
    ho_scored = holdout_model.transform(train).select("label", F.col("prediction").alias("score"))
    return [("cross_validated", *risk.curve_areas_spark(cv_scored, "score")),
            ("holdout", *risk.curve_areas_spark(ho_scored, "score"))]


def training_curve_areas(spark: SparkSession, tables_dir: str, k: int = 30, folds: int = 5,
                         seed: int = 42) -> DataFrame:
    """ROC and PR areas of both tuned models on the training rows themselves."""
    prep = _prepared(spark, tables_dir, k)
    cv = risk.cross_validate(prep.train, folds, seed)
    ho = risk.holdout_validate(prep.train, 0.8, seed)
    rows = _training_areas(prep, cv.model, ho.model)
    return spark.createDataFrame(rows, "model string, auroc double, aupr double")


def claim_score_bands(spark: SparkSession, tables_dir: str, k: int = 30, folds: int = 5,
                      seed: int = 42) -> DataFrame:
    """Count and share of test claim scores in five right-closed bands."""
    prep = _prepared(spark, tables_dir, k)
    tuned = risk.cross_validate(prep.train, folds, seed)
    scores = risk.score_probabilities(tuned.model, prep.test)
    return ev.score_distribution(spark, scores, "target")


def risk_scoring_run(spark: SparkSession, tables_dir: str, k: int = 30, folds: int = 5,
                     seed: int = 42, reg_params=risk.REG_PARAMS, max_iters=risk.MAX_ITERS,
                     output_dir: str | None = None) -> DataFrame:
    """The whole scoring job: index, pack, project, tune, score, evaluate, export.

    Writes below ``output_dir``: ``model/`` (the fitted cross-validated
    model), ``scores/`` (CSV with header ``id,target``), ``candidates/`` and
    ``report`` (JSON: training ROC and PR areas of this and the holdout-tuned model, label order, chosen
    candidate).  Returns the scores.
    """
    out = new_run_dir(spark, "risk_scoring_run", output_dir)
    prep = _prepared(spark, tables_dir, k)
    cv = risk.cross_validate(prep.train, folds, seed, reg_params, max_iters)
    cv.model.write().save(f"{out}/model/logistic")
    prep.pca.write().save(f"{out}/model/pca")
    scores = risk.score_probabilities(cv.model, prep.test).checkpoint(eager=True)
    write_csv(scores, f"{out}/scores")
    cand = spark.createDataFrame(
        [(r, i, m, n == cv.chosen) for n, (r, i, m) in enumerate(cv.candidates)],
        "reg_param double, max_iter int, avg_auroc double, chosen boolean")
    cand.write.mode("errorifexists").parquet(f"{out}/candidates")
    holdout = risk.holdout_validate(prep.train, 0.8, seed, reg_params, max_iters)
    areas = {model: {"auroc": auroc, "aupr": aupr}
             for model, auroc, aupr in _training_areas(prep, cv.model, holdout.model)}
    report = {"labels": prep.labels, "training_areas": areas,
              "chosen": cv.candidates[cv.chosen][:2]}
    spark.createDataFrame([(json.dumps(report),)], "value string").write.mode("errorifexists").text(
        f"{out}/report")
    return scores


def feature_auc_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of each feature used alone as a claim score."""
    train = _train(spark, tables_dir)
    return ev.feature_auc_screen(train, risk.feature_columns(train))


def feature_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing-coded (-1) values per feature and split."""
    train, test = _train(spark, tables_dir), _test(spark, tables_dir)
    return ev.missing_rates(train, test, risk.feature_columns(train))


def category_claim_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, claims and claim rate per level of every categorical feature."""
    train = _train(spark, tables_dir)
    cats = [c for c in risk.feature_columns(train) if c.endswith("_cat")]
    return ev.category_rates(train, cats)


def train_test_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each feature in training and test sets."""
    train, test = _train(spark, tables_dir), _test(spark, tables_dir)
    return ev.drift(train, test, risk.feature_columns(train))


def scaled_pca_claim_scores(spark: SparkSession, tables_dir: str, k: int = 30, folds: int = 5, seed: int = 42) -> DataFrame:
    """As ``cv_claim_scores``, with features standardized before the principal
    components, so that small-valued features count, too."""
    prep = _prepared(spark, tables_dir, k, standardize=True)
    return risk.score_probabilities(risk.cross_validate(prep.train, folds, seed).model, prep.test)


def held_out_claim_gains(spark: SparkSession, tables_dir: str, k: int = 30, folds: int = 5, seed: int = 42) -> DataFrame:
    """Claims found among the drivers with the highest scores, by tenths, for the
    plain (``cross_validated``) and the ``standardized`` model.  Each
    driver is scored by a model that was not fitted on them."""
    found = []
    for name, standardize in (("cross_validated", False), ("standardized", True)):
        train = _prepared(spark, tables_dir, k, standardize).train
        scored = risk.held_out_scores(train, risk.cross_validate(train, folds, seed), folds, seed)
        found.append(ev.gains(scored).select(F.lit(name).alias("model"), "*"))
    return found[0].unionByName(found[1])


def driver_feature_importance(spark: SparkSession, tables_dir: str, k: int = 30, folds: int = 5, seed: int = 42) -> DataFrame:
    """The weight of each raw feature in the tuned claim model: per unit of its
    stored value, and per standard deviation, by which features are ranked."""
    prep = _prepared(spark, tables_dir, k)
    weights = risk.feature_weights(prep, risk.cross_validate(prep.train, folds, seed).model)
    train = _train(spark, tables_dir)
    spread = train.agg(*[F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(c) for c, _ in weights]).first()
    rows = sorted(((c, w, w * spread[c]) for c, w in weights), key=lambda r: (-abs(r[2]), r[0]))
    return spark.createDataFrame([(*r, rank) for rank, r in enumerate(rows, 1)],
                                 "feature string, coefficient double, std_coefficient double, rank int")
