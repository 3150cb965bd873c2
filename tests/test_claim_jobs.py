"""The claim-model jobs on made-up drivers whose first feature tells most claims."""

import random

import pytest

from quarry.plans import risk


@pytest.fixture(scope="module")
def drivers(spark, tmp_path_factory):
    """The drivers to score are those to learn from, so that figures on training rows can be worked out from scores."""
    rng, folder = random.Random(4), str(tmp_path_factory.mktemp("drivers"))
    rows = []
    for i in range(400):
        claim = int(rng.random() < 0.3)
        rows.append((i, claim, round(rng.gauss(3 * claim, 1), 1), rng.randrange(3), rng.random()))
    train = spark.createDataFrame(rows, "id long, target int, ps_a double, ps_b_cat int, ps_c double")
    train.write.parquet(f"{folder}/driver_train.parquet")
    train.drop("target").write.parquet(f"{folder}/driver_test.parquet")
    return folder, {r[0]: r[1] for r in rows}


def areas(scores, claims):
    """The areas under the ROC and the precision-recall curve, by trapezoids between distinct scores."""
    total, positives = len(scores), sum(claims.values())
    roc = pr = false_rate = recall = 0.0
    precision, taken = None, []
    for score in sorted(set(scores.values()), reverse=True):
        taken += [claims[i] for i, s in scores.items() if s == score]
        new_recall, new_false = sum(taken) / positives, (len(taken) - sum(taken)) / (total - positives)
        new_precision = sum(taken) / len(taken)
        roc += (new_false - false_rate) * (new_recall + recall) / 2
        pr += (new_recall - recall) * (new_precision + (new_precision if precision is None else precision)) / 2
        recall, false_rate, precision = new_recall, new_false, new_precision
    return roc, pr


def test_every_candidate_is_measured_and_the_best_is_chosen(spark, drivers):
    rows = risk.cv_candidate_metrics(spark, drivers[0], k=3, folds=2).collect()
    assert {(r.reg_param, r.max_iter) for r in rows} == {(p, n) for p in (0.003, 0.1, 0.05, 0.01, 0.3, 0.5) for n in (5, 10)}
    best = max(r.avg_auroc for r in rows)
    assert len(rows) == 12 and 0.9 < best <= 1 and [r.avg_auroc for r in rows if r.chosen] == [best]


def test_areas_and_bands_agree_with_scores_and_predictions(spark, drivers):
    folder, claims = drivers
    predicted = {r.id: r.prediction for r in risk.holdout_claim_predictions(spark, folder, k=3).collect()}
    assert predicted.keys() == claims.keys() and set(predicted.values()) == {0.0, 1.0}
    assert sum(predicted[i] == claims[i] for i in claims) > 0.85 * len(claims)
    scores = {r.id: r.target for r in risk.cv_claim_scores(spark, folder, k=3, folds=2).collect()}
    found = {r.model: (r.auroc, r.aupr) for r in risk.training_curve_areas(spark, folder, k=3, folds=2).collect()}
    assert found == {"cross_validated": pytest.approx(areas(scores, claims)), "holdout": pytest.approx(areas(predicted, claims))}

    bands = {r.bin: (r.n, r.proportion) for r in risk.claim_score_bands(spark, folder, k=3, folds=2).collect()}
    limits = {"(0,0.03]": (0, 0.03), "(0.03,0.04]": (0.03, 0.04), "(0.04,0.05]": (0.04, 0.05), "(0.05,0.06]": (0.05, 0.06), "(0.06,1]": (0.06, 1)}
    counts = {name: sum(low < s <= high for s in scores.values()) for name, (low, high) in limits.items()}
    assert bands == {name: (n, pytest.approx(n / len(scores))) for name, n in counts.items()}
