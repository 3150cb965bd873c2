import pytest
from pyspark.sql import functions as F

from quarry.ml.risk import curve_areas_spark
from quarry.operators.evaluation import curve_areas, score_distribution


def _scored(spark, rows):
    return spark.createDataFrame([("g", float(s), float(l)) for s, l in rows], "g string, score double, label double")


@pytest.mark.parametrize("rows,roc,pr", [
    ([(.9, 1), (.8, 0), (.7, 1), (.1, 0)], 0.75, 0.791667),
    ([(.5, 1), (.5, 0), (.5, 0), (.5, 0)], 0.5, 0.25),
])
def test_curve_areas_hand_cases(spark, rows, roc, pr):
    got = curve_areas(_scored(spark, rows), ["g"]).first()
    assert got.auroc == pytest.approx(roc, abs=1e-6)
    assert got.aupr == pytest.approx(pr, abs=1e-6)


def test_curve_areas_match_spark_evaluator_across_blocks(spark):
    df = spark.range(3000).select(
        F.lit("g").alias("g"),
        (F.floor(F.rand(7) * 400) / 400).alias("score"),
        (F.rand(11) < 0.3 + 0.4 * F.rand(3)).cast("double").alias("label"))
    ours = curve_areas(df, ["g"], blocks=16).first()
    roc, pr = curve_areas_spark(df, "score", "label")
    assert ours.auroc == pytest.approx(roc, rel=1e-9)
    assert ours.aupr == pytest.approx(pr, rel=1e-9)


def test_curve_areas_null_without_one_class(spark):
    got = curve_areas(_scored(spark, [(.3, 0), (.2, 0)]), ["g"]).first()
    assert got.auroc is None


def test_score_bands_are_right_closed(spark):
    scores = spark.createDataFrame([(0.0,), (0.03,), (0.035,), (0.04,), (1.0,), (1.5,), (None,)], "s double")
    got = [(r.bin, r.n, r.proportion) for r in score_distribution(spark, scores, "s").collect()]
    assert [g[0] for g in got] == ["(0,0.03]", "(0.03,0.04]", "(0.04,0.05]", "(0.05,0.06]", "(0.06,1]"]
    assert [g[1] for g in got] == [1, 2, 0, 0, 1]
    assert [g[2] for g in got] == pytest.approx([0.25, 0.5, 0, 0, 0.25])


def test_named_areas_match_the_hand_case(spark):
    from quarry.operators.evaluation import area_under_pr, area_under_roc

    df = spark.createDataFrame([(.9, 1.0), (.8, 0.0), (.7, 1.0), (.1, 0.0)], "score double, label double")
    assert area_under_roc(df).first().auroc == pytest.approx(0.75)
    assert area_under_pr(df).first().aupr == pytest.approx(0.791667, abs=1e-6)


def test_curve_areas_leave_out_missing_labels_and_scores(spark):
    rows = [("g", .9, 1.0), ("g", .8, 0.0), ("g", .7, 1.0), ("g", .1, 0.0), ("g", .95, None), ("g", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    got = curve_areas(df, ["g"]).first()
    assert got.auroc == pytest.approx(0.75) and got.aupr == pytest.approx(0.791667, abs=1e-6)
