"""Score evaluation and feature screening as grouped DataFrame jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.scores import DEFAULT_BREAKS, band_labels, score_band
from quarry.operators.common import row_numbers


def class_counts(train: DataFrame, column: str = "target") -> DataFrame:
    """Rows per non-null class value."""
    return (train.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def score_distribution(spark: SparkSession, scores: DataFrame, column: str,
                       breaks: Sequence[float] = DEFAULT_BREAKS) -> DataFrame:
    """Count and share per right-closed band, empty bands included.

    Shares are over banded scores only (0 when none is banded); the total
    is a scalar subquery over the per-band counts.
    """
    labels = band_labels(breaks)
    bands = spark.createDataFrame([(i, b) for i, b in enumerate(labels)], "band_order int, bin string")
    counts = (scores.select(score_band(column, breaks).alias("bin"))
              .filter(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    # counts has at most one row per band, so its broadcast size is bounded.
    joined = (bands.join(F.broadcast(counts), "bin", "left")
              .withColumn("n", F.coalesce("n", F.lit(0).cast("long"))))
    return (joined.withColumn("proportion", F.coalesce(F.try_divide(F.col("n"), total), F.lit(0.0)))
            .orderBy("band_order").select("bin", "n", "proportion"))


def _unpivot(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """One row per (feature, row): ``feature, value, label``."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]))
    return df.select(F.col(label).alias("label"), stacked.alias("s")).select(
        "s.feature", "s.value", "label")


def curve_areas(scored: DataFrame, group_cols: Sequence[str], score: str = "score",
                label: str = "label", blocks: int = 64) -> DataFrame:
    """Unbinned ROC and precision-recall areas per group, fully distributed.

    Points sit at each distinct score from high to low; the ROC curve starts
    at (0, 0) and the PR curve at recall 0 with the precision of the highest
    score; areas are trapezoids.  Label 1 is positive, any other label
    negative; rows with a NULL label or score are left out.  NULL when a
    group lacks positives or negatives.

    Cumulative counts need an ordered scan per group.  Instead of one task
    per group, the distinct scores of each group are cut into ``blocks``
    ranges at approximate quantiles: each block is summed in parallel, block
    offsets come from a running sum over the small block table, and each
    block is then scanned on its own.  The trapezoid of a point needs only
    its own counts and the cumulative counts before it, so no lag crosses
    a block boundary.
    """
    g = list(group_cols)
    points = scored.groupBy(*g, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("p"),
        F.count_if(F.col(label) != 1).alias("n"),
    ).filter(F.col("score").isNotNull())
    bounds = points.groupBy(*g).agg(
        F.array_distinct(F.percentile_approx("score", [i / blocks for i in range(1, blocks)], 10_000))
        .alias("bounds"))
    blocked = points.join(bounds, g).withColumn(
        "block", F.size(F.filter("bounds", lambda b: b < F.col("score")))).drop("bounds")
    per_block = blocked.groupBy(*g, "block").agg(F.sum("p").alias("bp"), F.sum("n").alias("bn"))
    before = Window.partitionBy(*g).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_block.select(
        *g, "block",
        F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("op"),
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("on"),
        F.sum("bp").over(whole).alias("tot_p"),
        F.sum("bn").over(whole).alias("tot_n"),
    )
    within = Window.partitionBy(*g, "block").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = blocked.join(offsets, [*g, "block"]).select(
        *g, "p", "n", "tot_p", "tot_n",
        (F.col("op") + F.sum("p").over(within)).alias("tp"),
        (F.col("on") + F.sum("n").over(within)).alias("fp"),
    )
    tp0 = F.col("tp") - F.col("p")
    fp0 = F.col("fp") - F.col("n")
    prec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    prec0 = F.when(tp0 + fp0 > 0, F.try_divide(tp0, tp0 + fp0)).otherwise(prec)
    roc = F.try_divide(F.col("n"), F.col("tot_n")) * F.try_divide(F.col("tp") + tp0, F.col("tot_p")) / 2
    pr = F.try_divide(F.col("p"), F.col("tot_p")) * (prec + prec0) / 2
    return cum.groupBy(*g).agg(
        F.when((F.first("tot_p") > 0) & (F.first("tot_n") > 0), F.sum(roc)).alias("auroc"),
        F.when(F.first("tot_p") > 0, F.sum(pr)).alias("aupr"),
    )


def feature_auc_screen(train: DataFrame, cols: Sequence[str], label: str = "target") -> DataFrame:
    """ROC area of each feature used alone as a score; ties share a point."""
    long = _unpivot(train, cols, label).withColumnRenamed("value", "score")
    labelled = long.withColumn("label", (F.col("label") == 1).cast("int"))
    return curve_areas(labelled, ["feature"]).select("feature", "auroc")


def missing_rates(train: DataFrame, test: DataFrame, cols: Sequence[str], missing: float = -1) -> DataFrame:
    """Share of missing-coded values per feature and split."""
    def one(df, split):
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), (F.col(c) == missing).alias("m")) for c in cols]))
            .alias("s"))
        return long.groupBy(F.col("s.feature").alias("feature")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if("s.m").alias("n_missing")
        ).withColumn("split", F.lit(split))
    both = one(train, "train").unionByName(one(test, "test"))
    return both.select("feature", "split", "n_rows", "n_missing",
                       (F.col("n_missing") / F.col("n_rows")).alias("missing_rate"))


def category_rates(train: DataFrame, cols: Sequence[str], label: str = "target") -> DataFrame:
    """Rows, claims and claim rate per level of each categorical feature."""
    long = train.select(F.col(label).alias("y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("level")) for c in cols]))
        .alias("s"))
    return (long.groupBy("s.feature", "s.level").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("y") == 1).alias("n_claims"))
        .withColumn("claim_rate", F.col("n_claims") / F.col("n_rows")))


def drift(train: DataFrame, test: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation per feature in both sets."""
    def stats(df, suffix):
        long = _unpivot(df.withColumn("_l", F.lit(0)), cols, "_l")
        return long.groupBy("feature").agg(
            F.avg("value").alias(f"mean_{suffix}"), F.stddev_samp("value").alias(f"std_{suffix}"))
    joined = stats(train, "train").join(stats(test, "test"), "feature", "full")
    return joined.select("feature", "mean_train", "mean_test", "std_train", "std_test",
                         (F.col("mean_test") - F.col("mean_train")).alias("mean_diff"))


def _whole(scored: DataFrame) -> DataFrame:
    return scored.withColumn("_all", F.lit(0))


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row, ``auroc``: the unbinned ROC area of all scored rows."""
    return curve_areas(_whole(scored), ["_all"], score, label).select("auroc")


def area_under_pr(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row, ``aupr``: the unbinned precision-recall area of all scored rows."""
    return curve_areas(_whole(scored), ["_all"], score, label).select("aupr")


def gains(scored: DataFrame, parts: int = 10) -> DataFrame:
    """Rows (``id``, ``label``, ``score``) in equal parts by falling score, ties by id.

    Per ``tenth`` (or other part): ``n_rows``, ``n_claims`` (rows with label 1), ``mean_score`` and
    ``claim_share``, the claims in this and all higher parts over all claims;
    null without any."""
    rows = row_numbers(scored.select("id", "label", "score"), "place", F.desc("score"), F.asc("id"))
    part = (1 + F.floor(F.lit(parts) * F.col("place") / F.lit(max(1, rows.count())))).cast("int")
    claims = rows.groupBy(part.alias("tenth")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_claims"), F.avg("score").alias("mean_score"))
    so_far = F.sum("n_claims").over(Window.orderBy("tenth"))  # over one row per part
    return claims.withColumn("claim_share", F.try_divide(so_far, F.sum("n_claims").over(Window.partitionBy())))
