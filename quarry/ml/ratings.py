"""Fair business ratings and recommendations from who rated what.

``rating_offsets`` splits ratings into a mean, an offset for each user (lenient
or harsh) and one for each business, by regularized least squares.
``RatingModel`` adds factors for what the offsets leave unexplained, and ranks
businesses for every user.

Users and businesses are numbered once; then each step works on narrow rows, and
all reviews of a business by one user are a single row.  Only sums over whole
tables come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.common import row_numbers
from quarry.session import stored

#: The most users or businesses whose numbers are sent to all tasks; more are joined by a shuffle.  Every search step sends
#: them again through the driver, so the limit keeps all steps together well below its memory.
BROADCAST = 50_000
#: Regularization of a model that predicts: for its offsets, and the strengths to choose from for its factors.
PENALTY = 20.0
REG_PARAMS = (0.1, 0.5, 2.0)
#: Businesses that every user is compared with at a time.
BLOCK = 20_000


def _to_join(table: DataFrame) -> DataFrame:
    """``table`` of users or businesses, marked for a broadcast join if it is small and for a shuffle join otherwise."""
    return F.broadcast(table) if table.limit(BROADCAST + 1).count() <= BROADCAST else table.hint("merge")


@dataclass
class Ratings:
    """``users`` (``user_id``, ``user``), ``businesses`` (``business_id``,
    ``business``) and ``pairs``: number ``n`` and ``total`` of the stars that a user gave a business."""

    users: DataFrame
    businesses: DataFrame
    pairs: DataFrame


def number_ratings(reviews: DataFrame) -> Ratings:
    """``reviews`` has ``user_id``, ``business_id`` and ``stars``."""
    sums = stored(reviews.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total")), "rating-sums")
    users, businesses = (stored(row_numbers(sums.select(f"{side}_id").distinct(), side), side)
                         for side in ("user", "business"))
    pairs = sums.join(_to_join(users), "user_id").join(_to_join(businesses), "business_id").select("user", "business", "n", "total")
    return Ratings(users, businesses, stored(pairs, "rating-pairs"))


@dataclass
class Offsets:
    """A rating is about ``mean`` plus the offsets of its ``users`` and ``businesses`` rows."""

    mean: float
    users: DataFrame
    businesses: DataFrame
    steps: int


def rating_offsets(pairs: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5, max_steps: int = 200) -> Offsets:
    """The offsets that minimize the squared errors of all ratings plus
    ``penalty`` times the squares of all offsets.

    Given the businesses' offsets, each user's follows, so only the former are
    searched, by preconditioned conjugate gradients.  Each row of that system
    exceeds the sum of its other entries by at least ``penalty``, so no
    offset is further from the minimum than the largest residual divided by
    ``penalty``; the search ends when that is below ``tolerance``.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive, or the minimum is not unique")
    sums = pairs.agg(F.sum("total"), F.sum("n")).first()
    mean = (sums[0] or 0.0) / (sums[1] or 1)
    users = stored(pairs.groupBy("user").agg((F.sum("n") + penalty).alias("weight"),
                                             F.sum(F.col("total") - mean * F.col("n")).alias("excess")), "user-sums")
    links = stored(pairs.join(_to_join(users.select("user", "weight")), "user").select("user", "business", "n", "weight"), "weighted-pairs")

    # The tables to join differ in every step, but not in size.
    user_join, business_join = ("merge" if n > BROADCAST else "broadcast"
                                for n in (users.count(), pairs.select("business").distinct().count()))

    def through_users(per_user: DataFrame) -> DataFrame:
        """What each business gets from the ``share`` of its users."""
        return links.join(per_user.hint(user_join), "user").groupBy("business").agg(F.sum(F.col("n") * F.col("share")).alias("back"))

    def users_of(per_business: DataFrame) -> DataFrame:
        """What each user gets from the direction ``p`` of the businesses."""
        return links.join(per_business.hint(business_join), "business").groupBy("user").agg(
            (F.sum(F.col("n") * F.col("p")) / F.first("weight")).alias("share"))

    start = pairs.groupBy("business").agg((F.sum("n") + penalty).alias("weight"),
                                          F.sum(F.col("total") - mean * F.col("n")).alias("excess"))
    residual = F.col("excess") - F.col("back")
    state = stored(start.join(through_users(users.select("user", (F.col("excess") / F.col("weight")).alias("share"))).hint(business_join), "business").select(
        "business", "weight", F.lit(0.0).alias("x"), residual.alias("r"), (residual / F.col("weight")).alias("p")), "offsets")
    measure = [F.sum(F.col("r") * F.col("r") / F.col("weight")), F.max(F.abs("r"))]
    energy, largest = state.agg(*measure).first()
    steps = 0
    while largest is not None and largest > tolerance * penalty:
        if steps == max_steps:
            raise RuntimeError(f"offsets still change by up to {largest / penalty:g} after {steps} steps")
        moved = stored(state.join(through_users(users_of(state.select("business", "p"))).hint(business_join), "business").withColumn(
            "q", F.col("weight") * F.col("p") - F.col("back")).drop("back"), "direction")
        length = energy / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = moved.withColumns({"x": F.col("x") + length * F.col("p"), "r": F.col("r") - length * F.col("q")})
        last = energy
        energy, largest = moved.agg(*measure).first()
        state = moved.withColumn("p", F.col("r") / F.col("weight") + energy / last * F.col("p")).drop("q")
        steps += 1
    offsets = stored(state.select("business", F.col("x").alias("offset")), "business-offsets")
    shares = users_of(offsets.select("business", F.col("offset").alias("p")))
    return Offsets(mean, stored(users.join(shares.hint(user_join), "user").select(
        "user", (F.col("excess") / F.col("weight") - F.col("share")).alias("offset")), "user-offsets"), offsets, steps)


def adjusted_ratings(reviews: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Per reviewed business: ``n_reviews``, the plain mean ``avg_stars`` and
    ``adjusted_stars``: what it would get from an average reviewer, drawn to
    the mean of all ratings where reviews are few."""
    ratings = number_ratings(reviews)
    offsets = rating_offsets(ratings.pairs, penalty)
    plain = ratings.pairs.groupBy("business").agg(F.sum("n").alias("n_reviews"), (F.sum("total") / F.sum("n")).alias("avg_stars"))
    return ratings.businesses.join(plain, "business").join(offsets.businesses, "business").select(
        "business_id", "n_reviews", "avg_stars", (F.lit(offsets.mean) + F.col("offset")).alias("adjusted_stars"))


@dataclass
class RatingModel:
    """Offsets and factors of ``users`` and ``businesses`` (``offset``,
    ``factors``); predictions lie between ``lowest`` and ``highest``."""

    mean: float
    lowest: float
    highest: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` of ``user`` and ``business`` with ``predicted``.  A user or
        business without ratings to learn from counts as an average one."""
        known = pairs
        for side, table in (("user", self.users), ("business", self.businesses)):
            known = known.join(_to_join(table.select(
                side, F.col("offset").alias(f"{side}_offset"), F.col("factors").alias(f"{side}_factors"))), side, "left")
        product = F.aggregate(F.zip_with("user_factors", "business_factors", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        predicted = self.mean + sum(F.coalesce(c, F.lit(0.0)) for c in (F.col("user_offset"), F.col("business_offset"), product))
        return known.select(*pairs.columns, self._within(predicted).alias("predicted"))

    def _within(self, stars):
        return F.greatest(F.lit(self.lowest), F.least(F.lit(self.highest), stars))

    def write(self, path: str) -> None:
        self.users.write.parquet(f"{path}/users")
        self.businesses.write.parquet(f"{path}/businesses")


def fit_factors(pairs: DataFrame, offsets: Offsets, reg_param: float, rank: int = 8, seed: int = 42) -> RatingModel:
    """Learn ``rank`` factors from what the offsets leave unexplained."""
    stars = F.col("total") / F.col("n")
    left = stored(pairs.join(_to_join(offsets.users.withColumnRenamed("offset", "u")), "user")
                  .join(_to_join(offsets.businesses.withColumnRenamed("offset", "b")), "business")
                  .select(F.col("user").cast("int"), F.col("business").cast("int"), stars.alias("stars"),
                          (stars - offsets.mean - F.col("u") - F.col("b")).cast("float").alias("left")), "residuals")
    lowest, highest = left.agg(F.min("stars"), F.max("stars")).first()
    als = ALS(userCol="user", itemCol="business", ratingCol="left", rank=rank, regParam=reg_param, maxIter=8, seed=seed).fit(left)

    def with_factors(side: str, table: DataFrame, factors: DataFrame) -> DataFrame:
        learned = factors.select(F.col("id").cast("long").alias(side), F.col("features").cast("array<double>").alias("factors"))
        return stored(table.join(learned, side), f"{side}-factors")

    return RatingModel(offsets.mean, lowest, highest, with_factors("user", offsets.users, als.userFactors),
                       with_factors("business", offsets.businesses, als.itemFactors))


def held_out_errors(pairs: DataFrame, reg_params=REG_PARAMS, share: float = 0.1, penalty: float = PENALTY, seed: int = 42) -> DataFrame:
    """For each of ``reg_params`` the root mean squared error ``rmse`` on a random
    ``share`` of the rated pairs, of a model learned from the others, and
    that of always predicting their mean."""
    part = F.pmod(F.xxhash64("user", "business", F.lit(seed)), F.lit(1000)) < 1000 * share
    offsets = rating_offsets(pairs.where(~part), penalty, tolerance=1e-3)
    checked = pairs.where(part).withColumn("stars", F.col("total") / F.col("n"))
    error = lambda p: F.sqrt(F.sum(F.col("n") * F.pow(F.col("stars") - p, 2)) / F.sum("n"))
    errors = [fit_factors(pairs.where(~part), offsets, reg_param, seed=seed).predict(checked).agg(
        F.lit(float(reg_param)).alias("reg_param"), F.sum("n").alias("n_ratings"), error(F.col("predicted")).alias("rmse"),
        error(F.lit(offsets.mean)).alias("rmse_of_mean")) for reg_param in reg_params]
    return stored(reduce(DataFrame.unionByName, errors), "held-out-errors")


def fit_ratings(pairs: DataFrame, errors: DataFrame, penalty: float = PENALTY, seed: int = 42) -> RatingModel:
    """Learn from all ratings, with the regularization that has the lowest of ``errors``."""
    best = errors.orderBy(F.asc_nulls_last("rmse"), F.desc("reg_param")).first()
    return fit_factors(pairs, rating_offsets(pairs, penalty, tolerance=1e-3), best["reg_param"], seed=seed)


def recommend(model: RatingModel, pairs: DataFrame, users: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """For each of ``users`` (``user``) the ``k`` businesses with the highest
    predictions among those they have not rated in ``pairs``, as ``best``: an
    array of ``score`` and ``business``, highest first.

    Businesses come in blocks, those that could reach the highest predictions
    for anyone first.  A user is done when no later block can beat their ``k``
    best, so most users meet few blocks, and no table of all pairs exists.
    """
    size = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda s, x: s + x * x))
    reach = model.users.agg(F.max(size("factors"))).first()[0] or 0.0
    ranked = stored(model.businesses.withColumn("bound", F.col("offset") + reach * size("factors"))
                    .orderBy(F.desc("bound"), "business"), "ranked-businesses")
    best = "array<struct<score:double,business:bigint>>"
    waiting = stored(users.join(model.users, "user").select("user", "offset", "factors", F.array().cast(best).alias("best")), "waiting-users")
    done, last = None, None
    while not waiting.isEmpty():
        later = ranked if last is None else ranked.where(
            (F.col("bound") < last[0]) | ((F.col("bound") == last[0]) & (F.col("business") > last[1])))
        some = later.orderBy(F.desc("bound"), "business").limit(block + 1).toPandas()
        following = some["bound"][block] if len(some) > block else -np.inf
        some = some[:block]
        if some.empty:
            break
        last = float(some["bound"].iloc[-1]), int(some["business"].iloc[-1])
        places = pairs.sparkSession.createDataFrame(pd.DataFrame({"business": some["business"], "place": range(len(some))}))
        rated = pairs.join(F.broadcast(places), "business").groupBy("user").agg(F.collect_set(F.col("place").cast("int")).alias("rated"))
        shared = pairs.sparkSession.sparkContext.broadcast(
            (some["business"].to_numpy(), some["offset"].to_numpy(), np.stack(some["factors"].to_numpy()).T))

        def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            business, offset, factors = shared.value
            for whole in batches:
                for at in range(0, len(whole), 100):
                    batch = whole.iloc[at:at + 100]
                    scores = np.stack(batch["factors"].to_numpy()) @ factors + offset
                    found = []
                    for row, mine, so_far in zip(scores, batch["rated"], batch["best"]):
                        if mine is not None:
                            row[mine] = -np.inf
                        top = np.argpartition(-row, k - 1)[:k] if k < len(row) else np.arange(len(row))
                        new = [(row[i], business[i]) for i in top if row[i] > -np.inf]
                        found.append(sorted([*((b["score"], b["business"]) for b in so_far), *new], key=lambda b: (-b[0], b[1]))[:k])
                    yield pd.DataFrame({"user": batch["user"], "offset": batch["offset"], "factors": batch["factors"],
                                        "best": [[{"score": float(s), "business": int(b)} for s, b in f] for f in found]})

        met = stored(waiting.join(rated, "user", "left").mapInPandas(
            meet, f"user long, offset double, factors array<double>, best {best}"), "met-users")
        final = (F.size("best") == k) & (F.element_at("best", -1)["score"] >= float(following)) | F.lit(following == -np.inf)
        ready = met.where(final).select("user", "offset", "best")
        done = ready if done is None else done.unionByName(ready)
        waiting = met.where(~final)
    return done if done is not None else waiting.select("user", "offset", "best")


def recommendations(model: RatingModel, ratings: Ratings, k: int = 10, block: int = BLOCK) -> DataFrame:
    """``user_id``, ``rank``, ``business_id`` and ``predicted_stars`` for every
    user with a rating but the empty id, which stands for unknown people."""
    known = ratings.users.where("user_id <> ''")
    best = recommend(model, ratings.pairs, known.select("user"), k, block)
    rows = best.select("user", "offset", F.posexplode("best").alias("place", "found")).select(
        "user", (F.col("place") + 1).alias("rank"), F.col("found.business").alias("business"),
        model._within(F.lit(model.mean) + F.col("offset") + F.col("found.score")).alias("predicted_stars"))
    return rows.join(known, "user").join(_to_join(ratings.businesses), "business").select(
        "user_id", "rank", "business_id", "predicted_stars")
