import os
import random

import numpy as np
import pytest

from quarry.ml import ratings
from quarry.plans import reviews as plans
from quarry.session import latest_run

REVIEWS = "user_id string, business_id string, stars double"


def made_up_reviews(n=1500, users=60, businesses=40, seed=4):
    """Harsh and lenient users rate good and bad businesses; one business has a third of all ratings."""
    rng = random.Random(seed)
    mood = [rng.uniform(-1, 1) for _ in range(users)]
    worth = [rng.uniform(-1, 1) for _ in range(businesses)]
    rows = []
    for _ in range(n):
        u, b = rng.randrange(users), 0 if rng.random() < 1 / 3 else rng.randrange(businesses)
        rows.append((f"u{u}" if u else "", f"b{b}", float(round(3 + mood[u] + worth[b] + rng.gauss(0, 0.3), 1))))
    return rows


def dense_offsets(rows, penalty):
    """The minimum from the normal equations of all offsets at once."""
    users, businesses = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    place = {("u", u): i for i, u in enumerate(users)} | {("b", b): i + len(users) for i, b in enumerate(businesses)}
    mean = np.mean([r[2] for r in rows])
    design = np.zeros((len(rows), len(place)))
    for i, (u, b, _) in enumerate(rows):
        design[i, place["u", u]] = design[i, place["b", b]] = 1
    found = np.linalg.solve(design.T @ design + penalty * np.eye(len(place)), design.T @ (np.array([r[2] for r in rows]) - mean))
    return {b: mean + found[place["b", b]] for b in businesses}


@pytest.mark.parametrize("penalty", [0.5, 5.0])
def test_adjusted_ratings_equal_the_dense_solution(spark, penalty):
    rows = made_up_reviews()
    expected = dense_offsets(rows, penalty)
    found = {r.business_id: r for r in ratings.adjusted_ratings(spark.createDataFrame(rows, REVIEWS), penalty).collect()}
    assert found.keys() == expected.keys()
    for b, stars in expected.items():
        own = [r[2] for r in rows if r[1] == b]
        assert found[b].adjusted_stars == pytest.approx(stars, rel=1e-4)
        assert (found[b].n_reviews, found[b].avg_stars) == (len(own), pytest.approx(np.mean(own)))


def test_a_constant_on_all_stars_moves_adjusted_stars_by_as_much(spark):
    rows = made_up_reviews(200)
    first, second = ({r.business_id: r.adjusted_stars for r in ratings.adjusted_ratings(spark.createDataFrame(some, REVIEWS)).collect()}
                     for some in (rows, [(u, b, s + 10) for u, b, s in reversed(rows)]))
    assert all(second[b] == pytest.approx(first[b] + 10, abs=1e-4) for b in first)


def test_one_review_none_and_no_penalty(spark):
    one = spark.createDataFrame([("u", "b", 4.0)], REVIEWS)
    assert [tuple(r) for r in ratings.adjusted_ratings(one).collect()] == [("b", 1, 4.0, 4.0)]
    assert ratings.adjusted_ratings(one.limit(0)).count() == 0
    with pytest.raises(ValueError):
        ratings.rating_offsets(one, penalty=0)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_steps_do_not_broadcast_many_users(spark, monkeypatch):
    """Each step would send them through the driver again."""
    plans_of, keep = {}, ratings.stored
    monkeypatch.setattr(ratings, "stored", lambda df, purpose: plans_of.update({purpose: plan_of(df)}) or keep(df, purpose))
    pairs = spark.range(60_000).selectExpr("id user", "id % 7 business", "1L n", "double(1 + id % 5) total")
    offsets = ratings.rating_offsets(pairs)
    assert offsets.steps and offsets.users.count() == 60_000
    # Of the users' and the businesses' tables, only the latter are sent to all tasks.
    assert "SortMergeJoin [user" in plans_of["direction"] and "BroadcastHashJoin [user" not in plans_of["direction"]


def test_adjusted_ratings_from_a_text_file(spark, scratch):
    lines = ["r1^u1^b1^5", "r2^u2^b1^3.0", "r3^^b2^ 1 ", "r4^u1^b2^NA", "r5^u1"]
    with open(os.path.join(scratch, "review_lines.txt"), "w") as file:
        file.write("\n".join(lines))
    expected = dense_offsets([("u1", "b1", 5.0), ("u2", "b1", 3.0), ("", "b2", 1.0)], 5.0)
    rows = plans.adjusted_business_ratings(spark, scratch).collect()
    assert {r.business_id: r.adjusted_stars for r in rows} == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("block", [7, 20_000])
def test_recommendations_are_the_best_of_all_pairs(spark, block):
    rows = made_up_reviews()
    rated = ratings.number_ratings(spark.createDataFrame(rows, REVIEWS))
    errors = ratings.held_out_errors(rated.pairs, reg_params=(0.2, 2.0))
    assert all(r.rmse < 0.8 * r.rmse_of_mean for r in errors.collect())
    model = ratings.fit_ratings(rated.pairs, errors)
    found = ratings.recommendations(model, rated, 5, block).collect()
    users, businesses = {r.user_id: r.user for r in rated.users.collect()}, {r.business: r.business_id for r in rated.businesses.collect()}
    everything = model.predict(rated.users.select("user").crossJoin(rated.businesses.select("business"))).collect()
    seen = {(u, b) for u, b, _ in rows}
    for user_id, user in users.items():
        own = sorted((r for r in found if r.user_id == user_id), key=lambda r: r["rank"])
        open_ = sorted((r.predicted for r in everything if r.user == user and (user_id, businesses[r.business]) not in seen), reverse=True)
        assert [r["rank"] for r in own] == ([*range(1, min(5, len(open_)) + 1)] if user_id else [])
        assert [r.predicted_stars for r in own] == pytest.approx(open_[:5] if user_id else [])
        assert len({r.business_id for r in own}) == len(own) and not any((user_id, r.business_id) in seen for r in own)


def test_predictions_do_not_broadcast_many_factors(spark):
    table = lambda side, n: spark.range(n).selectExpr(f"id {side}", "id / 1e6 offset", "array(1D, 2D) factors")
    model = ratings.RatingModel(3.0, 0.0, 99.0, table("user", 60_000), table("business", 10))
    found = model.predict(spark.createDataFrame([(50_000, 5), (70_000, 5)], "user long, business long"))
    assert "BroadcastHashJoin [user" not in plan_of(found)
    assert {r.user: r.predicted for r in found.collect()} == {50_000: pytest.approx(8.050005), 70_000: pytest.approx(3.000005)}


def test_recommendation_job_keeps_model_and_error(spark, sf0001, scratch):
    rows = plans.business_recommendations(spark, sf0001, k=3, output_dir=scratch).collect()
    assert rows and {r["rank"] for r in rows} == {1, 2, 3}
    assert spark.read.parquet(latest_run(scratch, "error")).count() == len(ratings.REG_PARAMS)
    assert spark.read.parquet(latest_run(scratch, "model/users")).columns == ["user", "offset", "factors"]
