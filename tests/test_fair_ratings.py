"""Ratings corrected for their raters, against a direct solution of the whole system."""

from __future__ import annotations

import random

import numpy as np
import pytest

from plateful.operators.fair_levels import fair_levels
from plateful.plans.reviews import business_rating_summary, fair_business_ratings

SCHEMA = "user_id string, business_id string, rating double"


def _solved(rows, penalty):
    """Both sides' numbers from the normal equations."""
    users, items = (sorted({r[i] for r in rows}) for i in (0, 1))
    mean = np.mean([r[2] for r in rows])
    design = np.zeros((len(rows), len(users) + len(items)))
    for i, (user, item, _) in enumerate(rows):
        design[i, users.index(user)] = design[i, len(users) + items.index(item)] = 1
    x = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ np.array([r[2] - mean for r in rows]))
    return {item: mean + x[len(users) + i] for i, item in enumerate(items)}


def test_levels_solve_the_whole_system(spark):
    rng = random.Random(3)
    rows = [(f"u{int(rng.expovariate(0.1))}", f"b{int(rng.expovariate(0.2))}", float(rng.randint(1, 5))) for _ in range(600)]
    odd = [(None, "b1", 5.0), ("u1", None, 5.0), ("u1", "b1", None)]
    found = {r["business_id"]: r for r in fair_levels(spark.createDataFrame(rows + odd, SCHEMA), "user_id", "business_id", "rating").collect()}
    expected = _solved(rows, 5)
    assert {k: r["fair_rating"] for k, r in found.items()} == pytest.approx(expected, abs=1e-7)
    assert sum(r["n_ratings"] for r in found.values()) == len(rows)


def test_equal_ratings_and_no_ratings(spark):
    same = spark.createDataFrame([("u", "a", 4.0), ("u", "b", 4.0), ("v", "b", 4.0)], SCHEMA)
    assert [r["fair_rating"] for r in fair_levels(same, "user_id", "business_id", "rating").collect()] == pytest.approx([4.0, 4.0])
    assert fair_levels(same.where("false"), "user_id", "business_id", "rating").count() == 0


def test_every_rated_business_has_a_fair_rating(spark, sf0001):
    found = {r["business_id"]: r for r in fair_business_ratings(spark, sf0001).collect()}
    known = {r["business_id"]: r for r in business_rating_summary(spark, sf0001).where("n_reviews > 0").collect()}
    assert known.keys() <= found.keys()
    assert {k: found[k]["mean_rating"] for k in known} == pytest.approx({k: r["mean_rating"] for k, r in known.items()})
