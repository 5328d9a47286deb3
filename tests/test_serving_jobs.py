"""Jobs on a stored recommender against plain computations from its tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateful.operators.best_matches import best_matches, unit_vector
from plateful.plans import recommender, serving


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    return serving.store_recommender(spark, sf001, str(tmp_path_factory.mktemp("recommender") / "model"))


def _factors(table):
    return {r["number"]: np.array(r["factors"], np.float64) for r in table.collect()}


def test_best_matches_across_blocks(spark):
    rng = np.random.default_rng(3)
    left = [(i, [float(x) for x in rng.integers(0, 3, 4)], [int(x) for x in rng.choice(40, rng.integers(0, 38), replace=False)]) for i in range(25)]
    right = [(i, [float(x) for x in rng.integers(0, 3, 4)]) for i in range(40)]
    left[0] = (0, left[0][1], list(range(40)))  # nothing is left for this one
    queries = spark.createDataFrame(left, "id int, vector array<double>, excluded array<int>")
    candidates = spark.createDataFrame(right, "id int, vector array<double>")
    wanted = set()
    for i, vector, excluded in left:
        scores = sorted((-float(np.dot(vector, v)), j) for j, v in right if j not in excluded)[:5]
        wanted |= {(i, j, -score, rank + 1) for rank, (score, j) in enumerate(scores)}
    for block_rows in (7, 1000):
        assert {tuple(r) for r in best_matches(queries, candidates, 5, block_rows).collect()} == wanted
    assert best_matches(queries, candidates.limit(0), 5).count() == best_matches(queries.limit(0), candidates, 5).count() == 0


def test_unit_vectors(spark):
    rows = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<float>").select(unit_vector("v").alias("u")).collect()
    assert [r["u"] for r in rows] == [[0.6, 0.8], None]


def test_exported_factors_give_the_holdout_predictions(spark, sf001, stored):
    exported = serving.als_factor_export(spark, sf001, stored.path)
    assert exported.groupBy("side").count().count() == 2
    users, items = _factors(exported.where("side = 'user'")), _factors(exported.where("side = 'item'"))
    train = stored.train.select("user", "item").collect()
    assert set(users) == {r["user"] for r in train} and set(items) == {r["item"] for r in train}
    predictions = recommender.als_holdout_predictions(spark, sf001).collect()
    assert predictions
    for r in predictions:
        assert r["prediction"] == pytest.approx(users[r["user"]] @ items[r["item"]], rel=1e-4)
    named = {r["business_id"]: r["name"] for r in spark.read.parquet(f"{sf001}/businesses.parquet").collect()}
    assert all(named[r["source_id"]] == r["name"] for r in stored.items.collect())


def test_similar_restaurants_match_all_cosines(spark, sf001, stored):
    factors = {i: v / np.linalg.norm(v) for i, v in _factors(stored.items).items() if v.any()}
    found = defaultdict(dict)
    for r in serving.similar_restaurants(spark, sf001, model_dir=stored.path).collect():
        found[r["item"]][r["rank"]] = r
    assert set(found) == set(factors)
    for item, rows in found.items():
        best = sorted((float(v @ factors[item]) for other, v in factors.items() if other != item), reverse=True)[:10]
        assert [rows[i + 1]["similarity"] for i in range(len(rows))] == pytest.approx(best, abs=1e-9)
        assert item not in {r["similar_item"] for r in rows.values()} and len({r["similar_item"] for r in rows.values()}) == len(best)


def test_chosen_subjects_get_the_rows_of_the_full_lists(spark, sf001, stored):
    chosen = serving.recommend_chosen_subjects(spark, sf001, model_dir=stored.path).collect()
    for side, other, all_lists, factors in (
        ("user", "item", stored.model.recommendForAllUsers(10), stored.model.itemFactors),
        ("item", "user", stored.model.recommendForAllItems(10), stored.model.userFactors),
    ):
        full = recommender.ranked_recommendations(all_lists, factors, side, other, 10).collect()
        full = {(r[side], r["rank"]): (r[other], round(r["score"], 4)) for r in full}
        counts = Counter(r[side] for r in stored.train.collect())
        active = {n for n, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]}
        mine = {(r["subject"], r["rank"]): (r["recommended"], round(r["score"], 4)) for r in chosen if r["side"] == side}
        assert mine == {key: row for key, row in full.items() if key[0] in active}
    some = serving.recommend_chosen_subjects(spark, sf001, users=[10**6], items=[], model_dir=stored.path)
    assert some.count() == 0


def test_ranking_quality_matches_plain_lists(spark, sf001, stored):
    users, items = _factors(stored.users), _factors(stored.items)
    rated, liked, popular = defaultdict(set), defaultdict(set), Counter()
    for r in stored.ratings.collect():
        if r["bucket"] < 80:
            rated[r["user"]].add(r["item"])
            popular[r["item"]] += 1
        elif r["rating"] in (3, 4, 5):
            liked[r["user"]].add(r["item"])
    totals = []
    for user, found in liked.items():
        relevant = {i for i in found if i in items} - rated[user]
        if user not in users or not relevant:
            continue
        row = []
        for score in (lambda i: users[user] @ items[i], lambda i: popular[i]):
            best = sorted(set(items) - rated[user], key=lambda i: (-round(float(score(i)), 10), i))[:10]
            hits = [rank for rank, i in enumerate(best, 1) if i in relevant]
            ideal = sum(1 / math.log2(rank + 1) for rank in range(1, min(10, len(relevant)) + 1))
            row += [len(hits) / 10, len(hits) / len(relevant), sum(1 / math.log2(rank + 1) for rank in hits) / ideal]
        totals.append(row)
    quality = serving.recommendation_ranking_quality(spark, sf001, model_dir=stored.path).first()
    assert quality["n_users"] == len(totals) > 0
    assert list(quality)[1:] == pytest.approx([float(x) for x in np.mean(totals, axis=0)])


def test_a_stored_model_is_not_overwritten(spark, sf001, stored):
    with pytest.raises(Exception, match="(?i)exists"):
        serving.store_recommender(spark, sf001, stored.path)
    assert stored.ratings.where(F.col("bucket").isNull()).count() == 0


def test_refresh_keeps_the_better_model(spark, sf0001, scratch):
    rows = {r["model"]: r for r in serving.recommender_refresh(spark, sf0001, out_dir=f"{scratch}/model").collect()}
    held_out = recommender.als_holdout_predictions(spark, sf0001).collect()
    rmse = (sum((r["rating"] - r["prediction"]) ** 2 for r in held_out) / len(held_out)) ** 0.5
    assert rows["stored"]["rmse"] == pytest.approx(rmse, abs=1e-4)
    assert {r["n_scored"] for r in rows.values()} == {len(held_out)}
    assert rows["refitted"]["n_train"] > rows["stored"]["n_train"]
    best = min(rows.values(), key=lambda r: r["rmse"])
    assert best["chosen"] and sum(r["chosen"] for r in rows.values()) == 1
    kept = serving.StoredRecommender(spark, f"{scratch}/model")
    assert kept.train.count() == best["n_train"]
    assert kept.model.transform(kept.train).count() == best["n_train"]
    assert kept.items.count() == kept.train.select("item").distinct().count()
