"""Jobs that run a whole flow, and the files they write."""

from __future__ import annotations

import os

import pytest

from plateful.operators.itemsets import subset_pairs
from plateful.plans import baskets as B
from plateful.plans import recommender as RC
from plateful.plans import sentiment as S


def test_recommender_run_returns_both_lists(spark, sf001):
    rows = RC.recommender_job(spark, sf001, k=3).collect()
    ratings = RC.build_ratings(spark, sf001)
    users = {r["user"]: r["user_name"] for r in ratings.users.collect()}
    items = {r["item"]: r["business_name"] for r in ratings.items.collect()}
    lists: dict[tuple, list] = {}
    for r in rows:
        subjects, others = (users, items) if r["direction"] == "user_to_restaurant" else (items, users)
        assert r["subject_name"] == subjects[r["subject"]] and r["recommended_name"] == others[r["recommended"]]
        lists.setdefault((r["direction"], r["subject"]), []).append((r["rank"], r["score"]))
    assert {d for d, _ in lists} == {"user_to_restaurant", "restaurant_to_user"}
    for found in lists.values():
        found.sort()
        assert [rank for rank, _ in found] == [1, 2, 3]
        assert found[0][1] >= found[1][1] >= found[2][1]
    assert len({(r["model_rank"], r["model_reg"], r["test_rmse"]) for r in rows}) == 1 and rows[0]["test_rmse"] > 0


def test_sentiment_run_returns_weighted_terms(spark, sf001):
    rows = S.sentiment_job(spark, sf001).collect()
    for side, sign in (("negative", 1), ("positive", -1)):
        weights = [r["weight"] for r in sorted(rows, key=lambda r: r["rank"]) if r["side"] == side]
        assert len(weights) == 25 and weights == sorted(weights, key=lambda w: sign * w)
    assert rows[0]["n_test"] > 0 and rows[0]["n_train"] > rows[0]["n_test"] and 0.5 < rows[0]["weighted_f1"] <= 1


@pytest.mark.parametrize("export", [B.export_liked_baskets, B.basket_csv_export])
def test_basket_exports_refuse_an_existing_folder(spark, sf0001, scratch, export):
    with pytest.raises(Exception, match="(?i)exist"):
        export(spark, sf0001, scratch)
    assert os.listdir(scratch) == []
    target = os.path.join(scratch, "new")
    assert export(spark, sf0001, target).count() == spark.read.text(target).count() > 0


def test_subsets_of_a_large_set_come_in_small_rows(spark):
    items = [f"i{n:02d}" for n in range(20)]
    ends = [items[0], items[-1]]
    table = spark.createDataFrame([(items, 2), (ends, 3), (ends[:1], 4), (ends[1:], 5)], "items array<string>, n_baskets long")
    found = {(len(r["parent"]), tuple(r["child"]), r["child_count"]) for r in subset_pairs(table).collect()}
    assert found == {(20, tuple(ends), 3)} | {(k, (x,), n) for k in (2, 20) for x, n in zip(ends, (4, 5))}


def test_rules_mine_their_itemsets_once(spark, sf0001):
    plan = B.shard_basket_rules(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryTableScan" in plan
