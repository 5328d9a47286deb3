"""Recommender jobs: exact parts against DuckDB, model parts by property."""

from __future__ import annotations

import math

import pytest

from plateful.plans import recommender as RC
from tests.oracle import assert_same_rows

CASES = [
    (RC.review_ratings, RC.REVIEW_RATINGS_SQL),
    (RC.train_test_split, RC.TRAIN_TEST_SPLIT_SQL),
    (RC.baseline_regression_metrics, RC.BASELINE_REGRESSION_METRICS_SQL),
    (RC.cold_start_report, RC.COLD_START_REPORT_SQL),
    (RC.user_top_rated, RC.USER_TOP_RATED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_holdout_predictions_cover_exactly_the_warm_test_rows(spark, sf001):
    preds = RC.als_holdout_predictions(spark, sf001).collect()
    split = {r["review_id"]: r["split"] for r in RC.train_test_split(spark, sf001).collect()}
    cold = {r["review_id"] for r in RC.cold_start_report(spark, sf001).collect()}
    test_ids = {k for k, v in split.items() if v == "test"}
    assert {r["review_id"] for r in preds} == test_ids - cold
    assert all(math.isfinite(r["prediction"]) and r["prediction"] >= 0 for r in preds)


def test_metrics_agree_with_predictions(spark, sf001):
    preds = RC.als_holdout_predictions(spark, sf001).collect()
    m = RC.als_metrics(spark, sf001).first()
    n = len(preds)
    sse = sum((r["rating"] - r["prediction"]) ** 2 for r in preds)
    mean = sum(r["rating"] for r in preds) / n
    sst = sum((r["rating"] - mean) ** 2 for r in preds)
    assert m["n_scored"] == n
    assert m["rmse"] == pytest.approx(math.sqrt(sse / n), rel=1e-6)
    assert m["r2"] == pytest.approx(1 - sse / sst, rel=1e-6)
    assert m["baseline_rmse"] > 0


def test_recommendations_are_ranked_and_complete(spark, sf001):
    recs = RC.recommend_items(spark, sf001, k=10).collect()
    train_items = {
        r["item"] for r in RC.with_split(RC.review_ratings(spark, sf001)).where("bucket < 80").select("item").collect()
    }
    by_user: dict[int, list] = {}
    for r in recs:
        by_user.setdefault(r["user"], []).append(r)
    assert by_user
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(10, len(train_items))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        assert all(r["score"] >= 0 and r["item"] in train_items for r in rows)


def test_grid_search_marks_its_lowest_rmse(spark, sf001):
    rows = RC.als_grid_search(spark, sf001).collect()
    assert len(rows) == 6
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    assert best[0]["validation_rmse"] == min(r["validation_rmse"] for r in rows)
