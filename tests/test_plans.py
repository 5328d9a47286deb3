"""Physical plan shape of the batch jobs.

No Cartesian product or nested-loop join, no row-at-a-time Python, and no
window without a partition key unless it ranks an already bounded top-k.
Scans read only the columns a job uses.
"""

from __future__ import annotations

import re

import pytest

from plateful.plans import approx, baskets, recommender, reviews, text

JOBS = [
    reviews.scope_businesses, reviews.valid_reviews, reviews.latest_review_versions, reviews.review_quarantine,
    reviews.restaurant_reviews, reviews.null_profile, reviews.count_by_city, reviews.top_reviewed_cities,
    reviews.cleaning_funnel, reviews.dense_business_ids, reviews.dense_user_ids, reviews.orphan_reviews,
    reviews.duplicate_review_report, reviews.business_rating_summary, reviews.reviewer_activity,
    reviews.monthly_city_ratings, reviews.normalize_name, reviews.text_profile, reviews.clean_text,
    baskets.liked_baskets, baskets.basket_shard_scan, baskets.item_frequency, baskets.auto_min_support,
    baskets.itemset_support, baskets.basket_size_profile, baskets.shard_basket_rules, baskets.rules_for_item,
    baskets.basket_rules, baskets.basket_rule_lift, text.labelled_reviews, text.review_tokens,
    text.frequent_trigrams, text.tf_idf,
    recommender.review_ratings, recommender.train_test_split, recommender.cold_start_report,
    recommender.baseline_regression_metrics, recommender.user_top_rated,
    approx.approx_distinct_reviewers, approx.approx_text_length_quantiles, approx.approx_frequent_trigrams,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
SORT_KEY = re.compile(r"^\S+ (ASC|DESC) NULLS (FIRST|LAST)$")


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _unbounded_windows(plan: str) -> list[str]:
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        m = re.search(r"Window \[.*?windowspecdefinition\(([^,()]+(?:\([^()]*\))?[^,()]*)", line)
        if not m or "WindowGroupLimit" in line:
            continue
        first = m.group(1).strip()
        if SORT_KEY.match(first):
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "TakeOrderedAndProject" not in child and "Limit" not in child:
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__} plans a {word}"
    assert not _unbounded_windows(plan), f"{job.__name__} has a global window over unbounded input"


def test_scans_are_pruned(spark, sf0001):
    plan = reviews.normalize_name(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read == ["business_id:string,name:string"]
    df = reviews.scope_businesses(spark, sf0001)
    explained = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(categories), IsNotNull(city), StringContains(categories,Restaurants)" in explained


def test_same_answer_after_repartitioning(spark, sf0001):
    from plateful.operators.current import current_reviews
    from plateful.sources import tables

    rows = tables.reviews(spark, sf0001)
    a = sorted(current_reviews(rows).collect())
    b = sorted(current_reviews(rows.repartition(13, "user_id")).collect())
    assert a == b


def test_window_check_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy(F.col("id").desc())))
    assert _unbounded_windows(_plan(df))
    bounded = spark.range(100).orderBy("id").limit(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert not _unbounded_windows(_plan(bounded))


def test_narrow_current_versions_leave_text_out(spark):
    from datetime import datetime

    from plateful.operators.current import current_reviews

    schema = (
        "review_id string, user_id string, business_id string, stars string, date timestamp_ntz, text string, "
        "useful int, funny int, cool int, ingested_at timestamp_ntz"
    )
    at = datetime(2020, 1, 1, 5)
    plain = [("a", "u", "b", "4", at, "good food", 1, 0, 0, at), ("a", "u", "b", "4", at, "good food", 1, 0, 0, at)]
    tied = [("c", "u", "b", "2", at, "x" * 80 + "1", 1, 0, 0, at), ("c", "u", "b", "5", at, "x" * 80 + "2", 1, 0, 0, at)]
    cols = ["user_id", "business_id", "stars"]
    settled = current_reviews(spark.createDataFrame(plain, schema), cols)
    assert "text#" not in settled._jdf.queryExecution().executedPlan().toString()
    fetched = current_reviews(spark.createDataFrame(plain + tied, schema), cols)
    plan = fetched._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert {r["review_id"]: r["stars"] for r in fetched.collect()} == {"a": "4", "c": "5"}


def test_term_counts_are_made_once(spark, sf0001):
    """Both uses of the counts, for the vocabulary and for the weights, read the kept table."""
    plan = text.tf_idf(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "InMemoryRelation [review_id" in plan and "Aggregate [review_id" not in plan
