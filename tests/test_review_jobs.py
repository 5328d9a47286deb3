"""Review-table jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from plateful.plans import reviews as R
from tests.oracle import assert_same_rows

CASES = [
    (R.scope_businesses, R.SCOPE_BUSINESSES_SQL),
    (R.valid_reviews, R.VALID_REVIEWS_SQL),
    (R.latest_review_versions, R.LATEST_REVIEW_VERSIONS_SQL),
    (R.review_quarantine, R.REVIEW_QUARANTINE_SQL),
    (R.restaurant_reviews, R.RESTAURANT_REVIEWS_SQL),
    (R.null_profile, R.NULL_PROFILE_SQL),
    (R.count_by_city, R.COUNT_BY_CITY_SQL),
    (R.top_reviewed_cities, R.TOP_REVIEWED_CITIES_SQL),
    (R.cleaning_funnel, R.CLEANING_FUNNEL_SQL),
    (R.dense_business_ids, R.DENSE_BUSINESS_IDS_SQL),
    (R.dense_user_ids, R.DENSE_USER_IDS_SQL),
    (R.orphan_reviews, R.ORPHAN_REVIEWS_SQL),
    (R.duplicate_review_report, R.DUPLICATE_REVIEW_REPORT_SQL),
    (R.business_rating_summary, R.BUSINESS_RATING_SUMMARY_SQL),
    (R.rating_turning_points, R.RATING_TURNING_POINTS_SQL),
    (R.reviewer_activity, R.REVIEWER_ACTIVITY_SQL),
    (R.monthly_city_ratings, R.MONTHLY_CITY_RATINGS_SQL),
    (R.normalize_name, R.NORMALIZE_NAME_SQL),
    (R.text_profile, R.TEXT_PROFILE_SQL),
    (R.clean_text, R.CLEAN_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) >= 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
