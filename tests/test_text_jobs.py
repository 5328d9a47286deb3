"""Text jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from plateful.plans import text as X
from tests.oracle import assert_same_rows

CASES = [
    (X.labelled_reviews, X.LABELLED_REVIEWS_SQL),
    (X.review_tokens, X.REVIEW_TOKENS_SQL),
    (X.frequent_trigrams, X.FREQUENT_TRIGRAMS_SQL),
    (X.merge_phrases, X.MERGE_PHRASES_SQL),
    (X.term_frequency, X.TERM_FREQUENCY_SQL),
    (X.tf_idf, X.TF_IDF_SQL),
    (X.business_distinctive_terms, X.BUSINESS_DISTINCTIVE_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
