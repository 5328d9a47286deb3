"""Approximate summaries against exact DuckDB answers, within their error bounds."""

from __future__ import annotations

import pytest

from plateful.plans import approx as A
from plateful.plans.reviews import CURRENT_VALID_SQL, CURRENT_REVIEWS_SQL
from plateful.plans.text import words_sql, trigrams_sql
from tests.oracle import duckdb_rows


def test_distinct_reviewers_within_five_percent(spark, sf001):
    got = {r["business_id"]: r["distinct_users"] for r in A.approx_distinct_reviewers(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        f"SELECT business_id, count(DISTINCT user_id) FROM ({CURRENT_REVIEWS_SQL}) "
        "WHERE business_id IS NOT NULL GROUP BY business_id",
    )
    assert set(got) == {b for b, _ in exact}
    for b, n in exact:
        assert abs(got[b] - n) <= 0.05 * n


def test_length_quantiles_within_rank_error(spark, sf001):
    got = {r["rating"]: r for r in A.approx_text_length_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(
        sf001,
        f"SELECT rating, list(length(text)) FROM ({CURRENT_VALID_SQL}) "
        "WHERE rating IS NOT NULL AND text IS NOT NULL GROUP BY rating",
    )
    assert set(got) == {r for r, _ in rows}
    for rating, lengths in rows:
        lengths = sorted(lengths)
        n = len(lengths)
        assert got[rating]["n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[rating][col]
            assert sum(x <= v for x in lengths) >= (q - 0.01) * n
            assert sum(x < v for x in lengths) <= (q + 0.01) * n


def test_frequent_trigrams_match_exact_counts(spark, sf001):
    got = A.approx_frequent_trigrams(spark, sf001).collect()
    clean = "regexp_replace(text, '[\\x21-\\x40\\x5B-\\x60\\x7B-\\x7E\\r\\t\\n]', '', 'g')"
    _, exact = duckdb_rows(
        sf001,
        f"SELECT trigram, count(*) AS n FROM (SELECT unnest({trigrams_sql('w')}) AS trigram FROM "
        f"(SELECT {words_sql(clean)} AS w FROM ({CURRENT_REVIEWS_SQL}) WHERE text IS NOT NULL)) "
        "GROUP BY trigram ORDER BY n DESC, trigram",
    )
    counts = dict(exact)
    assert len(got) == min(100, len(exact))
    for r in got:
        assert r["n_approx"] == pytest.approx(counts[r["trigram"]], rel=0.01)
    hundredth = exact[min(100, len(exact)) - 1][1]
    names = {r["trigram"] for r in got}
    assert all(t in names for t, n in exact if n > 1.02 * hundredth)
