"""Streaming jobs over a data folder's review deliveries.

Each job streams ``reviews`` from the data folder into a new folder under
the session's checkpoint directory (its logs, its stream checkpoint and its
result table) and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateful.plans.baskets import LIKED_BASKETS_SQL
from plateful.plans.text import trigrams_sql, words_sql
from plateful.runtime import scratch_path
from plateful.sources import tables
from plateful.streaming import jobs

_VALID_SQL = "try_cast(trim(stars, ' ') AS DOUBLE)"
_EARLIEST = (
    "ingested_at, text NULLS FIRST, stars NULLS FIRST, user_id NULLS FIRST, business_id NULLS FIRST, "
    "date NULLS FIRST, useful NULLS FIRST, funny NULLS FIRST, cool NULLS FIRST"
)
_LATEST = (
    "ingested_at DESC, text DESC NULLS LAST, stars DESC NULLS LAST, user_id DESC NULLS LAST, "
    "business_id DESC NULLS LAST, date DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST, "
    "cool DESC NULLS LAST"
)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    out = scratch_path(spark, f"stream-{name}")
    return out, f"{out}/_checkpoint"


STREAM_REVIEW_INGEST_SQL = f"""
SELECT review_id, user_id, business_id, rating, date, text, useful, funny, cool, ingested_at FROM (
  SELECT *, {_VALID_SQL} AS rating, row_number() OVER (PARTITION BY review_id ORDER BY {_LATEST}) AS rn
  FROM reviews
  WHERE coalesce(regexp_full_match(review_id, '[A-Za-z0-9_-]{{22}}'), false)
    AND {_VALID_SQL} BETWEEN 1 AND 5 AND business_id IS NOT NULL AND user_id IS NOT NULL)
WHERE rn = 1
"""


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams deliveries into a validated, upserted current-review table."""
    out, ckpt = _folders(spark, "review-ingest")
    return jobs.run_review_ingest(spark, tables.table_path(data_dir, tables.REVIEWS), out, ckpt)


STREAM_LIKED_BASKETS_SQL = LIKED_BASKETS_SQL


def stream_liked_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps users' liked-restaurant baskets current as deliveries stream in."""
    out, ckpt = _folders(spark, "liked-baskets")
    return jobs.run_liked_baskets(
        spark, tables.table_path(data_dir, tables.REVIEWS), out, ckpt, tables.businesses(spark, data_dir)
    )


STREAM_DAILY_BUSINESS_RATINGS_SQL = f"""
WITH q AS (
  SELECT *, {_VALID_SQL} AS rating FROM reviews
  WHERE business_id IS NOT NULL AND date IS NOT NULL AND {_VALID_SQL} BETWEEN 1 AND 5
    AND ingested_at <= date + INTERVAL 720 HOUR),
f AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {_EARLIEST}) AS rn FROM q)
SELECT business_id, CAST(date AS DATE) AS day, count(*) AS n_reviews, avg(rating) AS mean_rating,
       count(*) FILTER (WHERE rating >= 4) AS n_positive
FROM f WHERE rn = 1 GROUP BY ALL
"""


def stream_daily_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time ratings per business and day, late deliveries set aside."""
    out, ckpt = _folders(spark, "daily-ratings")
    return jobs.run_daily_business_ratings(spark, tables.table_path(data_dir, tables.REVIEWS), out, ckpt)


STREAM_CITY_REVIEW_COUNTS_SQL = f"""
WITH q AS (SELECT r.*, b.city FROM reviews r JOIN businesses b ON r.business_id = b.business_id WHERE b.city IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {_EARLIEST}) AS rn FROM q)
SELECT city, CAST(date_trunc('month', ingested_at) AS DATE) AS month, count(*) AS n_reviews
FROM f WHERE rn = 1 GROUP BY ALL
"""


def stream_city_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review arrivals per city and month, from a stream joined to businesses."""
    out, ckpt = _folders(spark, "city-counts")
    return jobs.run_city_review_counts(
        spark, tables.table_path(data_dir, tables.REVIEWS), out, ckpt, tables.businesses(spark, data_dir)
    )


_CLEAN = "regexp_replace(text, '[\\x21-\\x40\\x5B-\\x60\\x7B-\\x7E\\r\\t\\n]', '', 'g')"

STREAM_TRIGRAM_COUNTS_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {_EARLIEST}) AS rn
           FROM reviews WHERE text IS NOT NULL),
w AS (SELECT {words_sql(_CLEAN)} AS w FROM f WHERE rn = 1)
SELECT trigram, count(*) AS n FROM (SELECT unnest({trigrams_sql('w')}) AS trigram FROM w)
GROUP BY trigram HAVING count(*) >= 51
"""


def stream_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trigram counts over streamed review text (at least 51 times)."""
    out, ckpt = _folders(spark, "trigram-counts")
    return jobs.run_trigram_counts(spark, tables.table_path(data_dir, tables.REVIEWS), out, ckpt)


STREAM_REVIEW_QUARANTINE_SQL = f"""
SELECT review_id, user_id, business_id, stars, ingested_at, reason, count(*) AS n_rows FROM (
  SELECT *, CASE
      WHEN NOT coalesce(regexp_full_match(review_id, '[A-Za-z0-9_-]{{22}}'), false) THEN 'bad_id'
      WHEN NOT coalesce({_VALID_SQL} BETWEEN 1 AND 5, false) THEN 'bad_stars'
      WHEN business_id IS NULL THEN 'no_business'
      WHEN user_id IS NULL THEN 'no_user' END AS reason
  FROM reviews)
WHERE reason IS NOT NULL GROUP BY ALL
"""


def stream_review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries the streaming ingest sets aside, with the first check they
    fail; identical rows are reported once with their count."""
    out, ckpt = _folders(spark, "review-ingest")
    jobs.run_review_ingest(spark, tables.table_path(data_dir, tables.REVIEWS), out, ckpt)
    return jobs.quarantine_table(spark, out)


LATE_REVIEW_DELIVERIES_SQL = f"""
SELECT business_id, CAST(date AS DATE) AS day, count(*) AS n_late,
       max(ingested_at - date) AS max_delay
FROM reviews
WHERE business_id IS NOT NULL AND date IS NOT NULL AND {_VALID_SQL} BETWEEN 1 AND 5
  AND ingested_at > date + INTERVAL 720 HOUR
GROUP BY ALL
"""


def late_review_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of the on-time daily ratings stream: per business and
    day written, how many rated deliveries arrived over 30 days late and the
    longest delay."""
    out, ckpt = _folders(spark, "daily-ratings")
    jobs.run_daily_business_ratings(spark, tables.table_path(data_dir, tables.REVIEWS), out, ckpt)
    return jobs.late_table(spark, out)
