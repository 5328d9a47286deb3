"""Jobs over review deliveries: current versions, validity, quality reports,
scope and per-entity summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateful.functions.reviews import is_well_formed_id, valid_rating
from plateful.functions.text import clean_text as clean_text_expr
from plateful.functions.text import normalize_name as normalize_name_expr
from plateful.operators.current import current_reviews
from plateful.operators.dense_ids import dense_ids, number_rows
from plateful.operators.fair_levels import fair_levels
from plateful.operators.profile import null_counts
from plateful.operators.scope import (
    DEFAULT_CATEGORY,
    DEFAULT_CITY,
    in_category,
    scope_businesses as scope_filter,
    votes_complete,
    with_label,
    with_valid_rating,
)
from plateful.runtime import scratch_path
from plateful.sources import tables
from plateful.sources.review_table import ReviewTable

# ---------------------------------------------------------------------------
# Reference statements shared by the DuckDB checks below.

CURRENT_REVIEWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY ingested_at DESC, text DESC NULLS LAST, stars DESC NULLS LAST,
             user_id DESC NULLS LAST, business_id DESC NULLS LAST, date DESC NULLS LAST,
             useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST) AS rn
  FROM reviews) WHERE rn = 1
"""

VALID_RATING_SQL = (
    "CASE WHEN try_cast(trim(stars, ' ') AS DOUBLE) BETWEEN 1 AND 5 "
    "THEN try_cast(trim(stars, ' ') AS DOUBLE) END"
)

SCOPED_BUSINESSES_SQL = (
    "SELECT * FROM businesses WHERE contains(categories, 'Restaurants') AND contains(city, 'Toronto')"
)

CURRENT_VALID_SQL = f"SELECT *, {VALID_RATING_SQL} AS rating FROM ({CURRENT_REVIEWS_SQL})"


# ---------------------------------------------------------------------------
# Building blocks.


def current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current version of every delivered review (only ``columns`` if given;
    without text among them the text stays out of the shuffle)."""
    return current_reviews(tables.reviews(spark, data_dir), columns)


def current_valid(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current reviews with a usable 1-5 rating, as column ``rating``
    (``columns`` must then include stars)."""
    return with_valid_rating(current(spark, data_dir, columns))


# ---------------------------------------------------------------------------
# Jobs.

SCOPE_BUSINESSES_SQL = f"SELECT business_id, name, city, categories FROM ({SCOPED_BUSINESSES_SQL})"


def scope_businesses(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> DataFrame:
    """Businesses inside the analysis scope (category and city substrings)."""
    return scope_filter(tables.businesses(spark, data_dir), category, city).select(
        "business_id", "name", "city", "categories"
    )


VALID_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, rating, CAST(rating >= 4 AS INTEGER) AS label,
       date, text, useful, funny, cool, ingested_at
FROM ({CURRENT_VALID_SQL}) WHERE rating IS NOT NULL
"""


def valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current reviews with a usable rating and a 0/1 sentiment label."""
    return with_label(current_valid(spark, data_dir)).select(
        "review_id", "user_id", "business_id", "rating", "label", "date", "text",
        "useful", "funny", "cool", "ingested_at",
    )


LATEST_REVIEW_VERSIONS_SQL = f"""
WITH cur AS ({CURRENT_REVIEWS_SQL}),
versions AS (SELECT review_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM reviews) GROUP BY review_id)
SELECT cur.*, versions.n_versions FROM cur JOIN versions USING (review_id)
"""


def latest_review_versions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merges every delivery into the stored current reviews, one row per review, and returns them
    with the number of distinct versions seen.

    ``table_dir`` is the folder of the stored reviews; by default a new one under the checkpoint
    folder.  Deliveries merged before change nothing.
    """
    table = ReviewTable(spark, table_dir or scratch_path(spark, "current-reviews"))
    table.merge(tables.reviews(spark, data_dir))
    return table.reviews()


REVIEW_QUARANTINE_SQL = f"""
WITH checked AS (
  SELECT r.review_id, r.user_id, r.business_id, r.stars, r.ingested_at,
    CASE
      WHEN NOT coalesce(regexp_full_match(r.review_id, '[A-Za-z0-9_-]{{22}}'), false) THEN 'bad_id'
      WHEN ({VALID_RATING_SQL.replace('stars', 'r.stars')}) IS NULL THEN 'bad_stars'
      WHEN b.business_id IS NULL THEN 'no_business'
      WHEN u.user_id IS NULL THEN 'no_user'
      WHEN r.useful IS NULL OR r.funny IS NULL OR r.cool IS NULL THEN 'no_votes'
    END AS reason
  FROM reviews r
  LEFT JOIN businesses b ON r.business_id = b.business_id
  LEFT JOIN reviewers u ON r.user_id = u.user_id)
SELECT review_id, user_id, business_id, stars, ingested_at, reason, count(*) AS n_rows
FROM checked WHERE reason IS NOT NULL
GROUP BY ALL
"""


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row that cannot be used, with the first check it fails:
    bad_id, bad_stars, no_business, no_user, no_votes (in that order)."""
    rows = tables.reviews(spark, data_dir)
    known_business = tables.businesses(spark, data_dir).select("business_id", F.lit(True).alias("_known_business"))
    known_user = tables.reviewers(spark, data_dir).select("user_id", F.lit(True).alias("_known_user"))
    checked = (
        rows.join(known_business, "business_id", "left")
        .join(known_user, "user_id", "left")
        .withColumn(
            "reason",
            F.when(~is_well_formed_id("review_id"), "bad_id")
            .when(valid_rating("stars").isNull(), "bad_stars")
            .when(F.col("_known_business").isNull(), "no_business")
            .when(F.col("_known_user").isNull(), "no_user")
            .when(F.col("useful").isNull() | F.col("funny").isNull() | F.col("cool").isNull(), "no_votes"),
        )
        .where(F.col("reason").isNotNull())
    )
    return checked.groupBy("review_id", "user_id", "business_id", "stars", "ingested_at", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


RESTAURANT_REVIEWS_SQL = f"""
SELECT review_id, business_id, user_id, rating AS stars, text, useful
FROM ({CURRENT_VALID_SQL})
WHERE rating IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
  AND business_id IN (SELECT business_id FROM ({SCOPED_BUSINESSES_SQL}))
"""


def restaurant_review_rows(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY,
    columns: list[str] | None = None,
) -> DataFrame:
    """Current reviews of scoped businesses, votes complete and rating valid,
    with every review column, or the named ones, kept (rating as ``rating``).
    ``columns`` must hold the business, the stars and the votes."""
    scoped = scope_filter(tables.businesses(spark, data_dir), category, city).select("business_id")
    kept = with_valid_rating(votes_complete(current(spark, data_dir, columns)))
    return kept.join(scoped, "business_id", "left_semi")


def restaurant_reviews(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> DataFrame:
    """The sentiment job's input: scoped, complete, validly rated reviews."""
    return restaurant_review_rows(spark, data_dir, category, city).select(
        "review_id", "business_id", "user_id", F.col("rating").alias("stars"), "text", "useful"
    )


NULL_PROFILE_SQL = """
SELECT column_name, null_count, row_count FROM (
  UNPIVOT (
    SELECT count(*) AS row_count,
      count(*) FILTER (WHERE review_id IS NULL) AS review_id,
      count(*) FILTER (WHERE user_id IS NULL) AS user_id,
      count(*) FILTER (WHERE business_id IS NULL) AS business_id,
      count(*) FILTER (WHERE stars IS NULL) AS stars,
      count(*) FILTER (WHERE date IS NULL) AS date,
      count(*) FILTER (WHERE text IS NULL) AS text,
      count(*) FILTER (WHERE useful IS NULL) AS useful,
      count(*) FILTER (WHERE funny IS NULL) AS funny,
      count(*) FILTER (WHERE cool IS NULL) AS cool,
      count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
    FROM reviews)
  ON review_id, user_id, business_id, stars, date, text, useful, funny, cool, ingested_at
  INTO NAME column_name VALUE null_count)
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or NaN, for floating columns) count of every column of reviews."""
    return null_counts(tables.reviews(spark, data_dir))


COUNT_BY_CITY_SQL = """
SELECT city, n_businesses,
       CAST(row_number() OVER (ORDER BY n_businesses DESC, city ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT city, count(*) AS n_businesses FROM businesses
      WHERE contains(categories, 'Restaurants') GROUP BY city)
"""


def count_by_city(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Businesses of a category per stored city value, ranked by count."""
    counts = in_category(tables.businesses(spark, data_dir), category).groupBy("city").agg(
        F.count(F.lit(1)).alias("n_businesses")
    )
    ranked = number_rows(counts, [F.col("n_businesses").desc(), F.col("city").asc_nulls_last()], "rank")
    return ranked.select("city", "n_businesses", "rank")


TOP_REVIEWED_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, city) AS INTEGER) AS rank, city, n_reviews, n_businesses
FROM (
  SELECT b.city, count(*) AS n_reviews, count(DISTINCT b.business_id) AS n_businesses
  FROM ({CURRENT_REVIEWS_SQL}) r JOIN businesses b ON r.business_id = b.business_id
  WHERE contains(b.categories, 'Restaurants') AND b.city IS NOT NULL
  GROUP BY b.city)
ORDER BY n_reviews DESC, city LIMIT 10
"""


def top_reviewed_cities(
    spark: SparkSession, data_dir: str, k: int = 10, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """The k cities with the most current reviews of businesses in a category."""
    per_business = current(spark, data_dir, ["business_id"]).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    places = in_category(tables.businesses(spark, data_dir), category).where(F.col("city").isNotNull())
    per_city = (
        per_business.join(places.select("business_id", "city"), "business_id")
        .groupBy("city")
        .agg(F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_businesses"))
    )
    top = per_city.orderBy(F.col("n_reviews").desc(), F.col("city").asc()).limit(k)
    w = Window.orderBy(F.col("n_reviews").desc(), F.col("city").asc())
    return top.select(F.row_number().over(w).alias("rank"), "city", "n_reviews", "n_businesses")


CLEANING_FUNNEL_SQL = f"""
WITH cur AS ({CURRENT_VALID_SQL}),
s3 AS (SELECT * FROM cur WHERE useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL),
s4 AS (SELECT * FROM s3 WHERE rating IS NOT NULL),
s5 AS (SELECT * FROM s4 WHERE business_id IN (SELECT business_id FROM ({SCOPED_BUSINESSES_SQL}))),
s6 AS (SELECT * FROM s5 WHERE text IS NOT NULL)
SELECT * FROM (VALUES
  (1, 'all_rows', (SELECT count(*) FROM reviews)),
  (2, 'current', (SELECT count(*) FROM cur)),
  (3, 'votes_complete', (SELECT count(*) FROM s3)),
  (4, 'valid_stars', (SELECT count(*) FROM s4)),
  (5, 'scoped', (SELECT count(*) FROM s5)),
  (6, 'has_text', (SELECT count(*) FROM s6))) AS t(stage_no, stage, n_rows)
"""


def cleaning_funnel(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> DataFrame:
    """Rows left after each cleaning stage on the way to the sentiment input."""
    all_rows = tables.reviews(spark, data_dir).agg(F.count(F.lit(1)).cast("long").alias("n")).select(
        F.lit(1).alias("stage_no"), F.lit("all_rows").alias("stage"), F.col("n").alias("n_rows")
    )
    scoped = scope_filter(tables.businesses(spark, data_dir), category, city).select(
        "business_id", F.lit(True).alias("_scoped")
    )
    flagged = tables.reviews(spark, data_dir).withColumn("text_present", F.col("text").isNotNull())
    narrow = ["business_id", "stars", "useful", "funny", "cool", "text_present"]
    cur = current_reviews(flagged, narrow).join(scoped, "business_id", "left")
    votes = F.col("useful").isNotNull() & F.col("funny").isNotNull() & F.col("cool").isNotNull()
    valid = votes & valid_rating("stars").isNotNull()
    in_scope = valid & F.col("_scoped").isNotNull()
    has_text = in_scope & F.col("text_present")
    counts = cur.agg(
        F.count(F.lit(1)).alias("current"),
        F.count_if(votes).alias("votes_complete"),
        F.count_if(valid).alias("valid_stars"),
        F.count_if(in_scope).alias("scoped"),
        F.count_if(has_text).alias("has_text"),
    )
    stages = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage"), F.col(name).cast("long").alias("n_rows"))
                    for i, name in enumerate(["current", "votes_complete", "valid_stars", "scoped", "has_text"], start=2)
                ]
            )
        ).alias("s")
    ).select("s.*")
    return all_rows.unionByName(stages)


DENSE_BUSINESS_IDS_SQL = f"""
SELECT business_id, name, CAST(row_number() OVER (ORDER BY business_id) AS INTEGER) AS item
FROM ({SCOPED_BUSINESSES_SQL})
"""


def dense_business_ids(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> DataFrame:
    """Item numbers of the recommender: scoped businesses numbered 1..N by id."""
    scoped = scope_filter(tables.businesses(spark, data_dir), category, city).select("business_id", "name")
    return dense_ids(scoped, "business_id", "item").select("business_id", "name", "item")


DENSE_USER_IDS_SQL = """
SELECT user_id, name, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS "user" FROM reviewers
"""


def dense_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User numbers of the recommender: all reviewers numbered 1..M by id."""
    users = tables.reviewers(spark, data_dir).select("user_id", "name")
    return dense_ids(users, "user_id", "user").select("user_id", "name", "user")


ORPHAN_REVIEWS_SQL = f"""
SELECT review_id, business_id, user_id,
       business_id IS NULL OR business_id NOT IN (SELECT business_id FROM businesses) AS missing_business,
       user_id IS NULL OR user_id NOT IN (SELECT user_id FROM reviewers) AS missing_user
FROM ({CURRENT_REVIEWS_SQL})
WHERE business_id IS NULL OR business_id NOT IN (SELECT business_id FROM businesses)
   OR user_id IS NULL OR user_id NOT IN (SELECT user_id FROM reviewers)
"""


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews whose business or user is missing from its table."""
    known_business = tables.businesses(spark, data_dir).select("business_id", F.lit(True).alias("_b"))
    known_user = tables.reviewers(spark, data_dir).select("user_id", F.lit(True).alias("_u"))
    cur = current(spark, data_dir, ["business_id", "user_id"])
    flagged = (
        cur.join(known_business, "business_id", "left")
        .join(known_user, "user_id", "left")
        .select(
            "review_id", "business_id", "user_id",
            F.col("_b").isNull().alias("missing_business"),
            F.col("_u").isNull().alias("missing_user"),
        )
    )
    return flagged.where(F.col("missing_business") | F.col("missing_user"))


DUPLICATE_REVIEW_REPORT_SQL = """
SELECT review_id, count(*) AS n_rows,
       count(DISTINCT (review_id, user_id, business_id, stars, date, text, useful, funny, cool, ingested_at)) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT coalesce(stars, chr(0) || 'null')) >= 2 AS stars_changed
FROM reviews GROUP BY review_id HAVING count(*) >= 2
"""


def duplicate_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered more than once: copies, versions and arrival span."""
    rows = tables.reviews(spark, data_dir)
    every = F.struct(*[F.col(c) for c in rows.columns])
    stars = F.struct(F.col("stars"))
    report = rows.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(every).alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (F.min(stars) != F.max(stars)).alias("stars_changed"),
    )
    return report.where(F.col("n_rows") >= 2)


BUSINESS_RATING_SUMMARY_SQL = f"""
SELECT b.business_id, b.name, count(r.rating) AS n_reviews, avg(r.rating) AS mean_rating,
       count(*) FILTER (WHERE r.rating >= 4) AS n_positive, min(r.date) AS first_date, max(r.date) AS last_date
FROM businesses b
LEFT JOIN (SELECT * FROM ({CURRENT_VALID_SQL}) WHERE rating IS NOT NULL) r ON r.business_id = b.business_id
GROUP BY b.business_id, b.name
"""


def business_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: current rated reviews, mean rating, positives, date span."""
    per_business = current_valid(spark, data_dir, ["business_id", "stars", "date"]).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating") >= 4).alias("n_positive"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    out = tables.businesses(spark, data_dir).select("business_id", "name").join(per_business, "business_id", "left")
    return out.select(
        "business_id", "name",
        F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
        "mean_rating",
        F.coalesce("n_positive", F.lit(0)).cast("long").alias("n_positive"),
        "first_date", "last_date",
    )


def fair_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of each business, corrected for how generous or harsh its reviewers are."""
    rated = current_valid(spark, data_dir, ["user_id", "business_id", "stars"])
    return fair_levels(rated, "user_id", "business_id", "rating")


RATING_TURNING_POINTS_SQL = f"""
WITH r AS (SELECT business_id, CAST(date AS DATE) AS day, rating FROM ({CURRENT_VALID_SQL})
           WHERE rating IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL),
s AS (
  SELECT d.business_id, d.day AS changed_on, count(*) FILTER (WHERE r.day < d.day) AS n_before,
         avg(r.rating) FILTER (WHERE r.day < d.day) AS mean_before, count(*) FILTER (WHERE r.day >= d.day) AS n_after,
         avg(r.rating) FILTER (WHERE r.day >= d.day) AS mean_after
  FROM (SELECT DISTINCT business_id, day FROM r) d JOIN r USING (business_id) GROUP BY ALL)
SELECT *, round(abs(mean_after - mean_before) * sqrt(n_before * n_after / (n_before + n_after)), 6) AS strength
FROM s WHERE n_before >= 5 AND n_after >= 5
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY strength DESC, changed_on) = 1
"""


def rating_turning_points(spark: SparkSession, data_dir: str, min_side: int = 5) -> DataFrame:
    """The day each business's ratings changed most, with their mean before and since.

    Every day with a rating can divide a business's ratings; ``min_side`` must lie on each side.
    Ratings are first added up by day, so a business has no more rows to order than days.
    """
    rated = current_valid(spark, data_dir, ["business_id", "stars", "date"]).where(
        F.col("business_id").isNotNull() & F.col("date").isNotNull()
    )
    days = rated.groupBy("business_id", F.to_date("date").alias("changed_on")).agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    whole = Window.partitionBy("business_id")
    until = whole.orderBy("changed_on")
    sides = days.select(
        "business_id", "changed_on",
        (F.sum("n").over(until) - F.col("n")).alias("n_before"), (F.sum("stars").over(until) - F.col("stars")).alias("before"),
        F.sum("n").over(whole).alias("n_all"), F.sum("stars").over(whole).alias("all"),
    ).withColumn("n_after", F.col("n_all") - F.col("n_before")).where((F.col("n_before") >= min_side) & (F.col("n_after") >= min_side))
    means = sides.withColumns({
        "mean_before": F.col("before") / F.col("n_before"), "mean_after": (F.col("all") - F.col("before")) / F.col("n_after"),
    })
    weight = F.sqrt(F.col("n_before") * F.col("n_after") / F.col("n_all"))
    strength = F.round(F.abs(F.col("mean_after") - F.col("mean_before")) * weight, 6)
    first = Window.partitionBy("business_id").orderBy(F.col("strength").desc(), F.col("changed_on").asc())
    best = means.withColumn("strength", strength).withColumn("place", F.row_number().over(first)).where(F.col("place") == 1)
    return best.select("business_id", "changed_on", "n_before", "mean_before", "n_after", "mean_after", "strength")


REVIEWER_ACTIVITY_SQL = f"""
SELECT r.user_id, u.name, u.user_id IS NOT NULL AS in_reviewers, r.n_reviews, r.n_businesses, r.mean_rating,
       r.first_date, r.last_date
FROM (SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, avg(rating) AS mean_rating,
             min(date) AS first_date, max(date) AS last_date
      FROM ({CURRENT_VALID_SQL}) WHERE rating IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id) r
LEFT JOIN reviewers u ON r.user_id = u.user_id
"""


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with current rated reviews: counts, mean rating, active period."""
    per_user = (
        current_valid(spark, data_dir, ["user_id", "business_id", "stars", "date"])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("business_id").alias("n_businesses"),
            F.avg("rating").alias("mean_rating"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    users = tables.reviewers(spark, data_dir).select("user_id", "name", F.lit(True).alias("in_reviewers"))
    out = per_user.join(users, "user_id", "left")
    return out.select(
        "user_id", "name", F.coalesce("in_reviewers", F.lit(False)).alias("in_reviewers"),
        "n_reviews", "n_businesses", "mean_rating", "first_date", "last_date",
    )


MONTHLY_CITY_RATINGS_SQL = f"""
SELECT b.city, CAST(date_trunc('month', r.date) AS DATE) AS month, count(*) AS n_reviews,
       avg(r.rating) AS mean_rating, count(DISTINCT r.business_id) AS n_businesses
FROM ({CURRENT_VALID_SQL}) r JOIN businesses b ON r.business_id = b.business_id
WHERE r.rating IS NOT NULL AND r.date IS NOT NULL AND contains(b.categories, 'Restaurants') AND b.city IS NOT NULL
GROUP BY ALL
"""


def monthly_city_ratings(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Monthly review count, mean rating and businesses reviewed, per city.

    Reviews are first reduced to one row per business and month, so the join
    to businesses moves aggregates, not reviews, and a hot business is
    combined map-side.
    """
    per_business_month = (
        current_valid(spark, data_dir, ["business_id", "stars", "date"])
        .where(F.col("date").isNotNull())
        .groupBy("business_id", F.trunc(F.col("date").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    places = in_category(tables.businesses(spark, data_dir), category).where(F.col("city").isNotNull())
    joined = per_business_month.join(places.select("business_id", "city"), "business_id")
    return joined.groupBy("city", "month").agg(
        F.sum("n").alias("n_reviews"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.count(F.lit(1)).alias("n_businesses"),
    )


NORMALIZE_NAME_SQL = """
SELECT business_id, regexp_replace(name, '[^a-zA-Z0-9]', '', 'g') AS item,
       regexp_replace(name, '[^a-zA-Z0-9]', '', 'g') = '' AS is_empty
FROM businesses
"""


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket item of each business: its name reduced to ASCII letters and digits."""
    item = normalize_name_expr("name")
    return tables.businesses(spark, data_dir).select("business_id", item.alias("item"), (item == "").alias("is_empty"))


TEXT_PROFILE_SQL = f"""
SELECT rating, count(*) AS n_reviews,
       count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE regexp_full_match(text, '[ \\t\\n\\r\\f\\x0B]*')) AS n_blank_text,
       avg(length(text)) AS mean_chars, max(length(text)) AS max_chars,
       count(*) FILTER (WHERE regexp_matches(text, '[^\\x00-\\x7F]')) AS n_non_ascii,
       count(*) FILTER (WHERE contains(text, chr(10)) OR contains(text, chr(13))) AS n_multiline
FROM ({CURRENT_VALID_SQL}) GROUP BY rating
"""


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of current review text per valid rating (null: invalid ratings)."""
    t = F.col("text")
    # Per delivery, the text's measures; the current version keeps them
    # without moving the text itself through the shuffle.
    measured = tables.reviews(spark, data_dir).select(
        "*",
        F.length(t).alias("n_chars"),
        t.rlike(r"^[ \t\n\r\f\x0B]*$").alias("is_blank"),
        t.rlike(r"[^\x00-\x7F]").alias("is_non_ascii"),
        (t.contains("\n") | t.contains("\r")).alias("is_multiline"),
    )
    cur = current_reviews(measured, ["stars", "n_chars", "is_blank", "is_non_ascii", "is_multiline"])
    return (
        cur.withColumn("rating", valid_rating("stars"))
        .groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if(F.col("n_chars").isNull()).alias("n_null_text"),
            F.count_if("is_blank").alias("n_blank_text"),
            F.avg("n_chars").alias("mean_chars"),
            F.max("n_chars").alias("max_chars"),
            F.count_if("is_non_ascii").alias("n_non_ascii"),
            F.count_if("is_multiline").alias("n_multiline"),
        )
    )


CLEAN_TEXT_SQL = f"""
SELECT review_id, regexp_replace(text, '[\\x21-\\x40\\x5B-\\x60\\x7B-\\x7E\\r\\t\\n]', '', 'g') AS clean
FROM ({CURRENT_REVIEWS_SQL})
"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current review text with ASCII punctuation, digits, CR, tab, LF deleted."""
    return current(spark, data_dir).select("review_id", clean_text_expr("text").alias("clean"))
