"""Streaming jobs: validated upserts, live baskets, on-time daily ratings,
city arrival counts and running trigram counts.

Each job is ``run_*(spark, source, out_dir, checkpoint, ...)``: it consumes
every delivery available under ``source`` (resuming from ``checkpoint``),
appends its per-batch logs under ``out_dir`` and returns its current result
table, which it also writes under ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateful.functions.reviews import is_well_formed_id, parse_rating, valid_rating
from plateful.functions.text import clean_text, tokenize, trigrams
from plateful.operators.current import TIE_ORDER, current_reviews
from plateful.plans.baskets import liked_basket_table
from plateful.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA
from plateful.streaming.deliveries import read_log, review_stream, run_to_logs

LATE_AFTER = "INTERVAL 720 HOURS"  # 30 x 24 hours after the review was written


def _write_result(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = f"{out_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _earliest(rows: DataFrame, extra: list[str]) -> DataFrame:
    """Per review_id, the least row by (ingested_at, text, stars, ...), nulls lowest."""
    fields = [c for c in TIE_ORDER if c in rows.columns]
    keep = [c for c in extra if c not in fields]
    first = rows.groupBy("review_id").agg(F.min(F.struct(*fields, *keep)).alias("v"))
    return first.select("review_id", "v.*")


# ---------------------------------------------------------------------------
# Validated upserts into a current-review table.

def ingest_reason():
    """First failed check of a delivery, or null when it is valid."""
    return (
        F.when(~is_well_formed_id("review_id"), "bad_id")
        .when(valid_rating("stars").isNull(), "bad_stars")
        .when(F.col("business_id").isNull(), "no_business")
        .when(F.col("user_id").isNull(), "no_user")
    )


def ingest_outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    checked = batch.withColumn("reason", ingest_reason())
    return {
        "valid": checked.where(F.col("reason").isNull()).drop("reason"),
        "quarantine": checked.where(F.col("reason").isNotNull()),
    }


def current_from_valid_log(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_log(spark, out_dir, "valid", REVIEW_SCHEMA).drop("batch_id")
    cur = current_reviews(log)
    return cur.select(
        "review_id", "user_id", "business_id", parse_rating("stars").alias("rating"),
        "date", "text", "useful", "funny", "cool", "ingested_at",
    )


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined deliveries with their reason; identical rows once, counted."""
    schema = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("reason", T.StringType())])
    log = read_log(spark, out_dir, "quarantine", schema)
    return log.groupBy("review_id", "user_id", "business_id", "stars", "ingested_at", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def run_review_ingest(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validates deliveries, quarantines failures with their reason and
    upserts valid rows into the current-review table (latest arrival wins)."""
    run_to_logs(review_stream(spark, source, max_files_per_trigger), out_dir, checkpoint, ingest_outputs)
    return _write_result(current_from_valid_log(spark, out_dir), out_dir, "current")


# ---------------------------------------------------------------------------
# Liked-restaurant baskets kept up to date.

BASKET_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("n_items", T.IntegerType()),
    ]
)


def run_liked_baskets(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, businesses: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps every user's liked-restaurant basket current as deliveries arrive.

    After each batch lands in the delivery log, the baskets of the users it
    touches are rebuilt from the current versions of their reviews and
    appended to the basket log; a user left with no item gets an empty
    basket, which removes the user from the result.
    """

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"deliveries": batch.select(*REVIEW_COLUMNS)}

    def rebuild(batch_id: int) -> None:
        log = read_log(spark, out_dir, "deliveries", REVIEW_SCHEMA)
        touched_reviews = log.where(F.col("batch_id") == batch_id).select("review_id").distinct()
        touched_users = (
            log.join(touched_reviews, "review_id", "left_semi").where(F.col("user_id").isNotNull())
            .select("user_id").distinct()
        )
        their_reviews = log.join(touched_users, "user_id", "left_semi").select("review_id").distinct()
        versions = log.join(their_reviews, "review_id", "left_semi").drop("batch_id")
        rebuilt = liked_basket_table(current_reviews(versions), businesses)
        updates = touched_users.join(rebuilt, "user_id", "left").select(
            "user_id",
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
        )
        updates.write.mode("overwrite").parquet(f"{out_dir}/baskets/batch_id={batch_id}")

    run_to_logs(review_stream(spark, source, max_files_per_trigger), out_dir, checkpoint, outputs, rebuild)
    log = read_log(spark, out_dir, "baskets", BASKET_SCHEMA)
    latest = log.groupBy("user_id").agg(F.max(F.struct("batch_id", "items", "n_items")).alias("v"))
    result = latest.select("user_id", "v.items", "v.n_items").where(F.col("n_items") > 0)
    return _write_result(result, out_dir, "current_baskets")


# ---------------------------------------------------------------------------
# On-time daily ratings per business.

ON_TIME_COLUMNS = ["review_id", "ingested_at", "text", "stars", "business_id", "date"]


def daily_outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    usable = batch.where(
        F.col("business_id").isNotNull() & F.col("date").isNotNull() & valid_rating("stars").isNotNull()
    )
    on_time = F.col("ingested_at") <= F.col("date") + F.expr(LATE_AFTER)
    return {
        "on_time": usable.where(on_time).select(*ON_TIME_COLUMNS),
        "late": usable.where(~on_time).select(*ON_TIME_COLUMNS),
    }


def run_daily_business_ratings(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count and mean of on-time ratings per business and day written; rows
    arriving more than 30 days late go to a side log.  Each review counts
    once, through its earliest qualifying delivery."""
    run_to_logs(review_stream(spark, source, max_files_per_trigger), out_dir, checkpoint, daily_outputs)
    schema = T.StructType([f for f in REVIEW_SCHEMA.fields if f.name in ON_TIME_COLUMNS])
    first = _earliest(read_log(spark, out_dir, "on_time", schema).drop("batch_id"), ON_TIME_COLUMNS)
    rating = parse_rating("stars")
    result = first.groupBy("business_id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(rating).alias("mean_rating"),
        F.count_if(rating >= 4).alias("n_positive"),
    )
    return _write_result(result, out_dir, "daily_ratings")


def late_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late deliveries per business and day written, from the side log: their
    number and the longest delay."""
    schema = T.StructType([f for f in REVIEW_SCHEMA.fields if f.name in ON_TIME_COLUMNS])
    late = read_log(spark, out_dir, "late", schema)
    return late.groupBy("business_id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_late"), F.max(F.col("ingested_at") - F.col("date")).alias("max_delay")
    )


# ---------------------------------------------------------------------------
# Arrivals per city and month, joined to the static business table.

CITY_COLUMNS = ["review_id", "ingested_at", "text", "stars", "city"]


def run_city_review_counts(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, businesses: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reviews arriving per city and month, each review counted once through
    its earliest delivery of a known business with a city."""
    places = businesses.where(F.col("city").isNotNull()).select("business_id", "city")
    stream = review_stream(spark, source, max_files_per_trigger).join(places, "business_id")

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"arrivals": batch.select(*CITY_COLUMNS)}

    run_to_logs(stream, out_dir, checkpoint, outputs)
    schema = T.StructType(
        [f for f in REVIEW_SCHEMA.fields if f.name in CITY_COLUMNS] + [T.StructField("city", T.StringType())]
    )
    first = _earliest(read_log(spark, out_dir, "arrivals", schema).drop("batch_id"), CITY_COLUMNS)
    result = first.groupBy("city", F.trunc(F.col("ingested_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews")
    )
    return _write_result(result, out_dir, "city_counts")


# ---------------------------------------------------------------------------
# Running trigram counts.

TEXT_COLUMNS = ["review_id", "ingested_at", "text", "stars"]


def run_trigram_counts(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, min_count: int = 51,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trigram counts over streamed review text (each review once, through its
    earliest delivery with text), reporting those seen min_count times."""

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"texts": batch.where(F.col("text").isNotNull()).select(*TEXT_COLUMNS)}

    run_to_logs(review_stream(spark, source, max_files_per_trigger), out_dir, checkpoint, outputs)
    schema = T.StructType([f for f in REVIEW_SCHEMA.fields if f.name in TEXT_COLUMNS])
    first = _earliest(read_log(spark, out_dir, "texts", schema).drop("batch_id"), TEXT_COLUMNS)
    words = first.select(tokenize(clean_text("text")).alias("w"))
    counts = words.select(F.explode(trigrams("w")).alias("trigram")).groupBy("trigram").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _write_result(counts.where(F.col("n") >= min_count), out_dir, "trigram_counts")
