"""Ingest jobs: raw CSV exports into typed review rows and a quarantine, and into the current reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateful.functions.reviews import valid_rating
from plateful.operators.profile import column_profile
from plateful.runtime import checkpoint_dir, path_exists, remove_scratch, scratch_path
from plateful.sources import tables
from plateful.sources.csv_tables import read_csv_table
from plateful.sources.review_exports import quarantine, raw_records, typed_records
from plateful.sources.review_table import ReviewTable

REVIEW_COLUMNS = [
    "file_name", "record_no", "review_id", "user_id", "business_id", "stars", "date", "text",
    "useful", "funny", "cool", "is_complete",
]


def parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_records(raw_records(tables.review_exports(spark, data_dir)))


def ingest_exports(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes the typed rows to ``out_dir/reviews`` and the records with
    unreadable stars, dates or missing fields to ``out_dir/quarantine`` (both
    Parquet, both new); returns the two tables as written."""
    parsed = parsed_exports(spark, data_dir)
    parsed.select(*REVIEW_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/reviews")
    quarantine(parsed).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/reviews"), spark.read.parquet(f"{out_dir}/quarantine")


def review_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed review rows, one per record of every exported CSV file, as written
    with their quarantine to ``out_dir`` (default: a new folder under the
    checkpoint folder)."""
    return ingest_exports(spark, data_dir, out_dir or scratch_path(spark, "review-ingest"))[0]


def review_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records that cannot be typed: missing fields, or a rating or date
    that does not read, with file name, record number and reason."""
    return quarantine(parsed_exports(spark, data_dir))


DUMP_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({f.name}) AS n_null, count(DISTINCT {f.name}) AS n_distinct FROM {table}"
    for table, schema in tables.DUMP_SCHEMAS.items() for f in schema.fields
)


def load_dumps(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the site's dumps of businesses, reviewers and reviews, and profiles every loaded column.

    ``dump_dir`` has a header CSV file, or a folder of them, named as each table.  Columns go
    by their header; a missing or unknown one is an error.  The typed tables are written to
    ``out_dir`` (by default a new folder under the checkpoint folder), where every job here
    can read them.
    """
    out_dir = out_dir or scratch_path(spark, "loaded-dumps")
    loaded = {name: read_csv_table(spark, f"{dump_dir}/{name}", schema) for name, schema in tables.DUMP_SCHEMAS.items()}
    profiles = []
    for name, rows in loaded.items():
        rows.write.parquet(tables.table_path(out_dir, name))
        profile = column_profile(tables.read_table(spark, out_dir, name))
        profiles.append(profile.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, profiles)


def _set_aside(records: DataFrame, path: str) -> None:
    """Adds export records to the quarantine table at ``path``, each once."""
    if path_exists(records.sparkSession, path):
        known = records.sparkSession.read.parquet(path).select("file_name", "record_no")
        records = records.join(known, ["file_name", "record_no"], "left_anti").persist()
        if records.isEmpty():
            return
    records.write.mode("append").parquet(path)


def unusable_reason() -> Column:
    """Why an export record can't become a current review; null for those that can."""
    return (
        F.when(~F.col("is_complete"), "missing_fields")
        .when(F.col("review_id").isNull(), "no_id")
        .when(F.col("stars").isNull() | ~F.col("stars").between(1, 5), "bad_stars")
        .when(F.col("date").isNull(), "bad_date")
    )


def added_reviews(usable: DataFrame, current_reviews: DataFrame) -> DataFrame:
    """The latest version of each exported review without a current one."""
    order = ["date", "text", "stars", "business_id", "user_id", "raw_stars", "useful", "funny", "cool"]
    latest = usable.groupBy("review_id").agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select("review_id", "latest.*").join(current_reviews, "review_id", "left_anti")


def review_backfill(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Adds exported reviews that have no current version to the stored current reviews.

    Returns, for each business with a validly rated review, the number and mean of its
    ratings before, the reviews added, and the mean since.  ``table_dir`` holds the stored
    reviews, which first take in all deliveries; ``quarantine_dir`` the export records that
    can't be used, with the reason.  Both are new folders under the checkpoint folder by
    default.  Running the job again on the same folders changes no file.

    Added reviews have no arrival time, so any delivery of the same review replaces them.
    """
    table = ReviewTable(spark, table_dir or scratch_path(spark, "current-reviews"))
    table.merge(tables.reviews(spark, data_dir))
    checked_path = scratch_path(spark, "checked-exports")
    parsed_exports(spark, data_dir).withColumn("reason", unusable_reason()).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    unusable = checked.where(F.col("reason").isNotNull()).select("file_name", "record_no", "reason", "raw_stars", "raw_date")
    _set_aside(unusable, quarantine_dir or scratch_path(spark, "unusable-exports"))

    stored = table.reviews()
    added_path = scratch_path(spark, "added-reviews")
    added_reviews(checked.where(F.col("reason").isNull()), stored).write.parquet(added_path)
    added = spark.read.parquet(added_path)

    rated = stored.select("business_id", valid_rating("stars").alias("stars"), F.lit(0).alias("new")).where(F.col("stars").isNotNull())
    both = rated.union(added.select("business_id", "stars", F.lit(1))).where(F.col("business_id").isNotNull())
    before = F.when(F.col("new") == 0, F.col("stars"))
    checkpoint_dir(spark)
    # Kept from the merge below, which rewrites the reviews it is made from.
    summary = both.groupBy("business_id").agg(
        F.count(before).alias("n_before"), F.avg(before).alias("mean_before"),
        F.sum("new").alias("n_added"), F.avg("stars").alias("mean_after"),
    ).checkpoint()
    arrived = F.lit(None).cast("timestamp_ntz").alias("ingested_at")
    table.merge(added.select(
        "review_id", "user_id", "business_id", F.col("raw_stars").alias("stars"), "date", "text", "useful", "funny", "cool", arrived,
    ))
    remove_scratch(spark, added_path)
    remove_scratch(spark, checked_path)
    return summary
