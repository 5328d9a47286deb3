"""Streaming jobs: the final tables against DuckDB, for one batch and for many
batches with a stop and restart in the middle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plateful.plans import streams as ST
from plateful.sources import tables
from plateful.streaming import jobs
from tests.oracle import assert_same_rows

CASES = [
    (ST.stream_review_ingest, ST.STREAM_REVIEW_INGEST_SQL),
    (ST.stream_liked_baskets, ST.STREAM_LIKED_BASKETS_SQL),
    (ST.stream_daily_business_ratings, ST.STREAM_DAILY_BUSINESS_RATINGS_SQL),
    (ST.stream_city_review_counts, ST.STREAM_CITY_REVIEW_COUNTS_SQL),
    (ST.stream_trigram_counts, ST.STREAM_TRIGRAM_COUNTS_SQL),
    (ST.stream_review_quarantine, ST.STREAM_REVIEW_QUARANTINE_SQL),
    (ST.late_review_deliveries, ST.LATE_REVIEW_DELIVERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _deliver(spark, data_dir, folder, parts):
    """Writes the reviews table, in stored order, as ``parts`` delivery files."""
    rows = tables.reviews(spark, data_dir).withColumn("_pos", F.monotonically_increasing_id())
    n = rows.count()
    bounds = [round(n * i / parts) for i in range(parts + 1)]
    ordered = rows.withColumn("_rank", F.row_number().over(Window.orderBy("_pos")) - 1)
    for i in range(parts):
        chunk = ordered.where((F.col("_rank") >= bounds[i]) & (F.col("_rank") < bounds[i + 1])).drop("_pos", "_rank")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return [os.path.join(folder, f"part-{i:03d}") for i in range(parts)]


def test_batching_and_restart_do_not_change_results(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    staged = _deliver(spark, sf001, os.path.join(scratch, "staged"), 4)
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    businesses = tables.businesses(spark, sf001)

    def land(i):
        for f in os.listdir(staged[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged[i], f), os.path.join(landing, f"d{i}-{f}"))

    land(0)
    land(1)
    jobs.run_liked_baskets(spark, landing, out + "-b", ckpt + "-b", businesses, max_files_per_trigger=1)
    jobs.run_review_ingest(spark, landing, out, ckpt, max_files_per_trigger=1)
    land(2)
    land(3)
    # Restart from the same checkpoints; already consumed files are not read again.
    current = jobs.run_review_ingest(spark, landing, out, ckpt, max_files_per_trigger=1)
    baskets = jobs.run_liked_baskets(spark, landing, out + "-b", ckpt + "-b", businesses, max_files_per_trigger=1)
    assert_same_rows(current, sf001, ST.STREAM_REVIEW_INGEST_SQL)
    assert_same_rows(baskets, sf001, ST.STREAM_LIKED_BASKETS_SQL)
    batches = spark.read.parquet(os.path.join(out, "valid")).select("batch_id").distinct().count()
    assert batches == 4
