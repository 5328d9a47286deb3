"""The stored current reviews and the jobs that merge into them."""

from __future__ import annotations

import csv
import io
import os
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plateful.plans import ingest, reviews
from plateful.sources import tables
from plateful.sources.review_table import ReviewTable
from tests.oracle import assert_same_rows, duckdb_rows


def _files(*folders: str) -> dict[str, tuple[int, int]]:
    """Every file below the folders with its size and time of change."""
    found = [os.path.join(at, name) for folder in folders for at, _, names in os.walk(folder) for name in names]
    return {path: (os.stat(path).st_size, os.stat(path).st_mtime_ns) for path in found}


@pytest.mark.parametrize("batches", [1, 3])
def test_batches_in_any_order_give_the_latest_versions(spark, odd_dir, scratch, batches):
    deliveries = tables.reviews(spark, odd_dir)
    table = ReviewTable(spark, f"{scratch}/reviews", buckets=4)
    for batch in (2, 0, 1)[-batches:]:
        table.merge(deliveries.where(F.pmod(F.hash("ingested_at", "text"), F.lit(batches)) == batch % batches))
    assert_same_rows(table.reviews(), odd_dir, reviews.LATEST_REVIEW_VERSIONS_SQL)
    before = _files(table.path)
    assert table.merge(deliveries) == 0
    assert _files(table.path) == before


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, sf0001, scratch):
    deliveries = tables.reviews(spark, sf0001)
    table = ReviewTable(spark, f"{scratch}/reviews", buckets=8)
    table.merge(deliveries)
    before = _files(table.path)
    edited = deliveries.orderBy("review_id").limit(1).withColumn("stars", F.lit("2")).withColumn("ingested_at", F.lit(datetime(2030, 1, 1)).cast("timestamp_ntz"))
    assert table.merge(edited) == 1
    after = _files(table.path)
    changed = {os.path.dirname(path) for path in before.keys() ^ after.keys() if "bucket=" in path}
    assert len(changed) == 1
    row = table.reviews().join(edited.select("review_id"), "review_id").first()
    assert row["stars"] == "2" and row["n_versions"] >= 2


def _number(text: str | None) -> float | None:
    try:
        return float((text or "").strip(" "))
    except ValueError:
        return None


def _usable(spark, data_dir):
    """The latest usable export record of each review, by Python's CSV reader, and how many can't be used."""
    latest, unusable = {}, 0
    for file in tables.review_exports(spark, data_dir).collect():
        rows = csv.reader(io.StringIO(file["body"].removeprefix("﻿"), newline=""))
        header = [name.strip() for name in next(rows)]
        for fields in filter(None, rows):
            r = dict(zip(header, [f or None for f in fields]))
            stars = _number(r.get("stars"))
            try:
                date = datetime.strptime(r.get("date") or "", "%Y-%m-%d %H:%M:%S")
            except ValueError:
                date = None
            if len(fields) < len(header) or not r.get("review_id") or stars is None or not 1 <= stars <= 5 or date is None:
                unusable += 1
                continue
            key = (date, *[(r.get(c) is not None, r.get(c)) for c in ("text",)], stars, r.get("business_id") or "", r.get("user_id") or "")
            latest[r["review_id"]] = max(latest.get(r["review_id"], key), key)
    return {review: (key[-2] or None, key[2]) for review, key in latest.items()}, unusable


def test_backfill_matches_plain_python_and_repeats_without_change(spark, sf001, scratch):
    usable, n_unusable = _usable(spark, sf001)
    _, current = duckdb_rows(sf001, f"SELECT review_id, business_id, rating FROM ({reviews.CURRENT_VALID_SQL})")
    before, added = defaultdict(list), defaultdict(list)
    for _, business, rating in current:
        if business is not None and rating is not None:
            before[business].append(rating)
    for review, (business, stars) in usable.items():
        if business is not None and review not in {r[0] for r in current}:
            added[business].append(stars)
    folders = f"{scratch}/reviews", f"{scratch}/unusable"
    found = {r["business_id"]: r for r in ingest.review_backfill(spark, sf001, *folders).collect()}
    assert set(found) == set(before) | set(added) and sum(map(len, added.values())) > 0
    for business, r in found.items():
        old, new = before[business], added[business]
        assert (r["n_before"], r["n_added"]) == (len(old), len(new))
        assert r["mean_before"] == (pytest.approx(sum(old) / len(old)) if old else None)
        assert r["mean_after"] == pytest.approx(sum(old + new) / len(old + new))
    assert spark.read.parquet(folders[1]).count() == n_unusable > 0

    files = _files(*folders)
    again = ingest.review_backfill(spark, sf001, *folders).collect()
    assert sum(r["n_added"] for r in again) == 0
    assert _files(*folders) == files
