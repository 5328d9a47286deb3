"""CSV export ingest: hand-made files and DuckDB's CSV reader as a second parser."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from plateful.operators.profile import column_profile
from plateful.plans import ingest
from plateful.sources import tables
from plateful.sources.csv_tables import read_csv_table, write_csv_table
from plateful.sources.review_exports import quarantine, raw_records, typed_records
from tests.oracle import assert_same_rows

# Made-up export files for the test: a BOM and CRLF line ends, a reordered
# header, a quoted text with a comma, doubled quotes and a line break, a short
# record, an empty vote field and an unreadable rating.
FILE_A = (
    "﻿review_id,user_id,business_id,stars,date,text,useful,funny,cool\r\n"
    'AAAAAAAAAAAAAAAAAAAAAA,u1,b1,4,2015-01-02 03:04:05,"Great, really ""great""\r\nfood",1,0,2\r\n'
    "BBBBBBBBBBBBBBBBBBBBBB,u2,b2,five,2015-01-02 03:04:05,plain,,0,0\r\n"
)
FILE_B = (
    "review_id,text,stars,date,user_id,business_id,useful,funny,cool\n"
    "CCCCCCCCCCCCCCCCCCCCCC,\"multi\nline\",3,2019-13-45 00:00:00,u3,b3,0,0,0\n"
    "DDDDDDDDDDDDDDDDDDDDDD,short,2,2010-05-06 07:08:09\n"
)


def _exports(spark):
    return spark.createDataFrame([("a.csv", FILE_A), ("b.csv", FILE_B)], "file_name string, body string")


def test_hand_made_files(spark):
    typed = typed_records(raw_records(_exports(spark)))
    rows = {(r["file_name"], r["record_no"]): r for r in typed.collect()}
    assert set(rows) == {("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 2)}
    a1 = rows[("a.csv", 1)]
    assert a1["review_id"] == "AAAAAAAAAAAAAAAAAAAAAA"
    assert a1["text"] == 'Great, really "great"\r\nfood'
    assert a1["stars"] == 4.0 and a1["useful"] == 1 and a1["cool"] == 2 and a1["is_complete"]
    a2 = rows[("a.csv", 2)]
    assert a2["stars"] is None and a2["useful"] is None and a2["funny"] == 0
    b1 = rows[("b.csv", 1)]
    assert b1["text"] == "multi\nline" and b1["user_id"] == "u3" and b1["date"] is None and b1["stars"] == 3.0
    b2 = rows[("b.csv", 2)]
    assert not b2["is_complete"] and b2["user_id"] is None and b2["date"].year == 2010
    reasons = {(r["file_name"], r["record_no"]): r["reason"] for r in quarantine(typed).collect()}
    assert reasons == {("a.csv", 2): "bad_stars", ("b.csv", 1): "bad_date", ("b.csv", 2): "missing_fields"}


def test_long_fields_lone_returns_and_blank_lines(spark):
    # A made-up file: a text of 300,000 characters, a carriage return inside a
    # plain field, blank lines, an empty first field and no line end at the end.
    long_text = 'a ""quoted"" word,\n' * 15_000
    body = f'review_id,text,stars\n\nr1,"{long_text}",4\n\r\nr2,one\rtwo,5\r\n,"",3'
    files = spark.createDataFrame([("x.csv", body), ("empty.csv", ""), ("none.csv", None), ("head.csv", "review_id,text\n")], "file_name string, body string")
    rows = sorted(typed_records(raw_records(files)).collect(), key=lambda r: r["record_no"])
    assert [(r["record_no"], r["review_id"], r["text"], r["stars"]) for r in rows] == [
        (1, "r1", long_text.replace('""', '"'), 4.0), (2, "r2", "one\rtwo", 5.0), (3, None, None, 3.0),
    ]


def test_matches_duckdb_csv_reader(spark, sf001, scratch):
    bodies = tables.review_exports(spark, sf001).collect()
    got = ingest.review_csv_ingest(spark, sf001)
    n_ours = got.count()
    con = duckdb.connect()
    total = 0
    for row in bodies:
        path = os.path.join(scratch, row["file_name"])
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(row["body"])
        rel = con.execute(
            f"SELECT review_id, text FROM read_csv('{path}', header=true, all_varchar=true, quote='\"', "
            "escape='\"', null_padding=true, strict_mode=false, parallel=false)"
        ).fetchall()
        ours = got.where(F.col("file_name") == row["file_name"]).orderBy("record_no").select("review_id", "text").collect()
        assert [(r[0], r[1]) for r in ours] == rel
        total += len(rel)
    assert n_ours == total


def test_ingest_writes_rows_and_quarantine(spark, sf001, scratch):
    out = os.path.join(scratch, "ingested")
    rows, bad = ingest.ingest_exports(spark, sf001, out)
    assert rows.count() == ingest.review_csv_ingest(spark, sf001).count()
    assert bad.count() >= 1
    assert set(r["reason"] for r in bad.collect()) <= {"missing_fields", "bad_stars", "bad_date"}


def test_csv_table_round_trip_keeps_quotes_and_line_breaks(spark, sf0001, scratch):
    from plateful.sources.tables import REVIEW_SCHEMA

    original = tables.reviews(spark, sf0001)
    path = os.path.join(scratch, "reviews-csv")
    write_csv_table(original, path)
    back = read_csv_table(spark, path, REVIEW_SCHEMA)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert original.where(F.col("text").contains("\n")).count() > 0


def test_csv_table_types_junk_as_null(spark, scratch):
    from pyspark.sql import types as T


    path = os.path.join(scratch, "junk.csv")
    # Made-up rows for the test: a quoted comma and line break, a rating word, an empty vote.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,stars,text,useful\nx1,4.0,"a, b\nc",3\nx2,five,plain,\n')
    schema = T.StructType([
        T.StructField("id", T.StringType()), T.StructField("stars", T.DoubleType()),
        T.StructField("text", T.StringType()), T.StructField("useful", T.IntegerType()),
    ])
    rows = sorted(read_csv_table(spark, path, schema).collect())
    assert [tuple(r) for r in rows] == [("x1", 4.0, "a, b\nc", 3), ("x2", None, "plain", None)]


def test_csv_table_keeps_null_and_empty_text_apart(spark, scratch):
    texts = ["", None, " ", " a ", '"', '""', 'x"y', "\\", '\\"', "a\rb", "\r\n", "\n", "\t", ",", "#", "null", "\\N", "é😀"]
    rows = spark.createDataFrame([(text, i, texts[i - 1]) for i, text in enumerate(texts)], "z string, i int, a string")
    write_csv_table(rows.repartition(3), f"{scratch}/t")
    assert sorted(read_csv_table(spark, f"{scratch}/t", rows.schema).collect(), key=lambda r: r["i"]) == rows.collect()


def test_dumps_are_loaded_by_header_and_profiled(spark, odd_dir, scratch):
    for name in tables.DUMP_SCHEMAS:
        table = tables.read_table(spark, odd_dir, name)
        write_csv_table(table.select(*sorted(table.columns, reverse=True)), f"{scratch}/dumps/{name}")
    profile = ingest.load_dumps(spark, f"{scratch}/dumps", f"{scratch}/loaded")
    assert_same_rows(profile, odd_dir, ingest.DUMP_PROFILE_SQL)
    for name in tables.DUMP_SCHEMAS:
        before, after = tables.read_table(spark, odd_dir, name), tables.read_table(spark, f"{scratch}/loaded", name)
        assert before.dtypes == after.dtypes
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_a_dump_with_an_unknown_column_is_refused(spark, sf0001, scratch):
    for name in tables.DUMP_SCHEMAS:
        write_csv_table(tables.read_table(spark, sf0001, name).limit(5).withColumn("extra", F.lit(1)), f"{scratch}/dumps/{name}")
    with pytest.raises(ValueError, match="extra"):
        ingest.load_dumps(spark, f"{scratch}/dumps", f"{scratch}/loaded")


def test_column_profile_of_odd_numbers_and_empty_tables(spark):
    rows = spark.createDataFrame([(0.0, "a"), (-0.0, "b" * 100), (float("nan"), "b" * 100), (float("nan"), None), (None, "")], "x double, t string")
    assert sorted(tuple(r) for r in column_profile(rows).collect()) == [("t", 5, 1, 3), ("x", 5, 1, 2)]
    assert sorted(tuple(r) for r in column_profile(rows.limit(0)).collect()) == [("t", 0, 0, 0), ("x", 0, 0, 0)]
