"""Raw CSV review exports: one table row per exported file.

Each ``body`` is a whole CSV file: an optional byte-order mark, a header
naming the columns in any order, then records whose quoted fields may hold
commas, doubled quotes and line breaks.  Splitting, mapping by header name and
typing are all Spark expressions.  The patterns are possessive throughout, so
they never backtrack and take fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateful.functions.reviews import parse_rating

# Columns an export may carry, in the order they are reported.
EXPORT_COLUMNS = ("review_id", "user_id", "business_id", "stars", "date", "text", "useful", "funny", "cool")
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

_QUOTED = r'"(?:[^"]++|"")*+"?+'
# A carriage return alone belongs to the field; before a line feed it ends the record.
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
# A record starts with anything but a record end, which passes over blank lines.
_RECORD = rf"(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def _fields(record: Column) -> Column:
    """The record's fields, without their quotes.  The comma put in front gives
    every field one, empty ones included."""
    written = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))
    return F.transform(
        written,
        lambda f: F.when(
            f.startswith('"'), F.replace(F.regexp_replace(f, r'\A"((?:[^"]++|"")*+)"?+', "$1"), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


def raw_records(exports: DataFrame) -> DataFrame:
    """One row per record of every file, fields as text mapped by header name.

    Blank lines are not records; empty fields are null.
    """
    files = exports.select("file_name", F.regexp_replace("body", r"\A\x{FEFF}", "").alias("body"))
    records = files.select(
        "file_name",
        F.transform(_fields(F.regexp_extract("body", _RECORD, 1)), lambda name: F.trim(name)).alias("header"),
        F.posexplode(F.regexp_extract_all("body", F.lit(_RECORD), F.lit(1))).alias("record_no", "record"),
    ).where("record_no > 0")
    split = records.select("file_name", "record_no", "header", _fields(F.col("record")).alias("fields"))
    return split.select(
        "file_name", "record_no",
        *[
            F.nullif(F.get("fields", (F.array_position("header", c) - 1).cast("int")), F.lit("")).alias(c)
            for c in EXPORT_COLUMNS
        ],
        (F.size("fields") >= F.size("header")).alias("is_complete"),
    )


def typed_records(raw: DataFrame) -> DataFrame:
    """Typed review rows: stars a number, date a timestamp, votes whole numbers;
    anything unreadable becomes null."""
    return raw.select(
        "file_name", "record_no", "review_id", "user_id", "business_id",
        parse_rating("stars").alias("stars"),
        F.try_to_timestamp(F.col("date"), F.lit(DATE_FORMAT)).cast("timestamp_ntz").alias("date"),
        "text",
        *[F.col(c).try_cast("int").alias(c) for c in ("useful", "funny", "cool")],
        "is_complete",
        F.col("stars").alias("raw_stars"),
        F.col("date").alias("raw_date"),
    )


def quarantine(typed: DataFrame) -> DataFrame:
    """Records with unreadable stars or date, or missing fields, with the reason."""
    reason = (
        F.when(~F.col("is_complete"), "missing_fields")
        .when(F.col("raw_stars").isNotNull() & F.col("stars").isNull(), "bad_stars")
        .when(F.col("raw_date").isNotNull() & F.col("date").isNull(), "bad_date")
    )
    return typed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_name", "record_no", "reason", "raw_stars", "raw_date"
    )
