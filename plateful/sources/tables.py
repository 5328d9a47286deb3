"""Reading the review site's tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: Catalyst prunes the columns a query never uses and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESSES = "businesses"
REVIEWERS = "reviewers"
REVIEWS = "reviews"
BASKET_LINES = "basket_lines"
REVIEW_EXPORTS = "review_exports"

# Declared schema of a review delivery, for streaming reads.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("funny", T.IntegerType()),
        T.StructField("cool", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_TEXT, _COUNT, _NUMBER = T.StringType(), T.LongType(), T.DoubleType()

# Columns and types of the site's three dumps.
DUMP_SCHEMAS = {
    BUSINESSES: _schema(
        business_id=_TEXT, name=_TEXT, neighborhood=_TEXT, address=_TEXT, city=_TEXT, state=_TEXT, postal_code=_TEXT,
        latitude=_NUMBER, longitude=_NUMBER, stars=_NUMBER, review_count=_COUNT, is_open=T.IntegerType(), categories=_TEXT,
    ),
    REVIEWERS: _schema(
        user_id=_TEXT, name=_TEXT, review_count=_COUNT, member_since=_TEXT, useful=_COUNT, funny=_COUNT, cool=_COUNT,
        fans=_COUNT, elite=_TEXT, average_stars=_NUMBER,
    ),
    REVIEWS: REVIEW_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BUSINESSES)


def reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEWERS)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEWS)


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BASKET_LINES)


def review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEW_EXPORTS)
