"""Approximate summaries that stay cheap on skewed data.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles) merge map-side, so a business with a tenth of all
reviews costs one sketch per task rather than one hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateful.functions.text import clean_text, tokenize, trigrams
from plateful.functions.reviews import valid_rating
from plateful.operators.current import current_reviews
from plateful.plans.reviews import current
from plateful.sources import tables

# The distinct-count sketch has 2 to this power registers; small groups are counted exactly.
DISTINCT_LOG_REGISTERS = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers(spark: SparkSession, data_dir: str, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Estimated distinct users per business among current reviews."""
    cur = current(spark, data_dir, ["business_id", "user_id"]).where(F.col("business_id").isNotNull())
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers))
    return cur.groupBy("business_id").agg(F.coalesce(users, F.lit(0)).cast("double").alias("distinct_users"))


def approx_text_length_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated quartiles of text length (code points) per valid rating."""
    measured = tables.reviews(spark, data_dir).withColumn("len", F.length("text"))
    rows = (
        current_reviews(measured, ["stars", "len"])
        .withColumn("rating", valid_rating("stars"))
        .where(F.col("rating").isNotNull() & F.col("len").isNotNull())
        .select("rating", "len")
    )
    q = F.percentile_approx("len", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("rating").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "rating", "n",
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
    )


def approx_frequent_trigrams(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent trigrams over all current review text.

    Counts are combined map-side and the k largest are kept with a bounded
    top-k, so the reported counts are exact (within any allowed error).
    """
    words = current(spark, data_dir).where(F.col("text").isNotNull()).select(
        tokenize(clean_text("text")).alias("words")
    )
    counts = words.select(F.explode(trigrams("words")).alias("trigram")).groupBy("trigram").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = [F.col("n").desc(), F.col("trigram").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "trigram", F.col("n").cast("double").alias("n_approx")
    )
