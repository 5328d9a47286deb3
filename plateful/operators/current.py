"""Current review versions.

Reviews are delivered as a stream of records: exact re-deliveries, later edits
of the same review_id, and fragments.  The current version of a review is the
delivery with the greatest ``ingested_at``; among deliveries tied on it, the
greatest text, then the greatest stars, with null lowest.  Remaining columns
break any further tie so the choice never depends on row order.

The choice is one ``max`` over a struct whose field order is the tie order.
It is a plain aggregate, so Spark combines map-side before the shuffle: a
review_id delivered millions of times costs one partial row per task, not a
hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateful.runtime import checkpoint_dir

# Tie order for choosing the current version: latest arrival, then text, then
# stars (nulls lowest, as in Spark's struct ordering), then the rest.
TIE_ORDER = ["ingested_at", "text", "stars", "user_id", "business_id", "date", "useful", "funny", "cool"]


def _tie_fields(df: DataFrame) -> list[str]:
    return [c for c in TIE_ORDER if c in df.columns]


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id: its current version, columns as delivered.

    With ``columns`` only those are returned (with review_id).  When they do
    not include the text, the text is kept out of the shuffle: see
    ``_current_without_text``.  Columns beyond the review columns must be
    functions of the row (such as a text-present flag); they come last in
    the tie order.
    """
    if columns is not None and "text" not in columns and "text" in reviews.columns:
        return _current_without_text(reviews, [c for c in columns if c != "review_id"])
    fields = _tie_fields(reviews)
    derived = [c for c in reviews.columns if c not in fields and c != "review_id"]
    latest = reviews.groupBy("review_id").agg(F.max(F.struct(*fields, *derived)).alias("v"))
    out = latest.select("review_id", *[F.col(f"v.{c}").alias(c) for c in fields + derived]).select(*reviews.columns)
    return out if columns is None else out.select("review_id", *[c for c in columns if c != "review_id"])


# Characters of text that order deliveries in the narrow aggregate.  Only
# deliveries that share the latest arrival and this prefix but differ later in
# the text need their full rows.
TEXT_PREFIX = 64

# Contested review ids up to this count are broadcast to pick their full rows
# out of the reviews scan map-side (22-character ids: about 100 MB); beyond it
# the full rows are found with a shuffle semi-join.
MAX_BROADCAST_CONTESTED = 1_000_000


def _current_without_text(reviews: DataFrame, wanted: list[str]) -> DataFrame:
    """Current versions of the ``wanted`` columns without shuffling text.

    Per review_id the aggregate orders deliveries by arrival, a text prefix,
    two hashes of the full text and then the remaining tie columns, and keeps
    only narrow columns.  The greatest (arrival, prefix, hashes) and the
    greatest (arrival, prefix, inverted hashes) agree exactly when every
    delivery at the latest arrival and greatest prefix has the same text; the
    rest of the tie order then decides, so the narrow columns are the answer.
    Review_ids whose tied deliveries differ beyond the prefix are contested
    and resolved again from full rows.

    The aggregate is pinned with a reliable checkpoint so the contested ids can
    be counted before choosing how to fetch their rows: none (the usual case)
    means no second pass; a bounded number is broadcast into the reviews scan;
    more use a shuffle semi-join.
    """
    text = F.col("text")
    prefix = F.substring(text, 1, TEXT_PREFIX)
    t1, t2 = F.xxhash64(text), F.hash(text).cast("long")
    rest = [c for c in _tie_fields(reviews) if c not in ("ingested_at", "text")]
    extra = [c for c in wanted if c not in rest and c != "ingested_at"]
    top = reviews.groupBy("review_id").agg(
        F.max(F.struct("ingested_at", prefix.alias("_p"), t1.alias("_t1"), t2.alias("_t2"), *rest, *extra)).alias("hi"),
        F.max(
            F.struct("ingested_at", prefix.alias("_p"), F.bitwise_not(t1).alias("_n1"), F.bitwise_not(t2).alias("_n2"))
        ).alias("lo"),
    )
    tied = (F.col("hi._t1") != F.bitwise_not(F.col("lo._n1"))) | (F.col("hi._t2") != F.bitwise_not(F.col("lo._n2")))
    checkpoint_dir(reviews.sparkSession)
    top = top.select("review_id", "hi", tied.alias("contested")).checkpoint(eager=True)
    settled = top.where(~F.col("contested")).select("review_id", *[F.col(f"hi.{c}").alias(c) for c in wanted])
    contested = top.where(F.col("contested")).select("review_id")
    n_contested = contested.count()
    if n_contested == 0:
        return settled
    ids = F.broadcast(contested) if n_contested <= MAX_BROADCAST_CONTESTED else contested
    resolved = current_reviews(reviews.join(ids, "review_id", "left_semi")).select("review_id", *wanted)
    return settled.unionByName(resolved)
