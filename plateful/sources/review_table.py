"""The stored table of current reviews, one row per review id, with a keyed merge.

Reviews lie in buckets by the hash of their id.  A merge compares the deliveries with the
buckets they fall into and rewrites only those in which a review changes.  It keeps the
greatest delivery of each review and the set of versions seen, so deliveries can come in any
batches and order, and applying one again changes no file.  Spark swaps rewritten buckets in
one after another: if a job dies just then, merge the deliveries again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateful.operators.current import TIE_ORDER
from plateful.runtime import path_exists, remove_scratch, scratch_path
from plateful.sources.tables import REVIEW_COLUMNS


def _version(row: list[str]) -> Column:
    """A hash of a delivered row; nulls count, wherever they stand."""
    return F.xxhash64(*row, *[F.isnull(c) for c in row])


class ReviewTable:
    """Current reviews in the folder ``path``, which the first merge makes.

    It then has as many ``buckets`` as given, or as the session's shuffles have partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self._new_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _stored(self) -> DataFrame | None:
        """The stored rows: ``review_id``, ``current``, ``versions``, and the partitions ``buckets`` and ``bucket``."""
        return self.spark.read.parquet(self.path) if path_exists(self.spark, self.path) else None

    def reviews(self) -> DataFrame:
        """The review columns of every current review, and ``n_versions``, the distinct rows delivered for it."""
        current = [F.col(f"current.{c}").alias(c) for c in REVIEW_COLUMNS if c != "review_id"]
        return self._stored().select("review_id", *current, F.size("versions").cast("long").alias("n_versions"))

    def merge(self, deliveries: DataFrame) -> int:
        """Adds deliveries, given with the review columns; returns how many reviews are new or changed."""
        stored = self._stored()
        buckets = stored.select("buckets").first()["buckets"] if stored is not None else self._new_buckets
        new = deliveries.groupBy("review_id").agg(
            F.max(F.struct(*TIE_ORDER)).alias("current"), F.collect_set(_version(REVIEW_COLUMNS)).alias("versions")
        ).select("*", F.lit(buckets).alias("buckets"), F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int").alias("bucket"))
        if stored is None:
            new.repartition(F.col("bucket")).write.partitionBy("buckets", "bucket").parquet(self.path)
            return self._stored().count()

        changes_path, merged_path = scratch_path(self.spark, "review_changes"), scratch_path(self.spark, "merged_reviews")
        old = stored.select("bucket", "review_id", F.col("current").alias("old"), F.col("versions").alias("seen"))
        changed = F.col("seen").isNull() | (F.size(F.array_except("versions", "seen")) > 0)
        new.join(old, ["bucket", "review_id"], "left").where(changed).select(
            "review_id", F.greatest("current", "old").alias("current"),
            F.array_union("versions", F.coalesce("seen", F.array().cast("array<long>"))).alias("versions"), "buckets", "bucket",
        ).write.parquet(changes_path)
        changes = self.spark.read.parquet(changes_path)
        touched = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
        n_changed = changes.count()
        if touched:
            kept = stored.where(F.col("bucket").isin(touched)).join(changes, ["bucket", "review_id"], "left_anti")
            kept.select(*changes.columns).union(changes).write.parquet(merged_path)
            merged = self.spark.read.parquet(merged_path).repartition(F.col("bucket"))
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("buckets", "bucket").parquet(self.path)
            remove_scratch(self.spark, merged_path)
        remove_scratch(self.spark, changes_path)
        return n_changed
