"""Connected components of a table of links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateful.runtime import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each node with a link.

    ``links`` has long columns ``a`` and ``b``.  Every round points each node's
    larger neighbours, then its smaller ones, at the smallest of them, until all
    of a component point at one node.  A node with many links is only ever
    aggregated and joined.  Rounds are cut by checkpoints.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        edges = (
            smaller.select("u", F.col("m").alias("v"))
            .union(smaller.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u <> v").distinct().checkpoint()
        )
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    ).distinct()
