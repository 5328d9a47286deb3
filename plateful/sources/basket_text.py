"""Basket text shards: one basket per line, no header.

A line holds one bare item, or several items inside one double-quoted field
separated by ``', '``.  Shards are read as a table of ``(shard, line_no,
line)``, the same shape as the ``basket_lines`` table, and written back in
the same format.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateful.functions.baskets import format_basket_line, item_set, parse_basket_line


def read_basket_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Reads shard files into ``(shard, line_no, line)``, every line once.

    Large files are read in splits.  A line's number is its place in its split after the
    lines of the file's earlier splits, so only the number of lines of each split is shuffled.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_name").alias("shard"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    splits = lines.groupBy("file", "start").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file").orderBy("start")) - F.col("n")
    numbered = lines.join(splits.select("file", "start", "first", earlier.alias("earlier")), ["file", "start"])
    return numbered.select("shard", (F.col("earlier") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``items`` (as written, repeats kept) and ``distinct_items`` (sorted set)."""
    items = parse_basket_line("line")
    return lines.withColumn("items", items).withColumn("distinct_items", item_set("items"))


def line_baskets(lines: DataFrame) -> DataFrame:
    """Every line with at least one item as a basket of distinct sorted items."""
    return (
        lines.select(item_set(parse_basket_line("line")).alias("items"))
        .where(F.size("items") > 0)
    )


def write_basket_lines(baskets: DataFrame, path: str, items_col: str = "items") -> None:
    """Writes one text line per basket to a new folder, no header.

    Refuses (raises) when the folder already exists, writing nothing.
    """
    jvm_path = baskets.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = baskets.sparkSession._jsc.hadoopConfiguration()
    if jvm_path.getFileSystem(hadoop_conf).exists(jvm_path) or os.path.exists(path):
        raise FileExistsError(f"basket folder already exists: {path}")
    baskets.select(format_basket_line(items_col).alias("value")).write.mode("errorifexists").text(path)
