"""Removing lines that many documents share, batch by batch.

``LineRuns`` remembers the lines of all batches seen so far as sorted runs of
128-bit hashes: each batch leaves one run, and runs of one level are merged into a
run of the next level once there are several.  A new batch is first joined with the
runs, which are bucketed and sorted by hash, to leave out the lines that a run
already settles; only the rest is written.  So common lines are stored once and
adding a batch costs about as much as the batch is large, however long the history.

``drop_repeated_lines`` feeds a table of documents through such runs, the largest ids
first, and cuts the repeated lines from the texts.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateful.runtime import scratch_path
from plateful.sources.tables import read_table

MIN_DOCS = 3
MIN_CHARS = 20
BATCHES = 6
FANOUT = 3
# A line in more than one of so many stored lines is common.  There can't be more
# common lines than this, so a table of them is small enough to broadcast.
_COMMON = 4096
_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["line", "check"]


class _Run(NamedTuple):
    level: int
    table: str
    path: str


class LineRuns:
    """Lines of past batches with the number of documents and the largest id that hold each.

    ``min_docs``: from how many documents on a line is repeated; a run that holds so
    many settles the line for documents with smaller ids.  ``fanout``: how many runs
    of a level are merged into one of the next.
    """

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.runs: list[_Run] = []

    def add(self, lines: DataFrame) -> None:
        """Adds a batch: ``line`` and ``check`` (two hashes) and ``holder`` for each document and distinct line."""
        new = lines.groupBy(*_HASH).agg(F.count("*").alias("docs"), F.max("holder").alias("holder"))
        for run in self.runs:
            settled = self.spark.table(run.table).where(F.col("docs") >= self.min_docs).select(*_HASH, F.col("holder").alias("by"))
            same = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in _HASH]
            new = new.alias("new").join(settled.alias("old"), [*same, F.col("new.holder") <= F.col("old.by")], "left_anti")
        self._write(new, 0)
        level = 0
        while len(full := [r for r in self.runs if r.level == level]) >= self.fanout:
            self._write(self._merged(full), level + 1)
            self._remove(full)
            level += 1

    def repeated(self) -> DataFrame:
        """``line``, ``check``, ``docs`` and ``holder`` of the lines in ``min_docs`` documents or more.

        ``docs`` may leave out documents that came when the line was settled already.
        """
        return self._merged(self.runs).where(F.col("docs") >= self.min_docs)

    def close(self) -> None:
        """Removes the runs; what ``repeated`` gave must have been written before."""
        self._remove(list(self.runs))

    def _merged(self, runs: list[_Run]) -> DataFrame:
        """One row for each line of the runs, by merge joins of their sorted buckets."""

        def merge(rows: DataFrame, more: DataFrame) -> DataFrame:
            more = more.toDF(*_HASH, "more_docs", "more_holder")
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))
            return rows.join(more, _HASH, "full").select(*_HASH, docs.alias("docs"), F.greatest("holder", "more_holder").alias("holder"))

        return reduce(merge, [self.spark.table(r.table) for r in runs])

    def _write(self, rows: DataFrame, level: int) -> None:
        path = scratch_path(self.spark, "line_run")
        table = path.rsplit("/", 1)[1].replace("-", "_")
        # As many buckets as a shuffle has partitions: each task of the grouping writes whole buckets.
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.bucketBy(buckets, *_HASH).sortBy(*_HASH).option("path", path).saveAsTable(table)
        self.runs.append(_Run(level, table, path))

    def _remove(self, runs: list[_Run]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run.table}")
            path = self.spark._jvm.org.apache.hadoop.fs.Path(run.path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.runs.remove(run)


def _key(line: Column) -> Column:
    """A line as it is compared: without outer white space, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(_SPACES)), _UPPER, _UPPER.lower())


def _batches(ids: DataFrame, batches: int) -> Column:
    """The batch of each ``holder``: 0 has the largest ids, the last one also null."""
    shares = [i / batches for i in range(1, batches)]
    cuts = ids.agg(F.percentile_approx("holder", shares).alias("cuts")).first()["cuts"] if shares else []
    below = [F.when(F.col("holder") > F.lit(cut), 0).otherwise(1) for cut in cuts or []]
    return reduce(Column.__add__, below, F.lit(0))


def _cut(text: pd.Series, lines: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """The texts without the lines whose hash is among the dropped ones; null where nothing is dropped."""
    kept, counts = [], []
    for body, hashes, gone in zip(text, lines, dropped):
        if gone is None:
            kept.append(None)
            counts.append(0)
            continue
        stays = ~np.isin(hashes, gone)
        kept.append("\n".join(x for x, stay in zip(body.split("\n"), stays) if stay))
        counts.append(int(len(stays) - stays.sum()))
    return pd.DataFrame({"kept": kept, "n_dropped": counts})


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
    batches: int = BATCHES,
) -> DataFrame:
    """All rows and columns of ``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines are compared without outer white space and with A-Z as a-z.  One of
    ``min_chars`` characters or more that ``min_docs`` documents hold is dropped from all
    of them but the one with the largest id.  ``kept_text`` is the other lines, as they
    were; it is empty if none is left.

    A null or empty text is one empty line.  Rows that repeat an id count as documents
    of their own, and all of them keep the line if theirs is the largest id.  A null id
    is below all others.  ``id_col`` holds numbers.  Columns of ``docs`` named like a
    new one are replaced.
    """
    spark, new = docs.sparkSession, ["n_lines", "n_dropped", "kept_text"]
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    keys = F.array_distinct(F.filter(F.transform(lines, _key), lambda key: F.length(key) >= min_chars))
    path = scratch_path(spark, "lines")
    ids = docs.select(F.col(id_col).alias("holder"))
    (
        docs.select(F.col(id_col).alias("holder"), F.explode(keys).alias("key"))
        .select(_batches(ids, batches).alias("batch"), "holder", F.xxhash64("key").alias("line"), F.xxhash64(F.lit(1), "key").alias("check"))
        .write.partitionBy("batch").parquet(path)
    )
    found = spark.read.schema(f"holder {dict(docs.dtypes)[id_col]}, line long, check long, batch int").parquet(path)
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        runs.add(found.where(F.col("batch") == batch).drop("batch"))
    shared = scratch_path(spark, "repeated_lines")
    runs.repeated().write.parquet(shared)
    runs.close()

    repeated = spark.read.parquet(shared).withColumnRenamed("holder", "keeper")
    common = F.col("docs") > F.lit(found.count() // _COMMON)
    elsewhere = ~F.col("holder").eqNullSafe(F.col("keeper"))
    gone = found.join(F.broadcast(repeated.where(common)), _HASH).union(found.join(repeated.where(~common), _HASH)).where(elsewhere)
    gone = gone.groupBy(F.col("holder").alias("_holder")).agg(F.collect_set("line").alias("_gone"))

    touched = F.col("_gone").isNotNull()
    hashes = F.transform(lines, lambda line: F.xxhash64(_key(line)))
    cut = F.pandas_udf(_cut, "kept string, n_dropped long")(F.when(touched, F.col(text_col)), F.when(touched, hashes), F.col("_gone"))
    return (
        docs.drop(*new).join(gone, F.col(id_col).eqNullSafe(F.col("_holder")), "left").withColumn("_cut", cut)
        .withColumns({
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.col("_cut.n_dropped"),
            "kept_text": F.when(touched, F.col("_cut.kept")).otherwise(F.coalesce(F.col(text_col), F.lit(""))),
        })
        .select(*[c for c in docs.columns if c not in new], *new)
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each of the ``documents`` has and loses, and the SHA-256 of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
