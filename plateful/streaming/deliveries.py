"""Review deliveries as a stream, and exactly-once micro-batch logs.

A delivery stream reads Parquet delivery files with a declared schema.  Each
micro-batch is turned into one or more named outputs, and each output is
written to ``<out>/<name>/batch_id=<n>`` with overwrite.  Spark replays a
batch with the same id and the same input after a failure or restart, so a
replay replaces exactly the files it wrote before: no row is lost and none is
applied twice.  The checkpoint folder records which files were consumed.

Logs are folded into current tables by order-free aggregates (a ``max`` or
``min`` over a struct), so the final tables do not depend on how the
deliveries were batched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plateful.sources.tables import REVIEW_SCHEMA

Outputs = Callable[[DataFrame, int], dict[str, DataFrame]]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of review deliveries.

    ``source`` is a folder that delivery files land in, or a single Parquet
    file (read as its folder filtered to that file name).
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    p, fs = _hadoop_path(spark, source)
    if fs.exists(p) and fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(source)


def run_to_logs(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    outputs: Outputs,
    after_batch: Callable[[int], None] | None = None,
) -> None:
    """Runs the stream over everything available now, writing each batch's
    outputs to the log, and returns when it has caught up."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, part in outputs(batch, batch_id).items():
            part.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        if after_batch is not None:
            after_batch(batch_id)
        batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_log(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """All batches of a log, with their ``batch_id``; empty before the first batch."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    path = f"{out_dir}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


__all__ = ["REVIEW_SCHEMA", "review_stream", "run_to_logs", "read_log", "path_exists"]
