"""Dense 1..N numbering of rows in sort order, without a single-partition window.

``row_number().over(Window.orderBy(key))`` moves every row into one task.
Instead the rows are range-partitioned and sorted within partitions, then
pinned with a reliable checkpoint so that the partition boundaries (which come
from sampling) cannot change between the jobs that read them.  Only the
per-partition row counts travel to the driver; their running sums become a
literal offset array, and each row's number is its partition's offset plus
its position inside the partition.  The result does not depend on how the
input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateful.runtime import checkpoint_dir


def number_rows(
    df: DataFrame, order: Sequence[Column], id_col: str, num_partitions: int | None = None, id_type: str = "int"
) -> DataFrame:
    """Adds ``id_col``: each row's 1-based position under the sort ``order``.

    Tables of more than two billion rows need ``id_type`` long.

    The order should be total (end it with a unique key); rows that compare
    equal get consecutive numbers in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(1, n), *order).sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    counts = {
        row["p"]: row["n"]
        for row in ranged.groupBy(pid.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    offsets, running = [], 0
    for p in range(ranged.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    position = F.monotonically_increasing_id() - pid.cast("long") * F.lit(1 << 33)
    return ranged.withColumn(id_col, (offset + position + 1).cast(id_type))


def dense_ids(df: DataFrame, key: str, id_col: str, num_partitions: int | None = None) -> DataFrame:
    """Adds ``id_col``: the 1-based position of ``key`` in ascending binary order."""
    return number_rows(df, [F.col(key).asc_nulls_first()], id_col, num_partitions)
