"""Sizing inputs of iterative training to the data and the cluster.

An iterative optimiser (such as the SVM's quasi-Newton steps)
runs one or more distributed jobs per iteration.  Each task should
carry enough rows to amortise its scheduling, and there is no gain in more
tasks than cores.  So the task count is the row count over a per-task target,
at least one and at most the session's default parallelism: small inputs
train in one task, and at scale every core works on its share.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def task_count(df: DataFrame, rows_per_task: int, n_rows: int | None = None) -> int:
    """How many tasks an iterative fit over ``df`` should use."""
    cores = max(1, df.sparkSession.sparkContext.defaultParallelism)
    rows = df.count() if n_rows is None else n_rows
    return max(1, min(cores, math.ceil(rows / max(1, rows_per_task))))


def for_iterative_fit(df: DataFrame, rows_per_task: int, n_rows: int | None = None) -> DataFrame:
    """``df`` with its partition count set by ``task_count``.

    Fewer partitions are obtained by coalescing (no shuffle); more by an even
    round-robin repartition.
    """
    n = task_count(df, rows_per_task, n_rows)
    current = df.rdd.getNumPartitions()
    if n < current:
        return df.coalesce(n)
    if n > current:
        return df.repartition(n)
    return df
