"""Column profiles computed in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: its null count (NaN too for floating columns) and
    the table's row count.

    All counts come from one aggregate over the table; text columns are never
    parsed or cast, so junk values cannot raise.
    """
    checks = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        checks.append(F.count_if(missing).alias(field.name))
    wide = df.agg(F.count(F.lit(1)).alias("__row_count"), *checks)
    long = wide.select(
        F.col("__row_count").alias("row_count"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(field.name).alias("column_name"), F.col(f"`{field.name}`").alias("null_count"))
                    for field in df.schema.fields
                ]
            )
        ).alias("c"),
    )
    return long.select("c.column_name", "c.null_count", "row_count")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``n_rows``, ``n_null`` and ``n_distinct``, the exact number of its values.

    Null isn't a value; NaN is one.  All columns are counted in one pass: each row gives a
    value per column, and equal ones are combined before the shuffle.  Long texts are shuffled
    as their SHA-256.
    """

    def value(field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            return (c + 0.0).cast("string")  # 0.0 and -0.0 are equal
        text = c.cast("string")
        return F.when(F.octet_length(text) < 64, text).otherwise(F.concat(F.lit("sha256 "), F.sha2(text, 256)))

    names = F.array(*[F.lit(name) for name in df.columns])
    values = df.select(F.posexplode(F.array(*[value(f) for f in df.schema.fields])).alias("place", "value"))
    # A row of its own for each column, so that those of an empty table are reported too.
    columns = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("place"), F.lit(None).alias("value"), F.lit(0).alias("n"))
    counts = values.groupBy("place", "value").agg(F.count("*").alias("n")).union(columns)
    return counts.groupBy("place").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"), F.count("value").alias("n_distinct"),
    ).select(F.get(names, F.col("place")).alias("column_name"), "n_rows", "n_null", "n_distinct")
