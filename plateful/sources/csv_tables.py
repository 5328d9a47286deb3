"""Header CSV files as typed tables, and writing tables back as CSV.

Fields may be quoted; a quote inside a quoted field is doubled; quoted fields
may hold commas and line breaks, so files are read with ``multiLine`` (each
file is parsed whole by one task; convert large inputs to Parquet once).
Every column is read as text and typed with ``try_cast``, so junk values
become null instead of failing the read under ANSI mode.  An empty field is null;
a quoted one with nothing in it is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What Spark's reader takes for null.  By default that is the empty string, quoted or not.
_NO_TEXT = "\x00null\x00"


def read_csv_table(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Reads header CSV files by column name into the columns of ``schema``.

    The files read together need the same header; its order is free.  Missing
    and unknown columns are errors.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("nullValue", _NO_TEXT)
        .csv(paths)
    )
    wanted = {f.name for f in schema.fields}
    if set(raw.columns) != wanted:
        raise ValueError(f"columns missing: {sorted(wanted - set(raw.columns))}; unknown: {sorted(set(raw.columns) - wanted)}")
    typed = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            typed.append(c.alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            typed.append(F.try_to_timestamp(c).cast(f.dataType).alias(f.name))
        else:
            typed.append(F.trim(c).try_cast(f.dataType).alias(f.name))
    return raw.select(*typed)


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a table as header CSV files that ``read_csv_table`` reads back.

    By default refuses to write into an existing folder.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
