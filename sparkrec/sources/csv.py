"""Flat CSV files: header line, comma separator, doubled quotes inside quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Writer settings: a doubled quote escapes a quote, leading and trailing
# spaces are kept, and an empty string is written as "" so that it reads
# back as empty text rather than as a missing value.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, options: dict[str, str] | None = None) -> None:
    """Write ``df`` as CSV part files under ``path``, one header line each."""
    df.write.mode("overwrite").options(**{**CSV_WRITE_OPTIONS, **(options or {})}).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header and a declared schema.

    ``multi_line`` allows quoted cells with raw line breaks (such as
    unscrubbed addresses); it reads each file in one task, so leave it off
    for files whose text has been scrubbed.
    """
    opts = {**CSV_READ_OPTIONS, "multiLine": "true" if multi_line else "false", **(options or {})}
    return spark.read.schema(schema).options(**opts).csv(path)


def string_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns, for reading cells as text."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
