"""Readers for the raw record tables and the position stream."""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.sources.schemas import RECORD_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_records(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a record table with a declared schema.

    ``fmt`` is any batch source Spark knows (``parquet``, ``json``, ``orc``);
    for newline-delimited JSON a malformed line aborts the read, as a silent
    drop would hide data loss.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the known raw tables of a folder with its declared schema."""
    return read_records(spark, table_path(data_dir, name), RECORD_SCHEMAS[name])


def read_json_lines(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Scan newline-delimited JSON.

    Without a schema every record is sampled to discover the union of all
    fields (a distributed pass); a malformed line aborts the job.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", "1.0")
    return reader.json(path)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file source watches a folder or a glob. A single file is turned into a
    glob that matches only that file, so a finished table can be replayed as a
    stream; folders and globs pass through. The file system that serves the path
    is asked, be it the local disk or a remote store.
    """
    if _glob.has_magic(path):
        return path
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(file) or not fs.getFileStatus(file).isFile():
        return path
    folder, name = path.rsplit("/", 1) if "/" in path else (".", path)
    return f"{folder}/[{name[0]}]{name[1:]}"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read new files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_source_path(spark, path))


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names (session-scoped)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files as ``(line_no, line)``.

    ``line_no`` is a unique id that follows file and line order (partition
    index in the high bits, position in the low bits), not a count from 1.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
