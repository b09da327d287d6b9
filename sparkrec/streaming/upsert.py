"""Keyed upserts from a stream of record files.

New files under a folder are read as a stream with a declared schema; each
micro-batch is typed, made unique by key and upserted into a keyed table
(see :mod:`sparkrec.sources.tables`). An upsert of the same rows is a no-op,
so replaying a batch after a restart leaves the table as it was, and rows
whose key a batch does not mention are never removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkrec.sources.records import read_stream
from sparkrec.sources.tables import write_keyed_table


def upsert_stream(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    table_path: str,
    checkpoint_path: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that upserts ``transform(batch)`` into the table."""
    stream = read_stream(spark, source_path, schema, fmt, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_keyed_table(transform(batch), table_path, keys, mode="upsert")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
