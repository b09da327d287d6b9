"""Stored keyed tables on Parquet.

A keyed table is a Parquet folder partitioned by a hash bucket of its key.
The bucket column is named ``key_bucket_<n>`` for a table of ``n`` buckets,
so the table itself records how keys map to buckets. A new table gets as
many buckets as the session has shuffle partitions, unless told otherwise;
``rebucket_table`` copies a table that has outgrown its buckets into more.

An upsert touches only the buckets its new rows fall in: it reads those
buckets, keeps the old rows whose key is not being replaced, adds the new
rows, and swaps just those bucket folders in with a dynamic partition
overwrite. Applying the same rows twice therefore gives the same table, and a
row whose key is absent from a batch is never removed.

The new content of the touched buckets is first written in full beside the
table, under ``<path>.staged``. If a job stops during the swap, the next write
to the table finishes it from there, so no stored row is lost. A table has one
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.session import task_count

BUCKET_PREFIX = "key_bucket_"

WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Bucket files a task may have open at once before Spark sorts its rows by bucket.
OPEN_BUCKETS = 4


def bucket_column(buckets: int) -> str:
    """Name of the bucket column of a table with ``buckets`` buckets."""
    return f"{BUCKET_PREFIX}{buckets}"


def bucket_columns(columns: Sequence[str]) -> list[str]:
    """The bucket columns among ``columns`` (a table has at most one)."""
    return [c for c in columns if c.startswith(BUCKET_PREFIX) and c[len(BUCKET_PREFIX):].isdigit()]


def default_buckets(spark: SparkSession) -> int:
    """Bucket count of a new table: the session's task count."""
    return task_count(spark)


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Stable bucket number of a key, the partition column of a keyed table."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def cluster_by_bucket(df: DataFrame, columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add the bucket of ``columns`` and group rows by it, one task per bucket.

    Used before a step that multiplies rows (such as exploding weekly
    arrays), so the expansion runs on as many tasks as there are buckets and
    each task writes one bucket file. ``columns`` must be determined by the
    table's key (the user of a recommendation, say), so that upserts find a
    key's old row in the same bucket. Rows go to the task with their bucket's
    number, so no task gets two buckets while another gets none.
    """
    n = buckets or default_buckets(df.sparkSession)
    name = bucket_column(n)
    return df.withColumn(name, key_bucket(columns, n)).repartitionById(n, name)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Write rows that are grouped by bucket as they come.

    Spark sorts every task's rows by bucket before it writes them, and spills
    what memory does not hold. A task of grouped rows has one bucket, so it can
    keep that file open instead. A session's own setting is left as it is.
    """
    before = spark.conf.get(WRITERS_CONF)
    if int(before) == 0:
        spark.conf.set(WRITERS_CONF, str(OPEN_BUCKETS))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_CONF, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it
    (local disk, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def newest_folder(spark: SparkSession, root: str, complete: str) -> str | None:
    """The folder under ``root`` whose file ``complete`` was written last, if any."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    found = []
    for status in fs.listStatus(folder):
        mark = jvm.org.apache.hadoop.fs.Path(f"{status.getPath().toString()}/{complete}")
        if fs.exists(mark):
            found.append((fs.getFileStatus(mark).getModificationTime(), status.getPath().toString()))
    return max(found)[1] if found else None


def _swap_in(spark: SparkSession, staged: str, path: str, options: dict[str, str]) -> None:
    """Replace the buckets of ``path`` that the ``staged`` table holds, and mark it as done."""
    rows = try_read_table(spark, staged)
    if rows is None:  # an upsert of no rows
        return
    name = bucket_columns(rows.columns)[0]
    (rows.repartition(name).write.mode("overwrite").options(**options)
        .option("partitionOverwriteMode", "dynamic").partitionBy(name).parquet(path))
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{staged}/_SWAPPED")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done).close()


def finish_interrupted_swap(spark: SparkSession, path: str) -> None:
    """Finish an upsert of ``path`` that stopped while it swapped buckets in.

    Every write to the table does so first. Staged buckets that were not
    written in full are left out: the table was not touched yet.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.staged")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return
    for status in fs.listStatus(folder):
        staged = status.getPath().toString()
        if path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{staged}/_SWAPPED"):
            _swap_in(spark, staged, path, {"compression": "zstd"})


def try_read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a stored table, or ``None`` when nothing has been written there."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_keyed_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored keyed table without its bucket column.

    Given the table's ``schema`` nothing is inferred, so a table written
    from no rows (which has no data files) reads as an empty frame.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    df = df.drop(*bucket_columns(df.columns))
    return df.select(*schema.names) if schema is not None else df


def store_keyed_table(
    df: DataFrame, path: str, keys: Sequence[str], mode: str = "upsert", buckets: int | None = None
) -> DataFrame:
    """Write ``df`` as a keyed table (see :func:`write_keyed_table`) and
    return the stored table."""
    schema = T.StructType([f for f in df.schema.fields if f.name not in bucket_columns(df.columns)])
    write_keyed_table(df, path, keys, mode=mode, buckets=buckets)
    return read_keyed_table(df.sparkSession, path, schema)


def write_keyed_table(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    mode: str = "upsert",
    buckets: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to the keyed table at ``path``.

    ``mode="overwrite"`` replaces the whole table; ``mode="upsert"`` adds new
    keys and replaces rows whose key exists; where several rows share a key,
    all old ones give way to all new ones. An existing table keeps its
    bucket count; a new one gets ``buckets`` (default: the session's task
    count). ``options`` pass through to the Parquet writer (zstd
    compression unless they say otherwise).

    If ``df`` already carries a bucket column (see :func:`cluster_by_bucket`)
    its rows are taken as grouped by bucket and are written as they are;
    otherwise the bucket of ``keys`` is added and rows are grouped by it, so
    that each bucket folder gets one file rather than one per task.
    """
    if mode not in ("upsert", "overwrite"):
        raise ValueError(f"unknown write mode {mode!r}; use 'upsert' or 'overwrite'")
    spark = df.sparkSession
    finish_interrupted_swap(spark, path)
    existing = try_read_table(spark, path) if mode == "upsert" else None
    if existing is not None:
        stored = bucket_columns(existing.columns)
        if not stored:
            raise ValueError(f"{path} is not a keyed table (no {BUCKET_PREFIX}<n> column)")
        name = stored[0]
    else:
        given = bucket_columns(df.columns)
        name = given[0] if given else bucket_column(buckets or default_buckets(spark))
    n = int(name[len(BUCKET_PREFIX):])
    if name in df.columns:
        new = df
    else:
        new = df.drop(*bucket_columns(df.columns)).withColumn(name, key_bucket(keys, n)).repartition(name)
    columns = [c for c in new.columns if c != name]
    # zstd: about a quarter of snappy's size on these tables at the same
    # write speed, so less to store, scan and shuffle downstream.
    writer_options = {"compression": "zstd", **(options or {})}
    if existing is None:
        with unsorted_writes(spark):
            new.write.mode("overwrite").options(**writer_options).partitionBy(name).parquet(path)
        return
    touched = new.select(name).distinct()
    old = existing.join(touched, name, "left_semi")
    kept = old.join(new.select(*keys, name), [*keys, name], "left_anti")
    merged = kept.select(*columns, name).unionByName(new.select(*columns, name))
    # The merge reads the very folders it replaces, so its result is written
    # in full before the swap begins.
    staged = f"{path}.staged/{uuid.uuid4().hex}"
    merged.repartition(name).write.options(**writer_options).partitionBy(name).parquet(staged)
    _swap_in(spark, staged, path, writer_options)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def rebucket_table(spark: SparkSession, path: str, new_path: str, keys: Sequence[str], buckets: int) -> None:
    """Copy the keyed table at ``path`` to ``new_path`` with ``buckets`` buckets.

    ``keys`` are the columns whose hash gives the bucket. The old table stays
    as it is, so readers can move over when the copy is complete.
    """
    rows = cluster_by_bucket(read_keyed_table(spark, path), keys, buckets)
    write_keyed_table(rows, new_path, keys, mode="overwrite")


def rows_for_keys(
    spark: SparkSession, path: str, schema: T.StructType, requested: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Rows of a table bucketed by ``columns`` whose values appear in
    ``requested``.

    The request gets the same bucket numbers; the buckets it names (at most
    the table's bucket count, a fixed bound) filter the table's partition
    column, so only those bucket folders are scanned, and the semi join on
    the columns and the bucket picks the rows.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        table = spark.read.parquet(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    name = bucket_columns(table.columns)[0]
    n = int(name[len(BUCKET_PREFIX):])
    wanted = requested.select(*columns).withColumn(name, key_bucket(columns, n))
    buckets = [r[0] for r in wanted.select(name).distinct().collect()]
    pruned = table.where(F.col(name).isin(buckets))
    return pruned.join(wanted, [*columns, name], "left_semi").select(*schema.names)
