"""Running totals inside groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.stage_tables import StageTables


def running_totals(
    df: DataFrame, groups: list[str], order: list[str], value: str, tables: StageTables
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows that come earlier
    in the same group.

    Rows are range-partitioned by group and order, so a large group spreads
    over many tasks. Each range is summed on its own, and the totals of the
    earlier ranges (one row per range and group) are added. Groups may be
    null; rows that tie in every order column count in either order.
    """
    placed = tables.keep(
        "ranges",
        df.repartitionByRange(*groups, *order).withColumn("range_no", F.spark_partition_id()),
    )
    by_range = Window.partitionBy(*groups).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(*groups, "range_no").agg(F.sum(value).alias("range_total"))
        .withColumn("range_offset", F.coalesce(F.sum("range_total").over(by_range), F.lit(0)))
        .drop("range_total")
    )
    inside = Window.partitionBy("range_no", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("range_before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    left, right = local.alias("l"), offsets.alias("r")
    same: Column = reduce(
        lambda a, b: a & b,
        [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*groups, "range_no"]],
    )
    return left.join(right, same).select(
        *[F.col(f"l.{c}") for c in df.columns],
        (F.col("range_before") + F.col("range_offset")).alias("before"),
    )
