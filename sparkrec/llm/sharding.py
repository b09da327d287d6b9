"""Shards by rendezvous hashing of record keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.running_totals import running_totals
from sparkrec.llm.stage_tables import StageTables


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that draws the highest number for this key.

    Every shard draws ``-weight / ln(u)`` with ``u`` between 0 and 1 from a
    hash of key and shard number, so it wins a share of keys in proportion
    to its weight. A draw does not depend on the other shards: a further
    shard takes keys only into itself, and a lost one gives up only its own.
    Rows with the same key, null included, share a shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative, with at least one above 0")
    key = F.col(key) if isinstance(key, str) else key
    draws = [
        F.struct(
            (-F.lit(float(w)) / F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(n)), 11) + 0.5) * 2.0**-53)).alias("draw"),
            F.lit(n).alias("shard"),
        )
        for n, w in enumerate(weights) if w > 0
    ]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(
    rows: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str = "slot"
) -> DataFrame:
    """Add each row's shard and its slot in that shard, gapless from 0.

    Slots follow a hash of the key, then the key and the other columns, so
    reruns agree; rows that are equal in every column may swap. A shard of
    any size is numbered by many tasks. Columns already named ``shard`` or
    ``slot`` are replaced.
    """
    tables = StageTables(rows.sparkSession)
    rest = [c for c in rows.columns if c not in (shard, slot)]
    keyed = rows.select(
        *rest, rendezvous_shard(key, weights).alias(shard),
        F.xxhash64(key, F.lit("slot")).alias("slot_order"), F.lit(1).cast("long").alias("slot_step"),
    )
    ties = [c for c, kind in rows.dtypes if c in rest and not kind.startswith("map")]
    placed = running_totals(keyed, [shard], ["slot_order", key, *(c for c in ties if c != key)], "slot_step", tables)
    return placed.select(*rest, shard, F.col("before").alias(slot))
