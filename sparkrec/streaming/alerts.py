"""Proximity alerts from a stream of user positions.

Positions are joined with a static table of each user's places (saved
favourites or recommendations) on ``user_id``; the exact great-circle
distance keeps pairs strictly inside the radius. Every event near a place
alerts (there is no cooldown), late events included, so the alert stream
carries no watermark: repeated deliveries are dropped by the alert's key in
the state store, which therefore holds one small entry per alert. Alerts
are appended to a Parquet file sink, whose commit log together with the
query checkpoint gives exactly-once output across restarts.

The current alert of each user is a streaming aggregate: the greatest
``(ts, event_id, favourite_order)`` wins, so a late event never replaces a
newer alert, and a user's state row never expires. Each micro-batch upserts
the changed users into a keyed table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkrec.functions.text import alert_text
from sparkrec.operators.geo import salted_places, within_radius
from sparkrec.sources.tables import write_keyed_table

ALERTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("favourite_order", T.IntegerType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("distance_m", T.DoubleType()),
    T.StructField("alert", T.StringType()),
])


# Micro-batches plan their joins without adaptive skew splitting, so the
# position-to-place join is salted: one user's events spread over this many
# tasks, and each place is copied this many times.
ALERT_SALT_BUCKETS = 8


def favourite_places(favourites: DataFrame) -> DataFrame:
    """One row per saved favourite (repeated deliveries are copies)."""
    return favourites.select(
        "user_id", "favourite_order", "business_id", "name", "full_address", "latitude", "longitude"
    ).distinct()


def recommended_places(recs: DataFrame) -> DataFrame:
    """Where each user's recommended places are. These rows are copied for the
    salted join, so they hold nothing else."""
    return recs.select(
        "user_id", F.col("business_latitude").alias("latitude"), F.col("business_longitude").alias("longitude"))


def prepared_places(places: DataFrame, salt_buckets: int = ALERT_SALT_BUCKETS) -> DataFrame:
    """Places copied once per salt value. Cache the result while a stream
    runs, so micro-batches do not re-read and re-copy the place table."""
    return salted_places(places, salt_buckets)


def favourite_alerts(
    positions: DataFrame, favourites: DataFrame, meters: float = 1000.0,
    salt_buckets: int = ALERT_SALT_BUCKETS, places: DataFrame | None = None,
) -> DataFrame:
    """Alerts for positions strictly within ``meters`` of one of the user's
    saved favourites, one per (event, favourite). Works on a stream or a
    batch of positions. ``places`` may pass :func:`prepared_places` of the
    favourites, cached."""
    places = places if places is not None else favourite_places(favourites)
    points = positions.select("event_id", "ts", "user_id", "latitude", "longitude")
    pairs = within_radius(points, places, meters, on=["user_id"], salt_buckets=salt_buckets)
    alerts = pairs.select(
        "event_id", "ts", "user_id", "favourite_order", "business_id", "distance_m",
        alert_text(F.col("name"), F.col("full_address")).alias("alert"),
    )
    return alerts.dropDuplicates(["event_id", "favourite_order"])


def recommendation_alerts(
    positions: DataFrame, recs: DataFrame, meters: float = 1000.0,
    salt_buckets: int = ALERT_SALT_BUCKETS, places: DataFrame | None = None,
) -> DataFrame:
    """Alerts for positions strictly within ``meters`` of a place
    recommended to the user, one per (event, business). ``places`` may pass
    :func:`prepared_places` of the recommendations, cached. Only near
    places then meet the recommendations that lie there, with their texts."""
    places = places if places is not None else recommended_places(recs)
    points = positions.select("event_id", "ts", "user_id", "latitude", "longitude")
    pairs = within_radius(points, places, meters, on=["user_id"], salt_buckets=salt_buckets)
    there = recs.select(
        "user_id", F.col("business_latitude").alias("place_latitude"), F.col("business_longitude").alias("place_longitude"),
        "business_id", "user_pred_rating", "business_name", "business_full_address")
    alerts = pairs.join(there, ["user_id", "place_latitude", "place_longitude"]).select(
        "event_id", "ts", "user_id", "business_id", "user_pred_rating", "distance_m",
        alert_text(F.col("business_name"), F.col("business_full_address")).alias("alert"),
    )
    return alerts.dropDuplicates(["event_id", "business_id"])


def append_to_table(stream: DataFrame, table_path: str, checkpoint_path: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once file commits.

    ``available_now`` drains what has arrived and stops; otherwise the
    query keeps running on a ``processing_time`` trigger.
    """
    writer = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Per user, the alert with the greatest (ts, event_id, favourite_order)."""
    latest = F.max(F.struct("ts", "event_id", "favourite_order", "business_id", "alert")).alias("latest")
    return alerts.groupBy("user_id").agg(latest).select(
        "user_id",
        F.col("latest.event_id").alias("event_id"),
        F.col("latest.ts").alias("ts"),
        F.col("latest.favourite_order").alias("favourite_order"),
        F.col("latest.business_id").alias("business_id"),
        F.col("latest.alert").alias("alert"),
    )


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct places alerted, per user and UTC day of the event.

    A user's places are the few favourites they saved, so the set kept for
    each day stays small."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return alerts.groupBy("user_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_alerts"), F.size(F.collect_set("business_id")).cast("long").alias("n_places"))


def _keep(spark: SparkSession, alerts_path: str, summarise: Callable[[DataFrame], DataFrame], keys: list[str],
          table_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Maintain a keyed table of ``summarise`` over the alert table, read as a
    stream. Changed rows are upserted each micro-batch."""
    alerts = spark.readStream.schema(ALERTS_SCHEMA).parquet(alerts_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_keyed_table(batch, table_path, keys, mode="upsert")

    writer = (
        summarise(alerts).writeStream.outputMode("update")
        .foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def keep_latest(spark: SparkSession, alerts_path: str, table_path: str, checkpoint_path: str,
                available_now: bool = True) -> StreamingQuery:
    """Maintain the one-row-per-user table of current alerts."""
    return _keep(spark, alerts_path, latest_alerts, ["user_id"], table_path, checkpoint_path, available_now)


def keep_counts(spark: SparkSession, alerts_path: str, table_path: str, checkpoint_path: str,
                available_now: bool = True) -> StreamingQuery:
    """Maintain the table of alert counts per user and day."""
    return _keep(spark, alerts_path, alert_counts, ["user_id", "day"], table_path, checkpoint_path, available_now)
