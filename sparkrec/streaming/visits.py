"""Visits to favourite places, kept up to date from the position stream.

A visit is a longest unbroken run of a user's positions near one favourite, in
the order of their time. Late positions count where they belong, so one may
join two visits, split one or extend one. Three tables lie under one folder:

* ``events``: the positions as they arrived, one folder for each micro-batch,
  partitioned by day.
* ``pieces``: the runs within each user's day. Positions that arrive change only
  the days in which they lie.
* ``visits``: the runs joined across days, replaced for each user with news.

Every table is written by replacing whole batches, days or users. A micro-batch
that is processed again after a stop therefore leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkrec.functions.geo import haversine_m
from sparkrec.sources.schemas import POSITIONS
from sparkrec.sources.tables import read_keyed_table, write_keyed_table

VISITS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("favourite_order", T.IntegerType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("first_event_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("last_seen_at", T.TimestampType()),
    T.StructField("left_at", T.TimestampType()),
    T.StructField("n_events", T.LongType()),
])
PIECES_SCHEMA = T.StructType([
    *VISITS_SCHEMA.fields, T.StructField("day", T.IntegerType()), T.StructField("opens_day", T.BooleanType()),
])
ARRIVED_SCHEMA = T.StructType([*POSITIONS.fields, T.StructField("day", T.IntegerType())])
EVENTS_SCHEMA = T.StructType([*ARRIVED_SCHEMA.fields, T.StructField("batch", T.LongType())])

MICROS_PER_DAY = 86_400_000_000


def day_pieces(events: DataFrame, favourites: DataFrame, meters: float = 1000.0) -> DataFrame:
    """Runs of positions near a favourite within each user's day.

    ``events`` holds whole days. ``left_at`` is the time of the day's next
    position, null where the run lasts to the day's end. Each day also has one
    row without a favourite, which tells when its first position came: a day
    spent elsewhere ends a visit too.
    """
    place = F.struct("favourite_order", "business_id", "latitude", "longitude")
    places = favourites.groupBy("user_id").agg(F.collect_set(place).alias("places"))
    is_near = lambda p: haversine_m(F.col("latitude"), F.col("longitude"), p["latitude"], p["longitude"]) < meters
    near = F.transform(F.filter("places", is_near), lambda p: F.struct(p["favourite_order"], p["business_id"]))
    day = Window.partitionBy("user_id", "day").orderBy("ts", "event_id")
    ordered = events.join(places, "user_id").select(
        "user_id", "day", "ts", "event_id", near.cast("array<struct<favourite_order:int,business_id:string>>").alias("near"),
        F.row_number().over(day).alias("position"), F.lead("ts").over(day).alias("next_ts"))
    first_of_day = F.when(F.col("position") == 1, F.array(F.lit(None).cast("struct<favourite_order:int,business_id:string>")))
    rows = ordered.select(
        "user_id", "day", "ts", "event_id", "position", "next_ts",
        F.explode(F.concat("near", F.coalesce(first_of_day, F.array()))).alias("place"),
    ).select("*", "place.favourite_order", "place.business_id")
    # Positions of an unbroken run rise as fast as their number within the favourite.
    of_place = Window.partitionBy("user_id", "day", "favourite_order").orderBy("position")
    runs = rows.withColumn("run", F.col("position") - F.row_number().over(of_place))
    return runs.groupBy("user_id", "day", "favourite_order", "business_id", "run").agg(
        F.min_by("event_id", "position").alias("first_event_id"), F.min("ts").alias("arrived_at"), F.max("ts").alias("last_seen_at"),
        F.max_by("next_ts", "position").alias("left_at"), F.count(F.lit(1)).alias("n_events"),
        (F.min("position") == 1).alias("opens_day")).drop("run").select(*PIECES_SCHEMA.names)


def joined_visits(pieces: DataFrame) -> DataFrame:
    """Visits from the pieces of whole users: a run that lasts to the end of a
    day goes on where the user's next day with positions opens near the same place.

    Only runs at the edge of a day are put in order, at most two for each day
    and favourite, so a busy user's other runs stay spread over the tasks.
    """
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = pieces.where(F.col("favourite_order").isNull()).select(
        "user_id", "day", F.lag("day").over(by_day).alias("day_before"), F.lead("arrived_at").over(by_day).alias("next_day_ts"))
    runs = pieces.where(F.col("favourite_order").isNotNull()).withColumn("ends_day", F.col("left_at").isNull())
    inner = runs.where(~F.col("opens_day") & ~F.col("ends_day")).select(*VISITS_SCHEMA.names)
    edges = runs.where(F.col("opens_day") | F.col("ends_day")).join(days, ["user_id", "day"])
    of_place = Window.partitionBy("user_id", "favourite_order").orderBy("day", F.desc("opens_day"))
    goes_on = F.col("opens_day") & F.lag("ends_day").over(of_place) & (F.lag("day").over(of_place) == F.col("day_before"))
    numbered = edges.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("visit", F.sum("starts").over(of_place))
    across = numbered.groupBy("user_id", "favourite_order", "business_id", "visit").agg(
        F.min_by("first_event_id", "day").alias("first_event_id"), F.min("arrived_at").alias("arrived_at"),
        F.max("last_seen_at").alias("last_seen_at"), F.max_by(F.coalesce("left_at", "next_day_ts"), "day").alias("left_at"),
        F.sum("n_events").alias("n_events"))
    return inner.unionByName(across.drop("visit"))


def update_visits(spark: SparkSession, batch: DataFrame, batch_id: int, favourites: DataFrame, base: str) -> None:
    """Add one micro-batch of positions to the tables under ``base``.

    Positions without finite coordinates are left out. The steps after the first
    run in ``spark``, whose adaptive joins spread a busy user's positions; a
    stream's own session has these switched off.
    """
    finite = (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    arrived = f"{base}/events/batch={batch_id}"
    (batch.where(finite).select(*POSITIONS.names, F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY)).cast("int").alias("day"))
        .write.mode("overwrite").partitionBy("day").parquet(arrived))
    touched = spark.read.schema(ARRIVED_SCHEMA).parquet(arrived).select("user_id", "day").distinct().join(
        favourites.select("user_id"), "user_id", "left_semi")
    days = [row["day"] for row in touched.select("day").distinct().collect()]
    events = spark.read.schema(EVENTS_SCHEMA).parquet(f"{base}/events").where(F.col("day").isin(days)).drop("batch")
    pieces = day_pieces(events.join(touched, ["user_id", "day"], "left_semi").distinct(), favourites).persist()
    try:
        write_keyed_table(pieces, f"{base}/pieces", ["user_id", "day"])
    finally:
        pieces.unpersist()
    stored = read_keyed_table(spark, f"{base}/pieces", PIECES_SCHEMA)
    visits = joined_visits(stored.join(touched, "user_id", "left_semi")).select(*VISITS_SCHEMA.names).persist()
    try:
        # A user's positions near a place never get fewer, so who had a visit has one now.
        write_keyed_table(visits, f"{base}/visits", ["user_id"])
    finally:
        visits.unpersist()


def keep_visits(positions: DataFrame, favourites: DataFrame, base: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the tables under ``base`` from a stream of positions.

    The favourites are those at the time of a batch; days without news keep
    the visits that they had.
    """
    spark = favourites.sparkSession
    writer = positions.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(
        lambda batch, batch_id: update_visits(spark, batch, batch_id, favourites, base))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
