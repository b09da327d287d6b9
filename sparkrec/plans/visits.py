"""Visits to favourite places over the position stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.plans.places import HAVERSINE_SQL
from sparkrec.session import run_dir
from sparkrec.sources.records import read_stream, read_table, table_path
from sparkrec.sources.schemas import POSITIONS
from sparkrec.sources.tables import path_exists, read_keyed_table
from sparkrec.streaming.visits import VISITS_SCHEMA, keep_visits


def place_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the positions that have arrived into the stored visits and return
    these: when each user came near a favourite place, and when they left."""
    base = run_dir(spark, data_dir, "streams/place_visits")
    positions = read_stream(spark, table_path(data_dir, "positions"), POSITIONS)
    keep_visits(positions, read_table(spark, data_dir, "favourites"), base).awaitTermination()
    if not path_exists(spark, f"{base}/visits"):
        return spark.createDataFrame([], VISITS_SCHEMA)
    return read_keyed_table(spark, f"{base}/visits", VISITS_SCHEMA)


# Expected result as DuckDB SQL, once the stream has drained.

PLACE_VISITS_SQL = f"""
WITH events AS (
    SELECT *, row_number() OVER w AS position, lead(ts) OVER w AS next_ts
    FROM (SELECT DISTINCT event_id, ts, user_id, latitude, longitude FROM positions
          WHERE isfinite(latitude) AND isfinite(longitude))
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
places AS (SELECT DISTINCT user_id, favourite_order, business_id, latitude, longitude FROM favourites),
near AS (
    SELECT e.user_id, favourite_order, business_id, event_id, ts, next_ts, position,
           position - row_number() OVER (PARTITION BY e.user_id, favourite_order ORDER BY position) AS run
    FROM events e JOIN places p ON p.user_id = e.user_id
    WHERE {HAVERSINE_SQL.format(lat1="e.latitude", lon1="e.longitude", lat2="p.latitude", lon2="p.longitude")} < 1000
)
SELECT user_id, favourite_order, business_id, arg_min(event_id, position) AS first_event_id, min(ts) AS arrived_at,
       max(ts) AS last_seen_at, arg_max_null(next_ts, position) AS left_at, count(*) AS n_events
FROM near GROUP BY user_id, favourite_order, business_id, run
"""
