"""Alert jobs over the position stream.

Each job drains the positions that have arrived (an available-now trigger)
into its stored alert table and returns that table. Rerunning resumes from
the checkpoint: positions already processed are not read again, and alerts
already committed are not written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkrec.plans import inputs
from sparkrec.plans.places import HAVERSINE_SQL
from sparkrec.plans.recommend import RECOMMEND_CTES
from sparkrec.session import run_dir
from sparkrec.sources.records import read_stream, read_table, table_path
from sparkrec.sources.schemas import POSITIONS
from sparkrec.sources.tables import path_exists, read_keyed_table
from sparkrec.streaming.alerts import (
    ALERTS_SCHEMA,
    append_to_table,
    favourite_alerts,
    favourite_places,
    keep_counts,
    keep_latest,
    prepared_places,
    recommendation_alerts,
    recommended_places,
)


def favourite_alerts_job(spark: SparkSession, positions_path: str, favourites: DataFrame, base: str) -> str:
    """Drain the position stream into the favourite-alert table under
    ``base``; returns the table's path."""
    positions = read_stream(spark, positions_path, POSITIONS)
    places = prepared_places(favourite_places(favourites)).cache()
    try:
        alerts = favourite_alerts(positions, favourites, places=places)
        append_to_table(alerts, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    finally:
        places.unpersist()
    return f"{base}/table"


def proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for users strictly within 1000 m of a saved favourite."""
    base = run_dir(spark, data_dir, "streams/proximity_alerts")
    table = favourite_alerts_job(
        spark, table_path(data_dir, "positions"), read_table(spark, data_dir, "favourites"), base
    )
    return spark.read.schema(ALERTS_SCHEMA).parquet(table)


def _kept_table(spark: SparkSession, data_dir: str, name: str, keep: Callable[..., StreamingQuery], schema: str) -> DataFrame:
    """Drain the positions into alerts and these into the table ``name``."""
    alerts_table = favourite_alerts_job(
        spark, table_path(data_dir, "positions"), read_table(spark, data_dir, "favourites"),
        run_dir(spark, data_dir, "streams/proximity_alerts"),
    )
    base = run_dir(spark, data_dir, f"streams/{name}")
    keep(spark, alerts_table, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    columns = T.StructType.fromDDL(schema)
    if not path_exists(spark, f"{base}/table"):
        return spark.createDataFrame([], columns)
    return read_keyed_table(spark, f"{base}/table", columns)


def latest_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current alert, kept from the alert stream."""
    return _kept_table(
        spark, data_dir, "latest_alert", keep_latest,
        "user_id string, event_id bigint, ts timestamp, favourite_order int, business_id string, alert string",
    )


def alert_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and distinct places alerted per user and UTC day, kept from the
    alert stream."""
    return _kept_table(
        spark, data_dir, "alert_activity", keep_counts, "user_id string, day date, n_alerts bigint, n_places bigint")


def recommendation_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for users strictly within 1000 m of a recommended place."""
    recs = inputs.stored_recommendations(spark, data_dir)
    base = run_dir(spark, data_dir, "streams/recommendation_alerts")
    positions = read_stream(spark, table_path(data_dir, "positions"), POSITIONS)
    places = prepared_places(recommended_places(recs)).cache()
    try:
        alerts = recommendation_alerts(positions, recs, places=places)
        append_to_table(alerts, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    finally:
        places.unpersist()
    return spark.read.schema(
        "event_id bigint, ts timestamp, user_id string, business_id string, "
        "user_pred_rating decimal(6,2), distance_m double, alert string"
    ).parquet(f"{base}/table")


# Expected results as DuckDB SQL stating what the jobs above return once
# the stream has drained.

_FAVOURITE_ALERT_CTES = f"""
events AS (
    SELECT DISTINCT event_id, ts, user_id, latitude, longitude FROM positions
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
favs AS (
    SELECT DISTINCT user_id, favourite_order, business_id, name, full_address, latitude, longitude
    FROM favourites
),
pairs AS (
    SELECT e.event_id, e.ts, e.user_id, f.favourite_order, f.business_id,
           {HAVERSINE_SQL.format(lat1="e.latitude", lon1="e.longitude", lat2="f.latitude", lon2="f.longitude")}
           AS distance_m,
           'Hey! Check out ' || f.name || '! It is just near by at ' || f.full_address || '.' AS alert
    FROM events e JOIN favs f ON e.user_id = f.user_id
),
alerts AS (SELECT * FROM pairs WHERE distance_m < 1000)
"""

PROXIMITY_ALERTS_SQL = f"""
WITH {_FAVOURITE_ALERT_CTES}
SELECT event_id, ts, user_id, favourite_order, business_id, distance_m, alert FROM alerts
"""

LATEST_ALERT_SQL = f"""
WITH {_FAVOURITE_ALERT_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY ts DESC, event_id DESC, favourite_order DESC) AS rn
    FROM alerts
)
SELECT user_id, event_id, ts, favourite_order, business_id, alert FROM ranked WHERE rn = 1
"""

ALERT_ACTIVITY_SQL = f"""
WITH {_FAVOURITE_ALERT_CTES}
SELECT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_alerts, count(DISTINCT business_id) AS n_places
FROM alerts GROUP BY ALL
"""

RECOMMENDATION_PROXIMITY_ALERTS_SQL = f"""
WITH {RECOMMEND_CTES},
events AS (
    SELECT DISTINCT event_id, ts, user_id, latitude, longitude FROM positions
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
    SELECT e.event_id, e.ts, e.user_id, r.business_id, r.user_pred_rating,
           {HAVERSINE_SQL.format(lat1="e.latitude", lon1="e.longitude",
                                 lat2="r.business_latitude", lon2="r.business_longitude")} AS distance_m,
           'Hey! Check out ' || r.business_name || '! It is just near by at '
               || r.business_full_address || '.' AS alert
    FROM events e JOIN recs r ON e.user_id = r.user_id
    WHERE r.business_latitude IS NOT NULL AND r.business_longitude IS NOT NULL
)
SELECT * FROM pairs WHERE distance_m < 1000
"""
