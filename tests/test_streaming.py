"""Streaming jobs: stream equals batch, restarts lose and repeat nothing,
late events never replace newer alerts, and upserts are replay-safe."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sparkrec.sources.records import read_stream
from sparkrec.sources.schemas import POSITIONS, REVIEW_RECORDS
from sparkrec.sources.tables import read_keyed_table
from sparkrec.streaming.alerts import ALERTS_SCHEMA, append_to_table, favourite_alerts, keep_latest, latest_alerts, recommendation_alerts, recommended_places
from sparkrec.operators.loading import typed_reviews
from sparkrec.streaming.upsert import upsert_stream

T0 = dt.datetime(2026, 5, 4, 12, 0, 0)


def _favourites(spark):
    # Made-up saved places of two users.
    return spark.createDataFrame(
        [("u1", 1, "b1", "Place One", "1 Main St", 43.4500, -80.4900),
         ("u1", 2, "b2", "Place Two", "2 Main St", 43.4505, -80.4905),
         ("u1", 2, "b2", "Place Two", "2 Main St", 43.4505, -80.4905),
         ("u2", 1, "b3", "Far Place", "3 Side St", 36.1, -115.1)],
        "user_id string, favourite_order int, business_id string, name string, "
        "full_address string, latitude double, longitude double",
    )


def _positions(spark, rows):
    return spark.createDataFrame(rows, POSITIONS)


def test_stream_restart_equals_batch(spark, tmp_path):
    land = tmp_path / "positions"
    rows = [
        (1, T0, "u1", 43.4501, -80.4901),
        (2, T0 + dt.timedelta(minutes=5), "u1", 45.0, -70.0),
        (3, T0 + dt.timedelta(minutes=1), "u2", 36.1001, -115.1001),
        (4, T0 - dt.timedelta(hours=30), "u1", 43.4504, -80.4904),
        (1, T0, "u1", 43.4501, -80.4901),
        (5, T0, "u1", None, None),
    ]
    _positions(spark, rows[:3]).coalesce(1).write.parquet(str(land / "part1"))
    favs = _favourites(spark)
    sink, checkpoint = str(tmp_path / "alerts"), str(tmp_path / "cp")
    stream = read_stream(spark, str(land / "*"), POSITIONS)
    append_to_table(favourite_alerts(stream, favs), sink, checkpoint).awaitTermination()
    # More positions arrive, including a repeat and a very late event.
    _positions(spark, rows[3:]).coalesce(1).write.parquet(str(land / "part2"))
    stream = read_stream(spark, str(land / "*"), POSITIONS)
    append_to_table(favourite_alerts(stream, favs), sink, checkpoint).awaitTermination()
    streamed = sorted(spark.read.schema(ALERTS_SCHEMA).parquet(sink).select("event_id", "favourite_order").collect())
    batch = sorted(favourite_alerts(_positions(spark, rows), favs).select("event_id", "favourite_order").collect())
    assert streamed == batch
    assert [tuple(r) for r in streamed] == [(1, 1), (1, 2), (3, 1), (4, 1), (4, 2)]


def test_latest_alert_ignores_late_events_and_leaving(spark, tmp_path):
    alerts = spark.createDataFrame(
        [(10, T0, "u1", 1, "b1", 5.0, "a"), (10, T0, "u1", 2, "b2", 7.0, "b"),
         (3, T0 - dt.timedelta(days=1), "u1", 1, "b1", 5.0, "late")],
        ALERTS_SCHEMA,
    )
    row = latest_alerts(alerts).first()
    assert (row["event_id"], row["favourite_order"], row["alert"]) == (10, 2, "b")

    alerts_dir = tmp_path / "alerts"
    alerts.limit(2).coalesce(1).write.parquet(str(alerts_dir / "a"))
    table, checkpoint = str(tmp_path / "latest"), str(tmp_path / "cp")
    keep_latest(spark, str(alerts_dir / "*"), table, checkpoint).awaitTermination()
    alerts.where(F.col("alert") == "late").coalesce(1).write.parquet(str(alerts_dir / "b"))
    keep_latest(spark, str(alerts_dir / "*"), table, checkpoint).awaitTermination()
    stored = read_keyed_table(spark, table).collect()
    assert len(stored) == 1 and stored[0]["alert"] == "b"


def test_upsert_stream_replays_without_change(spark, tmp_path):
    land = tmp_path / "reviews"
    rec = ("r1", "u1", "b1", 4, "2011-05-01", "t", None, "review")
    newer = ("r1", "u1", "b1", 5, "2011-05-01", "t", None, "review")
    spark.createDataFrame([rec, ("r2", "u2", "b1", 3, "bad", None, None, "review")], REVIEW_RECORDS) \
        .coalesce(1).write.parquet(str(land / "a"))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "cp")
    run = lambda: upsert_stream(spark, str(land / "*"), REVIEW_RECORDS, table, checkpoint,
                                ["review_id"], typed_reviews).awaitTermination()
    run()
    spark.createDataFrame([newer, newer], REVIEW_RECORDS).coalesce(1).write.parquet(str(land / "b"))
    run()
    first = sorted(read_keyed_table(spark, table).collect())
    run()
    assert sorted(read_keyed_table(spark, table).collect()) == first
    stars = {r["review_id"]: r["stars"] for r in first}
    assert stars == {"r1": 5, "r2": 3}
    assert os.path.isdir(checkpoint)


def test_recommended_places_are_copied_without_their_texts(spark):
    # Made-up recommendations; two lie at the same place, one has no place.
    recs = spark.createDataFrame(
        [("u1", "b1", 4.0, "One", "1 Main St", 43.45, -80.49), ("u1", "b2", 3.0, "Two", "1 Main St", 43.45, -80.49),
         ("u1", "b3", 5.0, "Far", "3 Side St", 36.1, -115.1), ("u2", "b1", 2.0, "One", "1 Main St", 43.45, -80.49),
         ("u1", "b4", 5.0, "Lost", "", None, None)],
        "user_id string, business_id string, user_pred_rating double, business_name string, "
        "business_full_address string, business_latitude double, business_longitude double")
    assert recommended_places(recs).columns == ["user_id", "latitude", "longitude"]
    positions = _positions(spark, [(1, T0, "u1", 43.4501, -80.4901), (1, T0, "u1", 43.4501, -80.4901), (2, T0, "u2", 36.1, -115.1)])
    alerts = recommendation_alerts(positions, recs).select("event_id", "business_id", "user_pred_rating", "alert").collect()
    assert sorted(map(tuple, alerts)) == [
        (1, "b1", 4.0, "Hey! Check out One! It is just near by at 1 Main St."),
        (1, "b2", 3.0, "Hey! Check out Two! It is just near by at 1 Main St.")]
