"""Visits kept from a stream equal those found over all positions at once,
whatever the order and batches in which the positions arrive."""

from __future__ import annotations

import datetime as dt
import random

from sparkrec.sources.records import read_stream
from sparkrec.sources.schemas import POSITIONS
from sparkrec.sources.tables import read_keyed_table
from sparkrec.streaming.visits import VISITS_SCHEMA, keep_visits, update_visits

START = dt.datetime(2026, 5, 4, 18)
HERE, NEXT_DOOR, AWAY = (43.45, -80.49), (43.4555, -80.49), (45.0, -70.0)


def _favourites(spark):
    # Made-up places about 600 m apart; a position between them is near both.
    return spark.createDataFrame(
        [("u1", 1, "b1", *HERE), ("u1", 2, "b2", 43.4610, -80.49), ("u2", 1, "b1", *HERE)],
        "user_id string, favourite_order int, business_id string, latitude double, longitude double")


def _near(place):
    return {HERE: [1], NEXT_DOOR: [1, 2], AWAY: []}[place]


def _expected(rows):
    """Visits found by walking through each user's positions in order."""
    visits = []
    for user in ("u1", "u2"):
        last = {}
        for event_id, ts, _, lat, lon in sorted({r for r in rows if r[2] == user and r[3] is not None}, key=lambda r: (r[1], r[0])):
            near = [n for n in _near((lat, lon)) if user == "u1" or n == 1]
            for order in [n for n in last if n not in near]:
                last.pop(order)[6] = ts
            for order in near:
                if order not in last:
                    last[order] = [user, order, f"b{order}", event_id, ts, ts, None, 0]
                    visits.append(last[order])
                last[order][5] = ts
                last[order][7] += 1
    return sorted(map(tuple, visits), key=repr)


def _stored(spark, base):
    return sorted(map(tuple, read_keyed_table(spark, f"{base}/visits", VISITS_SCHEMA).collect()), key=repr)


def _positions(seed, n):
    rng = random.Random(seed)
    rows = [(i, START + dt.timedelta(minutes=rng.randrange(0, 6000, 10)), rng.choice(["u1", "u1", "u2", "u3"]),
             *rng.choice([HERE, HERE, HERE, NEXT_DOOR, AWAY])) for i in range(n)]
    # One day with positions elsewhere only, repeated deliveries and a lost fix.
    rows += [(n, START + dt.timedelta(days=6), "u1", *HERE), (n + 1, START + dt.timedelta(days=7), "u1", *AWAY),
             (n + 2, START + dt.timedelta(days=8), "u1", *HERE), (n + 3, START + dt.timedelta(days=8), "u1", None, None)]
    rows += rng.sample(rows, 5)
    rng.shuffle(rows)
    return rows


def test_stream_in_any_order_with_a_restart_equals_one_pass(spark, tmp_path):
    rows, base = _positions(3, 80), str(tmp_path / "kept")
    for number, part in enumerate((rows[:30], rows[30:60], rows[60:])):
        spark.createDataFrame(part, POSITIONS).coalesce(1).write.parquet(str(tmp_path / "land" / f"part{number}"))
        stream = read_stream(spark, str(tmp_path / "land" / "*"), POSITIONS)
        keep_visits(stream, _favourites(spark), base).awaitTermination()
        assert _stored(spark, base) == _expected([r for p in (rows[:30], rows[30:60], rows[60:])[:number + 1] for r in p])


def test_a_batch_processed_again_changes_nothing(spark, tmp_path):
    rows, base = _positions(4, 30), str(tmp_path / "kept")
    for batch_id, part in ((0, rows[:20]), (1, rows[20:]), (1, rows[20:])):
        update_visits(spark, spark.createDataFrame(part, POSITIONS), batch_id, _favourites(spark), base)
    assert _stored(spark, base) == _expected(rows)


def test_a_batch_without_positions_of_known_users(spark, tmp_path):
    base = str(tmp_path / "kept")
    update_visits(spark, spark.createDataFrame([], POSITIONS), 0, _favourites(spark), base)
    update_visits(spark, spark.createDataFrame([(1, START, "u3", *HERE)], POSITIONS), 1, _favourites(spark), base)
    assert _stored(spark, base) == []
    update_visits(spark, spark.createDataFrame([(2, START, "u2", *HERE)], POSITIONS), 2, _favourites(spark), base)
    assert _stored(spark, base) == [("u2", 1, "b1", 2, START, START, None, 1)]
