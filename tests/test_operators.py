"""Operators on small hand-built rows, odd rows included."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sparkrec.functions.text import scrub_newlines, stars_text, weekday_name
from sparkrec.operators.flatten import flat_column_name, flatten, leaves, to_csv_cells
from sparkrec.operators.loading import parse_iso_date, typed_reviews
from sparkrec.operators.ranking import SERVING_COLUMNS, attach_attributes, round_rating, top_k_per_group
from sparkrec.operators.serving import checkins_for
from sparkrec.sources.schemas import CHECKIN_RECORDS, REVIEW_RECORDS
from sparkrec.sources.tables import cluster_by_bucket, read_keyed_table, write_keyed_table


def test_leaf_paths_and_flat_names():
    schema = T.StructType([
        T.StructField("a", T.StructType([T.StructField("c", T.IntegerType()), T.StructField("b", T.IntegerType())])),
        T.StructField("empty", T.StructType([])),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ])
    assert [leaf.dotted for leaf in leaves(schema)] == ["a.b", "a.c", "tags"]
    assert flat_column_name("attributes.Good For.late-night") == "attributes_GoodFor_late-night"


def test_colliding_flat_names_fail():
    schema = T.StructType([
        T.StructField("a", T.StructType([T.StructField("b", T.IntegerType())])),
        T.StructField("a_b", T.IntegerType()),
    ])
    with pytest.raises(ValueError):
        leaves(schema)


def test_flatten_null_parent_and_lists(spark):
    df = spark.createDataFrame(
        [Row(a=Row(b=2, c=3), tags=["x", "y"]), Row(a=None, tags=[])],
        "a struct<b:int,c:int>, tags array<string>",
    )
    flat = flatten(df).collect()
    assert flat[0]["a_b"] == 2 and flat[1]["a_b"] is None
    cells = to_csv_cells(df).collect()
    assert cells[0]["tags"] == '["x","y"]' and cells[1]["tags"] == "[]" and cells[1]["a_c"] == ""


def test_scrub_newlines_turns_each_break_into_a_space(spark):
    got = spark.createDataFrame([("a\r\nb",), (None,)], "s string").select(scrub_newlines(F.col("s"))).collect()
    assert got[0][0] == "a  b" and got[1][0] is None


def test_iso_dates(spark):
    values = ["2013-02-30", "2014/06/01", "12-03-2011", "", None, "2012-02-29"]
    got = spark.createDataFrame([(v,) for v in values], "d string").select(parse_iso_date(F.col("d"))).collect()
    assert [r[0] for r in got][:5] == [None] * 5
    assert str(got[5][0]) == "2012-02-29"


def test_typed_reviews_keep_one_row_per_copy(spark):
    row = ("r1", "u1", "b1", 4, "2012-01-01", "t", Row(funny=None, useful=1, cool=2), "review")
    df = spark.createDataFrame([row, row, ("r2", "u1", "b1", None, None, None, None, "review")], REVIEW_RECORDS)
    out = {r["review_id"]: r for r in typed_reviews(df).collect()}
    assert len(out) == 2
    assert out["r1"]["votes_cool"] == 2 and out["r1"]["votes_funny"] is None
    assert out["r2"]["stars"] is None and out["r2"]["votes_useful"] is None


def test_weekday_names(spark):
    got = spark.range(8).select(weekday_name(F.col("id").cast("int"))).collect()
    assert [r[0] for r in got] == ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat", None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (5.678,), (-0.304,), (6.5,)], "x double")
    got = [float(r[0]) for r in df.select(round_rating(F.col("x"))).collect()]
    assert got == [0.12, 0.38, 5.68, -0.30, 6.5]


def test_stars_text(spark):
    df = spark.createDataFrame([(4.0,), (3.5,), (None,)], "s double")
    assert [r[0] for r in df.select(stars_text(F.col("s"))).collect()] == ["4", "3.5", None]


def test_top_k_keeps_lower_business_id_on_a_tie(spark):
    rows = [("u", "S", f"b{i:02d}", 5.0 - i * 0.1) for i in range(19)]
    rows += [("u", "S", "b99", 3.0), ("u", "S", "b50", 3.0), ("u", "S", "b70", 3.0)]
    rows += [("u", "S", f"c{i}", 1.0) for i in range(3)]
    rows += [("u", None, f"n{i}", 2.0) for i in range(3)]
    df = spark.createDataFrame(rows, "user_id string, state string, business_id string, user_pred_rating double")
    top = top_k_per_group(df, ("user_id", "state"), k=20).collect()
    in_s = sorted(r["business_id"] for r in top if r["state"] == "S")
    assert len(in_s) == 20 and "b50" in in_s and "b70" not in in_s and "b99" not in in_s
    assert sum(1 for r in top if r["state"] is None) == 3


def _points(n, seed, spread):
    rnd = random.Random(seed)
    centres = [(43.45, -80.49), (89.9995, 10.0), (0.0, 179.9995), (-33.9, 18.4)]
    out = []
    for i in range(n):
        lat0, lon0 = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-spread, spread)))
        lon = lon0 + rnd.uniform(-spread, spread)
        lon = (lon + 180.0) % 360.0 - 180.0
        out.append((i, lat, lon))
    return out


def test_keyed_upsert_is_idempotent_and_never_removes(spark, tmp_path):
    path = str(tmp_path / "t")
    base = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "k string, v int")
    write_keyed_table(base, path, ["k"], mode="overwrite", buckets=8)
    change = spark.createDataFrame([("k1", 100), ("new", 7)], "k string, v int")
    write_keyed_table(change, path, ["k"], buckets=8)
    once = sorted(read_keyed_table(spark, path).collect())
    write_keyed_table(change, path, ["k"], buckets=8)
    twice = sorted(read_keyed_table(spark, path).collect())
    assert once == twice and len(once) == 51
    values = dict((r["k"], r["v"]) for r in once)
    assert values["k1"] == 100 and values["k2"] == 2 and values["new"] == 7


def test_ranking_numbers_each_group_with_ties_by_id(spark):
    from sparkrec.operators.ranking import rank_within

    rnd = random.Random(3)
    rows = [("busy", "NV", f"b{i:04d}", float(rnd.randint(0, 40)) / 10) for i in range(3000)]
    rows += [("busy", None, f"n{i:03d}", float(rnd.randint(0, 9))) for i in range(400)]
    rows += [(f"u{i % 40}", "AZ", f"c{i:03d}", float(rnd.randint(0, 5))) for i in range(600)]
    df = spark.createDataFrame(rows, "user_id string, state string, business_id string, user_pred_rating double")
    groups = {}
    for row in sorted(rows, key=lambda r: (-r[3], r[2])):
        groups.setdefault(row[:2], []).append(row)
    expected = {(*row, n) for group in groups.values() for n, row in enumerate(group, start=1)}
    assert {tuple(r) for r in rank_within(df.repartition(5)).collect()} == expected


def test_rebucketed_table_has_the_same_rows(spark, tmp_path):
    from sparkrec.sources.tables import rebucket_table

    rows = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "k string, v int")
    write_keyed_table(rows, str(tmp_path / "few"), ["k"], mode="overwrite", buckets=2)
    rebucket_table(spark, str(tmp_path / "few"), str(tmp_path / "many"), ["k"], 16)
    assert sorted(read_keyed_table(spark, str(tmp_path / "many")).collect()) == sorted(rows.collect())
    change = spark.createDataFrame([("k1", 100)], "k string, v int")
    write_keyed_table(change, str(tmp_path / "many"), ["k"])
    assert dict(read_keyed_table(spark, str(tmp_path / "many")).collect())["k1"] == 100
    assert "key_bucket_16" in spark.read.parquet(str(tmp_path / "many")).columns


def test_strict_and_lenient_casts(spark):
    from pyspark.errors import PySparkException
    from pyspark.errors.exceptions.captured import NumberFormatException

    from sparkrec.operators.loading import cast_columns

    df = spark.createDataFrame([("3.0", "3.9", "x")], "a string, b string, c string")
    row = cast_columns(df, {"a": "int", "b": "int", "c": "double"}, strict=False).first()
    assert (row["a"], row["b"], row["c"]) == (3, 3, None)
    try:
        cast_columns(df, {"c": "double"}).collect()
        raised = False
    except (PySparkException, NumberFormatException, Exception):
        raised = True
    assert raised


def test_json_lines_discovery_and_flat_export(spark, sf0001, tmp_path):
    from sparkrec.plans.ingest import export_csv, read_cells
    from sparkrec.sources.records import read_json_lines

    source = spark.read.parquet(f"{sf0001}/user_records.parquet")
    source.write.json(str(tmp_path / "users_json"))
    discovered = read_json_lines(spark, str(tmp_path / "users_json"))
    assert [leaf.dotted for leaf in leaves(discovered.schema)] == [leaf.dotted for leaf in leaves(source.schema)]
    cells = export_csv(spark, str(tmp_path / "users_json"), str(tmp_path / "users_csv"), discovered.schema, fmt="json")
    back = read_cells(spark, str(tmp_path / "users_csv"), discovered.schema)
    assert sorted(back.collect()) == sorted(cells.collect())
    assert back.count() == source.count()


def test_filter_checkins_by_business_and_day(spark):
    from sparkrec.operators.serving import filter_checkins

    slots = spark.createDataFrame(
        [("b1", 0, 1, 3), ("b1", 2, 5, 1), ("b2", 2, 5, 9)], "business_id string, day int, hour int, checkin int"
    )
    assert filter_checkins(slots, "b1").count() == 2
    assert [tuple(r) for r in filter_checkins(slots, "b1", 2).collect()] == [("b1", 2, 5, 1)]
    assert filter_checkins(slots, "zz").count() == 0


def test_views_and_fill_missing(spark):
    from sparkrec.operators.flatten import fill_missing
    from sparkrec.sources.records import register_views

    df = spark.createDataFrame([(1, None), (None, 2.5)], "a int, b double")
    register_views({"counts_view": fill_missing(df)})
    assert sorted(tuple(r) for r in spark.sql("SELECT a, b FROM counts_view").collect()) == [(0, 2.5), (1, 0.0)]


def test_reloaded_checkins_drop_businesses_that_no_longer_qualify(spark, tmp_path):
    from sparkrec.plans import checkins
    from sparkrec.sources.schemas import BUSINESS_RECORDS, CHECKIN_RECORDS

    def store(count):
        names = [f"b{n}" for n in range(count)]
        empty = {f.name: None for f in BUSINESS_RECORDS}
        spark.createDataFrame([{**empty, "business_id": b, "state": "NV"} for b in names], BUSINESS_RECORDS).write.mode("overwrite").parquet(f"{tmp_path}/business_records.parquet")
        visits = [{**{f.name: None for f in CHECKIN_RECORDS}, "business_id": b, "checkin_info": {"1-1": 2}} for b in names]
        spark.createDataFrame(visits, CHECKIN_RECORDS).write.mode("overwrite").parquet(f"{tmp_path}/checkin_records.parquet")
        return checkins.load_checkins(spark, str(tmp_path)).count()

    assert store(101) == 101 * 168
    assert store(100) == 0


def test_interrupted_upsert_is_finished_by_the_next_write(spark, tmp_path, monkeypatch):
    import shutil

    from sparkrec.sources import tables

    path = str(tmp_path / "table")
    write_keyed_table(spark.range(40).selectExpr("id AS k", "'old' AS v"), path, ["k"], buckets=2)
    change = spark.createDataFrame([(1, "new")], "k long, v string")

    def stop_halfway(session, staged, target, options):
        for bucket in (tmp_path / "table.staged").glob("*/key_bucket_2=*"):
            shutil.rmtree(tmp_path / "table" / bucket.name)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_swap_in", stop_halfway)
        with pytest.raises(InterruptedError):
            write_keyed_table(change, path, ["k"])
    assert read_keyed_table(spark, path).count() < 40
    write_keyed_table(spark.createDataFrame([(99, "later")], "k long, v string"), path, ["k"])
    write_keyed_table(change.limit(0), path, ["k"])
    stored = {r.k: r.v for r in read_keyed_table(spark, path).collect()}
    assert stored == {k: "old" for k in range(40)} | {1: "new", 99: "later"}


def test_rows_grouped_by_bucket_are_written_without_a_sort(spark, tmp_path):
    grouped = cluster_by_bucket(spark.range(50), ["id"], 4)
    many = grouped.select("*", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("n"))
    write_keyed_table(many, str(tmp_path / "t"), ["id", "n"], mode="overwrite")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(10_000)
    assert "Sort" not in spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert sorted(map(tuple, read_keyed_table(spark, str(tmp_path / "t")).collect())) == [(i, n) for i in range(50) for n in (1, 2, 3)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_requested_users_are_matched_before_weeks_become_slots(spark):
    recs = spark.createDataFrame([("u", "b"), ("v", "b"), ("u", "closed")], "user_id string, business_id string")
    weeks = spark.createDataFrame([("b", list(range(168)))], "business_id string, week array<int>")
    slots = checkins_for(recs, weeks, spark.createDataFrame([("u",)], "user_id string"))
    assert sorted(map(tuple, slots.collect())) == [("u", "b", s // 24, s % 24, s) for s in range(168)]
    plan = slots._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("LeftSemi")


def test_names_join_ranked_rows_before_the_long_business_fields(spark):
    top = spark.createDataFrame([("u", "b", 4.5), ("v", "b", 3.0), ("u", "gone", 5.0)], "user_id string, business_id string, user_pred_rating double")
    places = spark.createDataFrame(
        [("b", "Town", "1 Main St", 43.0, -80.0, "Place", True, 3, 4.0, "ON")],
        "business_id string, city string, full_address string, latitude double, longitude double, name string, open boolean, review_count int, stars double, state string")
    rows = attach_attributes(top, places, spark.createDataFrame([("u", "Ann")], "user_id string, name string"))
    assert rows.columns == SERVING_COLUMNS
    assert [tuple(r)[1:] for r in rows.collect()] == [("u", "Town", "b", "1 Main St", 43.0, -80.0, "Place", True, 3, 4.0, "ON", "Ann", 4.5)]
    # The outermost join comes first in the plan's text.
    assert re.findall(r"Join Inner, \((\w+)#", rows._jdf.queryExecution().optimizedPlan().toString()) == ["business_id", "user_id"]
