"""Model jobs over the test tables, checked by the laws their results obey."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sparkrec.plans import ingest, model
from sparkrec.sources.records import read_table
from tests.conftest import duck


def test_leaf_paths_depend_only_on_schemas(spark, sf001):
    rows = ingest.discover_leaf_paths(spark, sf001).collect()
    per_table = {}
    for r in rows:
        per_table.setdefault(r["table_name"], []).append(r)
    assert {t: len(v) for t, v in per_table.items()} == {"review_records": 10, "business_records": 18, "user_records": 12}
    named = {(r["table_name"], r["path"]): (r["column_name"], r["data_type"]) for r in rows}
    assert named[("business_records", "attributes.Good For.late-night")] == ("attributes_GoodFor_late-night", "boolean")
    assert named[("user_records", "elite")] == ("elite", "array<int>")
    assert named[("review_records", "votes.cool")] == ("votes_cool", "int")


def test_dictionaries_number_every_id_once(spark, sf001):
    con = duck(sf001)
    for job, column in ((model.user_id_dictionary, "user_id"), (model.business_id_dictionary, "business_id")):
        rows = job(spark, sf001).collect()
        n = con.execute(f"SELECT count(DISTINCT {column}) FROM review_records").fetchone()[0]
        assert sorted(r["idx"] for r in rows) == list(range(n))
        assert len({r[column] for r in rows}) == n


def test_encoding_round_trips(spark, sf001):
    users, items = model.dictionaries(spark, sf001)
    encoded = model.encode_ratings(spark, sf001)
    back = (encoded.join(users.withColumnRenamed("idx", "user_idx"), "user_idx")
            .join(items.withColumnRenamed("idx", "business_idx"), "business_idx")
            .select("review_id", "user_id", "business_id", "stars"))
    expected = duck(sf001).execute(
        "SELECT DISTINCT review_id, user_id, business_id, stars FROM review_records WHERE stars IS NOT NULL"
    ).fetchall()
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected)


def test_grid_search_scores_every_point(spark, sf001):
    grid = sorted(model.als_grid_search(spark, sf001).collect(), key=lambda r: r["grid_order"])
    assert [(r["rank"], r["iterations"], r["reg_param"]) for r in grid][:4] == [
        (12, 10, 1.0), (12, 10, 0.1), (12, 10, 0.01), (12, 15, 1.0)]
    assert len(grid) == 27
    validation = model.split_ratings(spark, sf001).where(F.col("split") == "validation").count()
    for r in grid:
        assert math.isfinite(r["validation_rmse"]) and r["validation_rmse"] >= 0
        assert r["n_scored"] + r["n_cold"] == validation


def test_selected_model_errors_follow_its_predictions(spark, sf001):
    chosen = model.select_model(spark, sf001).first()
    grid = model.als_grid_search(spark, sf001).collect()
    best = min(grid, key=lambda r: (r["validation_rmse"], r["grid_order"]))
    assert (chosen["best_rank"], chosen["best_iteration"], chosen["best_regularizer"]) == (
        best["rank"], best["iterations"], best["reg_param"])
    rows = model.test_predictions(spark, sf001).collect()
    assert len(rows) == chosen["n_test_scored"]
    error = math.sqrt(sum((r["stars"] - r["prediction"]) ** 2 for r in rows) / len(rows))
    assert math.isclose(error, chosen["test_rmse"], rel_tol=1e-6)
    test_size = model.split_ratings(spark, sf001).where(F.col("split") == "test").count()
    assert chosen["n_test_scored"] + chosen["n_test_cold"] == test_size


def test_trained_factors_cover_every_rated_id(spark, sf001):
    factors = model.train_als_model(spark, sf001).collect()
    rank = model.training_params(spark, f"{sf001}/param_lines.parquet")[0]
    assert all(len(r["features"]) == rank for r in factors)
    con = duck(sf001)
    rated = "FROM review_records WHERE stars IS NOT NULL"
    n_users = con.execute(f"SELECT count(DISTINCT user_id) {rated}").fetchone()[0]
    n_items = con.execute(f"SELECT count(DISTINCT business_id) {rated}").fetchone()[0]
    assert sum(r["kind"] == "user" for r in factors) == n_users
    assert sum(r["kind"] == "business" for r in factors) == n_items


def test_predictions_cover_the_candidate_pairs(spark, sf001):
    predicted = model.predict_ratings(spark, sf001).collect()
    pairs = {(r["user_id"], r["business_id"]) for r in model.candidate_pairs(spark, sf001).collect()}
    assert {(r["user_id"], r["business_id"]) for r in predicted} == pairs
    assert all(r["user_pred_rating"].as_tuple().exponent == -2 for r in predicted)


def test_model_top_k_keeps_twenty_per_user_and_state(spark, sf001):
    top = model.model_top_k_per_state(spark, sf001)
    counts = {(r["user_id"], r["state"]): r["n"] for r in top.groupBy("user_id", "state").agg(F.count("*").alias("n")).collect()}
    con = duck(sf001)
    rated_users = con.execute(
        "SELECT count(DISTINCT r.user_id) FROM review_records r JOIN user_records u USING (user_id) "
        "WHERE r.stars IS NOT NULL").fetchone()[0]
    per_state = dict(con.execute(
        "SELECT b.state, count(DISTINCT r.business_id) FROM review_records r "
        "JOIN business_records b USING (business_id) WHERE r.stars IS NOT NULL GROUP BY 1").fetchall())
    assert len({u for u, _ in counts}) == rated_users
    assert all(n == min(20, per_state[state]) for (_, state), n in counts.items())
    ranks = sorted((r["user_id"], r["state"] or "", r["rank"]) for r in top.collect())
    assert all(r[2] >= 1 for r in ranks)


def test_known_ids_keep_their_numbers_when_reviews_arrive(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "review_records")
    path = str(tmp_path / "review_records.parquet")
    numbers = []
    for share in (50, 100, 80):
        part = records.where(F.pmod(F.xxhash64("user_id"), F.lit(100)) < share)
        part.write.mode("overwrite").parquet(path)
        numbers.append({r.user_id: r.idx for r in model.user_id_dictionary(spark, str(tmp_path)).collect()})
        assert sorted(numbers[-1].values()) == list(range(part.select("user_id").distinct().count()))
    assert numbers[0].items() < numbers[1].items()


def test_a_model_is_trained_on_stored_ratings(spark, sf0001):
    model.trained_model(spark, sf0001)
    rows = spark.read.parquet(f"{model.model_dir(spark, sf0001)}/encoded_ratings")
    assert rows.columns == ["user_idx", "business_idx", "stars"]
    assert rows.count() == model.encode_ratings(spark, sf0001).count()
