"""How the model's lists find the state of each business."""

from __future__ import annotations

from types import SimpleNamespace

from sparkrec.plans import model


def test_places_meet_business_factors_without_a_broadcast(spark, monkeypatch):
    factors = spark.createDataFrame([(0, [1.0])], "id int, features array<float>")
    tables = {"user_records": spark.createDataFrame([("u",)], "user_id string"),
              "business_records": spark.createDataFrame([("b", "ON"), ("c", "QC")], "business_id string, state string")}
    numbers = [spark.createDataFrame([(value, 0)], f"{column} string, idx int") for value, column in (("u", "user_id"), ("b", "business_id"))]
    monkeypatch.setattr(model, "trained_model", lambda *_: SimpleNamespace(userFactors=factors, itemFactors=factors))
    monkeypatch.setattr(model, "dictionaries", lambda *_: numbers)
    monkeypatch.setattr(model, "read_table", lambda _, folder, name: tables[name])
    monkeypatch.setattr(model, "top_k_per_state", lambda users, businesses, k: businesses)
    monkeypatch.setattr(model, "store_keyed_table", lambda rows, *_, **options: rows)
    rows = model.model_top_k_per_state(spark, "/tables")
    assert list(map(tuple, rows.collect())) == [("b", "ON", [1.0])]
    assert "SortMergeJoin [business_id" in rows._jdf.queryExecution().sparkPlan().toString()
