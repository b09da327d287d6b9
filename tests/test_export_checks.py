"""Failing records are set aside once each, whole, with all their problems."""

from __future__ import annotations

import json

from sparkrec.operators.export_checks import failing_records, problem_counts
from sparkrec.sources.schemas import BUSINESS_RECORDS, CHECKIN_RECORDS, REVIEW_RECORDS, USER_RECORDS


def _records(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _exports(spark, reviews=(), businesses=(), users=(), checkins=()):
    return [_records(spark, schema, rows) for schema, rows in (
        (REVIEW_RECORDS, reviews), (BUSINESS_RECORDS, businesses), (USER_RECORDS, users), (CHECKIN_RECORDS, checkins))]


def test_each_failing_record_is_kept_once_with_all_problems(spark):
    # Made-up records, most of them damaged on purpose.
    good = {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4, "date": "2015-01-31", "text": "fine"}
    bad = {"review_id": "r2", "user_id": "nobody", "business_id": "nowhere", "date": "2013-02-30", "text": "tab\t\"quote\""}
    exports = _exports(
        spark, reviews=[good, bad, bad, bad], users=[{"user_id": "u1"}],
        businesses=[{"business_id": "b1", "state": "NV", "latitude": 1.0, "longitude": 2.0}, {"business_id": "b2", "latitude": 1.0}],
        checkins=[{"business_id": "b1", "checkin_info": {"23-6": 1, "0-0": None}}, {"business_id": "b2", "checkin_info": {"09-1": 2}},
                  {"business_id": "b3", "checkin_info": None}])
    rows = {(r["kind"], r["record_id"]): r for r in failing_records(*exports).collect()}
    assert set(rows) == {("review", "r2"), ("business", "b2"), ("checkin", "b2"), ("checkin", "b3")}
    assert rows["review", "r2"]["problems"] == ["repeated", "no_stars", "bad_date", "unknown_user", "unknown_business"]
    assert rows["review", "r2"]["n_delivered"] == 3
    assert json.loads(rows["review", "r2"]["record"])["text"] == bad["text"]
    assert rows["business", "b2"]["problems"] == ["no_state", "no_coordinates"]
    assert rows["checkin", "b2"]["problems"] == ["bad_slot"]
    assert rows["checkin", "b3"]["problems"] == ["unknown_business"]


def test_empty_exports_report_every_problem_as_zero(spark):
    counts = problem_counts(failing_records(*_exports(spark))).collect()
    assert len(counts) == 10 and {r["n_records"] for r in counts} == {0}
