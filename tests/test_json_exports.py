"""JSON-lines exports without a schema: leaf paths, flat files and loaded tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sparkrec.operators.json_lines import column_names, json_cells, json_leaf_paths, parsed_lines
from sparkrec.plans import checkins, exports, ingest
from sparkrec.sources.csv import read_csv, string_schema
from sparkrec.sources.records import read_table
from sparkrec.sources.tables import read_keyed_table

from tests.conftest import rows_of


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def test_leaf_paths_of_all_lines(spark):
    texts = ['{"a": 1, "b": {}, "c": []}'] * 30 + [
        '{"a": {"x y": {"deep.er": null}}, "A": true}', '{"b": {"c": {}}, "d": {"it\'s": [{"no": "path"}]}}', '{"d": "both", "e": ""}', "{}"]
    paths = json_leaf_paths(parsed_lines(lines(spark, *texts)))
    assert {p.dotted for p in paths} == {"a", "c", "A", "a.x y.deep.er", "d.it's", "d", "e"}
    assert json_leaf_paths(parsed_lines(lines(spark))) == []


def test_cells_keep_their_text(spark):
    parsed = parsed_lines(lines(
        spark, '{"n": 4.50, "big": 12345678901234567890, "t": "say \\"hi\\",\\r\\n{ok}", "l": [1, "b\\n"], "o": {"x": 1}, "b": false}', '{"o": "text", "N": "other case"}'))
    paths = json_leaf_paths(parsed)
    names = column_names(paths, ["n"])
    assert names["n"] == "n" and names["N"] == "N_2"
    first, second = sorted((r.asDict() for r in json_cells(parsed, paths, names).collect()), key=lambda r: r["o"])
    assert float(first.pop("n")) == 4.5 and json.loads(first.pop("l")) in ([1, "b\n"], [1, "b "])
    assert first == {"big": "12345678901234567890", "t": 'say "hi",  {ok}', "o": "", "o_x": "1", "b": "false", "N_2": ""}
    assert {k: v for k, v in second.items() if v} == {"o": "text", "N_2": "other case"}


@pytest.mark.parametrize("bad", ['{"a": 1', "", "7", "[1]", '{"a": 1} x', '{"a": 1}] x', '{"a": 1}, 0', '{"a": 1}, {"b": 2}'])
def test_a_line_that_is_no_object_stops_the_job(spark, bad):
    with pytest.raises(Exception):
        json_leaf_paths(parsed_lines(lines(spark, '{"a": 1}', bad)))


@pytest.fixture(scope="module")
def exported(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    for kind, name in (("review", "review_records"), ("business", "business_records"), ("user", "user_records"), ("checkin", "checkin_records")):
        records = read_table(spark, sf001, name)
        if kind == "checkin":
            records = records.withColumn("checkin_info", F.map_filter("checkin_info", lambda key, count: count.isNotNull()))
        records.write.json(f"{folder}/{kind}")
    return folder


def found_in(folder: str) -> tuple[int, int]:
    """Lines and distinct leaf paths, read one by one."""
    def walk(value: dict, head: str = ""):
        for name, inner in value.items():
            yield from walk(inner, f"{head}{name}.") if isinstance(inner, dict) else [head + name]

    texts = [line for name in os.listdir(folder) if name.startswith("part-") for line in open(f"{folder}/{name}", encoding="utf-8")]
    return len(texts), len({path for line in texts for path in walk(json.loads(line))})


def test_import_equals_the_loads_from_records(spark, sf001, exported, tmp_path):
    paths = {kind: f"{exported}/{kind}" for kind in exports.EXPORT_TABLES}
    loads = {"reviews": ingest.load_reviews, "businesses": ingest.load_businesses, "users": ingest.load_users, "checkins": checkins.load_checkins}
    for _ in range(2):
        report = {r.kind: tuple(r)[1:] for r in exports.import_exports(spark, paths, str(tmp_path)).collect()}
        for kind, table in exports.EXPORT_TABLES.items():
            expected = loads[table](spark, sf001)
            stored = read_keyed_table(spark, f"{tmp_path}/tables/{table}", expected.schema)
            texts = {c: F.nullif(F.col(c), F.lit("")) for c, t in expected.dtypes if t == "string"}
            assert stored.dtypes == expected.dtypes
            assert rows_of(stored) == rows_of(expected.withColumns(texts))
            assert report[kind] == (*found_in(paths[kind]), stored.count())


def test_text_where_a_number_is_due_stops_the_job(spark, exported, tmp_path):
    paths = {kind: f"{exported}/{kind}" for kind in exports.EXPORT_TABLES}
    paths["review"] = str(tmp_path / "bad")
    lines(spark, '{"review_id": "r", "stars": "many"}').write.text(paths["review"])
    with pytest.raises(Exception, match="many"):
        exports.import_exports(spark, paths, str(tmp_path / "out"))


def test_flat_files_have_one_header_each(spark, exported, tmp_path):
    columns, _ = exports.json_to_csv(spark, f"{exported}/user", str(tmp_path / "csv"), exports.known_paths("user"))
    files = [str(f) for f in (tmp_path / "csv").iterdir() if f.name.startswith("part-")]
    assert all(open(f, encoding="utf-8").readline().strip().split(",") == columns for f in files)
    assert read_csv(spark, str(tmp_path / "csv"), string_schema(columns)).count() == found_in(f"{exported}/user")[0]
