"""The JSON-lines exports of a review site, through flat files into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.timeshift import SLOTS_PER_WEEK
from sparkrec.operators.checkins import to_local_time, weeks_from_wide
from sparkrec.operators.flatten import drop_columns_matching, leaves
from sparkrec.operators.json_lines import column_names, json_cells, json_leaf_paths, parsed_lines
from sparkrec.plans.checkins import store_checkins
from sparkrec.plans.ingest import TABLE_KINDS, load_table
from sparkrec.sources.csv import read_csv, string_schema, write_csv
from sparkrec.sources.tables import read_keyed_table

#: The stored table of each kind of export, in the order in which they load:
#: check-ins need the businesses' states.
EXPORT_TABLES = {"review": "reviews", "business": "businesses", "user": "users", "checkin": "checkins"}


def known_paths(kind: str) -> list[str]:
    """The leaf paths from which the table of ``kind`` is loaded."""
    if kind == "checkin":
        return ["business_id", *[f"checkin_info.{slot % 24}-{slot // 24}" for slot in range(SLOTS_PER_WEEK)]]
    return [leaf.dotted for leaf in leaves(TABLE_KINDS[EXPORT_TABLES[kind]].schema)]


def json_to_csv(spark: SparkSession, json_path: str, csv_path: str, known: list[str]) -> tuple[list[str], int]:
    """Flatten JSON lines of any shape into CSV files with a header.

    The columns are the leaf paths of all lines. Returns the columns' names and
    the number of lines. A line that is not a JSON object stops the job.
    """
    parsed = parsed_lines(spark.read.text(json_path))
    paths = json_leaf_paths(parsed)
    names = column_names(paths, known)
    seen = Observation("json_lines")
    write_csv(json_cells(parsed.observe(seen, F.count(F.lit(1)).alias("lines")), paths, names), csv_path)
    return list(names.values()), int(seen.get["lines"])


def import_exports(spark: SparkSession, exports: dict[str, str], output_dir: str) -> DataFrame:
    """Load the exports ``review``, ``business``, ``user`` and ``checkin``.

    ``exports`` gives the path of each kind's JSON lines. Flat files are written
    to ``csv/<kind>`` and keyed tables to ``tables/<table>`` under
    ``output_dir``. Returns ``(kind, n_lines, n_columns, n_stored)``. Loading
    the same files again changes nothing; other text where a number is due
    stops the job, and the table keeps its rows.
    """
    report, loaded = [], {}
    for kind, table in EXPORT_TABLES.items():
        flat, stored = f"{output_dir}/csv/{kind}", f"{output_dir}/tables/{table}"
        columns, n_lines = json_to_csv(spark, exports[kind], flat, known_paths(kind))
        if kind == "checkin":
            cells = drop_columns_matching(read_csv(spark, flat, string_schema(columns)), "^type$")
            rows = store_checkins(to_local_time(loaded["business"], weeks_from_wide(cells)), stored)
        else:
            rows = read_keyed_table(spark, stored, load_table(spark, flat, table, stored, fmt="csv", csv_columns=columns).schema)
        loaded[kind] = rows
        report.append((kind, n_lines, len(columns), rows.count()))
    return spark.createDataFrame(report, "kind string, n_lines long, n_columns long, n_stored long")
