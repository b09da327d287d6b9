"""Ingest jobs: nested records to flat CSV, and records or CSV to typed,
keyed tables.

``load_table`` is the single entry point for the four stored tables; its
``kind`` picks the projection and the key. Loads upsert by key, so running a
load twice over the same input leaves the table unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.operators.flatten import leaf_paths, leaves, to_csv_cells
from sparkrec.operators.loading import (
    parse_iso_date,
    typed_businesses,
    typed_checkins,
    typed_reviews,
    typed_reviews_from_cells,
    typed_users,
)
from sparkrec.session import run_dir
from sparkrec.sources.csv import read_csv, string_schema, write_csv
from sparkrec.sources.records import read_records, table_path
from sparkrec.sources.schemas import (
    BUSINESS_RECORDS,
    CHECKIN_SLOTS,
    REVIEW_RECORDS,
    USER_RECORDS,
)
from sparkrec.sources.tables import read_keyed_table, write_keyed_table


@dataclass(frozen=True)
class TableKind:
    schema: T.StructType
    key: list[str]
    table: str


TABLE_KINDS = {
    "reviews": TableKind(REVIEW_RECORDS, ["review_id"], "reviews"),
    "businesses": TableKind(BUSINESS_RECORDS, ["business_id"], "businesses"),
    "users": TableKind(USER_RECORDS, ["user_id"], "users"),
    "checkins": TableKind(CHECKIN_SLOTS, ["id"], "checkins"),
}


@dataclass
class LoadReport:
    kind: str
    table_path: str
    metrics: dict[str, int] = field(default_factory=dict)
    schema: T.StructType | None = None


def _typed(kind: str, raw: DataFrame, fmt: str) -> DataFrame:
    if kind == "reviews":
        return typed_reviews_from_cells(raw) if fmt == "csv" else typed_reviews(raw)
    if kind == "businesses":
        return typed_businesses(raw)
    if kind == "users":
        return typed_users(raw)
    return typed_checkins(raw)


def load_table(
    spark: SparkSession,
    input_path: str,
    kind: str,
    output_path: str,
    fmt: str = "parquet",
    mode: str = "upsert",
    csv_columns: list[str] | None = None,
) -> LoadReport:
    """Load one kind of input into its stored, keyed table.

    ``kind`` is ``reviews``, ``businesses``, ``users`` or ``checkins``;
    ``fmt`` is the input format: ``parquet`` or ``json`` records, or ``csv``
    files as :func:`export_csv` writes them; ``csv_columns`` names the columns
    of flat files with more or fewer of them, in order. For reviews the report counts
    rows whose date text did not parse as a ``YYYY-MM-DD`` date.
    """
    if kind not in TABLE_KINDS:
        raise ValueError(f"unknown table kind {kind!r}; expected one of {sorted(TABLE_KINDS)}")
    spec = TABLE_KINDS[kind]
    if fmt == "csv":
        columns = [leaf.column_name for leaf in leaves(spec.schema)]
        cells = read_csv(spark, input_path, string_schema(csv_columns or columns))
        missing = [c for c in columns if c not in cells.columns]
        cells = cells.withColumns({c: F.lit(None).cast("string") for c in missing}).select(*columns)
        raw = cells if kind == "reviews" else _cells_to_records(cells, spec.schema)
        date_text = F.nullif(F.col("date"), F.lit("")) if kind == "reviews" else None
    else:
        raw = read_records(spark, input_path, spec.schema, fmt=fmt)
        date_text = F.col("date") if kind == "reviews" else None
    report = LoadReport(kind, output_path)
    observations = []
    if date_text is not None:
        # Counted while the write runs, with no extra pass over the input.
        seen = Observation("review_records")
        raw = raw.observe(seen, F.count_if(
            date_text.isNotNull() & parse_iso_date(date_text).isNull()).alias("unparsed_dates_in_input"))
        observations.append(seen)
    typed = _typed(kind, raw, fmt)
    if kind == "reviews":
        loaded = Observation("reviews")
        typed = typed.observe(
            loaded,
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(F.col("review_date").isNull()).alias("rows_without_date"),
        )
        observations.append(loaded)
    report.schema = typed.schema
    write_keyed_table(typed, output_path, spec.key, mode=mode)
    for observation in observations:
        report.metrics.update({k: int(v) for k, v in observation.get.items()})
    return report


def _cells_to_records(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """Top-level scalar columns of CSV text cells cast to their record types;
    empty cells are null, and other text where a number is due stops the job."""
    out = []
    for f in schema.fields:
        if f.name in cells.columns and not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cell = F.nullif(F.col(f.name), F.lit(""))
            if isinstance(f.dataType, T.IntegerType):
                # Counts may be written with a decimal point ("3.0").
                cell = cell.cast(T.DoubleType()).cast(T.IntegerType())
            elif not isinstance(f.dataType, T.StringType):
                cell = cell.cast(f.dataType)
            out.append(cell.alias(f.name))
    return cells.select(*out)


def export_csv(
    spark: SparkSession, input_path: str, output_path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Flatten nested records into CSV files with a header.

    One line per record (repeats stay; this converts, it does not clean),
    one column per leaf path in sorted order. Returns the cell rows written,
    which is what reading the files back yields.
    """
    cells = to_csv_cells(read_records(spark, input_path, schema, fmt=fmt))
    write_csv(cells, output_path)
    return cells


def read_cells(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back flat CSV written by :func:`export_csv` as text cells.

    Empty cells stay empty text, as they were written."""
    columns = [leaf.column_name for leaf in leaves(schema)]
    return read_csv(spark, path, string_schema(columns), options={"nullValue": "\u0000"})


# Jobs over a folder of input tables.

def discover_leaf_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf paths, flat names and types of the review, business and user
    records: the union over the schemas of all stored files."""
    schemas = {
        name: spark.read.option("mergeSchema", "true").parquet(table_path(data_dir, name)).schema
        for name in ("review_records", "business_records", "user_records")
    }
    return leaf_paths(spark, schemas)


def json_to_csv_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records as flat CSV."""
    out = run_dir(spark, data_dir, "csv/reviews")
    export_csv(spark, table_path(data_dir, "review_records"), out, REVIEW_RECORDS)
    return read_cells(spark, out, REVIEW_RECORDS)


def json_to_csv_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User records, friend and elite lists included, as flat CSV."""
    out = run_dir(spark, data_dir, "csv/users")
    export_csv(spark, table_path(data_dir, "user_records"), out, USER_RECORDS)
    return read_cells(spark, out, USER_RECORDS)


def json_to_csv_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business records, nested attributes and lists included, as flat CSV."""
    out = run_dir(spark, data_dir, "csv/businesses")
    export_csv(spark, table_path(data_dir, "business_records"), out, BUSINESS_RECORDS)
    return read_cells(spark, out, BUSINESS_RECORDS)


def _load(spark: SparkSession, data_dir: str, records: str, kind: str) -> DataFrame:
    out = run_dir(spark, data_dir, f"tables/{TABLE_KINDS[kind].table}")
    report = load_table(spark, table_path(data_dir, records), kind, out)
    return read_keyed_table(spark, out, report.schema)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reviews table, loaded from review records."""
    return _load(spark, data_dir, "review_records", "reviews")


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored businesses table, loaded from business records."""
    return _load(spark, data_dir, "business_records", "businesses")


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored users table, loaded from user records."""
    return _load(spark, data_dir, "user_records", "users")


def csv_to_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reviews table, loaded through the flat CSV export route."""
    csv_dir = run_dir(spark, data_dir, "csv/reviews_export")
    export_csv(spark, table_path(data_dir, "review_records"), csv_dir, REVIEW_RECORDS)
    out = run_dir(spark, data_dir, "tables/reviews_from_csv")
    report = load_table(spark, csv_dir, "reviews", out, fmt="csv")
    return read_keyed_table(spark, out, report.schema)


# Expected results as DuckDB SQL stating what the jobs above return, over
# the raw tables registered as views under their own names.

LOAD_REVIEWS_SQL = """
SELECT DISTINCT user_id, review_id, votes.cool AS votes_cool, business_id, votes.funny AS votes_funny,
       stars,
       CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS review_date,
       votes.useful AS votes_useful
FROM review_records
"""

CSV_TO_REVIEWS_SQL = LOAD_REVIEWS_SQL


def _scrubbed(column: str) -> str:
    return f"replace(replace({column}, chr(13), ' '), chr(10), ' ')"


LOAD_BUSINESSES_SQL = f"""
SELECT {_scrubbed('business_id')} AS business_id, {_scrubbed('name')} AS name, review_count,
       {_scrubbed('state')} AS state, {_scrubbed('full_address')} AS full_address, open,
       {_scrubbed('city')} AS city, latitude, longitude, stars
FROM business_records
"""

LOAD_USERS_SQL = f"""
SELECT user_id, {_scrubbed('name')} AS name, member_since FROM user_records
"""

JSON_TO_CSV_REVIEWS_SQL = f"""
SELECT coalesce({_scrubbed('business_id')}, '') AS business_id,
       coalesce({_scrubbed('date')}, '') AS date,
       coalesce({_scrubbed('review_id')}, '') AS review_id,
       coalesce(CAST(stars AS VARCHAR), '') AS stars,
       coalesce({_scrubbed('text')}, '') AS text,
       coalesce({_scrubbed('type')}, '') AS type,
       coalesce({_scrubbed('user_id')}, '') AS user_id,
       coalesce(CAST(votes.cool AS VARCHAR), '') AS votes_cool,
       coalesce(CAST(votes.funny AS VARCHAR), '') AS votes_funny,
       coalesce(CAST(votes.useful AS VARCHAR), '') AS votes_useful
FROM review_records
"""

JSON_TO_CSV_USERS_SQL = f"""
SELECT coalesce(CAST(average_stars AS VARCHAR), '') AS average_stars,
       coalesce(CAST(to_json(elite) AS VARCHAR), '') AS elite,
       coalesce(CAST(fans AS VARCHAR), '') AS fans,
       coalesce({_scrubbed('CAST(to_json(friends) AS VARCHAR)')}, '') AS friends,
       coalesce({_scrubbed('member_since')}, '') AS member_since,
       coalesce({_scrubbed('name')}, '') AS name,
       coalesce(CAST(review_count AS VARCHAR), '') AS review_count,
       coalesce({_scrubbed('type')}, '') AS type,
       coalesce({_scrubbed('user_id')}, '') AS user_id,
       coalesce(CAST(votes.cool AS VARCHAR), '') AS votes_cool,
       coalesce(CAST(votes.funny AS VARCHAR), '') AS votes_funny,
       coalesce(CAST(votes.useful AS VARCHAR), '') AS votes_useful
FROM user_records
"""

JSON_TO_CSV_BUSINESSES_SQL = f"""
SELECT coalesce(CAST(attributes."Accepts Credit Cards" AS VARCHAR), '') AS "attributes_AcceptsCreditCards",
       coalesce(CAST(attributes."Good For"."late-night" AS VARCHAR), '') AS "attributes_GoodFor_late-night",
       coalesce(CAST(attributes."Good For".lunch AS VARCHAR), '') AS "attributes_GoodFor_lunch",
       coalesce(CAST(attributes."Price Range" AS VARCHAR), '') AS "attributes_PriceRange",
       coalesce({_scrubbed('attributes."Wi-Fi"')}, '') AS "attributes_Wi-Fi",
       coalesce({_scrubbed('business_id')}, '') AS business_id,
       coalesce({_scrubbed('CAST(to_json(categories) AS VARCHAR)')}, '') AS categories,
       coalesce({_scrubbed('city')}, '') AS city,
       coalesce({_scrubbed('full_address')}, '') AS full_address,
       coalesce(CAST(latitude AS VARCHAR), '') AS latitude,
       coalesce(CAST(longitude AS VARCHAR), '') AS longitude,
       coalesce({_scrubbed('name')}, '') AS name,
       coalesce({_scrubbed('CAST(to_json(neighborhoods) AS VARCHAR)')}, '') AS neighborhoods,
       coalesce(CAST(open AS VARCHAR), '') AS open,
       coalesce(CAST(review_count AS VARCHAR), '') AS review_count,
       coalesce(CAST(stars AS VARCHAR), '') AS stars,
       coalesce({_scrubbed('state')}, '') AS state,
       coalesce({_scrubbed('type')}, '') AS type
FROM business_records
"""
