"""The check of exported records before a load, with its quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators.export_checks import failing_records, problem_counts
from sparkrec.session import run_dir
from sparkrec.sources.records import read_table
from sparkrec.sources.tables import store_keyed_table

TABLES = ("review_records", "business_records", "user_records", "checkin_records")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every failing record, with its problems, to the quarantine table."""
    failing = failing_records(*[read_table(spark, data_dir, name) for name in TABLES])
    return store_keyed_table(failing, run_dir(spark, data_dir, "tables/quarantine"), ["kind", "record_id"], mode="overwrite")


def check_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records have each problem; the records themselves are set aside
    in the quarantine table."""
    return problem_counts(quarantine(spark, data_dir))


# Expected result as DuckDB SQL over the raw tables.

CHECK_EXPORTS_SQL = """
WITH reviews AS (
    SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
           any_value(stars) AS stars, any_value(date) AS date, count(*) AS n
    FROM review_records GROUP BY review_id
),
checkins AS (
    SELECT business_id, any_value(checkin_info) AS checkin_info, count(*) AS n FROM checkin_records GROUP BY business_id
),
slots AS (SELECT h || '-' || d AS slot FROM range(24) a(h), range(7) b(d)),
bad_slots AS (
    SELECT DISTINCT business_id FROM (SELECT business_id, unnest(map_keys(checkin_info)) AS slot FROM checkins)
    WHERE slot NOT IN (SELECT slot FROM slots)
)
SELECT 'review' AS kind, 'repeated' AS problem, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_records FROM reviews
UNION ALL SELECT 'review', 'no_stars', count(*) FROM reviews WHERE stars IS NULL
UNION ALL SELECT 'review', 'bad_date', count(*) FROM reviews
    WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(date AS DATE) IS NULL
UNION ALL SELECT 'review', 'unknown_user', count(*) FROM reviews WHERE user_id NOT IN (SELECT user_id FROM user_records)
UNION ALL SELECT 'review', 'unknown_business', count(*) FROM reviews
    WHERE business_id NOT IN (SELECT business_id FROM business_records)
UNION ALL SELECT 'business', 'no_state', count(*) FROM business_records WHERE state IS NULL
UNION ALL SELECT 'business', 'no_coordinates', count(*) FROM business_records WHERE latitude IS NULL OR longitude IS NULL
UNION ALL SELECT 'checkin', 'repeated', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM checkins
UNION ALL SELECT 'checkin', 'unknown_business', count(*) FROM checkins
    WHERE business_id NOT IN (SELECT business_id FROM business_records)
UNION ALL SELECT 'checkin', 'bad_slot', count(*) FROM bad_slots
"""
