"""Check-in jobs: qualifying states, the recorded and local weekly grids,
the stored check-ins table and the daily chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators.checkins import (
    daily_series,
    explode_week,
    frequent_groups,
    local_weeks,
    recorded_weeks,
    to_local_time,
    weeks_from_wide,
    wide_checkins,
)
from sparkrec.operators.loading import typed_checkins
from sparkrec.plans.ingest import load_table
from sparkrec.session import run_dir, task_count
from sparkrec.sources.csv import CSV_READ_OPTIONS, write_csv
from sparkrec.sources.records import read_records, table_path
from sparkrec.sources.schemas import BUSINESS_RECORDS, CHECKIN_RECORDS, CHECKIN_SLOTS
from sparkrec.sources.tables import read_keyed_table, store_keyed_table


def spread(weeks: DataFrame) -> DataFrame:
    """Weekly arrays hash partitioned by business before they are exploded
    into 168 rows each, so the expansion runs in parallel however few
    partitions the arrays arrived in."""
    return weeks.repartition(task_count(weeks.sparkSession), "business_id")


def normalize_checkins_job(
    spark: SparkSession,
    business_path: str,
    checkin_path: str,
    output_path: str,
    more_than: int = 100,
    offsets: dict[str, int] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write the long local-time check-in table ``(business_id, day, hour,
    checkin)``: 168 rows for each business in a state with more than
    ``more_than`` businesses that has a check-in record."""
    businesses = read_records(spark, business_path, BUSINESS_RECORDS, fmt=fmt)
    checkins = read_records(spark, checkin_path, CHECKIN_RECORDS, fmt=fmt)
    weeks = local_weeks(businesses, checkins, more_than=more_than, offsets=offsets)
    explode_week(spread(weeks), ["business_id"]).write.mode("overwrite").parquet(output_path)


def frequent_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States with more than 100 businesses."""
    businesses = read_records(spark, table_path(data_dir, "business_records"), BUSINESS_RECORDS)
    return frequent_groups(businesses.select("business_id", "state"), "state", 100)


def checkin_slots_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business's recorded weekly check-ins as 168 long rows."""
    checkins = read_records(spark, table_path(data_dir, "checkin_records"), CHECKIN_RECORDS)
    return explode_week(spread(recorded_weeks(checkins)), ["business_id"])


def normalize_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored local-time check-in grid of qualifying businesses."""
    out = run_dir(spark, data_dir, "tables/checkin_slots")
    normalize_checkins_job(
        spark, table_path(data_dir, "business_records"), table_path(data_dir, "checkin_records"), out
    )
    return spark.read.schema(CHECKIN_SLOTS).parquet(out)


def load_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored check-ins table with rerun-stable row ids.

    The table is replaced, so businesses that no longer qualify leave it.
    """
    grid = run_dir(spark, data_dir, "tables/checkins_input")
    normalize_checkins_job(
        spark, table_path(data_dir, "business_records"), table_path(data_dir, "checkin_records"), grid
    )
    out = run_dir(spark, data_dir, "tables/checkins")
    report = load_table(spark, grid, "checkins", out, mode="overwrite")
    return read_keyed_table(spark, out, report.schema)


def store_checkins(weeks: DataFrame, output_path: str) -> DataFrame:
    """Replace the stored check-ins table by the slots of local-time weekly arrays."""
    slots = explode_week(spread(weeks), ["business_id"])
    return store_keyed_table(typed_checkins(slots), output_path, ["id"], mode="overwrite")


def load_flat_checkins(spark: SparkSession, business_path: str, flat_path: str, output_path: str) -> DataFrame:
    """Load the check-ins table from flat files with one column per weekly slot.

    Slot columns are named ``checkin_info_<hour>-<day>`` or
    ``checkin_info.<hour>-<day>``. The stored table is replaced.
    """
    businesses = read_records(spark, business_path, BUSINESS_RECORDS)
    weeks = weeks_from_wide(spark.read.options(**CSV_READ_OPTIONS).csv(flat_path))
    return store_checkins(to_local_time(businesses, weeks), output_path)


def csv_to_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored check-ins table, loaded through the flat check-in export."""
    flat = run_dir(spark, data_dir, "csv/checkins")
    write_csv(wide_checkins(read_records(spark, table_path(data_dir, "checkin_records"), CHECKIN_RECORDS)), flat)
    return load_flat_checkins(
        spark, table_path(data_dir, "business_records"), flat, run_dir(spark, data_dir, "tables/checkins_from_csv"))


def daily_checkin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business and weekday, the hourly local-time series and its ranges."""
    businesses = read_records(spark, table_path(data_dir, "business_records"), BUSINESS_RECORDS)
    checkins = read_records(spark, table_path(data_dir, "checkin_records"), CHECKIN_RECORDS)
    return daily_series(local_weeks(businesses, checkins), ["business_id"])


# Expected results as DuckDB SQL stating what the jobs above return, over
# the raw tables registered as views under their own names.

FREQUENT_STATES_SQL = """
SELECT state, count(*) AS business_count
FROM business_records
WHERE state IS NOT NULL
GROUP BY state
HAVING count(*) > 100
"""

# One check-in map per business, and the 168 (day, hour) slots of a week.
CHECKIN_CTES = """
records AS (
    SELECT business_id, any_value(checkin_info) AS info
    FROM checkin_records GROUP BY business_id
),
slots AS (
    SELECT d.day, h.hour FROM range(7) d(day), range(24) h(hour)
)
"""

CHECKIN_SLOTS_LONG_SQL = f"""
WITH {CHECKIN_CTES}
SELECT r.business_id, CAST(s.day AS INTEGER) AS day, CAST(s.hour AS INTEGER) AS hour,
       CAST(coalesce(r.info[CAST(s.hour AS VARCHAR) || '-' || CAST(s.day AS VARCHAR)], 0) AS INTEGER) AS checkin
FROM records r CROSS JOIN slots s
"""

# The local-time grid: qualifying businesses, their offsets and shifted slots.
LOCAL_GRID_CTES = f"""
{CHECKIN_CTES},
big_states AS (
    SELECT state FROM business_records WHERE state IS NOT NULL
    GROUP BY state HAVING count(*) > 100
),
qualifying AS (
    SELECT b.business_id,
           CASE b.state WHEN 'NV' THEN 0 WHEN 'AZ' THEN 1 WHEN 'WI' THEN 2 WHEN 'IL' THEN 2
                WHEN 'PA' THEN 3 WHEN 'NC' THEN 3 WHEN 'SC' THEN 3 WHEN 'ON' THEN 3 WHEN 'QC' THEN 3
                WHEN 'EDH' THEN 8 WHEN 'MLN' THEN 8 WHEN 'BW' THEN 9 ELSE 0 END AS shift
    FROM business_records b JOIN big_states USING (state)
),
recorded AS (
    SELECT q.business_id, (24 * s.day + s.hour + q.shift) % 168 AS local_slot,
           coalesce(r.info[CAST(s.hour AS VARCHAR) || '-' || CAST(s.day AS VARCHAR)], 0) AS checkin
    FROM qualifying q JOIN records r USING (business_id) CROSS JOIN slots s
),
grid AS (
    SELECT business_id, CAST(local_slot // 24 AS INTEGER) AS day,
           CAST(local_slot % 24 AS INTEGER) AS hour, CAST(checkin AS INTEGER) AS checkin
    FROM recorded
)
"""

NORMALIZE_CHECKINS_SQL = f"""
WITH {LOCAL_GRID_CTES}
SELECT business_id, day, hour, checkin FROM grid
"""

LOAD_CHECKINS_SQL = f"""
WITH {LOCAL_GRID_CTES}
SELECT md5(to_json([business_id])) || '-' || CAST(day AS VARCHAR) || '-' || CAST(hour AS VARCHAR) AS id,
       business_id, day, hour, checkin
FROM grid
"""

CSV_TO_CHECKINS_SQL = LOAD_CHECKINS_SQL

DAILY_CHECKIN_PROFILE_SQL = f"""
WITH {LOCAL_GRID_CTES}
SELECT business_id, day,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day + 1] AS day_name,
       CAST(count(*) AS INTEGER) AS n_points, min(hour) AS min_hour, max(hour) AS max_hour,
       min(checkin) AS min_checkin, max(checkin) AS max_checkin,
       list(checkin ORDER BY hour) AS hourly
FROM grid
GROUP BY business_id, day
HAVING count(*) > 1
"""
