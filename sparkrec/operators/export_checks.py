"""Checks of exported records before they are loaded.

Each check names the records that a load would blank (a date that is none), or
that the recommender would silently drop (a review of an unknown business).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.loading import parse_iso_date

#: Every problem looked for, by kind of record.
PROBLEMS = {
    "review": ["repeated", "no_stars", "bad_date", "unknown_user", "unknown_business"],
    "business": ["no_state", "no_coordinates"],
    "checkin": ["repeated", "unknown_business", "bad_slot"],
}

#: ``<hour>-<day>`` in plain decimals: hours 0 to 23, days 0 to 6.
SLOT_KEY = r"^(?:1?[0-9]|2[0-3])-[0-6]\z"


def _failing(records: DataFrame, kind: str, key: str, checks: dict[str, Column], known: dict[str, DataFrame]) -> DataFrame:
    """``(kind, record_id, n_delivered, problems, record)`` for every record that
    fails a check, once however often it was delivered.

    ``checks`` are conditions on a record, true where it fails. ``known`` maps
    a problem to the ids of which the column of the same name must be one.
    Only the narrow columns that are checked are grouped; whole records are
    fetched for the failing ones.
    """
    ids = [frame.columns[0] for frame in known.values()]
    flags = records.select(key, *[c for c in ids if c != key], *[F.coalesce(c, F.lit(False)).alias(p) for p, c in checks.items()])
    # Copies are equal, so grouping by all columns counts the deliveries of a record.
    one_each = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("n_delivered"))
    for problem, frame in known.items():
        column = frame.columns[0]
        found = frame.distinct().withColumn("found", F.lit(True))
        one_each = one_each.join(found, column, "left").withColumn(problem, F.col("found").isNull()).drop("found")
    failed = {"repeated": F.col("n_delivered") > 1} | {p: F.col(p) for p in [*checks, *known]}
    problems = F.array_compact(F.array(*[F.when(failed[p], F.lit(p)) for p in PROBLEMS[kind]]))
    failing = one_each.select(key, "n_delivered", problems.alias("problems")).where(F.size("problems") > 0)
    whole = records.select(key, F.to_json(F.struct(*records.columns)).alias("record"))
    return failing.join(whole, key).dropDuplicates([key]).select(
        F.lit(kind).alias("kind"), F.col(key).alias("record_id"), "n_delivered", "problems", "record")


def failing_records(reviews: DataFrame, businesses: DataFrame, users: DataFrame, checkins: DataFrame) -> DataFrame:
    """All failing records of the four exports, each once with all its problems.

    ``record`` is the whole record as JSON, so that it can be mended and loaded
    again. Ids are compared as exact text.
    """
    places = businesses.select("business_id")
    no_slot = F.exists(F.map_keys("checkin_info"), lambda slot: ~slot.rlike(SLOT_KEY))
    return (
        _failing(reviews, "review", "review_id", {
            "no_stars": F.col("stars").isNull(), "bad_date": parse_iso_date(F.col("date")).isNull(),
        }, {"unknown_user": users.select("user_id"), "unknown_business": places})
        .unionByName(_failing(businesses, "business", "business_id", {
            "no_state": F.col("state").isNull(), "no_coordinates": F.col("latitude").isNull() | F.col("longitude").isNull(),
        }, {}))
        .unionByName(_failing(checkins, "checkin", "business_id", {"bad_slot": no_slot}, {"unknown_business": places}))
    )


def problem_counts(failing: DataFrame) -> DataFrame:
    """``(kind, problem, n_records)`` for every problem looked for, 0 where no
    record has it. ``repeated`` counts the copies beyond the first."""
    listed = [(kind, problem) for kind, problems in PROBLEMS.items() for problem in problems]

    def count(kind: str, problem: str) -> Column:
        weight = F.col("n_delivered") - 1 if problem == "repeated" else F.lit(1)
        has = (F.col("kind") == kind) & F.array_contains("problems", problem)
        return F.coalesce(F.sum(F.when(has, weight)), F.lit(0)).cast("long")

    counted = failing.agg(*[count(kind, problem).alias(f"{kind}_{problem}") for kind, problem in listed])
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(problem).alias("problem"), F.col(f"{kind}_{problem}").alias("n_records"))
        for kind, problem in listed])))
