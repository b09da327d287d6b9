"""Typed tables from raw records: reviews, businesses, users, check-ins.

Each loader keeps the fields the recommender uses and gives them their
stored types. Reviews arrive with exact repeated copies and are made unique
by ``review_id``; businesses and users are unique by their id already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.ids import natural_key_id, slot_id
from sparkrec.functions.text import scrub_newlines

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` calendar date, or null for any other text or an
    impossible date such as ``2013-02-30``."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(text.rlike(ISO_DATE_PATTERN), parsed)


def typed_reviews(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """The reviews table: eight columns, votes flattened, the date parsed.

    Records sharing a review_id are exact copies, so after projecting to the
    stored columns they are equal rows and a hash ``distinct`` (aggregated
    partially before its shuffle) leaves one per review_id."""
    typed = records.select(
        "user_id",
        "review_id",
        F.col("votes.cool").cast("int").alias("votes_cool"),
        "business_id",
        F.col("votes.funny").cast("int").alias("votes_funny"),
        F.col("stars").cast("int").alias("stars"),
        parse_iso_date(F.col("date")).alias("review_date"),
        F.col("votes.useful").cast("int").alias("votes_useful"),
    )
    return typed.distinct() if dedupe else typed


def typed_reviews_from_cells(cells: DataFrame) -> DataFrame:
    """The reviews table from flat CSV cells (all text, empty meaning null).

    A count or star cell that is neither empty nor a number stops the job."""
    def cell(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(""))

    return cells.select(
        cell("user_id").alias("user_id"),
        cell("review_id").alias("review_id"),
        cell("votes_cool").cast("double").cast("int").alias("votes_cool"),
        cell("business_id").alias("business_id"),
        cell("votes_funny").cast("double").cast("int").alias("votes_funny"),
        cell("stars").cast("double").cast("int").alias("stars"),
        parse_iso_date(cell("date")).alias("review_date"),
        cell("votes_useful").cast("double").cast("int").alias("votes_useful"),
    ).distinct()


def typed_businesses(records: DataFrame) -> DataFrame:
    """The businesses table: ten fields, line breaks in text turned to spaces."""
    return records.select(
        scrub_newlines(F.col("business_id")).alias("business_id"),
        scrub_newlines(F.col("name")).alias("name"),
        F.col("review_count").cast("int").alias("review_count"),
        scrub_newlines(F.col("state")).alias("state"),
        scrub_newlines(F.col("full_address")).alias("full_address"),
        F.col("open").cast("boolean").alias("open"),
        scrub_newlines(F.col("city")).alias("city"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("stars").cast("double").alias("stars"),
    )


def typed_users(records: DataFrame) -> DataFrame:
    """The users table: id, display name and sign-up month."""
    return records.select(
        "user_id",
        scrub_newlines(F.col("name")).alias("name"),
        "member_since",
    )


def typed_checkins(slots: DataFrame) -> DataFrame:
    """The check-ins table: long slots with a rerun-stable row id."""
    return slots.select(
        slot_id(natural_key_id("business_id"), F.col("day"), F.col("hour")).alias("id"),
        "business_id",
        F.col("day").cast("int").alias("day"),
        F.col("hour").cast("int").alias("hour"),
        F.col("checkin").cast("double").cast("int").alias("checkin"),
    )


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """Cast the named columns. ``strict`` casts fail the job on text that is
    not a number of the type (ANSI casts); otherwise such values become
    null. Integer columns read through double, so ``3.0`` and ``3.9`` give 3."""
    def cast(c: Column, kind: str) -> Column:
        if kind in ("int", "integer", "bigint", "long", "smallint"):
            through = c.cast("double") if strict else c.try_cast("double")
            return through.cast(kind)
        return c.cast(kind) if strict else c.try_cast(kind)

    return df.select(*[
        cast(F.col(f"`{name}`"), types[name]).alias(name) if name in types else F.col(f"`{name}`")
        for name in df.columns
    ])
