"""String column builders: cleaning and the texts the map and alerts show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Weekday names for day numbers 0 to 6; day 0 is Sunday.
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def scrub_newlines(c: Column) -> Column:
    """Each CR and each LF becomes one space (so CRLF becomes two)."""
    return F.translate(c, "\r\n", "  ")


def scrub_string_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`scrub_newlines` to string columns (all of them by default)."""
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    ]
    return df.select(*[
        scrub_newlines(F.col(f"`{name}`")).alias(name) if name in targets else F.col(f"`{name}`")
        for name in df.columns
    ])


def stars_text(stars: Column) -> Column:
    """A star rating as the shortest decimal without a trailing ``.0``."""
    return F.regexp_replace(stars.cast("double").cast("string"), r"\.0$", "")


def marker_title(name: Column, stars: Column) -> Column:
    """Map marker title: ``name - stars``."""
    return F.concat(name, F.lit(" - "), stars_text(stars))


def info_text(name: Column, stars: Column, address: Column) -> Column:
    """Info window text: name, rating and address on three lines."""
    return F.concat(
        name, F.lit("\nRating:"), stars_text(stars), F.lit("\nAddress:"), address
    )


def point_info_text(name: Column, stars: Column) -> Column:
    """Info text of a sample map point: name, a blank line, the rating."""
    return F.concat(name, F.lit("\n\nRating:"), stars_text(stars))


def alert_text(name: Column, address: Column) -> Column:
    """The proximity alert sentence for a place."""
    return F.concat(
        F.lit("Hey! Check out "), name, F.lit("! It is just near by at "), address, F.lit(".")
    )


def weekday_name(day: Column) -> Column:
    """Short weekday name of a day number (0 is Sunday); null outside 0..6."""
    return F.try_element_at(
        F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), (day + 1).cast("int")
    )
