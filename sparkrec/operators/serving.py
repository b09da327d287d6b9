"""Lookups and chart data behind the profile page and the region maps.

Requests are DataFrames of user ids (any size), matched with semi joins, so
a batch of a million ids is as cheap to serve as a batch of ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.text import alert_text, info_text, marker_title
from sparkrec.operators.checkins import WEEK_COLUMN, daily_series, explode_week
from sparkrec.operators.ranking import BUSINESS_FIELDS

REGION_COLUMNS = ["label", "center_latitude", "center_longitude"]


def requested_ids(requests: DataFrame, column: str = "user_id") -> DataFrame:
    """The distinct ids of a request table, as ``user_id``."""
    return requests.select(F.col(column).alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def lookup_users(users: DataFrame, requested: DataFrame) -> DataFrame:
    """``(user_id, name)`` of every requested id found among the users."""
    return users.select("user_id", "name").join(requested, "user_id", "left_semi")


def recommendations_for(recs: DataFrame, requested: DataFrame) -> DataFrame:
    """Requested users' recommendations in every state, business fields
    without their prefix; no predicted rating and no order."""
    return recs.join(requested, "user_id", "left_semi").select(
        "user_id", *[
            F.col("business_id") if f == "business_id" else F.col(f"business_{f}").alias(f)
            for f in BUSINESS_FIELDS
        ]
    )


def checkins_for(recs: DataFrame, weeks: DataFrame, requested: DataFrame) -> DataFrame:
    """``(user_id, business_id, day, hour, checkin)`` for everything
    recommended to the requested users.

    Users are matched while a recommendation is one row, before it becomes 168."""
    return recommended_slots(recs.join(requested, "user_id", "left_semi"), weeks)


def recommended_slots(recs: DataFrame, weeks: DataFrame) -> DataFrame:
    """``(user_id, business_id, day, hour, checkin)`` for recommendations
    whose business has a weekly grid; the join carries one array per
    recommendation and the slots are produced after it."""
    joined = recs.select("user_id", "business_id").join(weeks.select("business_id", WEEK_COLUMN), "business_id")
    return explode_week(joined, ["user_id", "business_id"])


def user_charts(recs: DataFrame, weeks: DataFrame, requested: DataFrame) -> DataFrame:
    """Daily chart rows for every business recommended to the requested users.

    The requested recommendations meet the weekly arrays once; the per-day
    series are cut from the arrays, with no regrouping of slot rows.
    """
    mine = recs.join(requested, "user_id", "left_semi").select("user_id", "business_id")
    joined = mine.join(weeks.select("business_id", WEEK_COLUMN), "business_id")
    return daily_series(joined, ["user_id", "business_id"]).select(
        "user_id", "business_id", "day", "day_name", "min_checkin", "max_checkin", "hourly"
    )


def user_coverage(
    requested: DataFrame, users: DataFrame, recs: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Whether a profile page has data for each requested id: the first of
    ``unknown_user``, ``no_recommendations``, ``no_checkins``, else ``ok``.

    ``users`` holds each id once, so it joins as it is; the two other
    flags are distinct user lists, so every left join keeps one row per
    requested id."""
    known = users.select("user_id").withColumn("is_known", F.lit(True))
    with_recs = recs.select("user_id").distinct().withColumn("has_recs", F.lit(True))
    with_slots = (
        recs.select("user_id", "business_id")
        .join(weeks.select("business_id"), "business_id", "left_semi")
        .select("user_id").distinct().withColumn("has_slots", F.lit(True))
    )
    flags = requested.join(known, "user_id", "left").join(with_recs, "user_id", "left").join(
        with_slots, "user_id", "left"
    )
    status = (
        F.when(F.col("is_known").isNull(), "unknown_user")
        .when(F.col("has_recs").isNull(), "no_recommendations")
        .when(F.col("has_slots").isNull(), "no_checkins")
        .otherwise("ok")
    )
    return flags.select("user_id", status.alias("status"))


def filter_state(recs: DataFrame, state: str = "ON", column: str = "business_state") -> DataFrame:
    """Recommendations in one state, matched exactly."""
    return recs.where(F.col(column) == F.lit(state))


def filter_checkins(slots: DataFrame, business_id: str, day: int | None = None) -> DataFrame:
    """One business's slot rows, and only one weekday's when ``day`` is given."""
    out = slots.where(F.col("business_id") == F.lit(business_id))
    return out.where(F.col("day") == F.lit(day)) if day is not None else out


def opened_charts(positions: DataFrame, favourites: DataFrame) -> DataFrame:
    """Distinct ``(business_id, day)`` of the charts users open when they look
    up their saved places: each favourite on every weekday (0 is Sunday, UTC)
    on which its user sent a position.

    Positions shrink to one row per user and weekday before the join."""
    days_since_1970 = F.floor(F.unix_micros("ts") / F.lit(86_400_000_000))  # day 0 was a Thursday
    seen = positions.select("user_id", F.pmod(days_since_1970 + 4, F.lit(7)).cast("int").alias("day")).where(
        F.col("day").isNotNull()).distinct()
    return favourites.select("user_id", "business_id").distinct().join(seen, "user_id").select("business_id", "day").distinct()


def day_slots(weeks: DataFrame, lookups: DataFrame) -> DataFrame:
    """``(business_id, day, hour, checkin)``: the 24 slots of every looked-up
    ``(business_id, day)`` whose business has a weekly grid."""
    hours = F.slice(F.col(WEEK_COLUMN), F.col("day") * 24 + 1, F.lit(24))
    return lookups.join(weeks.select("business_id", WEEK_COLUMN), "business_id").select(
        "business_id", "day", F.posexplode(hours).alias("hour", "checkin")
    ).select("business_id", "day", "hour", F.col("checkin").cast("int").alias("checkin"))


def state_markers(recs: DataFrame, state: str = "ON") -> DataFrame:
    """Map markers of every user's recommended places in one state."""
    return filter_state(recs, state).select(
        "user_id",
        "business_id",
        F.col("business_latitude").alias("latitude"),
        F.col("business_longitude").alias("longitude"),
        marker_title(F.col("business_name"), F.col("business_stars")).alias("title"),
        info_text(F.col("business_name"), F.col("business_stars"), F.col("business_full_address")).alias("info"),
    )


def rating_series(recs: DataFrame) -> DataFrame:
    """Bar-chart rows: each recommendation's public stars beside the highest
    stars of the user's recommendations in that state (at most 20 rows per
    window group, so the window is cheap)."""
    w = Window.partitionBy("user_id", "business_state")
    return recs.select(
        "user_id",
        F.col("business_state").alias("state"),
        "business_id",
        "business_name",
        F.col("business_stars").alias("stars"),
        F.max("business_stars").over(w).alias("max_stars"),
    )


def attach_region(df: DataFrame, regions: DataFrame, state: str = "state") -> DataFrame:
    """Label and centre point of the row's region, null when it has none.

    The region table is one row per selectable map region (a fixed, small
    set), so it is broadcast."""
    table = regions.select(F.col("state").alias("_region_state"), *REGION_COLUMNS)
    return df.join(F.broadcast(table), F.col(state) == F.col("_region_state"), "left").drop("_region_state")


def user_state_centres(recs: DataFrame, regions: DataFrame) -> DataFrame:
    """Per user and non-null state of their recommendations: the region's
    label and centre and how many recommendations lie there."""
    counts = (
        recs.where(F.col("business_state").isNotNull())
        .groupBy("user_id", F.col("business_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("n_recommendations"))
    )
    return attach_region(counts, regions).select(
        "user_id", "state", *REGION_COLUMNS, "n_recommendations"
    )


def place_texts(businesses: DataFrame) -> DataFrame:
    """Marker title, info window text and alert sentence per business."""
    return businesses.select(
        "business_id",
        marker_title(F.col("name"), F.col("stars")).alias("title"),
        info_text(F.col("name"), F.col("stars"), F.col("full_address")).alias("info"),
        alert_text(F.col("name"), F.col("full_address")).alias("alert"),
    )
