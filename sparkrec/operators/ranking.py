"""Ratings, scores, per-(user, state) ranking and the serving tables.

Ranking runs on narrow rows: ``(user_id, business_id, state, score)``.
Only the top ``k`` of every (user, state) group survive the window, and
Spark plans ``row_number() <= k`` as a group limit on both sides of the
shuffle, so each map task ships at most ``k`` rows per group. The wide
business and user attributes are attached to the survivors afterwards.
Business and user ids are unique in their tables, so ranking before the
attribute join gives the same rows as ranking the joined table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.ids import natural_key_id, slot_id
from sparkrec.sources.tables import bucket_columns, cluster_by_bucket
from sparkrec.operators.checkins import WEEK_COLUMN, explode_week

RATING_TYPE = "decimal(6,2)"

BUSINESS_FIELDS = [
    "city", "business_id", "full_address", "latitude", "longitude",
    "name", "open", "review_count", "stars", "state",
]

SERVING_COLUMNS = [
    "uid", "user_id", "business_city", "business_id", "business_full_address",
    "business_latitude", "business_longitude", "business_name", "business_open",
    "business_review_count", "business_stars", "business_state", "user_name",
    "user_pred_rating",
]


def round_rating(c: Column) -> Column:
    """A rating rounded half to even at two decimals, as ``decimal(6,2)``.

    Not clipped to 1..5."""
    return F.bround(c.cast("double"), 2).cast(RATING_TYPE)


def ratings(records: DataFrame) -> DataFrame:
    """One rating per distinct review with stars:
    ``(review_id, user_id, business_id, stars)``. Copies of a review are
    equal rows, so a hash ``distinct`` removes them."""
    return (
        records.select("review_id", "user_id", "business_id", "stars")
        .where(F.col("stars").isNotNull())
        .distinct()
    )


def mean_scores(rating_rows: DataFrame) -> DataFrame:
    """Per rated (user, business) pair, the mean of its stars, rounded:
    a model-free stand-in for predicted ratings."""
    return (
        rating_rows.groupBy("user_id", "business_id")
        .agg(F.avg("stars").alias("mean_stars"))
        .select("user_id", "business_id", round_rating(F.col("mean_stars")).alias("user_pred_rating"))
    )


def enrich(scores: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Scores joined with their business's ten fields and the user's name.

    Scores of unknown businesses or users drop out.
    """
    biz = businesses.select(
        "business_id", "city", "full_address", "latitude", "longitude",
        F.col("name").alias("business_name"), "open", "review_count", "stars", "state",
    )
    people = users.select("user_id", F.col("name").alias("user_name"))
    return scores.join(biz, "business_id").join(people, "user_id").select(
        "user_id", "city", "business_id", "full_address", "latitude", "longitude",
        "business_name", "open", "review_count", "stars", "state", "user_name",
        "user_pred_rating",
    )


def rank_within(
    df: DataFrame,
    by: Sequence[str] = ("user_id", "state"),
    score: str = "user_pred_rating",
    tie_break: str = "business_id",
    name: str = "rn",
) -> DataFrame:
    """Row number within ``by`` by ``score`` descending, ties by
    ``tie_break`` ascending. A null ``by`` value is a group of its own.

    One task sorts a whole group, spilling to disk if need be. Grouped by
    user and state, a group has at most one row per business of that state.
    """
    w = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(tie_break).asc())
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str] = ("user_id", "state"),
    score: str = "user_pred_rating",
    k: int = 20,
    tie_break: str = "business_id",
    name: str = "rn",
) -> DataFrame:
    """Ranks 1 to ``k`` of every group, by ``score`` descending and
    ``tie_break`` ascending.

    Written as ``row_number() <= k`` so that Spark plans a group limit on
    both sides of the shuffle: each task keeps at most ``k`` rows of any
    group before shipping, so even a group holding most rows costs ``k``
    rows per task.
    """
    w = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(tie_break).asc())
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))


def ranked_scores(scores: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_id, state, business_id, user_pred_rating)`` for scores whose
    business and user both exist, with the business's state."""
    places = businesses.select("business_id", "state")
    known = users.select("user_id")
    return (
        scores.join(places, "business_id")
        .join(known, "user_id", "left_semi")
        .select("user_id", "state", "business_id", "user_pred_rating")
    )


def attach_attributes(top: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """The serving schema for ranked rows: business fields prefixed
    ``business_``, the user's name and a rerun-stable ``uid``.

    Names come first, so that rows are dealt by user and sorted while they are
    still narrow; the long business fields then join rows that stay in place."""
    biz = businesses.select(
        "business_id", *[F.col(f).alias(f"business_{f}") for f in BUSINESS_FIELDS if f != "business_id"]
    )
    people = users.select("user_id", F.col("name").alias("user_name"))
    joined = top.select("user_id", "business_id", "user_pred_rating").join(people, "user_id").join(
        biz, "business_id"
    )
    return joined.select(
        natural_key_id("user_id", "business_id").alias("uid"),
        *[c for c in SERVING_COLUMNS if c != "uid"],
    )


def recommend(scores: DataFrame, businesses: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """Each user's top ``k`` businesses in every state, denormalised."""
    top = top_k_per_group(ranked_scores(scores, businesses, users), ("user_id", "state"), k=k)
    return attach_attributes(top, businesses, users)


def attach_weeks(recs: DataFrame, weeks: DataFrame, cluster: bool = True, buckets: int | None = None) -> DataFrame:
    """Each recommendation with its business's 168 local-time slots.

    The join carries one weekly array per recommendation. With ``cluster``,
    the joined rows are grouped by the bucket of their user before the 168
    rows are produced (the bucket column is kept for the table write), so
    the expansion and the write are spread over all buckets and a user's
    slots land in one bucket.
    """
    joined = recs.join(weeks.select("business_id", WEEK_COLUMN), "business_id")
    cols = [c for c in SERVING_COLUMNS if c != "uid"]
    if cluster:
        joined = cluster_by_bucket(joined, ["user_id"], buckets)
    carry = bucket_columns(joined.columns)
    with_rec = joined.withColumn("_rec", natural_key_id("user_id", "business_id"))
    long = explode_week(with_rec, ["_rec", *cols, *carry])
    return long.select(
        slot_id(F.col("_rec"), F.col("day"), F.col("hour")).alias("uid"),
        *cols, "day", "hour", "checkin", *carry,
    )
