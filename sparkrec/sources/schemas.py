"""Declared schemas of the raw inputs and of the stored tables.

Every job reads its inputs with one of these schemas instead of inferring
types, so a file with a surprising column fails fast and the Parquet scan only
decodes the declared (and then the selected) columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

VOTES = T.StructType([
    T.StructField("funny", T.IntegerType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
])

REVIEW_RECORDS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("votes", VOTES),
    T.StructField("type", T.StringType()),
])

BUSINESS_ATTRIBUTES = T.StructType([
    T.StructField("Good For", T.StructType([
        T.StructField("late-night", T.BooleanType()),
        T.StructField("lunch", T.BooleanType()),
    ])),
    T.StructField("Price Range", T.IntegerType()),
    T.StructField("Accepts Credit Cards", T.BooleanType()),
    T.StructField("Wi-Fi", T.StringType()),
])

BUSINESS_RECORDS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("open", T.BooleanType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("neighborhoods", T.ArrayType(T.StringType())),
    T.StructField("attributes", BUSINESS_ATTRIBUTES),
    T.StructField("type", T.StringType()),
])

USER_RECORDS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("votes", VOTES),
    T.StructField("friends", T.ArrayType(T.StringType())),
    T.StructField("elite", T.ArrayType(T.IntegerType())),
    T.StructField("fans", T.IntegerType()),
    T.StructField("type", T.StringType()),
])

CHECKIN_RECORDS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("checkin_info", T.MapType(T.StringType(), T.IntegerType())),
])

POSITIONS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

FAVOURITES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("favourite_order", T.IntegerType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

REGIONS = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("center_latitude", T.DoubleType()),
    T.StructField("center_longitude", T.DoubleType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PARAM_LINES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Stored tables.

REVIEWS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("votes_cool", T.IntegerType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("votes_funny", T.IntegerType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("votes_useful", T.IntegerType()),
])

CHECKIN_SLOTS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("checkin", T.IntegerType()),
])

RECORD_SCHEMAS = {
    "review_records": REVIEW_RECORDS,
    "business_records": BUSINESS_RECORDS,
    "user_records": USER_RECORDS,
    "checkin_records": CHECKIN_RECORDS,
    "positions": POSITIONS,
    "favourites": FAVOURITES,
    "region_info": REGIONS,
    "point_lines": TEXT_LINES,
    "param_lines": PARAM_LINES,
}
