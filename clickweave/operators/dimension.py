"""The user dimension: applying staged sign-ups, and activity of users it lacks.

Sign-ups are applied as "insert if the user id is new": existing users always
win, a sign-up missing a required column is skipped, and among several valid
requests for one new id the first by (submitted_at, request_id) is inserted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.events import earliest_per_key
from clickweave.schemas import USER_COLUMNS

SIGNUP_REQUIRED = ["user_id", "username", "email", "country", "city", "device_type"]


def valid_signup() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SIGNUP_REQUIRED])


def distinct_requests(signups: DataFrame) -> DataFrame:
    """Staged requests with exact copies (same request_id) counted once."""
    return signups.dropDuplicates(["request_id"])


def first_valid_signups(signups: DataFrame) -> DataFrame:
    """Per user id, its first valid request by submitted_at then request_id."""
    valid = distinct_requests(signups).where(valid_signup())
    return earliest_per_key(valid, "user_id", ["submitted_at", "request_id"])


def signups_to_insert(users: DataFrame, signups: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """User rows the sign-ups add: new ids only, with defaults for omitted values."""
    existing = users.select("user_id")
    new = first_valid_signups(signups).join(existing, "user_id", "left_anti")
    now = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    return new.select(
        *[c for c in USER_COLUMNS if c not in ("signup_timestamp", "is_premium")],
        F.coalesce(F.col("signup_timestamp"), now).alias("signup_timestamp"),
        F.coalesce(F.col("is_premium"), F.lit(False)).alias("is_premium"),
    )


def insert_missing_users(users: DataFrame, signups: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """The dimension after applying sign-ups: every existing row unchanged plus the new users."""
    return users.select(*USER_COLUMNS).unionByName(signups_to_insert(users, signups, run_time))


def signup_outcomes(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Per distinct request: 'invalid', 'exists', 'inserted' or 'superseded'."""
    requests = distinct_requests(signups)
    existing = users.select("user_id").withColumn("_exists", F.lit(True))
    first = first_valid_signups(signups).select("user_id", F.col("request_id").alias("_first"))
    marked = requests.join(existing, "user_id", "left").join(first, "user_id", "left")
    outcome = (
        F.when(~valid_signup(), "invalid")
        .when(F.col("_exists"), "exists")
        .when(F.col("request_id") == F.col("_first"), "inserted")
        .otherwise("superseded")
    )
    return marked.select("request_id", "user_id", outcome.alias("outcome"))


def unknown_user_events(serving_once: DataFrame, users: DataFrame, signups: DataFrame) -> DataFrame:
    """Activity of user ids missing from the dimension, and whether a valid sign-up names them."""
    known = users.select("user_id")
    unknown = serving_once.join(known, "user_id", "left_anti")
    activity = unknown.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    signed = distinct_requests(signups).where(valid_signup()).select("user_id").distinct()
    signed = signed.withColumn("_signed", F.lit(True))
    return activity.join(signed, "user_id", "left").select(
        "user_id", "events", "first_seen", "last_seen", F.coalesce("_signed", F.lit(False)).alias("signed_up")
    )
