"""Aggregate reports over serving, lakehouse and parsed event rows.

Each report is one ``groupBy(...).agg(...)``: Spark aggregates partially
before the shuffle, so a hot user or a dominant event type costs no more than
one partial row per task. Exact distinct counts are used where the report asks
for them; ordering is applied last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import clean_label, normalise_search_term, referrer_host
from clickweave.functions.timestamps import seconds_between, utc_date
from clickweave.schemas import KNOWN_EVENT_TYPES


def _is(col: str, value: str):
    return F.col(col) == F.lit(value)


# Money is summed and averaged as decimals, so a total or mean that lies
# exactly half a cent between two values rounds up, whatever the order of addition.
MONEY = "decimal(38,8)"


def _money(c):
    return (F.col(c) if isinstance(c, str) else c).try_cast(MONEY)


def _exact_if_possible(total, c, places: int):
    """Decimal arithmetic, or doubles if a value or the total is too large for the decimal type."""
    value = F.col(c) if isinstance(c, str) else c
    too_large = F.coalesce(F.max(value.isNotNull() & _money(c).isNull()), F.lit(False))
    exact = F.when(~too_large, F.round(total(_money(c)), places).cast("double"))
    return F.coalesce(exact, F.round(total(value.cast("double")), places))


def rounded_sum(c, places: int = 2):
    """Sum of money values rounded half up to ``places`` decimals, as a double."""
    return _exact_if_possible(F.try_sum, c, places)


def rounded_avg(c, places: int = 2):
    """Mean of money values rounded half up to ``places`` decimals, as a double."""
    return _exact_if_possible(F.try_avg, c, places)


def event_type_summary(serving: DataFrame) -> DataFrame:
    """Per exact event type: rows, distinct users and mean price (2 places), largest first."""
    return (
        serving.groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("user_id").alias("unique_users"),
            rounded_avg("price").alias("avg_item_price"),
        )
        .orderBy(F.desc("total_events"), F.asc_nulls_last("event_type"))
    )


def lakehouse_event_summary(lakehouse: DataFrame) -> DataFrame:
    """The per-type summary over every stored message; a null type is its own group."""
    return (
        lakehouse.groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("user_id").alias("unique_users"),
            rounded_avg("price").alias("avg_price"),
        )
        .orderBy(F.desc("event_count"), F.asc_nulls_last("event_type"))
    )


def country_device_activity(serving: DataFrame) -> DataFrame:
    """Events and distinct users of known users per exact (country, device_type)."""
    return (
        serving.where(F.col("country").isNotNull())
        .groupBy("country", "device_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("user_id").alias("active_users"),
        )
        .orderBy(F.desc("event_count"), "country", "device_type")
    )


def premium_user_spend(serving: DataFrame) -> DataFrame:
    """Cart additions, checkouts and checkout spend of premium users per (username, email)."""
    checkout = _is("event_type", "checkout")
    return (
        serving.where(F.col("is_premium") == 1)
        .groupBy("username", "email")
        .agg(
            F.count_if(_is("event_type", "add_to_cart")).alias("cart_additions"),
            F.count_if(checkout).alias("checkouts"),
            rounded_sum(F.when(checkout, F.col("price"))).alias("total_spent"),
        )
        .orderBy(F.desc_nulls_last("total_spent"), "username", "email")
    )


def live_event_counts(parsed: DataFrame) -> DataFrame:
    """Messages per exact event type (null for messages without one)."""
    return parsed.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def event_time_series(serving: DataFrame, width: str = "1 hour") -> DataFrame:
    """Events and distinct users per half-open UTC bucket of ``width`` and event type."""
    return (
        serving.groupBy(F.window("event_time", width).alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "events",
            "users",
        )
    )


def daily_active_users(serving: DataFrame) -> DataFrame:
    """Events, distinct users and distinct known users per UTC day of event time."""
    return (
        serving.groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct(F.when(F.col("country").isNotNull(), F.col("user_id"))).alias("known_users"),
        )
    )


def retention_cohorts(serving: DataFrame) -> DataFrame:
    """Per day on which users were first seen and number of days since: how many were active again."""
    active = serving.select("user_id", utc_date("event_time").alias("active_date")).distinct()
    first = active.groupBy("user_id").agg(F.min("active_date").alias("cohort_date"))
    days = active.join(first, "user_id").groupBy("cohort_date", F.date_diff("active_date", "cohort_date").alias("day_number"))
    size = first.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    return days.agg(F.count(F.lit(1)).alias("active_users")).join(size, "cohort_date").select(
        "cohort_date", "day_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def category_revenue_daily(serving_once: DataFrame) -> DataFrame:
    """Checkouts, buyers and revenue per UTC day and exact item category."""
    return (
        serving_once.where(_is("event_type", "checkout"))
        .groupBy(utc_date("event_time").alias("event_date"), "item_category")
        .agg(
            F.count(F.lit(1)).alias("checkouts"),
            F.count_distinct("user_id").alias("buyers"),
            rounded_sum("price").alias("revenue"),
        )
    )


def country_revenue(serving_once: DataFrame) -> DataFrame:
    """Checkouts, buyers, revenue and mean order value per country, highest revenue first."""
    return (
        serving_once.where(_is("event_type", "checkout"))
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("checkouts"),
            F.count_distinct("user_id").alias("buyers"),
            rounded_sum("price").alias("revenue"),
            rounded_avg("price").alias("avg_order"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("country"))
    )


def referrer_domain_breakdown(serving_once: DataFrame) -> DataFrame:
    """Events, users and sessions per referring host (null when there is none)."""
    return (
        serving_once.groupBy(referrer_host("referrer").alias("referrer_host"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )


def search_term_counts(serving_once: DataFrame) -> DataFrame:
    """Searches and distinct users per normalised search term."""
    searches = serving_once.where(_is("event_type", "search") & F.col("search_query").isNotNull())
    # Normalising runs outside the JVM, so each query text of a user is normalised once.
    asked = searches.groupBy("search_query", "user_id").agg(F.count(F.lit(1)).alias("n"))
    terms = asked.select(normalise_search_term("search_query").alias("term"), "user_id", "n")
    return (
        terms.where(F.col("term") != "")
        .groupBy("term")
        .agg(F.sum("n").alias("searches"), F.count_distinct("user_id").alias("users"))
    )


def session_summary(serving_once: DataFrame) -> DataFrame:
    """Per recorded session id: user, time span, events, page views, conversion."""
    return (
        serving_once.groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(_is("event_type", "page_view")).alias("page_views"),
            F.max(_is("event_type", "checkout")).alias("converted"),
        )
        .select(
            "session_id",
            "user_id",
            "first_event",
            "last_event",
            seconds_between("last_event", "first_event").alias("duration_seconds"),
            "events",
            "page_views",
            "converted",
        )
    )


def user_activity_profile(serving_once: DataFrame) -> DataFrame:
    """One behaviour profile per user id."""
    checkout = _is("event_type", "checkout")
    return serving_once.groupBy("user_id").agg(
        F.max(F.col("country").isNotNull()).alias("known"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(_is("event_type", "page_view")).alias("page_views"),
        F.count_if(_is("event_type", "search")).alias("searches"),
        F.count_if(_is("event_type", "add_to_cart")).alias("cart_additions"),
        F.count_if(checkout).alias("checkouts"),
        rounded_sum(F.when(checkout, F.col("price"))).alias("total_spent"),
    )


def high_rate_users(serving_once: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Users whose events on a UTC day exceed ``threshold`` times that day's events."""
    per_user = serving_once.groupBy(utc_date("event_time").alias("event_date"), "user_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    totals = per_user.groupBy("event_date").agg(F.sum("events").alias("total"))
    return (
        per_user.join(totals, "event_date")
        .where(F.col("events") > F.lit(float(threshold)) * F.col("total"))
        .select("event_date", "user_id", "events", (F.col("events") / F.col("total")).alias("share"))
    )


def event_type_variants(parsed: DataFrame) -> DataFrame:
    """Event type values outside the known five, with their cleaned form."""
    known = F.col("event_type").isin(*KNOWN_EVENT_TYPES)
    cleaned = clean_label("event_type")
    return (
        parsed.where(F.col("event_type").isNull() | ~known)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            "event_type",
            "messages",
            cleaned.alias("cleaned"),
            F.coalesce(cleaned.isin(*KNOWN_EVENT_TYPES), F.lit(False)).alias("matches_known"),
        )
    )


def late_event_report(parsed_timed: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per UTC broker day: messages, late events, unreadable times and the largest lag."""
    lag = seconds_between("broker_time", "event_time")
    return parsed_timed.groupBy(utc_date("broker_time").alias("broker_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag > F.lit(float(threshold_seconds))).alias("late"),
        F.count_if(F.col("event_time").isNull()).alias("bad_time"),
        F.max(lag).alias("max_lag_seconds"),
    )


def topic_partition_stats(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset and time range, null values, distinct keys."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_distinct("key").alias("distinct_keys"),
    )


def table_row_counts(users: DataFrame, serving: DataFrame) -> DataFrame:
    """Row counts of the user dimension and of the serving table."""
    def one(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("table_name"), "row_count")

    return one(users, "users").unionByName(one(serving, "serving"))


def user_value_variants(users: DataFrame, columns: tuple[str, ...] = ("country", "city", "device_type")) -> DataFrame:
    """Dimension values that differ from another value of their column only by case or padding."""
    long = users.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.raw_value")
    per_value = (
        long.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("users"))
        .withColumn("cleaned", clean_label("raw_value"))
    )
    spellings = per_value.groupBy("column_name", "cleaned").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        per_value.join(spellings.where(F.col("spellings") > 1), ["column_name", "cleaned"])
        .select("column_name", "raw_value", "cleaned", "users")
    )


def inactive_users(users: DataFrame, serving: DataFrame) -> DataFrame:
    """Users whose id appears in no serving row."""
    active = serving.select("user_id").distinct()
    return users.join(active, "user_id", "left_anti").select("user_id", "signup_timestamp", "is_premium")
