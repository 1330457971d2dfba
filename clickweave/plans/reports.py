"""Report jobs: each reads a table folder and returns the report as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import reports as R
from clickweave.plans import serving as S
from clickweave.sources.tables import load_event_messages, load_users


def event_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event type: events, distinct users and mean price, largest first."""
    return R.event_type_summary(S.serving(spark, root))


def country_device_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events and active users of known users by country and device."""
    return R.country_device_activity(S.serving(spark, root))


def premium_user_spend(spark: SparkSession, root: str) -> DataFrame:
    """Cart additions, checkouts and spend of premium users by username and email."""
    return R.premium_user_spend(S.serving(spark, root))


def lakehouse_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """The per-type summary over every stored message."""
    return R.lakehouse_event_summary(S.lakehouse_rows(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the user table and the serving table."""
    return R.table_row_counts(load_users(spark, root), S.serving(spark, root))


def event_time_series(spark: SparkSession, root: str, width: str = "1 hour") -> DataFrame:
    """Events and distinct users per UTC time bucket and event type."""
    return R.event_time_series(S.serving(spark, root), width)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active and known users and events per UTC day."""
    return R.daily_active_users(S.serving(spark, root))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of the users first seen on a day that are active again on each later day."""
    return R.retention_cohorts(S.serving(spark, root))


def category_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts, buyers and revenue per UTC day and item category."""
    return R.category_revenue_daily(S.serving(spark, root, once=True))


def country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts, buyers, revenue and mean order per country."""
    return R.country_revenue(S.serving(spark, root, once=True))


def referrer_domain_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Events, users and sessions per referring host."""
    return R.referrer_domain_breakdown(S.serving(spark, root, once=True))


def search_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches and users per normalised search term."""
    return R.search_term_counts(S.serving(spark, root, once=True))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded session: user, span, events, page views, conversion."""
    return R.session_summary(S.serving(spark, root, once=True))


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """One behaviour profile per user."""
    return R.user_activity_profile(S.serving(spark, root, once=True))


def high_rate_users(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Users above a share of a day's events, such as bots or test accounts."""
    return R.high_rate_users(S.serving(spark, root, once=True), threshold)


def event_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Event type spellings outside the known five and what they clean to."""
    return R.event_type_variants(S.parsed(spark, root))


def late_event_report(spark: SparkSession, root: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per broker day: messages, late events, unreadable times, largest lag."""
    return R.late_event_report(S.parsed_with_time(spark, root, keep=("broker_time",)), threshold_seconds)


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages, offsets, times, null values, distinct keys."""
    return R.topic_partition_stats(load_event_messages(spark, root))


def user_value_variants(spark: SparkSession, root: str) -> DataFrame:
    """Dimension values that differ only by case or padding."""
    return R.user_value_variants(load_users(spark, root))


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with no event in the serving rows."""
    return R.inactive_users(load_users(spark, root), S.serving(spark, root))
