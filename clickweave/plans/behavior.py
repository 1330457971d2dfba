"""Behaviour jobs: funnels, derived sessions, cart abandonment, top pages, ingest delay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.timestamps import seconds_between, utc_date
from clickweave.operators import behavior as B
from clickweave.operators.quantiles import exact_quantiles
from clickweave.plans import serving as S
from clickweave.schemas import DEFAULT_FUNNEL


def conversion_funnel(
    spark: SparkSession,
    root: str,
    steps: tuple[str, ...] = tuple(DEFAULT_FUNNEL),
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Users reaching each step of an ordered funnel within an optional time range."""
    return B.conversion_funnel(S.serving(spark, root), steps, start, end)


def device_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The default funnel per device type of the user (unknown users form a null group)."""
    return B.grouped_funnel(S.serving(spark, root), "device_type").select(
        "device_type", "step", "event_type", "users", "conversion"
    )


def premium_conversion(spark: SparkSession, root: str) -> DataFrame:
    """The default funnel per premium flag: 1, 0 and null (unknown users or no flag)."""
    return B.grouped_funnel(S.serving(spark, root), "is_premium").select(
        "is_premium", "step", "event_type", "users", "conversion"
    )


def sessionize_events(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions derived from event-time gaps per user, numbered from the earliest."""
    return B.sessionize_events(S.serving(spark, root, once=True), gap_seconds)


def cart_abandonment(spark: SparkSession, root: str, window_seconds: int = 86_400) -> DataFrame:
    """Daily share of cart additions with no checkout of the user within the window after."""
    return B.cart_abandonment(S.serving(spark, root, once=True), window_seconds)


def top_pages_daily(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most viewed pages of each UTC day, ranked."""
    return B.top_pages_daily(S.serving(spark, root, once=True), n)


def ingest_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank percentiles of broker time minus event time, per broker day."""
    timed = S.parsed_with_time(spark, root, keep=("broker_time",)).where(F.col("event_time").isNotNull())
    lags = timed.select(
        utc_date("broker_time").alias("broker_date"),
        seconds_between("broker_time", "event_time").alias("lag"),
    )
    q = exact_quantiles(lags, ["broker_date"], "lag", {"p50": 0.5, "p90": 0.9, "p99": 0.99, "max_lag": 1.0})
    return q.select("broker_date", F.col("count").alias("messages"), "p50", "p90", "p99", "max_lag")


def checkout_attribution(spark: SparkSession, root: str, lookback_seconds: int = 7 * 86_400) -> DataFrame:
    """Checkout revenue per referring host that last brought the buyer before the purchase."""
    return B.checkout_attribution(S.serving(spark, root, once=True), lookback_seconds)


def purchase_paths(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and revenue per sequence of pages up to a session's first checkout."""
    return B.purchase_paths(S.serving(spark, root, once=True))
