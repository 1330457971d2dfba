"""Approximate and sampled reports, for volumes where exact answers cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import sketches as K
from clickweave.operators.events import conform_serving
from clickweave.plans import serving as S


def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active users per UTC day, with exact event counts."""
    return K.approx_distinct_users_daily(S.serving(spark, root))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ingest-delay percentiles per event type."""
    return K.approx_lag_quantiles(S.parsed_with_time(spark, root, keep=("broker_time",)))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles of cart and checkout events per category."""
    return K.approx_price_quantiles(S.serving(spark, root, once=True))


def approx_top_users(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter users holding at least a share of all events."""
    return K.approx_top_users(S.serving(spark, root, once=True), share)


def sampled_type_share(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Seeded sample of the serving rows; each message's (partition, offset) decides its draw."""
    keyed, _ = conform_serving(S.enriched(spark, root, carry=("partition", "offset")), carry=("partition", "offset"))
    return K.sampled_type_share(keyed, fraction, seed)
