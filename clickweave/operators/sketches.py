"""Approximate summaries with mergeable sketches, and seeded sampling.

Sketch aggregates are computed per task and merged, so memory per group is
fixed by the sketch size, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.timestamps import seconds_between, utc_date

_BITS = 1 << 53


def approx_distinct_users_daily(serving: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact events and an HLL estimate of distinct user ids (about 1% error at k=14)."""
    return serving.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_users"),
    )


def approx_quantiles(df: DataFrame, group_col: str, value_col: str, quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (observed values, rank error about 1/accuracy) per group."""
    names = list(quantiles)
    q = F.percentile_approx(value_col, [quantiles[n] for n in names], accuracy)
    out = df.where(F.col(value_col).isNotNull()).groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return out.select(group_col, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_lag_quantiles(parsed_timed: DataFrame) -> DataFrame:
    """Per exact event type: messages with an event time, and approximate lag percentiles."""
    lags = parsed_timed.where(F.col("event_time").isNotNull()).select(
        "event_type", seconds_between("broker_time", "event_time").alias("lag")
    )
    out = approx_quantiles(lags, "event_type", "lag", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.withColumnRenamed("_n", "messages")


def approx_price_quantiles(serving_once: DataFrame) -> DataFrame:
    """Per item category of priced cart and checkout events: count and approximate quartiles."""
    priced = serving_once.where(F.col("event_type").isin("add_to_cart", "checkout") & F.col("price").isNotNull())
    out = approx_quantiles(priced, "item_category", "price", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return out.withColumnRenamed("_n", "priced_events")


def approx_top_users(serving_once: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with at least ``share`` of all events, with estimates of their event counts.

    Every task keeps a frequent-items sketch of a fixed number of users, and the
    sketches are merged, so memory does not grow with the users. With 100 / share
    users tracked, an estimate is off by less than a twentieth of ``share``. Users
    a little below ``share`` are listed too; none below three quarters of it,
    less that error, is.
    """
    most, tracked = math.ceil(2 / share), math.ceil(100 / share)
    top = serving_once.agg(F.count(F.lit(1)).alias("n"), F.call_function("approx_top_k", F.col("user_id"), F.lit(most), F.lit(tracked)).alias("top"))
    found = top.select("n", F.inline("top")).where(F.col("count") >= F.lit(0.75 * share) * F.col("n"))
    return found.select(F.col("item").alias("user_id"), F.col("count").alias("approx_events"))


def seeded_sample(df: DataFrame, fraction: float, seed: int, id_cols: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's identity columns, so the
    sample does not depend on how the data is partitioned.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]), F.lit(_BITS)) / F.lit(float(_BITS))
    return df.where(draw < F.lit(float(fraction)))


def sampled_type_share(serving_keyed: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per event type present in the sample: sampled rows and their share of the sample."""
    sample = seeded_sample(serving_keyed, fraction, seed, ["partition", "offset"])
    counts = sample.groupBy("event_type").agg(F.count(F.lit(1)).alias("sampled"))
    total = F.sum("sampled").over(Window.partitionBy(F.lit(1)))
    return counts.select("event_type", "sampled", (F.col("sampled") / total).alias("est_share"))
