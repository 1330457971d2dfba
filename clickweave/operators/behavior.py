"""User behaviour: conversion funnels, derived sessions, cart abandonment, top pages.

None of these gathers one user's events into a single task. Funnels are
chains of per-user aggregates joined back to the step's events; sessions and
cart abandonment run windows over (user, time bucket) partitions and pass
what crosses a bucket edge through a small per-bucket table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.text import referrer_host
from clickweave.functions.timestamps import utc_date
from clickweave.operators.lineage import materialize
from clickweave.operators.reports import rounded_sum
from clickweave.schemas import DEFAULT_FUNNEL

MICROS = 1_000_000
DAY_SECONDS = 86_400


def _in_range(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("event_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("event_time") < F.lit(end).cast("timestamp"))
    return df


def funnel_reach(
    serving: DataFrame,
    steps: list[str] | tuple[str, ...] = tuple(DEFAULT_FUNNEL),
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    group_col: str | None = None,
) -> DataFrame:
    """Per (group, step): users reaching the step.

    Step 1 is a user's earliest event of the first type; step k is the
    earliest event of type k strictly after the time step k-1 was reached.
    Each step is one partial-then-final aggregate per user followed by a
    join of the next step's events to those per-user times.
    """
    keys = ["user_id"] + ([group_col] if group_col else [])
    events = _in_range(serving.where(F.col("event_type").isin(*set(steps))), start, end)
    events = materialize(events.select(*keys, "event_type", "event_time"))
    reached = (
        events.where(F.col("event_type") == steps[0]).groupBy(*keys).agg(F.min("event_time").alias("reached_at"))
    )
    per_step = [reached.select(*keys, F.lit(1).alias("step"))]
    for number, step_type in enumerate(steps[1:], start=2):
        # One row per user: adaptive execution broadcasts it when its measured size is small.
        previous = reached.select("user_id", F.col("reached_at").alias("previous_at"))
        candidates = (
            events.where(F.col("event_type") == step_type)
            .join(previous, "user_id")
            .where(F.col("event_time") > F.col("previous_at"))
        )
        reached = candidates.groupBy(*keys).agg(F.min("event_time").alias("reached_at"))
        per_step.append(reached.select(*keys, F.lit(number).alias("step")))
    group_keys = ([group_col] if group_col else []) + ["step"]
    return reduce(DataFrame.unionByName, per_step).groupBy(*group_keys).agg(F.count(F.lit(1)).alias("users"))


def funnel_rows(reach: DataFrame, steps, group_cols: list[str]) -> DataFrame:
    """One row per group, one column of users per step, then exploded back to step rows."""
    wide = reach.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("step") == i + 1, F.col("users"))).alias(f"s{i + 1}") for i in range(len(steps))]
    )
    first = F.coalesce(F.col("s1"), F.lit(0))
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(s).alias("event_type"),
                F.coalesce(F.col(f"s{i + 1}"), F.lit(0)).cast("bigint").alias("users"),
                F.when(first > 0, F.coalesce(F.col(f"s{i + 1}"), F.lit(0)) / first).alias("conversion"),
            )
            for i, s in enumerate(steps)
        ]
    )
    return wide.select(*group_cols, F.inline(rows))


def conversion_funnel(
    serving: DataFrame,
    steps: list[str] | tuple[str, ...] = tuple(DEFAULT_FUNNEL),
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """One row per step: event_type, users reaching it, conversion against step one."""
    return funnel_rows(funnel_reach(serving, steps, start, end), list(steps), []).orderBy("step")


def grouped_funnel(
    serving: DataFrame,
    group_col: str,
    steps: list[str] | tuple[str, ...] = tuple(DEFAULT_FUNNEL),
) -> DataFrame:
    """The funnel per value of a per-user column (null a group); groups with a step-one user only."""
    wide = funnel_rows(funnel_reach(serving, steps, group_col=group_col), list(steps), [group_col])
    return wide.where(F.col("conversion").isNotNull())


def _bucket(ts: Column, bucket_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_us)).cast("bigint")


def sessionize_events(
    serving_once: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600
) -> DataFrame:
    """Sessions per user, split where consecutive events are more than ``gap_seconds`` apart.

    Events are counted per (user, time) first. Serving times are whole seconds,
    so even the busiest user has at most one row per second in the windows.
    These run per (user, time bucket): a gap inside the bucket starts a new
    local session, and events fold into local sessions without another shuffle. A per-bucket table (one row per user and bucket) decides
    whether each bucket's first local session continues the previous bucket's
    last one and how many sessions started before it; local sessions are then
    renumbered and merged across bucket edges.
    """
    gap_us = gap_seconds * MICROS
    events = serving_once.groupBy("user_id", "event_time").agg(F.count(F.lit(1)).alias("n"))
    events = events.withColumn("bucket", _bucket(F.col("event_time"), bucket_seconds * MICROS))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("event_time")
    prev_time = F.lag("event_time").over(in_bucket)
    flagged = events.withColumn(
        "inner_start", (prev_time.isNotNull() & ((F.unix_micros("event_time") - F.unix_micros(prev_time)) > gap_us)).cast("int")
    ).withColumn("local", F.sum("inner_start").over(in_bucket))
    local = flagged.groupBy("user_id", "bucket", "local").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.sum("n").alias("events")
    )
    buckets = local.groupBy("user_id", "bucket").agg(
        F.min("start").alias("first_time"), F.max("end").alias("last_time"), F.max("local").alias("inner_starts")
    )
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    prev_last = F.lag("last_time").over(by_bucket)
    buckets = buckets.withColumn(
        "first_starts",
        (prev_last.isNull() | ((F.unix_micros("first_time") - F.unix_micros(prev_last)) > gap_us)).cast("int"),
    )
    buckets = buckets.withColumn(
        "offset",
        F.coalesce(
            F.sum(F.col("inner_starts") + F.col("first_starts")).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    numbered = local.join(buckets.select("user_id", "bucket", "first_starts", "offset"), ["user_id", "bucket"])
    numbered = numbered.withColumn(
        "session_number", (F.col("offset") + F.col("first_starts") + F.col("local")).cast("int")
    )
    return numbered.groupBy("user_id", "session_number").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("events").alias("events"),
    ).select("user_id", "session_start", "session_end", "events", "session_number")


def cart_abandonment(serving_once: DataFrame, window_seconds: int = DAY_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Per UTC day of cart events: carts, carts with no checkout of the user within the window after.

    A cart at t is saved by a checkout of the same user at a time in (t, t + window].
    Only the first checkout after t matters. Carts and checkouts are counted per
    (user, time) first, which leaves at most two rows a second, and then windowed
    per (user, time bucket) to find the next checkout inside the bucket; a
    per-bucket table gives the first checkout of the nearest later bucket that
    has one, for carts with no later checkout in their own bucket. The bucket
    width only spreads the work; any width gives the same answer.
    """
    bucket_us = bucket_seconds * MICROS
    window_us = window_seconds * MICROS
    both = serving_once.where(F.col("event_type").isin("add_to_cart", "checkout")).select(
        "user_id",
        F.col("event_time").alias("t"),
        F.when(F.col("event_type") == "add_to_cart", 1).otherwise(0).alias("kind"),
    )
    both = both.groupBy("user_id", "t", "kind").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", _bucket(F.col("t"), bucket_us))
    # Descending time: the preceding rows of a cart are the later events; a
    # checkout at the cart's own time sorts after it and is not counted.
    later = Window.partitionBy("user_id", "bucket").orderBy(F.desc("t"), F.desc("kind")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = both.withColumn("next_in_bucket", F.min(F.when(F.col("kind") == 0, F.col("t"))).over(later))
    firsts = both.groupBy("user_id", "bucket").agg(F.min(F.when(F.col("kind") == 0, F.col("t"))).alias("first_checkout"))
    later_buckets = Window.partitionBy("user_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("next_bucket_checkout", F.last("first_checkout", ignorenulls=True).over(later_buckets))
    carts = marked.where(F.col("kind") == 1).join(
        firsts.select("user_id", "bucket", "next_bucket_checkout"), ["user_id", "bucket"]
    )
    nxt = F.coalesce(F.col("next_in_bucket"), F.col("next_bucket_checkout"))
    saved = nxt.isNotNull() & ((F.unix_micros(nxt) - F.unix_micros("t")) <= window_us)
    return (
        carts.groupBy(utc_date("t").alias("event_date"))
        .agg(F.sum("n").alias("carts"), F.sum(F.when(saved, 0).otherwise(F.col("n"))).alias("abandoned"))
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("carts"))
    )


def top_pages_daily(serving_once: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed pages per UTC day; ties by page_url in code-point order."""
    views = (
        serving_once.where(F.col("event_type") == "page_view")
        .groupBy(utc_date("event_time").alias("event_date"), "page_url")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("event_date").orderBy(F.desc("views"), F.asc("page_url"))
    return (
        views.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("event_date", "rank", "page_url", "views")
    )


def checkout_attribution(serving_once: DataFrame, lookback_seconds: int = 7 * DAY_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Checkouts, buyers and revenue per referring host that last brought the buyer before the purchase.

    The credited host is that of the same user's latest event with a referring
    host before the checkout, if it is at most ``lookback_seconds`` older; of
    several at that time the greatest event id wins. Checkouts without one form
    the null row. Events fold into one row per (user, second) first; these are
    windowed per time bucket, and a per-bucket table carries the last referral on.
    """
    events = materialize(
        serving_once.select("user_id", F.col("event_time").alias("t"), "event_id", "event_type", "price", referrer_host("referrer").alias("host"))
    )
    moments = events.groupBy("user_id", "t").agg(
        F.max(F.when(F.col("host").isNotNull(), F.struct("t", "event_id", "host"))).alias("referral"),
        F.max(F.col("event_type") == "checkout").alias("bought"),
    ).withColumn("bucket", _bucket(F.col("t"), bucket_seconds * MICROS))
    before = Window.partitionBy("user_id", "bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    earlier_buckets = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = moments.groupBy("user_id", "bucket").agg(F.max("referral").alias("last"))
    buckets = buckets.select("user_id", "bucket", F.max("last").over(earlier_buckets).alias("carried"))
    purchases = moments.withColumn("inside", F.max("referral").over(before)).where("bought").join(buckets, ["user_id", "bucket"])
    purchases = purchases.select("user_id", "t", F.coalesce("inside", "carried").alias("referral"))
    recent = F.unix_micros("t") - F.unix_micros("referral.t") <= lookback_seconds * MICROS
    credited = purchases.select("user_id", "t", F.when(recent, F.col("referral.host")).alias("referrer_host"))
    return (
        events.where(F.col("event_type") == "checkout")
        .join(credited, ["user_id", "t"])
        .groupBy("referrer_host")
        .agg(F.count(F.lit(1)).alias("checkouts"), F.count_distinct("user_id").alias("buyers"), rounded_sum("price").alias("revenue"))
    )


def purchase_paths(serving_once: DataFrame) -> DataFrame:
    """Sessions and revenue per path of pages that led to a session's first checkout.

    A path joins the page of every event up to that checkout with `` > ``, by event
    time and then event id; a page that directly repeats is written once. Events
    after the purchase and sessions without one are dropped before paths are built,
    so a task holds only the paths themselves. Revenue is null if no purchase has a price.
    """
    events = serving_once.select("session_id", F.struct("event_time", "event_id").alias("at"), "event_type", "page_url", "price")
    purchases = events.where(F.col("event_type") == "checkout").groupBy("session_id").agg(F.min("at").alias("bought"), F.min_by("price", "at").alias("paid"))
    steps = events.join(purchases, "session_id").where(F.col("at") <= F.col("bought"))
    pages = F.transform(F.array_sort(F.collect_list(F.struct("at", "page_url"))), lambda step: step["page_url"])
    visits = steps.groupBy("session_id").agg(pages.alias("pages"), F.first("paid").alias("paid"))
    changes = F.filter("pages", lambda page, i: (i == 0) | (page != F.get("pages", i - 1)))
    paths = visits.select(F.array_join(changes, " > ").alias("path"), "paid")
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"), rounded_sum("paid").alias("revenue"))
