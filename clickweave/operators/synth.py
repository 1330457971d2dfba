"""Synthetic clickstream events at scale, reproducible from a seed.

Every drawn value is a function of (seed, row number, field) through a
64-bit hash, so the same parameters give the same rows however the range is
partitioned. Users are drawn uniformly by joining a hashed index to a dense
numbering of the user table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.timestamps import iso_utc_text
from clickweave.operators.sequence import with_dense_index

# Event types and their weights, in the generator's order.
EVENT_WEIGHTS = [("page_view", 0.50), ("click", 0.25), ("search", 0.10), ("add_to_cart", 0.10), ("checkout", 0.05)]
# Pages the generator visits.
PAGES = ["/home", "/search", "/products/laptop", "/products/phone", "/cart", "/checkout", "/profile", "/deals"]
# Item categories of cart and checkout events.
CATEGORIES = ["electronics", "clothing", "home_decor", "books", "beauty"]
# Search words (one per search event).
SEARCH_WORDS = ["laptop", "phone", "lamp", "sofa", "charger", "jacket", "novel", "serum", "kettle", "boots",
                "headset", "mug", "desk", "scarf", "cable", "tent", "blender", "atlas", "watch", "camera"]
# Referring sites.
REFERRERS = ["https://www.google.com/search", "https://news.example.org/article", "https://social.example.net/post",
             "https://mail.example.com/link", "http://blog.example.org/post"]
# Browser families for user agents.
AGENTS = ["Mozilla/5.0 (Windows NT 10.0) Browser/", "Mozilla/5.0 (Macintosh) Browser/",
          "Mozilla/5.0 (X11; Linux x86_64) Browser/", "ShopApp/2.0 (Android; phone) Build/", "ShopApp/2.0 (iOS; tablet) Build/"]

_BITS = 1 << 53


def _h(seed: int, field: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))


def uniform(seed: int, field: str) -> Column:
    """A uniform draw in [0, 1) for this row and field."""
    return F.pmod(_h(seed, field), F.lit(_BITS)) / F.lit(float(_BITS))


def pick(values: list[str], seed: int, field: str) -> Column:
    idx = F.pmod(_h(seed, field), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def uuid4_text(seed: int, field: str) -> Column:
    """Version-4 UUID text from 128 hashed bits (version and variant bits set)."""
    a = F.lower(F.lpad(F.hex(_h(seed, field + ":hi")), 16, "0"))
    b = F.lower(F.lpad(F.hex(_h(seed, field + ":lo")), 16, "0"))
    variant = pick(["8", "9", "a", "b"], seed, field + ":variant")
    return F.concat_ws(
        "-",
        F.substring(a, 1, 8),
        F.substring(a, 9, 4),
        F.concat(F.lit("4"), F.substring(a, 14, 3)),
        F.concat(variant, F.substring(b, 2, 3)),
        F.substring(b, 5, 12),
    )


def weighted_type(seed: int) -> Column:
    u = uniform(seed, "event_type")
    expr = None
    cumulative = 0.0
    for name, weight in EVENT_WEIGHTS[:-1]:
        cumulative += weight
        expr = F.when(u < cumulative, F.lit(name)) if expr is None else expr.when(u < cumulative, F.lit(name))
    return expr.otherwise(F.lit(EVENT_WEIGHTS[-1][0]))


def synthesize_events(
    spark: SparkSession,
    users: DataFrame,
    n: int,
    seed: int = 42,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    interval_seconds: float = 0.2,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` events with the generator's distributions; parsed-event columns."""
    indexed = with_dense_index(users.select("user_id"), ["user_id"], "_user_index")
    n_users = indexed.count()
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    start_us = int(round(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
    step_us = int(round(interval_seconds * 1_000_000))
    rows = base.select(
        "id",
        F.pmod(_h(seed, "user"), F.lit(max(n_users, 1))).alias("_user_index"),
        uuid4_text(seed, "event_id").alias("event_id"),
        uuid4_text(seed, "session_id").alias("session_id"),
        weighted_type(seed).alias("event_type"),
        pick(PAGES, seed, "page").alias("page_url"),
        F.when(
            uniform(seed, "has_referrer") < 0.6,
            F.concat(pick(REFERRERS, seed, "referrer"), F.lit("/"), F.pmod(_h(seed, "ref_n"), F.lit(100000)).cast("string")),
        ).alias("referrer"),
        F.concat(
            pick(AGENTS, seed, "agent"),
            F.pmod(_h(seed, "agent_major"), F.lit(120)).cast("string"),
            F.lit("."),
            F.pmod(_h(seed, "agent_minor"), F.lit(100)).cast("string"),
        ).alias("user_agent"),
        F.concat_ws(
            ".",
            F.lit("10"),
            *[F.pmod(_h(seed, f"ip{i}"), F.lit(256)).cast("string") for i in range(3)],
        ).alias("ip_address"),
        iso_utc_text(F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_us))).alias("timestamp"),
        uniform(seed, "price").alias("_u_price"),
        pick(CATEGORIES, seed, "category").alias("_category"),
        pick(SEARCH_WORDS, seed, "word").alias("_word"),
    )
    priced = F.col("event_type").isin("add_to_cart", "checkout")
    events = rows.select(
        "id",
        "_user_index",
        "event_id",
        "session_id",
        "event_type",
        "page_url",
        "referrer",
        "user_agent",
        "ip_address",
        "timestamp",
        F.when(priced, F.col("_category")).alias("item_category"),
        F.when(priced, F.round(F.lit(10.0) + F.col("_u_price") * F.lit(1490.0), 2)).otherwise(F.lit(0.0)).alias("price"),
        F.when(F.col("event_type") == "search", F.col("_word")).alias("search_query"),
    )
    joined = events.join(indexed, "_user_index")
    return joined.select(
        "event_id", "user_id", "session_id", "event_type", "page_url", "referrer", "user_agent",
        "ip_address", "timestamp", "item_category", "price", "search_query",
    )
