"""Approximate, sampled, synthetic and modelled outputs checked against their error bounds."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from clickweave.operators import sketches as K
from clickweave.operators.synth import CATEGORIES, EVENT_WEIGHTS, PAGES, synthesize_events
from tests.builders import GOLDEN_USERS, users

T0 = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    rows = []
    for i in range(20000):
        u = "heavy" if rng.random() < 0.3 else ("mid" if rng.random() < 0.02 else f"u{rng.randrange(3000)}")
        rows.append((f"e{i}", u, rng.choice(["page_view", "checkout", "add_to_cart"]), T0 + dt.timedelta(seconds=rng.randrange(86400 * 3)),
                     round(rng.uniform(-5, 1500), 2), rng.choice(["books", None, "beauty"]), i % 7, i))
    return spark.createDataFrame(rows, "event_id string, user_id string, event_type string, event_time timestamp, price double, item_category string, partition int, offset bigint")


def test_approx_distinct_within_five_percent(spark, skewed):
    exact = {r.d: r.n for r in skewed.groupBy(F.to_date("event_time").alias("d")).agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in K.approx_distinct_users_daily(skewed).collect():
        assert abs(r.approx_users - exact[r.event_date]) <= 0.05 * exact[r.event_date]


def test_approx_quantile_rank_error(spark, skewed):
    got = K.approx_price_quantiles(skewed).collect()
    rows = skewed.collect()
    for r in got:
        vals = sorted(x.price for x in rows if x.item_category == r.item_category and x.event_type in ("add_to_cart", "checkout"))
        assert r.priced_events == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in vals
            lo, hi = vals.index(v), len(vals) - vals[::-1].index(v)
            assert lo - 0.01 * len(vals) <= q * len(vals) <= hi + 0.01 * len(vals)


def test_top_users_lists_every_heavy_hitter(spark, skewed):
    got = {r.user_id: r.approx_events for r in K.approx_top_users(skewed).collect()}
    counts = {r.user_id: r.n for r in skewed.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for u, c in counts.items():
        if c >= 0.01 * total:
            assert abs(got[u] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert u not in got


def test_seeded_sample_is_stable_and_within_bounds(spark, skewed):
    a = K.sampled_type_share(skewed, 0.05, seed=9).collect()
    b = K.sampled_type_share(skewed.repartition(13), 0.05, seed=9).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = skewed.count()
    true = {r.event_type: r.c / n for r in skewed.groupBy("event_type").agg(F.count(F.lit(1)).alias("c")).collect()}
    for r in a:
        p = true[r.event_type]
        assert abs(r.est_share - p) <= 4 * math.sqrt(p * (1 - p) / (0.05 * n))


def test_synthesized_events_follow_the_distributions(spark):
    people = users(spark, GOLDEN_USERS)
    n = 20000
    events = synthesize_events(spark, people, n, seed=5, start=T0, partitions=3)
    rows = events.collect()
    assert len(rows) == n
    assert len({r.event_id for r in rows}) == n and len({r.session_id for r in rows}) == n
    assert all(r.event_id[14] == "4" and r.event_id[19] in "89ab" for r in rows)

    def se(p):
        return 4 * math.sqrt(p * (1 - p) / n)  # allowed error of a share

    for name, weight in EVENT_WEIGHTS:
        share = sum(r.event_type == name for r in rows) / n
        assert abs(share - weight) <= se(weight)
    for page in PAGES:
        assert abs(sum(r.page_url == page for r in rows) / n - 1 / 8) <= se(1 / 8)
    assert abs(sum(r.referrer is not None for r in rows) / n - 0.6) <= se(0.6)
    for r in rows:
        priced = r.event_type in ("add_to_cart", "checkout")
        assert (r.item_category in CATEGORIES) if priced else r.item_category is None
        assert (10 <= r.price <= 1500 and round(r.price, 2) == r.price) if priced else r.price == 0.0
        assert (r.search_query is not None) == (r.event_type == "search")
        assert r.user_agent and r.ip_address
    stamps = sorted(r.timestamp for r in rows)
    assert stamps[0] == "2026-01-01T00:00:00.000000+00:00" and stamps[1] == "2026-01-01T00:00:00.200000+00:00"
    again = synthesize_events(spark, people, n, seed=5, start=T0, partitions=11).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_synthesized_messages_parse_back(spark):
    from pyspark.sql import functions as F

    from clickweave.operators.events import parse_events
    from clickweave.sinks.topic import encode_events

    events = synthesize_events(spark, users(spark, GOLDEN_USERS), 500, seed=8, start=T0)
    messages = encode_events(events).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
    back = parse_events(messages, keep=())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, events.collect()))
