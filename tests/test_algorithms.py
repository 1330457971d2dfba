"""Distributed operators against brute-force versions on small built rows (odd rows included)."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from clickweave.operators import behavior as B
from clickweave.operators import graph as G
from clickweave.operators.quantiles import exact_quantiles
from clickweave.operators.sequence import with_dense_index, with_previous

T0 = dt.datetime(2026, 1, 1)


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id string, event_type string, event_time timestamp, session_id string, page_url string, event_id string")


@pytest.fixture(scope="module")
def random_events():
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        # one hot user with a large share of the events, several small ones
        user = "hot" if rng.random() < 0.35 else f"u{rng.randrange(20)}"
        t = T0 + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        if rng.random() < 0.05:
            t = T0 + dt.timedelta(hours=5)  # many equal times
        etype = rng.choice(["page_view", "add_to_cart", "checkout", "click", "Checkout"])
        rows.append((user, etype, t, f"s{rng.randrange(60)}", rng.choice(["/a", "/b", "/c", "/d"]), f"e{i}"))
    return rows


def _brute_sessions(rows, gap):
    out = []
    by_user = {}
    for u, _, t, *_ in rows:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        number, start, last, count = 1, ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > gap:
                out.append((u, start, last, count, number))
                number, start, count = number + 1, t, 0
            last = t
            count += 1
        out.append((u, start, last, count, number))
    return sorted(out)


def test_sessionize_matches_brute_force(spark, random_events):
    df = _events(spark, random_events)
    got = sorted(tuple(r) for r in B.sessionize_events(df, gap_seconds=1800, bucket_seconds=3600).collect())
    assert got == _brute_sessions(random_events, 1800)


def test_cart_abandonment_matches_brute_force(spark, random_events):
    df = _events(spark, random_events)
    window = 6 * 3600
    got = {r.event_date: (r.carts, r.abandoned) for r in B.cart_abandonment(df, window, bucket_seconds=1800).collect()}
    assert got == {r.event_date: (r.carts, r.abandoned) for r in B.cart_abandonment(df, window, bucket_seconds=86400 * 5).collect()}
    expected = {}
    for u, t_type, t, *_ in random_events:
        if t_type != "add_to_cart":
            continue
        saved = any(u2 == u and ty == "checkout" and t < t2 <= t + dt.timedelta(seconds=window)
                    for u2, ty, t2, *_ in random_events)
        carts, abandoned = expected.get(t.date(), (0, 0))
        expected[t.date()] = (carts + 1, abandoned + (0 if saved else 1))
    assert got == expected


def test_funnel_matches_brute_force(spark, random_events):
    df = _events(spark, random_events)
    steps = ["page_view", "add_to_cart", "checkout"]
    got = [r.users for r in B.conversion_funnel(df, steps).collect()]
    counts = [0, 0, 0]
    by_user = {}
    for u, ty, t, *_ in random_events:
        by_user.setdefault(u, []).append((t, ty))
    for evs in by_user.values():
        prev = None
        for k, step in enumerate(steps):
            cands = [t for t, ty in evs if ty == step and (prev is None or t > prev)]
            if not cands:
                break
            prev = min(cands)
            counts[k] += 1
    assert got == counts


def test_exact_quantiles_nearest_rank(spark):
    rng = random.Random(3)
    rows = [("big" if rng.random() < 0.6 else f"g{rng.randrange(4)}", float(rng.randrange(-50, 500))) for _ in range(3000)]
    rows += [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "top": 1.0, "p7": 0.07}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        for name, q in qs.items():
            k = max(1, math.ceil(round(q * 100) * len(vals) / 100))
            assert got[g][name] == vals[k - 1], (g, name)
        assert got[g]["count"] == len(vals)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = {}
    for u, ip in pairs:
        find(u)
        by_ip.setdefault(ip, []).append(u)
    for members in by_ip.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_linked_components_match_union_find(spark):
    rng = random.Random(11)
    pairs = [(f"u{rng.randrange(300):03d}", f"ip{rng.randrange(260)}") for _ in range(400)]
    pairs += [(f"u{i:03d}", "hub") for i in range(0, 300, 37)]  # one address shared by many users
    pairs += [("chain_a", "c1"), ("chain_b", "c1"), ("chain_b", "c2"), ("chain_c", "c2"), ("chain_c", "c3"), ("chain_d", "c3")]
    df = spark.createDataFrame(pairs, "user_id string, ip_address string")
    got = {r.user_id: (r.group_id, r.group_size) for r in G.shared_ip_user_groups(df).collect()}
    assert got == _components(pairs)


def test_page_rank_matches_power_iteration(spark):
    edges = [("/a", "/b"), ("/a", "/b"), ("/b", "/c"), ("/c", "/a"), ("/c", "/d"), ("/a", "/a"), ("/e", "/a")]
    df = spark.createDataFrame(edges, "from_page string, to_page string")
    got = {r.page_url: (r.rank, r.out_transitions) for r in G.page_rank(df).collect()}
    pages = sorted({p for e in edges for p in e})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = np.array([sum(r[u] * w[u, v] / out[u] for u in range(n) if out[u] > 0) for v in range(n)])
        r = (1 - 0.85) / n + 0.85 * (flow + dangling / n)
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0)
    for p in pages:
        assert got[p][0] == pytest.approx(r[idx[p]], abs=1e-9)
        assert got[p][1] == int(out[idx[p]])


def test_with_previous_crosses_bucket_edges(spark):
    rng = random.Random(5)
    rows = [("k" + str(rng.randrange(3)), T0 + dt.timedelta(seconds=rng.randrange(0, 20000)), float(i)) for i in range(400)]
    rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    got = {(r.k, r.ts): (r.prev_ts, r.prev_v) for r in with_previous(df, ["k"], "ts", ["v"], bucket_seconds=600).collect()}
    for k in {r[0] for r in rows}:
        ordered = sorted((t, v) for kk, t, v in rows if kk == k)
        prev = (None, None)
        for t, v in ordered:
            assert got[(k, t)] == prev
            prev = (t, v)


def test_dense_index_is_a_permutation_in_order(spark):
    df = spark.createDataFrame([(f"id{i:04d}",) for i in random.Random(2).sample(range(5000), 1200)], "user_id string")
    got = sorted((r["position"], r["user_id"]) for r in with_dense_index(df, ["user_id"], "position").collect())
    assert [i for i, _ in got] == list(range(1200))
    assert [u for _, u in got] == sorted(u for _, u in got)


def test_top_pages_tie_break(spark):
    rows = [("u", "page_view", T0, "s", p, f"e{i}") for i, p in enumerate(["/b", "/a", "/b", "/a", "/c"])]
    got = [(r.rank, r.page_url, r.views) for r in B.top_pages_daily(_events(spark, rows), n=2).collect()]
    assert got == [(1, "/a", 2), (2, "/b", 2)]


def test_page_transitions_follow_event_order(spark):
    rows = [
        ("u", "page_view", T0, "s1", "/x", "e2"),
        ("u", "page_view", T0, "s1", "/y", "e1"),
        ("u", "page_view", T0 + dt.timedelta(hours=3), "s1", "/z", "e0"),
        ("u", "page_view", T0, "s2", "/q", "e9"),
    ]
    got = sorted(tuple(r) for r in G.page_transitions(_events(spark, rows)).collect())
    assert got == [("/x", "/z"), ("/y", "/x")]


def test_grouped_funnel_keeps_null_group(spark):
    rows = [("u1", "page_view", T0, None), ("u1", "add_to_cart", T0 + dt.timedelta(minutes=1), None),
            ("u2", "page_view", T0, "Mobile")]
    df = spark.createDataFrame(rows, "user_id string, event_type string, event_time timestamp, device_type string")
    got = sorted((r.device_type is None, r.step, r.users) for r in B.grouped_funnel(df, "device_type").collect())
    assert got == [(False, 1, 1), (False, 2, 0), (False, 3, 0), (True, 1, 1), (True, 2, 1), (True, 3, 0)]
