"""Small hand-built inputs for tests. All names, ids and addresses here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from clickweave.schemas import MESSAGE_SCHEMA, USERS_SCHEMA

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def event_json(event_id, user_id, event_type, timestamp, price=0.0, category=None, session="s", page="/home",
               ip="10.0.0.1", query=None, referrer=None, agent="agent/1"):
    return json.dumps({
        "event_id": event_id, "user_id": user_id, "session_id": session, "event_type": event_type,
        "page_url": page, "referrer": referrer, "user_agent": agent, "ip_address": ip, "timestamp": timestamp,
        "attributes": {"item_category": category, "price": price, "search_query": query},
    })


def messages(spark, values, start=T0, partition=0, step_seconds=1):
    """Topic records for the given JSON texts (str) or None values, in arrival order."""
    rows = []
    for i, v in enumerate(values):
        key = None
        if isinstance(v, str):
            try:
                key = json.loads(v).get("user_id")
            except (ValueError, AttributeError):
                key = None
        rows.append((
            None if key is None else str(key).encode(),
            None if v is None else v.encode("utf-8"),
            "events", partition, i, start + dt.timedelta(seconds=i * step_seconds), 0,
        ))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def users(spark, rows):
    return spark.createDataFrame(rows, USERS_SCHEMA)


GOLDEN_USERS = [
    ("usr_1001", "u1", "u1@example.com", "Iran", "Tehran", "Mobile", None, True),
    ("usr_1002", "u2", "u2@example.com", "Iran", "Isfahan", "Desktop", None, False),
    ("usr_1003", "u3", "u3@example.com", "Germany", "Berlin", "Mobile", None, True),
    ("usr_1004", "u4", "u4@example.com", "Spain", "Madrid", "Tablet", None, False),
]

GOLDEN_EVENTS = [
    ("e01", "usr_1001", "page_view", "2026-01-01T10:00:00.250000+00:00", 0.0),
    ("e02", "usr_1001", "search", "2026-01-01T10:00:30+00:00", 0.0),
    ("e03", "usr_1001", "add_to_cart", "2026-01-01T10:01:00+00:00", 100.0),
    ("e04", "usr_1001", "checkout", "2026-01-01T10:02:00+00:00", 100.0),
    ("e05", "usr_1002", "page_view", "2026-01-01T10:00:10+00:00", 0.0),
    ("e06", "usr_1002", "checkout", "2026-01-01T10:03:00+00:00", 40.5),
    ("e07", "usr_1002", "add_to_cart", "2026-01-01T10:04:00+00:00", 40.5),
    ("e08", "usr_1003", "page_view", "2026-01-01T23:59:59.999999+00:00", 0.0),
    ("e09", "usr_1003", "add_to_cart", "2026-01-02T00:00:00+00:00", 20.25),
    ("e10", "usr_1004", "click", "2026-01-02T01:00:00+03:30", 0.0),
    ("e11", "usr_9999", "checkout", "2026-01-02T08:00:00+00:00", 10.0),
    ("e12", "usr_1001", "page_view", "2026-01-01T09:00:00+00:00", 0.0),
]


def golden_messages(spark):
    values = [
        event_json(e, u, t, ts, price=p, category="books" if t in ("add_to_cart", "checkout") else None, session="s" + e)
        for e, u, t, ts, p in GOLDEN_EVENTS
    ]
    return messages(spark, values)
