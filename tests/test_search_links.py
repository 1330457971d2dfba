"""Cart additions linked to searches on the stream, against a plain loop over all messages."""

import datetime as dt
import json
import random

import pytest

from clickweave.operators.behavior import purchase_paths
from tests.builders import event_json, messages

DAY = dt.datetime(2026, 1, 1)


def _time(moment):
    return moment.strftime("%Y-%m-%dT%H:%M:%SZ")


def _batches(seed, n=4):
    """Made-up messages per batch: (broker time, event). Some ids come again, with other users and types too."""
    rng, out = random.Random(seed), []
    for batch in range(n):
        values = []
        for _ in range(40):
            at = DAY + dt.timedelta(minutes=rng.randint(0, 120), days=rng.choice([0] * 9 + [9]))
            kind = rng.choice(["search", "search", "add_to_cart", "click", "Search"])
            values.append(event_json(f"e{rng.randint(0, 120)}", f"u{rng.randint(0, 3)}", kind, _time(at), price=1.5, query=rng.choice(["tea", None])))
        out.append((DAY + dt.timedelta(hours=batch), [*values, "no event", None]))
    return out


def test_paths_end_at_the_first_checkout(spark):
    rows = [
        ("s1", 1, "a", "page_view", "/x", None), ("s1", 1, "b", "click", "/x", None), ("s1", 2, "c", "page_view", "/y", None),
        ("s1", 3, "d", "checkout", "/x", None), ("s1", 4, "e", "checkout", "/z", 9.0),
        ("s2", 1, "f", "page_view", "/x", 5.0), ("s2", 2, "g", "checkout", "/x", -2.5),
        ("s3", 1, "h", "checkout", "/x", 4.0), ("s4", 1, "i", "page_view", "/x", 1.0),
    ]
    serving = spark.createDataFrame(rows, "session_id string, event_time int, event_id string, event_type string, page_url string, price double")
    assert sorted(map(tuple, purchase_paths(serving).collect())) == [("/x", 2, 1.5), ("/x > /y > /x", 1, None)]
    assert purchase_paths(serving.where("false")).collect() == []
