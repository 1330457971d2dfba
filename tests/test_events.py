"""Parsing, enrichment, conformance and the serving reports on hand-built golden rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickweave.functions.timestamps import parse_event_time
from clickweave.operators import behavior as B
from clickweave.operators import reports as R
from clickweave.operators.events import conform_serving, enrich_events, parse_events
from clickweave.sinks.lakehouse import from_stored, lakehouse_append, read_stored
from clickweave.sinks.topic import encode_events
from tests.builders import GOLDEN_USERS, event_json, golden_messages, messages, users


@pytest.fixture(scope="module")
def golden(spark):
    enriched = enrich_events(parse_events(golden_messages(spark)), users(spark, GOLDEN_USERS))
    accepted, rejected = conform_serving(enriched)
    return enriched, accepted, rejected


def test_enrichment_keeps_rows_and_misses_unknown_user(golden):
    enriched, accepted, rejected = golden
    rows = enriched.collect()
    assert len(rows) == 12
    missing = [r.event_id for r in rows if r.username is None]
    assert missing == ["e11"]
    assert accepted.count() == 12 and rejected.count() == 0
    e10 = [r for r in rows if r.event_id == "e10"][0]
    assert e10.event_time == dt.datetime(2026, 1, 1, 21, 30)


def test_event_type_summary_golden(golden):
    _, accepted, _ = golden
    got = {r.event_type: tuple(r)[1:] for r in R.event_type_summary(accepted).collect()}
    assert got == {
        "page_view": (4, 3, 0.0),
        "add_to_cart": (3, 3, 53.58),
        "checkout": (3, 3, 50.17),
        "click": (1, 1, 0.0),
        "search": (1, 1, 0.0),
    }


def test_country_device_and_premium_spend_golden(golden):
    _, accepted, _ = golden
    got = {(r.country, r.device_type): (r.event_count, r.active_users) for r in R.country_device_activity(accepted).collect()}
    assert got == {("Iran", "Mobile"): (5, 1), ("Iran", "Desktop"): (3, 1), ("Germany", "Mobile"): (2, 1), ("Spain", "Tablet"): (1, 1)}
    spend = [tuple(r) for r in R.premium_user_spend(accepted).collect()]
    assert spend == [("u1", "u1@example.com", 1, 1, 100.0), ("u3", "u3@example.com", 1, 0, None)]


def test_funnel_respects_order(golden):
    _, accepted, _ = golden
    got = [(r.step, r.users) for r in B.conversion_funnel(accepted).collect()]
    assert got == [(1, 3), (2, 3), (3, 1)]


def test_lakehouse_partitions_golden(spark, golden, tmp_path):
    enriched, _, _ = golden
    lakehouse_append(enriched, str(tmp_path / "lake"), 0)
    stored = read_stored(spark, str(tmp_path / "lake"))
    per_day = {
        r.event_date: (r.rows, r.types)
        for r in stored.groupBy("event_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("event_type").alias("types")
        ).collect()
    }
    assert per_day == {dt.date(2026, 1, 1): (10, 5), dt.date(2026, 1, 2): (2, 2)}


def test_bad_payloads(spark):
    # Deliberately malformed payloads, made up for the test.
    values = [
        '{"event_id":"a","user_id":1001,"x":1,"attributes":{"price":5}}',
        '{"event_id":"b","attributes":{"price":"abc"},"user_id":"u"}',
        '{"event_id":"b2","attributes":{"price":"12.5"},"user_id":"u"}',
        '{"event_id":"c","attributes":7,"user_id":"u"}',
        "not json",
        '{"event_id":"d","user_id":',
        '[{"event_id":"e"}]',
        "{}",
        "",
        None,
        '{"event_id":"f","user_id":"u","session_id":"s","attributes":{"search_query":"caf\\u00e9"}}',
        '{"event_id":"g","user_id":"u","attributes":{"search_query":"café"}}',
    ]
    rows = {i: r for i, r in enumerate(parse_events(messages(spark, values)).orderBy("offset").collect())}
    assert len(rows) == len(values)
    assert rows[0].user_id == "1001" and rows[0].price == 5.0
    assert rows[1].event_id == "b" and rows[1].price is None and rows[1].user_id == "u"
    assert rows[2].price is None
    assert rows[3].event_id == "c" and rows[3].price is None and rows[3].item_category is None
    for i in (4, 5, 6, 7, 8, 9):
        assert all(rows[i][c] is None for c in ("event_id", "user_id", "timestamp", "price")), i
    assert rows[10].search_query == rows[11].search_query == "café"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-02T10:00:00+00:00", dt.datetime(2026, 3, 2, 10, 0)),
        ("2026-03-02T10:00:00.123456+05:30", dt.datetime(2026, 3, 2, 4, 30, 0, 123456)),
        ("2026-03-02 10:00:00", dt.datetime(2026, 3, 2, 10, 0)),
        ("2026-03-02T10:00:00Z", dt.datetime(2026, 3, 2, 10, 0)),
        ("2026-03-02T10:00:00-03:00", dt.datetime(2026, 3, 2, 13, 0)),
        ("2026-02-30T10:00:00+00:00", None),
        ("bad", None),
        ("", None),
        ("1773590606", None),
        ("2026-03-02", None),
        ("2026-03-02T10:00", None),
        ("2026-03-02T10:00:00.1234567Z", None),
        (None, None),
    ],
)
def test_event_time_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").alias("v")).first().v
    assert got == expected


def test_encode_then_parse_gives_the_same_fields(spark):
    values = [
        '{"event_id":"a","user_id":1001,"attributes":{"price":5}}',
        '{"event_id":"b","user_id":"u","search_query":"x","attributes":{"search_query":"東京 🙂","price":-2.5}}',
        "not json",
        None,
        '{"event_id":"c","referrer":"line\\nbreak","attributes":null}',
    ]
    parsed = parse_events(messages(spark, values), keep=())
    encoded = encode_events(parsed)
    again = parse_events(encoded.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)), keep=())
    assert sorted(map(tuple, parsed.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    keys = [r.key for r in encoded.collect()]
    assert b"1001" in keys and None in keys


def test_lakehouse_keeps_empty_and_padded_types(spark, tmp_path):
    from tests.builders import event_json

    values = [event_json(f"x{i}", "usr_1", t, "2026-01-01T00:00:00Z") for i, t in enumerate(["", " page_view", "PAGE_VIEW"])]
    values.append('{"event_id":"x9","user_id":"usr_1"}')
    enriched = enrich_events(parse_events(messages(spark, values)), users(spark, GOLDEN_USERS))
    lakehouse_append(enriched, str(tmp_path / "lake"), 0)
    back = sorted((r.event_type is None, r.event_type) for r in from_stored(read_stored(spark, str(tmp_path / "lake"))).collect())
    assert back == [(False, ""), (False, " page_view"), (False, "PAGE_VIEW"), (True, None)]


def test_applying_signups_twice_adds_nothing(spark, tmp_path):
    import datetime as dt

    from clickweave.plans.dimension import apply_signups
    from clickweave.schemas import USER_COLUMNS, USERS_SCHEMA

    path = str(tmp_path / "users")
    users(spark, GOLDEN_USERS).select(*USER_COLUMNS).write.parquet(path)
    t = dt.datetime(2026, 1, 1)
    # Made-up sign-up requests for the test: one existing user, one new user twice, one copy, one invalid.
    rows = [
        (1, "usr_1001", "x", "x@example.com", "Iran", "Tehran", "Mobile", None, None, t),
        (2, "usr_2000", "n1", "n1@example.com", "Peru", "Lima", "Tablet", None, None, t + dt.timedelta(hours=2)),
        (3, "usr_2000", "n2", "n2@example.com", "Peru", "Lima", "Tablet", None, True, t + dt.timedelta(hours=1)),
        (3, "usr_2000", "n2", "n2@example.com", "Peru", "Lima", "Tablet", None, True, t + dt.timedelta(hours=1)),
        (4, "usr_3000", None, "z@example.com", "Peru", "Lima", "Tablet", None, None, t),
    ]
    schema = "request_id bigint, user_id string, username string, email string, country string, city string, " \
             "device_type string, signup_timestamp timestamp, is_premium boolean, submitted_at timestamp"
    signups = spark.createDataFrame(rows, schema)
    assert apply_signups(spark, path, signups) == 1
    assert apply_signups(spark, path, signups) == 0
    table = {r.user_id: r for r in spark.read.schema(USERS_SCHEMA).parquet(path).collect()}
    assert len(table) == 5 and table["usr_2000"].username == "n2" and table["usr_2000"].is_premium is True
    assert table["usr_1001"].username == "u1" and table["usr_2000"].signup_timestamp is not None


def test_only_a_single_json_object_is_read(spark):
    good = event_json("e", "usr_1", "click", "2026-01-01T00:00:00Z")
    bad = [good + tail for tail in ("]", "] x", "]{", "}", " x", ",", good, " " + good, "//")] + ["[" + good + "]", "[" + good, '"' + good, "x" + good, "1", "{", good[:-1]]
    values = [good, f" \n{good}\t", "{}", *bad]
    got = parse_events(messages(spark, values)).orderBy("offset").collect()
    assert [r.event_id for r in got] == ["e", "e", *[None] * (len(bad) + 1)]
