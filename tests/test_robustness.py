"""Input and surroundings that must not change a result: split files, broken JSON, time zones, huge prices."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from clickweave.functions.text import normalise_search_term
from clickweave.functions.timestamps import parse_event_time
from clickweave.operators.events import parse_events
from clickweave.operators.reports import retention_cohorts, rounded_avg, rounded_sum
from clickweave.plans import metrics, streams
from clickweave.schemas import MESSAGE_SCHEMA


@pytest.fixture
def far_zone():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tehran"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_streams_read_a_topic_of_several_files(spark, data_dir, tmp_path):
    whole = str(data_dir / "sf0.001")
    spark.read.parquet(f"{whole}/event_messages.parquet").repartition(3).write.parquet(f"{tmp_path}/event_messages.parquet")
    rows = lambda root: sorted(map(tuple, streams.live_event_counts(spark, root).collect()), key=str)
    assert rows(str(tmp_path)) == rows(whole) != []


def test_only_a_single_json_object_is_parsed(spark):
    # Made-up message values.
    values = ['{"event_id": "a"}', '{"event_id": "a"} trailing', '{"event_id": "a"}{"event_id": "b"}', "{'event_id': 'a'}", '{"event_id": "a", "attributes": {"price": "7"}}']
    rows = [(None, v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    parsed = parse_events(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r.event_id for r in parsed] == ["a", None, None, None, "a"]


def test_metric_steps_do_not_depend_on_the_drivers_zone(spark, data_dir, far_zone):
    root = str(data_dir / "sf0.001")
    last = lambda: metrics.container_memory_rss(spark, root).agg(F.unix_micros(F.max("step_time"))).first()[0]
    there = last()
    os.environ["TZ"] = "UTC"
    time.tzset()
    assert there == last()


def test_huge_prices_count(spark):
    prices = spark.createDataFrame([(1, 1e31), (1, 5.0), (2, 2.005), (2, None), (3, None)], "k int, price double")
    got = {r.k: (r.s, r.a) for r in prices.groupBy("k").agg(rounded_sum("price").alias("s"), rounded_avg("price").alias("a")).collect()}
    assert got == {1: (1e31 + 5.0, (1e31 + 5.0) / 2), 2: (2.01, 2.01), 3: (None, None)}


def test_time_text_with_a_line_break_is_no_time(spark):
    times = spark.createDataFrame([("2026-03-02T10:00:00Z\n",), ("2026-03-02T10:00:00Z",)], "t string")
    assert [r.ok for r in times.select(parse_event_time("t").isNotNull().alias("ok")).collect()] == [False, True]


def test_search_terms_are_lowered_character_by_character(spark):
    assert spark.createDataFrame([("ΟΔΟΣ",)], "q string").select(normalise_search_term("q")).first()[0] == "οδοσ"


def test_retention_counts_users_per_cohort_and_day(spark):
    day = lambda n: dt.datetime(2026, 3, n, 12, tzinfo=dt.timezone.utc)
    events = [("a", day(1)), ("a", day(1)), ("a", day(3)), ("b", day(1)), ("c", day(2)), ("c", day(3))]
    got = {tuple(r) for r in retention_cohorts(spark.createDataFrame(events, "user_id string, event_time timestamp")).collect()}
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert got == {(first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0), (second, 1, 1, 1, 1.0)}


def test_streams_without_results_return_an_empty_table(spark, data_dir, tmp_path):
    root = data_dir / "sf0.001"
    spark.read.parquet(f"{root}/users.parquet").write.parquet(f"{tmp_path}/users.parquet")
    messages = spark.read.parquet(f"{root}/event_messages.parquet")
    messages.where("value is null").write.parquet(f"{tmp_path}/event_messages.parquet")
    for job in (streams.stream_unknown_user_alerts, streams.streaming_running_spend):
        assert job(spark, str(tmp_path)).count() == 0
