"""Reports kept current by batch, and the live funnel, against the same reports over all events at once."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clickweave.operators import behavior as B
from clickweave.operators import reports as R
from clickweave.operators import running_reports as RR
from clickweave.operators.events import conform_serving, enrich_events, parse_events
from clickweave.sources.stream import topic_folder_stream
from clickweave.streaming import funnel as FN
from clickweave.streaming import stateful as ST
from tests.builders import GOLDEN_USERS, event_json, messages, users

TYPES = ["page_view", "add_to_cart", "checkout", "click", ""]


def _batches(spark, seed, n=4):
    """Made-up events in random order of time, with replays and bad values."""
    rng = random.Random(seed)
    out = []
    for b in range(n):
        values = [
            event_json(f"e{b}-{i}", f"usr_{rng.randint(1, 9)}", rng.choice(TYPES), f"2026-01-01T0{rng.randint(0, 3)}:{rng.randint(0, 59):02d}:00.5Z", price=rng.choice([0.0, 1.005, 19.99, None]))
            for i in range(15)
        ]
        out.append(messages(spark, [*values, *values[:3], "not json", None], start=dt.datetime(2026, 1, 1 + b)))
    return out


def _serving(spark, batch):
    return conform_serving(enrich_events(parse_events(batch, keep=()), users(spark, GOLDEN_USERS)))[0]


def test_running_reports_equal_full_reports_after_every_batch(spark, tmp_path):
    batches = [_serving(spark, batch) for batch in _batches(spark, 1)]
    path, so_far = str(tmp_path / "reports"), None
    for number, batch in enumerate(batches):
        RR.update_reports(batch, path, number)
        so_far = batch if so_far is None else so_far.union(batch)
        got = RR.read_reports(spark, path).where(F.col("batch_id") == number).collect()
        whole = {r.event_type: (r.total_events, r.unique_users, r.avg_item_price) for r in R.event_type_summary(so_far).collect()}
        hourly = {(r.window_start, r.event_type): (r.events, r.users, None) for r in R.event_time_series(so_far).collect()}
        touched = {r.event_type for r in batch.collect()}
        assert {r.event_type: (r.events, r.users, r.avg_item_price) for r in got if r.window_start is None} == {t: whole[t] for t in touched}
        buckets = {(r.window_start, r.event_type) for r in R.event_time_series(batch).collect()}
        assert {(r.window_start, r.event_type): (r.events, r.users, r.avg_item_price) for r in got if r.window_start} == {k: hourly[k] for k in buckets}
    before = sorted(map(tuple, RR.read_reports(spark, path).collect()), key=str)
    RR.update_reports(batches[2], path, 2)
    assert sorted(map(tuple, RR.read_reports(spark, path).collect()), key=str) == before


def test_an_empty_first_batch_leaves_empty_reports(spark, tmp_path):
    batch = _serving(spark, _batches(spark, 2, n=1)[0])
    RR.update_reports(batch.where("false"), str(tmp_path / "r"), 0)
    RR.update_reports(batch, str(tmp_path / "r"), 1)
    assert {r.batch_id for r in RR.read_reports(spark, str(tmp_path / "r")).collect()} == {1}


def test_progress_is_that_of_all_events_whatever_their_order():
    rng = random.Random(3)
    for _ in range(500):
        events = [(rng.randint(0, 2), rng.randint(0, 9)) for _ in range(rng.randint(0, 8))]
        times, reached = [[], [], []], 0
        for step, at in events:
            times[step] = sorted({*times[step], at})
            assert FN.settle(times) >= reached
            reached = FN.settle(times)
        moment, expected = -1, 0
        for step in range(3):
            later = [at for s, at in events if s == step and at > moment]
            if not later:
                break
            moment, expected = min(later), step + 1
        assert reached == expected


def test_live_funnel_equals_the_funnel_of_all_events(spark, tmp_path):
    batches = _batches(spark, 4)
    out, topic = str(tmp_path / "out"), str(tmp_path / "topic")
    for batches_of_run in (batches[:2], batches[2:]):  # the second run resumes from the checkpoint
        for batch in batches_of_run:
            batch.coalesce(1).write.mode("append").parquet(topic)
        progress = FN.funnel_progress(topic_folder_stream(spark, topic, 1))
        ST.run_until_drained(progress, "update", FN.keep_funnel(out), str(tmp_path / "checkpoint"))
    everything = _serving(spark, batches[0])
    for batch in batches[1:]:
        everything = everything.union(_serving(spark, batch))
    expected = list(map(tuple, B.conversion_funnel(everything).collect()))
    assert sorted(map(tuple, FN.current_funnel(spark, out).collect())) == expected and expected[2][2] > 0
    by_batch = FN.funnel_after_batches(spark, out).orderBy("step", "batch_id").collect()
    assert {r.batch_id for r in by_batch} >= {0, 1, 2, 3}
    assert all(a.users <= b.users for a, b in zip(by_batch, by_batch[1:]) if a.step == b.step)
