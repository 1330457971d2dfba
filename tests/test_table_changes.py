"""Changes of stored tables: late users, range scans by statistics, named tables, erasure and repair."""

import datetime as dt
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickweave.operators import erasure, resync
from clickweave.operators import revision as R
from clickweave.operators.events import conform_serving, enrich_events, parse_events, quarantine_bad_events
from clickweave.operators.layout import row_group_ranges, time_range_scan
from clickweave.plans.dimension import insert_missing_users
from clickweave.plans.tables import revise_late_signups
from clickweave.schemas import ENRICHED_COLUMNS
from clickweave.sinks.lakehouse import from_stored, lakehouse_append, read_stored, stored_schema
from clickweave.sinks.named import append_to_table, ensure_events_table, read_named
from clickweave.sinks.serving import read_serving, serving_append_batch, serving_sorted_write
from clickweave.sinks.versions import publish_first_version
from clickweave.sources.tables import load_event_messages
from tests.builders import GOLDEN_USERS, event_json, golden_messages, messages, users

NOW = dt.datetime(2026, 1, 5)


def _enriched(spark, values, people):
    return enrich_events(parse_events(messages(spark, values), keep=()), people, processed_at=NOW)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_late_users_are_filled_in_and_other_rows_stay(spark, tmp_path):
    # Made-up events on three days; usr_late signs up afterwards, and usr_1003's country changes.
    values = [
        event_json("a", "usr_late", "page_view", "2026-01-01T00:00:00Z"),
        event_json("a", "usr_late", "page_view", "2026-01-01T00:00:00Z"),
        event_json("b", "usr_1003", "", "2026-01-01T01:00:00Z"),
        event_json("c", "usr_1003", "search", "2026-01-02T01:00:00Z"),
        event_json("d", "usr_late", None, None),
        event_json("e", None, "click", "2026-01-03T01:00:00Z"),
        event_json("f", " usr_late", "click", "2026-01-03T02:00:00Z"),
    ]
    before = users(spark, GOLDEN_USERS)
    after = users(spark, [("usr_1003", "u3", "u3@example.com", "Chile", "x", "Mobile", None, True), ("usr_late", "l", "l@example.com", "Peru", "Lima", "Tablet", None, True)])
    rows = _enriched(spark, values, before)
    lake, serving = str(tmp_path / "lake"), str(tmp_path / "serving")
    lakehouse_append(rows, lake, 0)
    serving_append_batch(conform_serving(rows)[0], serving, 0)
    lake_view, serving_view = (f"v{uuid.uuid4().hex[:12]}" for _ in range(2))
    publish_first_version(spark, lake_view, lake, R.LAKEHOUSE_DDL)
    publish_first_version(spark, serving_view, serving, R.SERVING_DDL)
    seen_before = from_stored(spark.table(lake_view))

    assert R.revise_lakehouse(spark, lake_view, after, f"{lake}-1") == 2
    assert R.revise_serving(spark, serving_view, after, f"{serving}-1") == 1
    late = {"username": "l", "email": "l@example.com", "country": "Peru", "city": "Lima", "device_type": "Tablet", "is_premium": True}
    expected = [tuple(({**r.asDict(), **late} if r.user_id == "usr_late" else r.asDict()).values()) for r in rows.collect()]
    assert _rows(from_stored(spark.table(lake_view)).drop("event_date")) == sorted(expected, key=str)
    served = spark.table(serving_view).where("user_id = 'usr_late'").select("country", "is_premium").collect()
    assert [tuple(r) for r in served] == [("Peru", 1)] * 2 and spark.table(serving_view).count() == conform_serving(rows)[0].count()

    # A reader that started before still sees the old rows; a day without late users was not written again.
    assert seen_before.where("country = 'Peru'").count() == 0
    assert {r[0] for r in spark.read.parquet(f"{lake}-1").select("event_date").distinct().collect()} == {dt.date(2026, 1, 1), None}
    assert R.revise_lakehouse(spark, lake_view, after, f"{lake}-2") == 0

    # Batches that arrive later are visible, on revised days too.
    lakehouse_append(_enriched(spark, values[2:3], before), lake, 1)
    spark.catalog.refreshByPath(lake)
    assert spark.table(lake_view).count() == len(values) + 1


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_of_unknown_users_are_joined_again(spark):
    people = users(spark, GOLDEN_USERS)
    stored = spark.range(2).select(*[F.when(F.rand() < 0.5, F.lit(None)).cast(f.dataType).alias(f.name) for f in stored_schema()])
    plan = _plan(R.fill_in_users(stored, people))
    assert "isnull(username" in plan.split("Join LeftOuter")[1]


def test_unsorted_rows_that_stay_do_not_move_between_tasks(spark):
    rows = spark.range(10).select("id", F.col("id").alias("batch_id"))
    assert "Repartition" not in _plan(erasure.laid_out(rows, ["batch_id"], [])) and "Rebalance" not in _plan(erasure.laid_out(rows, ["batch_id"], []))
    assert "Repartition" in _plan(erasure.laid_out(rows, ["batch_id"], ["id"]))


def test_a_range_scan_skips_only_parts_without_rows_of_the_range(spark, tmp_path):
    path = str(tmp_path / "serving")
    values = [event_json(f"e{i}", f"usr_{i % 7}", "click", f"2026-01-{1 + i % 9:02d}T{i % 24:02d}:00:00Z") for i in range(400)]
    serving_sorted_write(conform_serving(_enriched(spark, values, users(spark, GOLDEN_USERS)))[0], path, partitions=6)
    rows = read_serving(spark, path)
    stored = [(r.file_path, r.event_time) for r in rows.select("_metadata.file_path", "event_time").collect()]
    for start, end in [(3, 4), (1, 10), (20, 21), (9, 9)]:
        start, end = (dt.datetime(2026, 1, day) for day in (start, end))
        got = time_range_scan(spark, rows, path, start, end).first()
        needed = {file for file, t in stored if start <= t < end}
        assert got.row_count == sum(start <= t < end for _, t in stored)
        assert got.files == len({file for file, _ in stored}) > 3 and got.files_skipped <= got.files - len(needed)
        assert got.row_groups_skipped <= got.row_groups
        if (start.day, end.day) == (3, 4):
            assert got.files_skipped > 0
        if (start.day, end.day) == (1, 10):
            assert got.files_skipped == got.row_groups_skipped == 0
    ranges = row_group_ranges(spark, path, "event_time").agg(F.min("lowest"), F.max("highest"), F.sum("rows")).first()
    times = [int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) for _, t in stored]
    assert tuple(ranges) == (min(times), max(times), len(stored))


def test_named_tables_keep_texts_exactly_and_show_whole_appends_only(spark):
    name = ensure_events_table(spark, f"d{uuid.uuid4().hex[:8]}", "events")
    people = users(spark, GOLDEN_USERS)
    odd = [event_json(f"x{i}", "usr_1001", kind, "2026-01-01T00:00:00Z") for i, kind in enumerate(["", None, " Page_View ", "a/b=c%", "7"])]
    batches = [_enriched(spark, [*odd, "not json"], people), enrich_events(parse_events(golden_messages(spark), keep=()), people, processed_at=NOW)]
    expected = []
    for batch in batches:
        append_to_table(batch, name)
        expected += map(tuple, batch.select(*ENRICHED_COLUMNS).collect())
        assert _rows(read_named(spark, name)) == sorted(expected, key=str)
    assert ensure_events_table(spark, *name.split(".")) == name
    bad = F.when(F.col("event_id") == "e12", F.raise_error(F.lit("made to fail"))).otherwise(F.col("event_id"))
    with pytest.raises(Exception, match="made to fail"):
        append_to_table(batches[1].repartition(4).withColumn("event_id", bad), name)
    assert read_named(spark, name).count() == len(expected)
    assert {f.name for f in spark.catalog.listColumns(name) if f.isPartition} == {"event_day", "event_kind"}


def _parquet_values(folder, column):
    """Every value of a column in any file under a folder, whether a reader would see the file or not."""
    return {v for file in folder.rglob("*.parquet") for v in pq.ParquetFile(file).read([column]).column(0).to_pylist()}


def test_no_file_holds_an_erased_row(spark, tmp_path):
    people = users(spark, GOLDEN_USERS)
    rows = enrich_events(parse_events(golden_messages(spark), keep=()), people, processed_at=NOW)
    lake, serving = tmp_path / "lake", tmp_path / "serving"
    for batch in range(2):
        lakehouse_append(rows, str(lake), batch)
        serving_append_batch(conform_serving(rows)[0], str(serving), batch)
    # A batch of one user alone, with a null type, and a row without a user.
    lakehouse_append(_enriched(spark, [event_json("g", "usr_1001", None, None)], people), str(lake), 2)
    lakehouse_append(_enriched(spark, ["not json"], people), str(lake), 3)
    before = _rows(read_stored(spark, str(lake)).where("not user_id <=> 'usr_1001'"))
    untouched = {f: f.stat().st_mtime_ns for f in lake.rglob("event_type=checkout/batch_id=0/*.parquet") if _parquet_values(f.parent, "user_id") == {"usr_9999"}}
    assert untouched

    assert erasure.erase_from_lakehouse(spark, str(lake), ["usr_1001", "nobody"]) == 11
    assert erasure.erase_from_serving(spark, str(serving), ["usr_1001"]) == 10
    assert "usr_1001" not in _parquet_values(tmp_path, "user_id") and "usr_9999" in _parquet_values(lake, "user_id")
    assert _rows(read_stored(spark, str(lake))) == before
    assert read_serving(spark, str(serving)).count() == 14
    assert all(f.stat().st_mtime_ns == t for f, t in untouched.items())
    assert erasure.erase_from_lakehouse(spark, str(lake), ["usr_1001"]) == erasure.erase_from_serving(spark, str(serving), ["usr_1001"]) == 0


def test_quarantined_messages_are_erased_by_key_too(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    # Made-up bad messages: one of the user's cut short, one of the user's without a time, one of another user, one without a key.
    texts = [event_json("a", "usr_1", "click", "2026-01-01T00:00:00Z")[:60], event_json("b", "usr_1", "click", None), event_json("c", "usr_2", "click", None), "not json"]
    sent = messages(spark, texts).withColumn("key", F.when(F.col("offset") == 0, F.lit(b"usr_1")).when(F.col("offset") == 2, F.lit(b"usr_2")))
    quarantine_bad_events(sent).write.parquet(path)
    assert erasure.erase_from_quarantine(spark, path, sent, ["usr_1"]) == 2
    assert {r.offset for r in spark.read.parquet(path).collect()} == {2, 3}
    assert erasure.erase_from_quarantine(spark, path, sent, ["usr_1"]) == 0


def test_resync_repairs_only_batches_that_differ(spark, tmp_path):
    people = users(spark, GOLDEN_USERS)
    rows = enrich_events(parse_events(golden_messages(spark), keep=()), people, processed_at=NOW)
    lake, serving = tmp_path / "lake", tmp_path / "serving"
    right = conform_serving(rows)[0]
    other = right.withColumn("city", F.when(F.col("event_id") == "e01", F.lit(None)).otherwise(F.col("city")))
    # Batches: right, doubled, one value lost, nothing stored, and stored although nothing conforms.
    for batch, stored in enumerate([right, right.union(right), other, None, right]):
        lakehouse_append(_enriched(spark, ["not json"], people) if batch == 4 else rows, str(lake), batch)
        if stored is not None:
            serving_append_batch(stored, str(serving), batch)
    kept = {f: f.stat().st_mtime_ns for f in (serving / "batch_id=0").glob("*.parquet")}
    got = [tuple(r) for r in resync.resync_serving(spark, str(lake), str(serving)).orderBy("batch_id").collect()]
    assert got == [(0, 12, 12, False, 12), (1, 12, 24, True, 12), (2, 12, 12, True, 12), (3, 12, 0, True, 12), (4, 0, 12, True, 0)]
    assert {f: f.stat().st_mtime_ns for f in (serving / "batch_id=0").glob("*.parquet")} == kept
    for batch in range(4):
        assert _rows(read_serving(spark, str(serving), with_batch=True).where(F.col("batch_id") == batch).drop("batch_id")) == _rows(right)
        for file in (serving / f"batch_id={batch}").glob("*.parquet"):
            keys = [tuple(r.values()) for r in pq.ParquetFile(file).read(["event_time", "event_type", "user_id"]).to_pylist()]
            assert keys == sorted(keys)
    assert not resync.resync_serving(spark, str(lake), str(serving)).where("repaired").count()


def test_revised_history_equals_a_late_enrichment(spark, data_dir):
    root = str(data_dir / "sf0.001")
    late = enrich_events(parse_events(load_event_messages(spark, root), keep=()), insert_missing_users(spark, root))
    columns = [c for c in ENRICHED_COLUMNS if c != "processed_at"]
    revised = revise_late_signups(spark, root)
    assert _rows(revised.select(columns)) == _rows(late.select(columns))
    assert revised.select("processed_at").distinct().count() == 1
