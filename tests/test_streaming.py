"""Ingestion stream: resume after a crash between sinks, idempotent replays, refused checkpoints."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickweave.plans.tables import resume_ingest
from clickweave.sources.stream import topic_folder_stream
from clickweave.streaming import ingest as I
from clickweave.streaming import stateful as ST
from tests.builders import GOLDEN_USERS, event_json, messages, users


def _stage(spark, folder, n_files=4, per_file=25):
    """Topic files in arrival order; every fifth event is replayed and a few values are bad."""
    offset = 0
    for f in range(n_files):
        values = []
        for i in range(per_file):
            k = f * per_file + i
            values.append(event_json(f"e{k}", f"usr_100{k % 5}", ["page_view", "checkout", "search"][k % 3],
                                     f"2026-01-0{1 + f}T0{i % 10}:00:00Z", price=float(k), session=f"s{k % 7}"))
            if k % 5 == 0:
                values.append(values[-1])
        values += ["not json", None]
        df = messages(spark, values, start=dt.datetime(2026, 1, 1 + f)).withColumn("offset", F.col("offset") + offset)
        offset += len(values)
        df.coalesce(1).write.mode("append").parquet(folder)
    return offset


@pytest.fixture()
def staged(spark, tmp_path):
    folder = str(tmp_path / "topic")
    total = _stage(spark, folder)
    spark.createDataFrame(GOLDEN_USERS, users(spark, GOLDEN_USERS).schema).write.parquet(str(tmp_path / "users.parquet"))
    return folder, total, str(tmp_path)


def test_resume_after_crash_between_sinks_loses_and_doubles_nothing(spark, staged, tmp_path):
    folder, total, root = staged
    tables = I.IngestTables.under(str(tmp_path / "a"))

    def broken_on_batch_2(enriched, batch_id):
        if batch_id == 2:
            raise RuntimeError("serving sink unavailable")
        I.serving_sink(tables)(enriched, batch_id)

    with pytest.raises(StreamingQueryException, match="serving sink unavailable"):
        resume_ingest(spark, folder, root, str(tmp_path / "a"), sinks=[I.lakehouse_sink(tables), broken_on_batch_2])
    crashed = resume_ingest(spark, folder, root, str(tmp_path / "a"))
    clean = resume_ingest(spark, folder, root, str(tmp_path / "b"))
    cols = [c for c in crashed.columns if c != "processed_at"]
    assert crashed.count() == total
    assert sorted(map(tuple, crashed.select(cols).collect()), key=str) == sorted(map(tuple, clean.select(cols).collect()), key=str)
    serving_a = I.read_serving_table(spark, I.IngestTables.under(str(tmp_path / "a"))).count()
    serving_b = I.read_serving_table(spark, I.IngestTables.under(str(tmp_path / "b"))).count()
    rejects = spark.read.parquet(I.IngestTables.under(str(tmp_path / "a")).rejects).count()
    assert serving_a == serving_b and serving_a + rejects == total


def test_new_checkpoint_on_filled_table_is_refused(spark, staged, tmp_path):
    folder, _, root = staged
    work = str(tmp_path / "c")
    resume_ingest(spark, folder, root, work)
    tables = I.IngestTables.under(work)
    with pytest.raises(I.NewCheckpointOnFilledTable):
        I.run_ingest_stream(spark, topic_folder_stream(spark, folder), tables, str(tmp_path / "fresh"), lambda: users(spark, GOLDEN_USERS))


def test_backfill_rerun_replaces_its_rows(spark, staged, tmp_path):
    folder, total, _ = staged
    tables = I.IngestTables.under(str(tmp_path / "d"))
    msgs = spark.read.parquet(folder)
    for _ in range(2):
        I.backfill(msgs, tables, lambda: users(spark, GOLDEN_USERS))
    assert I.read_lakehouse(spark, tables).count() == total
    assert I.read_serving_table(spark, tables).count() + spark.read.parquet(tables.rejects).count() == total


def test_both_sinks_see_one_processing_time_and_empty_batch_writes_nothing(spark, tmp_path):
    tables = I.IngestTables.under(str(tmp_path / "e"))
    writer = I.BatchWriter(lambda: users(spark, GOLDEN_USERS), [I.lakehouse_sink(tables), I.serving_sink(tables)])
    writer(messages(spark, []).limit(0), 0)
    assert not (tmp_path / "e").exists()
    writer(messages(spark, [event_json("x", "usr_1001", "click", "2026-01-01T00:00:00Z")]), 1)
    lake = I.read_lakehouse(spark, tables).first()
    serv = I.read_serving_table(spark, tables).first()
    assert serv.processed_at == lake.processed_at.replace(microsecond=0)


def test_failed_sink_fails_the_batch_after_trying_the_other(spark, tmp_path):
    tables = I.IngestTables.under(str(tmp_path / "f"))

    def broken(enriched, batch_id):
        raise OSError("disk full")

    writer = I.BatchWriter(lambda: users(spark, GOLDEN_USERS), [broken, I.lakehouse_sink(tables)])
    with pytest.raises(I.BatchWriteError):
        writer(messages(spark, [event_json("x", "usr_1001", "click", "2026-01-01T00:00:00Z")]), 0)
    assert I.read_lakehouse(spark, tables).count() == 1


def test_update_mode_results_merge_on_read(spark, staged, tmp_path):
    folder, _, _ = staged
    out, cp = str(tmp_path / "spend"), str(tmp_path / "cp")
    df, mode = ST.running_spend(topic_folder_stream(spark, folder, max_files_per_trigger=1))
    ST.run_until_drained(df, mode, ST.append_versions(out), cp)
    got = {r.user_id: (r.checkouts, r.total_spent) for r in ST.latest_versions(spark, out, ["user_id"]).collect()}
    expected = {}
    for k in range(100):
        if k % 3 == 1:
            c, s = expected.get(f"usr_100{k % 5}", (0, 0.0))
            expected[f"usr_100{k % 5}"] = (c + 1, round(s + k, 2))
    assert got == expected


# The reports as users of the serving view would write them.
SERVING_SQL = {
    "event_type_summary": """
        SELECT event_type, count(*), count(DISTINCT user_id), CAST(round(avg(CAST(price AS DECIMAL(38, 8))), 2) AS DOUBLE)
        FROM serving GROUP BY event_type""",
    "country_device_activity": """
        SELECT country, device_type, count(*), count(DISTINCT user_id)
        FROM serving WHERE country IS NOT NULL GROUP BY country, device_type""",
    "premium_user_spend": """
        SELECT username, email, count_if(event_type = 'add_to_cart'), count_if(event_type = 'checkout'),
               CAST(round(sum(CASE WHEN event_type = 'checkout' THEN CAST(price AS DECIMAL(38, 8)) END), 2) AS DOUBLE)
        FROM serving WHERE is_premium = 1 GROUP BY username, email""",
}


def test_tables_in_catalog_and_sql_reports(spark, staged, tmp_path):
    from clickweave.operators import reports as R
    from clickweave.sinks.catalog import ensure_tables, register_views

    folder, total, _ = staged
    tables = I.IngestTables.under(str(tmp_path / "g"))
    ensure_tables(spark, tables)
    ensure_tables(spark, tables)
    assert I.read_lakehouse(spark, tables).count() == 0
    I.backfill(spark.read.parquet(folder), tables, lambda: users(spark, GOLDEN_USERS))
    ensure_tables(spark, tables, database="shop_test")
    assert spark.table("shop_test.lakehouse").count() == total
    register_views(spark, tables)
    serving = I.read_serving_table(spark, tables)
    for name, sql in SERVING_SQL.items():
        expected = sorted(map(tuple, getattr(R, name)(serving).collect()), key=str)
        assert sorted(map(tuple, spark.sql(sql).collect()), key=str) == expected


def test_compaction_keeps_rows_and_as_of_reads(spark, staged, tmp_path):
    from clickweave.operators import maintenance as MT
    from clickweave.sinks.lakehouse import read_stored

    folder, total, root = staged
    work = str(tmp_path / "h")
    resume_ingest(spark, folder, root, work)
    live = I.IngestTables.under(work).lakehouse
    MT.compact_lakehouse(spark, live, f"{work}/compacted", rows_per_file=10, up_to_batch=1)
    merged = MT.read_compacted(spark, f"{work}/compacted", live, 1)
    cols = [c for c in merged.columns if c != "event_type"]
    before = read_stored(spark, live)
    assert sorted(map(tuple, merged.select(cols).collect()), key=str) == sorted(map(tuple, before.select(cols).collect()), key=str)
    files = MT.files_per_partition(read_stored(spark, f"{work}/compacted")).collect()
    assert all(r.file_count <= -(-r.row_count // 10) for r in files)
    for n in range(4):
        assert MT.as_of_batch(merged, n).count() == MT.as_of_batch(before, n).count()


def test_compaction_spreads_equal_rows(spark, tmp_path):
    from clickweave.operators import maintenance as MT
    from clickweave.sinks.lakehouse import read_stored

    tables = I.IngestTables.under(str(tmp_path / "t"))
    I.backfill(messages(spark, ["not json"] * 60), tables, lambda: users(spark, GOLDEN_USERS))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the small shares of this test again
    spark.conf.set(merging, "false")
    try:
        MT.compact_lakehouse(spark, tables.lakehouse, str(tmp_path / "compacted"), rows_per_file=10)
    finally:
        spark.conf.set(merging, "true")
    (part,) = MT.files_per_partition(read_stored(spark, str(tmp_path / "compacted"))).collect()
    assert part.row_count == 60 and 1 < part.file_count <= 6


def test_compaction_moves_stored_rows_once(spark, staged, tmp_path):
    from clickweave.operators import maintenance as MT
    from clickweave.sinks.lakehouse import read_stored

    folder, total, root = staged
    tables = I.IngestTables.under(str(tmp_path / "t"))
    I.backfill(spark.read.parquet(folder), tables, lambda: users(spark, GOLDEN_USERS))
    threshold = "spark.sql.autoBroadcastJoinThreshold"  # a stored table is far larger than this test's
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        counted = MT.with_file_counts(read_stored(spark, tables.lakehouse), rows_per_file=10)
        assert "BroadcastHashJoin" in counted._jdf.queryExecution().executedPlan().toString() and counted.count() == total
    finally:
        spark.conf.set(threshold, before)


def test_all_daily_batches_are_written_in_one_pass(spark, staged, tmp_path):
    folder, total, _ = staged
    topic = spark.read.parquet(folder)
    passes = {"together": 0, "apart": 0}

    def replay(name, before_batch):
        def counted(enriched, batch_id):
            passes[name] += 1

        tables = I.IngestTables.under(str(tmp_path / name))
        writer = I.BatchWriter(lambda: users(spark, GOLDEN_USERS), [I.lakehouse_sink(tables), I.serving_sink(tables), counted])
        assert len(I.ingest_by_broker_day(topic, writer, before_batch)) == 4
        stored = I.read_lakehouse(spark, tables, with_batch=True), I.read_serving_table(spark, tables, with_batch=True)
        return tables, [sorted(map(tuple, rows.drop("processed_at").collect()), key=str) for rows in stored]

    tables, together = replay("together", None)
    _, apart = replay("apart", lambda batch_id, day: None)
    assert together == apart and len(together[0]) == total
    assert passes == {"together": 1, "apart": 4}
    by_file = {}
    served = I.read_serving_table(spark, tables).select("event_time", "event_type", "user_id", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    for r in served.orderBy("f", "i").collect():
        by_file.setdefault(r.f, []).append((r.event_time, r.event_type, r.user_id))
    assert all(keys == sorted(keys) for keys in by_file.values())


def test_stream_equals_batch_for_any_file_split(spark, staged, tmp_path):
    folder, total, root = staged
    streamed = resume_ingest(spark, folder, root, str(tmp_path / "s"), max_files_per_trigger=3)
    tables = I.IngestTables.under(str(tmp_path / "bf"))
    I.backfill(spark.read.parquet(folder), tables, lambda: users(spark, GOLDEN_USERS))
    batch = I.read_lakehouse(spark, tables)
    cols = [c for c in batch.columns if c != "processed_at"]
    assert streamed.count() == batch.count() == total
    assert sorted(map(tuple, streamed.select(cols).collect()), key=str) == sorted(map(tuple, batch.select(cols).collect()), key=str)


def test_compact_serving_keeps_rows_sorted_in_fewer_files(spark, staged, tmp_path):
    from clickweave.operators import maintenance as MT
    from clickweave.sinks.serving import read_serving

    folder, _, root = staged
    work = str(tmp_path / "cs")
    resume_ingest(spark, folder, root, work)
    source = I.IngestTables.under(work).serving
    before = read_serving(spark, source)
    files_before = before.select(F.col("_metadata.file_path")).distinct().count()
    files = MT.compact_serving(spark, source, f"{work}/compacted", rows_per_file=1_000_000)
    after = read_serving(spark, f"{work}/compacted")
    assert files == 1 < files_before
    assert sorted(map(tuple, after.collect()), key=str) == sorted(map(tuple, before.collect()), key=str)
    keys = [(r.event_time, r.event_type, r.user_id) for r in after.select("event_time", "event_type", "user_id", F.col("_metadata.row_index").alias("i")).orderBy("i").collect()]
    assert keys == sorted(keys)


def test_windowed_counts_emit_closed_windows_exactly(spark, tmp_path):
    folder = str(tmp_path / "topic")
    base = dt.datetime(2026, 1, 1, 0, 0)
    first = [event_json(f"a{i}", "usr_1001", ["click", "search"][i % 2], (base + dt.timedelta(minutes=i)).strftime("%Y-%m-%dT%H:%M:%SZ")) for i in range(40)]
    second = [event_json(f"b{i}", "usr_1002", "click", (base + dt.timedelta(hours=3, minutes=i)).strftime("%Y-%m-%dT%H:%M:%SZ")) for i in range(5)]
    messages(spark, first).coalesce(1).write.mode("append").parquet(folder)
    messages(spark, second, start=dt.datetime(2026, 1, 2)).withColumn("offset", F.col("offset") + 100).coalesce(1).write.mode("append").parquet(folder)
    df, mode = ST.windowed_type_counts(topic_folder_stream(spark, folder, max_files_per_trigger=1))
    out, cp = str(tmp_path / "w"), str(tmp_path / "cp")
    ST.run_until_drained(df, mode, ST.append_versions(out), cp)
    got = {(r.window_start, r.event_type): r.events for r in ST.all_rows(spark, out).collect()}
    expected = {}
    for i in range(40):
        start = base + dt.timedelta(minutes=(i // 5) * 5)
        key = (start, ["click", "search"][i % 2])
        expected[key] = expected.get(key, 0) + 1
    # every window of the first file closed once the second file moved the watermark past it
    assert {k: v for k, v in got.items() if k[0] < base + dt.timedelta(hours=1)} == expected


def test_stream_dedup_with_and_without_a_watermark(spark, staged, tmp_path):
    folder, _, _ = staged
    for label, watermark in (("exact", None), ("bounded", "1 day")):
        df, mode = ST.stream_dedup_events(topic_folder_stream(spark, folder, max_files_per_trigger=1), watermark)
        out = str(tmp_path / label)
        ST.run_until_drained(df, mode, ST.append_versions(out), str(tmp_path / f"cp-{label}"))
        ids = [r.event_id for r in ST.all_rows(spark, out).collect()]
        assert len(ids) == len(set(ids)) == 100
