"""Storage layout: sorted serving files with disjoint key ranges, and pruned lakehouse range scans."""

import contextlib
import datetime as dt
import io
import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickweave.operators.events import conform_serving, enrich_events, parse_events
from clickweave.plans import serving as S
from clickweave.plans.tables import scan_lakehouse
from clickweave.sinks.lakehouse import lakehouse_append
from clickweave.sinks.serving import read_serving, rejects_append_batch, serving_append_batch, serving_sorted_write
from clickweave.schemas import SERVING_SORT_KEY
from tests.builders import GOLDEN_USERS, event_json, golden_messages, messages, users


def test_serving_files_are_sorted_and_disjoint(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    path = str(tmp_path / "serving")
    serving_sorted_write(S.serving(spark, root), path, partitions=4)
    back = read_serving(spark, path).select(
        *SERVING_SORT_KEY, F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i")
    )
    rows = back.collect()
    assert len(rows) == S.serving(spark, root).count()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append((r.i, (r.event_time, r.event_type, r.user_id)))
    ranges = []
    for f, items in by_file.items():
        keys = [k for _, k in sorted(items)]
        assert keys == sorted(keys), f
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo
    # Without the range of each row group, a scan for a time range could skip nothing.
    for file in Path(path).glob("*.parquet"):
        stored = pq.ParquetFile(file)
        at = stored.schema_arrow.names.index("event_time")
        assert all(stored.metadata.row_group(i).column(at).statistics.has_min_max for i in range(stored.num_row_groups))


def test_lakehouse_range_scan_prunes_day_partitions(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    path = str(tmp_path / "lake")
    lakehouse_append(S.enriched(spark, root), path, 0)
    start, end = dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 6, 12)
    scan = scan_lakehouse(spark, path, start, end)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        scan.explain(mode="formatted")
    filters = [line for line in out.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert filters and "event_date" in filters[0] and "2026-03-05" in filters[0]
    expected = S.enriched(spark, root).where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))).count()
    assert scan.count() == expected
    assert scan_lakehouse(spark, path).count() == S.enriched(spark, root).count()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_enrichment_broadcasts_a_small_dimension(spark, data_dir):
    plan = _plan(S.enriched(spark, str(data_dir / "sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_core_reports_run_without_python(spark, data_dir):
    from clickweave.plans.catalog import JOBS

    root = str(data_dir / "sf0.001")
    for name in ["event_type_summary", "country_device_activity", "premium_user_spend", "daily_active_users",
                 "session_summary", "dedup_replayed_events", "late_event_report", "referrer_domain_breakdown"]:
        plan = _plan(JOBS[name](spark, root))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name
    assert "ArrowEvalPython" in _plan(JOBS["search_term_counts"](spark, root))


def test_event_tables_store_random_ids_compactly(spark, tmp_path):
    # Made-up events, each with a random id; every other one lacks a user and is rejected.
    draw = random.Random(7)
    values = [event_json(str(uuid.UUID(int=draw.getrandbits(128))), None if i % 2 else "u1", "page_view", "2026-03-02T10:00:00Z") for i in range(4000)]
    enriched = enrich_events(parse_events(messages(spark, values), keep=()), users(spark, GOLDEN_USERS))
    accepted, rejected = conform_serving(enriched)
    lakehouse_append(enriched, str(tmp_path / "lakehouse"))
    serving_append_batch(accepted, str(tmp_path / "serving"), 0)
    rejects_append_batch(rejected, str(tmp_path / "rejects"), 0)
    for table, rows in (("lakehouse", 4000), ("serving", 2000), ("rejects", 2000)):
        groups = [g for f in (tmp_path / table).rglob("*.parquet") for m in [pq.ParquetFile(f).metadata] for g in map(m.row_group, range(m.num_row_groups))]
        ids = [c for g in groups for c in map(g.column, range(g.num_columns)) if c.path_in_schema == "event_id"]
        assert sum(c.num_values for c in ids) == rows
        # An id's text has 36 characters and 16 random bytes.
        assert sum(c.total_compressed_size for c in ids) < 28 * rows


def test_the_user_join_moves_typed_times_instead_of_their_text(spark):
    enriched = enrich_events(parse_events(golden_messages(spark), keep=()), users(spark, GOLDEN_USERS))
    plan = enriched._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("AS event_time#")
