"""Ingestion and table jobs over a table folder.

Each job writes into a fresh folder under the session's checkpoint root (the
shared ``spark.checkpoint.dir``), then returns what it stored, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.timestamps import utc_date
from clickweave.operators import dimension as D
from clickweave.operators import maintenance as MT
from clickweave.operators import erasure as X
from clickweave.operators import revision as R
from clickweave.operators import running_reports as RR
from clickweave.operators.events import conform_serving, enrich_events, parse_events, quarantine_bad_events
from clickweave.operators.layout import time_range_scan
from clickweave.plans import serving as S
from clickweave.plans.dimension import insert_missing_users
from clickweave.schemas import ENRICHED_COLUMNS, USER_COLUMNS
from clickweave.session import new_work_dir
from clickweave.sinks.lakehouse import from_stored, lakehouse_append as append_batch, read_stored
from clickweave.sinks.named import append_to_table, ensure_events_table, read_named
from clickweave.sinks.serving import read_serving, serving_sorted_write as write_sorted
from clickweave.sinks.versions import publish_first_version
from clickweave.sources.stream import json_lines_stream, stored_topic_stream, topic_folder_stream
from clickweave.sources.tables import load_table, load_user_signups, load_users
from clickweave.streaming import ingest as I


def _tables(spark: SparkSession, name: str) -> tuple[str, I.IngestTables]:
    work = new_work_dir(spark, name)
    return work, I.IngestTables.under(work)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    """The stored topic as it is; each batch spreads its own messages before it parses them."""
    return load_table(spark, root, "event_messages")


def _users(spark: SparkSession, root: str):
    return lambda: load_users(spark, root)


def backfill_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole stored topic in one bounded batch; returns the lakehouse rows."""
    _, tables = _tables(spark, "backfill")
    I.backfill(_messages(spark, root), tables, _users(spark, root))
    return I.read_lakehouse(spark, tables)


def ingest_stored_topic(spark: SparkSession, root: str, name: str) -> I.IngestTables:
    """Stream the whole stored topic into fresh tables."""
    work, tables = _tables(spark, name)
    I.run_ingest_stream(spark, stored_topic_stream(spark, root), tables, f"{work}/checkpoint", _users(spark, root))
    return tables


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored topic through the ingestion batch function; returns the lakehouse rows."""
    return I.read_lakehouse(spark, ingest_stored_topic(spark, root, "stream-ingest"))


def stream_dual_sink(spark: SparkSession, root: str) -> DataFrame:
    """Rows each sink holds after streaming the whole topic."""
    tables = ingest_stored_topic(spark, root, "dual-sink")
    lake = I.read_lakehouse(spark, tables).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("lakehouse").alias("sink"), "row_count"
    )
    serving = I.read_serving_table(spark, tables).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("serving").alias("sink"), "row_count"
    )
    return lake.unionByName(serving)


def lakehouse_append(spark: SparkSession, root: str) -> DataFrame:
    """Append every enriched message to an empty lakehouse; rows per stored partition."""
    work = new_work_dir(spark, "lakehouse-append")
    append_batch(S.enriched(spark, root), f"{work}/lakehouse", 0)
    stored = from_stored(read_stored(spark, f"{work}/lakehouse"))
    return stored.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("row_count"))


def serving_sorted_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the serving rows sorted by (event_time, event_type, user_id); read them back."""
    work = new_work_dir(spark, "serving-sorted")
    write_sorted(S.serving(spark, root), f"{work}/serving")
    return read_serving(spark, f"{work}/serving")


def serving_time_range_scan(
    spark: SparkSession, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Rows of a time range in the sorted serving table, and the files and row groups that the scan can skip.

    Without a range, it is the UTC day of the table's latest event.
    """
    path = f"{new_work_dir(spark, 'serving-range')}/serving"
    write_sorted(S.serving(spark, root), path)
    rows = read_serving(spark, path)
    if start is None or end is None:
        latest = rows.agg(F.unix_micros(F.date_trunc("day", F.max("event_time")))).first()[0] or 0
        day = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)
        start, end = start or day, end or day + dt.timedelta(days=1)
    return time_range_scan(spark, rows, path, start, end)


def catalog_append(spark: SparkSession, root: str, database: str = "clickweave") -> DataFrame:
    """Append the topic to a new catalog table, one broker day at a time, and read the table by its name."""
    name = ensure_events_table(spark, database, f"events_{uuid.uuid4().hex[:12]}")
    messages = _messages(spark, root)
    for day in I.broker_days(messages):
        batch = parse_events(messages.where(I.broker_day_filter(day)), keep=())
        append_to_table(enrich_events(batch, load_users(spark, root)), name)
    return read_named(spark, name)


def revise_late_signups(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic, apply all sign-ups, and fill in stored events of the users they add; lakehouse rows back.

    Both tables are read through catalog views, which move to the revised rows at once.
    """
    tables = ingest_stored_topic(spark, root, "late-signups")
    users = insert_missing_users(spark, root)
    run = uuid.uuid4().hex[:12]
    lakehouse, serving = f"lakehouse_{run}", f"serving_{run}"
    publish_first_version(spark, lakehouse, tables.lakehouse, R.LAKEHOUSE_DDL)
    publish_first_version(spark, serving, tables.serving, R.SERVING_DDL)
    R.revise_lakehouse(spark, lakehouse, users, f"{tables.lakehouse}-revised")
    R.revise_serving(spark, serving, users, f"{tables.serving}-revised")
    return from_stored(spark.table(lakehouse))


def incremental_reports(spark: SparkSession, root: str) -> DataFrame:
    """Keep the per-type summary and the hourly series current, one broker day per batch; all touched rows per batch."""
    path = f"{new_work_dir(spark, 'running-reports')}/reports"
    messages = _messages(spark, root)
    days = I.broker_days(messages)
    for day in days:
        batch = parse_events(messages.where(I.broker_day_filter(day)), keep=())
        accepted, _ = conform_serving(enrich_events(batch, load_users(spark, root)))
        RR.update_reports(accepted, path, (day - days[0]).days)
    return RR.read_reports(spark, path)


def erase_user_data(spark: SparkSession, root: str, users: tuple[str, ...] = ("usr_100",)) -> DataFrame:
    """Erase the given users' events from a stored lakehouse, serving table and quarantine; rows of each before and after."""
    tables = ingest_stored_topic(spark, root, "erase")
    messages = _messages(spark, root)
    quarantine = f"{tables.rejects}-messages"
    quarantine_bad_events(messages).write.parquet(quarantine)

    def sizes() -> dict[str, int]:
        rows = {"lakehouse": read_stored(spark, tables.lakehouse), "serving": read_serving(spark, tables.serving)}
        rows["quarantine"] = spark.read.schema(X.QUARANTINE_DDL).parquet(quarantine)
        return {name: table.count() for name, table in rows.items()}

    before, ids = sizes(), list(users)
    erased = {
        "lakehouse": X.erase_from_lakehouse(spark, tables.lakehouse, ids),
        "serving": X.erase_from_serving(spark, tables.serving, ids),
        "quarantine": X.erase_from_quarantine(spark, quarantine, messages, ids),
    }
    # Rejected rows are copies of lakehouse rows that the serving table could not hold.
    X.erase_from_rejects(spark, tables.rejects, ids)
    after = sizes()
    report = [(name, before[name], erased[name], after[name]) for name in before]
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")


def lakehouse_scan(
    spark: SparkSession,
    root: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Backfill a lakehouse, then read it by location, limited to start <= event_time < end."""
    _, tables = _tables(spark, "lakehouse-scan")
    I.backfill(_messages(spark, root), tables, _users(spark, root))
    return scan_lakehouse(spark, tables.lakehouse, start, end)


def scan_lakehouse(
    spark: SparkSession, path: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Read a lakehouse folder; a range also prunes to the day partitions it can touch."""
    stored = read_stored(spark, path)
    if start is not None:
        lit = F.lit(start).cast("timestamp")
        stored = stored.where((F.col("event_date") >= utc_date(lit)) & (F.col("event_time") >= lit))
    if end is not None:
        lit = F.lit(end).cast("timestamp")
        stored = stored.where((F.col("event_date") <= utc_date(lit)) & (F.col("event_time") < lit))
    return from_stored(stored)


def _ingest_daily(spark: SparkSession, root: str, name: str, extra_from: int | None = None):
    """Replay the topic into fresh tables, one batch per broker day."""
    _, tables = _tables(spark, name)
    messages = _messages(spark, root)
    plain = I.BatchWriter(_users(spark, root), [I.lakehouse_sink(tables), I.serving_sink(tables)])
    if extra_from is None:
        I.ingest_by_broker_day(messages, plain)
        return tables
    wide = I.BatchWriter(
        _users(spark, root), [I.lakehouse_sink(tables, ("user_agent",)), I.serving_sink(tables)], extra=("user_agent",)
    )
    numbered = I.with_day_batches(messages, I.broker_days(messages))
    plain.write_batches(numbered.where(F.col(I.BATCH_COLUMN) < extra_from))
    wide.write_batches(numbered.where(F.col(I.BATCH_COLUMN) >= extra_from))
    return tables


def compact_serving(spark: SparkSession, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Compact a serving table left by a day-by-day replay; readers switch to the new folder."""
    tables = _ingest_daily(spark, root, "compact-serving")
    view = f"serving_{uuid.uuid4().hex[:12]}"
    MT.publish_table(spark, view, tables.serving, ENRICHED_COLUMNS)
    target = f"{tables.serving}-compacted"
    MT.compact_serving(spark, tables.serving, target, rows_per_file)
    MT.publish_table(spark, view, target, ENRICHED_COLUMNS)
    return spark.table(view)


def compact_lakehouse(spark: SparkSession, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Compact a lakehouse left by a day-by-day replay; rows and files per partition afterwards."""
    tables = _ingest_daily(spark, root, "compact-lakehouse")
    target = f"{tables.lakehouse}-compacted"
    MT.compact_lakehouse(spark, tables.lakehouse, target, rows_per_file)
    return MT.files_per_partition(read_stored(spark, target))


def lakehouse_as_of(spark: SparkSession, root: str, batch_id: int = 6) -> DataFrame:
    """The lakehouse as it stood after ``batch_id`` of a day-by-day replay."""
    tables = _ingest_daily(spark, root, "as-of")
    rows = from_stored(MT.as_of_batch(read_stored(spark, tables.lakehouse), batch_id), with_batch=True)
    return rows.select("batch_id", "event_id", "user_id", "event_type", "event_time", "price", "country", "event_date")


def lakehouse_schema_evolution(spark: SparkSession, root: str, first_wide_batch: int = 7) -> DataFrame:
    """Batches from ``first_wide_batch`` on store user_agent too; old rows read it as null."""
    tables = _ingest_daily(spark, root, "schema-evolution", extra_from=first_wide_batch)
    stored = read_stored(spark, tables.lakehouse, extra=[T.StructField("user_agent", T.StringType())], merge_schema=True)
    rows = from_stored(stored, extra=("user_agent",), with_batch=True)
    return rows.select("batch_id", "event_id", "user_id", "event_type", "event_time", "user_agent")


def stream_dimension_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic one broker day per batch while sign-ups are applied between batches."""
    work = new_work_dir(spark, "dimension-refresh")
    dim_path, out_path = f"{work}/users", f"{work}/enriched"
    load_users(spark, root).select(*USER_COLUMNS).write.parquet(dim_path)
    signups = load_user_signups(spark, root)

    def apply_signups(batch_id: int, day: dt.date) -> None:
        day_start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        arrived = signups.where(F.col("submitted_at") < F.lit(day_start).cast("timestamp"))
        current = spark.read.parquet(dim_path)
        D.signups_to_insert(current, arrived).write.mode("append").parquet(dim_path)

    def sink(enriched: DataFrame, batch_id: int) -> None:
        rows = enriched.select(
            "partition", "offset", F.lit(batch_id).cast("bigint").alias("batch_id"),
            "user_id", "username", "country", "device_type", "is_premium",
        )
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path)

    writer = I.BatchWriter(lambda: spark.read.parquet(dim_path), [sink], keep=("partition", "offset"))
    days = I.ingest_by_broker_day(_messages(spark, root), writer, apply_signups)
    day_of = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "batch_id bigint, batch_date date")
    out = spark.read.parquet(out_path).join(F.broadcast(day_of), "batch_id")
    return out.select("partition", "offset", "batch_date", "user_id", "username", "country", "device_type", "is_premium")


def resume_ingest(
    spark: SparkSession,
    topic_folder: str,
    users_root: str,
    work: str,
    max_files_per_trigger: int = 1,
    sinks: list[I.Sink] | None = None,
) -> DataFrame:
    """Stream what is new in a folder of topic files into the tables under ``work``; lakehouse rows back.

    A run that fails raises. Running it again on the same ``work`` resumes from
    the checkpoint there, and the batch that failed replaces its own rows.
    """
    tables = I.IngestTables.under(work)
    stream = topic_folder_stream(spark, topic_folder, max_files_per_trigger)
    I.run_ingest_stream(spark, stream, tables, f"{work}/checkpoint", _users(spark, users_root), sinks=sinks)
    return I.read_lakehouse(spark, tables)


def file_source_ingest(spark: SparkSession, folder: str, users_root: str, work: str) -> DataFrame:
    """Ingest the JSON-lines files of ``folder`` that are new since the last run; lakehouse rows back."""
    tables = I.IngestTables.under(work)
    stream = json_lines_stream(spark, folder)
    I.run_ingest_stream(spark, stream, tables, f"{work}/checkpoint", _users(spark, users_root))
    return I.read_lakehouse(spark, tables)
