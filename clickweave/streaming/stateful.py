"""Stateful stream queries over the event topic, and the sinks that keep their results.

Results are kept in folders written from ``foreachBatch``:

* ``complete`` results (small state, such as one row per event type) are
  rewritten whole after each batch;
* ``update`` results are appended per batch with the batch id, and readers
  keep the newest version of each key ("merge on read"), so a restart that
  replays a batch writes the same versions again;
* ``append`` results (closed windows, alerts) are appended once.

Exact deduplication keeps one state entry per event id for the life of the
query. Passing ``dedup_watermark`` bounds that state to replays arriving
within the delay, measured in broker time, at the cost of passing later
replays through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.timestamps import parse_event_time
from clickweave.operators.events import parse_events
from clickweave.operators.reports import rounded_sum
from clickweave.schemas import PARSED_FIELDS

VERSION = "_batch"


def parsed_stream(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "broker_time")) -> DataFrame:
    """Parsed events of a message stream with their typed event time."""
    return parse_events(messages, keep=keep).withColumn("event_time", parse_event_time("timestamp"))


def deduplicated(events: DataFrame, dedup_watermark: str | None = None) -> DataFrame:
    """Each non-null event id once, from the first copy seen."""
    with_id = events.where(F.col("event_id").isNotNull())
    if dedup_watermark is None:
        return with_id.dropDuplicates(["event_id"])
    return with_id.withWatermark("broker_time", dedup_watermark).dropDuplicatesWithinWatermark(["event_id"])


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def append_versions(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(VERSION, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(path)
        )

    return write


def _versions(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """Stored rows with their batch id; the schema lets a stream without results read as an empty table."""
    reader = spark.read
    if schema:
        reader = reader.schema(T.StructType([*schema, T.StructField(VERSION, T.LongType())]))
    return reader.parquet(path)


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Newest version of each key in a folder written by ``append_versions``."""
    versions = _versions(spark, path, schema)
    values = [c for c in versions.columns if c not in keys and c != VERSION]
    newest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(VERSION)).alias("_v")
    )
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def all_rows(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    return _versions(spark, path, schema).drop(VERSION)


def run_until_drained(df: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a stream with the available-now trigger and re-raise its failure, if any."""
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Query definitions: each returns (streaming DataFrame, output mode).


def live_event_counts(messages: DataFrame):
    counts = parsed_stream(messages, keep=()).groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    return counts, "complete"


def stream_dedup_events(messages: DataFrame, dedup_watermark: str | None = None):
    events = deduplicated(parsed_stream(messages, keep=("broker_time",)), dedup_watermark)
    return events.select(*PARSED_FIELDS), "append"


def session_windows(messages: DataFrame, gap_seconds: int = 1800):
    """Per user: each event opens [t, t + gap); overlapping windows merge into one session.

    Spark merges session windows that only touch (one ends where the next
    starts), so the window is opened one microsecond shorter and the
    microsecond is added back to the reported end; two events exactly one
    gap apart then start separate sessions, as half-open windows require.
    """
    events = parsed_stream(messages, keep=()).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    shortened = f"{gap_seconds * 1_000_000 - 1} microseconds"
    sessions = events.groupBy("user_id", F.session_window("event_time", shortened).alias("s")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return (
        sessions.select(
            "user_id",
            F.col("s.start").alias("session_start"),
            (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
            "events",
        ),
        "complete",
    )


def running_spend(messages: DataFrame, dedup_watermark: str | None = None):
    events = deduplicated(parsed_stream(messages, keep=("broker_time",)), dedup_watermark)
    checkouts = events.where(F.col("user_id").isNotNull() & (F.col("event_type") == "checkout"))
    totals = checkouts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("checkouts"), rounded_sum("price").alias("total_spent")
    )
    return totals, "update"


def hourly_revenue(messages: DataFrame, dedup_watermark: str | None = None):
    events = deduplicated(parsed_stream(messages, keep=("broker_time",)), dedup_watermark)
    checkouts = events.where((F.col("event_type") == "checkout") & F.col("event_time").isNotNull())
    hourly = checkouts.groupBy(F.window("event_time", "1 hour").alias("w"), "item_category").agg(
        F.count(F.lit(1)).alias("checkouts"), rounded_sum("price").alias("revenue")
    )
    return hourly.select(F.col("w.start").alias("window_start"), "item_category", "checkouts", "revenue"), "update"


def unknown_user_alerts(messages: DataFrame, users: DataFrame):
    """Stream-static anti join: events whose user id is in no users row."""
    events = parsed_stream(messages, keep=("partition", "offset")).where(F.col("user_id").isNotNull())
    known = users.select("user_id")
    alerts = events.join(known, "user_id", "left_anti")
    return alerts.select("partition", "offset", "user_id", "event_type", "event_time"), "append"


def windowed_type_counts(messages: DataFrame, width: str = "5 minutes", watermark: str = "10 minutes"):
    """Counts per event-time window and type; the watermark closes windows and bounds state."""
    events = parsed_stream(messages, keep=()).where(F.col("event_time").isNotNull())
    counts = (
        events.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", width).alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return (
        counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "events"),
        "append",
    )


def late_event_audit(messages: DataFrame, threshold_seconds: int = 3600):
    """Per broker minute: messages more than the threshold late, and their oldest event time.

    No watermark is set, so no message is dropped; the state is one row per
    broker minute that saw a late message.
    """
    events = parsed_stream(messages, keep=("broker_time",))
    lag_us = F.unix_micros("broker_time") - F.unix_micros("event_time")
    late = events.where(lag_us > F.lit(threshold_seconds * 1_000_000))
    per_minute = (
        late.groupBy(F.window("broker_time", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("late"), F.min("event_time").alias("oldest_event_time"))
    )
    return per_minute.select(F.col("w.start").alias("minute_start"), "late", "oldest_event_time"), "update"
