"""Stream jobs over the stored topic of a table folder.

Each job runs its stream with the available-now trigger into a fresh folder
under the checkpoint root and returns the result folder read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import new_work_dir
from clickweave.sources.stream import stored_topic_stream
from clickweave.sources.tables import load_users
from clickweave.streaming import funnel as FN
from clickweave.streaming import search_links as SL
from clickweave.streaming import stateful as ST


def _run(spark: SparkSession, name: str, definition, keys: list[str] | None = None) -> DataFrame:
    df, mode = definition
    work = new_work_dir(spark, name)
    out = f"{work}/out"
    if mode == "complete":
        ST.run_until_drained(df, mode, ST.overwrite_each_batch(out), f"{work}/checkpoint")
        return spark.read.schema(df.schema).parquet(out)
    ST.run_until_drained(df, mode, ST.append_versions(out), f"{work}/checkpoint")
    if mode == "update":
        return ST.latest_versions(spark, out, keys or [], df.schema)
    return ST.all_rows(spark, out, df.schema)


def live_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of messages per event type, kept by a complete-mode stream."""
    return _run(spark, "live-counts", ST.live_event_counts(stored_topic_stream(spark, root)))


def stream_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """The stream with replayed messages removed: each event id once."""
    return _run(spark, "stream-dedup", ST.stream_dedup_events(stored_topic_stream(spark, root)))


def streaming_session_windows(spark: SparkSession, root: str) -> DataFrame:
    """Session windows per user on the stream (30 minutes without events ends one)."""
    return _run(spark, "session-windows", ST.session_windows(stored_topic_stream(spark, root)))


def streaming_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running checkout count and spend per user, updated per batch and merged on read."""
    return _run(spark, "running-spend", ST.running_spend(stored_topic_stream(spark, root)), ["user_id"])


def stream_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Checkout revenue per event-time hour and category on the stream, late events included."""
    definition = ST.hourly_revenue(stored_topic_stream(spark, root))
    return _run(spark, "hourly-revenue", definition, ["window_start", "item_category"])


def stream_unknown_user_alerts(spark: SparkSession, root: str) -> DataFrame:
    """An alert row per streamed event whose user id is not in the user table."""
    definition = ST.unknown_user_alerts(stored_topic_stream(spark, root), load_users(spark, root))
    return _run(spark, "unknown-user-alerts", definition)


def windowed_type_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Counts per five-minute event-time window and type, closed by a watermark."""
    return _run(spark, "windowed-counts", ST.windowed_type_counts(stored_topic_stream(spark, root)))


def stream_late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per broker minute on the stream: events more than an hour late and the oldest of them."""
    return _run(spark, "late-audit", ST.late_event_audit(stored_topic_stream(spark, root)), ["minute_start"])


def stream_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The default conversion funnel, kept current on the stream by following every user's progress."""
    work = new_work_dir(spark, "stream-funnel")
    progress = FN.funnel_progress(stored_topic_stream(spark, root))
    ST.run_until_drained(progress, "update", FN.keep_funnel(f"{work}/out"), f"{work}/checkpoint")
    return FN.current_funnel(spark, f"{work}/out")


def stream_search_to_cart(spark: SparkSession, root: str) -> DataFrame:
    """Each cart addition on the stream with the search of the last half hour that led to it."""
    work = new_work_dir(spark, "search-to-cart")
    SL.follow_searches(stored_topic_stream(spark, root), work)
    return SL.search_to_cart(spark, work)
