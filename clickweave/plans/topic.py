"""Topic jobs: serialising events as messages and synthesizing events at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.events import parse_events, payload
from clickweave.operators.synth import synthesize_events as synthesize
from clickweave.plans import serving as S
from clickweave.session import new_work_dir
from clickweave.sinks.topic import encode_events as encode
from clickweave.sinks.topic import write_messages
from clickweave.sources.tables import load_event_messages, load_users


def encode_events(spark: SparkSession, root: str, publish_to: str | None = None) -> DataFrame:
    """Every parsed event as a (key, value) topic message, published as records to a folder.

    The values are written as JSON lines under ``publish_to`` or a fresh folder
    and read back with the user id as key.
    """
    folder = publish_to or f"{new_work_dir(spark, 'encoded-topic')}/messages"
    write_messages(encode(S.parsed(spark, root, keep=())), "text", folder)
    value = F.col("value").cast("binary")
    return spark.read.schema("value string").text(folder).select(payload(value)["user_id"].cast("binary").alias("key"), value.alias("value"))


def synthesize_events(
    spark: SparkSession,
    root: str,
    n: int | None = None,
    seed: int = 42,
    start: dt.datetime = dt.datetime(2026, 3, 2),
    interval_seconds: float = 0.2,
    publish_to: str | None = None,
) -> DataFrame:
    """Synthetic events over the stored users; by default as many as the stored topic holds.

    With ``publish_to`` the events are also written there as JSON-lines messages.
    """
    if n is None:
        n = load_event_messages(spark, root).count()
    events = synthesize(spark, load_users(spark, root), n, seed, start, interval_seconds)
    if publish_to is not None:
        write_messages(encode(events), fmt="text", path=publish_to)
    return events


def publish_synthetic_events(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Synthesize as many events as the stored topic holds, publish them as JSON-lines messages
    into a fresh folder, and parse the published lines back into event fields."""
    folder = f"{new_work_dir(spark, 'synthetic-topic')}/messages"
    synthesize_events(spark, root, seed=seed, publish_to=folder)
    lines = spark.read.text(folder).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("bigint"))
    return parse_events(lines, keep=())
