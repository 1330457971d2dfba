"""The derived event tables every report starts from, built from a table folder.

* ``parsed``: one row per topic message with typed event fields.
* ``enriched``: parsed events joined to users, the 18 enriched columns.
* ``serving``: enriched rows the serving table accepts, in serving types.
* ``serving(once=True)``: the same, one row per event id, from its earliest message.

All are lazy plans over the stored tables; nothing is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.timestamps import parse_event_time, utc_date
from clickweave.operators.events import (
    conform_serving,
    earliest_per_key,
    enrich_events,
    parse_events,
)
from clickweave.schemas import ENRICHED_COLUMNS
from clickweave.sources.tables import load_event_messages, load_users

MESSAGE_ORDER = ("broker_time", "partition", "offset")


def parsed(spark: SparkSession, root: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return parse_events(load_event_messages(spark, root), keep=keep)


def parsed_with_time(spark: SparkSession, root: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parsed events plus ``event_time`` typed as in enrichment."""
    return parsed(spark, root, keep).withColumn("event_time", parse_event_time("timestamp"))


def enriched(
    spark: SparkSession,
    root: str,
    *,
    processed_at: dt.datetime | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    events = parsed(spark, root, keep=carry)
    return enrich_events(events, load_users(spark, root), processed_at=processed_at, carry=carry)


def lakehouse_rows(spark: SparkSession, root: str, *, processed_at: dt.datetime | None = None) -> DataFrame:
    """What the lakehouse table holds after ingesting every message: enriched rows and event_date."""
    return enriched(spark, root, processed_at=processed_at).withColumn("event_date", utc_date("event_time"))


def serving(
    spark: SparkSession,
    root: str,
    *,
    once: bool = False,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """Serving rows; with ``once`` each event id keeps only its earliest message."""
    carry = MESSAGE_ORDER if once else ()
    accepted, _ = conform_serving(enriched(spark, root, processed_at=processed_at, carry=carry), carry=carry)
    if not once:
        return accepted
    first = earliest_per_key(accepted, "event_id", list(MESSAGE_ORDER))
    return first.select(*ENRICHED_COLUMNS)


def serving_rejects(spark: SparkSession, root: str, *, processed_at: dt.datetime | None = None) -> DataFrame:
    _, rejected = conform_serving(enriched(spark, root, processed_at=processed_at))
    return rejected


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("event_time"))

