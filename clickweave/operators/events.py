"""Parsing, enrichment and conformance of clickstream events.

The chain is ``parse_events -> enrich_events -> conform_serving``. Every step
keeps one row per input row (conform splits the rows in two), so a batch of
messages can be reconciled against what each table received.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.timestamps import parse_event_time
from clickweave.schemas import (
    ENRICHED_COLUMNS,
    EVENT_SCHEMA,
    EVENT_TEXT_FIELDS,
    SERVING_REQUIRED,
    USER_ATTRIBUTES,
)

# JSON reader options: a quoted "NaN" or "Infinity" is not a number.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def payload(value: Column | str = "value") -> Column:
    """The event struct read from a binary or text message value (UTF-8).

    ``from_json`` keeps the fields it read before a syntax error, so a
    truncated value would keep a prefix of its fields. The value is therefore
    first checked to be one complete JSON object; anything else gives a null struct.
    """
    c = F.col(value) if isinstance(value, str) else value
    text = c.cast("string")
    # JSON functions ignore what follows a complete value. Inside an array a second value
    # shows, and inside an object a closing bracket or loose text does.
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(text.rlike(r"^\s*\{") & single & closed, F.from_json(text, EVENT_SCHEMA, JSON_OPTIONS))


def parse_events(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed event fields of every message, one row each, bad input included.

    ``keep`` names message columns to put first; ``broker_time`` may be named
    to keep the message timestamp under that name. A value that is not one JSON
    object gives nulls in all fields; a field of the wrong type gives null in
    that field only; a JSON number in a text field gives its text.
    """
    kept = [F.col("timestamp").alias("broker_time") if k == "broker_time" else F.col(k) for k in keep]
    # The struct is produced by a one-element generator so it is computed once
    # per message: a later filter on several fields would otherwise be pushed
    # below the projection with the whole JSON parse copied into each condition.
    parsed = messages.select(F.inline(F.array(F.struct(*kept, payload("value").alias("_event")))))
    return parsed.select(
        *keep,
        *[F.col(f"_event.{name}").alias(name) for name in EVENT_TEXT_FIELDS],
        F.col("_event.attributes.item_category").alias("item_category"),
        F.col("_event.attributes.price").alias("price"),
        F.col("_event.attributes.search_query").alias("search_query"),
    )


def processed_time(processed_at: dt.datetime | None = None) -> Column:
    """The batch processing instant: the query's current time unless one is given."""
    if processed_at is None:
        return F.current_timestamp()
    return F.lit(processed_at).cast("timestamp")


def enrich_events(
    events: DataFrame,
    users: DataFrame,
    *,
    processed_at: dt.datetime | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The 18 enriched columns: event fields, user attributes and typed event time.

    A left join on the exact ``user_id`` keeps the row count; an unknown or
    null user gets null attributes. ``users.user_id`` must be unique. Spark
    broadcasts the dimension if its measured size is below the session's
    threshold; otherwise the join shuffles (adaptive execution splits a hot user).
    ``carry`` names extra event columns to keep after the 18.
    """
    # The time is typed before the join, as its text would take four times the space in a shuffle.
    timed = events.withColumn("event_time", parse_event_time(F.col("timestamp")))
    joined = timed.join(users.select("user_id", *USER_ATTRIBUTES), on="user_id", how="left")
    return joined.select(
        *[processed_time(processed_at).alias(c) if c == "processed_at" else F.col(c) for c in ENRICHED_COLUMNS],
        *carry,
    )


def serving_accepts() -> Column:
    """True for an enriched row the serving table can hold: every required column set."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SERVING_REQUIRED])


def to_serving_types(enriched: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Serving column types: the premium flag as 0/1, both instants in whole seconds."""
    conv = {
        "is_premium": F.col("is_premium").cast("tinyint"),
        "event_time": F.date_trunc("second", "event_time"),
        "processed_at": F.date_trunc("second", "processed_at"),
    }
    return enriched.select(
        *[conv[c].alias(c) if c in conv else F.col(c) for c in ENRICHED_COLUMNS],
        *carry,
    )


def conform_serving(enriched: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split enriched rows into (accepted rows in serving types, rejected rows unchanged)."""
    ok = serving_accepts()
    accepted = to_serving_types(enriched.where(ok), carry)
    rejected = enriched.where(~ok)
    return accepted, rejected


def reject_reason() -> Column:
    """Name of the first required event column that is null, or null when none is."""
    fields = [c for c in SERVING_REQUIRED if c != "processed_at"]
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])


def quarantine_bad_events(messages: DataFrame) -> DataFrame:
    """Messages the serving table cannot hold, with the first missing field as reason."""
    parsed = parse_events(messages, keep=("partition", "offset", "value"))
    with_time = parsed.withColumn("event_time", parse_event_time("timestamp"))
    return (
        with_time.select(
            "partition",
            "offset",
            reject_reason().alias("reason"),
            F.col("value").cast("string").alias("value"),
        )
        .where(F.col("reason").isNotNull())
    )


def earliest_per_key(df: DataFrame, key: str | list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the first by ``order``.

    Expressed as ``row_number() = 1`` so the optimizer can insert a partial
    per-key limit before the shuffle, which keeps replayed copies of a hot key
    from travelling.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_replayed_events(messages: DataFrame) -> DataFrame:
    """One row per non-null event id: the earliest message by broker time, partition, offset."""
    parsed = parse_events(messages, keep=("partition", "offset", "broker_time"))
    kept = earliest_per_key(
        parsed.where(F.col("event_id").isNotNull()),
        "event_id",
        ["broker_time", "partition", "offset"],
    )
    return kept.select(
        "event_id",
        "partition",
        "offset",
        "broker_time",
        "user_id",
        "session_id",
        "event_type",
        parse_event_time("timestamp").alias("event_time"),
        "price",
    )
