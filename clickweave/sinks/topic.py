"""Serialising events as topic messages and publishing them.

A message has the user id as its key and the event as JSON with every field
present (explicit nulls); parsing such a message gives back the same fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.schemas import EVENT_TEXT_FIELDS


def encode_events(events: DataFrame) -> DataFrame:
    """(key, value) binary messages from parsed event fields."""
    attributes = F.struct(
        F.col("item_category").alias("item_category"),
        F.col("price").alias("price"),
        F.col("search_query").alias("search_query"),
    )
    doc = F.struct(*[F.col(c) for c in EVENT_TEXT_FIELDS], attributes.alias("attributes"))
    return events.select(
        F.encode(F.col("user_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(doc, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )


def write_messages(messages: DataFrame, fmt: str = "kafka", path: str | None = None, options: dict | None = None) -> None:
    """Publish (key, value) messages: to a Kafka topic, or as JSON lines under ``path``.

    For Kafka pass ``kafka.bootstrap.servers`` and ``topic`` in ``options``;
    the Kafka sink partitions by key, so one user's events stay in order.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        messages.select("key", "value").write.format("kafka").options(**opts).save()
        return
    messages.select(F.col("value").cast("string").alias("value")).write.mode("errorifexists").text(path)
