"""Event pipeline jobs: parsing, enrichment, conformance, quarantine and replay removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import events as E
from clickweave.plans import serving as S
from clickweave.session import new_work_dir
from clickweave.sources.tables import load_event_messages


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed event fields of every stored message, bad input included."""
    return S.parsed(spark, root)


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed event with its user's attributes and typed event time (18 columns)."""
    return S.enriched(spark, root)


def conform_serving(spark: SparkSession, root: str) -> DataFrame:
    """The accepted serving rows; ``serving_rejects`` returns the other half."""
    return S.serving(spark, root)


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the messages the serving table cannot hold to a quarantine table; read it back."""
    path = f"{new_work_dir(spark, 'quarantine')}/quarantine"
    E.quarantine_bad_events(load_event_messages(spark, root)).write.parquet(path)
    return spark.read.schema("partition int, offset bigint, reason string, value string").parquet(path)


def dedup_replayed_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id, from its earliest message."""
    return E.dedup_replayed_events(load_event_messages(spark, root))
