"""Appending enriched events to a catalog table that users query by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.timestamps import utc_date
from clickweave.schemas import ENRICHED_COLUMNS
from clickweave.sinks.lakehouse import enriched_schema

# Partition columns. A folder's name cannot tell an empty text from a missing one, so the exact type stays a data column.
DAY, TYPE = "event_day", "event_kind"


def ensure_events_table(spark: SparkSession, database: str, table: str) -> str:
    """Create the database and the table if missing; returns the table's full name. An existing table keeps its rows."""
    name = f"{database}.{table}"
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in enriched_schema())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {DAY} date, {TYPE} string) USING parquet PARTITIONED BY ({DAY}, {TYPE})")
    return name


def append_to_table(enriched: DataFrame, name: str) -> None:
    """Append enriched rows to a catalog table, stored by event day and type.

    Tasks write out of readers' sight. Their files move into the table when all
    tasks have succeeded, and the catalog learns of new partitions with them, so
    an append that fails adds no visible row. An append that is repeated after it
    succeeded adds its rows again.
    """
    rows = enriched.select(*ENRICHED_COLUMNS, utc_date("event_time").alias(DAY), F.col("event_type").alias(TYPE))
    # Version 2 of the committer would move a task's files as soon as that task ends.
    rows.hint("rebalance", DAY, TYPE).write.option("mapreduce.fileoutputcommitter.algorithm.version", "1").insertInto(name)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """The table's 18 enriched columns; filters on event day and kind also work through ``spark.table``."""
    return spark.table(name).select(*ENRICHED_COLUMNS)
