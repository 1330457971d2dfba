"""Readers for the stored source tables of a table folder.

A table folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Readers only declare the scan: column pruning and filter pushdown happen when
a job selects and filters on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the session has cores.

    Parsing messages is CPU-bound, and a topic stored in a few large row
    groups would otherwise be parsed by a few tasks. A large table already
    yields many more scan tasks than cores and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def load_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored topic records: key, value, topic, partition, offset, timestamp, timestampType."""
    return spread_small_scan(load_table(spark, root, "event_messages"))


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension; ``user_id`` is its primary key."""
    return load_table(spark, root, "users")


def load_user_signups(spark: SparkSession, root: str) -> DataFrame:
    """Staged requests to add users."""
    return load_table(spark, root, "user_signups")


def load_metric_samples(spark: SparkSession, root: str) -> DataFrame:
    """Container metric samples: metric, labels, ts, value."""
    return load_table(spark, root, "metric_samples")
