"""Creating the ingestion tables when missing, and naming them in the session catalog.

The tables are folders of Parquet files; catalog entries and views let users
query them with ``spark.sql`` under stable names (for example the serving
reports written as SQL).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from clickweave.sinks.lakehouse import enriched_schema, from_stored, read_stored, stored_schema
from clickweave.sinks.serving import read_serving, serving_schema


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).select("path").take(1)
        return True
    except Exception as err:  # only a missing folder counts as absent
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def layouts(tables) -> dict[str, tuple[str, T.StructType, list[str]]]:
    return {
        "lakehouse": (tables.lakehouse, stored_schema(), ["event_date", "event_type", "batch_id"]),
        "serving": (tables.serving, serving_schema(with_batch=True), ["batch_id"]),
        "rejects": (tables.rejects, enriched_schema(with_batch=True), ["batch_id"]),
    }


def ensure_tables(spark: SparkSession, tables, database: str | None = None) -> None:
    """Create the lakehouse, serving and reject folders if missing; safe to repeat.

    With ``database`` the folders are also registered as external catalog
    tables with their schema and partition columns, and partitions already on
    storage are recovered.
    """
    for _, (path, schema, parts) in layouts(tables).items():
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(path)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name, (path, schema, parts) in layouts(tables).items():
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{name} ({_ddl(schema)}) USING parquet "
                f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'"
            )
            spark.catalog.recoverPartitions(f"{database}.{name}")


def register_views(spark: SparkSession, tables, prefix: str = "") -> None:
    """Temporary views ``serving`` and ``lakehouse`` over the ingestion folders, in enriched form."""
    read_serving(spark, tables.serving).createOrReplaceTempView(f"{prefix}serving")
    from_stored(read_stored(spark, tables.lakehouse)).createOrReplaceTempView(f"{prefix}lakehouse")
