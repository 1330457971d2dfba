"""Table maintenance: compaction, reading as of a batch, and publishing a table location.

Compaction always writes to a new folder; readers move to it only when the
rewrite has succeeded, by replacing the catalog view that names the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.schemas import ENRICHED_COLUMNS, STORED_COMPRESSION
from clickweave.sinks.lakehouse import TYPE_TEXT, read_stored
from clickweave.sinks.serving import read_serving, sorted_for_serving


def publish_table(spark: SparkSession, name: str, path: str, columns: list[str] | None = None) -> None:
    """Point the catalog view ``name`` at the Parquet folder ``path`` (one atomic catalog update)."""
    cols = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM parquet.`{path}`")


def compact_serving(spark: SparkSession, source: str, target: str, rows_per_file: int = 1_000_000) -> int:
    """Rewrite the serving folder ``source`` into few sorted files at ``target``; returns the file count.

    Rows are range-partitioned on the sort key into ceil(rows / rows_per_file)
    tasks and sorted in each, so files are sorted with disjoint key ranges.
    Nothing is merged: the same multiset of rows is written.
    """
    rows = read_serving(spark, source)
    n = max(1, math.ceil(rows.count() / rows_per_file))
    sorted_for_serving(rows.select(*ENRICHED_COLUMNS), n).write.mode("errorifexists").parquet(target, compression=STORED_COMPRESSION)
    return n


def compact_lakehouse(
    spark: SparkSession, source: str, target: str, rows_per_file: int = 1_000_000, up_to_batch: int | None = None
) -> None:
    """Rewrite the lakehouse into at most ceil(rows / rows_per_file) files per (day, type) partition.

    ``batch_id`` becomes a data column, so as-of reads still work. Each
    partition's rows are spread over that many hash buckets, so a dominant
    partition is written by several tasks rather than one. With
    ``up_to_batch`` only committed batches up to that id are compacted, while
    ingestion keeps appending later ones to ``source``.
    """
    stored = read_stored(spark, source)
    if up_to_batch is not None:
        stored = as_of_batch(stored, up_to_batch)
    # A row's place in the stored files tells equal rows apart, such as a batch's unreadable messages.
    placed = stored.withColumn("_place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    salt = F.pmod(F.col("_place"), F.col("_files"))
    spread = with_file_counts(placed, rows_per_file).withColumn("_salt", salt).repartition("event_date", "event_type", "_salt").drop("_salt", "_files", "_place")
    spread.write.mode("errorifexists").partitionBy("event_date", "event_type").parquet(target, compression=STORED_COMPRESSION)


def with_file_counts(stored: DataFrame, rows_per_file: int) -> DataFrame:
    """Stored rows with ``_files``, the number of files that their (day, type) partition needs.

    There is one count per partition, so the counts go to every task and the rows stay where they are.
    """
    files = F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)), F.lit(1)).alias("_files")
    sizes = stored.groupBy(F.col("event_date").alias("_d"), F.col(TYPE_TEXT).alias("_t")).agg(files)
    same = stored["event_date"].eqNullSafe(sizes["_d"]) & stored[TYPE_TEXT].eqNullSafe(sizes["_t"])
    return stored.join(F.broadcast(sizes), same).drop("_d", "_t")


def as_of_batch(stored: DataFrame, batch_id: int) -> DataFrame:
    """Rows stored by batches 0 to ``batch_id`` (the table is append-only by batch)."""
    return stored.where(F.col("batch_id") <= F.lit(batch_id))


def files_per_partition(stored: DataFrame) -> DataFrame:
    """Rows and files per (event_date, event_type) partition of a stored lakehouse folder."""
    return stored.groupBy("event_date", F.col(TYPE_TEXT).alias("event_type")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col("_metadata.file_path")).alias("file_count"),
    )


def read_compacted(spark: SparkSession, compacted: str, live: str, up_to_batch: int) -> DataFrame:
    """The lakehouse after compaction: batches up to ``up_to_batch`` from the compacted folder,
    later ones from the live folder, in stored form."""
    old = as_of_batch(read_stored(spark, compacted), up_to_batch)
    new = read_stored(spark, live).where(F.col("batch_id") > F.lit(up_to_batch))
    return old.unionByName(new)
