"""What the sorted layout of a Parquet table saves a scan for a time range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(instant: dt.datetime) -> int:
    """Microseconds since 1970; an instant without a zone is UTC."""
    instant = instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
    return (instant - _EPOCH) // dt.timedelta(microseconds=1)


def row_group_ranges(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Per row group of the table's files: file, number of rows, and smallest and largest instant of a column.

    Tasks read the files' footers only. ``lowest`` and ``highest`` are in
    microseconds, and null where the footer does not state them.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path).select("path")

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                store, inner = fs.FileSystem.from_uri(name)
                with store.open_input_file(inner) as source:
                    stored = pq.ParquetFile(source)
                    at = stored.schema_arrow.names.index(column)
                    groups = [stored.metadata.row_group(i) for i in range(stored.metadata.num_row_groups)]
                ranges = [group.column(at).statistics for group in groups]
                lowest, highest = ([micros(getattr(s, end)) if s is not None and s.has_min_max else None for s in ranges] for end in ("min", "max"))
                columns = [pa.array([name] * len(groups), pa.string()), pa.array([g.num_rows for g in groups], pa.int64()), pa.array(lowest, pa.int64()), pa.array(highest, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["file", "rows", "lowest", "highest"])

    return files.mapInArrow(footers, "file string, rows bigint, lowest bigint, highest bigint")


def time_range_scan(spark: SparkSession, rows: DataFrame, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Count the rows of a stored table with start <= event_time < end, and what the scan need not read.

    One row: the range, ``row_count``, and the table's files and row groups with
    how many of them are skipped, because their smallest and largest event time
    rule the range out. A file without rows counts as a file, and is not skipped.
    """
    first, last = (F.timestamp_micros(F.lit(micros(t))) for t in (start, end))
    counted = rows.where((F.col("event_time") >= first) & (F.col("event_time") < last)).agg(F.count(F.lit(1)).alias("row_count"))
    outside = F.coalesce((F.col("highest") < micros(start)) | (F.col("lowest") >= micros(end)), F.lit(False))
    per_file = row_group_ranges(spark, path, "event_time").groupBy("file").agg(F.count(F.lit(1)).alias("groups"), F.count_if(outside).alias("skipped"))
    layout = per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("groups") == F.col("skipped")).alias("files_skipped"),
        F.coalesce(F.sum("groups"), F.lit(0)).alias("row_groups"),
        F.coalesce(F.sum("skipped"), F.lit(0)).alias("row_groups_skipped"),
    )
    return counted.crossJoin(layout).select(first.alias("range_start"), last.alias("range_end"), "row_count", "files", "files_skipped", "row_groups", "row_groups_skipped")
