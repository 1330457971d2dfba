"""The serving table: conforming rows in (event_time, event_type, user_id) order.

Rows are range-partitioned on the sort key and sorted within each task, so
every file is sorted and the key ranges of different files do not overlap:
a time-range query reads few files and skips row groups by min/max. Streamed
batches land under ``batch_id=<n>`` with dynamic partition overwrite, which
makes a replayed batch replace its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.schemas import ENRICHED_COLUMNS, SERVING_SORT_KEY, STORED_COMPRESSION

SERVING_TYPES = {
    "is_premium": T.ByteType(),
    "event_time": T.TimestampType(),
    "processed_at": T.TimestampType(),
    "price": T.DoubleType(),
}


def serving_schema(with_batch: bool = False) -> T.StructType:
    fields = [T.StructField(c, SERVING_TYPES.get(c, T.StringType())) for c in ENRICHED_COLUMNS]
    if with_batch:
        fields.append(T.StructField("batch_id", T.LongType()))
    return T.StructType(fields)


def sorted_for_serving(rows: DataFrame, partitions: int | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """Range-partition on the sort key and sort each partition.

    Without an explicit count the range partitions start at the session's
    shuffle width and adaptive execution merges neighbouring ones up to the
    advisory partition size, so file sizes follow the data volume. ``within``
    names columns that come before the sort key, such as the batch id.
    """
    key = [*within, *SERVING_SORT_KEY]
    ranged = rows.repartitionByRange(partitions, *key) if partitions else rows.repartitionByRange(*key)
    return ranged.sortWithinPartitions(*key)


def serving_sorted_write(accepted: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write serving rows once to ``path``, sorted and range-partitioned on the sort key."""
    sorted_for_serving(accepted.select(*ENRICHED_COLUMNS), partitions).write.mode("overwrite").parquet(path, compression=STORED_COMPRESSION)


def serving_append_batch(accepted: DataFrame, path: str, batch_id: int | Column, partitions: int | None = None) -> None:
    """Write serving rows under their batch id, one for all or a column, replacing an earlier write of it."""
    rows = accepted.select(*ENRICHED_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    within = () if isinstance(batch_id, int) else ("batch_id",)
    (
        sorted_for_serving(rows, partitions, within)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path, compression=STORED_COMPRESSION)
    )


def read_serving(spark: SparkSession, path: str, with_batch: bool = False) -> DataFrame:
    df = spark.read.schema(serving_schema(with_batch=True)).parquet(path)
    return df if with_batch else df.select(*ENRICHED_COLUMNS)


def rejects_append_batch(rejected: DataFrame, path: str, batch_id: int | Column) -> None:
    """Keep rows the serving table cannot hold apart, under their batch id."""
    (
        rejected.select(*ENRICHED_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path, compression=STORED_COMPRESSION)
    )
