"""The lakehouse table: every enriched event, stored by event day, event type and batch.

Layout under the table folder::

    event_date=<UTC day>/event_type=<type>/batch_id=<n>/part-*.parquet

``batch_id`` is the last partition level and batches are written with
dynamic partition overwrite, so writing a batch again replaces exactly the
files of that batch and no others: a replayed micro-batch cannot double rows.
A directory cannot hold an empty string (it reads back as null), so the exact
event type text is also stored in the data column ``event_type_text``; readers
return that text as ``event_type``. Directory values are used for pruning only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.timestamps import utc_date
from clickweave.schemas import ENRICHED_COLUMNS, STORED_COMPRESSION

TYPE_TEXT = "event_type_text"
PARTITION_COLUMNS = ["event_date", "event_type", "batch_id"]

_ENRICHED_TYPES = {
    "is_premium": T.BooleanType(),
    "event_time": T.TimestampType(),
    "processed_at": T.TimestampType(),
    "price": T.DoubleType(),
}


def stored_schema(extra: list[T.StructField] | None = None) -> T.StructType:
    """Schema of the stored table, partition columns included (no type inference on read)."""
    data = [
        T.StructField(TYPE_TEXT if c == "event_type" else c, _ENRICHED_TYPES.get(c, T.StringType()))
        for c in ENRICHED_COLUMNS
    ]
    parts = [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
    return T.StructType(data + (extra or []) + parts)


def enriched_schema(with_batch: bool = False) -> T.StructType:
    """Schema of enriched rows (the 18 columns), optionally with the batch id."""
    fields = [T.StructField(c, _ENRICHED_TYPES.get(c, T.StringType())) for c in ENRICHED_COLUMNS]
    if with_batch:
        fields.append(T.StructField("batch_id", T.LongType()))
    return T.StructType(fields)


def to_stored(enriched: DataFrame, batch_id: int | Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Enriched rows in stored form: exact type text, event day and batch id columns."""
    return enriched.select(
        *[F.col(c).alias(TYPE_TEXT) if c == "event_type" else F.col(c) for c in ENRICHED_COLUMNS],
        *extra,
        utc_date("event_time").alias("event_date"),
        F.col("event_type"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )


def lakehouse_append(enriched: DataFrame, path: str, batch_id: int | Column = 0, extra: tuple[str, ...] = ()) -> None:
    """Write one batch of enriched rows, or several if a column tells their batch ids; rewriting the same batch id replaces it.

    The rebalance hint lets adaptive execution split a dominant (day, type)
    partition over several tasks and merge small ones, so file sizes follow
    the advisory partition size instead of the input layout.
    """
    stored = to_stored(enriched, batch_id, extra).hint("rebalance", "event_date", "event_type")
    (
        stored.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path, compression=STORED_COMPRESSION)
    )


def read_stored(spark: SparkSession, path: str, extra: list[T.StructField] | None = None, merge_schema: bool = False) -> DataFrame:
    reader = spark.read.schema(stored_schema(extra))
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def from_stored(stored: DataFrame, extra: tuple[str, ...] = (), with_batch: bool = False) -> DataFrame:
    """Stored rows back in enriched form: the 18 columns, then event_date."""
    cols = [F.col(TYPE_TEXT).alias("event_type") if c == "event_type" else F.col(c) for c in ENRICHED_COLUMNS]
    return stored.select(*cols, "event_date", *extra, *(["batch_id"] if with_batch else []))


def table_has_rows(spark: SparkSession, path: str) -> bool:
    """True when the folder already holds stored rows (reads at most one row)."""
    try:
        return len(read_stored(spark, path).limit(1).take(1)) > 0
    except Exception as err:  # a folder that does not exist yet holds no rows
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise

