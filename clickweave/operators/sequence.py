"""Order-dependent helpers that never hold a whole key, or a whole table, in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.lineage import materialize


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def with_previous(
    df: DataFrame,
    keys: list[str],
    order_col: str | list[str],
    cols: list[str],
    bucket_seconds: int = 3600,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for the order columns and each of ``cols``: the values of
    the row before in that order within ``keys`` (null for the first row).

    The first order column must be a timestamp. Rows are windowed per (keys,
    time bucket), so a key with very many rows is spread over many tasks; a
    bucket's first row takes its predecessor from the last row of the previous
    non-empty bucket, found in a per-bucket table. The order columns should be
    unique within ``keys``.
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    tracked = [*order, *[c for c in cols if c not in order]]
    bucketed = df.withColumn("_bucket", time_bucket(order[0], bucket_seconds))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    for c in tracked:
        bucketed = bucketed.withColumn(f"{prefix}{c}", F.lag(c).over(inner))
    bucketed = bucketed.withColumn("_first", F.row_number().over(inner) == 1)
    lasts = bucketed.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in tracked]), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    lasts = lasts.withColumn("_prev_last", F.lag("_last").over(by_bucket)).select(*keys, "_bucket", "_prev_last")
    joined = bucketed.join(lasts, [*keys, "_bucket"])
    for c in tracked:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_first"), F.col(f"_prev_last.{c}")).otherwise(F.col(f"{prefix}{c}"))
        )
    return joined.drop("_bucket", "_prev_last", "_first")


def with_dense_index(df: DataFrame, order_cols: list[str], name: str = "index") -> DataFrame:
    """Add a 0-based dense row number in ``order_cols`` order.

    The table is range-partitioned on the order, each slice is numbered
    locally, and slice offsets come from a table with one row per slice, so
    no task ever sees more than one slice.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(df.repartitionByRange(parts, *order_cols).withColumn("_slice", F.spark_partition_id()))
    ranked = sliced.withColumn("_local", F.row_number().over(Window.partitionBy("_slice").orderBy(*order_cols)) - 1)
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    out = ranked.join(F.broadcast(offsets.select("_slice", "_offset")), "_slice")
    return out.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name))
