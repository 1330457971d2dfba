"""Bringing the serving table back in line with the lakehouse after lost, partial or doubled writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.events import conform_serving
from clickweave.schemas import ENRICHED_COLUMNS, SERVING_SORT_KEY, STORED_COMPRESSION
from clickweave.sinks.lakehouse import from_stored, read_stored
from clickweave.sinks.parts import empty_folders, folders_of
from clickweave.sinks.serving import read_serving


def batch_digests(rows: DataFrame) -> DataFrame:
    """Per batch: the number of rows, and a digest that only equal rows, equally often, have in common.

    The digest sums two independent hashes of every row, so it needs no order and
    no row is shuffled. Whether a value is missing is part of what is hashed.
    """
    missing = [F.col(c).isNull() for c in ENRICHED_COLUMNS]
    total = lambda salt: F.sum(F.xxhash64(F.lit(salt), *ENRICHED_COLUMNS, *missing).cast("decimal(20,0)"))
    return rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.struct(total(1), total(2)).alias("digest"))


def resync_serving(spark: SparkSession, lakehouse: str, serving: str) -> DataFrame:
    """Repair the serving table at ``serving`` from the lakehouse, batch by batch.

    A batch is repaired if its stored rows differ from the conforming rows of the
    lakehouse in a value or in how often a row occurs; all others stay untouched.
    Returns per batch: ``conforming_rows``, ``found_rows`` before the repair,
    ``repaired``, and ``stored_rows`` afterwards. A repaired batch replaces its
    own files, so a run that is lost can be repeated.
    """
    conforming = conform_serving(from_stored(read_stored(spark, lakehouse), with_batch=True), carry=("batch_id",))[0]
    batches = read_stored(spark, lakehouse).select("batch_id").distinct()
    stored = lambda: batch_digests(read_serving(spark, serving, with_batch=True))
    right = batch_digests(conforming).select("batch_id", F.col("n").alias("conforming_rows"), F.col("digest").alias("right"))
    found = stored().select("batch_id", F.col("n").alias("found_rows"), "digest")
    compared = batches.join(right, "batch_id", "left").join(found, "batch_id", "full")
    compared = compared.select(
        "batch_id",
        F.coalesce("conforming_rows", F.lit(0)).alias("conforming_rows"),
        F.coalesce("found_rows", F.lit(0)).alias("found_rows"),
        (~F.col("right").eqNullSafe(F.col("digest"))).alias("repaired"),
    )
    # One small row per batch; checked before anything is changed.
    before = compared.collect()
    damaged = [row.batch_id for row in before if row.repaired and row.conforming_rows]
    unwanted = [row.batch_id for row in before if row.repaired and not row.conforming_rows]
    if damaged:
        order = ["batch_id", *SERVING_SORT_KEY]
        rows = conforming.where(F.col("batch_id").isin(damaged)).select(*ENRICHED_COLUMNS, "batch_id")
        sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        sorted_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(serving, compression=STORED_COMPRESSION)
    if unwanted:
        empty_folders(spark, folders_of(read_serving(spark, serving, with_batch=True).where(F.col("batch_id").isin(unwanted))))
    spark.catalog.refreshByPath(serving)
    after = stored().select("batch_id", F.col("n").alias("stored_rows"))
    report = spark.createDataFrame(before, compared.schema)
    return report.join(after, "batch_id", "left").withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)))
