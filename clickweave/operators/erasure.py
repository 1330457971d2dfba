"""Erasing the stored events of given users, so that no file holds them any more.

Only folders with such rows are written again. The rows that stay are first
stored under the session's checkpoint folder (``rows-that-stay-...``) and then
replace the folder's files. Should a run be lost while files are replaced, that
copy still has all of them. Stop ingestion and readers meanwhile: unlike other
changes this one works in place, because no old version may survive. Also name
the folders of earlier versions and compacted copies, one call for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.events import payload
from clickweave.schemas import SERVING_SORT_KEY
from clickweave.session import new_work_dir
from clickweave.sinks.lakehouse import PARTITION_COLUMNS, enriched_schema, read_stored
from clickweave.sinks.parts import empty_folders, folders_of, is_true, read_folders
from clickweave.sinks.serving import read_serving

QUARANTINE_DDL = "partition int, offset bigint, reason string, value string"


def laid_out(staying: DataFrame, partitions: list[str], order: list[str]) -> DataFrame:
    """Rows as they go back to the table's folders.

    Without an order they need not move between tasks: they lie folder by folder, as they were read.
    """
    return staying.repartitionByRange(*partitions, *order).sortWithinPartitions(*partitions, *order) if order else staying


def erase_rows(spark: SparkSession, read: Callable[[], DataFrame], path: str, doomed: Column, partitions: list[str], order: list[str]) -> int:
    """Erase the rows of a stored table for which ``doomed`` is true; returns how many there were.

    ``read`` reads the table at ``path``; ``order`` is the sort order of its
    files, empty if they have none.
    """
    table = read()
    erased = table.where(is_true(doomed))
    folders = folders_of(erased)
    if not folders:
        return 0
    count = erased.count()
    copy = f"{new_work_dir(spark, 'rows-that-stay')}/rows"
    read_folders(spark, table, path, folders).where(~is_true(doomed)).write.parquet(copy)
    staying = spark.read.schema(table.schema).parquet(copy)
    if not partitions:
        staying.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        return count
    staying = laid_out(staying, partitions, order)
    staying.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)
    # A partition of which nothing stays has kept its old files.
    spark.catalog.refreshByPath(path)
    left = folders_of(read().where(is_true(doomed)))
    empty_folders(spark, left)
    spark.catalog.refreshByPath(path)
    return count


def erase_from_lakehouse(spark: SparkSession, path: str, users: list[str]) -> int:
    return erase_rows(spark, lambda: read_stored(spark, path), path, F.col("user_id").isin(users), PARTITION_COLUMNS, [])


def erase_from_serving(spark: SparkSession, path: str, users: list[str]) -> int:
    return erase_rows(spark, lambda: read_serving(spark, path, with_batch=True), path, F.col("user_id").isin(users), ["batch_id"], SERVING_SORT_KEY)


def erase_from_rejects(spark: SparkSession, path: str, users: list[str]) -> int:
    read = lambda: spark.read.schema(enriched_schema(with_batch=True)).parquet(path)
    return erase_rows(spark, read, path, F.col("user_id").isin(users), ["batch_id"], SERVING_SORT_KEY)


def erase_from_quarantine(spark: SparkSession, path: str, messages: DataFrame, users: list[str]) -> int:
    """Erase quarantined messages of the users, by the event's user id or by the message's key in the topic.

    The key tells whose a message is where its text cannot be read.
    """
    quarantined = spark.read.schema(QUARANTINE_DDL).parquet(path)
    keyed = messages.where(F.col("key").cast("string").isin(users)).select("partition", "offset", F.lit(True).alias("keyed"))
    marked = quarantined.join(keyed, ["partition", "offset"], "left").withColumn("doomed", is_true(F.col("keyed")) | is_true(payload("value")["user_id"].isin(users)))
    copy = f"{new_work_dir(spark, 'rows-that-stay')}/rows"
    count = marked.where("doomed").count()
    if count:
        marked.where("not doomed").select(quarantined.columns).write.parquet(copy)
        spark.read.schema(QUARANTINE_DDL).parquet(copy).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        spark.catalog.refreshByPath(path)
    return count
