"""Correcting stored events after the fact: users who signed up after their events were stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.schemas import SERVING_SORT_KEY, STORED_COMPRESSION, USER_ATTRIBUTES
from clickweave.sinks.lakehouse import PARTITION_COLUMNS, stored_schema
from clickweave.sinks.serving import serving_schema
from clickweave.sinks.versions import publish_replacement


def _unknown_user() -> Column:
    """True for a stored row whose user had no row in the user table; a known user always has a name."""
    return F.col("user_id").isNotNull() & F.col("username").isNull()


def fill_in_users(stored: DataFrame, users: DataFrame) -> DataFrame:
    """Stored rows with the attributes of users who were unknown when the rows were stored.

    Rows of users known at that time keep what was stored, even if the user has
    changed since. ``users.user_id`` must be unique; the result keeps the row
    count, the columns and their types. Only the rows of unknown users are joined.
    """
    return stored.where(~_unknown_user()).union(_unknown_filled(stored, users))


def _unknown_filled(stored: DataFrame, users: DataFrame) -> DataFrame:
    """The stored rows of unknown users, with the attributes of those who are known by now."""
    now = users.select("user_id", F.struct(*USER_ATTRIBUTES).alias("_now"))
    joined = stored.where(_unknown_user()).join(now, "user_id", "left")
    late = F.col("_now").isNotNull()
    filled = {c: F.when(late, F.col(f"_now.{c}").cast(stored.schema[c].dataType)).otherwise(F.col(c)).alias(c) for c in USER_ATTRIBUTES}
    return joined.select(*[filled.get(c, F.col(c)) for c in stored.columns])


def _parts_to_revise(stored: DataFrame, users: DataFrame, part: str) -> tuple[list, int]:
    """Values of a partition column under which late users have rows, and the newest batch among the rows."""
    late = stored.where(_unknown_user()).join(users.select("user_id"), "user_id", "left_semi")
    found = late.groupBy(part).agg(F.max("batch_id").alias("newest")).collect()
    return [row[part] for row in found], max((row.newest for row in found), default=-1)


def _among(part: str, values: list, newest: int) -> str:
    """SQL condition for the partitions of these values up to a batch; later batches are not meant."""
    known = ", ".join(f"'{value}'" if isinstance(value, str) else f"DATE'{value}'" if part == "event_date" else str(value) for value in values if value is not None)
    choices = [f"{part} IN ({known})"] * bool(known) + [f"{part} IS NULL"] * (None in values)
    return f"({' OR '.join(choices)}) AND batch_id <= {newest}"


def _ddl(schema) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)


LAKEHOUSE_DDL, SERVING_DDL = _ddl(stored_schema()), _ddl(serving_schema(with_batch=True))


def revise_lakehouse(spark: SparkSession, view: str, users: DataFrame, path: str) -> int:
    """Fill in late users in the published lakehouse ``view``; returns how many event days were rewritten.

    Only days that hold rows of such users are written again, to the new folder
    ``path``. Readers of the view see the old table until all of it is there. A
    second run finds nothing to do. The list of days is the only thing that the
    driver sees.
    """
    days, newest = _parts_to_revise(spark.table(view), users, "event_date")
    if days:
        condition = _among("event_date", days, newest)
        stored = spark.table(view).where(condition)
        # Rows that do not change are read folder by folder and go back to the same folders, so only the others move.
        filled = _unknown_filled(stored, users).hint("rebalance", "event_date", "event_type")
        stored.where(~_unknown_user()).union(filled).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path, compression=STORED_COMPRESSION)
        publish_replacement(spark, view, condition, path, LAKEHOUSE_DDL)
    return len(days)


def revise_serving(spark: SparkSession, view: str, users: DataFrame, path: str) -> int:
    """The same for the published serving ``view``, batch by batch; returns how many batches were rewritten."""
    batches, newest = _parts_to_revise(spark.table(view), users, "batch_id")
    if batches:
        condition = _among("batch_id", batches, newest)
        revised = fill_in_users(spark.table(view).where(condition), users)
        order = ["batch_id", *SERVING_SORT_KEY]
        revised.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy("batch_id").parquet(path, compression=STORED_COMPRESSION)
        publish_replacement(spark, view, condition, path, SERVING_DDL)
    return len(batches)
