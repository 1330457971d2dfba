"""Reports that each batch of serving rows brings up to date, without a look at older events.

Two tables hold what is known so far, both stored by batch:

* ``groups``: the totals of every report row that a batch touched, as they stood
  after it;
* ``users``: the users that a batch saw first in a report row, which is what an
  exact number of different users needs.

A report row is an event type over all time (``window_start`` is null) or in one
time bucket. A batch reads only what earlier batches stored, and writes its own
partitions, so running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.lineage import materialize
from clickweave.operators.reports import MONEY

_KEYS = ["window_start", "event_type"]
_SUMS = ["events", "users", "prices", "exact", "rough"]
_GROUPS = f"window_start timestamp, event_type string, events bigint, users bigint, prices bigint, exact {MONEY}, rough double, batch_id bigint"
_USERS = "window_start timestamp, event_type string, user_id string, batch_id bigint"


def _same(one: DataFrame, other: DataFrame, keys: list[str]):
    condition = F.lit(True)
    for key in keys:
        condition = condition & one[key].eqNullSafe(other[key])
    return condition


def _read(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The stored rows of all batches, or of those before one; none if there is no table yet."""
    empty = spark.createDataFrame([], schema)
    if before is not None and before <= 0:
        return empty
    rows = spark.read.schema(schema).parquet(path)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    stored = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _exact_sum(price, prices):
    """Sum of prices in decimals; null if one is too large for them, so that the sum in doubles counts."""
    return F.when(F.count(price) == prices, F.coalesce(F.try_sum(price), F.when(prices == 0, F.lit(0).cast(MONEY))))


def update_reports(serving: DataFrame, path: str, batch_id: int, width: str = "1 hour") -> None:
    """Add one batch of serving rows to the reports stored under ``path``. Batches are numbered from 0 in order."""
    spark = serving.sparkSession
    money = F.col("price").try_cast(MONEY)
    timed = serving.select("event_type", "user_id", "price", F.window("event_time", width)["start"].alias("bucket"))
    each = timed.select(F.explode(F.array(F.lit(None).cast("timestamp"), "bucket")).alias("window_start"), "event_type", "user_id", "price")
    # The events are read once; both tables follow from their totals per user.
    per_user = materialize(
        each.groupBy(*_KEYS, "user_id").agg(
            F.count(F.lit(1)).alias("events"), F.count("price").alias("prices"), _exact_sum(money, F.count("price")).alias("exact"), F.sum("price").alias("rough")
        )
    )
    seen = _read(spark, f"{path}/users", _USERS, batch_id)
    new = materialize(per_user.join(seen, _same(per_user, seen, [*_KEYS, "user_id"]), "left_anti").select(*_KEYS, "user_id"))
    _write(new, f"{path}/users", batch_id)
    counted = per_user.select(*_KEYS, "events", F.lit(0).cast("bigint").alias("users"), "prices", "exact", "rough")
    zero = [F.lit(0).cast("bigint").alias("prices"), F.lit(0).cast(MONEY).alias("exact"), F.lit(None).cast("double").alias("rough")]
    added = counted.unionByName(new.select(*_KEYS, F.lit(0).cast("bigint").alias("events"), F.lit(1).cast("bigint").alias("users"), *zero))
    touched = per_user.select(*_KEYS).distinct()
    stored = _read(spark, f"{path}/groups", _GROUPS, batch_id)
    newest = stored.groupBy(*_KEYS).agg(F.max_by(F.struct(*_SUMS), "batch_id").alias("so_far")).select(*_KEYS, "so_far.*")
    before = newest.join(touched, _same(newest, touched, _KEYS), "left_semi")
    sums = [F.sum(c).alias(c) for c in ("events", "users", "prices")]
    totals = added.unionByName(before).groupBy(*_KEYS).agg(*sums, F.when(F.count("exact") == F.count(F.lit(1)), F.try_sum("exact")).alias("exact"), F.sum("rough").alias("rough"))
    _write(totals, f"{path}/groups", batch_id)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Per batch, the report rows it touched as they stood after it; the mean price is for whole types only."""
    rows = _read(spark, f"{path}/groups", _GROUPS)
    mean = F.coalesce(F.round(F.try_divide("exact", "prices"), 2).cast("double"), F.round(F.try_divide("rough", "prices"), 2))
    return rows.select("batch_id", *_KEYS, "events", "users", F.when(F.col("window_start").isNull(), mean).alias("avg_item_price"))
