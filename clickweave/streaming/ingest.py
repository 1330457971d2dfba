"""Ingestion: topic messages -> parsed, enriched events -> lakehouse, serving and rejects.

One batch function serves the stream (``foreachBatch``), the one-shot
backfill and the day-by-day replay:

1. an empty batch writes nothing;
2. the user dimension is read again for every batch, so sign-ups that
   arrived since the last batch are seen;
3. the enriched batch is computed once and kept while both sinks are written;
4. every sink is attempted; if one failed the batch fails afterwards, so the
   stream replays it from its checkpoint;
5. sinks overwrite the batch's own ``batch_id`` partitions, so a replay
   replaces rows instead of adding them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.timestamps import utc_date
from clickweave.operators.events import conform_serving, enrich_events, parse_events
from clickweave.sinks.catalog import ensure_tables
from clickweave.sinks.jdbc import jdbc_append
from clickweave.sinks.lakehouse import from_stored, lakehouse_append, read_stored, table_has_rows
from clickweave.sinks.serving import read_serving, rejects_append_batch, serving_append_batch
from clickweave.sources.tables import spread_small_scan


class BatchWriteError(RuntimeError):
    """One or more sinks failed for a batch; the batch must be replayed."""


class NewCheckpointOnFilledTable(RuntimeError):
    """A stream with an empty checkpoint would append again to a table that has rows."""


@dataclass(frozen=True)
class IngestTables:
    """Folders of the three ingestion outputs."""

    lakehouse: str
    serving: str
    rejects: str

    @classmethod
    def under(cls, root: str) -> IngestTables:
        root = root.rstrip("/")
        return cls(f"{root}/lakehouse", f"{root}/serving", f"{root}/rejects")


# A sink gets the enriched rows and their batch id, or a column of the rows that holds it.
Sink = Callable[[DataFrame, int | Column], None]
BATCH_COLUMN = "batch_id"


def lakehouse_sink(tables: IngestTables, extra: tuple[str, ...] = ()) -> Sink:
    def write(enriched: DataFrame, batch_id: int | Column) -> None:
        lakehouse_append(enriched, tables.lakehouse, batch_id, extra)

    write.__name__ = "lakehouse"
    return write


def serving_sink(tables: IngestTables) -> Sink:
    def write(enriched: DataFrame, batch_id: int | Column) -> None:
        accepted, rejected = conform_serving(enriched, carry=() if isinstance(batch_id, int) else (BATCH_COLUMN,))
        serving_append_batch(accepted, tables.serving, batch_id)
        rejects_append_batch(rejected, tables.rejects, batch_id)

    write.__name__ = "serving"
    return write


def jdbc_sink(url: str, table: str, user: str | None = None, password: str | None = None) -> Sink:
    """Appends the conforming rows of every batch to a database table; a batch that is replayed is appended again."""

    def write(enriched: DataFrame, batch_id: int) -> None:
        jdbc_append(conform_serving(enriched)[0], url, table, user, password)

    write.__name__ = "database"
    return write


@dataclass
class BatchWriter:
    """The per-batch function: parse, enrich with fresh users, write every sink.

    ``on_error='raise'`` (the default) fails the batch after trying all sinks;
    ``'continue'`` only reports the failures and lets the batch count as done.
    ``keep`` names message columns (such as partition and offset) and
    ``extra`` names parsed fields; both are kept after the 18 enriched columns.
    Messages that carry their own ``batch_id`` column are written as several
    batches at once with ``write_batches``.
    """

    load_users: Callable[[], DataFrame]
    sinks: list[Sink]
    on_error: str = "raise"
    extra: tuple[str, ...] = ()
    keep: tuple[str, ...] = ()
    batch_ids: Callable[[int], int] = field(default=lambda b: b)
    failures: list[str] = field(default_factory=list)

    def enrich(self, messages: DataFrame, processed_at: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
        kept = self.keep + keep
        events = parse_events(spread_small_scan(messages), keep=kept)
        return enrich_events(events, self.load_users(), processed_at=processed_at, carry=kept + self.extra)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        self._write(messages, self.batch_ids(batch_id), f"batch {batch_id}")

    def write_batches(self, messages: DataFrame) -> None:
        """Write every batch that the messages' ``batch_id`` column names, in one pass over the messages."""
        self._write(messages, F.col(BATCH_COLUMN), "batches", keep=(BATCH_COLUMN,))

    def _write(self, messages: DataFrame, batch_id: int | Column, label: str, keep: tuple[str, ...] = ()) -> None:
        if messages.isEmpty():
            return
        processed_at = dt.datetime.now(dt.timezone.utc)
        enriched = self.enrich(messages, processed_at, keep).persist(StorageLevel.MEMORY_AND_DISK)
        errors = []
        try:
            for sink in self.sinks:
                try:
                    sink(enriched, batch_id)
                except Exception as err:  # every sink is attempted before the batch fails
                    errors.append(f"{getattr(sink, '__name__', sink)}: {err}")
        finally:
            enriched.unpersist()
        if errors:
            self.failures.extend(f"{label}: {e}" for e in errors)
            if self.on_error == "raise":
                raise BatchWriteError("; ".join(errors))


def checkpoint_is_new(spark: SparkSession, checkpoint: str) -> bool:
    """True when the checkpoint folder has planned no batch yet (no offset log entries)."""
    try:
        return not spark.read.format("binaryFile").load(f"{checkpoint.rstrip('/')}/offsets").select("path").take(1)
    except Exception as err:  # a missing folder is a new checkpoint
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return True
        raise


def refuse_new_checkpoint_on_filled_table(spark: SparkSession, checkpoint: str, tables: IngestTables) -> None:
    """Batch ids restart at 0 with a new checkpoint and would overwrite stored batches."""
    if checkpoint_is_new(spark, checkpoint) and table_has_rows(spark, tables.lakehouse):
        raise NewCheckpointOnFilledTable(
            f"{tables.lakehouse} already has rows; resume with its own checkpoint instead of {checkpoint}"
        )


def start_ingest_stream(
    spark: SparkSession,
    messages: DataFrame,
    tables: IngestTables,
    checkpoint: str,
    load_users: Callable[[], DataFrame],
    *,
    sinks: list[Sink] | None = None,
    available_now: bool = True,
    on_error: str = "raise",
    resume: bool = False,
):
    """Start the ingestion stream; returns the running StreamingQuery.

    With ``available_now`` the query processes what the source holds and
    stops, which suits scheduled catch-up runs; otherwise it keeps running on
    the default trigger. A new checkpoint on a table that already has rows is
    refused; ``resume=True`` skips that check for a caller that knows the
    checkpoint belongs to the table.
    """
    if not resume:
        refuse_new_checkpoint_on_filled_table(spark, checkpoint, tables)
    ensure_tables(spark, tables)
    writer = BatchWriter(load_users, sinks or [lakehouse_sink(tables), serving_sink(tables)], on_error)
    stream = messages.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()


def run_ingest_stream(spark, messages, tables, checkpoint, load_users, **kwargs) -> None:
    """Run the stream until the source is drained (available-now trigger)."""
    query = start_ingest_stream(spark, messages, tables, checkpoint, load_users, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BackfillOnFilledTable(RuntimeError):
    """A backfill was asked for on a table that holds batches of other runs."""


def backfill(
    messages: DataFrame,
    tables: IngestTables,
    load_users: Callable[[], DataFrame],
    batch_id: int = 0,
) -> None:
    """Load a bounded set of messages in one batch; running it again replaces the same batch.

    The lakehouse is written first and the serving and reject rows are then
    derived from the stored batch, so messages are parsed and joined once
    without holding the whole input in memory.
    """
    spark = messages.sparkSession
    if table_has_rows(spark, tables.lakehouse) and not read_stored(spark, tables.lakehouse).where(F.col("batch_id") != batch_id).isEmpty():
        raise BackfillOnFilledTable(f"{tables.lakehouse} holds other batches; a backfill would store their messages twice")
    processed_at = dt.datetime.now(dt.timezone.utc)
    enriched = enrich_events(parse_events(spread_small_scan(messages), keep=()), load_users(), processed_at=processed_at)
    lakehouse_append(enriched, tables.lakehouse, batch_id)
    stored = from_stored(read_stored(spark, tables.lakehouse).where(F.col("batch_id") == batch_id))
    serving_sink(tables)(stored.drop("event_date"), batch_id)


def broker_days(messages: DataFrame) -> list[dt.date]:
    """The distinct UTC days of broker time, in order (one small row per day)."""
    days = messages.select(utc_date("timestamp").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in days]


def ingest_by_broker_day(
    messages: DataFrame,
    writer: BatchWriter,
    before_batch: Callable[[int, dt.date], None] | None = None,
) -> list[dt.date]:
    """Replay the topic as one batch per UTC broker day, numbered from 0 for the first day.

    ``before_batch(batch_id, day)`` runs before each batch, for example to
    apply the sign-ups that arrived before that day. Without it no batch waits
    for another, and one pass writes them all: a stored day lies in few files,
    so a pass per day would leave most tasks without messages.
    """
    days = broker_days(messages)
    if before_batch is None:
        writer.write_batches(with_day_batches(messages, days))
        return days
    for batch_id, day in enumerate(days):
        before_batch(batch_id, day)
        writer(messages.where(broker_day_filter(day)), batch_id)
    return days


def with_day_batches(messages: DataFrame, days: list[dt.date]) -> DataFrame:
    """Messages with a ``batch_id`` column: the place of their broker day in ``days``, from 0."""
    place = F.array_position(F.array(*[F.lit(day) for day in days]), utc_date("timestamp")) if days else F.lit(1)
    return messages.withColumn(BATCH_COLUMN, (place - 1).cast("bigint"))


def broker_day_filter(day: dt.date):
    """Messages whose broker time falls on ``day`` (UTC), as a range Parquet statistics can skip on."""
    start = dt.datetime.combine(day, dt.time())
    start_us = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    lo = F.timestamp_micros(F.lit(start_us))
    hi = F.timestamp_micros(F.lit(start_us + 86_400_000_000))
    return (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)


def read_lakehouse(spark: SparkSession, tables: IngestTables, with_batch: bool = False) -> DataFrame:
    return from_stored(read_stored(spark, tables.lakehouse), with_batch=with_batch)


def read_serving_table(spark: SparkSession, tables: IngestTables, with_batch: bool = False) -> DataFrame:
    return read_serving(spark, tables.serving, with_batch)
