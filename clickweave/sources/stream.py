"""The event topic as a stream.

In production the topic is read with Spark's Kafka source. The same records
stored as Parquet files (one row per message with the Kafka columns) can be
read with the file source, which is how the stored topic of a table folder
is replayed; the Kafka path needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.schemas import MESSAGE_SCHEMA


# Stored topic files that one micro-batch reads at most, unless a number of files is given.
MAX_BATCH_BYTES = str(32 << 30)


def read_event_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """A streaming DataFrame of topic records (key, value, topic, partition, offset, timestamp, ...).

    ``fmt='kafka'`` subscribes with ``startingOffsets=earliest`` unless the
    options say otherwise; pass ``kafka.bootstrap.servers`` and ``subscribe``.
    Any other format is a file source over ``path`` with the fixed record schema.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load()
    if "maxFilesPerTrigger" not in opts:
        opts.setdefault("maxBytesPerTrigger", MAX_BATCH_BYTES)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**opts)
    return reader.load(path)


def stored_topic_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored topic of a table folder as a file stream; ``event_messages.parquet`` may be a file or a folder of files."""
    path = f"{root.rstrip('/')}/event_messages.parquet"
    files = spark.read.schema(MESSAGE_SCHEMA).parquet(path).inputFiles()
    if not (len(files) == 1 and files[0].endswith("/event_messages.parquet")):
        return topic_folder_stream(spark, path, max_files_per_trigger)
    opts = {"pathGlobFilter": "event_messages.parquet"}
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return read_event_stream(spark, "parquet", opts, root)


def topic_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet topic record files as a stream, read a few files per batch."""
    opts = {}
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return read_event_stream(spark, "parquet", opts, folder)


def json_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of a folder as a stream, one JSON event per line in a ``value`` column."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
