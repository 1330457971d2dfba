"""Replacing the contents of single storage folders of a table."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def folders_of(rows: DataFrame) -> list[str]:
    """Storage folders whose files hold the rows of a stored table. The list has at most one entry per partition."""
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    return sorted(unquote(row[0]) for row in rows.select(folder).distinct().collect())


def read_folders(spark: SparkSession, stored: DataFrame, path: str, folders: list[str]) -> DataFrame:
    """The rows of a table at ``path`` that lie in some of its folders, partition columns included."""
    return spark.read.schema(stored.schema).option("basePath", path).parquet(*folders)


def empty_folders(spark: SparkSession, folders: list[str]) -> None:
    """Replace each folder's files by one without rows, for partitions of which nothing is left.

    Overwriting partitions replaces only those that the new rows belong to.
    """
    for folder in folders:
        data = spark.read.parquet(folder)
        spark.createDataFrame([], data.schema).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def is_true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
