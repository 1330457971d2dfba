"""Cutting lineage for operators that read one input several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickweave.session import checkpoint_root, new_work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it back.

    Used where a plan would otherwise parse the same messages in several
    branches, or where a nondeterministic column (a partition id) must keep
    its value across branches. The checkpoint is reliable storage, so a lost
    executor does not force recomputation from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    For inputs that are read many times, such as the rows a model is fitted on:
    each reader takes only its columns, and nothing is held in memory.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
