"""Intermediate results in shared storage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.session import new_work_dir

# Bits of a membership filter: 2 MiB, however many keys it holds.
FILTER_BITS = 1 << 24


def store(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to a new folder under the session's checkpoint folder and read them from there."""
    path = f"{new_work_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def membership_filter(keys: DataFrame, column: str | Column) -> np.ndarray:
    """A bit per remainder of the (bigint) keys, for tasks to skip most rows that a later join would drop.

    Keys that share a remainder also pass, so the join itself stays necessary.
    """
    key = F.col(column) if isinstance(column, str) else column
    position = F.pmod(key, F.lit(FILTER_BITS)) + 1
    parts = (
        keys.where(key.isNotNull())
        .groupBy(F.bitmap_bucket_number(position).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    )
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        found[(part - 1) * 4096 : part * 4096] = np.frombuffer(bits, np.uint8)
    return found


def may_contain(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.astype(np.int64) % FILTER_BITS
    return (found[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
