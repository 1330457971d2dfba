"""Lookup tables from 64-bit keys to whole numbers, for tables that outgrow a worker's memory.

Spark sorts the rows into shards in shared storage; tasks map the shards into
memory and find all keys of a batch by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickweave.llm.mapped_arrays import BLOCK_SCHEMA, blocks, by_shard, map_array, merged, write_array
from clickweave.session import new_work_dir

_HALF = np.uint64(32)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards of about equal size for evenly spread keys, in the order of the keys."""
    return ((keys >> _HALF) * np.uint64(shards) >> _HALF).astype(np.int64)


@dataclass(frozen=True)
class MappedTable:
    """Per shard, the paths of its sorted keys and of their values; None for a shard without rows."""

    shards: tuple[tuple[str, str] | None, ...]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key, or -1."""
        found = np.full(len(keys), -1, np.int64)
        order = np.argsort(keys)
        shards, firsts = np.unique(shard_of(keys[order], len(self.shards)), return_index=True)
        for shard, rows in zip(shards.tolist(), np.split(order, firsts[1:])):
            if self.shards[shard]:
                stored, values = _mapped(*self.shards[shard])
                at = np.minimum(np.searchsorted(stored, keys[rows]), len(stored) - 1)
                found[rows] = np.where(stored[at] == keys[rows], values[at], -1)
        return found


@lru_cache(maxsize=None)
def _mapped(keys: str, values: str) -> tuple[np.ndarray, np.ndarray]:
    return map_array(keys), map_array(values)


def write_mapped_table(rows: DataFrame, name: str) -> MappedTable:
    """Store the rows (key bigint, value bigint); keys are evenly spread bit patterns, and no key repeats."""
    spark = rows.sparkSession
    folder, shards = new_work_dir(spark, name), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            order = np.argsort(keys.view(np.uint64))
            keys = keys.view(np.uint64)[order]
            yield from blocks(keys, values[order, None], shard_of(keys, shards))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, values in merged(batches, 1):
            row = [shard, write_array(folder, keys), write_array(folder, values[:, 0])]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["shard", "keys", "values"])

    packed = rows.select("key", "value").mapInArrow(pack, BLOCK_SCHEMA)
    stored = by_shard(packed, shards).mapInArrow(write, "shard bigint, keys string, values string").collect()
    paths = {row.shard: (row["keys"], row["values"]) for row in stored}
    return MappedTable(tuple(paths.get(shard) for shard in range(shards)))
