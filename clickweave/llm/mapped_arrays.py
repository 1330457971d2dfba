"""Arrays that tasks write to shared storage once and other tasks map into memory.

Mapped pages belong to the file cache, so a model larger than a worker's memory
can be read by all workers of a machine. Every attempt of a task writes files
of its own; only the names that a successful task returns are ever read.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "shard int, keys binary, values binary"


def write_array(folder: str, array: np.ndarray) -> str:
    """Store whole numbers from zero up in the smallest type that holds them; returns the new file's path."""
    array = array.astype(np.min_scalar_type(array.max(initial=0)))
    path = f"{folder}/{uuid.uuid4().hex}.{array.dtype.str[1:]}"
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0])
    with store.open_output_stream(inner) as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if array.size else b"")
    return path


def map_array(path: str) -> np.ndarray:
    """Map a stored array. Storage that cannot be mapped is copied to an unnamed local file first."""
    dtype = np.dtype(path.rpartition(".")[2])
    store, inner = fs.FileSystem.from_uri(path)
    size = store.get_file_info(inner).size
    if not size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(inner, dtype, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(inner) as source:
        while chunk := source.read(16 << 20):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, dtype, "r")


def _pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, equal bytes side by side, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[firsts], np.add.reduceat(values[order], firsts, axis=0, dtype=np.int64)


def blocks(keys: np.ndarray, values: np.ndarray, shard: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of sorted distinct keys as one row per shard they belong to."""
    order = np.argsort(shard, kind="stable")
    shards, firsts = np.unique(shard[order], return_index=True)
    rows = [(int(s), _pack(keys[part]), values[part].tobytes()) for s, part in zip(shards, np.split(order, firsts[1:]))]
    if rows:
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], ["shard", "keys", "values"])


class _Sums:
    """Running sums of one shard; added blocks are summed whenever they outgrow the sums."""

    def __init__(self, width: int):
        self.keys, self.values, self.waiting = [np.zeros(0, np.uint64)], [np.zeros((0, width), np.int64)], 0

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys.append(keys)
        self.values.append(values)
        self.waiting += len(keys)
        if self.waiting > max(1_000_000, len(self.keys[0])):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        keys, values = summed(np.concatenate(self.keys), np.concatenate(self.values))
        self.keys, self.values, self.waiting = [keys], [values], 0
        return keys, values


def merged(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard that a task receives blocks of, with its summed counts; ``width`` values per key."""
    sums: dict[int, _Sums] = {}
    for batch in batches:
        for shard, keys, values in zip(*(column.to_pylist() for column in batch.columns)):
            if shard not in sums:
                sums[shard] = _Sums(width)
            sums[shard].add(_unpack(keys), np.frombuffer(values, np.int64).reshape(-1, width))
    while sums:
        shard, total = sums.popitem()
        yield shard, *total.settle()


def by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """One partition per shard."""
    return rows.repartitionById(shards, F.col("shard"))
