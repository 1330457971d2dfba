"""Choosing the documents that look most like a target text collection.

Every run of one to three words of a text is a feature, hashed into one of a
fixed number of buckets. A bucket's gain is the log ratio of its share in the
target texts and in the corpus. A document's weight is the sum of its features'
gains. Seeded Gumbel noise turns the highest sums of weight and noise into a
draw without replacement, in proportion to the exponential of the weights.

The CRC-32 of a batch's features is computed for all features of one length
together: their bytes form a matrix, and each column updates all checksums.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.byte_words import ByteWords, ascii_set
from clickweave.llm.storage import store
from clickweave.llm.words import pieces, sums_between, window_starts
from clickweave.operators.sequence import with_dense_index

BUCKETS = 10_000
MAX_WORDS = 3
# Everything in ASCII but digits and lower-case letters; capitals are lower-cased before.
_GAPS = ascii_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
# Features of more bytes are few for the text they take, and get their checksum one by one.
LONG_FEATURE = 512
_PIECE_BYTES = 8 << 20


def _crc_steps() -> np.ndarray:
    """What each byte value does to a CRC-32 with the reflected polynomial 0xEDB88320."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def crc32_of_all(features: pa.Array) -> np.ndarray:
    """The CRC-32 of every string's UTF-8 bytes."""
    features = features.cast(pa.large_binary())
    lengths = pc.binary_length(features).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    ordered = features.take(pa.array(order))
    data = np.frombuffer(ordered.buffers()[2] or b"", np.uint8)
    found = np.zeros(len(features), np.uint32)
    sizes, firsts = np.unique(lengths[order], return_index=True)
    at = 0
    for size, rows in zip(sizes.tolist(), np.split(order, firsts[1:])):
        matrix = data[at : at + size * len(rows)].reshape(len(rows), size)
        at += size * len(rows)
        if size > LONG_FEATURE:
            found[rows] = [zlib.crc32(row) for row in matrix]
            continue
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = _STEPS[(crc ^ column) & np.uint32(0xFF)] ^ crc >> np.uint32(8)
        found[rows] = ~crc
    return found


def _feature_buckets(words: ByteWords, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the bucket of every run in order, and the runs of each text."""
    runs, features = words.codes, words.distinct
    for width in range(1, MAX_WORDS + 1):
        at, counts = window_starts(words.starts, width)
        if width > 1:
            # A run is known by the run of one word less that it starts with, and its last word.
            keys, which = np.unique(runs[at] * len(words.distinct) + words.codes[at + width - 1], return_inverse=True)
            shorter, last = np.divmod(keys, max(len(words.distinct), 1))
            features = pc.binary_join_element_wise(features.take(pa.array(shorter)), words.distinct.take(pa.array(last)), pa.scalar(" ", pa.large_string()))
            runs = np.zeros(len(words.codes), np.int64)
            runs[at] = which
        yield (crc32_of_all(features) % np.uint32(buckets))[runs[at]], counts


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches, piece_bytes=_PIECE_BYTES):
            for found, _ in _feature_buckets(ByteWords(piece.column("text"), _GAPS), buckets):
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counted = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return total


def learn_gains(documents: DataFrame, target: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier it is in the target texts, rounded down.

    Every bucket counts as seen once more than it was, so that none has a share of zero.
    """
    corpus, wanted = (_bucket_counts(rows.select(F.col(text_column).alias("text")), buckets).astype(np.float64) for rows in (documents, target))
    return np.floor(1000 * np.log((wanted + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (wanted.sum() + buckets)))).astype(np.int64)


def weigh_texts(documents: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id column, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    kind = documents.schema[id_column].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, piece_bytes=_PIECE_BYTES):
            words = ByteWords(piece.column("text"), _GAPS)
            n, weight = np.zeros(piece.num_rows, np.int64), np.zeros(piece.num_rows, np.int64)
            for found, counts in _feature_buckets(words, len(shared.value)):
                n += counts
                weight += sums_between(shared.value[found], np.concatenate([[0], np.cumsum(counts)]))
            columns = [piece.column("id"), pa.array(np.diff(words.starts)), pa.array(n), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint").withColumnRenamed("id", id_column)


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words, those like the target texts first.

    Words are runs of digits, letters and all characters beyond ASCII, with A to
    Z lower-cased. Returns one row per input row: the id column, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``: 1, 2, 3 and so on for
    drawn documents, by score and then by id, else null. The noise depends on the
    seed and the id alone. A null or empty text has no features and weight 0.
    Rows that repeat an id are drawn one by one; a null id counts as an empty one.
    """
    weighed = weigh_texts(documents, learn_gains(documents, target, text_column), id_column, text_column)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = store(weighed.withColumn("score", F.col("weight") + noise).withColumn("enough", F.col("n_words") >= min_words), "weights")
    drawn = scored.where("enough").count() * percent // 100
    placed = with_dense_index(scored, [F.desc("enough"), F.desc("score"), F.asc(id_column)], "place")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select(id_column, "n_features", "weight", "score", rank.alias("rank"))
