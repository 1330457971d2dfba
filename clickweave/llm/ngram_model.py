"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of neighbouring words over the whole corpus. Each
shard of the counts is stored as sorted arrays in shared storage. The workers
that score texts map these files and find all pairs of a batch by binary search.

Words are known by a 64-bit hash. A word's id is the position of its hash in the
sorted vocabulary, and a pair's key joins the ids of its two words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.mapped_arrays import BLOCK_SCHEMA, blocks, by_shard, map_array, merged, summed, write_array
from clickweave.llm.words import Words, mix, pieces, sums_between
from clickweave.session import new_work_dir

# Stands for the end of a text. Real words are hashed; none is expected to share this value.
END = np.uint64(0x9E3779B97F4A7C15)
_LOW, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)


@dataclass(frozen=True)
class NgramModel:
    """Paths and totals of a stored model.

    ``words``: per shard the sorted hashes and counts of words. ``pairs``: per
    shard the sorted keys and counts of word pairs. ``figures``: beside each
    shard of ``words``, one row per word: the number of different words before
    it; pairs it opens; and how many of these pairs occur once, twice, and more.
    """

    words: tuple[tuple[str, str], ...]
    first_ids: tuple[int, ...]
    n_tokens: int
    pairs: tuple[tuple[str, str], ...] = ()
    figures: tuple[str, ...] = ()
    n_pairs: int = 0
    pair_discounts: tuple[float, float, float] = (0.0, 0.0, 0.0)
    word_discounts: tuple[float, float, float] = (0.0, 0.0, 0.0)
    word_discount_total: float = 0.0

    @property
    def n_words(self) -> int:
        return self.first_ids[-1]


def _shard_of_hash(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards in the order of the hashes, so that their arrays in turn are one sorted array."""
    return ((hashes >> _HALF) * np.uint64(shards) >> _HALF).astype(np.int64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct token hashes, the index of every token in them, and where each text's tokens start."""
    words = Words(texts, lower=True)
    starts = words.starts + np.arange(len(words.starts))
    codes = np.full(starts[-1], len(words.distinct), np.int64)
    codes[np.arange(len(words.codes)) + words.text_of_word()] = words.codes
    return np.append(words.hashes(), END), codes, starts


class _Lookup:
    """A stored model's arrays, mapped into this process."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.words = [(map_array(keys), map_array(counts)) for keys, counts in model.words]
        self.pairs = [(map_array(keys), map_array(counts)) for keys, counts in model.pairs]
        self.figures = [map_array(path).reshape(-1, 5) for path in model.figures]

    @staticmethod
    def _find(tables: list, shard: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in its shard, or -1, and count of every key."""
        position, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        order = np.lexsort((keys, shard))
        shards, firsts = np.unique(shard[order], return_index=True)
        for s, part in zip(shards, np.split(order, firsts[1:])):
            stored, counts = tables[s]
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[part]), len(stored) - 1)
                hit = stored[at] == keys[part]
                position[part[hit]], count[part[hit]] = at[hit], counts[at[hit]]
        return position, count

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id, or -1, and count of every word."""
        shard = _shard_of_hash(hashes, len(self.words))
        position, count = self._find(self.words, shard, hashes)
        return np.where(position < 0, -1, position + np.array(self.model.first_ids)[shard]), count

    def find_pairs(self, keys: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(keys, return_inverse=True)
        return self._find(self.pairs, _shard_of_hash(mix(distinct), len(self.pairs)), distinct)[1][which]

    def find_figures(self, ids: np.ndarray) -> np.ndarray:
        out = np.zeros((len(ids), 5), np.int64)
        firsts = np.array(self.model.first_ids[:-1])
        shard = np.searchsorted(firsts, ids, side="right") - 1
        for s in np.unique(shard[ids >= 0]):
            mine = (shard == s) & (ids >= 0)
            out[mine] = self.figures[s][ids[mine] - firsts[s]]
        return out


@lru_cache(maxsize=2)
def _lookup(model: NgramModel) -> _Lookup:
    return _Lookup(model)


def _pair_keys(ids: np.ndarray, starts: np.ndarray, begin: int) -> np.ndarray:
    """Key of every token with the one before it; ``begin`` stands before the first."""
    before = np.concatenate([[begin], ids[:-1]])
    before[starts[:-1]] = begin
    return before.astype(np.uint64) << _HALF | ids.astype(np.uint64) & _LOW


def _discounts(times: np.ndarray) -> tuple[float, float, float]:
    """Discounts of counts of one, two and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(x) for x in times)
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 1.0
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(k - (k + 1) * y * after / n, 0.05), k) for k, n, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


def _times(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def _write_tables(rows: DataFrame, shards: int, folder: str) -> list[tuple]:
    """Store each shard's keys and counts: (shard, keys path, counts path, keys, sum, counts that are 1 to 4)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in merged(batches, 1):
            counts = counts[:, 0]
            row = [shard, write_array(folder, keys), write_array(folder, counts), len(keys), int(counts.sum(dtype=np.int64)), _times(counts)]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["shard", "keys", "counts", "n", "total", "times"])

    stored = by_shard(rows, shards).mapInArrow(write, "shard bigint, keys string, counts string, n bigint, total bigint, times array<bigint>")
    found = {row.shard: tuple(row) for row in stored.collect()}
    empty = None
    if len(found) < shards:
        empty = write_array(folder, np.zeros(0, np.uint64)), write_array(folder, np.zeros(0, np.int64))
    return [found.get(s) or (s, *empty, 0, 0, [0, 0, 0, 0]) for s in range(shards)]


def train_ngram_model(spark: SparkSession, documents: DataFrame, text_column: str = "text") -> NgramModel:
    """Count all words and pairs of the given texts and store the model.

    Words are lower-cased (A to Z) and each text ends with an end token; a null
    text is empty. The counts lie in as many shards as the session has shuffle
    partitions, in a new folder under the session's checkpoint folder.
    """
    folder, shards = new_work_dir(spark, "ngrams"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(text_column).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, codes, _ = _tokens(piece.column("text"))
            keys, counts = summed(hashes, np.bincount(codes, minlength=len(hashes)).astype(np.int64)[:, None])
            yield from blocks(keys, counts, _shard_of_hash(keys, shards))

    words = _write_tables(texts.mapInArrow(count_words, BLOCK_SCHEMA), shards, folder)
    first_ids = (0, *np.cumsum([row[3] for row in words]).tolist())
    vocabulary = NgramModel(tuple(row[1:3] for row in words), first_ids, sum(row[4] for row in words))
    if vocabulary.n_words >= 2**32 - 1:
        raise ValueError("a pair's key has room for 2**32 different words")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _lookup(vocabulary)
        for piece in pieces(batches, piece_bytes=24 << 20):
            hashes, codes, starts = _tokens(piece.column("text"))
            keys, counts = np.unique(_pair_keys(lookup.find_words(hashes)[0][codes], starts, vocabulary.n_words), return_counts=True)
            yield from blocks(keys, counts.astype(np.int64)[:, None], _shard_of_hash(mix(keys), shards))

    pairs = _write_tables(texts.mapInArrow(count_pairs, BLOCK_SCHEMA), shards, folder)
    pair_paths = [row[1:3] for row in pairs]

    def sum_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                keys, counts = map(map_array, pair_paths[shard])
                for start in range(0, len(keys), 2_000_000):
                    key, count = keys[start : start + 2_000_000], counts[start : start + 2_000_000]
                    opened = np.stack([0 * count, count, count == 1, count == 2, count > 2], axis=1).astype(np.int64)
                    closed = np.zeros_like(opened)
                    closed[:, 0] = 1
                    ids, sums = summed(np.concatenate([key >> _HALF, key & _LOW]), np.concatenate([opened, closed]))
                    yield from blocks(ids, sums, np.searchsorted(first_ids[1:-1], ids.astype(np.int64), side="right"))

    def write_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, ids, sums in merged(batches, 5):
            figures = np.zeros((first_ids[shard + 1] - first_ids[shard] + (shard == shards - 1), 5), np.int64)
            figures[ids.astype(np.int64) - first_ids[shard]] = sums
            before = figures[:, 0]
            row = [shard, write_array(folder, figures), [*_times(before), int((before > 2).sum())]]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["shard", "path", "times"])

    each_shard = spark.range(shards, numPartitions=shards)
    stored = by_shard(each_shard.mapInArrow(sum_figures, BLOCK_SCHEMA), shards).mapInArrow(write_figures, "shard bigint, path string, times array<bigint>")
    found = {row.shard: row for row in stored.collect()}
    times = np.array([row.times for row in found.values()] or [[0] * 5]).sum(axis=0)
    word_discounts = _discounts(times[:4])
    unused = write_array(folder, np.zeros(5, np.int64)) if len(found) < shards else ""
    return NgramModel(
        vocabulary.words,
        first_ids,
        vocabulary.n_tokens,
        tuple(pair_paths),
        tuple(found[s].path if s in found else unused for s in range(shards)),
        sum(row[3] for row in pairs),
        _discounts(np.sum([row[5] for row in pairs], axis=0)),
        word_discounts,
        float(np.dot(word_discounts, [times[0], times[1], times[4]])),
    )


def _log10_probabilities(lookup: _Lookup, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per token, its count in the training texts and the log of its probability after the token before it."""
    model = lookup.model
    ids, counts = lookup.find_words(hashes)
    figures = lookup.find_figures(np.append(ids, model.n_words))
    before = figures[:-1, 0]
    alone = np.maximum(before - _discount(before, model.word_discounts), 0) / max(model.n_pairs, 1)
    alone += (model.word_discount_total / model.n_pairs if model.n_pairs else 1.0) / (model.n_words + 1)
    opened = figures[:, 1]
    left_over = np.where(opened > 0, figures[:, 2:] @ np.array(model.pair_discounts) / np.maximum(opened, 1), 1.0)
    context = np.concatenate([[len(ids)], codes[:-1]])
    context[starts[:-1]] = len(ids)
    known = (np.append(ids, 0)[context] >= 0) & (ids[codes] >= 0)
    pairs = np.zeros(len(codes), np.int64)
    pairs[known] = lookup.find_pairs(_pair_keys(ids[codes], starts, model.n_words)[known])
    together = np.maximum(pairs - _discount(pairs, model.pair_discounts), 0) / np.maximum(opened[context], 1)
    return counts[codes], np.log10(together + left_over[context] * alone[codes])


def score_texts(documents: DataFrame, model: NgramModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a stored model.

    Returns one row per input row: the id column; ``n_tokens`` with the end
    token; ``n_known`` tokens that the training texts hold; ``train_tokens``;
    ``base_score``, the log10 probability under single-word counts plus one;
    ``score``, the model's log10 probability of the text; and ``perplexity``.
    A null text counts as empty: it is scored as an end token at once.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _lookup(model)
        for piece in pieces(batches):
            hashes, codes, starts = _tokens(piece.column("text"))
            counts, logs = _log10_probabilities(lookup, hashes, codes, starts)
            base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
            n, total = np.diff(starts), sums_between(logs, starts)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("id"),
                    pa.array(n),
                    pa.array(sums_between((counts > 0).astype(np.int64), starts)),
                    pa.array(np.full(len(n), model.n_tokens)),
                    pa.array(sums_between(base, starts)),
                    pa.array(total),
                    pa.array(10 ** np.minimum(-total / n, 300)),
                ],
                ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"],
            )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, perplexity double"
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether a row belongs to the fold that training leaves out; rows without an id are trained on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def score_held_out(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Train on all folds but one and score every document, marking those of the fold left out."""
    model = train_ngram_model(spark, documents.where(~held_out()))
    scored = score_texts(documents, model)
    return scored.withColumn("held_out", held_out())
