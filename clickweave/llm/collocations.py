"""Phrases whose words stand together far more often than their parts do.

Words that are frequent enough to be part of a phrase are numbered by frequency,
so most pairs of neighbouring words have two small numbers. The plane of number
pairs is cut into square tiles. Tiles of small numbers that a task hits often
are counted by address, one cell per pair; in all others the pairs are sorted
and counted. Frequent pairs are then numbered by frequency themselves, and a
phrase of one word more is again a pair: of a numbered phrase and a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.byte_words import ByteWords, ascii_set
from clickweave.llm.mapped_arrays import BLOCK_SCHEMA, blocks, by_shard, merged
from clickweave.llm.mapped_tables import MappedTable, shard_of, write_mapped_table
from clickweave.llm.storage import store
from clickweave.llm.words import mix, pieces
from clickweave.operators.sequence import with_dense_index

_GAPS, _BREAKS = b" \t", b".,;:!?" + ascii_set((0x0A, 0x0D))
# Cells along a tile's side, and tiles along each side of the square that may be counted by address.
SIDE, GRID = 1024, 2
# A tile is counted by address once a piece of text has a pair for so many of its cells.
_CELLS_PER_PAIR = 64
# Bytes of text whose words are counted at once.
_PIECE_BYTES = 2 << 20
_LOW, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)


class _PairCounts:
    """Counts of pairs of numbers within one task. Tiles counted by address stay until the task ends."""

    def __init__(self) -> None:
        self.tiles: dict[int, np.ndarray] = {}

    def add(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count pairs; returns the sorted keys and counts of those outside the tiles counted by address."""
        near = (left < GRID * SIDE) & (right < GRID * SIDE)
        tile = np.where(near, left // SIDE * GRID + right // SIDE, GRID * GRID)
        hits = np.bincount(tile, minlength=GRID * GRID + 1)[: GRID * GRID]
        for number in np.flatnonzero(hits > 0):
            if number in self.tiles or hits[number] * _CELLS_PER_PAIR >= SIDE * SIDE:
                inside = tile == number
                cells = np.bincount(left[inside] % SIDE * SIDE + right[inside] % SIDE, minlength=SIDE * SIDE)
                self.tiles[number] = self.tiles.get(number, np.uint32(0)) + cells.astype(np.uint32)
                tile[inside] = -1
        sparse = tile >= 0
        return np.unique(left[sparse].astype(np.uint64) << _HALF | right[sparse].astype(np.uint64), return_counts=True)

    def counted_by_address(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for number, cells in self.tiles.items():
            row, column = divmod(int(number), GRID)
            used = np.flatnonzero(cells)
            left, right = used // SIDE + row * SIDE, used % SIDE + column * SIDE
            yield left.astype(np.uint64) << _HALF | right.astype(np.uint64), cells[used]


def _texts(documents: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    return documents.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))


def _words_by_lang(piece: pa.RecordBatch) -> tuple[ByteWords, np.ndarray, list[str], np.ndarray]:
    """A piece's words; its languages and different words in each, and which of them every word is."""
    words = ByteWords(piece.column("text"), _GAPS, _BREAKS)
    langs = piece.column("lang").dictionary_encode()
    lang_of_word = np.repeat(langs.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(words.starts))
    distinct, which = np.unique(lang_of_word * len(words.distinct) + words.codes, return_inverse=True)
    return words, distinct, langs.dictionary.to_pylist(), which


def _count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every word in every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, piece_bytes=_PIECE_BYTES):
            words, distinct, langs, which = _words_by_lang(piece)
            lang, word = np.divmod(distinct, max(len(words.distinct), 1))
            columns = [pa.array(langs, pa.string()).take(pa.array(lang)), words.distinct.take(pa.array(word)).cast(pa.string()), pa.array(np.bincount(which, minlength=len(distinct)))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    return texts.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _word_hash(lang: str, word: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{lang}\n{word}".encode())


def _hash_words(words: DataFrame) -> DataFrame:
    """The rows (lang, word, id) as (key, value)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.fromiter(map(_word_hash, batch.column("lang").to_pylist(), batch.column("word").to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("id")], ["key", "value"])

    return words.select("lang", "word", "id").mapInArrow(rows, "key bigint, value bigint")


def _hash_pairs(pairs: DataFrame) -> DataFrame:
    """The rows (left, last, id) as (key, value)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, last = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.uint64) for c in ("left", "last"))
            yield pa.RecordBatch.from_arrays([pa.array(mix(left << _HALF | last).view(np.int64)), batch.column("id")], ["key", "value"])

    return pairs.select("left", "last", "id").mapInArrow(rows, "key bigint, value bigint")


def _phrase_numbers(ids: np.ndarray, joined: np.ndarray, tables: tuple[MappedTable, ...]) -> np.ndarray:
    """Number of the phrase that starts at every word and is one word longer per table, or -1."""
    phrases = ids
    for words, table in enumerate(tables, start=1):
        left, last, at = _neighbours(phrases, ids, joined, words)
        keys, which = np.unique(left.astype(np.uint64) << _HALF | last.astype(np.uint64), return_inverse=True)
        phrases = np.full(len(ids), -1, np.int64)
        phrases[at] = table.find(mix(keys))[which]
    return phrases


def _neighbours(phrases: np.ndarray, ids: np.ndarray, joined: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a numbered phrase of ``words`` words and a numbered word after it, and where they start.

    What follows the phrase's first word must be a numbered phrase too, or the
    longer one could not be frequent.
    """
    n = max(len(ids) - words, 0)
    at = np.flatnonzero((phrases[:n] >= 0) & joined[:n] & (phrases[1 : n + 1] >= 0) & (ids[words:] >= 0))
    return phrases[at], ids[at + words], at


def _count_pairs(texts: DataFrame, vocabulary: MappedTable, tables: tuple[MappedTable, ...], least: int) -> DataFrame:
    """Phrases of one word more than the last of the tables holds, as (left, last, n), found at least ``least`` times."""
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        return blocks(keys, counts.astype(np.int64)[:, None], shard_of(mix(keys), shards))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _PairCounts()
        for piece in pieces(batches, piece_bytes=_PIECE_BYTES):
            words, distinct, langs, which = _words_by_lang(piece)
            lang, word = np.divmod(distinct, max(len(words.distinct), 1))
            names = words.distinct.to_pylist()
            hashes = np.fromiter((_word_hash(langs[i], names[j]) for i, j in zip(lang.tolist(), word.tolist())), np.uint64, len(distinct))
            ids = vocabulary.find(hashes)[which]
            phrases = _phrase_numbers(ids, words.joined, tables)
            left, last, _ = _neighbours(phrases, ids, words.joined, len(tables) + 1)
            yield from packed(*pairs.add(left, last))
        for keys, counts in pairs.counted_by_address():
            yield from packed(keys, counts)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, counts in merged(batches, 1):
            often = counts[:, 0] >= least
            keys = keys[often]
            columns = [pa.array((keys >> _HALF).astype(np.int64)), pa.array((keys & _LOW).astype(np.int64)), pa.array(counts[often, 0])]
            yield pa.RecordBatch.from_arrays(columns, ["left", "last", "n"])

    return by_shard(texts.mapInArrow(count, BLOCK_SCHEMA), shards).mapInArrow(total, "left bigint, last bigint, n bigint")


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """Rows with their ``id``: 0 for the most frequent, then 1, and so on."""
    rows = store(with_dense_index(rows, [F.desc("n"), *rows.drop("n").columns], "id"), name)
    if rows.where(F.col("id") >= 2**32).limit(1).count():
        raise ValueError("there is room for 2**32 different words, and as many phrases of each length")
    return rows


def count_phrases(documents: DataFrame, max_words: int = 3, least: int = 10, text_column: str = "text", lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Frequent phrases as (lang, words, a), single words included, and all word occurrences as (lang, n)."""
    texts = _texts(documents, text_column, lang_column)
    counted = store(_count_words(texts), "words")
    words = _numbered(counted.where(F.col("n") >= least), "frequent-words")
    vocabulary = write_mapped_table(_hash_words(words), "vocabulary")
    last = words.select(F.col("id").alias("last"), F.col("word").alias("last_word"))
    found = words.select("id", "lang", F.array("word").alias("words"), F.col("n").alias("a"))
    levels, tables = [found], []
    for length in range(2, max_words + 1):
        pairs = _count_pairs(texts, vocabulary, tuple(tables), least)
        pairs = _numbered(pairs, "phrases") if length < max_words else store(pairs.withColumn("id", F.lit(-1).cast("bigint")), "phrases")
        if length < max_words:
            tables.append(write_mapped_table(_hash_pairs(pairs), "phrase-numbers"))
        before = levels[-1].select(F.col("id").alias("left"), "lang", F.col("words").alias("before"))
        named = pairs.join(before, "left").join(last, "last")
        levels.append(store(named.select("id", "lang", F.concat("before", F.array("last_word")).alias("words"), F.col("n").alias("a")), "named-phrases"))
    phrases = levels[0].drop("id")
    for level in levels[1:]:
        phrases = phrases.unionByName(level.drop("id"))
    return phrases, counted.groupBy("lang").agg(F.sum("n").alias("n"))


def _exact_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)) in whole numbers of up to 38 digits."""
    a, left, right = (x.cast("decimal(16,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(
    documents: DataFrame, max_words: int = 3, least: int = 10, top: int = 2000, swallowed: int = 50, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words found at least ``least`` times.

    Texts are lower-cased (A to Z) and cut into pieces at punctuation and line
    ends, and these into words at spaces and tabs. ``n`` counts a language's
    words, ``a`` the phrase's occurrences within pieces, ``l`` and ``r`` those of
    the two parts where it is cut; of all cuts the one with the lowest ``score``
    counts, floor(1,000,000 a a / (l r)), then the earliest. A phrase is dropped
    if a longer frequent one that contains it has at least ``swallowed`` % of its
    occurrences. Ranks go by score, ``a`` and the phrase's bytes. A null text is
    empty, a null language is ``und``, and repeated rows count each time.
    """
    phrases, totals = count_phrases(documents, max_words, least, text_column, lang_column)
    candidates = phrases.where(F.size("words") > 1)
    counts = phrases.select("lang", F.array_join("words", " ").alias("part"), F.col("a").alias("found"))
    size = F.size("words")
    cuts = candidates.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("rest"),
    )
    cuts = cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("found").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("part").alias("rest"), F.col("found").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumn("score", _exact_score(F.col("a"), F.col("l"), F.col("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda i: F.array_join(F.slice("words", i, length), " ")))
    )
    longer = candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < swallowed * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
