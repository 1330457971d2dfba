"""Exact token counts for every context limit from one histogram of document lengths."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.storage import store

# The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern takes it. It is matched with a look ahead, which the
# tokenizer can't do over very long runs, so these are cut out first.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_BLOCK = 4096


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def count_tokens(text: str, ranks: bytes) -> int:
    """Tokens of a text. A long gap is one piece, but its last character goes with the word behind it."""
    encoding, n, start = _encoding(ranks), 0, 0
    if len(text) < 10_000:
        return len(encoding.encode_ordinary(text))
    for gap in _LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        n += len(encoding.encode_ordinary(text[start : gap.start()]))
        n += len(_encoding(ranks, "(?s:.+)").encode_ordinary(text[gap.start() : end]))
        start = end
    return n + len(encoding.encode_ordinary(text[start:]))


def tokens_per_word(words: pa.Array, ranks: bytes) -> np.ndarray:
    """Tokens of each word with a space before it. No token reaches over a space into the next word, so one call does for all."""
    n = np.zeros(len(words), np.int64)
    # Other white space could form long gaps, so words that hold any are taken one by one.
    alone = pc.match_substring_regex(words, r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]").to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(alone):
        n[i] = count_tokens(f" {words[i].as_py()}", ranks)
    others = words.filter(pa.array(~alone))
    if len(others):
        sizes = pc.binary_length(others).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        tokens = _encoding(ranks).encode_to_numpy(" " + " ".join(others.to_pylist()), disallowed_special=())
        ends = np.cumsum(_token_sizes(ranks)[tokens])
        n[~alone] = np.diff(np.searchsorted(ends, np.cumsum(sizes), side="right"), prepend=0)
    return n


@lru_cache(maxsize=4)
def _token_sizes(ranks: bytes) -> np.ndarray:
    pairs = [line.split() for line in ranks.splitlines() if line]
    sizes = np.zeros(max(int(r) for _, r in pairs) + 1, np.int64)
    for token, rank in pairs:
        sizes[int(rank)] = len(base64.b64decode(token))
    return sizes


def length_histogram(documents: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """Documents per encoded length: ``n_tokens``, ``documents``. Null texts have length 0; repeated rows count each."""
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                n = count_tokens(text or "", ranks)
                counts[n] = counts.get(n, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["n_tokens", "documents"])

    partial = documents.select(F.col(text_column)).mapInArrow(count, "n_tokens bigint, documents bigint")
    return partial.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def totals_per_limit(histogram: DataFrame) -> DataFrame:
    """What a corpus holds under every context limit that is the length of a document.

    Returns one row per ``context_limit``: ``documents`` of exactly that length;
    ``documents_over`` it; ``quantile``, the share of documents up to it;
    ``tokens_within``, the tokens of documents up to it; and ``tokens_truncated``,
    the tokens if every document is cut at the limit. Up to the next row's limit,
    each further token of context adds ``documents_over`` tokens. The sums run
    within blocks of lengths and over the blocks' totals, so no task needs all rows.
    """
    sized = store(histogram, "lengths").withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    totals = sized.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    outside = totals.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("after"),
        F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    over = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("after")
    reached = F.sum("documents").over(up_to) + F.col("before")
    within = F.sum("tokens").over(up_to) + F.col("tokens_before")
    return (
        sized.join(outside, "block")
        .select(F.col("n_tokens").alias("context_limit"), "documents", over.alias("documents_over"), reached.alias("reached"), within.alias("tokens_within"))
        .withColumn("quantile", F.col("reached") / (F.col("reached") + F.col("documents_over")))
        .withColumn("tokens_truncated", F.col("tokens_within") + F.col("context_limit") * F.col("documents_over"))
        .drop("reached")
    )
