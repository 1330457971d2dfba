"""Quality rules from how public tokenisers cut a text.

Running text costs few tokens per character and uses many different tokens.
Text that a vocabulary has to spell out in small pieces or single bytes, or that
repeats a handful of tokens, is markup, debris or a list rather than prose.
How many characters a token usually has differs from language to language, so each
language's own texts set the band for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickweave.llm.length_histogram import tokens_per_word
from clickweave.llm.storage import store
from clickweave.llm.words import Words, mix, pieces, sums_between, window_hashes, window_starts

_SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Band:
    """What a script's running text keeps to; a text outside any bound is rejected.

    ``entropy_share`` is the entropy of the text's tokens over the highest that a
    text with as many tokens can have.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy_share: float


# Per script of most of a text's letters. The vocabularies hold whole words of
# the languages in Latin script, fewer of other alphabets, and single signs of
# East Asian scripts.
BANDS = {
    "latin": Band(1.6, 12.0, 0.05, 0.45),
    "cyrillic": Band(1.2, 12.0, 0.10, 0.45),
    "east_asian": Band(0.3, 4.0, 0.60, 0.40),
    "other": Band(0.3, 12.0, 0.70, 0.40),
}
_SCRIPTS = {
    "latin": "[A-Za-zÀ-ɏḀ-ỿ]",
    "cyrillic": "[Ѐ-ԯ]",
    "east_asian": "[぀-ヿ㐀-鿿가-힯]",
    "other": "[Ͱ-Ͽ԰-᷿Ⰰ-ⷿꀀ-꯿]",
}

# Texts with fewer tokens are too short for the bands of their script.
MIN_TOKENS = 50

# How far below its language's median a text's characters per token may lie, in distances
# from the median to the upper quartile. Debris lies below, so the upper half tells how far
# good texts spread; that is taken as at least a hundredth of the median.
MAX_DISTANCE, MIN_SPREAD = 4.0, 0.01


@lru_cache(maxsize=4)
def _processor(model: bytes) -> tuple[SentencePieceProcessor, np.ndarray]:
    vocabulary = SentencePieceProcessor(model_proto=model)
    return vocabulary, np.array([vocabulary.is_byte(i) for i in range(vocabulary.vocab_size())])


def _token_figures(words: Words, model: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, byte-fallback tokens and token entropy in bits of every text. Tokens never span words."""
    vocabulary, is_byte = _processor(model)
    encoded = vocabulary.encode(words.distinct.to_pylist(), num_threads=1) if len(words.distinct) else []
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    tokens = np.fromiter((t for ids in encoded for t in ids), np.int32, int(lengths.sum()))
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    of_bytes = np.diff(np.concatenate([[0], np.cumsum(is_byte[tokens])])[firsts])
    entropy = np.zeros(len(words.counts))
    for i, (start, end) in enumerate(zip(words.starts[:-1], words.starts[1:])):
        codes = words.codes[start:end]
        n = lengths[codes]
        if total := int(n.sum()):
            ends = np.cumsum(n)
            counts = np.bincount(tokens[np.repeat(firsts[codes] - ends + n, n) + np.arange(total)])
            shares = counts[counts > 0] / total
            entropy[i] = -(shares * np.log2(shares)).sum()
    return words.sums(lengths), words.sums(of_bytes), entropy


def _fertility(words: Words, ranks: bytes) -> np.ndarray:
    """Tokens of every text in a byte-level vocabulary, each word with a space before it."""
    return words.sums(tokens_per_word(words.distinct, ranks))


def _repeated_words(words: Words, width: int = 5) -> np.ndarray:
    """Per text, words inside a window of ``width`` words that the text holds at least twice."""
    positions, counts = window_starts(words.starts, width)
    hashes = window_hashes(words.hashes()[words.codes], width)[positions]
    text = np.repeat(np.arange(len(counts)), counts).astype(np.uint64)
    _, which, times = np.unique(mix(hashes + mix(text)), return_inverse=True, return_counts=True)
    repeated = positions[times[which] > 1]
    edges = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + width, -1)
    return sums_between((np.cumsum(edges)[:-1] > 0).astype(np.int64), words.starts)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    of_text = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    flat = lines.flatten()
    filled = pc.binary_length(pc.ascii_trim_whitespace(flat)).to_numpy(zero_copy_only=False) > 0
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False)[filled].astype(np.int64)
    of_text = of_text[filled]
    distinct = np.unique(of_text << 32 | codes) >> 32
    return np.bincount(of_text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _matches(words: Words, pattern: str) -> np.ndarray:
    return words.sums(pc.count_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False).astype(np.int64))


def judge_quality(
    documents: DataFrame, model_path: str, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """Measure every whole text and decide whether it is kept.

    ``model_path`` is a sentencepiece vocabulary with byte fallback, ``ranks_path``
    a byte-level rank file for many languages. Returns one
    row per input row: the id column; ``n_words``; ``word_chars`` (code points in
    words); ``n_symbols`` (mark-up signs); ``n_dup_lines`` (lines with a word that
    equal an earlier line); ``n_repeat_words`` (words in five-word windows that
    occur twice or more); ``base_failed`` (under 10 words, or over a fifth of them
    repeated); ``script``, ``chars_per_token``, ``byte_share`` and
    ``entropy_share`` (null without words); ``wide_chars_per_token``, by the rank
    file; ``least_chars_per_token``, its lowest value for the text's language and length;
    and ``kept``: not ``base_failed``, not below that value, and
    within the script's band if the text has at least ``MIN_TOKENS`` tokens.
    The lowest values come from all texts of a language that pass the base rules. Texts
    without a language, or in tables without that column, are grouped by script.
    A null text has no words and is not kept. Repeated rows and null ids stay.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    kind = documents.schema[id_column].dataType.simpleString()
    scripts = list(BANDS)
    bands = np.array([[b.min_chars_per_token, b.max_chars_per_token, b.max_byte_share, b.min_entropy_share] for b in BANDS.values()])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = piece.column("text")
            words = Words(texts)
            n = words.counts
            chars = words.sums(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64))
            repeated = _repeated_words(words)
            failed = (n < 10) | (100 * repeated > 20 * n)
            tokens, of_bytes, entropy = _token_figures(words, model)
            script = np.argmax([_matches(words, _SCRIPTS[s]) for s in scripts], axis=0)
            some = np.maximum(tokens, 1)
            per_token, byte_share = chars / some, of_bytes / some
            entropy_share = np.where(tokens > 1, entropy / np.log2(np.maximum(tokens, 2)), 1.0)
            low, high, most_bytes, least_entropy = bands[script].T
            inside = (per_token >= low) & (per_token <= high) & (byte_share <= most_bytes) & (entropy_share >= least_entropy)
            empty = tokens == 0
            wide = _fertility(words, ranks)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("id"),
                    piece.column("language"),
                    *(pa.array(x, pa.int64()) for x in (n, chars, _matches(words, _SYMBOLS), _repeated_lines(texts), repeated)),
                    pa.array(failed),
                    pa.array(np.array(scripts, object)[script], pa.string(), mask=empty),
                    *(pa.array(x, pa.float64(), mask=empty) for x in (per_token, byte_share, entropy_share, chars / np.maximum(wide, 1))),
                    pa.array(wide),
                    pa.array(~failed & (inside | (tokens < MIN_TOKENS))),
                ],
                COLUMNS,
            )

    language = F.lower(F.col(language_column).cast("string")) if language_column in documents.columns else F.lit(None).cast("string")
    rows = documents.select(F.col(id_column).alias("id"), language.alias("language"), F.col(text_column).alias("text"))
    measured = store(rows.mapInArrow(judge, f"id {kind}, {_FIGURES}").withColumn("language", F.coalesce("language", "script", F.lit(""))), "quality")
    quartiles = F.percentile_approx("wide_chars_per_token", [0.5, 0.75])
    usual = measured.where("not base_failed").groupBy("language").agg(quartiles.alias("usual"), F.percentile_approx("wide_tokens", 0.5).alias("usual_tokens"))
    # Stored, so that the planner knows how small it is and need not gather a language in one task.
    usual = store(usual, "bands")
    spread = F.greatest(F.col("usual")[1] - F.col("usual")[0], MIN_SPREAD * F.col("usual")[0])
    # Chance moves the mean of a shorter text further.
    chance = F.greatest(F.lit(1.0), F.sqrt(F.col("usual_tokens") / F.greatest("wide_tokens", F.lit(1))))
    judged = measured.join(usual, "language", "left").withColumn("least_chars_per_token", F.col("usual")[0] - MAX_DISTANCE * spread * chance)
    kept = F.col("kept") & F.coalesce(F.col("wide_chars_per_token") >= F.col("least_chars_per_token"), F.lit(True))
    return judged.withColumn("kept", kept).select(F.col("id").alias(id_column), *RESULT)


_FIGURES = (
    "language string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, "
    "script string, chars_per_token double, byte_share double, entropy_share double, wide_chars_per_token double, wide_tokens bigint, kept boolean"
)
COLUMNS = ["id", *(column.split()[0] for column in _FIGURES.split(", "))]
RESULT = [*(c for c in COLUMNS if c not in ("id", "language", "wide_tokens", "kept")), "least_chars_per_token", "kept"]
