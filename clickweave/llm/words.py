"""Texts as arrays of words, for operators that work on every word of a corpus.

Words are maximal runs of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that are split at once; bounds the arrays a task holds.
PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded text size; a longer text gets a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > piece_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


class Words:
    """The words of a batch of texts.

    Word ``i`` is ``distinct[codes[i]]``; text ``t`` has the words from
    ``starts[t]`` to ``starts[t + 1]``. A null text has none.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        words = lists.flatten()
        filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        if not filled.all():
            starts = np.concatenate([[0], np.cumsum(filled)])[starts]
            words = words.filter(pa.array(filled))
        encoded = words.dictionary_encode()
        self.starts = starts
        self.counts = np.diff(starts)
        self.codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.distinct = encoded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per distinct word."""
        digest = xxhash.xxh3_64_intdigest
        return np.fromiter(map(digest, self.distinct.cast(pa.binary()).to_pylist()), np.uint64, len(self.distinct))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value per distinct word over its words."""
        return sums_between(values[self.codes], self.starts)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def sums_between(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring starts."""
    return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` neighbouring word hashes, in order; no run gives no hash."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = mix(out + words[i : i + n] + np.uint64(i + 1))
    return out


def window_starts(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the windows that lie within one text, and the number of them in each text."""
    counts = np.maximum(np.diff(starts) - width + 1, 0)
    firsts = np.repeat(starts[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return firsts + np.arange(counts.sum()), counts
