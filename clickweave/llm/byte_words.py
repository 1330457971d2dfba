"""Words cut at chosen ASCII characters, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD, _GAP, _BREAK = 0, 1, 2


def ascii_set(*ranges: tuple[int, int]) -> bytes:
    """The characters of inclusive code ranges below 128."""
    return bytes(code for first, last in ranges for code in range(first, last + 1))


class ByteWords:
    """The words of a batch of texts, A to Z lower-cased.

    Words are the runs of characters outside ``gaps`` and ``breaks``; both are
    ASCII, so a character of several bytes is never cut. Word ``i`` is
    ``distinct[codes[i]]``, text ``t`` has the words from ``starts[t]`` to
    ``starts[t + 1]``, and ``joined[i]`` tells whether word ``i + 1`` follows in
    the same text with no character of ``breaks`` between. A null text has none.
    """

    def __init__(self, texts: pa.Array, gaps: bytes, breaks: bytes = b""):
        texts = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        kind = np.zeros(256, np.uint8)
        kind[np.frombuffer(gaps, np.uint8)], kind[np.frombuffer(breaks, np.uint8)] = _GAP, _BREAK
        kinds = kind[data]
        inside = kinds == _WORD
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
        begins = np.flatnonzero(first)
        ends = np.concatenate([[0], np.cumsum(np.flatnonzero(last) + 1 - begins)])
        words = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside])])
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.distinct = encoded.dictionary
        self.starts = np.searchsorted(begins, offsets)
        breaks_before = np.searchsorted(np.flatnonzero(kinds == _BREAK), begins)
        text = np.repeat(np.arange(len(texts)), np.diff(self.starts))
        self.joined = np.append((breaks_before[1:] == breaks_before[:-1]) & (text[1:] == text[:-1]), False)[: len(begins)]
