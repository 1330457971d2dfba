"""Byte-pair encoding with a compiled automaton.

The merges of a byte-level BPE vocabulary are compiled, one merge gadget after
the other, into a deterministic automaton over tokens that accepts exactly the
token sequences the merges produce. A pre-split word is encoded by running its
bytes through the vocabulary's byte trie and the automaton's transition table;
token ids are decoded by writing out the labels of their arcs.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

# Distinct words a task remembers before it starts over; bounds a worker's memory.
REMEMBERED_WORDS = 300_000

# The split pattern of byte-level BPE for texts below U+0558, where letters,
# numbers and white space can be spelled with the standard library's classes.
_LETTER, _NUMBER, _SPACE = r"[^\W\d_²³¹¼½¾]", r"[\d²³¹¼½¾]", r"\t-\r \x85\xa0"
_SPLIT = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?(?:(?!{_LETTER}|{_NUMBER})[^{_SPACE}])+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_BEYOND_SPLIT = re.compile("[՘-\U0010ffff]")
_SPACE_BEFORE_SPACE = re.compile(rf"[{_SPACE}] ")


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BpeAutomaton:
    """A deterministic automaton whose arcs are labelled with the tokens of a vocabulary.

    All arcs labelled ``t`` lead to one state, whose row of the transition table
    is ``table_after[t]``. A row holds one bit per column, and ``column[t]`` is
    the byte and bit for the arcs labelled ``t``: tokens that may follow the
    same states share a column. The table is bounded by the vocabulary.
    """

    def __init__(self, labels: list[bytes], base: list[int], merges: list[tuple[int, int, int]], special: dict[str, int]):
        self.labels, self.special = labels, special
        after, kind = np.zeros(len(labels), np.int32), np.full(len(labels), 1, np.int32)
        table = np.zeros((256, 32), np.uint8)
        # One state on which every byte loops. Column 1 stays empty, for tokens no merge can reach.
        kind[base], table[0, 0] = 0, 1
        states, kinds = [len(base)], [len(base), len(labels)]
        for a, b, c in merges:
            s, k = int(after[a]), int(kind[b])
            after[c] = after[b]
            states[after[b]] += 1
            if not table[s, k >> 3] >> (k & 7) & 1:
                continue
            # The gadget for a·b -> c: the state behind a loses its arc b; c runs beside the path a·b.
            if len(states) == len(table) or len(kinds) == 8 * table.shape[1]:
                table = np.pad(table, ((0, len(table) // 2), (0, table.shape[1] // 2)))
            if states[s] > 1:
                states[s] -= 1
                table[len(states)] = table[s]
                s = after[a] = len(states)
                states.append(1)
            if kinds[k] > 1:
                kinds[k] -= 1
                new = len(kinds)
                table[: len(states), new >> 3] |= (table[: len(states), k >> 3] >> (k & 7) & 1) << (new & 7)
                k = kind[b] = new
                kinds.append(1)
            table[s, k >> 3] &= 255 ^ (1 << (k & 7))
            kind[c] = kind[a]
            kinds[kind[a]] += 1
        rows = [row.tobytes() for row in table[: len(states), : (len(kinds) + 7) // 8]]
        self.table_after = [rows[s] for s in after]
        self.at_start = bytes([0b11111101] + [255] * (len(rows[0]) - 1))
        self.column = [(k >> 3, k & 7) for k in kind.tolist()]
        self.longest = max(map(len, labels))
        # The vocabulary's bytes as a trie: node -> byte -> next node, and the longest token read so far.
        self.trie: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        self.shorter = [-1] * len(labels)
        for t in sorted({*base, *(c for _, _, c in merges)}, key=lambda t: len(labels[t])):
            node = 0
            for byte in labels[t]:
                if byte not in self.trie[node]:
                    self.trie[node][byte] = len(self.trie)
                    self.trie.append({})
                    self.token_at.append(self.token_at[node])
                node = self.trie[node][byte]
            self.shorter[t], self.token_at[node] = self.token_at[node], t

    @classmethod
    def from_file(cls, path: str) -> BpeAutomaton:
        """Compile a byte-level BPE model stored in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, byte_of = stored["model"]["vocab"], _byte_of_symbol()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        labels = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            labels[i] = bytes(byte_of[x] for x in token) if token not in special else token.encode()
        for token, i in special.items():
            labels[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        return cls(labels, [vocabulary[x] for x in byte_of if x in vocabulary], merges, special)

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word.

        One path of the automaton spells the word. From each position the
        longest token that the state has an arc for is tried first; a position
        from which no arc leads on is left for good.
        """
        trie, labels, column, shorter = self.trie, self.labels, self.column, self.shorter
        ids: list[int] = []
        i, n, row, closed, t = 0, len(word), self.at_start, set(), -1
        while i < n:
            if t < 0:
                node = 0
                for byte in word[i : i + self.longest]:
                    if byte not in trie[node]:
                        break
                    node = trie[node][byte]
                t = self.token_at[node]
            at, bit = column[t]
            end = i + len(labels[t])
            if row[at] >> bit & 1 and end not in closed:
                ids.append(t)
                i, row, t = end, self.table_after[t], -1
                continue
            t = shorter[t]
            while t < 0:
                closed.add(i)
                back = ids.pop()
                i -= len(labels[back])
                row = self.table_after[ids[-1]] if ids else self.at_start
                t = shorter[back]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text whose bytes the arcs' labels spell; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


class TextEncoder:
    """Encodes whole texts with one automaton, remembering the words seen last."""

    def __init__(self, automaton: BpeAutomaton):
        self.automaton = automaton
        self.after_space = _Remembered(lambda word: self._encode(" " + word))
        self.special = re.compile("(" + "|".join(map(re.escape, automaton.special)) + ")") if automaton.special else None
        self.other_scripts = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def _encode(self, text: str) -> bytes:
        if _BEYOND_SPLIT.search(text):
            words = [text[i:j] for _, (i, j) in self.other_scripts.pre_tokenize_str(text)]
        else:
            words = _SPLIT.findall(text)
        ids = [t for w in words for t in self.automaton.encode_word(w.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.automaton.special:
                out.append(self.automaton.special[part].to_bytes(4, "little"))
            elif _SPACE_BEFORE_SPACE.search(part) or _BEYOND_SPLIT.search(part):
                out.append(self._encode(part))
            elif part:
                # No word of the split pattern spans a space that follows other characters.
                first, *rest = part.split(" ")
                out.append(self._encode(first))
                out.extend(map(self.after_space.__getitem__, rest))
        return b"".join(out)


class _Remembered(dict):
    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self.compute(key)
        if len(key) < 100:
            self[key] = value
        return value


def encode_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: the id column, ``n_tokens``, ``ids_sha256``
    (of the ids as little-endian unsigned 32-bit integers), ``decoded_sha256``
    (of the decoded text in UTF-8) and, with ``keep_ids``, ``token_ids``.
    A null text counts as empty and has no tokens. Repeated rows and null ids
    are kept as they are; other columns are ignored.
    """
    automaton = documents.sparkSession.sparkContext.broadcast(BpeAutomaton.from_file(tokenizer_path))
    kind = documents.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(automaton.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece = batch.slice(start, 500)
                packed, counts, id_digests, text_digests = [], [], [], []
                for text in piece.column(1).to_pylist():
                    ids = encoder.encode(text or "")
                    decoded = encoder.automaton.decode(np.frombuffer(ids, "<u4").tolist())
                    counts.append(len(ids) // 4)
                    id_digests.append(hashlib.sha256(ids).hexdigest())
                    text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
                    if keep_ids:
                        packed.append(ids)
                columns = [piece.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    values = pa.array(np.frombuffer(b"".join(packed), "<u4").astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), values))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_ids
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(encode, schema)
    return rows.withColumnRenamed("id", id_column)
