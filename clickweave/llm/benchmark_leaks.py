"""Benchmark questions in documents, also with other numbers, names and units.

Words are reduced to a template: numbers, names and units become placeholders.
Windows of template words are joined by hash with those of the benchmark. The
values that stood in the placeholders then have to correspond: one value of the
question always became the same value in the document. This is judged for each place where
the question may stand, as a document can hold its template more than once.
Windows that are mostly placeholders, and questions shorter than a window, say too
little as templates and are compared word by word. So are all windows of questions with
placeholders once more, as a name is not always written or placed so that it can be told.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.storage import may_contain, membership_filter, store
from clickweave.llm.words import Words, pieces, window_hashes, window_starts

WIDTH = 5
# Share of a question's windows that a document must hold, and of its slots that must correspond.
MIN_COVERED, MIN_CONSISTENT = 0.5, 0.9
# Share of a question's windows that count without placeholders, word by word.
MIN_LITERAL = 0.8
# Windows whose places differ by up to half as many inserted or missing words still belong together.
NEAR = 8

_NUMBER = r"^[+-]?\p{N}[\p{N}.,:/]*\p{L}{0,3}$"
_NAME = r"^\p{Lu}\p{Ll}+$"
_UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees watt watts volt volts joule joules"
).split()
_PLACEHOLDERS = {"number": "\x01number", "name": "\x01name", "unit": "\x01unit"}


class _Template:
    """The template words of a batch of texts, without words that are punctuation only."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.bare = pc.replace_substring_regex(words.distinct, r"^[^\p{L}\p{N}+-]+|[^\p{L}\p{N}]+$", "")
        number, name = (pc.match_substring_regex(self.bare, p).to_numpy(zero_copy_only=False) for p in (_NUMBER, _NAME))
        lower = pc.utf8_lower(self.bare)
        unit = pc.is_in(lower, pa.array(_UNITS)).to_numpy(zero_copy_only=False)
        ends = pc.match_substring_regex(words.distinct, r"[.!?:]\W*$").to_numpy(zero_copy_only=False)
        filled = pc.binary_length(self.bare).to_numpy(zero_copy_only=False) > 0
        words.distinct = pa.concat_arrays([lower, pa.array(_PLACEHOLDERS.values())])
        hashes, n = words.hashes(), len(lower)
        slot = np.select([number, unit], [1, 3], 0)
        codes = words.codes
        # A capital letter marks a name unless it starts a sentence.
        starts_sentence = np.concatenate([[True], ends[codes[:-1]]])[: len(codes)]
        starts_sentence[words.starts[:-1][words.counts > 0]] = True
        slots = np.where(name[codes] & ~starts_sentence & (slot[codes] == 0), 2, slot[codes])
        kept = filled[codes]
        self.starts = np.concatenate([[0], np.cumsum(kept)])[words.starts]
        self.codes, self.slots = codes[kept], slots[kept]
        self.words = hashes[self.codes]
        self.hashes = np.where(self.slots > 0, hashes[n + self.slots - 1], self.words)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and hash of each window, and whether it is a template: at most half are placeholders."""
        firsts, counts = window_starts(self.starts, WIDTH)
        filled = np.concatenate([[0], np.cumsum(self.slots > 0)])
        plain = filled[firsts + WIDTH] - filled[firsts] <= WIDTH // 2
        hashes = np.where(plain, window_hashes(self.hashes, WIDTH)[firsts], window_hashes(self.words, WIDTH)[firsts])
        return np.repeat(np.arange(len(counts)), counts), firsts, hashes.view(np.int64), plain

    def literal_windows(self, whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The exact words of each window that has a template as well; of all windows of texts with placeholders if asked."""
        firsts, counts = window_starts(self.starts, WIDTH)
        text = np.repeat(np.arange(len(counts)), counts)
        filled = np.concatenate([[0], np.cumsum(self.slots > 0)])
        slots = filled[firsts + WIDTH] - filled[firsts]
        chosen = np.diff(filled[self.starts])[text] > 0 if whole else (slots > 0) & (slots <= WIDTH // 2)
        text, firsts = text[chosen], firsts[chosen]
        return text, firsts, window_hashes(self.words, WIDTH)[firsts].view(np.int64), np.zeros(len(text), bool)

    def sequences(self, width: int, whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same for runs of ``width`` exact words, fewer than a window has; only whole texts if asked."""
        firsts, counts = window_starts(self.starts, width)
        text = np.repeat(np.arange(len(counts)), counts)
        if whole:
            alone = counts[text] == 1
            text, firsts = text[alone], firsts[alone]
        return text, firsts, window_hashes(self.words, width)[firsts].view(np.int64), np.zeros(len(text), bool)

    def values(self, first: int) -> list[str]:
        """What stands in a window's placeholders."""
        at = first + np.flatnonzero(self.slots[first : first + WIDTH])
        return pc.utf8_lower(self.bare.take(pa.array(self.codes[at]))).to_pylist()


# Bytes of text whose windows are built at once: every word opens up to five of them.
_PIECE_BYTES = 4 << 20


def _windows(texts: DataFrame, wanted: np.ndarray | None = None, widths: Iterable[int] = range(1, WIDTH)) -> DataFrame:
    """Windows of questions, or those of documents that may be among the wanted ones.

    A question of one of the ``widths`` is one window; in documents all runs of so many words are.
    """
    widths = list(widths)
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, piece_bytes=_PIECE_BYTES):
            template = _Template(piece.column("text"))
            kinds = [template.windows(), template.literal_windows(shared is None), *(template.sequences(width, shared is None) for width in widths)]
            width = np.repeat([WIDTH, WIDTH, *widths], [len(kind[0]) for kind in kinds])
            literal = np.repeat([False, True, *(False for _ in widths)], [len(kind[0]) for kind in kinds])
            text, first, hashes, plain = map(np.concatenate, zip(*kinds))
            if shared is not None:
                found = may_contain(shared.value, hashes)
                text, first, hashes, plain, width = text[found], first[found], hashes[found], plain[found], width[found]
                literal = literal[found]
            values = [template.values(i) if is_plain else [] for i, is_plain in zip(first.tolist(), plain.tolist())]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(text)), pa.array(hashes), pa.array(first - template.starts[text]), pa.array(plain), pa.array(literal), pa.array(width), pa.array(values, pa.list_(pa.string()))],
                ["id", "window", "place", "plain", "literal", "width", "slots"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(windows, f"id {kind}, window bigint, place bigint, plain boolean, literal boolean, width bigint, slots array<string>")


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of documents and benchmark questions they contain.

    Returns the two id columns; ``covered``, the share of the question's
    windows that the document holds, of all or of the templates among them,
    whichever is higher (at least ``MIN_COVERED``, or ``MIN_LITERAL`` word by word); ``consistent``, the
    share of the question's slot values that became one value (at least
    ``MIN_CONSISTENT``); and ``kind``: ``verbatim`` or, with other values in the
    slots, ``reparameterised``. They describe the best of the question's occurrences:
    windows at one distance from their place in the question, at about one
    distance, or anywhere in the document. Null and empty texts match nothing; a question of
    fewer than five words matches where exactly these words stand. Rows that repeat an id count as one document or
    question; rows without an id are not reported.
    """
    items = _windows(benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")))
    items = items.where("id is not null").select(F.struct("id", "literal").alias("item"), "window", F.col("place").alias("asked_at"), "plain", "width", F.col("slots").alias("asked")).distinct()
    items = store(items, "questions")
    sizes = items.groupBy("item").agg(F.count_distinct("window").alias("n_windows"), F.count_distinct(F.when(F.col("plain"), F.col("window"))).alias("n_plain"))
    widths = [row.width for row in items.where(F.col("width") < WIDTH).select("width").distinct().collect()]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = _windows(texts, membership_filter(items, "window"), widths).where("id is not null").drop("plain", "literal", "width").join(items, "window")
    start = F.col("place") - F.col("asked_at")
    found = found.groupBy("id", "item", "window", "plain", "slots", "asked", start.alias("start")).agg(F.lit(1).alias("one"))
    starts = (F.col("start"), F.floor(F.col("start") / NEAR), F.floor(F.col("start") / NEAR + 0.5), F.lit(0))
    occurrences = F.array(*(F.struct(F.lit(i).alias("by"), at.cast("bigint").alias("at")) for i, at in enumerate(starts)))
    found = found.withColumn("occurrence", F.explode(occurrences))
    # No slot counts as one slot that corresponds.
    pairs = F.when(F.size("asked") > 0, F.arrays_zip("asked", "slots")).otherwise(F.array(F.struct(F.lit("").alias("asked"), F.lit("").alias("slots"))))
    slots = found.select("id", "item", "occurrence", "window", "plain", F.explode(pairs).alias("slot")).select("id", "item", "occurrence", "window", "plain", "slot.asked", "slot.slots")
    per_slot = slots.groupBy("id", "item", "occurrence", "asked").agg(
        F.collect_set(F.struct("window", "plain")).alias("windows"), F.min("slots").alias("low"), F.max("slots").alias("high")
    )
    judged = per_slot.groupBy("id", "item", "occurrence").agg(
        F.array_distinct(F.flatten(F.collect_list("windows"))).alias("found"),
        F.avg((F.col("low") == F.col("high")).cast("double")).alias("consistent"),
        F.max((F.col("asked") != F.col("low")) | (F.col("asked") != F.col("high"))).alias("changed"),
    )
    templates = F.size(F.filter("found", lambda window: window.plain))
    passed = (
        judged.join(sizes, "item")
        .withColumn("covered", F.greatest(F.size("found") / F.col("n_windows"), templates / F.nullif("n_plain", F.lit(0))))
        .where((F.col("covered") >= F.when(F.col("item.literal"), MIN_LITERAL).otherwise(MIN_COVERED)) & (F.col("consistent") >= MIN_CONSISTENT))
    )
    best = passed.groupBy("id", F.col("item.id").alias("item")).agg(F.max(F.struct("covered", (~F.col("changed")).alias("verbatim"), "consistent")).alias("best"))
    return best.select(
        F.col("id").alias(id_column),
        F.col("item").alias(item_column),
        "best.covered",
        "best.consistent",
        F.when(F.col("best.verbatim"), "verbatim").otherwise("reparameterised").alias("kind"),
    )
