"""Document fingerprints by winnowing, in DataFrame functions alone.

Every run of ``GRAM`` tokens is hashed. Of every ``WINDOW`` neighbouring hashes
the smallest is chosen, the last one where several are equal. Two texts that
share ``GRAM + WINDOW - 1`` tokens in a row therefore share a chosen hash, and
its positions tell where. A token is a run of up to 16 letters or digits, or any
other visible character. In scripts without spaces between words that is every
character.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The window is a power of two.
GRAM, WINDOW = 5, 8
# Digits and the letters of alphabets that put spaces between words; U+0E00 begins with Thai.
_TOKEN = r"[0-9a-z\u00C0-\u0DFF\uAC00-\uD7A3]{1,16}|\S"
# Texts are cut into tokens in parts of up to so many characters, between words where there are spaces.
_PART = r"(?s).{1,32768}(?!\S)|.{1,32768}"
# Windows that are searched together; a hash and its place among them share 64 bits.
_SPAN, _PLACES = 32_768, 65_536


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chosen(tokens: Column, first: Column) -> Column:
    """Chosen hashes, with their positions, of the windows that start at ``first`` and the ``_SPAN`` - 1 after it.

    Neither a hash nor a smallest value counts what lies past the end of the text.
    """
    gram = lambda i: F.xxhash64(*[F.get(tokens, first + i + j) for j in range(GRAM)])
    packed = lambda i: gram(i).bitwiseAND(F.lit(-_PLACES)).bitwiseOR(_PLACES - 1 - i)
    last = F.least(F.size(tokens) - GRAM - first, F.lit(_SPAN + WINDOW - 2))
    grams = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), packed)
    # From the smallest of each one value to that of two, of four and so on.
    wider = lambda width: lambda all_: F.transform(all_, lambda x, i: F.least(x, F.get(all_, i + width)))
    smallest = grams
    for doublings in range(WINDOW.bit_length() - 1):
        smallest = _once(smallest, wider(1 << doublings))
    windows = F.slice(smallest, F.lit(1), F.greatest(last - WINDOW + 2, F.lit(1)))
    place = lambda x: first + (_PLACES - 1 - x.bitwiseAND(F.lit(_PLACES - 1))).cast("int")
    return F.transform(F.array_distinct(windows), lambda x: F.struct(F.shiftright(x, 16).alias("hash"), place(x).alias("position")))


def fingerprint(text: Column) -> Column:
    """The chosen hashes of a text, as an array of (hash, position) in order; positions count tokens from 0.

    A text of fewer than ``GRAM`` tokens has one hash, of all its tokens. A text
    that is null or has no visible character has none.
    """
    parts = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_PART), F.lit(0))
    tokens = F.flatten(F.transform(parts, lambda part: F.transform(F.regexp_extract_all(part, F.lit(_TOKEN), F.lit(0)), lambda token: F.xxhash64(token))))
    last_window = lambda t: F.greatest(F.size(t) - GRAM - WINDOW + 1, F.lit(0))
    chosen = lambda t: F.flatten(F.transform(F.sequence(F.lit(0), last_window(t), F.lit(_SPAN)), lambda first: _chosen(t, first)))
    # The last choice of one span may be the first of the next.
    once = lambda found: F.filter(found, lambda x, i: (i == 0) | (x["position"] != F.get(found, i - 1)["position"]))
    nothing = F.array().cast("array<struct<hash:bigint,position:int>>")
    return _once(tokens, lambda t: F.when(F.size(t) > 0, _once(chosen(t), once)).otherwise(nothing))


def as_text(prints: Column) -> Column:
    """A fingerprint as text: every hash in hexadecimal digits, with its position."""
    return F.array_join(F.transform(prints, lambda p: F.concat(F.lower(F.hex(p["hash"])), F.lit("@"), p["position"].cast("string"))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Share of two fingerprints' different hashes that both have, from 0 to 1; two empty ones are alike."""
    both, either = F.size(F.array_intersect(one["hash"], other["hash"])), F.size(F.array_union(one["hash"], other["hash"]))
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)


def _borders(documents: DataFrame) -> list[int]:
    """Ids that cut the table into about as many equal slices as a shuffle has partitions, highest first."""
    slices = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / slices for i in range(1, slices + 1)]
    found = documents.agg(F.percentile_approx("id", shares, 20 * slices).alias("ids"), F.max("id").alias("last")).first()
    return sorted({*(found.ids or []), found.last} - {None}, reverse=True) or [0]


def _slice_of(key: Column, borders: list[int]) -> Column:
    """Number, from 0, of the slice that a key belongs to: each starts with its border and goes down from there."""
    width = isqrt(len(borders)) + 1
    rows = [borders[i : i + width] for i in range(0, len(borders), width)]
    not_below = lambda ids: F.size(F.filter(ids, lambda border: border >= key))
    constant = lambda value, kind: F.from_json(F.lit(str(value)), kind)
    row = F.greatest(not_below(constant([r[0] for r in rows], "array<bigint>")), F.lit(1))
    return (row - 1) * width + not_below(F.get(constant(rows, "array<array<bigint>>"), row - 1)) - 1


def with_next(documents: DataFrame, columns: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Rows (id, text) with the ``columns`` of their text, and ``next_<name>`` of the next row by descending id.

    The row after the last is the first. Texts are shuffled once, into slices of
    neighbouring ids. The first row of a slice is sent to the slice before it
    too, as a guest behind all others, so that every row finds its next there.
    """
    borders = _borders(documents)
    key = F.coalesce("id", F.lit(-(2**63)))
    own = _slice_of(key, borders)
    home = F.struct(own.alias("slice"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(own - 1, F.lit(len(borders))).alias("slice"), F.lit(True).alias("guest"))
    first = F.array_contains(F.from_json(F.lit(str(borders)), "array<bigint>"), key)
    sent = documents.select("id", "text", F.inline(F.when(first, F.array(home, before)).otherwise(F.array(home))))
    computed = sent.repartitionById(len(borders), F.col("slice")).withColumns(columns(F.col("text")))
    names = ["text", *columns(F.col("text"))]
    order = Window.partitionBy("slice").orderBy("guest", F.desc_nulls_last("id"), "text")
    return computed.withColumns({f"next_{name}": F.lead(name).over(order) for name in names}).where("not guest").drop("slice", "guest")


def compare_neighbours(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both with it and with the next document.

    The edited copy ends with the beginning of the next document, by descending
    id, in place of its own second half. Returns one row per input row: the id
    column (a whole number), ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` as text, ``near_edited`` and ``near_next``. A null text
    counts as empty. Rows without an id come last; rows that repeat one follow
    each other by text.
    """
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    pairs = with_next(rows, lambda text: {"prints": fingerprint(text)})
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    # A one-row generator computes the edited text and its fingerprint once for all columns that use them.
    pairs = pairs.select("*", F.inline(F.array(F.struct(edited.alias("edited")))))
    pairs = pairs.select("*", F.inline(F.array(F.struct(fingerprint(F.col("edited")).alias("edited_prints")))))
    return pairs.select(
        F.col("id").alias(id_column),
        n.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("prints")).alias("fingerprint"),
        as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )
