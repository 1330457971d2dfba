"""Near-duplicate texts by one-permutation MinHash.

Each text's word shingles are hashed once. The range of the hashes is cut into
bins, the smallest hash of a bin is one value of the signature, and an empty bin
borrows the value of a bin that a fixed random sequence picks (optimal
densification). Texts that agree on a band of values meet in a bucket. In a
large bucket texts are compared with a centre only, which links the copies of
one original with as many pairs as there are copies. Members that are then still
apart are compared if their rarest shingles allow the similarity, so that a passage
that many texts share makes no pairs. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.storage import may_contain, membership_filter, store
from clickweave.llm.words import Words, mix, pieces, window_hashes
from clickweave.operators.graph import linked_components

# 32 bands of 4 values: two texts of similarity 0.8 miss each other in all bands once in 20 million times.
BINS, BANDS = 128, 32
_BIN_SHIFT = np.uint64(64 - 7)
_ATTEMPTS = 256
# Members of a bucket that are all compared with each other: at most 28 pairs.
SMALL_BUCKET = 8
# Bands whose large buckets get a centre. Most copies meet their original in one of these; the last step finds the rest.
CENTRE_BANDS = 8
# Counters that tell rare shingles from common ones; shingles may share one.
COUNTERS = 1 << 22


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles; a shorter text is one shingle."""
    words = Words(texts, lower=True)
    hashes = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    shingles = window_hashes(hashes, width)
    for start, end in zip(words.starts[:-1], words.starts[1:]):
        if end - start >= width:
            yield np.unique(shingles[start : end - width + 1])
        else:
            yield window_hashes(hashes[start:end], end - start) if end > start else np.zeros(0, np.uint64)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values per set; sets must not be empty."""
    values, filled = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    for row, hashes in enumerate(sets):
        bins = (hashes >> _BIN_SHIFT).astype(np.int64)
        firsts = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
        values[row, bins[firsts]], filled[row, bins[firsts]] = hashes[firsts], True
    rows, bins = np.nonzero(~filled)
    for attempt in range(_ATTEMPTS):
        picked = (mix(bins.astype(np.uint64) * np.uint64(_ATTEMPTS) + np.uint64(attempt + 1)) % np.uint64(BINS)).astype(np.int64)
        hit = filled[rows, picked]
        values[rows[hit], bins[hit]] = values[rows[hit], picked[hit]]
        rows, bins = rows[~hit], bins[~hit]
    for row, empty in zip(rows, bins):  # very few values: take the next filled bin
        values[row, empty] = values[row, (empty + np.flatnonzero(np.roll(filled[row], -empty))[0]) % BINS]
    return values


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One key per band, different from band to band."""
    size = BINS // BANDS
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for i in range(size):
        keys = mix(keys + signatures[:, i::size])
    return keys.view(np.int64)


def _sketch(texts: DataFrame, width: int) -> DataFrame:
    """Per text: id, size of its shingle set, a 128-bit key of the set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = list(_shingle_sets(piece.column("text"), width))
            full = [s for s in sets if len(s)]
            bands = iter(_bands(_signatures(full)) if full else [])
            keys = [np.array([mix(s).sum(), np.bitwise_xor.reduce(mix(s + s))]).tobytes() if len(s) else None for s in sets]
            rows = [next(bands) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands"],
            )

    return texts.mapInArrow(sketch, "id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _full_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The shingle sets of (at least) the given nodes, computed from their texts again."""
    wanted = texts.sparkSession.sparkContext.broadcast(membership_filter(nodes, "node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").fill_null(-1).to_numpy(zero_copy_only=False)
            for piece in pieces([batch.filter(pa.array(may_contain(wanted.value, ids)))]):
                packed = [s.tobytes() for s in _shingle_sets(piece.column("text"), width)]
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(packed, pa.binary())], ["node", "shingles"])

    return texts.mapInArrow(sets, "node bigint, shingles binary").join(nodes, "node", "left_semi")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` % of their union in common."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for a, b in zip(batch.column("one"), batch.column("other")):
                one, other = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = len(np.intersect1d(one, other, assume_unique=True))
                hits.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(hits, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(confirm, "a bigint, b bigint")


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """In how many sets the shingles of each counter are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                np.add.at(counts, _counters(np.frombuffer(shingles.as_buffer(), np.uint64)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    counted = sets.select("shingles").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    return counts


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) from different components that can have ``percent`` % of their union in common.

    With the shingles of all sets in one order, two such sets have their first
    common shingle so early that enough others can follow it. Rare shingles come
    first in that order, so few sets meet in one. Of the sets that meet in one,
    those outside its largest component are compared with the others: a group
    that is linked already makes no pairs, however large it is.
    """
    counts = sets.sparkSession.sparkContext.broadcast(_shingle_counts(sets))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.zeros(0, np.int64)] for _ in range(5)]
            for node, component, packed in zip(batch.column("node").to_pylist(), batch.column("component").to_pylist(), batch.column("shingles")):
                shingles = np.frombuffer(packed.as_buffer(), np.uint64)
                n, times = len(shingles), counts.value[_counters(shingles)]
                first = np.lexsort((shingles, times))[: n - (percent * n + 99) // 100 + 1]
                at = np.flatnonzero(times[first] > 1)
                for column, values in zip(columns, (np.full(len(at), node), np.full(len(at), component), np.full(len(at), n), shingles[first[at]].view(np.int64), n - at)):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["node", "component", "n_shingles", "shingle", "left"])

    rare = store(sets.select("node", "component", "shingles").mapInArrow(rarest, "node bigint, component bigint, n_shingles bigint, shingle bigint, left bigint"), "rare")
    sizes = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("components")).where("components > 1")
    met = store(rare.join(mixed.select("shingle", F.col("largest.component").alias("largest")), "shingle"), "met")
    other = met.select("shingle", F.col("node").alias("c"), F.col("n_shingles").alias("c_size"), F.col("left").alias("c_left"), F.col("component").alias("c_component"))
    enough = (100 + percent) * F.least("left", "c_left") >= percent * (F.col("n_shingles") + F.col("c_size"))
    pairs = met.where("component <> largest").join(other, "shingle").where((F.col("component") != F.col("c_component")) & enough)
    return pairs.select(F.least("node", "c").alias("a"), F.greatest("node", "c").alias("b")).distinct()


def _links(texts: DataFrame, different: DataFrame, width: int, percent: int) -> DataFrame | None:
    """Component (its smallest id) of every text that is linked with a different one; None without links.

    In a small bucket every two members are compared. In a larger one all members
    are compared with a centre: the member that meets the most texts in all
    buckets, which is the original of a group of copies if it is there. Members
    of larger buckets that then belong to different components are compared
    wherever their rarest shingles allow a link, so none is lost.
    """
    buckets = different.select(F.posexplode("bands").alias("band", "bucket"), "node", "n_shingles")
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = store(buckets.join(shared, "bucket"), "buckets")
    met = store(members.groupBy("node").agg(F.sum("n").alias("met"), F.max("n").alias("largest")), "met")
    sets = store(_full_sets(texts, met.select("node"), width), "shingles")
    few = members.where(F.col("n") <= SMALL_BUCKET)
    other = few.select("bucket", F.col("node").alias("c"), F.col("n_shingles").alias("c_size"))
    many = members.where((F.col("n") > SMALL_BUCKET) & (F.col("band") < CENTRE_BANDS)).join(met.select("node", "met"), "node")
    centres = many.groupBy("bucket").agg(F.max(F.struct("met", "node", "n_shingles")).alias("top"))
    centres = centres.select("bucket", F.col("top.node").alias("c"), F.col("top.n_shingles").alias("c_size"))
    pairs = _pairs(few.join(other, "bucket").where("node < c"), percent).union(_pairs(many.join(centres, "bucket"), percent))
    pairs = store(pairs.distinct(), "pairs")
    links = store(_confirmed(pairs, sets, percent), "links")
    components = None if links.isEmpty() else store(linked_components(links, "a", "b"), "components")

    crowded = different.join(met.where(F.col("largest") > SMALL_BUCKET), "node", "left_semi").select("node", "bands")
    if components is not None:
        crowded = crowded.join(components, "node", "left")
    own = F.coalesce("component", "node") if components is not None else F.col("node")
    crowded = store(crowded.select("node", "bands", own.alias("component")), "crowded")
    places = crowded.select("node", "component", F.explode("bands").alias("bucket"))
    mixed = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where((F.col("n") > 1) & (F.col("low") < F.col("high"))).select("bucket")
    apart = store(places.join(mixed, "bucket", "left_semi").select("node", "component").distinct(), "apart")
    if apart.isEmpty():
        return components
    pairs = _rare_pairs(store(sets.join(apart, "node"), "apart-sets"), percent).join(pairs, ["a", "b"], "left_anti")
    found = store(_confirmed(store(pairs, "pairs"), sets, percent), "links")
    if found.isEmpty():
        return components
    if components is not None:  # each text with its component's first is the shortest form of the links so far
        found = components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found)
    return store(linked_components(found, "a", "b"), "components")


def _pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members with their partners ``c`` whose sizes allow the similarity."""
    possible = 100 * F.least("n_shingles", "c_size") >= percent * F.greatest("n_shingles", "c_size")
    return members.where((F.col("node") != F.col("c")) & possible).select(F.least("node", "c").alias("a"), F.greatest("node", "c").alias("b"))


def near_duplicates(documents: DataFrame, width: int = 4, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts linked, directly or through others, by a Jaccard similarity of at least ``percent`` %.

    A text's set holds its distinct shingles of ``width`` words, lower-cased (A
    to Z); a shorter text is one shingle. Returns one row per input row: the id
    column (a whole number), ``n_shingles``, ``component_id`` (the group's
    smallest id) and ``kept`` (whether the row is its group's first). A null text
    or one without words has no shingles and is linked with nothing, and so is a
    row without an id (``component_id`` null, kept). Rows that repeat an id with
    the same text share its group and its verdict.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketches = store(_sketch(texts, width), "sketches")
    first = F.min(F.struct("id", "n_shingles", "bands")).alias("first")
    different = store(sketches.where("set_key is not null and id is not null").groupBy("set_key").agg(first).select("set_key", F.col("first.id").alias("node"), "first.n_shingles", "first.bands"), "different")
    components = _links(texts, different, width, percent)
    groups = different.select("set_key", "node")
    if components is not None:
        groups = groups.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("group"))
    else:
        groups = groups.withColumnRenamed("node", "group")
    component = F.when(F.col("id").isNotNull(), F.coalesce("group", "id"))
    return (
        sketches.select("id", "n_shingles", "set_key")
        .join(groups, "set_key", "left")
        .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component.isNull() | (component == F.col("id"))).alias("kept"))
    )
