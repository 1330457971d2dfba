"""Toxicity scores from a sparse linear model of hashed word groups.

The model is a logistic regression trained with FTRL-proximal: every coordinate
has its own learning rate, and the L1 penalty leaves few weights other than zero.
It learns online from a bounded sample of labelled texts in one task; the few
weights that are left are broadcast and score texts anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import Words, mix, pieces

WEIGHTS = 1 << 22
# Labelled texts that are learnt from at most. More would not change the words that matter.
MAX_TRAINING_ROWS = 20_000
PASSES = 2
RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 5.0, 1.0


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the coordinates of its words, word pairs and pairs with a word left out; 0 is always there."""
    words = Words(texts, lower=True)
    hashes = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    grams = [mix(hashes), mix(hashes[:-1] + mix(hashes[1:])), mix(hashes[:-2] + mix(hashes[2:] + np.uint64(1)))]
    grams = [(g % np.uint64(WEIGHTS - 1) + np.uint64(1)).astype(np.int32) for g in grams]
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        own = [g[start : max(start, end - gap)] for gap, g in enumerate(grams)]
        yield np.concatenate([np.zeros(1, np.int32), *own])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    shrunk = np.sign(z) * L1 - z
    return np.where(np.abs(z) > L1, shrunk / ((SMOOTHING + np.sqrt(n)) / RATE + L2), 0.0)


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def train_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> dict[int, float]:
    """Weights by coordinate, learnt from the documents that ``labels`` (id, ``toxic`` 0 or 1) marks.

    Labels that are null and ids without a document are left out; a null text is
    empty. Of more than ``MAX_TRAINING_ROWS`` labels, those whose ids have the
    smallest hashes are used. Without any, all scores will be one half.
    """
    turn = F.xxhash64(id_column)
    sample = labels.where("toxic is not null").select(id_column, F.col("toxic").cast("int"), turn.alias("turn")).orderBy("turn").limit(MAX_TRAINING_ROWS)
    rows = documents.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(sample), id_column)
    rows = rows.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(PASSES)))).repartition(1).sortWithinPartitions("pass", "turn")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
        for piece in pieces(batches):
            for at, label in zip(_features(piece.column("text")), piece.column("toxic").to_pylist()):
                at = np.unique(at)
                w = _weights(z[at], n[at])
                gradient = _probability(w.sum()) - label
                rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / RATE
                z[at] += gradient - rate * w
                n[at] += gradient**2
        weights = _weights(z, n)
        left = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(weights[left])], ["at", "weight"])

    return dict(map(tuple, rows.select("text", "toxic").mapInArrow(train, "at bigint, weight double").collect()))


def score_toxicity(documents: DataFrame, weights: dict[int, float], threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: the id column, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on, else 0).

    A null or empty text gets the score of the model's constant. Repeated rows
    and null ids stay; other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(WEIGHTS, np.float32)
        dense[list(shared.value)] = list(shared.value.values())
        for piece in pieces(batches):
            total = np.array([dense[np.unique(at[dense[at] != 0])].sum() for at in _features(piece.column("text"))])
            scores = _probability(total)
            columns = [piece.column("id"), pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "score", "predicted"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_column)
