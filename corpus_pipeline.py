"""Cleans and encodes a document corpus in five stages.

Each stage takes ``(spark, docs, root)`` and works on all documents that the one
before it kept. Between stages the documents are written as Parquet and read
again, so that a lost executor never reaches back past a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import benchmark_leaks, bpe_automaton, language_evidence, near_duplicates, quality_bands
from clickweave.llm.jobs import LANGUAGES, tokenizer
from clickweave.llm.storage import store
from clickweave.sources.tables import load_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents with rejected ids; a row without an id stays.

    The ids are stored first. Their measured size then decides whether the texts
    have to be shuffled to apply them, and no other work runs beside that.
    """
    return docs.join(store(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language is clear. A document's source takes the place of a page's host."""
    likelihoods = language_evidence.learn_letter_groups(docs, LANGUAGES)
    nothing = F.lit(None).cast("string")
    evidence = docs.select(
        F.col("doc_id").alias("id"), "text", F.lower("lang").alias("declared"), nothing.alias("suffix"), nothing.alias("domain"), F.col("source").alias("host")
    )
    languages = language_evidence.identify_languages(evidence, likelihoods, LANGUAGES)
    return _without(docs, languages.where("not coalesce(accepted, false)").withColumnRenamed("id", "doc_id"))


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return _without(docs, quality_bands.judge_quality(docs, tokenizer("piece_bpe_32k.model"), tokenizer("byte_bpe_multi_50k.tiktoken")).where("not kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near duplicates: at least 80 % of five-word shingles in common."""
    return _without(docs, near_duplicates.near_duplicates(docs, width=5).where("not kept"))


def no_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return _without(docs, benchmark_leaks.find_leaks(docs, load_table(spark, root, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode what is left: ids, token counts and digests per document."""
    return bpe_automaton.encode_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark", no_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = load_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, root), "corpus")
    return docs
