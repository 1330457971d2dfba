"""Complete jobs ``job(spark, root)`` over a folder with the tables of a text corpus.

Tokeniser files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import (
    benchmark_leaks,
    bpe_automaton,
    collocations,
    importance_resampling,
    language_evidence,
    length_histogram,
    near_duplicates,
    ngram_model,
    quality_bands,
    toxicity,
    web_archive,
    winnowing,
)
from clickweave.session import new_work_dir
from clickweave.sources.tables import load_table


LANGUAGES = ["de", "en", "es", "fr"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and list what they hold per page."""
    path = f"{new_work_dir(spark, 'web-archive')}/archives"
    web_archive.write_archive(load_table(spark, root, "pages"), path)
    chunks = web_archive.read_archive(spark, path, payload=False)
    return chunks.where("last").select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, from a model trained on six sevenths of them."""
    return ngram_model.score_held_out(spark, load_table(spark, root, "documents"))


def identify_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host; letter groups are learnt from the documents."""
    likelihoods = language_evidence.learn_letter_groups(load_table(spark, root, "documents"), LANGUAGES)
    pages = language_evidence.page_evidence(load_table(spark, root, "pages"))
    return language_evidence.identify_languages(pages, likelihoods, LANGUAGES).withColumnRenamed("id", "page_id")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates.near_duplicates(load_table(spark, root, "documents"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality_bands.judge_quality(load_table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"), tokenizer("byte_bpe_multi_50k.tiktoken"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark question that it contains."""
    return benchmark_leaks.find_leaks(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the whole corpus under every context limit."""
    lengths = length_histogram.length_histogram(load_table(spark, root, "documents"), tokenizer("byte_bpe_50k.tiktoken"))
    return length_histogram.totals_per_limit(lengths)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    documents, held_out = load_table(spark, root, "documents"), ngram_model.held_out(folds=4)
    weights = toxicity.train_toxicity(documents, load_table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, weights).withColumn("held_out", held_out)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return bpe_automaton.encode_documents(load_table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), keep_ids=False)


def rank_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two and three words in every language."""
    return collocations.collocations(load_table(spark, root, "documents"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document."""
    return winnowing.compare_neighbours(load_table(spark, root, "documents"))


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw the twentieth of all documents that is most like the benchmark questions."""
    return importance_resampling.resample(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
