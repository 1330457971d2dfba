"""Language identification that weighs a text against what surrounds it.

Four kinds of evidence are combined by Bayes' rule: the likelihood of the text's
letter groups, the language that the markup declares, the suffix of the address,
and how often the text's host uses each language. How far declarations and
suffixes can be trusted, and what a host usually writes, is counted over all
texts. Hosts with few texts lean on their domain, and domains on the whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.storage import store
from clickweave.llm.words import pieces

GROUPS = 1 << 15
# A text counts as at most so many independent letter groups, as neighbours tell much the same.
MAX_EVIDENCE = 60.0
# Texts that the level above counts for, when a domain or host has few of its own.
PRIOR_WEIGHT = 5.0
# A text is accepted if its language is at least this likely.
MIN_CONFIDENCE = 0.6
# A text is in none of the languages if its letter groups are on average e^3 (20) times
# less likely than in a language's own texts, and more in short texts, where chance weighs more.
MAX_SURPRISE, CHANCE = 3.0, 4.0

_HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", re.IGNORECASE)


def _groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for every three neighbouring bytes of lower-cased text, and where each text's start."""
    texts = pc.ascii_lower(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\p{L}]+", " "))
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8).astype(np.uint32)
    codes = np.zeros(len(data), np.uint32)
    codes[:-2] = (data[:-2] * np.uint32(961) + data[1:-1] * np.uint32(31) ** 3 + data[2:] * np.uint32(7919)) % np.uint32(GROUPS)
    return codes, np.concatenate([[0], np.cumsum(sizes)])


def learn_letter_groups(documents: DataFrame, languages: list[str], text_column: str = "text", language_column: str = "lang") -> np.ndarray:
    """Log-likelihood of every letter group in every language, from all documents marked with one of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), GROUPS), np.int64)
        for piece in pieces(batches):
            for i, language in enumerate(languages):
                mine = piece.filter(pc.equal(piece.column("language"), language))
                counts[i] += np.bincount(_groups(mine.column("text"))[0], minlength=GROUPS)
        language, group = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(group), pa.array(counts[language, group])], ["language", "group", "n"])

    rows = documents.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    counted = rows.mapInArrow(count, "language bigint, group bigint, n bigint").groupBy("language", "group").agg(F.sum("n"))
    total = np.full((len(languages), GROUPS), 0.05)
    for language, group, n in counted.collect():
        total[language, group] += n
    return np.log(total / total.sum(axis=1, keepdims=True))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``id``, visible ``text``, ``declared`` language, ``suffix``, ``domain`` and ``host`` of web pages (page_id, url, html)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            markup = [x or "" for x in piece.column("html").to_pylist()]
            declared = [m[1].lower() if (m := _DECLARED.search(x)) else None for x in markup]
            texts = [html.unescape(_HIDDEN.sub(" ", x)) for x in markup]
            yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("host"), pa.array(texts, pa.string()), pa.array(declared, pa.string())], ["id", "host", "text", "declared"])

    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").alias("id"), host.alias("host"), "html")
    rows = rows.mapInArrow(read, "id bigint, host string, text string, declared string")
    return rows.select("id", "text", "declared", F.substring_index("host", ".", -1).alias("suffix"), F.substring_index("host", ".", -2).alias("domain"), "host")


def _text_evidence(rows: DataFrame, likelihoods: np.ndarray) -> DataFrame:
    """Replaces the text by its tempered log-likelihoods per language, the shares they give alone, and whether any language fits."""
    chances = np.exp(likelihoods)
    usual = (chances * likelihoods).sum(axis=1)
    spread = np.sqrt((chances * likelihoods**2).sum(axis=1) - usual**2)
    shared = rows.sparkSession.sparkContext.broadcast(likelihoods.T.astype(np.float32))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            codes, starts = _groups(piece.column("text"))
            n = np.diff(starts)
            sums = np.stack([np.diff(np.concatenate([[0.0], np.cumsum(column[codes], dtype=np.float64)])[starts]) for column in shared.value.T], axis=1)
            logs = sums * (np.minimum(n, MAX_EVIDENCE) / np.maximum(n, 1))[:, None]
            each = sums / np.maximum(n, 1)[:, None]
            fits = (each >= usual - MAX_SURPRISE - CHANCE * spread / np.sqrt(np.maximum(n, 1))[:, None]).any(axis=1)
            shares = np.exp(logs - logs.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            lists = [pa.array(list(x), pa.list_(pa.float64())) for x in (logs, shares)]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in KEPT), *lists, pa.array(fits)], [*KEPT, "logs", "shares", "fits"])

    return rows.select(*KEPT, "text").mapInArrow(weigh, "id bigint, declared string, suffix string, domain string, host string, logs array<double>, shares array<double>, fits boolean")


KEPT = ["id", "declared", "suffix", "domain", "host"]


def identify_languages(rows: DataFrame, likelihoods: np.ndarray, languages: list[str]) -> DataFrame:
    """The most likely language of every row of ``id``, ``text``, ``declared``, ``suffix``, ``domain`` and ``host``.

    Returns per row ``id``, ``language``, ``confidence`` (its posterior
    probability), ``text_language`` (by the text alone), ``declared``, ``host`` and
    ``accepted`` (a confidence of at least ``MIN_CONFIDENCE``, and a text that is
    not too unlikely in every language). Null or empty
    evidence says nothing: without any, the most frequent language results. A
    text without letters is not accepted. Repeated rows and null ids stay.
    """
    numbers = range(len(languages))
    weighed = store(_text_evidence(rows, likelihoods), "languages")
    sums = lambda prefix: [F.sum(F.col("shares")[i]).alias(f"{prefix}{i}") for i in numbers]
    overall = weighed.agg(*sums("n")).first()
    whole = np.array([x or 0.0 for x in overall]) + 1.0
    share = (whole / whole.sum()).tolist()

    def trust(column: str) -> DataFrame:
        """How much likelier each value is in each language than overall; rare values say little."""
        counted = weighed.where(F.col(column).isNotNull()).groupBy(column).agg(*sums("n"))
        total = sum(F.col(f"n{i}") for i in numbers)
        ratio = lambda i: F.log((F.col(f"n{i}") + PRIOR_WEIGHT * share[i]) / (total + PRIOR_WEIGHT) / share[i])
        return counted.select(column, F.array(*map(ratio, numbers)).alias(f"{column}_says"))

    domains = weighed.where("domain is not null").groupBy("domain").agg(*sums("d"))
    hosts = weighed.where("host is not null").groupBy("host").agg(*sums("h"))
    joined = weighed
    for table, key in ((trust("declared"), "declared"), (trust("suffix"), "suffix"), (domains, "domain"), (hosts, "host")):
        joined = joined.join(table, key, "left")

    def prior(i: int) -> Column:
        """Share of language i in the host's other texts, smoothed by the domain's and those by the whole."""
        others = lambda level, j: F.greatest(F.coalesce(F.col(f"{level}{j}") - F.col("shares")[j], F.lit(0.0)), F.lit(0.0))
        total = lambda level: sum(others(level, j) for j in numbers)
        domain = (others("d", i) + PRIOR_WEIGHT * share[i]) / (total("d") + PRIOR_WEIGHT)
        return (others("h", i) + PRIOR_WEIGHT * domain) / (total("h") + PRIOR_WEIGHT)

    says = lambda column, i: F.coalesce(F.col(f"{column}_says")[i], F.lit(0.0))
    posterior = F.array(*(F.log(prior(i)) + F.col("logs")[i] + says("declared", i) + says("suffix", i) for i in numbers))
    names = F.array(*map(F.lit, languages))
    scored = joined.select("id", "declared", "host", "logs", "fits", posterior.alias("posterior")).withColumn("best", F.array_max("posterior"))
    spread = F.aggregate(F.transform("posterior", lambda x: F.exp(x - F.col("best"))), F.lit(0.0), lambda a, x: a + x)
    name = lambda values: names[(F.array_position(values, F.array_max(values)) - 1).cast("int")]
    has_text = F.array_min("logs") < 0
    return scored.select(
        "id",
        name("posterior").alias("language"),
        (1 / spread).alias("confidence"),
        F.when(has_text, name("logs")).alias("text_language"),
        "declared",
        "host",
        (has_text & F.col("fits") & (1 / spread >= MIN_CONFIDENCE)).alias("accepted"),
    )
