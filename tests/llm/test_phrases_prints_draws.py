"""Collocations, fingerprints and importance resampling against plain versions, on small rows with odd ones among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweave.llm import collocations, importance_resampling, winnowing
from clickweave.llm.byte_words import ByteWords

SCHEMA = "doc_id bigint, text string, lang string, id string, n int, word string"


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: random words with some phrases that stand together, and odd rows.
    rng = random.Random(5)
    words = ["red", "Green", "blue", "deep sea", "New York City", "new york", "x", "é🙂", "a1b", "中文"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    found = [(i, text, rng.choice(["en", "de", None]), "x", 1, "w") for i, text in enumerate(texts)]
    odd = [(500, None, "en"), (501, "", "en"), (502, " .\n,", "fr"), (503, texts[0], "en"), (503, texts[0], "en"), (504, "b" * 40_000 + " c", "en"), (505, "a\x00b \x0b c\x1cd", "und")]
    return found + [(*row, None, None, None) for row in odd]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_are_cut_at_the_chosen_characters():
    texts = pa.array(["", "one", None, "Two.three  four", ". ", "é five,"])
    for sliced in (texts, texts.slice(1)):
        words = ByteWords(sliced, b" ", b".,")
        found = [words.distinct[code].as_py() for code in words.codes]
        assert found == ["one", "two", "three", "four", "é", "five"]
        assert words.joined.tolist() == [False, False, True, False, True, False]
        assert np.diff(words.starts).tolist() == [0, 1, 0, 3, 0, 2][len(texts) - len(sliced) :]


def plain_collocations(rows, least, top):
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    candidates = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    best = {}
    for (lang, words), a in candidates.items():
        longer = [b for (other, around), b in candidates.items() if other == lang and len(around) > len(words) and words in (around[:2], around[1:])]
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(1_000_000 * a * a // (count[lang, words[:k]] * count[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    return [
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, found in best.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], start=1)
    ]


@pytest.mark.parametrize("side", [2, 1024])
def test_collocations_are_those_of_a_plain_count(rows, documents, monkeypatch, side):
    monkeypatch.setattr(collocations, "SIDE", side)
    for top in (7, 2000):
        got = [tuple(row) for row in collocations.collocations(documents, least=4, top=top).collect()]
        expected = plain_collocations(rows, least=4, top=top)
        assert sorted(got) == sorted(expected) and len(got) > 10


def test_pairs_in_tiles_are_counted_like_sorted_pairs(monkeypatch):
    monkeypatch.setattr(collocations, "SIDE", 4)
    rng = np.random.default_rng(1)
    counts, expected, found = collocations._PairCounts(), Counter(), Counter()
    for _ in range(3):
        left, right = rng.geometric(0.2, 500) - 1, rng.geometric(0.1, 500) - 1
        expected.update(zip(left.tolist(), right.tolist()))
        keys, n = counts.add(left, right)
        found.update({divmod(int(key), 2**32): int(m) for key, m in zip(keys, n)})
    for keys, n in counts.counted_by_address():
        found.update({divmod(int(key), 2**32): int(m) for key, m in zip(keys, n)})
    assert counts.tiles and found == expected


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 4_000_000_000_007, 5_000_000_000_009
    row = spark.createDataFrame([(a, left, right)], "a bigint, l bigint, r bigint")
    assert row.select(collocations._exact_score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 1_000_000 * a * a // (left * right)


def test_no_collocations_in_empty_tables(empty, documents):
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(documents.where("text is null")).count() == 0


def plain_prints(tokens):
    """Chosen (hash number, position) of all windows; ``tokens`` are already hashed grams."""
    found = []
    for start in range(max(len(tokens) - winnowing.WINDOW + 1, 1)):
        window = tokens[start : start + winnowing.WINDOW]
        smallest = min(window)
        at = start + max(i for i, value in enumerate(window) if value == smallest)
        if not found or found[-1] != (smallest, at):
            found.append((smallest, at))
    return found


@pytest.mark.parametrize("span", [3, 32_768])
def test_fingerprints_choose_the_last_smallest_hash_of_every_window(spark, monkeypatch, span):
    monkeypatch.setattr(winnowing, "_SPAN", span)
    rng = random.Random(3)
    # Made-up token hashes; few different ones, so that many windows have ties.
    texts = [" ".join(rng.choice("ab") for _ in range(n)) for n in (0, 1, 4, 5, 12, 13, 14, 200)]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    hashes = F.transform(F.split("text", " "), lambda token: F.xxhash64(token))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashes) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(hashes, i, 5)))
    for row in table.select("text", winnowing.fingerprint(F.col("text")).alias("prints"), grams.alias("grams")).collect():
        expected = plain_prints([gram >> 16 for gram in row.grams]) if row.text else []
        assert [(p["hash"], p["position"]) for p in row.prints] == expected


def test_shared_passages_share_a_hash(spark):
    rng = random.Random(4)
    words = lambda n: [str(rng.random()) for _ in range(n)]
    passage = " ".join(f"w{i}" for i in range(winnowing.GRAM + winnowing.WINDOW - 1))
    texts = [" ".join([*words(i), passage, *words(9 - i)]) for i in range(10)]
    prints = [{p["hash"] for p in row[0]} for row in spark.createDataFrame([(t,) for t in texts], "text string").select(winnowing.fingerprint(F.col("text"))).collect()]
    assert all(one & other for one in prints for other in prints)


def test_neighbours_are_the_next_documents_by_descending_id(spark, rows, documents):
    got = winnowing.compare_neighbours(documents).collect()
    order = sorted(rows, key=lambda row: (-row[0], row[1] or ""))
    expected = []
    for row, after in zip(order, [*order[1:], order[0]]):
        text, half = row[1] or "", len(row[1] or "") // 2
        edited = text[: len(text) - half] + (after[1] or "")[:half]
        expected.append((row[0], len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == sorted(expected)
    texts = {row[0]: row[1] for row in rows}
    by_print = {}
    for r in got:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert by_print.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    assert next(r for r in got if r.doc_id == 501).near_edited == 1


def test_neighbours_of_small_and_odd_tables(spark, empty):
    assert winnowing.compare_neighbours(empty).count() == 0
    one = winnowing.compare_neighbours(spark.createDataFrame([(7, "one two three four five six")], "doc_id int, text string")).first()
    assert one.edited_sha256 == hashlib.sha256(b"one two three one two three").hexdigest() and one.near_next == 1
    nulls = winnowing.compare_neighbours(spark.createDataFrame([(None, "b"), (None, "a"), (3, "c d")], "doc_id int, text string")).collect()
    assert {r.doc_id: r.n_chars for r in nulls} == {None: 1, 3: 3} and len(nulls) == 3


def test_long_texts_are_cut_into_parts_without_losing_tokens(spark):
    text = "".join(f"word{i} " for i in range(30_000)) + "中" * 70_000 + "z" * 50_000
    prints = spark.range(1).select(winnowing.fingerprint(F.lit(text)).alias("p")).first().p
    last = max(p["position"] for p in prints)
    assert 103_000 < last < 30_000 + 70_000 + 50_000 / 16 + 3
    gaps = np.diff(sorted(p["position"] for p in prints if p["position"] < 29_000))
    assert gaps.max() <= winnowing.WINDOW


def test_checksums_are_those_of_zlib():
    rng = random.Random(2)
    texts = ["", "a", "é🙂", "x" * 511, "x" * 513, "y" * 70_000, *("".join(rng.choice("abc é") for _ in range(rng.randint(0, 40))) for _ in range(500))]
    assert importance_resampling.crc32_of_all(pa.array(texts)).tolist() == [zlib.crc32(t.encode()) for t in texts]


def plain_features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(text))
    features = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in features]


def test_resampling_is_that_of_a_plain_version(spark, rows, documents):
    target = ["red green", "New York City is blue", None, "new york city", "42"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string")
    got = importance_resampling.resample(documents, table, percent=30).collect()
    corpus, wanted = Counter(b for row in rows for b in plain_features(row[1])[1]), Counter(b for t in target for b in plain_features(t)[1])
    all_, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_ + 10_000) / ((corpus[b] + 1) * (all_wanted + 10_000))))
    expected, enough = [], []
    for doc_id, text, *_ in rows:
        n_words, buckets = plain_features(text)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(buckets), weight, score))
        if n_words >= 20:
            enough.append((-score, doc_id))
    drawn = sorted(enough)[: 30 * len(enough) // 100]
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in got) == sorted(expected)
    assert sorted((r["rank"], r.doc_id) for r in got if r["rank"]) == [(i, doc) for i, (_, doc) in enumerate(drawn, start=1)] and len(drawn) > 10


def test_resampling_of_empty_tables(documents, empty):
    assert importance_resampling.resample(empty, empty).count() == 0
    assert importance_resampling.resample(documents, empty).where("rank is not null").count() > 0
