"""Corpus operators against plain versions, on small rows with nulls, repeats, ties and long texts."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickweave.llm import benchmark_leaks, bpe_automaton, language_evidence, length_histogram, near_duplicates, ngram_model, quality_bands, toxicity, web_archive
from clickweave.llm.jobs import tokenizer
from clickweave.llm.reply_trees import branches, format_branches, format_turns, linear_replies, masked_texts, parse_turns

WORD = re.compile("[^\x20\x09-\x0d]+")
# Made-up texts; the columns id, n and window clash with names that operators use inside.
ODD = [
    (1, "a b a b c", "x", 1, "w"),
    (2, "A b\nc d  e f\na b c d", "x", 1, "w"),
    (2, "A b\nc d  e f\na b c d", "x", 1, "w"),
    (3, None, None, None, None),
    (4, "", "x", 1, "w"),
    (5, " \n\t ", "x", 1, "w"),
    (None, "a b c d e", "x", 1, "w"),
    (6, "é🙂 ### " * 20_000, "x", 1, "w"),
    (7, "one line\n" * 9 + "中文 text with <|endoftext|> inside", "x", 1, "w"),
]
VOCABULARIES = tokenizer("piece_bpe_32k.model"), tokenizer("byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id bigint, text string, id string, n int, window string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower_words(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


def test_archives_return_every_payload(spark, tmp_path):
    big = "x\r\n" * 70_000
    rows = [
        (1, "http://a b", None), (2, None, ""), (3, "u", "ab\r" * 50), (4, "u", "ab\r" * 50), (5, "u", "\r\n\r\nWARC/1.1\r\n" * 30), (6, "u", big),
        (7, "u", big), (8, "u", "é🙂\r" * 40_000), (8, "u", "é🙂\r" * 40_000), (None, "u", big), (9, "u", "short"), (10, "u", "short"), (11, "u", "a" * 65_536 + "\r"),
    ]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_path}/a")
    chunks = web_archive.read_archive(spark, f"{tmp_path}/a").collect()
    first = {}
    for i, _, text in rows:
        if i is not None and len((text or "").encode()) >= 100:
            first[text] = min(first.get(text, i), i)
    expected = []
    for i, _, text in rows:
        data, holder = (text or "").encode(), first.get(text)
        kind = ("response", None) if holder in (None, i) else ("revisit", holder)
        expected.append((str(i), len(data), hashlib.sha256(data).hexdigest(), *kind))
    got = [(str(c.id), c.payload_bytes, c.payload_digest, c.record_type, c.refers_to) for c in chunks if c["last"]]
    assert sorted(got, key=str) == sorted(expected, key=str)
    whole = b"".join(c.data for c in sorted((c for c in chunks if c.id == 6), key=lambda c: c.chunk_no))
    assert whole == big.encode() and max(len(c.data) for c in chunks) <= web_archive.CHUNK_BYTES


def test_scores_are_those_of_a_plain_kneser_ney_model(spark, odd):
    train = [(i, t) for i, t, *_ in ODD if i != 2]
    model = ngram_model.train_ngram_model(spark, odd.where("doc_id is null or doc_id <> 2"))
    tokens = lambda t: [*lower_words(t), "</s>"]
    count = Counter(w for _, t in train for w in tokens(t))
    pairs = Counter(p for _, t in train for p in zip(["<s>", *tokens(t)], tokens(t)))
    assert (model.n_tokens, model.n_words, model.n_pairs) == (sum(count.values()), len(count), len(pairs))
    cut, cut_alone = (dict(enumerate((0, *d))) for d in (model.pair_discounts, model.word_discounts))
    before, opened, left = Counter(b for _, b in pairs), Counter(), Counter()
    for (a, _), n in pairs.items():
        opened[a] += n
        left[a] += cut[min(n, 3)]
    spare = sum(cut_alone[min(n, 3)] for n in before.values()) / len(pairs)
    alone = lambda w: max(before[w] - cut_alone[min(before[w], 3)], 0) / len(pairs) + spare / (len(count) + 1)

    def p(w, v):
        return (max(pairs[v, w] - cut[min(pairs[v, w], 3)], 0) + left[v] * alone(w)) / opened[v] if opened[v] else alone(w)

    assert sum(p(w, "a") for w in count) + p("never seen", "a") == pytest.approx(1)
    texts = {i: t for i, t, *_ in ODD}
    for row in ngram_model.score_texts(odd, model).collect():
        own = tokens(texts[row.doc_id])
        assert row.score == pytest.approx(sum(math.log10(p(w, v)) for v, w in zip(["<s>", *own], own)))
        assert (row.n_tokens, row.n_known) == (len(own), sum(count[w] > 0 for w in own))


def test_conversations_can_be_read_back(spark):
    # Made-up turns, some of which imitate the template.
    turns = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<\\|im_end|> <|"), (None, None), ("odd\n\\role<|", "<"), ("assistant", "é🙂")]
    text, spans = format_turns(turns)
    assert parse_turns(text) == [(r or "", t or "") for r, t in turns]
    assert masked_texts(text, spans) == ["<\\|im_end|> <|", "é🙂"]
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (2, None, None, None), *[(3, i, "user", str(i)) for i in range(21)]]
    replies = linear_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    got = {r.tree: parse_turns(r.formatted) for r in format_branches(branches(replies)).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b"), ("assistant", "b")], 2: [("", "")], 3: [("user", str(i)) for i in range(21)]}


def test_branches_are_ranked_by_mean_score(spark):
    schema = "tree bigint, node string, parent string, role string, text string, score double"
    rows = [(1, "a", None, "u", "a", 0.0), (1, "b", "a", "a", "b", 1.0), (1, "c", "a", "a", "c", 3.0), (1, "d", "c", "u", "d", None), (1, "e", "d", "a", "e", 9.0), (2, "q", "gone", "u", "q", None)]
    got = branches(spark.createDataFrame(rows, schema), per_tree=2).orderBy("tree", "rank", "position").collect()
    assert [(r.tree, r["rank"], r.text) for r in got] == [(1, 1, "a"), (1, 1, "c"), (1, 1, "d"), (1, 1, "e"), (1, 2, "a"), (1, 2, "b"), (2, 1, "q")]
    # A message stored twice counts once, and trees may use the same node names.
    again = branches(spark.createDataFrame(rows + rows[:3] + [(3, *row[1:]) for row in rows[:5]], schema), per_tree=2).orderBy("tree", "rank", "position").collect()
    assert [r for r in again if r.tree < 3] == got and [(r["rank"], r.text) for r in again if r.tree == 3] == [(r["rank"], r.text) for r in got if r.tree == 1]
    with pytest.raises(ValueError):
        branches(spark.createDataFrame([(1, "a", "b", "u", "", 0.0), (1, "b", "a", "u", "", 0.0)], schema))
    assert branches(spark.createDataFrame([], schema)).count() == 0


def test_surroundings_decide_short_texts(spark):
    # Made-up languages: one of a's, one of b's.
    learnt = spark.createDataFrame([("aab aaab " * 50, "xx"), ("bba bbba " * 50, "yy"), (None, "xx"), ("c", None)], "text string, lang string")
    likelihoods = language_evidence.learn_letter_groups(learnt, ["xx", "yy"])
    page = '<html lang="{}"><script>bbb</script><p>{}</p></html>'
    rows = [(i, "https://x.site.test/a", page.format("xx", "aaab aab aaab")) for i in range(20)] + [(i, "https://y.other.test/", page.format("yy", "bbba bba bbba")) for i in range(20, 40)]
    rows += [(50, "https://x.site.test/b", page.format("xx", "q")), (51, "https://y.other.test/b", page.format("yy", "q")), (52, None, None), (52, None, None), (None, "not an address", "")]
    evidence = language_evidence.page_evidence(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    got = language_evidence.identify_languages(evidence, likelihoods, ["xx", "yy"]).collect()
    found = {r.id: r for r in got}
    assert len(got) == len(rows) and all(found[i].language == ("xx" if i < 20 else "yy") for i in range(40))
    assert (found[50].language, found[51].language) == ("xx", "yy") and not found[52].accepted
    none = language_evidence.page_evidence(spark.createDataFrame([], "page_id bigint, url string, html string"))
    assert language_evidence.identify_languages(none, likelihoods, ["xx", "yy"]).count() == 0


def test_texts_in_other_languages_are_not_accepted(spark, data_dir):
    documents, languages = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), ["de", "en", "es", "fr"]
    likelihoods = language_evidence.learn_letter_groups(documents, languages)
    nothing = ", ".join(f"string(null) {c}" for c in ("declared", "suffix", "domain", "host"))
    # Made-up sentences in Russian, Chinese, Turkish, Polish and Italian.
    other = ["Сегодня утром мы пошли в лес собирать грибы и ягоды", "今天早上我们去森林里采蘑菇和浆果", "Bu sabah mantar ve meyve toplamak için ormana gittik", "Dziś rano poszliśmy do lasu zbierać grzyby i jagody", "Questa mattina siamo andati nel bosco a raccogliere funghi e bacche"]
    foreign = spark.createDataFrame(list(enumerate(other)), "id bigint, text string").selectExpr("id", "text", *nothing.split(", "))
    assert language_evidence.identify_languages(foreign, likelihoods, languages).where("accepted").count() == 0
    own = documents.where("text rlike '[a-z]'").selectExpr("doc_id id", "text", *nothing.split(", "))
    got = {r.id: r for r in language_evidence.identify_languages(own, likelihoods, languages).collect()}
    marked = [(r.doc_id, r.lang) for r in documents.where("text rlike '[a-z]' and lang in ('de', 'en', 'es', 'fr')").collect()]
    assert np.mean([got[i].accepted and got[i].language == lang for i, lang in marked]) >= 0.99


def plain_groups(rows, width=4, percent=80):
    sets, group = {}, {}
    for i, text in rows:
        words = lower_words(text)
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        group[i] = i
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    random.seed(3)
    words, rows = [f"w{i}" for i in range(300)], [(9001, None), (9002, ""), (9003, " \n")]
    for size in (1, 2, 4, 5, 8, 12, 30, 100, 60, 60):
        base = random.choices(words, k=size)
        for _ in range(random.choice([1, 5, 25])):
            copy = list(base)
            for _ in range(random.choice([0, 0, 1, 2, 3])):
                copy[random.randrange(size)] = random.choice(words)
            rows.append((len(rows), " ".join(copy)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_groups(rows)
    repeated = near_duplicates.near_duplicates(odd).collect()
    assert len(repeated) == len(ODD) and [r.kept for r in repeated if r.doc_id == 2] == [True, True]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_members_of_a_large_bucket_are_linked_past_its_centre(spark):
    # Made-up bands: two alike texts meet only where ten others rank higher and resemble neither.
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words), 37, [1]), (2, " ".join([*words, "end"]), 38, [1])]
    rows += [(i, " ".join(f"{w}x{i}" for w in words), 37, [1, 2, 3]) for i in range(3, 13)]
    nodes = spark.createDataFrame(rows, "id bigint, text string, n_shingles bigint, bands array<bigint>")
    components = near_duplicates._links(nodes.select("id", "text"), nodes.withColumnRenamed("id", "node"), 4, 80)
    assert components is not None and {tuple(r) for r in components.select("node", "component").collect()} == {(1, 1), (2, 1)}


def test_large_groups_lose_no_link(spark):
    # Made-up texts: many copies of one base at about 80 % similarity to each other, and many that only share a passage.
    random.seed(11)
    words = [f"w{i}" for i in range(2000)]
    base, passage, rows = random.choices(words, k=60), random.choices(words, k=45), []
    for i in range(160):
        copy = list(base)
        for _ in range(random.choice([1, 1, 2])):
            copy[random.randrange(60)] = random.choice(words)
        rows.append((i, " ".join(copy)))
    for i in range(160, 260):
        rows.append((i, " ".join(passage + random.choices(words, k=random.choice([5, 5, 14])))))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_groups(rows)


def test_quality_figures_match_a_plain_count(odd, empty):
    texts = {i: t or "" for i, t, *_ in ODD}
    got = quality_bands.judge_quality(odd, *VOCABULARIES).collect()
    assert len(got) == len(ODD)
    for row in got:
        text = texts[row.doc_id]
        words, seen, repeated, inside = WORD.findall(text), set(), 0, set()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        for i in range(len(words) - 4):
            if windows[tuple(words[i : i + 5])] > 1:
                inside.update(range(i, i + 5))
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    assert quality_bands.judge_quality(empty, *VOCABULARIES).count() == 0


def test_token_bands_tell_debris_from_prose(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_bands.judge_quality(documents, *VOCABULARIES).join(labels, "doc_id").where("not base_failed")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] >= 0.95 and kept[0] <= 0.2


def test_leaks_are_found_with_other_values_if_these_correspond(spark, odd, empty):
    # A made-up question and retellings of it.
    question = "If Anna buys 12 kg of apples for 30 dollars and Anna sells 12 kg what does she earn today"
    told = [(1, f"Before. {question}? After"), (2, question.replace("Anna", "Berta").replace("12", "7")), (3, question.replace("12 kg of", "5 kg of").replace("buys Anna", "")), (4, "If it rains tomorrow we stay at home and read a book")]
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short"), (1, question)], "item_id bigint, text string")
    got = benchmark_leaks.find_leaks(spark.createDataFrame(told, "doc_id bigint, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.kind) for r in got} == {(1, 1, "verbatim"), (2, 1, "reparameterised")}
    assert benchmark_leaks.find_leaks(odd, items).count() == benchmark_leaks.find_leaks(empty, items).count() == 0
    assert benchmark_leaks.find_leaks(odd, items.limit(0)).count() == 0


def test_every_occurrence_of_a_question_is_judged_alone(spark):
    # Made-up questions: one repeats its own template, the other stands in a worksheet with other values.
    twice = "we know that Anna has 5 red apples and that Ben has 7 red apples"
    once = "a train covers 12 km in one hour so how far does it get in 3 hours without a stop"
    other = once.replace("12", "80").replace("3", "9")
    told = [(1, twice), (2, f"{once} . {other}"), (3, f"{other} . {once.replace('12', '44')}")]
    items = spark.createDataFrame([(1, twice), (2, once)], "item_id bigint, text string")
    got = benchmark_leaks.find_leaks(spark.createDataFrame(told, "doc_id bigint, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.kind) for r in got} == {(1, 1, "verbatim"), (2, 2, "verbatim"), (3, 2, "reparameterised")}


def test_exact_copies_are_found_however_names_are_written(spark):
    # Made-up questions and texts around them.
    items = spark.createDataFrame([(1, "Anna likes green apples most"), (2, "Yesterday Anna and Ben met Carla near the station while Dora slept")], "item_id bigint, text string")
    second = "yesterday Anna and Ben met Carla near the station while Dora slept"
    told = ["we know that Anna likes green apples most of all", f"so {second.lower()} again", f"so {second.upper()} again", f"so {second.title()} again", "we know that Ben likes green pears most of all"]
    got = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(told)), "doc_id bigint, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 2), (2, 2), (3, 2)}


def test_questions_of_numbers_and_short_ones_are_found_word_by_word(spark):
    # Made-up questions.
    items = spark.createDataFrame([(1, "Add 12 15 18 21 24 27"), (2, "Define entropy briefly")], "item_id bigint, text string")
    told = [(1, "First task: add 12 15 18 21 24 27 and rest"), (2, "First task: add 13 16 19 22 25 28 and rest"), (3, "Please define entropy briefly."), (4, "Define entropy at length")]
    got = benchmark_leaks.find_leaks(spark.createDataFrame(told, "doc_id bigint, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.kind) for r in got} == {(1, 1, "verbatim"), (3, 2, "verbatim")}


def test_totals_per_limit_match_truncated_lengths(odd):
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = length_histogram._encoding(file.read())
    lengths = [len(encoding.encode_ordinary(t or "")) for _, t, *_ in ODD]
    got = length_histogram.totals_per_limit(length_histogram.length_histogram(odd, tokenizer("byte_bpe_50k.tiktoken"))).collect()
    assert sorted(r.context_limit for r in got) == sorted(set(lengths))
    for r in got:
        assert r.tokens_truncated == sum(min(n, r.context_limit) for n in lengths)
        assert (r.documents_over, r["quantile"]) == (sum(n > r.context_limit for n in lengths), pytest.approx(np.mean([n <= r.context_limit for n in lengths])))


def test_very_long_gaps_have_their_tokens_counted():
    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    reference = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    gaps = [" " * 2_000_000, "a" + " " * 20_000 + "b", "a" + "\n \t" * 5_000, " " * 12_001 + "\u3000x" + "\n" * 10_000 + "\x1cy"]
    for text in gaps:
        assert length_histogram.count_tokens(text, ranks) == len(reference.encode(text, add_special_tokens=False).ids)


def test_tokens_per_word_match_single_words():
    with open(VOCABULARIES[1], "rb") as file:
        ranks = file.read()
    words = ["the", "the&&&", "|", "12x", "中文🙂", "a\u3000\u3000b", "\u3000" * 12_000, "\x1cé", "don't", "x" * 20_000]
    assert length_histogram.tokens_per_word(pa.array(words), ranks).tolist() == [length_histogram.count_tokens(f" {word}", ranks) for word in words]
    assert length_histogram.tokens_per_word(pa.array([], pa.string()), ranks).tolist() == []


def test_toxicity_is_learnt_for_unseen_texts(spark, odd, empty):
    random.seed(1)
    # Made-up words; one marks a text.
    rows = [(i, " ".join(random.choices([f"w{k}" for k in range(50)], k=30) + ["vile"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(1200)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    weights = toxicity.train_toxicity(documents.select("doc_id", "text"), documents.where("doc_id < 900").select("doc_id", "toxic"))
    scored = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents, weights).collect()}
    assert np.mean([scored[i] == label for i, _, label in rows if i >= 900]) > 0.97
    assert toxicity.score_toxicity(odd, weights).where("score between 0 and 1").count() == len(ODD)
    assert toxicity.train_toxicity(empty, documents.select("doc_id", "toxic").limit(0)) == {}


def test_tokens_are_those_of_the_tokenizers_library(odd):
    reference = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoder = bpe_automaton.TextEncoder(bpe_automaton.BpeAutomaton.from_file(tokenizer("byte_bpe_50k.json")))
    random.seed(1)
    parts = ["a", " ", "  ", "\n", "the", "'s", "1", "٣", "é", "中文", "🙂", "ab", "ing", "<|endoftext|>", "--", "=", "\x1c", "\x85", "\xa0", "½", "_", "'ll", "A", "aaaa", "\t ", "ª", "́"]
    texts = ["".join(random.choices(parts, k=random.randrange(30))) for _ in range(3000)] + ["a" * 5000, "=" * 3000, " " * 3000]
    for text in texts:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text
        assert encoder.automaton.decode(ids) == reference.decode(ids, skip_special_tokens=False)
    stored = {i: t or "" for i, t, *_ in ODD}
    for row in bpe_automaton.encode_documents(odd, tokenizer("byte_bpe_50k.json")).collect():
        assert row.token_ids == reference.encode(stored[row.doc_id], add_special_tokens=False).ids
        assert row.decoded_sha256 == hashlib.sha256(stored[row.doc_id].encode()).hexdigest()


def test_the_pipeline_keeps_one_clean_copy(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "odd")
    kept = corpus_pipeline.run(spark, root)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert 0 < len(set(ids)) == len(ids) < spark.read.parquet(f"{root}/documents.parquet").count()


def test_a_model_of_nothing_knows_nothing(spark, odd, empty):
    model = ngram_model.train_ngram_model(spark, empty)
    scored = ngram_model.score_texts(odd, model).collect()
    assert len(scored) == len(ODD) and not any(r.n_known for r in scored)
    assert ngram_model.score_texts(empty, model).count() == 0
