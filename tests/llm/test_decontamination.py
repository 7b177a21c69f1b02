"""Test detection on injected leaks, retrieval against brute force, and components against NumPy."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from moodwire.llm import decontamination, latent_space, queries
from moodwire.llm.corpus import read_table
from moodwire.llm.decontamination import LeakSearchConfig
from moodwire.llm.words import WordHasher
from tests.llm.support import (
    assert_decomposes_all_passages,
    edited,
    make_document_rows,
    make_edge_case_documents,
    prose,
    table,
)
from tests.support import collect_records, read_records

BENCHMARK_ITEMS = [prose(f"item {i}", 24 + i % 30) for i in range(300)]


def benchmark(spark, extra_items=()):
    items = [{"item_id": i, "text": text} for i, text in enumerate(BENCHMARK_ITEMS)]
    return table(spark, "benchmark", [*items, *extra_items])


def hidden(passage, seed):
    return f"{prose(seed, 100 + seed)} {passage} {prose(-seed - 1000, 70)}"


def pairs(leaks):
    return {(row["doc_id"], row["item_id"]) for row in collect_records(leaks)}


def build_benchmark_index(spark, items, texts, config):
    rows = [
        Row(item_id=n, text=text, answer=answer)
        for n, (text, answer) in enumerate(items)
    ]
    return decontamination.BenchmarkIndex(
        rows, table(spark, "documents", make_document_rows(texts)), config
    )


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for j, right_token in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_token == right_token
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=30)
)
def test_lcs_matches_reference_implementation(item, region):
    length, start, end = decontamination.longest_common_subsequence(item, region)

    assert length == lcs_length(item, region) == lcs_length(item, region[start:end])


def test_word_hasher_ignores_case_and_punctuation_and_tracks_offsets():
    words = WordHasher().read(["", "“Été”—déjà 2x", "?", "\U0001f680 ÉTÉ, DÉJÀ! x2"])

    assert words.bounds.tolist() == [0, 0, 3, 3, 6]
    assert (words.hashes[:3] == words.hashes[3:]).tolist() == [True, True, False]
    assert words.span(3, 0, 1) == (2, 11)


def test_singular_values_match_exact_svd(spark):
    rng = np.random.default_rng(0)
    terms = np.sort(
        rng.integers(0, 20, (400, 32)) + 20 * rng.integers(0, 6, (400, 1)), axis=1
    )
    idf = rng.uniform(1, 2, 120).astype(np.float32)
    matrix = np.array([np.bincount(row, minlength=120) * idf for row in terms])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [(row, 1.0) for row in terms.tolist()]
    passages = spark.createDataFrame(rows, "terms array<int>, weight double")

    basis = latent_space.right_singular_vectors(passages, idf, 6)

    expected = np.linalg.svd(matrix, compute_uv=False)[:6]
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("common_terms", [1, 40, 1000])
def test_latent_space_is_fitted_on_all_passages_of_large_corpus(
    spark, monkeypatch, common_terms
):
    monkeypatch.setattr(latent_space, "_COMMON_TERMS", common_terms)
    rng = random.Random(0)
    words = " ".join(BENCHMARK_ITEMS[:9]).split()
    texts = [" ".join(rng.choices(words, k=800)) for _ in range(1000)]
    items = [
        Row(item_id=i, text=text, answer="")
        for i, text in enumerate(BENCHMARK_ITEMS[:3])
    ]
    corpus = table(spark, "documents", make_document_rows(texts))

    index = decontamination.BenchmarkIndex(items, corpus, LeakSearchConfig())

    assert_decomposes_all_passages(index.space, texts, BENCHMARK_ITEMS[:3])


def test_detects_exact_and_fuzzy_leaks_without_false_positives(spark):
    words = BENCHMARK_ITEMS[4].split()
    long_item = prose("long item", 900)
    question = {"item_id": 900, "text": prose("question", 40), "answer": "Forty two!"}
    question_words = question["text"].split()
    partial_match = " ".join(
        question_words[22:34] + question_words[:12] + ["and"] + question_words[12:17]
    )
    injected_leaks = {
        0: BENCHMARK_ITEMS[0],
        1: BENCHMARK_ITEMS[1].upper().replace(" ", ",\n"),
        2: edited(BENCHMARK_ITEMS[2], 0, 6),
        3: BENCHMARK_ITEMS[3].replace(" ", " well ", 8),
        4: " ".join(words[20:] + words[10:20] + words[:10]),
        901: " ".join(long_item.split()[400:460]),
        900: f"{partial_match}: forty-two",
    }
    texts = [
        hidden(passage, seed)
        for seed, passage in enumerate([*injected_leaks.values(), partial_match])
    ]
    documents = table(
        spark,
        "documents",
        make_document_rows(texts + [prose(n, 300) for n in range(50, 250)]),
    )
    items = benchmark(spark, [question, {"item_id": 901, "text": long_item}])

    leaks = collect_records(
        decontamination.find_leaks(documents, items).orderBy("doc_id")
    )

    assert [(leak["doc_id"], leak["item_id"]) for leak in leaks] == list(
        enumerate(injected_leaks)
    )
    assert texts[0][leaks[0]["start"] : leaks[0]["end"]] == BENCHMARK_ITEMS[0]
    assert (leaks[0]["overlap"], leaks[-1]["answer_found"]) == (1.0, True)


def test_retrieval_has_high_recall_against_exhaustive_search(spark, sample_data):
    items, base_documents = (
        read_records(sample_data, name) for name in ("benchmark", "documents")
    )
    rng, texts = random.Random(0), []
    for i, item in enumerate(items * 3):
        reworded = edited(item["text"], i, len(item["text"].split()) * (i % 7) // 20)
        texts.append(
            f"{rng.choice(base_documents)['text'][:400]} {reworded} {base_documents[i]['text'][:300]}"
        )
    documents = table(spark, "documents", make_document_rows(texts))
    benchmark_df = read_table(spark, sample_data, "benchmark")

    retrieved, exhaustive = (
        pairs(decontamination.find_leaks(documents, benchmark_df, config))
        for config in (LeakSearchConfig(), LeakSearchConfig(min_cosine=-np.inf))
    )

    assert retrieved <= exhaustive
    assert len(retrieved) >= 0.97 * len(exhaustive) >= 100


def test_candidates_exclude_low_overlap_passages(spark):
    texts = [
        hidden(BENCHMARK_ITEMS[0], 0),
        *(prose(seed, 300) for seed in range(50, 90)),
    ]
    index = build_benchmark_index(
        spark,
        [(item, "") for item in BENCHMARK_ITEMS[:30]],
        texts,
        LeakSearchConfig(min_cosine=-np.inf),
    )

    candidates = index.candidates(WordHasher().read(texts))

    assert {(candidate.text, candidate.item) for candidate in candidates} == {(0, 0)}


@pytest.mark.parametrize("limits", [{}, {"min_coverage": 1.0, "verbatim_words": 30}])
def test_prefilter_has_no_false_negatives(spark, monkeypatch, limits):
    items = [
        (item, prose(item, i % 3 * 40)) for i, item in enumerate(BENCHMARK_ITEMS[:12])
    ]
    items += [
        (prose("long item", 250), ""),
        ("to be or not to be", ""),
        ("too short", ""),
    ]
    rng = random.Random(0)
    texts = ["", "?", BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[0]]
    for i, (item, answer) in enumerate(items * 8):
        words = edited(item, i, len(item.split()) * (i % 8) // 12).split()
        split_index = rng.randrange(len(words))
        head = " ".join(words[:split_index])
        tail = " ".join(words[split_index:])
        prefix, gap = (
            prose(rng.random(), rng.randrange(word_limit)) for word_limit in (40, 120)
        )
        texts += [head, tail, f"{prefix} {head} {gap} {tail} {answer}"]
    index = build_benchmark_index(
        spark, items, texts, LeakSearchConfig(min_cosine=-np.inf, **limits)
    )
    words = WordHasher().read(texts)

    leaks = list(index.leaks(words))

    monkeypatch.setattr(
        index, "_may_leak", lambda texts, left, right: np.ones(len(left), bool)
    )
    assert leaks == list(index.leaks(words))
    assert len(leaks) > 10


def test_reports_leaks_for_null_id_and_duplicate_documents(spark):
    null_id_row = {"text": BENCHMARK_ITEMS[0]}
    duplicate_row = {"doc_id": 1003, "text": hidden(BENCHMARK_ITEMS[1], 1)}
    documents = table(
        spark,
        "documents",
        [*make_edge_case_documents(), null_id_row, duplicate_row, duplicate_row],
        13,
    )

    leaks = decontamination.find_leaks(documents, benchmark(spark)).select(
        "doc_id", "item_id"
    )

    assert leaks.orderBy("doc_id").collect() == [(None, 0), (1003, 1), (1003, 1)]


def test_finds_all_verbatim_leaks_in_sample_corpus(spark, sample_data):
    items, documents = (
        read_records(sample_data, name) for name in ("benchmark", "documents")
    )

    assert pairs(queries.benchmark_leaks(spark, sample_data)) == {
        (document["doc_id"], item["item_id"])
        for document in documents
        for item in items
        if item["text"] in document["text"]
    }


def test_drop_contaminated_handles_edge_cases_and_sharded_benchmark(spark):
    contaminated_rows = [
        {"text": BENCHMARK_ITEMS[0]},
        {"doc_id": 1003, "text": f"{prose(1, 40_000)} {BENCHMARK_ITEMS[299]}"},
    ]
    documents = table(
        spark,
        "documents",
        [*make_edge_case_documents(), *contaminated_rows, *contaminated_rows],
    )
    items = benchmark(
        spark, [{}, {"item_id": 1, "text": "?"}, {"text": prose("reused", 4)}]
    )

    actual = decontamination.drop_contaminated(
        documents, items, LeakSearchConfig(part_characters=40_000)
    )

    expected = table(spark, "documents", make_edge_case_documents())
    assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    documents = table(spark, "documents", make_document_rows(BENCHMARK_ITEMS))
    empty_documents = table(spark, "documents", [])

    assert (
        decontamination.find_leaks(documents, table(spark, "benchmark", [])).count()
        == 0
    )
    assert (
        decontamination.find_leaks(
            empty_documents, benchmark(spark).drop("answer")
        ).count()
        == 0
    )
