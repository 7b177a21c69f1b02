"""Test clustering against exact pairwise comparison, and sampling against weighted Jaccard."""

import itertools
import math
import re
from collections import Counter
from functools import partial
from statistics import geometric_mean

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm import near_duplicates, shingles
from moodwire.llm.near_duplicates import SimilarityConfig
from moodwire.llm.weighted_sampling import WeightedSampler
from moodwire.llm.words import mix64
from tests.llm.support import (
    edited,
    make_document_rows,
    make_edge_case_documents,
    prose,
    table,
)
from tests.support import collect_records


def shingles_of(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))]


def shingle_counts(text):
    return Counter(shingles_of(text))


def compute_weighted_shingles(texts):
    counts = {text: shingle_counts(text) for text in texts}
    doc_freqs = Counter(itertools.chain(*counts.values()))
    idf = {shingle: 1 + math.log(len(counts) / n) for shingle, n in doc_freqs.items()}
    return [
        Counter({shingle: n * idf[shingle] for shingle, n in counts[text].items()})
        for text in texts
    ]


def smooth_frequencies(frequencies, width=16):
    count = len(frequencies)
    num_windows = max(len(frequencies) - width + 1, 1)
    trimmed_mean = round(
        geometric_mean(sorted(frequencies)[count // 4 : count - count // 4])
    )
    window_maxima = [
        max(frequencies[start : start + width]) for start in range(num_windows)
    ]
    return [
        max(frequency, min(trimmed_mean, *window_maxima[max(i - width + 1, 0) : i + 1]))
        for i, frequency in enumerate(frequencies)
    ]


def compute_smoothed_shingles(texts):
    doc_freqs = Counter(itertools.chain(*map(shingle_counts, set(texts))))
    num_docs = len(set(texts))
    for doc_shingles in map(shingles_of, texts):
        idf = [
            1 + math.log(num_docs / n)
            for n in smooth_frequencies([doc_freqs[s] for s in doc_shingles])
        ]
        yield Counter(
            {
                s: n * idf[doc_shingles.index(s)]
                for s, n in Counter(doc_shingles).items()
            }
        )


def find_classes_brute_force(texts):
    weights, cluster_ids = list(compute_smoothed_shingles(texts)), list(
        range(len(texts))
    )
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (weights[i] & weights[j]).total() >= 0.8 * (weights[i] | weights[j]).total():
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def run_find_classes(spark, texts, **options):
    documents = table(spark, "documents", make_document_rows(texts))
    return collect_records(
        near_duplicates.find_duplicate_clusters(
            documents, SimilarityConfig(**options)
        ).orderBy("doc_id")
    )


@pytest.mark.parametrize("size", [2, 40, 1500])
def test_sample_match_rate_estimates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(4000)
    elements = mix64(np.arange(size + size // 4, dtype=np.uint64))
    weights_a, weights_b = rng.uniform(0.2, 9, (2, len(elements)))
    weights_a[size:] = 0

    matches = sampler.draw(elements[:size], weights_a[:size]) == sampler.draw(
        elements, weights_b
    )

    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.03)


def test_document_frequencies_are_exact_across_groups_and_tasks(spark, many_partitions):
    texts = [
        f"{prose(n, 30)} {prose(f'a{n % 2}', 9)} {prose(f'b{n % 40}', 9)}"
        for n in range(120)
    ]
    texts += [f"{prose('common', 9)} {n}" for n in range(300)]
    grouped_df = table(spark, "documents", make_document_rows(texts)).selectExpr(
        "doc_id % 7 AS group", "text"
    )

    shared = shingles.count_shared_shingles(
        grouped_df, 5, sum(map(len, texts))
    ).toArrow()

    group_freqs = [
        shingles.DocumentFrequencies(shared.filter(shared["group"].to_numpy() == n))
        for n in range(7)
    ]
    cases = zip(shingles.Shingler(5).read(texts), compute_weighted_shingles(texts))
    for doc_id, ((hashes, counts), expected) in enumerate(cases):
        weights = shingles.compute_shingle_weights(
            counts, group_freqs[doc_id % 7].of(hashes), len(texts)
        )
        assert sorted(weights) == pytest.approx(sorted(expected.values()))


@pytest.mark.parametrize("tile_size", [128, 3])
def test_clusters_match_brute_force(spark, tile_size):
    variants = [edited(prose("base", 300), seed, seed % 5) for seed in range(50)]
    near_dupes = [edited(text, 99, 1) for text in variants[3::5] + variants[4::5]]
    edit_chain = itertools.accumulate(
        range(12), partial(edited, edits=2), initial=prose(1, 300)
    )
    texts = [
        *near_dupes,
        *variants,
        *edit_chain,
        *(prose(seed, 90) for seed in range(100, 160)),
        "Hi!",
        "hi",
    ]

    actual = run_find_classes(spark, texts, tile_size=tile_size)

    expected = find_classes_brute_force(texts)
    assert [row["class_id"] for row in actual] == expected
    assert [row["class_size"] for row in actual] == [
        expected.count(cluster_id) for cluster_id in expected
    ]
    assert [row["doc_id"] for row in actual if row["kept"]] == sorted(set(expected))


@pytest.mark.parametrize("tile_size", [128, 2])
def test_finds_near_duplicates_among_many_variants(spark, tile_size):
    original = prose("widely copied", 300)
    light_edits = [edited(original, seed, 5) for seed in range(300)]
    heavy_edits = [edited(original, seed, 25) for seed in range(300, 340)]
    near_dupes = [
        edited(text, seed, 1) for seed, text in enumerate(heavy_edits, start=1000)
    ]

    actual = run_find_classes(
        spark, [original, *light_edits, *heavy_edits, *near_dupes], tile_size=tile_size
    )

    assert [row["class_id"] for row in actual] == [0] * 301 + [*range(301, 341)] * 2


@given(st.lists(st.sampled_from([1, 1, 1, 2, 7, 7, 900]), min_size=1, max_size=60))
def test_frequency_smoothing_matches_brute_force(frequencies):
    assert shingles.smooth_frequency_dips(
        np.array(frequencies), 1
    ).tolist() == smooth_frequencies(frequencies, 4)


@given(
    st.lists(
        st.dictionaries(st.integers(0, 40), st.integers(1, 9), min_size=1), min_size=1
    )
)
def test_upper_bound_never_underestimates_weighted_overlap(sets):
    tile = [{"weights": np.array(list(weights.values()), float)} for weights in sets]

    bounds = near_duplicates._overlap_upper_bounds(
        tile, np.array(list(itertools.chain(*sets)))
    )

    for i, row_bounds in enumerate(bounds):
        assert all(
            row_bounds
            >= [(Counter(sets[i]) & Counter(other)).total() for other in sets[:i]]
        )


def test_shared_boilerplate_does_not_cause_false_positives(spark):
    texts = [f"{prose('licence', 300)} {prose(seed, 20)}" for seed in range(40)]

    assert all(row["kept"] for row in run_find_classes(spark, texts))


def test_downweights_shared_passage_among_millions_of_shingles(spark):
    overlapping = [f"{prose('passage', 300)} {prose(seed, 30)}" for seed in range(3)]
    near_dupes = [prose("original", 300), edited(prose("original", 300), 0, 2)]
    filler = [" ".join(map(str, range(start, 3_200_000, 8))) for start in range(8)]

    actual = run_find_classes(spark, [*overlapping, *near_dupes, *filler])

    assert [row["class_id"] for row in actual] == [0, 1, 2, 3, 3, *range(5, 13)]


def test_deduplicates_edge_case_rows(spark):
    near_dupe = {"doc_id": 5, "text": edited(prose("long", 30_000), 0, 50)}
    documents = table(spark, "documents", [*make_edge_case_documents(), near_dupe])

    deduplicated_df = near_duplicates.drop_near_duplicates(documents)

    assert deduplicated_df.columns == documents.columns
    expected = [None, None, 5, 1003, 1003, -(2**63), 2**63 - 1]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert run_find_classes(spark, []) == []
