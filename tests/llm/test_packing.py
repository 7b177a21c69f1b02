"""Test sequence packing against a token-by-token deficit round-robin reference."""

import itertools
from collections import Counter, defaultdict, deque
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodwire import workspace
from moodwire.llm import packing, queries, task_files
from moodwire.llm.batches import in_portions
from moodwire.llm.tokens import ID_TYPE, tokenizer_path
from moodwire.session import fallback_settings
from tests.llm.support import make_document_rows, make_edge_case_documents, prose, table
from tests.support import assert_same_rows, get_physical_plan, collect_records

TOKENIZER = tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def build_token_stream(pieces, window):
    """Flatten pieces into (doc_id, position, token_id, source), asserting they are contiguous."""
    stream = []
    for piece in collect_records(pieces.orderBy("sequence_id", "offset")):
        ids = np.frombuffer(piece["ids"], ID_TYPE).tolist()
        assert (piece["sequence_id"], piece["offset"]) == divmod(len(stream), window)
        assert 0 < len(ids) == piece["length"] <= window - piece["offset"]
        indexed_tokens = enumerate(ids, piece["start"])
        stream += [
            (piece["doc_id"], position, token, piece["source"])
            for position, token in indexed_tokens
        ]
    return stream


def deficit_round_robin(queues, weights, window):
    stream = []
    deficits = defaultdict(Fraction)
    credit_per_token = packing.CREDIT_PER_TOKEN
    while active_sources := [source for source in sorted(queues) if queues[source]]:
        for source in active_sources:
            share = weights[source] / sum(weights[other] for other in active_sources)
            deficits[source] += Fraction(
                round(share * window * credit_per_token), credit_per_token
            )
            while deficits[source] >= 1 and queues[source]:
                stream.append(queues[source].popleft())
                deficits[source] -= 1
    return stream


def shuffles_token_ids(pieces):
    current_plan = get_physical_plan(pieces).split("== Initial Plan ==")[0]
    return "ids#" in current_plan.partition("Exchange")[2]


def make_multi_source_documents():
    sources = itertools.cycle("aabac")
    return [
        {"doc_id": n, "text": prose(n, n * 7 % 90), "source": next(sources)}
        for n in range(80)
    ]


def test_packing_matches_sequential_reference(spark, encode, many_partitions):
    rows = make_multi_source_documents()
    weights = {"a": 5, "b": 3, "c": 0.04}
    queues = defaultdict(deque)
    for row in rows:
        for position, token in enumerate(encode(row["text"])):
            queues[row["source"]].append(
                (row["doc_id"], position, token, row["source"])
            )

    pieces = packing.pack_documents(
        table(spark, "documents", rows, 5), TOKENIZER, 0, 50, weights
    )

    assert build_token_stream(pieces, 50) == deficit_round_robin(queues, weights, 50)


def test_windows_match_corpus_source_distribution_by_default(spark):
    pieces = packing.pack_documents(
        table(spark, "documents", make_multi_source_documents()), TOKENIZER, 0, 128
    )

    stream = build_token_stream(pieces, 128)
    windows = collect_records(
        packing.assemble_windows(pieces, 9, 128).orderBy("sequence_id")
    )

    sources = [token[3] for token in stream]
    for start in range(0, len(sources) - 127, 128):
        window_counts = Counter(sources[start : start + 128])
        assert all(
            abs(window_counts[s] - 128 * sources.count(s) / len(sources)) <= 3
            for s in "abc"
        )
    padded = [token[2] for token in stream] + [9] * (-len(stream) % 128)
    assert (
        b"".join(row["ids"] for row in windows) == np.array(padded, ID_TYPE).tobytes()
    )


def test_shared_queue_preserves_source_proportions(spark):
    pieces = packing.pack_documents(
        table(spark, "documents", make_multi_source_documents()),
        TOKENIZER,
        0,
        128,
        None,
        1,
    )

    sources = [token[3] for token in build_token_stream(pieces, 128)]

    for start in range(0, len(sources) - 127, 128):
        window_counts = Counter(sources[start : start + 128])
        assert all(
            abs(window_counts[s] - 128 * sources.count(s) / len(sources)) <= 3
            for s in "abc"
        )


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, encode):
    rows = make_edge_case_documents()

    pieces = packing.pack_documents(
        table(spark, "documents", rows), TOKENIZER, 0, max_queues=1
    )

    assert Counter(
        token[:3] for token in build_token_stream(pieces, packing.WINDOW)
    ) == Counter(
        (row.get("doc_id"), *token)
        for row in rows
        for token in enumerate(encode(row.get("text", "")))
    )


def test_token_ids_are_not_shuffled(spark):
    with fallback_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pieces = packing.pack_documents(
            table(spark, "documents", make_multi_source_documents()), TOKENIZER, 0
        )

        assert not shuffles_token_ids(pieces)


def test_edge_case_rows_pack_identically_with_and_without_pyarrow_file_access(
    spark, tmp_path, monkeypatch
):
    documents = table(
        spark,
        "documents",
        [*make_edge_case_documents(), *make_multi_source_documents()],
    )
    df_with_empty_partitions = documents.repartition(16, "source")
    small_batch_conf = {
        "spark.sql.files.maxRecordsPerFile": "11",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    monkeypatch.setattr(packing, "_DOCUMENTS_AT_A_TIME", 7)
    monkeypatch.setattr(workspace, "_shared_root", lambda spark: f"{tmp_path}/a b+é%20")

    with fallback_settings(spark, small_batch_conf):
        direct_read_df = packing.pack_documents(
            df_with_empty_partitions, TOKENIZER, 0, max_queues=2
        )
        pieces = collect_records(direct_read_df)

    assert not shuffles_token_ids(direct_read_df)
    monkeypatch.setattr(task_files, "can_open", lambda path: False)
    assert_same_rows(
        pieces, packing.pack_documents(documents, TOKENIZER, 0, max_queues=2)
    )


def test_detects_file_system_unsupported_by_pyarrow():
    assert task_files.can_open(f"file:{TOKENIZER}")
    assert not task_files.can_open("unknown://store/part.parquet")


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_documents(table(spark, "documents", []), TOKENIZER, 0).count() == 0
    )


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 0, None: 1}])
def test_requires_positive_weight_for_every_source(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        packing.pack_documents(
            table(spark, "documents", make_multi_source_documents()),
            TOKENIZER,
            0,
            weights=weights,
        )


def test_limits_encoder_input_batch_bytes(spark, monkeypatch):
    def split_with_size_check(batches, column, size):
        for batch in batches:
            assert column != "text" or batch.nbytes < 5 << 20
            yield from in_portions([batch], column, size)

    monkeypatch.setattr(packing, "in_portions", split_with_size_check)
    documents = table(
        spark, "documents", make_document_rows([prose(0, 2000)] * 1000), partitions=1
    )

    pieces = packing.pack_documents(documents, TOKENIZER, 0)

    assert pieces.filter("start = 0").count() == 1000
