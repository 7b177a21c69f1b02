"""Test that the encoder matches whole-text tokenization and that token files round-trip."""

import io
import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from moodwire.llm import patched_blocks, queries, token_files
from moodwire.llm.tokens import ID_TYPE, Encoder, tokenizer_path
from tests.llm.support import make_document_rows, make_edge_case_documents, prose, table
from tests.support import collect_records, read_records

TEXT_FRAGMENTS = [*"aZé'sß,.!/0 \n\t\r\x1c\x85\xa0́    　Σİ中\U0001f680"]
TEXT_FRAGMENTS += ["  ", "the", "'ll", "<|endoftext|>"]


def assert_encodes_like(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]

    ids, counts = encoder.encode(pa.array(["sliced off", *texts])[1:], 7)

    assert ids.tolist() == list(itertools.chain(*expected))
    assert counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.FILE_TOKENIZER])
def test_word_splitting_preserves_token_ids(name):
    encoder = Encoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=600, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
            max_size=4,
        )
    )
    def check(texts):
        assert_encodes_like(encoder, tokenizer, texts)

    check()


def test_does_not_split_texts_for_prefix_space_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/tokenizer.json")

    assert_encodes_like(
        Encoder(f"{tmp_path}/tokenizer.json"), tokenizer, ["One, two.\nThree", ""]
    )


@pytest.mark.parametrize("percentile", [0.01, 0.9, 1.0])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(1)
    blocks = np.array(
        [rng.integers(0, 1 << bits, 128) for bits in [*range(33)] * 3], ID_TYPE
    )
    blocks[33:66, ::17] = 2**32 - 1
    blocks[66:] = ~blocks[66:]

    data, sizes = patched_blocks.encode(blocks.ravel(), percentile)

    assert np.array_equal(
        patched_blocks.decode(data, np.cumsum(sizes) - sizes), blocks.ravel()
    )


def test_patches_outlier_without_increasing_bit_width():
    ids = np.array([1000, 1003] * 64, ID_TYPE)
    ids[4] = 1000 + (300 << 2)

    data, _ = patched_blocks.encode(ids, 0.9)

    header = b"\xe8\x03\0\0\x02\x01\x02"
    exceptions = b"\x04" + (300).to_bytes(2, "little")
    assert data.tobytes() == header + b"\xcc" * 32 + exceptions


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, many_partitions):
    rows = [
        *make_edge_case_documents(),
        *make_document_rows(prose(seed, 10 * seed) for seed in range(60)),
    ]
    path = tokenizer_path(queries.FILE_TOKENIZER)
    output_dir = f"{tmp_path}/token files"
    documents = table(spark, "documents", rows)

    token_files.write_token_files(documents, output_dir, path, 1, ids_per_file=2000)
    Path(output_dir, "00000000-000000-lost.tokens").write_bytes(
        b"left by a failed attempt"
    )
    stored_rows = collect_records(
        token_files.read_token_files(spark, output_dir).orderBy("start")
    )

    encode = Tokenizer.from_file(path).encode
    expected = [
        (row.get("doc_id"), [*encode(row.get("text", "")).ids, 1]) for row in rows
    ]
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], ID_TYPE).tolist())
        for row in stored_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    doc_ids = [row["doc_id"] for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    end_offsets = list(itertools.accumulate(row["n_tokens"] for row in stored_rows))
    assert [row["start"] for row in stored_rows] == [0, *end_offsets[:-1]]
    assert len(list(Path(output_dir).glob("*.tokens"))) > 12
    with pytest.raises(FileExistsError):
        token_files.write_token_files(documents, output_dir, path, 1)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    path = tokenizer_path(queries.FILE_TOKENIZER)

    token_files.write_token_files(table(spark, "documents", []), str(tmp_path), path, 1)

    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0


def test_rejects_truncated_file():
    # The file contents are synthetic.
    truncated_file = pa.PythonFile(io.BytesIO(token_files.MAGIC + bytes(100)), "r")

    with pytest.raises(ValueError, match="not a complete"):
        token_files.TokenFile(truncated_file)


def test_sample_corpus_stored_ids_match_tokenizer(spark, sample_data):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.FILE_TOKENIZER))
    expected, start = [], 0
    for row in sorted(
        read_records(sample_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], ID_TYPE
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)

    assert sorted(queries.stored_token_ids(spark, sample_data).collect()) == expected
