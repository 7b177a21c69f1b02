"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from moodwire.llm import decontamination
from moodwire.llm.latent_space import LatentSpace
from moodwire.llm.queries import PACKING_TOKENIZER
from moodwire.llm.tokens import ID_TYPE, tokenizer_path
from tests.llm.support import (
    assert_decomposes_all_passages,
    edited,
    make_document_rows,
    prose,
    table,
)
from tests.support import collect_records


def test_packs_exactly_the_documents_that_pass_all_stages(spark, tmp_path):
    clean_texts = [prose(seed, 200) for seed in range(40)]
    benchmark_text = prose("item", 30)
    pii_text = f"{prose('private', 80)} ann@mail.example"
    texts_to_drop = [
        None,
        prose("loud", 90).upper(),
        clean_texts[0],
        edited(clean_texts[1], 0, 1),
    ]
    texts = [
        *clean_texts,
        pii_text,
        *texts_to_drop,
        f"{prose('leak', 80)} {benchmark_text}",
    ]
    table(spark, "documents", make_document_rows(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, "benchmark", [{"text": benchmark_text}]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    pieces = collect_records(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset")
    )

    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], ID_TYPE).tolist()
    decode = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER)).decode
    expected = [*clean_texts, pii_text.replace("ann@mail.example", "[EMAIL]")]
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()} == dict(
        enumerate(expected)
    )


def test_decontamination_fits_on_all_input_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    benchmark_text = prose("item", 60)
    fitted_spaces = []
    words = f"{benchmark_text} {prose('others', 2000)}".split()
    texts = [
        benchmark_text,
        *(" ".join(rng.choices(words, k=800)) for _ in range(1000)),
    ]
    table(spark, "benchmark", [{"text": benchmark_text}]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    documents = table(spark, "documents", make_document_rows(texts))

    def fit_and_capture(*args):
        fitted_spaces.append(LatentSpace.fit(*args))
        return fitted_spaces[-1]

    monkeypatch.setattr(
        decontamination, "LatentSpace", SimpleNamespace(fit=fit_and_capture)
    )
    decontaminated_df = corpus_pipeline.decontaminate(spark, documents, str(tmp_path))

    assert sorted(
        row.doc_id for row in decontaminated_df.select("doc_id").collect()
    ) == list(range(1, 1001))
    assert_decomposes_all_passages(fitted_spaces[0], texts, [benchmark_text])
