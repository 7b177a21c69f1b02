"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.llm.corpus import TABLE_SCHEMAS
from moodwire.llm.words import WordHasher

# Disable AQE coalescing so that small tables keep multiple partitions, as large ones would.
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ids start size key document spans words kept text_hash digest row place queue shard blocks "
    "payload node terms position json message _range _salt"
).split()


def table(spark, name_or_ddl, rows, partitions=3):
    """Build a corpus DataFrame with extra, conflicting column names. Missing fields are null."""
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(name_or_ddl, name_or_ddl))
    )
    df = spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))
    return df.repartition(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def make_document_rows(texts, **columns):
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def prose(seed, num_words, vocab_size=5000):
    """Generate a text of `num_words` random words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    return " ".join(word(int(vocab_size ** rng.random())) for _ in range(num_words))


def word(word_id):
    rng = random.Random(word_id)
    return "".join(
        rng.choices(string.ascii_lowercase, k=min(2 + word_id.bit_length() // 2, 8))
    )


def edited(text, seed, edits):
    """Replace `edits` randomly chosen words in `text` with random words."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), edits):
        words[position] = word(rng.randrange(10_000, 10**9))
    return " ".join(words)


def assert_decomposes_all_passages(space, texts, items):
    """Assert that the latent space basis diagonalizes the Gram matrix of all passages."""

    def mean_gram(corpus):
        terms = space.vocabulary.passages(WordHasher().read(corpus)).terms()
        tfidf = (
            np.array([np.bincount(row, minlength=len(space.idf)) for row in terms])
            * space.idf
        )
        tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True).clip(min=1e-9)
        return (tfidf.T @ tfidf)[:-1, :-1] / len(tfidf)

    gram = mean_gram(texts) + mean_gram(items)
    basis = space.term_vectors[:-1] / space.idf[:-1, None]
    eigenvalues = np.linalg.eigvalsh(gram)[::-1]
    projected_gram = (basis.T @ gram @ basis)[: len(eigenvalues), : len(eigenvalues)]
    np.testing.assert_allclose(projected_gram, np.diag(eigenvalues), atol=1e-5)


def make_edge_case_documents():
    """Return rows with nulls, empty and very long texts, duplicates and a reused ID."""
    duplicate_row = {
        "doc_id": 1003,
        "text": prose("repeated", 70),
        "source": "a",
        "lang": "en",
    }
    unicode_text = " é  ü  x \n y.\tZ's \U0001f680 ΟΔΟΣ <|endoftext|> 中文　 \r\n\n"
    return [
        {},
        {"doc_id": 1000},
        {"doc_id": 1001, "text": "", "source": ""},
        {"doc_id": 1002, "text": prose("long", 30_000), "source": "a"},
        duplicate_row,
        duplicate_row,
        {"doc_id": 1003, "text": prose("reused", 60), "source": "b"},
        {"text": prose("nameless", 55), "source": "b"},
        {"doc_id": -(2**63), "text": unicode_text},
        {"doc_id": 2**63 - 1, "text": "?!"},
    ]
