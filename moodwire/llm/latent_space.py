"""Latent semantic analysis of passages, for finding those similar to a set of queries.

Passages are sliding windows of 32 words with a stride of 16, so they cover each text in full. A
passage vector holds TF-IDF weights over the query vocabulary, since no other word can contribute to
a match. A randomised singular value decomposition (Halko, Martinsson and Tropp, 2011) gives the
latent space. Both the document frequencies and the SVD use every passage in the corpus.

The SVD needs only products with the Gram matrix, which is a sum over passages. Passages containing
only common terms are aggregated once by term pair; the rest are multiplied in a Spark job on each
iteration. Only that aggregate and matrices of vocabulary size times rank leave the executors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.batches import (
    Shared,
    as_binary,
    lengths_to_offsets,
    enumerate_runs,
    in_portions,
    raw_bytes,
    share,
    sum_over_partitions,
)
from moodwire.llm.words import CHUNK_BYTES, WordHasher, HashedWords
from moodwire.workspace import ScratchTables

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 16
_POWER_STEPS = 2
# Number of terms in the precomputed Gram matrix. Trades memory for speed without affecting results.
_COMMON_TERMS = 2560
_DENSE_ROWS = 128
_SLOTS_PER_TERM = 64


class Passages(NamedTuple):
    """Passages of consecutive texts; each spans rows `block` and `block + 1` of `blocks`."""

    blocks: np.ndarray
    block: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    def terms(self) -> np.ndarray:
        """Return each passage's term ids as a sorted row."""
        return np.sort(
            np.hstack([self.blocks[self.block], self.blocks[self.block + 1]]), axis=1
        )


class GramMatrix(NamedTuple):
    """A Gram matrix over `terms`, equal to the triangular matrix `half` plus its transpose."""

    terms: np.ndarray
    half: np.ndarray

    def times(self, basis: np.ndarray) -> np.ndarray:
        """Multiply by a basis over the full vocabulary and return the rows for `terms`."""
        return self.half @ basis[self.terms] + self.half.T @ basis[self.terms]


class Vocabulary:
    """Maps word hashes to zero-based term ids. Out-of-vocabulary words and padding get `size`."""

    def __init__(self, hashes: np.ndarray) -> None:
        distinct = np.unique(hashes)
        self.size = len(distinct)
        self._hashes = np.append(distinct, np.uint64(np.iinfo(np.uint64).max))
        prefix_bits = (_SLOTS_PER_TERM * max(self.size, 1)).bit_length() - 1
        self._shift = 64 - prefix_bits
        # Index the first term at or after each hash prefix, which is nearly always the match.
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._slots = np.searchsorted(distinct, prefixes).astype(np.int32)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the term id of each word hash."""
        terms = self._slots[(hashes >> self._shift).view(np.int64)]
        collisions = np.flatnonzero(self._hashes[terms] < hashes)
        terms[collisions] = np.searchsorted(self._hashes, hashes[collisions])
        return np.where(self._hashes[terms] == hashes, terms, self.size)

    def passages(self, words: HashedWords) -> Passages:
        """Split texts into passages; a short text yields one, and a text without words none."""
        lengths = np.diff(words.bounds)
        counts = np.where(lengths > 0, np.maximum((lengths - 1) // STRIDE, 1), 0)
        pad_positions = np.repeat(words.bounds[1:], (counts + 1) * STRIDE - lengths)
        blocks = np.insert(self.number(words.hashes), pad_positions, self.size).reshape(
            -1, STRIDE
        )
        text_idx, position = enumerate_runs(counts)
        return Passages(
            blocks,
            lengths_to_offsets(counts + 1)[text_idx] + position,
            text_idx,
            position * STRIDE,
        )


@dataclass(frozen=True)
class LatentSpace:
    """A vocabulary with each term's `idf` and IDF-weighted latent vector."""

    vocabulary: Vocabulary
    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, queries: HashedWords, rank: int) -> Self:
        """Fit the latent space on all passages of the queries and of the `text` column.

        Query passages are upweighted so that the queries and the corpus contribute equally.
        """
        spark = texts.sparkSession
        vocabulary = Vocabulary(queries.hashes)
        with ScratchTables(spark) as scratch:
            corpus_df = scratch.store(
                _split_into_passages(texts, share(spark, vocabulary)), "passages"
            )
            *frequencies, num_passages = _count_passages(corpus_df, vocabulary.size)
            idf = np.append(
                np.log((num_passages + 2) / (np.array(frequencies) + 1)), 0
            ).astype(np.float32)
            common_terms, rare_terms = np.split(
                np.argsort(idf[:-1], kind="stable"), [_COMMON_TERMS]
            )

            query_passages = vocabulary.passages(queries).terms()
            query_weight = F.lit(max(num_passages / len(query_passages), 1.0))
            query_df = spark.createDataFrame(
                pa.table(_as_batch(query_passages))
            ).withColumn("weight", query_weight)
            rare_df = _filter_passages_by_terms(corpus_df, rare_terms).withColumn(
                "weight", F.lit(1.0)
            )
            weighted_df = scratch.store(
                query_df.unionByName(rare_df), "unusual-passages"
            )
            basis = right_singular_vectors(
                weighted_df,
                idf,
                rank,
                _compute_gram_matrix(corpus_df, idf, common_terms),
            )
        return cls(vocabulary, idf, basis * idf[:, None])

    def embed(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        block_sums = np.zeros(
            (len(passages.blocks), self.term_vectors.shape[1]), np.float32
        )
        for start in range(0, len(block_sums), _DENSE_ROWS):
            chunk = slice(start, start + _DENSE_ROWS)
            self.term_vectors.take(passages.blocks[chunk].T, axis=0).sum(
                axis=0, out=block_sums[chunk]
            )
        norms = _vector_norms(passages.terms(), self.idf)
        return (block_sums[:-1] + block_sums[1:])[passages.block] / norms[:, None]


def right_singular_vectors(
    passages: DataFrame,
    idf: np.ndarray,
    rank: int,
    precomputed_gram: GramMatrix | None = None,
) -> np.ndarray:
    """Return the top `rank` right singular vectors of a matrix of L2-normalised TF-IDF rows.

    `passages` holds each row's sorted `terms` and its `weight`. Additional rows can be supplied
    through their Gram matrix, `precomputed_gram`.
    """
    shape = len(idf), min(rank + _OVERSAMPLING, len(idf))
    sketch = np.random.default_rng(0).standard_normal(shape)
    for _ in range(_POWER_STEPS + 1):
        basis = np.linalg.qr(sketch)[0].astype(np.float32)
        sketch = _gram_product(passages, idf, basis)
        if precomputed_gram is not None:
            sketch[precomputed_gram.terms] += precomputed_gram.times(basis)
    _, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    return (basis @ eigenvectors[:, ::-1][:, :rank]).astype(np.float32)


def _gram_product(
    passages: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ (A @ basis)`, where `A` is the passage matrix."""
    broadcast_basis = passages.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            for start in range(0, len(batch), _DENSE_ROWS):
                chunk = batch.slice(start, _DENSE_ROWS)
                terms = chunk["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
                unique_terms, column_idx = np.unique(terms, return_inverse=True)
                scale = np.sqrt(chunk["weight"].to_numpy()) / _vector_norms(terms, idf)
                dense = np.zeros((len(terms), len(unique_terms)), np.float32)
                indices = np.arange(len(terms))[:, None], column_idx
                np.add.at(dense, indices, idf[terms] * scale[:, None])
                product[unique_terms] += dense.T @ (
                    dense @ broadcast_basis.value[unique_terms]
                )
        return product

    product = sum_over_partitions(passages, multiply_partition, basis.size, np.float32)
    broadcast_basis.destroy()
    return product.reshape(basis.shape).astype(np.float64)


def _vector_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each sorted row's TF-IDF vector, or 1 for a zero vector."""
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    occurrence_idx = positions - np.maximum.accumulate(
        positions * _is_first_occurrence(terms), axis=1
    )
    # The first n odd numbers sum to n squared, which gives the squared term frequency.
    squared_norms = (np.square(idf)[terms] * (2 * occurrence_idx + 1)).sum(axis=1)
    return np.sqrt(np.where(squared_norms > 0, squared_norms, 1))


def _is_first_occurrence(terms: np.ndarray) -> np.ndarray:
    return np.diff(terms, axis=1, prepend=np.int32(-1)) != 0


def _split_into_passages(texts: DataFrame, vocabulary: Shared[Vocabulary]) -> DataFrame:
    """Return each passage's sorted term ids, `packed` in the smallest integer type that fits."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        dtype = np.min_scalar_type(vocabulary().size)
        for batch in in_portions(batches, "text", CHUNK_BYTES):
            terms = (
                vocabulary().passages(hasher.read(batch["text"].to_pylist())).terms()
            )
            packed = as_binary(
                terms.astype(dtype).ravel(), np.full(len(terms), PASSAGE_WORDS)
            )
            yield pa.record_batch({"packed": packed})

    return texts.select("text").mapInArrow(split_partition, "packed binary")


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in filter(len, batches):
        data, offsets = raw_bytes(batch["packed"])
        yield data.view(f"u{offsets[1] // PASSAGE_WORDS}").astype(np.int32).reshape(
            len(batch), -1
        )


def _count_passages(passages: DataFrame, size: int) -> np.ndarray:
    """Return the number of passages containing each term, followed by the total passage count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size + 1, np.int64)
        for terms in _unpack(batches):
            counts[:size] += np.bincount(
                terms[_is_first_occurrence(terms)], minlength=size
            )[:size]
            counts[size] += len(terms)
        return counts

    return sum_over_partitions(passages, count_partition, size + 1, np.int64)


def _filter_passages_by_terms(
    passages: DataFrame, target_terms: np.ndarray
) -> DataFrame:
    """Return the `terms` of the passages that contain any of `target_terms`."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms in _unpack(batches):
            yield _as_batch(terms[np.isin(terms, target_terms).any(axis=1)])

    return passages.mapInArrow(filter_partition, "terms array<int>")


def _compute_gram_matrix(
    passages: DataFrame, idf: np.ndarray, common_terms: np.ndarray
) -> GramMatrix:
    """Compute the Gram matrix of the passages whose vocabulary terms are all in `common_terms`."""
    num_common = len(common_terms)
    num_pairs = len(common_terms) * (len(common_terms) + 1) // 2
    # Remap ids: common terms first, in order, then out-of-vocabulary words, then all rare terms.
    id_map = np.full(len(idf), num_common + 1, np.int32)
    id_map[np.append(common_terms, -1)] = np.arange(num_common + 1)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(num_pairs)
        for terms in _unpack(batches):
            remapped = np.sort(id_map.take(terms), axis=1)
            lengths = (remapped < num_common).sum(axis=1) * (
                remapped[:, -1] <= num_common
            )
            longest_first = np.argsort(-lengths)
            columns = remapped[longest_first].T.astype(np.intp, order="C")
            scale = _vector_norms(terms, idf).astype(np.float64)[longest_first] ** -2
            for position in range(lengths.max()):
                active = slice(np.count_nonzero(lengths > position))
                current_terms = columns[position, active]
                row_offsets = current_terms * (current_terms + 1) // 2
                np.add.at(sums, row_offsets + current_terms, scale[active] / 2)
                for earlier_terms in columns[:position, active]:
                    np.add.at(sums, row_offsets + earlier_terms, scale[active])
        return sums.astype(np.float32)

    lower_triangle = np.zeros((num_common, num_common), np.float32)
    lower_triangle[np.tri(num_common, dtype=bool)] = sum_over_partitions(
        passages, aggregate_partition, num_pairs, np.float32
    )
    lower_triangle *= idf[common_terms]
    lower_triangle *= idf[common_terms, None]
    return GramMatrix(common_terms, lower_triangle)


def _as_batch(terms: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(0, terms.size + 1, PASSAGE_WORDS)
    return pa.record_batch({"terms": pa.ListArray.from_arrays(offsets, terms.ravel())})
