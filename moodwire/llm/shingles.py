"""Represent texts as TF-IDF weighted sets of word shingles.

A shingle with term frequency `tf` and document frequency `df` in a corpus of `N` texts has weight

    tf * (1 + ln(N / df))

Document frequencies are exact at any corpus size. There are too many shingles to broadcast or to
store one per row, so they are shuffled as packed arrays: partial counts are computed per group of
texts and hash-partitioned into slices, each slice is summed across groups, and the totals are
emitted for each contributing group.

The more near-duplicates a text has, the lower the weight of their shared content, until a few typos
would dominate. Shingles from a small edit therefore use the `df` of the surrounding passage.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.batches import as_binary, lengths_to_offsets, in_portions, raw_bytes
from moodwire.llm.words import CHUNK_BYTES, WordHasher, mix64
from moodwire.operators.skew import SLICES_PER_PARTITION
from moodwire.session import get_shuffle_partitions

SHINGLE_WORDS = 5
# A run of rare shingles counts as an edit if this many single-word changes could have caused it.
EDIT_WORDS = 3
# Approximate bytes of input text per group and per slice. Only used to bound memory.
GROUP_BYTES = 1 << 22

_COUNTS_SCHEMA = "group bigint, slice bigint, shingles binary, texts binary"


class DocumentFrequencies:
    """Document frequency lookup, built from one group's rows of `count_shared_shingles`."""

    def __init__(self, shared_counts: pa.Table) -> None:
        self._shingles, first_indices = np.unique(
            _unpack(shared_counts["shingles"])[0], return_index=True
        )
        self._texts = _unpack(shared_counts["texts"])[0][first_indices]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's document frequency, using the smallest integer dtype that fits."""
        if not len(self._shingles):
            return np.ones(len(shingles), np.uint8)
        indices = np.searchsorted(self._shingles[:-1], shingles)
        frequencies = np.where(
            self._shingles[indices] == shingles, self._texts[indices], 1
        )
        return frequencies.astype(np.min_scalar_type(frequencies.max(initial=1)))


class Shingler:
    """Extracts shingles of `size` words. A shorter text is one shingle, unless it has no words."""

    def __init__(self, size: int) -> None:
        self._reader = WordHasher()
        self._factors = mix64(np.arange(1, size + 1, dtype=np.uint64)) | 1

    def read(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct shingle hashes in ascending order, and their counts."""
        return (
            np.unique(hashes, return_counts=True) for hashes in self.in_order(texts)
        )

    def in_order(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes in order of occurrence."""
        words = self._reader.read(texts)
        pad_width = len(self._factors) - 1
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_width), 0)
        n_windows = len(padded) - pad_width
        hashes = mix64(
            sum(
                padded[i : i + n_windows] * factor
                for i, factor in enumerate(self._factors)
            )
        )
        for text_index, n_words in enumerate(np.diff(words.bounds).tolist()):
            start = words.bounds[text_index] + text_index * pad_width
            end = start + max(n_words - pad_width, min(n_words, 1))
            yield hashes[start:end]

    def read_rows(
        self, batches: Iterable[pa.RecordBatch], key_col: str
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's key and ordered shingle hashes. The `text` column must be non-null."""
        for batch in in_portions(batches, "text", CHUNK_BYTES):
            yield from zip(
                batch[key_col].to_pylist(), self.in_order(batch["text"].to_pylist())
            )


def smooth_frequency_dips(frequencies: np.ndarray, size: int) -> np.ndarray:
    """Raise each short dip in a text's document frequencies to the lower of its two neighbours.

    Values are never raised above the text's baseline frequency (the interquartile geometric mean),
    so mostly unique texts are unchanged. So are longer dips, which indicate original passages.
    """
    n_trim = len(frequencies) // 4
    # Unlike the median, the interquartile mean is stable when a single word changes.
    trimmed = np.sort(frequencies)[n_trim : len(frequencies) - n_trim].astype(
        np.float64
    )
    baseline = np.rint(np.exp(np.log(trimmed).mean())).astype(frequencies.dtype)
    if baseline == frequencies.min():
        return frequencies
    window_size = min(EDIT_WORDS * size + 1, len(frequencies))
    rolling_max = sliding_window_view(
        frequencies, len(frequencies) - window_size + 1
    ).max(axis=0)
    padding = np.full(window_size - 1, baseline)
    capped = np.concatenate([padding, np.minimum(rolling_max, baseline), padding])
    return np.maximum(
        frequencies, sliding_window_view(capped, len(frequencies)).min(axis=0)
    )


def compute_shingle_weights(
    counts: np.ndarray, frequencies: np.ndarray, n_documents: int
) -> np.ndarray:
    """Return the TF-IDF weights of a text's shingles in a corpus of `n_documents` texts."""
    return counts * (1 + np.log(n_documents / frequencies.astype(np.float64)))


def assign_groups(texts: DataFrame, n_documents: int, corpus_bytes: int) -> DataFrame:
    """Assign a `group` to each range of consecutive `node` ids, whose texts are stored together."""
    group_size = max(GROUP_BYTES * n_documents // max(corpus_bytes, 1), 1)
    return texts.select(
        (F.col("node") - F.col("node") % group_size).alias("group"), "node", "text"
    )


def count_shared_shingles(
    grouped: DataFrame, size: int, corpus_bytes: int
) -> DataFrame:
    """Return each `group`'s shared `shingles`, with their document frequencies in `texts`.

    Shingles that occur in only one text of the corpus are omitted.
    """
    min_slices = SLICES_PER_PARTITION * get_shuffle_partitions(grouped.sparkSession)
    count_fn = partial(
        _count_per_group,
        size=size,
        slices=max(math.ceil(corpus_bytes / GROUP_BYTES), min_slices),
    )
    partial_counts = grouped.select("group", "text").mapInArrow(
        count_fn, _COUNTS_SCHEMA
    )
    return (
        partial_counts.groupBy("slice")
        .applyInArrow(_merge_counts, _COUNTS_SCHEMA)
        .drop("slice")
    )


def _count_per_group(
    batches: Iterator[pa.RecordBatch], size: int, slices: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts so that even the most frequent shingle is shuffled once per group."""
    slice_starts = np.arange(slices, dtype=np.uint64) * np.uint64((1 << 64) // slices)
    for group, rows in itertools.groupby(
        Shingler(size).read_rows(batches, "group"), itemgetter(0)
    ):
        group_hashes = np.concatenate(
            [np.unique_counts(hashes).values for _, hashes in rows]
        )
        shingles, frequencies = np.unique(group_hashes, return_counts=True)
        lengths = np.diff(np.searchsorted(shingles, slice_starts), append=len(shingles))
        yield _pack(
            np.full(slices, group), np.arange(slices), shingles, frequencies, lengths
        )


def _merge_counts(tallies: pa.Table) -> pa.Table:
    """Replace a slice's partial counts with corpus totals, dropping shingles unique to one text."""
    shingles, offsets = _unpack(tallies["shingles"])
    inverse = np.unique(shingles, return_inverse=True)[1]
    frequencies = np.bincount(inverse, _unpack(tallies["texts"])[0])[inverse]
    is_shared = frequencies > 1
    lengths = np.diff(lengths_to_offsets(is_shared)[offsets])
    groups = tallies["group"].to_numpy()
    slices = tallies["slice"].to_numpy()
    return pa.table(
        _pack(groups, slices, shingles[is_shared], frequencies[is_shared], lengths)
    )


def _pack(
    groups: np.ndarray,
    slices: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    non_empty = lengths > 0
    return pa.record_batch(
        {
            "group": groups[non_empty],
            "slice": slices[non_empty],
            "shingles": as_binary(shingles, lengths[non_empty]),
            "texts": as_binary(frequencies.astype(np.uint64), lengths[non_empty]),
        }
    )


def _unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values, byte_offsets = raw_bytes(packed.combine_chunks())
    return values.view(np.uint64), byte_offsets // 8
