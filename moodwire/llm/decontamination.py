"""Detect benchmark contamination in a corpus, including paraphrased items.

Candidates are retrieved by latent semantic analysis: every document passage is compared with every
benchmark passage by cosine similarity, in blocks and without a shuffle. The context around each
candidate is then verified against the item by longest common subsequence and answer matching. Most
similar passages share only a few words with the item, so a vectorized prefilter drops them first.

The benchmark is searched in chunks of bounded size, each with its own latent space. Only one chunk
is collected and broadcast at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm.batches import in_portions, share
from moodwire.llm.corpus import text_hash, text_or_empty, exclude_documents
from moodwire.llm.latent_space import PASSAGE_WORDS, STRIDE, LatentSpace, Passages
from moodwire.llm.words import CHUNK_BYTES, WordHasher, HashedWords
from moodwire.operators.ordered import with_preceding_sums

# Long items are verified using an excerpt of this many words around the retrieved passage.
EXCERPT_WORDS = 3 * PASSAGE_WORDS
# If an item has no answer, use this many trailing words as the answer, as in completion tasks.
CLOSING_WORDS = 3

_QUERIES_AT_A_TIME = 512
_PASSAGES_AT_A_TIME = 512
_MATCHES_AT_A_TIME = 512
# Floating-point tolerance: summing weights in a different order can change the last digits.
_ROUNDING = 1e-9
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search parameters and thresholds for leak detection.

    A passage is a candidate if its cosine similarity to a benchmark passage's embedding is at least
    `min_cosine` times the score of an exact copy. Its context is a leak if it contains
    `verbatim_words` consecutive words of the item. It is also a leak if its IDF-weighted coverage
    of the item's words is at least `min_coverage` and their longest common subsequence is

    * at least `min_overlap` of the item, or
    * at least `min_loose_overlap`, with the answer present or coverage reaching `full_coverage`.

    Items shorter than `min_item_words` can match by chance and are never reported.
    """

    rank: int = 192
    min_cosine: float = 0.3
    verbatim_words: int = 13
    min_coverage: float = 0.5
    full_coverage: float = 0.8
    min_overlap: float = 0.6
    min_loose_overlap: float = 0.35
    min_item_words: int = 5
    part_characters: int = 500_000


class Candidate(NamedTuple):
    """A text passage and a similar item passage, each identified by its starting word offset."""

    text: int
    item: int
    text_word: int
    item_word: int
    cosine: float


class BenchmarkExcerpts(NamedTuple):
    """Terms to search for in the context of a match, with one row per benchmark passage.

    `terms` holds the excerpt's term ids, padded with the unknown term. `shares` holds each term's
    normalized IDF weight at its first occurrence. The context window extends from `before` words
    before the start of the matching passage to `after` words after that start.
    """

    terms: np.ndarray
    shares: np.ndarray
    before: np.ndarray
    after: np.ndarray


class PositionalIndex:
    """An inverted index from in-vocabulary terms to their positions in a batch of texts."""

    def __init__(
        self, words: HashedWords, passages: Passages, unknown_term: int
    ) -> None:
        terms = passages.blocks.ravel()
        positions = np.flatnonzero(terms != unknown_term)
        self._length = np.int64(len(terms))
        # Sort by term, then position. A trailing sentinel keeps binary search results in bounds.
        entries = np.sort(terms[positions] * self._length + positions)
        self._entries = np.append(entries, np.iinfo(np.int64).max)
        self._starts = passages.block * STRIDE
        self._text_starts = self._starts - passages.first_word
        self._text_ends = self._text_starts + np.diff(words.bounds)[passages.text]

    def occur_around(
        self, passages: np.ndarray, excerpts: BenchmarkExcerpts
    ) -> np.ndarray:
        """Return a mask of the excerpt terms found in the corresponding passage's context."""
        start = np.maximum(
            self._starts[passages] - excerpts.before, self._text_starts[passages]
        )
        end = np.minimum(
            self._starts[passages] + excerpts.after, self._text_ends[passages]
        )
        term_offsets = excerpts.terms * self._length
        next_entries = self._entries[
            np.searchsorted(self._entries, term_offsets + start[:, None])
        ]
        return next_entries < term_offsets + end[:, None]


class BenchmarkIndex:
    """A chunk of benchmark items, embedded in a latent space fitted to them and the corpus."""

    def __init__(
        self, items: Sequence[Row], texts: DataFrame, config: LeakSearchConfig
    ) -> None:
        hasher = WordHasher()
        words = hasher.read([item.text for item in items])
        answers = hasher.read([item.answer for item in items])
        self._search = config
        self._ids = [item.item_id for item in items]
        self._words = _split_hashes_by_text(words)
        self._answers = _split_hashes_by_text(answers)
        self.space = LatentSpace.fit(texts, words, config.rank)
        weights = self.space.idf[self.space.vocabulary.number(words.hashes)]
        self._weights = dict(zip(words.hashes.tolist(), weights.tolist()))
        self._passages = self.space.vocabulary.passages(words)
        embeddings = self.space.embed(self._passages)
        self._image_lengths = np.linalg.norm(embeddings, axis=1).clip(min=1e-6)
        self._probes = embeddings / np.square(self._image_lengths)[:, None]
        self._excerpts = self._list_excerpts()

    def candidates(self, words: HashedWords) -> Iterator[Candidate]:
        """Yield candidate matches by comparing every text passage with every item passage.

        Matches whose context has too few of the item's words to be a leak are filtered out.
        """
        passages = self.space.vocabulary.passages(words)
        embeddings = self.space.embed(passages)
        positional_index = PositionalIndex(words, passages, self.space.vocabulary.size)
        for row in range(0, len(embeddings), _PASSAGES_AT_A_TIME):
            for column in range(0, len(self._probes), _QUERIES_AT_A_TIME):
                queries = self._probes[column : column + _QUERIES_AT_A_TIME]
                scores = (
                    embeddings[row : row + _PASSAGES_AT_A_TIME] @ queries.T
                ).ravel()
                hits = np.flatnonzero(scores >= self._search.min_cosine)
                text_rows = row + hits // len(queries)
                item_rows = column + hits % len(queries)
                mask = self._may_leak(positional_index, text_rows, item_rows)
                hits = hits[mask]
                text_rows = text_rows[mask]
                item_rows = item_rows[mask]
                columns = (
                    passages.text[text_rows],
                    self._passages.text[item_rows],
                    passages.first_word[text_rows],
                    self._passages.first_word[item_rows],
                    scores[hits] * self._image_lengths[item_rows],
                )
                yield from map(Candidate, *(values.tolist() for values in columns))

    def leaks(self, words: HashedWords) -> Iterator[tuple[int, dict]]:
        """Yield the most similar verified match for each (text, item) pair."""
        matched_pairs = set()
        for candidate in sorted(
            self.candidates(words), key=lambda match: -match.cosine
        ):
            pair = candidate.text, candidate.item
            if pair not in matched_pairs and (leak := self._check(candidate, words)):
                matched_pairs.add(pair)
                yield candidate.text, leak

    def _excerpt_and_answer(
        self, item: int, first_word: int
    ) -> tuple[list[int], list[int]]:
        words = self._words[item]
        start = max(min(first_word - PASSAGE_WORDS, len(words) - EXCERPT_WORDS), 0)
        return (
            words[start : start + EXCERPT_WORDS],
            self._answers[item] or words[-CLOSING_WORDS:],
        )

    def _list_excerpts(self) -> BenchmarkExcerpts:
        vocabulary = self.space.vocabulary
        count = len(self._passages.text)
        shape = count, min(max(map(len, self._words)), EXCERPT_WORDS)
        terms = np.full(shape, vocabulary.size, np.int32)
        shares = np.zeros(shape)
        before = np.zeros(count, np.int64)
        after = np.zeros(count, np.int64)
        for row, passage in enumerate(
            zip(self._passages.text, self._passages.first_word)
        ):
            excerpt, answer = self._excerpt_and_answer(*passage)
            term_ids = vocabulary.number(np.array(excerpt, np.uint64))
            unique_ids, first_index = np.unique(term_ids, return_index=True)
            weights = self.space.idf[unique_ids].astype(np.float64)
            terms[row, : len(excerpt)], shares[row, first_index] = (
                term_ids,
                weights / weights.sum(),
            )
            before[row], after[row] = len(excerpt), PASSAGE_WORDS + len(excerpt) + len(
                answer
            )
        return BenchmarkExcerpts(terms, shares, before, after)

    def _may_leak(
        self, texts: PositionalIndex, text_rows: np.ndarray, item_rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of matches with enough coverage or every word of a verbatim n-gram."""
        config = self._search
        mask = np.zeros(len(text_rows), bool)
        for start in range(0, len(text_rows), _MATCHES_AT_A_TIME):
            batch = slice(start, start + _MATCHES_AT_A_TIME)
            excerpts = BenchmarkExcerpts(
                *(column[item_rows[batch]] for column in self._excerpts)
            )
            present = texts.occur_around(text_rows[batch], excerpts)
            is_covered = (excerpts.shares * present).sum(
                axis=1
            ) >= config.min_coverage - _ROUNDING
            positions = np.arange(present.shape[1])
            last_missing = np.maximum.accumulate(
                np.where(present, -1, positions), axis=1
            )
            has_ngram_words = (positions - last_missing).max(
                axis=1
            ) >= config.verbatim_words
            mask[batch] = is_covered | has_ngram_words
        return mask

    def _check(self, candidate: Candidate, words: HashedWords) -> dict | None:
        config = self._search
        if len(self._words[candidate.item]) < config.min_item_words:
            return None
        excerpt, answer = self._excerpt_and_answer(candidate.item, candidate.item_word)
        text = words.hashes[
            words.bounds[candidate.text] : words.bounds[candidate.text + 1]
        ]
        offset = max(candidate.text_word - len(excerpt), 0)
        context = text[
            offset : candidate.text_word + PASSAGE_WORDS + len(excerpt) + len(answer)
        ]
        context = context.tolist()

        item_words = set(excerpt)
        common = item_words.intersection(context)
        coverage = sum(map(self._weights.get, common)) / sum(
            map(self._weights.get, item_words)
        )
        is_verbatim = _has_common_ngram(excerpt, context, common, config.verbatim_words)
        if coverage < config.min_coverage and not is_verbatim:
            return None
        lcs_length, start, end = longest_common_subsequence(excerpt, context)
        overlap = lcs_length / len(excerpt)
        answer_found = tuple(answer) in _runs(context, len(answer))
        allow_loose_overlap = answer_found or coverage >= config.full_coverage
        required_overlap = (
            config.min_loose_overlap if allow_loose_overlap else config.min_overlap
        )
        if overlap < required_overlap and not is_verbatim:
            return None
        span = words.span(candidate.text, offset + start, offset + end - 1)
        return {
            "item_id": self._ids[candidate.item],
            "start": span[0],
            "end": span[1],
            "cosine": round(candidate.cosine, 3),
            "overlap": overlap,
            "answer_found": answer_found,
        }


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and benchmark item that it leaks.

    The benchmark has `item_id`, `text` and optionally `answer`. Each row has the leak's `start` and
    `end` in code points, the retrieval score `cosine`, the longest common subsequence's fraction of
    the item as `overlap`, and `answer_found`. Case, punctuation and whitespace are ignored.

    Null and empty texts on either side never match. Null ids are preserved, duplicate documents
    each get their own rows, items are deduplicated, and an empty input produces no rows.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_hash(), text_or_empty()
    )
    chunk_results = [
        _search_chunk(texts, BenchmarkIndex(items, texts, config))
        for items in _iter_benchmark_chunks(benchmark, config.part_characters)
    ]
    if not chunk_results:
        return documents.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())
    return reduce(DataFrame.unionByName, chunk_results)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, config))


def longest_common_subsequence(
    item: Sequence[int], context: Sequence[int]
) -> tuple[int, int, int]:
    """Return the length of a longest common subsequence (LCS) and its start and end in `context`."""
    forward_lengths = _subsequence_lengths(item, context)
    end = forward_lengths.index(forward_lengths[-1])
    backward_lengths = _subsequence_lengths(item[::-1], context[:end][::-1])
    return forward_lengths[-1], end - backward_lengths.index(forward_lengths[-1]), end


def _subsequence_lengths(item: Sequence[int], context: Sequence[int]) -> list[int]:
    """Return the LCS length for each prefix of `context`, using bit parallelism (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(item)) - 1
    lengths = [0]
    for word in context:
        matches = row & position_masks.get(word, 0)
        row = ((row + matches) | (row - matches)) & full_mask
        lengths.append(len(item) - row.bit_count())
    return lengths


def _has_common_ngram(
    item: list[int], context: list[int], common: set[int], length: int
) -> bool:
    if bytes([True] * length) not in bytes(map(common.__contains__, item)):
        return False
    return not set(_runs(item, length)).isdisjoint(_runs(context, length))


def _runs(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(length)))


def _split_hashes_by_text(words: HashedWords) -> list[list[int]]:
    return [hashes.tolist() for hashes in np.split(words.hashes, words.bounds[1:-1])]


def _iter_benchmark_chunks(benchmark: DataFrame, max_chars: int) -> Iterator[list[Row]]:
    """Yield distinct items that contain words, in chunks of at most `max_chars` plus one item."""
    answer = (
        text_or_empty("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    valid_items = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    items = valid_items.select(
        F.col("item_id").cast("bigint"), "text", answer
    ).distinct()
    size = F.length("text") + F.length("answer")
    indexed = with_preceding_sums(items, [], items.columns, {"before": size})
    offset = 0
    while chunk := indexed.where(
        F.col("before").between(offset, offset + max_chars)
    ).collect():
        yield sorted(chunk, key=lambda item: item.before)
        offset += sum(len(item.text) + len(item.answer) for item in chunk)


def _search_chunk(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    get_index = share(texts.sparkSession, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in in_portions(batches, "text", CHUNK_BYTES):
            document_keys = batch.drop_columns("text").to_pylist()
            leaks = get_index().leaks(hasher.read(batch["text"].to_pylist()))
            if rows := [document_keys[text_index] | leak for text_index, leak in leaks]:
                yield pa.RecordBatch.from_pylist(rows, _LEAK_SCHEMA)

    return texts.mapInArrow(search_partition, from_arrow_schema(_LEAK_SCHEMA))
