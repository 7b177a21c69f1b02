"""Sequence packing of documents into windows that each mix the sources in target proportions.

Each source is a queue of tokens, with its documents in id order. Deficit round-robin (Shreedhar and
Varghese, SIGCOMM 1995) visits the queues in turn: a visit credits the queue with its share of one
window and dequeues as many whole tokens as the credit covers. The remainder is the deficit, which
carries over to the queue's next turn. The resulting token stream is split into windows.

The number of tokens served from a queue after any number of rounds has a closed form, so no task
depends on the previous task's deficits. A document's offset in its queue determines where each of
its tokens goes, and the result matches a sequential run for any number of partitions.

Offsets are computed from token counts alone and then sent to the tasks that read the stored token
ids. The ids themselves are shuffled only if they are on a file system that pyarrow cannot open.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm import task_files
from moodwire.llm.batches import (
    as_binary,
    enumerate_runs,
    in_portions,
    raw_bytes,
    share,
)
from moodwire.llm.corpus import text_hash, text_or_empty
from moodwire.llm.tokens import ID_TYPE, CHUNK_BYTES, Encoder
from moodwire.operators.ordered import with_preceding_sums
from moodwire.operators.skew import salted_lookup
from moodwire.session import SMALL_ARROW_BATCH_SETTINGS, fallback_settings
from moodwire.workspace import materialize

WINDOW = 1024
MAX_QUEUES = 64
# Credit uses fixed-point integers, so that every task computes the same deficits.
CREDIT_PER_TOKEN = 1 << 16

PIECES = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

# `monotonically_increasing_id` stores the row number in these low bits, below the partition id.
_ROW_BITS = 33
_IDS_AT_A_TIME = 1 << 22
_DOCUMENTS_AT_A_TIME = 4096


@dataclass(frozen=True)
class RoundRobinSchedule:
    """All rounds of a run, grouped into phases with the same set of non-empty queues.

    `credit` is each queue's cumulative credit at the start of a phase, and `quantum` its credit per
    round within it. When a queue is exhausted, its share is redistributed to the others by weight.
    """

    sizes: np.ndarray
    first_round: np.ndarray
    credit: np.ndarray
    quantum: np.ndarray

    @classmethod
    def plan(cls, sizes: Sequence[int], weights: Sequence[float], window: int) -> Self:
        """Build the schedule for the given queue sizes and weights; each phase exhausts a queue."""
        required_credit = np.array(
            [size * CREDIT_PER_TOKEN for size in sizes], np.int64
        )
        first_round = [0]
        credit = [np.zeros_like(required_credit)]
        quantum = []
        while (is_active := credit[-1] < required_credit).any():
            shares = np.where(is_active, weights, 0) / np.sum(weights, where=is_active)
            credit_per_round = np.rint(shares * window * CREDIT_PER_TOKEN).astype(
                np.int64
            )
            quantum.append(np.maximum(credit_per_round, is_active))
            num_rounds = (
                (required_credit - credit[-1] - 1)[is_active] // quantum[-1][is_active]
            ).min() + 1
            first_round.append(first_round[-1] + num_rounds)
            credit.append(credit[-1] + num_rounds * quantum[-1])
        return cls(*map(np.array, (sizes, first_round[:-1], credit[:-1], quantum)))

    def round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round that serves the token at each of the given queue offsets."""
        required_credit = (token_offsets + 1) * CREDIT_PER_TOKEN
        phase = np.searchsorted(self.credit[:, queue], required_credit) - 1
        shortfall = required_credit - self.credit[phase, queue]
        return self.first_round[phase] + (shortfall - 1) // self.quantum[phase, queue]

    def turns(
        self, queue: int, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each turn's start and end offsets in the queue, and its start in the stream."""
        phase = np.searchsorted(self.first_round, rounds, "right") - 1
        elapsed = rounds - self.first_round[phase]

        def count_served_tokens(queue_idx: int, has_had_turn: bool) -> np.ndarray:
            phase_credit = (elapsed + has_had_turn) * self.quantum[:, queue_idx][phase]
            credit = self.credit[:, queue_idx][phase] + phase_credit
            return np.minimum(credit // CREDIT_PER_TOKEN, self.sizes[queue_idx])

        stream_offsets = sum(
            count_served_tokens(queue_idx, queue_idx < queue)
            for queue_idx in range(len(self.sizes))
        )
        return (
            count_served_tokens(queue, False),
            count_served_tokens(queue, True),
            stream_offsets,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = WINDOW,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Split documents (`doc_id`, `text`, `source`) into pieces that fill windows without gaps.

    A piece has `length` token ids from `start` in its document, and is placed at `offset` in window
    `sequence_id`; `ids` holds them as little-endian 32-bit integers. Each document ends with
    `eos_id`, every token is packed exactly once, and only the last window can be short.

    `weights` maps sources to target proportions, with None covering all other sources combined.
    The proportions hold in every window, to within a few tokens, among the non-empty queues. By
    default each source is weighted by its token count, the only mixture that lasts to the final
    window; the `max_queues` largest then get a queue each, and the rest share one. Sources that
    share a queue are interleaved in proportion to their token counts.

    A null or empty text yields only `eos_id`, a null source goes to the shared queue, and a null id
    sorts first in its queue. Duplicate rows are each packed. Empty input returns no pieces.
    """
    if window < 1 or not all(
        0 < weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError("the window and all weights must be positive")
    with fallback_settings(documents.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        encoded_df = materialize(
            _encode(documents, tokenizer_file, eos_id), "token-ids"
        )
    dedicated_sources = (
        _get_largest_sources(encoded_df, max_queues)
        if weights is None
        else set(weights) - {None}
    )
    sources = [None, *sorted(dedicated_sources)]
    queue_idx = F.array_position(
        F.lit(sources[1:]).cast("array<string>"), F.col("source")
    )
    queued_df = encoded_df.drop("ids").withColumn("queue", F.zeroifnull(queue_idx))

    tokens_by_queue = dict(queued_df.groupBy("queue").sum("doc_tokens").collect())
    queue_sizes = [tokens_by_queue.get(queue, 0) for queue in range(len(sources))]
    if weights is not None and queue_sizes[0] and None not in weights:
        raise ValueError(
            "some sources have no weight; give them a common one under the key None"
        )
    queue_weights = (
        queue_sizes
        if weights is None
        else [weights.get(source, 0) for source in sources]
    )
    schedule = RoundRobinSchedule.plan(queue_sizes, queue_weights, window)

    sort_keys = ["doc_id", "text_hash", "row"]
    offsets_df = with_preceding_sums(
        queued_df, ["queue", "source"], sort_keys, {"place": F.col("doc_tokens")}
    )
    single_segment = F.array(_make_segment(F.lit(0), F.col("doc_tokens"))).alias(
        "stretches"
    )
    segments_df = offsets_df.select("row", "queue", single_segment)
    if (
        queue_sizes[0]
        and queued_df.filter("queue = 0").select("source").distinct().count() > 1
    ):
        num_rounds = int(schedule.round_of(0, np.array([queue_sizes[0] - 1]))[0]) + 1
        interleaved_df = _interleave(
            materialize(offsets_df.filter("queue = 0"), "shared-queue"), num_rounds
        )
        segments_df = segments_df.filter("queue > 0").unionByName(interleaved_df)
    return _split_stored_documents(encoded_df, segments_df, schedule, window)


def assemble_windows(pieces: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Concatenate pieces into one row per window: `sequence_id`, `n_tokens` and padded `ids`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.rpad(ids, window * ID_TYPE.itemsize, padding).alias("ids"),
    )


def _encode(documents: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Tokenize each document into the smallest integer type that fits, and assign row ids."""
    encoder = share(documents.sparkSession, Encoder(tokenizer_file))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = np.min_scalar_type(max(encoder().vocabulary_size - 1, eos_id))
        for batch in in_portions(batches, "text", CHUNK_BYTES):
            ids, token_counts = encoder().encode(batch["text"], eos_id)
            with_counts = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(token_counts)
            )
            yield with_counts.append_column(
                "ids", as_binary(ids.astype(dtype), token_counts)
            )

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), "source", text_hash(), text_or_empty()
    )
    schema = (
        "doc_id bigint, source string, text_hash bigint, doc_tokens bigint, ids binary"
    )
    return texts_df.mapInArrow(encode_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _get_largest_sources(encoded_df: DataFrame, limit: int) -> list[str]:
    sizes_df = (
        encoded_df.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
    )
    return [
        row.source for row in sizes_df.orderBy(F.desc("size"), "source").take(limit)
    ]


def _make_segment(start: Column, length: Column) -> Column:
    """Build a struct for a contiguous run of a document's tokens at queue offset `place`."""
    return F.struct(
        start.cast("bigint").alias("start"), length.alias("length"), "place"
    )


def _interleave(offsets_df: DataFrame, rounds: int) -> DataFrame:
    """Split the shared queue's documents into segments, spreading each source evenly over `rounds`.

    A source with fewer tokens than rounds gets one turn per token.
    """
    totals_df = offsets_df.groupBy("source").agg(F.sum("doc_tokens").alias("total"))
    source_tokens = F.col("total")
    doc_start = F.col("place")
    doc_end = F.col("place") + F.col("doc_tokens")
    turn = F.col("turn")
    num_turns = F.least(source_tokens, F.lit(rounds))

    def get_turn(token_offset: Column, turn_count: Column | int) -> Column:
        return F.call_function(
            "div",
            (token_offset + 1).cast("decimal(19)") * turn_count - 1,
            source_tokens,
        )

    def get_turn_start(turn_idx: Column) -> Column:
        return F.call_function(
            "div", turn_idx.cast("decimal(19)") * source_tokens, num_turns
        )

    with_totals_df = salted_lookup(offsets_df, totals_df, ["source"], ["row"])
    turn_range = F.sequence(
        get_turn(doc_start, num_turns), get_turn(doc_end - 1, num_turns)
    )
    segment_start = F.greatest(get_turn_start(turn), doc_start)
    segments_df = with_totals_df.withColumn("turn", F.explode(turn_range)).select(
        "row",
        "queue",
        "source",
        segment_start.alias("first"),
        get_turn(segment_start, rounds).alias("round"),
        (segment_start - doc_start).alias("start"),
        (F.least(get_turn_start(turn + 1), doc_end) - segment_start).alias("length"),
    )
    length = F.col("length")
    segment_offsets_df = with_preceding_sums(
        segments_df, ["queue"], ["round", "source", "first"], {"place": length}
    )
    segments = F.sort_array(F.collect_list(_make_segment(F.col("start"), length)))
    return segment_offsets_df.groupBy("row", "queue").agg(segments.alias("stretches"))


def _split_stored_documents(
    encoded_df: DataFrame,
    segments_df: DataFrame,
    rounds: RoundRobinSchedule,
    window: int,
) -> DataFrame:
    """Split the stored documents into pieces, with one task per original encoding partition."""
    split_partition = partial(_split_batches, rounds=rounds, window=window)
    path = F.col("_metadata.file_path").alias("file")
    files_df = encoded_df.groupBy(path).agg(F.min("row").alias("row"))
    last_file = files_df.orderBy(F.desc("row")).first()
    if last_file is None or not task_files.can_open(unquote(last_file.file)):
        return encoded_df.join(segments_df.hint("shuffle_hash"), "row").mapInArrow(
            split_partition, PIECES
        )
    return (
        segments_df.unionByName(files_df, allowMissingColumns=True)
        .repartitionById(
            (last_file.row >> _ROW_BITS) + 1, F.shiftright("row", _ROW_BITS).cast("int")
        )
        .sortWithinPartitions("row", F.asc_nulls_last("file"))
        .mapInArrow(
            lambda batches: split_partition(_read_assigned_documents(batches)), PIECES
        )
    )


def _read_assigned_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read stored documents and append their `queue` and `stretches` columns.

    In `batches`, each `file` row is followed by one row per document in that file, in order.
    """
    for pending in batches:
        while len(pending):
            path = unquote(pending["file"][0].as_py())
            pending = pending[1:]
            for documents in _read_documents(path):
                while len(pending) < len(documents):
                    pending = pa.concat_batches([pending, next(batches)])
                assignments = pending[: len(documents)]
                pending = pending[len(documents) :]
                if not assignments["row"].equals(documents["row"]):
                    raise RuntimeError(
                        f"{path} does not hold the documents that were placed"
                    )
                with_queue = documents.append_column("queue", assignments["queue"])
                yield with_queue.append_column("stretches", assignments["stretches"])


def _read_documents(path: str) -> Iterator[pa.RecordBatch]:
    """Read one Parquet file of encoded documents, using smaller batches for longer documents."""
    with task_files.open_file(path) as source:
        parquet_file = pq.ParquetFile(source, buffer_size=CHUNK_BYTES, pre_buffer=False)
        mean_tokens = np.mean(
            parquet_file.read(["doc_tokens"], use_threads=False)["doc_tokens"]
        )
        batch_size = min(math.ceil(_IDS_AT_A_TIME / mean_tokens), _DOCUMENTS_AT_A_TIME)
        yield from parquet_file.iter_batches(batch_size, use_threads=False)


def _split_batches(
    batches: Iterator[pa.RecordBatch], rounds: RoundRobinSchedule, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in in_portions(batches, "ids", CHUNK_BYTES // 2):
        queues = batch["queue"].to_numpy()
        for queue in np.unique(queues).tolist():
            yield _split_documents(batch.filter(queues == queue), queue, rounds, window)


def _split_documents(
    documents: pa.RecordBatch, queue: int, rounds: RoundRobinSchedule, window: int
) -> pa.RecordBatch:
    """Split one queue's documents at segment, turn and window boundaries."""
    fields = documents["stretches"].flatten().flatten()
    doc_offsets, segment_lengths, queue_offsets = (field.to_numpy() for field in fields)
    segment_idx, candidate_rounds = _find_candidate_rounds(
        queue_offsets, segment_lengths, queue, rounds
    )
    doc_idx = enumerate_runs(documents["stretches"].value_lengths().to_numpy())[0][
        segment_idx
    ]
    token_counts = documents["doc_tokens"].to_numpy()
    turn_start, turn_end, turn_stream_offset = rounds.turns(queue, candidate_rounds)
    overlap_start = np.maximum(turn_start, queue_offsets[segment_idx])
    overlap_length = (
        np.minimum(turn_end, (queue_offsets + segment_lengths)[segment_idx])
        - overlap_start
    )
    stream_offset = turn_stream_offset + overlap_start - turn_start

    # A turn is no longer than a window, so it spans at most two windows.
    head_length = np.minimum(overlap_length, window - stream_offset % window)
    piece_lengths = np.column_stack([head_length, overlap_length - head_length])
    turn_idx, is_tail = np.nonzero(piece_lengths)
    tail_offset = is_tail * head_length[turn_idx]
    sequence_id, offset = np.divmod(stream_offset[turn_idx] + tail_offset, window)
    id_bytes = raw_bytes(documents["ids"])[0]
    ids = id_bytes.view(f"u{len(id_bytes) // token_counts.sum()}").astype(ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_idx[turn_idx]),
            "source": documents["source"].take(doc_idx[turn_idx]),
            "start": (overlap_start - (queue_offsets - doc_offsets)[segment_idx])[
                turn_idx
            ]
            + tail_offset,
            "length": piece_lengths[turn_idx, is_tail],
            "doc_tokens": token_counts[doc_idx[turn_idx]],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": as_binary(ids, piece_lengths[turn_idx, is_tail]),
        }
    )


def _find_candidate_rounds(
    queue_offsets: np.ndarray,
    segment_lengths: np.ndarray,
    queue: int,
    rounds: RoundRobinSchedule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in order, the (segment, round) pairs where the round may serve part of a segment."""
    first_round = rounds.round_of(queue, queue_offsets)
    num_rounds = (
        rounds.round_of(queue, queue_offsets + segment_lengths - 1) - first_round + 1
    )
    segment_idx, step = enumerate_runs(np.minimum(num_rounds, segment_lengths))
    # A queue whose quantum is below one token skips most rounds, so enumerate its tokens instead.
    token_rounds = rounds.round_of(queue, queue_offsets[segment_idx] + step)
    candidate_rounds = np.where(
        (num_rounds > segment_lengths)[segment_idx],
        token_rounds,
        first_round[segment_idx] + step,
    )
    is_new_pair = (step == 0) | (np.diff(candidate_rounds, prepend=-1) != 0)
    return segment_idx[is_new_pair], candidate_rounds[is_new_pair]
