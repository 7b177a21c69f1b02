"""Store a corpus as files of token ids in patched frame-of-reference blocks, sorted by `doc_id`.

    magic | blocks | block start offsets and final end offset | document ids |
    per-document token counts | block count | document count | null id count | magic

All numbers outside the blocks are little-endian 64-bit integers. The last block is padded with its
last token id. The `manifest` Parquet table in the same folder lists each file with its `start`
token offset in the corpus; unlisted files are orphans from failed tasks.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm import patched_blocks, task_files
from moodwire.llm.batches import as_binary, lengths_to_offsets, in_portions, share
from moodwire.llm.corpus import text_hash, text_or_empty
from moodwire.llm.patched_blocks import IDS_PER_BLOCK
from moodwire.llm.tokens import ID_TYPE, CHUNK_BYTES, Encoder
from moodwire.operators.ordered import with_preceding_sums
from moodwire.sources import files
from moodwire.workspace import materialize

MAGIC = b"MWTOKEN1"
MANIFEST = "manifest"
PERCENTILE = 0.9
IDS_PER_FILE = 1 << 27

_INT64_DTYPE = np.dtype("<i8")
_FOOTER_FIELD_COUNT = 3
# Small enough to fit in the CPU cache.
_IDS_PER_BATCH = 2048 * IDS_PER_BLOCK

# (document ids, concatenated token ids, per-document token counts)
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    percentile: float = PERCENTILE,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize documents (`doc_id`, `text`), append `eos_id` to each and write to a new folder.

    Each block's bit width covers the `percentile` fraction of its ids. A task rolls over to a new
    file after writing at least `ids_per_file` ids; documents are never split across files.

    Null or empty text is encoded as just `eos_id`. Null document ids sort first, rows with
    duplicate ids are all written in text hash order, and empty input produces an empty manifest.
    """
    if not 0 < percentile <= 1:
        raise ValueError("the percentile is a share above 0 and up to 1")
    spark = documents.sparkSession
    folder = task_files.create_output_folder(spark, folder, MANIFEST)
    get_encoder = share(spark, Encoder(tokenizer_file))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], *get_encoder().encode(batch["text"], eos_id))
            for batch in in_portions(batches, "text", min(CHUNK_BYTES, ids_per_file))
        )
        for file_index, first in enumerate(encoded):
            name = task_files.make_file_name(file_index, "tokens")
            remaining = itertools.chain([first], encoded)
            with task_files.create(f"{folder}/{name}") as sink:
                stats = _write_file(sink, remaining, percentile, ids_per_file)
            yield pa.RecordBatch.from_pylist([{"file": name, **stats}])

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_hash(), text_or_empty()
    )
    sort_keys = ["doc_id", "text_hash"]
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
    file_stats = materialize(ordered.mapInArrow(write_partition, schema), "token-files")
    manifest = with_preceding_sums(
        file_stats, [], ["file"], {"start": F.col("n_tokens")}
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, corpus offset `start`, `n_tokens` and 32-bit token `ids`."""
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with task_files.open_file(f"{folder}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["start"])

    manifest = spark.read.parquet(f"{folder}/{MANIFEST}").select("file", "start")
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return partitioned_by_file.mapInArrow(read_partition, schema)


class TokenFile:
    """Random-access reader for a token file that decodes only the requested blocks."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        end = source.size() - len(MAGIC)
        if end < len(MAGIC) or source.read_at(len(MAGIC), end) != MAGIC:
            raise ValueError("not a complete token file")
        n_blocks, n_documents, self._without_id = self._numbers_before(
            end, _FOOTER_FIELD_COUNT
        ).tolist()
        index = self._numbers_before(
            end, n_blocks + 1 + 2 * n_documents + _FOOTER_FIELD_COUNT
        )
        sections = np.split(index, np.cumsum([n_blocks + 1, n_documents, n_documents]))
        self._block_starts, self._doc_ids, self._counts, _ = sections

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the file's token ids in the range [start, end). Requires `end > start`."""
        first_block, skip = divmod(start, IDS_PER_BLOCK)
        offsets = self._block_starts[first_block : (end - 1) // IDS_PER_BLOCK + 2]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return patched_blocks.decode(data, offsets[:-1] - offsets[0])[
            skip : skip + end - start
        ]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches, given the file's token offset in the corpus."""
        offsets = lengths_to_offsets(self._counts)
        doc_ids = pa.array(
            self._doc_ids, mask=np.arange(len(self._doc_ids)) < self._without_id
        )
        batch_starts = np.unique(offsets[:-1] // _IDS_PER_BATCH, return_index=True)[1]
        for start, end in itertools.pairwise([*batch_starts, len(doc_ids)]):
            token_counts = self._counts[start:end]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": base_offset + offsets[start:end],
                    "n_tokens": token_counts,
                    "ids": as_binary(
                        self.ids(offsets[start], offsets[end]), token_counts
                    ),
                }
            )

    def _numbers_before(self, end: int, count: int) -> np.ndarray:
        n_bytes = count * _INT64_DTYPE.itemsize
        return np.frombuffer(self._source.read_at(n_bytes, end - n_bytes), _INT64_DTYPE)


def _write_file(
    sink: pa.NativeFile,
    batches: Iterable[EncodedBatch],
    percentile: float,
    ids_per_file: int,
) -> dict[str, int]:
    """Write batches until the input ends or `ids_per_file` is reached, and return file stats."""
    block_sizes, doc_ids, token_counts = [], [], []
    n_tokens = n_null_ids = 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), _IDS_PER_BATCH):
            data, sizes = patched_blocks.encode(
                ids[start : start + _IDS_PER_BATCH], percentile
            )
            sink.write(data)
            block_sizes.append(sizes)

    sink.write(MAGIC)
    pending = np.empty(0, ID_TYPE)
    for batch_doc_ids, ids, batch_counts in batches:
        doc_ids.append(batch_doc_ids.fill_null(0).to_numpy().copy())
        token_counts.append(batch_counts)
        n_null_ids += batch_doc_ids.null_count
        n_tokens += len(ids)
        pending = np.concatenate([pending, ids])
        full_blocks, pending = np.split(
            pending, [len(pending) // IDS_PER_BLOCK * IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
        if n_tokens >= ids_per_file:
            break
    if len(pending):
        write_blocks(np.pad(pending, (0, IDS_PER_BLOCK - len(pending)), "edge"))

    block_starts = len(MAGIC) + lengths_to_offsets(np.concatenate(block_sizes))
    n_documents = sum(map(len, token_counts))
    footer = [len(block_starts) - 1, n_documents, n_null_ids]
    sink.write(
        np.concatenate(
            [block_starts, *doc_ids, *token_counts, footer], dtype=_INT64_DTYPE
        )
    )
    sink.write(MAGIC)
    return {"n_documents": n_documents, "n_tokens": n_tokens, "n_bytes": sink.tell()}
