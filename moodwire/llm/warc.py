"""Read and write WARC 1.1 archives, compressed per record with a shared Zstandard dictionary.

Each record is a separate frame, which allows random access by offset. Small frames compress
poorly because each repeats the same headers and markup, so a dictionary is trained on the archived
records. It is stored in a skippable frame at the start of each file, as specified by the IIPC's
"Zstandard Compression for WARC Files", making every file self-contained.

The Parquet table `index` in the same folder maps each page to its file, offset and length. Files
missing from the index are orphans left by failed tasks.
"""

import base64
import hashlib
import io
import itertools
import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm import task_files
from moodwire.llm.batches import in_portions
from moodwire.llm.corpus import text_or_empty
from moodwire.operators.skew import lookup, salted_lookup
from moodwire.sources import files
from moodwire.workspace import materialize

INDEX = "index"
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 2_000
SAMPLE_RECORD_BYTES = 16_384
FILE_BYTES = 1 << 30
LEVEL = 3

# Constants defined by the WARC and Zstandard specifications.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FRAME_HEADER = "<II"
_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"

_CHUNK_BYTES = 8 << 20
_ROWS_PER_BATCH = 10_000
# Dictionary training fails with too few samples, so always pad them with empty-page records.
_BLANK_SAMPLES = 32

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    archived_at: datetime,
    min_revisit_bytes: int = 0,
    sample_records: int = SAMPLE_RECORDS,
    file_bytes: int = FILE_BYTES,
    level: int = LEVEL,
) -> None:
    """Archive every page (`page_id`, `url`, `html`) to a new folder, encoding the HTML as UTF-8.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID becomes a response record and the others become revisit records without a payload. The
    dictionary is trained on the first 16 KB of at most `sample_records` records, sampled by hash.
    Each task rolls over to a new file after `file_bytes`.

    Null HTML becomes an empty payload, a null URL is written as `about:blank`, and whitespace and
    control characters in URLs are percent-encoded. A null ID sorts lowest. Duplicate rows produce
    duplicate records, and empty input produces an empty index and no archive files.
    """
    folder = task_files.create_output_folder(pages.sparkSession, folder, INDEX)
    date = archived_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures, capture_count = _plan_captures(pages, min_revisit_bytes)
    dictionary = _train_dictionary(captures, capture_count, sample_records, date, level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = in_portions(batches, "payload", _CHUNK_BYTES)
        rows = itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        entries = _write_files(rows, folder, dictionary, date, file_bytes, level)
        while entry_batch := list(itertools.islice(entries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entry_batch, _INDEX_SCHEMA)

    captures.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/{INDEX}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records in a folder, raising on a payload digest mismatch.

    A revisit has no `payload`; its `refers_to` is the `record_id` of the original response.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in itertools.chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with task_files.open_file(f"{folder}/{name}") as source:
                yield from _to_record_batches(_read_pages(source))

    index = spark.read.parquet(f"{folder}/{INDEX}")
    file_names = materialize(index.select("file").distinct(), "archives")
    partitioned_by_file = file_names.repartitionByRange(
        max(file_names.count(), 1), "file"
    )
    return partitioned_by_file.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return each record's full payload size and digest, plus the original page ID for revisits."""
    size = F.octet_length("payload").cast("bigint")
    sizes = materialize(
        records.withColumn("size", size).drop("payload", "url"), "archived-sizes"
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = sizes.where(~is_revisit).withColumn(
        "response", F.struct("page_id", "size")
    )
    targets = responses.select(
        F.col("record_id").alias("refers_to"), "response"
    ).distinct()
    revisits = salted_lookup(
        sizes.where(is_revisit), targets, ["refers_to"], ["record_id"]
    )
    return responses.unionByName(revisits).select(
        "page_id",
        F.col("response.size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
    )


def _plan_captures(pages: DataFrame, min_revisit_bytes: int) -> tuple[DataFrame, int]:
    """Return the pages, with `original` set for revisits, and the page count.

    Duplicates are detected by digest alone. Only the revisits are joined back, by ID, which avoids
    shuffling payloads when revisits are few and prevents skew from heavily duplicated payloads.
    """
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    digests = materialize(captures.drop("payload"), "payload-digests")
    originals = (
        digests.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    duplicates = salted_lookup(digests, originals, ["digest"], ["page_id"], "inner")
    revisits = duplicates.where(~F.col("page_id").eqNullSafe(F.col("original.page_id")))
    revisit_refs = materialize(
        revisits.select("page_id", "digest", "original").distinct(), "revisits"
    )
    return lookup(captures, revisit_refs, ["page_id", "digest"]), digests.count()


def _train_dictionary(
    captures: DataFrame, capture_count: int, sample_size: int, date: str, level: int
) -> bytes:
    is_sampled = (
        F.pmod(F.xxhash64("page_id", "url"), F.lit(max(capture_count, 1))) < sample_size
    )
    payload_prefix = F.substring("payload", 1, SAMPLE_RECORD_BYTES)
    sampled_rows = (
        captures.where(is_sampled)
        .withColumn("payload", payload_prefix)
        .take(sample_size)
    )
    empty_capture = {
        "url": None,
        "payload": b"",
        "size": 0,
        "digest": b"",
        "original": None,
    }
    padding = [
        {"page_id": page_id, **empty_capture} for page_id in range(_BLANK_SAMPLES)
    ]
    samples = sorted(
        _build_page_record(capture, date) for capture in [*sampled_rows, *padding]
    )
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=512, d=8, level=level
    )
    return dictionary.as_bytes()


def _write_files(
    captures: Iterator[Mapping],
    folder: str,
    dictionary: bytes,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[dict]:
    """Write captures, rolling files over at `file_bytes`, and yield one index entry per capture."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True).compress
    for file_number, first_capture in enumerate(captures):
        file_name = task_files.make_file_name(file_number, "warc.zst")
        with task_files.create(f"{folder}/{file_name}") as sink:
            sink.write(
                struct.pack(_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(dictionary))
            )
            sink.write(dictionary)
            sink.write(compress(_build_info_record(file_name, date)))
            for capture in itertools.chain([first_capture], captures):
                entry = {
                    "page_id": capture["page_id"],
                    "file": file_name,
                    "offset": sink.tell(),
                }
                yield entry | {
                    "length": sink.write(compress(_build_page_record(capture, date)))
                }
                if sink.tell() >= file_bytes:
                    break


def _build_info_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: moodwire\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(capture: Mapping, date: str) -> bytes:
    digest = base64.b32encode(capture["digest"]).decode()
    original = capture["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture["page_id"], capture["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % capture["size"]
    )
    if not original:
        return _build_record(headers, http_headers + capture["payload"])
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_record(headers | revisit_headers, http_headers)


def _build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return b"".join([_VERSION_LINE, header_bytes, _BLANK_LINE, block, _BLANK_LINE])


def _record_id(*key_parts: object) -> str:
    """Build a deterministic ID so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in a file."""
    magic, size = struct.unpack(
        _FRAME_HEADER, source.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not begin with its dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(source.read(size))
    )
    stream = io.BufferedReader(
        decompressor.stream_reader(source, read_across_frames=True)
    )
    while version := stream.readline():
        lines = iter(lambda: stream.readline().removesuffix(b"\r\n"), b"")
        headers = dict(line.decode().split(": ", 1) for line in lines)
        block = stream.read(int(headers["Content-Length"]))
        if version != _VERSION_LINE or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"the record {headers.get('WARC-Record-ID')} is malformed")
        yield headers, block


def _read_pages(source: BinaryIO) -> Iterator[dict]:
    for headers, block in _read_records(source):
        record_type = headers["WARC-Type"]
        if record_type not in ("response", "revisit"):
            continue
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = block.partition(_BLANK_LINE)[2] if record_type == "response" else None
        if payload is not None and hashlib.sha1(payload).digest() != base64.b32decode(
            digest
        ):
            raise ValueError(
                f"the payload of {headers['WARC-Record-ID']} fails its digest"
            )
        yield {
            "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
            "url": headers["WARC-Target-URI"],
            "record_type": record_type,
            "record_id": headers["WARC-Record-ID"],
            "refers_to": headers.get("WARC-Refers-To"),
            "payload_digest": digest,
            "payload": payload,
        }


def _to_record_batches(pages: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for page in pages:
        buffer.append(page)
        buffered_bytes += len(page["payload"] or b"")
        if buffered_bytes >= _CHUNK_BYTES or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
