"""Test WARC archive round trips and the on-disk format that external readers see."""

import base64
import hashlib
from collections import Counter
from pathlib import Path

import pytest
import zstandard

from moodwire.llm import queries, warc
from tests.llm.support import prose, table
from tests.support import at, collect_records, read_records

FETCHED_AT = at("2025-12-05T10:00")


def archive(spark, output_dir, rows, **options):
    warc.write_archives(
        table(spark, "pages", rows), str(output_dir), FETCHED_AT, **options
    )
    return warc.read_archives(spark, str(output_dir))


def build_expected_records(rows):
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in rows}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    for page_id, payload in sorted(payloads.items()):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        yield page_id, len(payload), digest, *type_and_ref


def test_sample_pages_round_trip(spark, sample_data):
    actual = sorted(queries.archived_pages(spark, sample_data).collect())

    assert actual == list(build_expected_records(read_records(sample_data, "pages")))


def test_duplicates_become_revisit_records_referencing_max_page_id(spark, tmp_path):
    # The last page is crafted to mimic a WARC record boundary.
    pages = [
        "<p>é",
        None,
        "",
        "<p>é",
        prose(1, 200_000),
        "<p>é",
        "\r\n\r\nWARC/1.1\r\n\0",
    ]
    rows = [
        {"page_id": n, "url": f"http://a.example/{n}", "html": html}
        for n, html in enumerate(pages)
    ]

    archived_df = archive(spark, tmp_path / "with space", rows)

    assert sorted(warc.describe_pages(archived_df).collect()) == list(
        build_expected_records(rows)
    )
    payloads = {
        row["page_id"]: row["payload"]
        for row in collect_records(archived_df.dropna(subset="payload"))
    }
    assert payloads == {n: pages[n].encode() for n in (2, 4, 5, 6)}


def test_skips_deduplication_below_min_revisit_bytes(spark, tmp_path):
    rows = [
        {"page_id": n, "html": html}
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]

    archived_df = archive(spark, tmp_path, rows, min_revisit_bytes=3)

    assert [
        row.page_id for row in archived_df.collect() if row.record_type == "revisit"
    ] == [2]


def test_each_record_is_a_zstd_frame_using_the_embedded_dictionary(spark, tmp_path):
    rows = [
        {"page_id": n, "html": f"{prose('theme', 150)}<p>{prose(n, 20)}"}
        for n in range(300)
    ]

    archive(spark, tmp_path, rows, file_bytes=20_000)

    index = collect_records(spark.read.parquet(f"{tmp_path}/index"))
    assert len(index) == 300
    assert len({entry["file"] for entry in index}) > 3
    for entry in index:
        content = Path(tmp_path, entry["file"]).read_bytes()
        dictionary_size = int.from_bytes(content[4:8], "little")
        frame = content[entry["offset"] :]
        assert content[:4] == b"\x5d\x2a\x4d\x18"
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame[: entry["length"]]
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(
            f"\r\n\r\n{rows[entry['page_id']]['html']}\r\n\r\n".encode()
        )
        assert entry["length"] < len(zstandard.compress(record)) / 2


def test_archives_every_edge_case_row(spark, tmp_path):
    # The URL is crafted to attempt CRLF header injection.
    injection_row = {
        "page_id": 1,
        "url": "http://a.example/é\r\nPage-ID: 7",
        "html": "x",
    }

    archived_df = archive(
        spark, tmp_path, [injection_row, injection_row, {"html": "x"}, {}]
    )

    assert Counter(archived_df.select("page_id", "url", "record_type").collect()) == {
        (1, "http://a.example/é%0D%0APage-ID:%207", "response"): 2,
        (None, "about:blank", "revisit"): 1,
        (None, "about:blank", "response"): 1,
    }
    assert warc.describe_pages(archived_df).count() == 4
    with pytest.raises(FileExistsError):
        archive(spark, tmp_path, [])


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert archive(spark, tmp_path, []).count() == 0
    assert not list(tmp_path.glob("*.warc.zst"))
