"""Tests for WARC round trips and on-disk format compatibility with other readers."""

import struct
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
import zstandard
from pyspark.errors import PythonException

from formlake.llm.queries import archived_pages
from formlake.llm.warc import CompressionConfig, read_warc, write_warc
from tests.llm.corpora import collect_by_key, generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
SITE_PAGES = [
    (
        key,
        f"https://example.org/{key}",
        f"<html>{generate_text('menu', 80)}<p>{generate_text(key, 30)}</html>",
    )
    for key in range(200)
]
EDGE_CASE_PAGES = [
    (300, None, None),
    (301, "", ""),
    (
        302,
        "https://example.org/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\x00😀",
    ),
    (303, "https://example.org/long", generate_text("long", 300_000)),
    (304, "https://example.org/copy", SITE_PAGES[7][2]),
    (-5, "https://example.org/7", SITE_PAGES[7][2]),
    (None, "https://example.org/anonymous", SITE_PAGES[7][2]),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).checkpoint())


def test_pages_round_trip_as_response_or_revisit_records(spark, tmp_path):
    create_pages_df(spark, SITE_PAGES + EDGE_CASE_PAGES + SITE_PAGES[:9]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    payloads = {
        key: (html or "").encode() for key, _, html in SITE_PAGES + EDGE_CASE_PAGES
    }
    revisits = {300: 301, 7: 304, -5: 304, None: 304}
    archived_df = archived_pages(spark, str(tmp_path), f"{tmp_path}/odd name %41")
    assert collect_by_key(
        archived_df, "payload_bytes", "payload_digest", "record_type", "refers_to"
    ) == {
        key: (
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            "revisit" if key in revisits else "response",
            revisits.get(key),
        )
        for key, payload in payloads.items()
    }
    stored_records = collect_by_key(
        read_warc(spark, f"{tmp_path}/odd name %41").select(
            "page_id", "payload", "url"
        ),
        "payload",
        "url",
    )
    assert {
        key: payload for key, (payload, _) in stored_records.items()
    } == payloads | dict.fromkeys(revisits)
    assert (
        stored_records[302][1]
        == "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    )


def test_each_record_decompresses_independently_with_embedded_dictionary(
    spark, tmp_path
):
    index = write_warc(
        create_pages_df(spark, SITE_PAGES),
        str(tmp_path),
        compression=CompressionConfig(file_bytes=10_000),
    ).collect()
    assert len({entry.file for entry in index}) > 1
    bytes_without_dict = 0
    for entry in index:
        content = (tmp_path / entry.file).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        frame = content[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{SITE_PAGES[entry.page_id][2]}\r\n\r\n".encode()
        )
        bytes_without_dict += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < bytes_without_dict / 2


def test_write_is_deterministic_and_never_overwrites(spark, tmp_path):
    pages_df = create_pages_df(
        spark, [*SITE_PAGES[:20], (50, "a", "tiny"), (51, "b", "tiny")]
    )
    captured_at = datetime(2026, 1, 1, tzinfo=UTC)
    indexes = [
        write_warc(
            pages_df, f"{tmp_path}/{name}", min_revisit_bytes=5, captured_at=captured_at
        )
        for name in "ab"
    ]
    first_output, second_output = (
        {file.name: file.read_bytes() for file in (tmp_path / name).iterdir()}
        for name in "ab"
    )
    assert first_output == second_output
    assert {entry.record_type for entry in indexes[0].collect()} == {"response"}
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/a")


def test_read_fails_on_truncated_file(spark, tmp_path):
    write_warc(create_pages_df(spark, SITE_PAGES[:3]), str(tmp_path))
    warc_path = next(tmp_path.glob("*.warc.zst"))
    warc_path.write_bytes(warc_path.read_bytes()[:-10])
    with pytest.raises(PythonException, match="cut off"):
        read_warc(spark, str(tmp_path)).collect()
