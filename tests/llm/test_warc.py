"""Tests for writing WARC archives and reading them sequentially and by record offset."""

import hashlib
import struct
from base64 import b32encode
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException

from certloom.llm.queries import warc_export
from certloom.llm.warc import read_index, read_warc, write_warc
from tests.builders import make_df, collect_sorted_rows, read_input_rows
from tests.llm.corpora import generate_text, add_conflicting_columns

# Synthetic pages, including one whose URL and content mimic WARC header lines.
PAGES = [
    (7, "https://a.example/copy", "<p>é</p>"),
    (3, "https://a.example/ü b", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "https://a.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (8, "https://a.example/long", generate_text(0, 100_000)),
    (9, "https://a.example/twice", "twice"),
    (9, "https://a.example/twice", "twice"),
    (None, "https://a.example/no-id", "no id"),
]


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def build_expected_records(rows, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, payload in sorted(
        (key, (html or "").encode()) for key, _, html in rows if key is not None
    ):
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        record_fields = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        yield page_id, len(payload), b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *record_fields


def read_stored_records(spark, warc_dir):
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    return collect_sorted_rows(read_warc(spark, str(warc_dir)), *columns)


def read_record_at_offset(warc_dir, archive, offset, length):
    """Read and decompress a single record using only the Zstandard library."""
    content = (warc_dir / archive).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        content[8 : 8 + dictionary_size], zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdDecompressor(dictionary).decompress(
        content[offset : offset + length]
    )


def test_pages_round_trip_and_records_decompress_independently(
    spark, tmp_path, as_if_huge
):
    index_df = write_warc(
        make_pages_df(spark, PAGES),
        str(tmp_path),
        captured_at=datetime(2026, 6, 1, tzinfo=timezone.utc),
    )
    assert read_stored_records(spark, tmp_path) == list(build_expected_records(PAGES))

    headers = {}
    for page_id, *location in collect_sorted_rows(index_df):
        version, *lines = (
            read_record_at_offset(tmp_path, *location)
            .decode()
            .partition("\r\n\r\n")[0]
            .split("\r\n")
        )
        headers[page_id] = dict(line.split(": ", 1) for line in lines)
        assert (version, headers[page_id]["WARC-Date"]) == (
            "WARC/1.1",
            "2026-06-01T00:00:00Z",
        )
    assert headers[7]["WARC-Refers-To"] == headers[3]["WARC-Record-ID"]
    assert headers[7]["WARC-Refers-To-Target-URI"] == "https://a.example/%C3%BC%20b"
    assert headers[4]["WARC-Target-URI"] == "urn:page:4"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(make_pages_df(spark, PAGES), str(tmp_path), min_revisit_bytes=1)
    assert read_stored_records(spark, tmp_path) == list(
        build_expected_records(PAGES, 1)
    )


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        collect_sorted_rows(write_warc(make_pages_df(spark, []), str(tmp_path)))
        == read_stored_records(spark, tmp_path)
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, PAGES), str(tmp_path))


def test_export_compresses_better_with_dictionary_and_detects_truncated_archive(
    spark, small_dir, tmp_path
):
    report_df = warc_export(spark, small_dir, str(tmp_path))
    rows = [tuple(row.values()) for row in read_input_rows(small_dir, "pages")]
    assert collect_sorted_rows(report_df) == [
        record[:-1] for record in build_expected_records(rows)
    ]

    locations = collect_sorted_rows(
        read_index(spark, str(tmp_path)), "archive", "offset", "length"
    )
    size_without_dictionary = sum(
        len(zstandard.compress(read_record_at_offset(tmp_path, *location)))
        for location in locations
    )
    assert sum(length for *_, length in locations) < 0.8 * size_without_dictionary

    archive, last_offset, _ = locations[-1]
    (tmp_path / archive).write_bytes((tmp_path / archive).read_bytes()[:last_offset])
    with pytest.raises(PythonException, match="indexed"):
        report_df.collect()
