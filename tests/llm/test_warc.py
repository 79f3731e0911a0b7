"""Round-trip tests for WARC archives. The pages built in this module are synthetic."""

import base64
import hashlib
import io
import random
import struct
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
import zstandard

from fieldgauge.llm import queries
from fieldgauge.llm.warc import read_archives, write_archives
from fieldgauge.llm.warc_format import (
    page_record,
    parse_page,
    read_records,
    start_archive,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_text

SCHEMA = "page_id long, url string, html string"
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def records(pages, min_revisit_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = {}
    for page_id, payload in payloads.items():
        is_revisit = (
            max_id_by_payload[payload] != page_id and len(payload) >= min_revisit_bytes
        )
        type_and_target = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id] = (page_id, len(payload), digest, *type_and_target)
    return expected


def test_sample_pages_match_reference(spark, tables):
    pages = pq.read_table(f"{tables['sf0.01']}/pages.parquet").to_pylist()
    expected = records([tuple(page.values()) for page in pages])
    assert (
        collect_by_id(queries.archived_pages(spark, tables["sf0.01"]), "page_id")
        == expected
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "é" * 3_000_000,
    ] * 3
    urls = [None, "http://a.test/é b\r\nWARC-Type: revisit", "http://a.test/?q=1%20#f"]
    pages = [
        (page_id, urls[page_id % 3], html) for page_id, html in enumerate(bodies, -5)
    ]
    output_dir = str(tmp_path / "odd name 100%")
    write_archives(
        spark.createDataFrame(pages, SCHEMA), output_dir, None, min_revisit_bytes
    )

    records_df = read_archives(spark, output_dir)
    assert collect_by_id(records_df.select(*COLUMNS), "page_id") == records(
        pages, min_revisit_bytes
    )
    actual = collect_by_id(records_df, "page_id")
    for page_id, _, html in pages:
        response = (
            actual[page_id]
            if actual[page_id].refers_to is None
            else actual[actual[page_id].refers_to]
        )
        assert response.payload.decode() == (html or "")
    escaped_url = "http://a.test/%C3%A9%20b%0D%0AWARC-Type:%20revisit"
    assert [actual[page_id].url for page_id in range(3)] == [
        "about:blank",
        escaped_url,
        urls[2],
    ]


def test_record_decompresses_independently_with_archive_dictionary(spark, tmp_path):
    rng = random.Random(0)
    menu = generate_text(rng, 100)
    pages = [
        (page_id, "http://a.test/", f"<nav>{menu}</nav>{generate_text(rng, 30)}")
        for page_id in range(800)
    ]
    warc_date = datetime(2024, 5, 6, tzinfo=UTC)
    pages_df = spark.createDataFrame(pages, SCHEMA)
    index_df = write_archives(pages_df, str(tmp_path), warc_date, archive_bytes=250_000)
    assert len(list(tmp_path.iterdir())) == 3

    entry = collect_by_id(index_df, "page_id")[123]
    content = (tmp_path / entry.archive).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = content[entry.offset : entry.offset + entry.size]
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert (
        record.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-05-06T00:00:00Z" in record
    )
    assert record.endswith(pages[123][2].encode() + b"\r\n\r\n")
    assert len(frame) < len(zstandard.compress(record)) / 2


def test_rejects_truncated_or_corrupt_records():
    record = page_record(1, None, b"hello", None, "2024-05-06T00:00:00Z")
    header, compressor = start_archive([record], 3)
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(header + compressor.compress(record)[:-3])))
    corrupt_archive = header + compressor.compress(record.replace(b"hello", b"jello"))
    with pytest.raises(ValueError, match="digest"):
        parse_page(*next(read_records(io.BytesIO(corrupt_archive))))


def test_handles_duplicate_and_null_ids_column_conflicts_and_empty_input(
    spark, tmp_path
):
    rows = [(1, "u", "a", 9), (1, "u", "a", 9), (None, "u", "b", 9)]
    pages_df = spark.createDataFrame(rows, f"{SCHEMA}, refers_to int")
    write_archives(pages_df.limit(0), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []
    write_archives(pages_df, str(tmp_path))
    records_df = read_archives(spark, str(tmp_path)).select(*COLUMNS)
    assert collect_by_id(records_df, "page_id") == records([(1, "u", "a")])
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))
