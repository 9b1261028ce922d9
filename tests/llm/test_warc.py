"""All pages and archives in this file, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest

from playhead.llm import warc
from playhead.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    connect_duckdb,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_PAGE = generate_text(random.Random(0), 900, "east")
PAGES = [
    (7, "https://example.org/a", LONG_PAGE),
    (-3, "https://example.org/b c\r\nWARC-Type: forged", LONG_PAGE),
    (9, None, LONG_PAGE),
    (4, "", None),
    (5, "https://example.org/empty", ""),
    (6, "https://example.org/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (8, "https://example.org/whole-chunks", "y" * 2000),
    (8, "https://example.org/whole-chunks", "y" * 2000),
    (None, "https://example.org/unnumbered", ""),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\ncontent-length: {len(block)}"
    return f"{header}\r\n\r\n".encode() + block + b"\r\n\r\n"


def list_warc_records(spark, archive_dir):
    records_df = warc.list_records(
        warc.read_chunks(spark, archive_dir, chunk_bytes=1000)
    )
    id_cols = [
        warc.parse_page_id(name).alias(name) for name in ("record_id", "refers_to")
    ]
    return collect_rows(
        records_df.select(
            *id_cols, "record_type", "payload_bytes", "payload_digest", "intact"
        )
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with blank"
    pages_df = with_conflicting_columns(
        table(spark, PAGES, PAGE_SCHEMA), "payload", "content", "original"
    )
    warc.archive_pages(
        pages_df,
        str(archive_dir),
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
        chunk_bytes=1000,
    )
    return archive_dir


def test_duplicate_payloads_become_revisits_of_smallest_page_id(spark, archive):
    original_ids = {7: -3, 9: -3, 5: 4}
    expected = [
        (
            page_id,
            original_ids.get(page_id),
            "revisit" if page_id in original_ids else "response",
            len(payload),
            digest(payload),
            True,
        )
        for page_id, _, html in PAGES
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(list_warc_records(spark, archive), expected)


def test_chunks_include_running_digest(spark, archive):
    chunks_df = warc.read_chunks(spark, archive, chunk_bytes=777).filter(
        warc.parse_page_id("record_id") == -3
    )
    payload = LONG_PAGE.encode()
    assert sorted(
        collect_rows(chunks_df, "chunk_no", "data", "payload_digest", "is_last")
    ) == [
        (
            chunk_no,
            payload[offset : offset + 777],
            digest(payload[: offset + 777]),
            offset + 777 >= len(payload),
        )
        for chunk_no, offset in enumerate(range(0, len(payload), 777))
    ]


def test_each_record_is_one_well_formed_gzip_member(archive):
    compressed = b"".join(path.read_bytes() for path in archive.glob("*.warc.gz"))
    records = []
    while compressed:
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(compressed))
        compressed = decompressor.unused_data
    assert len(records) == len(PAGES)
    for header, _, body in (record.partition(b"\r\n\r\n") for record in records):
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"], len(fields)) == (
            "WARC/1.1",
            "2024-05-06T00:00:00Z",
            len(lines),
        )
        assert (
            body.startswith(b"HTTP/1.1 200 OK\r\n")
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")


def test_repartitioned_chunks_are_written_back_in_splits(
    spark, archive, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 1)
    warc.write_chunks(
        warc.read_chunks(spark, archive, chunk_bytes=300).repartition(3), tmp_path
    )
    assert spark.read.parquet(f"{tmp_path}/splits").count() == len(set(PAGES))
    # Simulate the orphan file left by a task whose executor is lost before the commit.
    (tmp_path / "orphan.warc.gz").write_bytes(
        gzip.compress(make_warc_record(0, b"lost"))
    )
    assert_same_rows(
        list_warc_records(spark, tmp_path), set(list_warc_records(spark, archive))
    )


def test_write_fails_on_missing_chunk(spark, archive, tmp_path):
    with pytest.raises(Exception, match="chunk 2 came in place of chunk 1"):
        warc.write_chunks(
            warc.read_chunks(spark, archive, chunk_bytes=300).filter("chunk_no <> 1"),
            tmp_path,
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, None, "ab"), (2, None, "ab"), (3, None, "aä"), (4, None, "aä")]
    warc.archive_pages(table(spark, pages, PAGE_SCHEMA), tmp_path, min_revisit_bytes=3)
    assert sorted(row[:2] for row in list_warc_records(spark, tmp_path)) == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.archive_pages(table(spark, [], PAGE_SCHEMA), tmp_path)
    assert list_warc_records(spark, tmp_path) == []


def test_reads_third_party_archives_and_rejects_truncated_ones(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(
        make_warc_record(1, b"one") + make_warc_record(2, b"")
    )
    (tmp_path / "whole file.warc.gz").write_bytes(
        gzip.compress(
            make_warc_record(3, b"\xff\r\n\r\n") + make_warc_record(4, b"four")
        )
    )
    chunks = sorted(
        collect_rows(warc.read_chunks(spark, tmp_path), "record_id", "data")
    )
    assert [data for _, data in chunks] == [b"one", b"", b"\xff\r\n\r\n", b"four"]
    (tmp_path / "cut.warc").write_bytes(make_warc_record(5, b"0123456789")[:-8])
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_chunks(spark, tmp_path).count()


def test_large_record_is_streamed_with_bounded_memory():
    compressed = gzip.compress(make_warc_record(1, bytes(2**25)), compresslevel=1)
    tracemalloc.start()
    chunks = warc._read_records(
        gzip.GzipFile(fileobj=io.BytesIO(compressed)), warc.CHUNK_BYTES
    )
    recompressed = b"".join(
        data for _, data in warc._gzip_members(chunk[1:5] for chunk in chunks)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**24 and gzip.decompress(recompressed) == gzip.decompress(
        compressed
    )


def test_query_matches_reference_sql(spark, sample_tables):
    reference_rows = (
        connect_duckdb(sample_tables("0.01"), "pages")
        .execute(ARCHIVED_PAGES_SQL)
        .fetchall()
    )
    expected = [
        (page_id, size, base64.b32encode(bytes.fromhex(sha1)).decode(), refers_to)
        for page_id, size, sha1, refers_to in reference_rows
    ]
    result_df = archived_pages(spark, sample_tables("0.01"))
    assert_same_rows(
        collect_rows(
            result_df, "page_id", "payload_bytes", "payload_digest", "refers_to"
        ),
        expected,
    )
