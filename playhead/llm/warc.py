"""Read and write WARC archives as a table of chunks, so that no record has to fit in memory.

A record is one or more rows that share a ``record_id``, with a zero-based ``chunk_no``. Each row has
the record's ``warc_header`` and ``http_header`` and one chunk of its payload as ``data``. The reader
also adds ``is_last`` and the cumulative ``payload_bytes`` and ``payload_digest`` up to and including
that chunk, so the last chunk describes the whole record.

Tasks open archives through Arrow's file systems: local or mounted directories, HDFS, S3 and GCS.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    greatest,
    lit,
    lpad,
    nullif,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    sha2,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playhead.llm.tasks import Batches, map_batches, utf8
from playhead.operators.keyed import broadcast_if_small, join_on
from playhead.runtime import materialize, get_shuffle_partitions
from playhead.sources.folders import Folder

CHUNK_BYTES = 2**16
SPLIT_BYTES = 2**23
PAGE_URN = "urn:playhead:page:"

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "warc_header": pa.string(),
        "http_header": pa.binary(),
        "data": pa.binary(),
        "is_last": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPLITS = "splits"
_SPLIT_COLUMNS = "archive string, offset long, length long"
_MAX_HEADER_BYTES = 2**20
_BUFFER_BYTES = 2**22
_HEADER_FIELD_PATTERN = re.compile(
    r"^(content-length|content-type|warc-record-id):[ \t]*([^\r\n]*)",
    re.IGNORECASE | re.MULTILINE,
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is stored as
    a response and higher ids as revisit records that refer to it, without the payload. Null html gives
    an empty payload, a missing url falls back to the record id, and a page with a null id is always a
    response. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payloads = pages.select("page_id", "url", utf8("html").alias("payload"))
    # Deduplicate on SHA-256. WARC digests use SHA-1, which is vulnerable to collision attacks.
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    by_content = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = by_content.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    ).where("original < last")
    records = join_on(
        payloads,
        broadcast_if_small(materialize(duplicates.drop("last"))),
        ["content"],
        "left",
    )
    _write(
        _split_pages_into_chunks(
            records, captured_at or datetime.now(UTC), chunk_bytes
        ),
        path,
    )


def write_chunks(chunks: DataFrame, path: str) -> None:
    """Write a chunk table to the new directory ``path``, one gzip member per record.

    Chunks may be in any order and are deduplicated. The write fails if a record has missing or extra bytes.
    """
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    _write(deduplicated.sortWithinPartitions("record_id", "chunk_no"), path)


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in the directory ``path`` as a chunk table.

    Archives written by this module are read using their split manifest; others are read by one task each.
    A record with no payload yields one empty chunk. The read fails on a truncated or corrupt archive.
    """
    folder = Folder(spark, path)
    if folder.has(_SPLITS):
        splits = spark.read.schema(_SPLIT_COLUMNS).parquet(folder / _SPLITS)
    else:
        files = spark.read.load(
            folder.path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
        )
        splits = files.select(
            substring_index("path", "/", -1).alias("archive"),
            lit(0).alias("offset"),
            "length",
        )
    num_partitions = max(1, min(splits.count(), get_shuffle_partitions(spark)))
    read_partition = partial(_read_splits, folder.uri, chunk_bytes)
    return map_batches(
        splits.repartition(num_partitions),
        read_partition,
        from_arrow_schema(CHUNK_SCHEMA),
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, using only its last chunk.

    A revisit record reports the size and digest it declares for the original payload. For other
    records both are computed from the data, and ``intact`` indicates whether a declared SHA-1 matches.
    """
    is_revisit = header_field("WARC-Type") == "revisit"
    declared_digest = nullif(
        regexp_extract(upper(header_field("WARC-Payload-Digest")), "^SHA1:(.*)", 1),
        lit(""),
    )
    declared_bytes = header_field("Content-Length", "http_header").try_cast("long")
    return chunks.where("is_last").select(
        "record_id",
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Target-URI").alias("url"),
        header_field("WARC-Refers-To").alias("refers_to"),
        when(is_revisit, declared_bytes)
        .otherwise(col("payload_bytes"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("payload_digest"))
        .alias("payload_digest"),
        (col("chunk_no") + 1).alias("n_chunks"),
        (is_revisit | (declared_digest == col("payload_digest"))).alias("intact"),
    )


def header_field(name: str, header: str = "warc_header") -> Column:
    """Extract the first value of the named field from a header column, or null if it is missing or empty."""
    pattern = rf"(?imd)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(col(header).cast("string"), pattern, 1), lit(""))


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id generated by :func:`archive_pages`, or null for any other id."""
    return regexp_extract(record_id, rf"^<{PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _split_pages_into_chunks(
    records: DataFrame, captured_at: datetime, chunk_bytes: int
) -> DataFrame:
    """Split pages into chunks. Runs after all shuffles, so each record's chunks stay contiguous and in order."""
    is_revisit = col("page_id") > col("original")
    payload_size = F.length("payload")
    record_id = format_string(f"<{PAGE_URN}%s>", "page_id")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    url = coalesce(nullif("url", lit("")), btrim(record_id, lit("<>")))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, format_string(f"<{PAGE_URN}%s>", "original")
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), _encode_base32("sha1")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header).cast("long") + F.length(body),
    }
    warc_records = records.withColumn("sha1", F.sha1("payload")).select(
        _build_header("WARC/1.1", fields).alias("warc_header"),
        utf8(http_header).alias("http_header"),
        body.alias("body"),
    )
    starts = sequence(lit(1), greatest(F.length("body"), lit(1)), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substring("body", start, chunk_bytes))
    return warc_records.select(
        "warc_header", "http_header", posexplode(chunks).alias("chunk_no", "data")
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _encode_base32(sha1: str) -> Column:
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _write(chunks: DataFrame, path: str) -> None:
    """Write the archives and their split manifest.

    Each task attempt writes its own file; only files whose splits Spark commits are read back.
    """
    folder = Folder(chunks.sparkSession, path)
    rows = chunks.select("chunk_no", "warc_header", "http_header", "data")
    map_batches(
        rows, partial(_write_archive, folder.uri, SPLIT_BYTES), _SPLIT_COLUMNS
    ).write.parquet(folder / _SPLITS)


def _write_archive(uri: str, split_bytes: int, batches: Batches) -> Batches:
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    if (first := next(chunks, None)) is None:
        return
    fs, folder = FileSystem.from_uri(uri)
    name, split_offsets, bytes_written = f"{uuid.uuid4().hex}.warc.gz", [0], 0
    temp_path = f"{folder}/.{name}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for is_record_start, compressed in _gzip_members(chain([first], chunks)):
            if is_record_start and bytes_written - split_offsets[-1] >= split_bytes:
                split_offsets.append(bytes_written)
            bytes_written += archive.write(compressed)
    fs.move(temp_path, f"{folder}/{name}")
    lengths = [
        end - start
        for start, end in zip(split_offsets, [*split_offsets[1:], bytes_written])
    ]
    yield pa.record_batch(
        {
            "archive": [name] * len(split_offsets),
            "offset": split_offsets,
            "length": lengths,
        }
    )


def _gzip_members(
    chunks: Iterable[tuple[int, str, bytes, bytes]],
) -> Iterator[tuple[bool, bytes]]:
    expected = 0
    for chunk_no, warc_header, http_header, data in chunks:
        if chunk_no != expected:
            raise ValueError(
                f"chunk {chunk_no} came in place of chunk {expected}: {warc_header}"
            )
        headers = b""
        if chunk_no == 0:
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=31)
            headers = warc_header.encode() + http_header
            remaining = int(_parse_header_fields(warc_header)["content-length"]) - len(
                http_header
            )
        remaining -= len(data)
        compressed = compressor.compress(headers + data)
        expected = chunk_no + 1
        if remaining == 0:
            compressed = (
                compressed + compressor.compress(b"\r\n\r\n") + compressor.flush()
            )
            expected = 0
        yield chunk_no == 0, compressed
    if expected:
        raise ValueError(
            f"the chunks do not add up to the declared length: {warc_header}"
        )


def _read_splits(uri: str, chunk_bytes: int, batches: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    for split in (split for batch in batches for split in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{split['archive']}") as archive:
            stream = archive.get_stream(split["offset"], split["length"])
            if split["archive"].endswith(".gz"):
                stream = pa.CompressedInputStream(stream, "gzip")
            yield from _batch_chunks(
                _read_records(io.BufferedReader(stream, CHUNK_BYTES), chunk_bytes)
            )


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        warc_header = (line + _read_header(stream, _MAX_HEADER_BYTES)).decode(
            errors="replace"
        )
        fields = _parse_header_fields(warc_header)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"not a WARC record: {warc_header[:200]!r}")
        length = int(fields["content-length"])
        http_header = b""
        if fields.get("content-type", "").startswith("application/http"):
            http_header = _read_header(stream, min(length, _MAX_HEADER_BYTES))
        payload_size = length - len(http_header)
        bytes_read = 0
        hasher = hashlib.sha1()
        for chunk_no in count():
            data = stream.read(read_size := min(chunk_bytes, payload_size - bytes_read))
            if len(data) < read_size:
                raise ValueError(f"the archive ends within a record: {warc_header}")
            hasher.update(data)
            bytes_read += len(data)
            running_digest = base64.b32encode(hasher.digest()).decode()
            yield fields.get(
                "warc-record-id"
            ), chunk_no, warc_header, http_header, data, bytes_read == payload_size, bytes_read, running_digest
            if bytes_read == payload_size:
                break


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_header_fields(warc_header: str) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, value in _HEADER_FIELD_PATTERN.findall(warc_header)
    }


def _batch_chunks(chunks: Iterator[tuple]) -> Batches:
    for first in chunks:
        buffer, buffered_bytes = [], 0
        for chunk in chain([first], chunks):
            buffer.append(chunk)
            buffered_bytes += sum(map(len, chunk[2:5]))
            if buffered_bytes >= _BUFFER_BYTES:
                break
        yield pa.record_batch(list(zip(*buffer)), schema=CHUNK_SCHEMA)
