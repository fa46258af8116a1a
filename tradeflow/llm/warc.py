"""Read and write WARC archives (ISO 28500) in chunks, without buffering whole records.

Each row of the chunk table holds one chunk of a record's payload:

    record_id, chunk_no   the WARC-Record-ID and the zero-based chunk index
    headers, http_head    the record's WARC headers and its HTTP header block, if any
    data                  up to ``chunk_bytes`` of payload; an empty payload has one empty chunk

The reader adds ``bytes_so_far``, ``digest_so_far`` (the base32 SHA-1 of the payload up to the end
of this chunk) and ``is_last``. Both the reader and the writer compute the digest incrementally.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradeflow.llm import storage
from tradeflow.llm.batches import SLICE_SIZE, map_batches
from tradeflow.runtime import files
from tradeflow.runtime.scratch import materialize

CHUNK_BYTES = 64 * 1024
FILE_BYTES = 1024 * 1024 * 1024

_CHUNK_COLUMNS = ("record_id", "chunk_no", "headers", "http_head", "data")
_READ_FIELDS = (
    "record_id string, chunk_no int, headers map<string, string>, http_head binary, data binary, "
    "bytes_so_far long, digest_so_far string, is_last boolean"
)

_MAX_HEAD_BYTES = 1024 * 1024
_ROWS_PER_BATCH = 256
_BLANK_LINES = (b"\r\n", b"\n")
_GZIP_MARK = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read plain or gzipped archives from a file, folder or glob pattern into a chunk table.

    Tasks stream their files, so memory use depends on ``chunk_bytes`` rather than record size. A
    truncated record, or a payload that does not match its base32 SHA-1 digest, raises an error. An
    empty folder produces an empty table.
    """
    archives = spark.read.format("binaryFile").load(str(path)).select("path")
    return map_batches(archives, partial(_read_archives, chunk_bytes), _READ_FIELDS)


def write_chunks(
    chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES, in_order: bool = False
) -> DataFrame:
    """Write a chunk table to a new folder of ``.warc.gz`` files; return their ``name, n_records``.

    Each record is a separate gzip member. Chunks are repartitioned by record and sorted, unless
    ``in_order`` indicates they already are. A missing chunk or a length or digest mismatch raises
    an error. Each file becomes visible only when complete, and ``_SUCCESS`` is written last.
    """
    spark = chunks.sparkSession
    folder = storage.create_output_folder(spark, folder)
    chunks = chunks.select(*_CHUNK_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    write_partition = partial(_write_archives, folder, file_bytes)
    manifest = materialize(
        map_batches(chunks, write_partition, "name string, n_records long"), "archives"
    )
    files.create(spark, f"{folder}/_SUCCESS", b"")
    return manifest


class _PayloadValidator:
    """Tracks a payload's length and digest and validates them against the record's headers."""

    def __init__(self, headers: Iterable[tuple[str, str]], http_head: bytes) -> None:
        self._fields = {name.lower(): value for name, value in headers}
        self._sha1 = hashlib.sha1()
        self.size, self.remaining = 0, int(self._fields["content-length"]) - len(
            http_head
        )

    def add(self, data: bytes) -> None:
        self._sha1.update(data)
        self.size, self.remaining = self.size + len(data), self.remaining - len(data)

    @property
    def digest(self) -> str:
        return base64.b32encode(self._sha1.digest()).decode()

    def check(self) -> None:
        fields = self._fields
        expected = _BASE32_SHA1.fullmatch(fields.get("warc-payload-digest", ""))
        # Truncated, segmented and revisit records lack the full payload that their digest covers.
        partial_flags = fields.keys() & {"warc-truncated", "warc-segment-number"}
        is_complete = fields.get("warc-type") != "revisit" and not partial_flags
        if self.remaining or (expected and is_complete and expected[1] != self.digest):
            raise ValueError(
                f"record {fields.get('warc-record-id')} has a wrong length or digest"
            )


def _write_archives(
    folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    chunks = (
        chunk
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for chunk in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    records = (record for _, record in groupby(chunks, itemgetter("record_id")))
    for file_index, first_record in enumerate(records):
        name = storage.part_file_name(file_index, ".warc.gz")
        n_records = 0
        with storage.create_file(folder, name) as stream:
            for record in chain([first_record], records):
                compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_FRAMING)
                stream.writelines(map(compressor.compress, _serialize_record(record)))
                stream.write(compressor.flush())
                n_records += 1
                if stream.tell() >= file_bytes:
                    break
        yield [name], [n_records]


def _serialize_record(chunks: Iterator[dict]) -> Iterator[bytes]:
    first_chunk = next(chunks)
    header_lines = [f"{name}: {value}" for name, value in first_chunk["headers"]]
    if any("\r" in line or "\n" in line for line in header_lines):
        raise ValueError(
            f"a field of record {first_chunk['record_id']} holds a line break"
        )
    yield "\r\n".join(["WARC/1.1", *header_lines, "", ""]).encode() + first_chunk[
        "http_head"
    ]
    validator = _PayloadValidator(first_chunk["headers"], first_chunk["http_head"])
    for chunk_no, chunk in enumerate(chain([first_chunk], chunks)):
        if chunk["chunk_no"] != chunk_no:
            raise ValueError(
                f"record {first_chunk['record_id']} needs chunk {chunk_no} exactly once"
            )
        validator.add(chunk["data"])
        yield chunk["data"]
    validator.check()
    yield b"\r\n\r\n"


def _read_archives(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    rows, n_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(storage.open_file(path), SLICE_SIZE) as file:
            is_gzip = file.peek(len(_GZIP_MARK)).startswith(_GZIP_MARK)
            for row in _parse_records(
                gzip.GzipFile(fileobj=file) if is_gzip else file, chunk_bytes
            ):
                rows.append(row)
                n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
                if n_bytes >= SLICE_SIZE or len(rows) >= _ROWS_PER_BATCH:
                    yield map(list, zip(*rows, strict=True))
                    rows, n_bytes = [], 0
    if rows:
        yield map(list, zip(*rows, strict=True))


def _parse_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while line := stream.readline(_MAX_HEAD_BYTES):
        if line in _BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = _parse_header_fields(_read_head(stream, _MAX_HEAD_BYTES))
        fields = {name.lower(): value for name, value in headers}
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_head = (
            _read_head(stream, int(fields["content-length"])) if is_http else b""
        )
        validator = _PayloadValidator(headers, http_head)
        for chunk_no in count():
            validator.add(data := stream.read(min(chunk_bytes, validator.remaining)))
            if is_last := not (validator.remaining and data):
                validator.check()
            progress = validator.size, validator.digest, is_last
            yield fields.get(
                "warc-record-id"
            ), chunk_no, headers, http_head, data, *progress
            if is_last:
                break


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, limited to ``max_bytes``."""
    header_block = bytearray()
    max_bytes = min(max_bytes, _MAX_HEAD_BYTES)
    while len(header_block) < max_bytes and (
        line := stream.readline(max_bytes - len(header_block))
    ):
        header_block += line
        if line in _BLANK_LINES:
            break
    return bytes(header_block)


def _parse_header_fields(header_block: bytes) -> list[tuple[str, str]]:
    """Parse name-value pairs, unfolding continuation lines and comma-joining repeated headers."""
    fields: dict[str, list[str]] = {}
    for line in re.sub(
        rb"\n[ \t]+", b" ", header_block.replace(b"\r\n", b"\n")
    ).splitlines():
        name, colon, value = line.decode(errors="replace").partition(":")
        if colon:
            fields.setdefault(name, []).append(value.strip())
    return [(name, ", ".join(values)) for name, values in fields.items()]
