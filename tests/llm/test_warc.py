import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, read_stored_rows, with_colliding_columns
from tests.support import assert_same_rows, create_df, session_settings
from tradeflow.llm import queries, warc
from tradeflow.llm.page_archive import archive_pages, read_archived_pages

# Synthetic pages. One has a body that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (4, "http://a.example/", "<p>é</p>"),
    (2, "http://b.example/", "<p>é</p>"),
    (2, "http://b.example/", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (6, None, None),
    (5, "", ""),
    (
        7,
        "http://c.example/\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (9, "http://d.example/", LONG_TEXT),
    (8, "http://e.example/", LONG_TEXT),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages, min_bytes=0):
    original_ids = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        if payload in original_ids and len(payload) >= min_bytes:
            yield page_id, len(payload), digest(payload), "revisit", original_ids[
                payload
            ]
        else:
            original_ids[payload] = page_id
            yield page_id, len(payload), digest(payload), "response", None


def create_pages_df(spark, pages):
    return with_colliding_columns(
        create_df(spark, "page_id long, url string, html string", pages)
    )


def read_warc_records(folder):
    """Yield each record's headers and content block, expecting one gzip member per record."""
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
            yield dict(line.split(": ", 1) for line in lines), block[:-4]
            remaining = decompressor.unused_data


def make_resource_record(payload, digest_payload=None):
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: two\r\n lines\r\n"
        f"WARC-Payload-Digest: sha1:{digest(digest_payload or payload)}\r\n"
        f"content-length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_round_trip_query_returns_every_page(spark, medium_release):
    pages = read_stored_rows(medium_release, "pages", "page_id", "url", "html")
    records_df = queries.warc_round_trip(spark, medium_release)
    assert_same_rows(records_df.drop("url"), expected_records(pages))


@pytest.mark.parametrize("min_bytes", [0, 9])
def test_edge_case_pages_round_trip_as_valid_records(spark, tmp_path, min_bytes):
    folder = tmp_path / "odd pages"
    archive_pages(create_pages_df(spark, PAGES), folder, min_bytes, chunk_bytes=1000)
    records_df = read_archived_pages(spark, folder, chunk_bytes=777)
    assert_same_rows(records_df.drop("url"), expected_records(PAGES, min_bytes))

    records = {
        record[0]["WARC-Record-ID"]: record for record in read_warc_records(folder)
    }
    assert len(records) == len(PAGES)
    for headers, block in records.values():
        assert int(headers["Content-Length"]) == len(block)
        if headers["WARC-Type"] == "revisit":
            assert block.partition(b"\r\n\r\n")[2] == b""
            _, block = records[headers["WARC-Refers-To"]]
        assert headers["WARC-Payload-Digest"] == "sha1:" + digest(
            block.partition(b"\r\n\r\n")[2]
        )


def test_duplicate_pages_are_distributed_across_write_tasks(spark, tmp_path):
    pages = spark.range(4000).selectExpr(
        "id AS page_id", "'u' AS url", "'same' AS html"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records_per_file = [
            row.n_records for row in archive_pages(pages, tmp_path).collect()
        ]
    assert sum(records_per_file) == 4000 and max(records_per_file) < 1000
    assert read_archived_pages(spark, tmp_path).where("refers_to = 0").count() == 3999


def test_empty_input_writes_no_records(spark, tmp_path):
    archive_pages(create_pages_df(spark, []), tmp_path)
    assert read_archived_pages(spark, tmp_path).collect() == []


def test_external_record_is_reassembled_from_shuffled_chunks(spark, tmp_path):
    payload = random.Random(1).randbytes(10_500)
    (tmp_path / "in.warc").write_bytes(make_resource_record(payload))
    chunks = warc.read_chunks(spark, tmp_path / "in.warc", chunk_bytes=1000)
    end_offsets = [*range(1000, 10_500, 1000), 10_500]
    assert_same_rows(
        chunks.select("chunk_no", "bytes_so_far", "digest_so_far", "is_last"),
        [
            (n, end, digest(payload[:end]), end == 10_500)
            for n, end in enumerate(end_offsets)
        ],
    )
    warc.write_chunks(chunks.orderBy(F.hash("data")), tmp_path / "copy")
    ((headers, block),) = read_warc_records(tmp_path / "copy")
    assert (headers["Note"], block) == ("two lines", payload)
    with pytest.raises(Exception, match="needs chunk 3"):
        warc.write_chunks(chunks.where("chunk_no != 3"), tmp_path / "gap")


# Both archives are intentionally corrupt: one is truncated, the other has a digest mismatch.
@pytest.mark.parametrize(
    "content",
    [make_resource_record(b"whole")[:-6], make_resource_record(b"other", b"whole")],
)
def test_corrupt_record_raises(spark, tmp_path, content):
    (tmp_path / "in.warc").write_bytes(content)
    with pytest.raises(Exception, match="wrong length or digest"):
        warc.read_chunks(spark, tmp_path).collect()


def test_reading_large_record_uses_bounded_memory(tmp_path):
    size = 100 * 1024 * 1024
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_resource_record(bytes(size)), 1)
    )
    path_batch = pa.record_batch({"path": [f"file:{tmp_path}/huge.warc.gz"]})
    tracemalloc.start()
    try:
        batches = warc._read_archives(warc.CHUNK_BYTES, iter([path_batch]))
        n_bytes = sum(len(data) for columns in batches for data in list(columns)[4])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_bytes == size and peak < size / 5
