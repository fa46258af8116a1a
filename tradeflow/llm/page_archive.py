"""Archive web pages as WARC records, deduplicating identical payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    map_filter,
    map_from_arrays,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    sequence,
    sha1,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from tradeflow.functions.expressions import content_hash, let
from tradeflow.llm import warc
from tradeflow.llm.rows import sanitize_text, with_group_totals

# WARC extension headers that store ids from the pages table.
_PAGE_ID = "WARC-Page-ID"
_REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = warc.CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ``page_id`` becomes a response record and the rest become revisit records. Null ids
    sort last and the URL breaks ties; among duplicate rows, only one is the response.

    Null html is treated as an empty payload, and a null URL as ``about:blank``. Large pages are
    chunked, not truncated. Other columns are ignored, and empty input produces no files. Payloads
    are shuffled once, with salting to avoid skew from heavily duplicated pages.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = (col("size") >= min_revisit_bytes) & expr(
        "page != original OR copy > 1"
    )
    records = _with_originals(pages).withColumns(
        {"is_revisit": is_revisit, "record_id": _record_id("page", col("copy"))}
    )
    stored_payload = when(col("is_revisit"), lit(b"")).otherwise(col("payload"))
    chunks = records.select(
        "record_id",
        _build_warc_headers(date).alias("headers"),
        format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary").alias("http_head"),
        posexplode(_chunk_payload(stored_payload, chunk_bytes)).alias(
            "chunk_no", "data"
        ),
    )
    return warc.write_chunks(chunks, folder, in_order=True)


def read_archived_pages(
    spark: SparkSession, folder: str, chunk_bytes: int = warc.CHUNK_BYTES
) -> DataFrame:
    """Return one row per record written by ``archive_pages``, taken from its last chunk.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``. For responses, size and digest are computed from the stored bytes.
    Revisits store no payload, so they report the full payload's size and digest from their headers.
    """
    headers = col("headers")
    is_response = headers["WARC-Type"] == "response"
    declared_size = regexp_extract(
        col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    )
    declared_digest = substring_index(headers["WARC-Payload-Digest"], ":", -1)
    size = when(is_response, col("bytes_so_far")).otherwise(
        declared_size.try_cast("long")
    )
    digest = when(is_response, col("digest_so_far")).otherwise(declared_digest)
    last_chunks = warc.read_chunks(spark, folder, chunk_bytes).where("is_last")
    return last_chunks.select(
        headers[_PAGE_ID].cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        headers["WARC-Type"].alias("record_type"),
        headers[_REFERS_TO_PAGE_ID].cast("long").alias("refers_to"),
        headers["WARC-Target-URI"].alias("url"),
    )


def _with_originals(pages: DataFrame) -> DataFrame:
    """Annotate each page with the first page sharing its payload, and number duplicate rows."""
    uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    page_key = struct(
        isnull("page_id").alias("unnamed"), col("page_id").alias("id"), uri.alias("uri")
    )
    payloads = (
        pages.select(
            page_key.alias("page"),
            sanitize_text("html").cast("binary").alias("payload"),
        ).withColumn("size", length("payload"))
        # SHA-1 collisions can be forged, so the deduplication key includes a second hash.
        .withColumn(
            "digests", concat(sha1("payload"), F.hex(content_hash(["payload"])))
        )
    )
    payloads = with_group_totals(
        payloads, "digests", ["page"], F.min("page").alias("original")
    )
    duplicate_window = Window.partitionBy("digests", "salt", "page").orderBy("size")
    return payloads.withColumn("copy", row_number().over(duplicate_window))


def _build_warc_headers(date: str) -> Column:
    is_revisit = col("is_revisit")
    stored_size = when(is_revisit, 0).otherwise(col("size"))
    common = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("page.uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32_sha1(col("digests"))),
        _PAGE_ID: col("page.id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(format_string(_HTTP_HEADER_TEMPLATE, "size"))
        + stored_size,
    }
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original", lit(1)),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": lit(date),
        _REFERS_TO_PAGE_ID: col("original.id"),
    }
    fields = common | {
        name: when(is_revisit, value) for name, value in revisit_fields.items()
    }
    values = array(*(value.cast("string") for value in fields.values()))
    return map_filter(
        map_from_arrays(lit(list(fields)), values), lambda _, v: v.isNotNull()
    )


def _record_id(page_column: str, copy_no: Column) -> Column:
    """Build a name-based UUID, so ids survive retries and a revisit can derive its response's."""
    name = concat_ws(
        " ", "digests", col(page_column)["id"], col(page_column)["uri"], copy_no
    )
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32_sha1(hex_digest: Column) -> Column:
    """Convert the first 40 hex digits to Base32, 40 bits at a time."""
    parts = (conv(hex_digest.substr(start, 10), 16, 32) for start in range(1, 40, 10))
    digits = concat(*(lpad(part, 8, "0") for part in parts))
    return translate(digits, _SPARK_BASE32_DIGITS, _BASE32_DIGITS)


def _chunk_payload(payload: Column, chunk_bytes: int) -> Column:
    def split_into_chunks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(chunk_bytes))
        return transform(starts, lambda start: substring(data, start, chunk_bytes))

    return let(payload, split_into_chunks)
