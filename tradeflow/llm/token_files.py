"""Read and write a corpus as a single stream of Simple-8b encoded token ids.

A folder holds the stream in ``part-*.s8b`` files and, once the write completes, a Parquet
``manifest`` with each file's ``name``, ``n_tokens`` and ``start`` offset in the stream. A file is a
sequence of frames, each holding whole documents. A frame consists of little-endian 64-bit integers:

    header           the magic number, then the fields of ``_Header``
    document ids     ``n_docs`` values, of which the first ``n_unnamed`` are null placeholders
    document offsets ``n_docs + 1`` token offsets
    block offsets    ``n_blocks + 1`` word offsets into the codes, and as many into the escapes
    codes, escapes   the two word streams of ``simple8b.encode``
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, xxhash64

from tradeflow.llm import simple8b, storage
from tradeflow.llm.arrays import RaggedArray, lengths_to_offsets
from tradeflow.llm.batches import map_batches, iter_slices
from tradeflow.llm.library_encoder import LibraryEncoder
from tradeflow.llm.rows import sanitize_text
from tradeflow.runtime import files

_MAGIC = b"S8BIDS01"
_HEADER_LAYOUT = struct.Struct("<8s6q")
_MANIFEST = "manifest"


class _Header(NamedTuple):
    n_docs: int
    n_unnamed: int
    n_tokens: int
    n_blocks: int
    n_code_words: int
    n_escape_words: int

    @property
    def section_offsets(self) -> np.ndarray:
        index_sizes = self.n_docs, self.n_docs + 1, self.n_blocks + 1, self.n_blocks + 1
        return lengths_to_offsets(
            [*index_sizes, self.n_code_words, self.n_escape_words]
        )


class _Frame(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    codes: RaggedArray
    escapes: RaggedArray

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at frame offsets ``[start, stop)``, decoding only the required blocks."""
        block_range = np.array(
            [start // simple8b.BLOCK_IDS, -(-stop // simple8b.BLOCK_IDS)]
        )
        token_ids = simple8b.decode(
            self.codes.joined(block_range)[0], self.escapes.joined(block_range)[0]
        )
        return token_ids[start % simple8b.BLOCK_IDS :][: stop - start].view(np.int32)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_bytes: int = 256 * 1024 * 1024,
    by_word: bool = True,
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens by ascending integer document id.

    ``folder`` must be new or empty. ``tokenizer_file`` is read on the driver; see
    ``LibraryEncoder`` for ``by_word``. The texts are shuffled once, and each task holds one frame
    of a few megabytes at a time. Null or empty text produces only ``end_id``, and long texts are
    not truncated. Null ids sort first. Rows with duplicate ids are all written, ordered by text
    hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    LibraryEncoder(tokenizer_json, by_word).check()
    encoder_bc = spark.sparkContext.broadcast(LibraryEncoder(tokenizer_json, by_word))
    folder = storage.create_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return _write_files(
            _encode_frames(batches, encoder_bc.value, end_id), folder, file_bytes
        )

    texts = docs.select(col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "id", "text"
    )
    sort_keys = "id", xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = map_batches(sorted_texts, write_partition, "name string, n_tokens long")
    start = F.sum("n_tokens").over(Window.orderBy(length("name"), "name")) - col(
        "n_tokens"
    )
    manifest.withColumn("start", start).write.parquet(f"{folder}/{_MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read the ``doc_id``, ``start`` stream offset and ``token_ids`` of every document in a folder.

    Token ids are an array or, if ``packed``, the little-endian int32 bytes that trainers load.
    """
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    manifest = _repartition_by_file(_read_manifest(spark, folder))
    return map_batches(manifest, partial(_read_documents, packed), schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids in ``[start, stop)`` as segments, each with its own ``start`` offset."""
    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    manifest = _repartition_by_file(_read_manifest(spark, folder).where(overlaps))
    return map_batches(
        manifest,
        partial(_read_range_segments, start, stop),
        "start long, token_ids array<int>",
    )


def _encode_frames(
    batches: Iterator[pa.RecordBatch], encoder: LibraryEncoder, end_id: int
) -> Iterator[tuple[_Header, tuple[np.ndarray, ...]]]:
    for batch in batches:
        remaining_ids = batch["id"]
        for texts in iter_slices(batch["text"]):
            doc_ids = remaining_ids[: len(texts)]
            remaining_ids = remaining_ids[len(texts) :]
            encoded = encoder.encode(RaggedArray.from_arrow(texts))
            token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
            codes, escapes = simple8b.encode(token_ids)
            sizes = len(token_ids), len(codes), len(codes.values), len(escapes.values)
            doc_index = doc_ids.fill_null(0).to_numpy(), lengths_to_offsets(
                encoded.lengths + 1
            )
            sections = (
                *doc_index,
                codes.offsets,
                escapes.offsets,
                codes.values,
                escapes.values,
            )
            yield _Header(len(texts), doc_ids.null_count, *sizes), sections


def _write_files(
    frames: Iterator[tuple], folder: str, file_bytes: int
) -> Iterator[tuple]:
    for file_index, first_frame in enumerate(frames):
        name = storage.part_file_name(file_index, ".s8b")
        n_tokens = 0
        with storage.create_file(folder, name) as stream:
            for header, sections in chain([first_frame], frames):
                stream.write(_HEADER_LAYOUT.pack(_MAGIC, *header))
                stream.writelines(
                    section.astype("<u8", copy=False) for section in sections
                )
                n_tokens += header.n_tokens
                if stream.tell() >= file_bytes:
                    break
        yield [name], [n_tokens]


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    folder = files.qualify_path(spark, str(folder))
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}")
    return manifest.withColumn("path", concat(lit(f"{folder}/"), "name"))


def _repartition_by_file(listed: DataFrame) -> DataFrame:
    return listed.repartition(max(listed.count(), 1))


def _read_documents(packed: bool, listed: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for frame in _read_frames(listed, 0, np.iinfo(np.int64).max):
        token_ids = RaggedArray(frame.ids(0, frame.doc_offsets[-1]), frame.doc_offsets)
        starts = frame.start + frame.doc_offsets[:-1]
        yield frame.doc_ids, starts, (
            token_ids.to_binary() if packed else token_ids.to_lists()
        )


def _read_range_segments(
    start: int, stop: int, listed: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for frame in _read_frames(listed, start, stop):
        lower, upper = np.clip(
            [start - frame.start, stop - frame.start], 0, frame.doc_offsets[-1]
        )
        yield [frame.start + lower], [frame.ids(lower, upper)]


def _read_frames(
    listed: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[_Frame]:
    """Yield the frames of the listed files that overlap the token range ``[start, stop)``."""
    for entry in chain.from_iterable(batch.to_pylist() for batch in listed):
        token_offset = entry["start"]
        with storage.open_file(entry["path"]) as stream:
            while token_offset < min(entry["start"] + entry["n_tokens"], stop):
                magic, *sizes = _HEADER_LAYOUT.unpack(
                    _read(stream, _HEADER_LAYOUT.size, entry)
                )
                if magic != _MAGIC:
                    raise ValueError(f"{entry['path']} is not a token file")
                header = _Header(*sizes)
                n_bytes = 8 * int(header.section_offsets[-1])
                if token_offset + header.n_tokens > start:
                    yield _parse_frame(
                        token_offset, header, _read(stream, n_bytes, entry)
                    )
                else:
                    stream.seek(stream.tell() + n_bytes)
                token_offset += header.n_tokens


def _read(stream: pa.NativeFile, n_bytes: int, manifest_entry: dict) -> bytes:
    if len(content := stream.read(n_bytes)) < n_bytes:
        raise EOFError(f"{manifest_entry['path']} is cut short")
    return content


def _parse_frame(start: int, header: _Header, content: bytes) -> _Frame:
    sections = np.split(np.frombuffer(content, "<i8"), header.section_offsets[1:-1])
    doc_ids, doc_offsets, code_offsets, escape_offsets, codes, escapes = sections
    return _Frame(
        start,
        pa.array(doc_ids, mask=np.arange(header.n_docs) < header.n_unnamed),
        doc_offsets,
        RaggedArray(codes.view("<u8"), code_offsets),
        RaggedArray(escapes.view("<u8"), escape_offsets),
    )
