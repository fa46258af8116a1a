import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    as_ragged,
    encode_with_library,
    read_stored_texts,
)
from tests.support import assert_same_rows, session_settings
from tradeflow.llm import queries, simple8b
from tradeflow.llm.arrays import RaggedArray
from tradeflow.llm.library_encoder import LibraryEncoder
from tradeflow.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)

TOKEN_ID_RUNS = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=12
)


@pytest.fixture(scope="module")
def word_file():
    return queries.tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoders(word_file, byte_file):
    definitions = (Path(path).read_text("utf-8") for path in (word_file, byte_file))
    return [(LibraryEncoder(text), Tokenizer.from_str(text)) for text in definitions]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(TOKEN_ID_RUNS)
@example([(0, 3000), (32, 3000), (15, 1), (16, 1)])
def test_simple8b_round_trips_full_array_and_individual_blocks(runs):
    rng = np.random.default_rng(0)
    parts = [
        np.append(rng.integers(1 << bits, size=n), (1 << bits) - 1) for bits, n in runs
    ]
    ids = np.concatenate([[], *parts]).astype(np.uint32)
    codes, escapes = simple8b.encode(ids)
    assert simple8b.decode(codes.values, escapes.values).tolist() == ids.tolist()
    for block in range(len(codes)):
        expected = ids[block * simple8b.BLOCK_IDS :][: simple8b.BLOCK_IDS]
        assert (
            simple8b.decode(codes[block], escapes[block]).tolist() == expected.tolist()
        )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    count = simple8b.COUNTS[selector]
    width = min(simple8b.WIDTHS[selector], 32)
    codes = np.full(count, (1 << width) - 1, np.uint32)
    (word,) = simple8b.pack(RaggedArray(codes, np.array([0, count]))).values.tolist()
    assert word == selector << 60 | (1 << count * width) - 1


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    codes, escapes = simple8b.encode(
        np.array([2] * 15 + [49_000] + [2] * 14, np.uint32)
    )
    assert (len(codes.values), len(escapes.values)) == (1, 1)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    for encoder, tokenizer in encoders:
        actual = [ids.tolist() for ids in encoder.encode(as_ragged(texts))]
        assert actual == [encode_with_library(tokenizer, text) for text in texts]


def test_context_dependent_tokenizer_requires_full_text_encoding(byte_file):
    tokenizer = Tokenizer.from_file(byte_file)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="by_word=False"):
        LibraryEncoder(tokenizer.to_str()).check()
    LibraryEncoder(tokenizer.to_str(), by_word=False).check()


def test_round_trip_query_matches_reference_tokenizer(spark, small_release, word_file):
    tokenizer = Tokenizer.from_file(word_file)
    expected = []
    start = 0
    for doc_id, text in sorted(read_stored_texts(small_release)):
        ids = [*encode_with_library(tokenizer, text), 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(
        queries.token_file_round_trip(spark, small_release), expected, tolerance=0
    )


@pytest.mark.parametrize("file_bytes", [1, 1 << 30])
def test_edge_case_rows_form_contiguous_stream_with_random_access(
    spark, odd_docs, word_file, tmp_path, file_bytes
):
    folder = tmp_path / "odd tokens"
    tokenizer = Tokenizer.from_file(word_file)
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, small_batch_conf):
        write_token_files(
            odd_docs, folder, word_file, end_id=70_000, file_bytes=file_bytes
        )
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, -2, 3, 4, 5, 7, 7, 7, 9]
    assert_same_rows(
        [(row.doc_id, row.token_ids) for row in rows],
        [
            (doc_id, [*encode_with_library(tokenizer, text), 70_000])
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    stream = []
    for row in rows:
        assert row.start == len(stream)
        stream += row.token_ids
    for start, stop in ((3, 30), (5000, 9001), (len(stream) - 1, len(stream) + 9)):
        chunks = sorted(read_token_range(spark, folder, start, stop).collect())
        assert [token for chunk in chunks for token in chunk.token_ids] == stream[
            start:stop
        ]


def test_empty_input_writes_empty_stream(spark, no_docs, word_file, tmp_path):
    write_token_files(no_docs, tmp_path, word_file, end_id=1)
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, tmp_path, word_file, end_id=1)


def test_truncated_file_raises(spark, odd_docs, word_file, tmp_path):
    write_token_files(odd_docs.where("doc_id = -2"), tmp_path, word_file, end_id=1)
    (part_file,) = tmp_path.glob("*.s8b")
    part_file.write_bytes(part_file.read_bytes()[:-8])
    with pytest.raises(Exception, match="cut short"):
        read_token_files(spark, tmp_path).collect()
