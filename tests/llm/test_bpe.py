import hashlib
import json
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    as_ragged,
    encode_with_library,
    read_stored_texts,
)
from tests.support import assert_same_rows, create_df, get_physical_plan
from tradeflow.llm import queries, token_counts
from tradeflow.llm.bpe_trie import decode_ids, encode_slice, encode_texts
from tradeflow.llm.byte_bpe import ByteBpe, load_tokenizer
from tradeflow.llm.token_counts import (
    Transducer,
    compose_state_maps,
    count_slice_tokens,
    count_tokens,
)


@pytest.fixture(scope="module")
def transducer(byte_file):
    return Transducer(load_tokenizer(byte_file))


def assert_matches_library(transducer, tokenizer, texts):
    expected = [encode_with_library(tokenizer, text) for text in texts]
    assert [
        ids.tolist() for ids in encode_slice(transducer.model, as_ragged(texts))
    ] == expected
    assert count_slice_tokens(transducer, as_ragged(texts)).tolist() == [
        len(ids) for ids in expected
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXTS)
def test_trie_and_transducer_match_library(transducer, byte_library, texts):
    assert_matches_library(transducer, byte_library, texts)


def test_handles_words_spanning_multiple_chunks_and_scans(
    byte_file, byte_library, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNK_BYTES", 7)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 500)
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 1000)
    letters = "".join(random.Random(1).choices("abcdeinst", k=20_000))
    texts = [
        "a" * 5001,
        "",
        "=" * 4999,
        "ab" * 3000,
        " " * 999,
        letters,
        "漢" * 2000,
        "0" * 777,
    ]
    assert_matches_library(Transducer(load_tokenizer(byte_file)), byte_library, texts)


@pytest.mark.parametrize("seed", range(20))
def test_handles_random_merges_with_overlapping_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 6:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = sorted({*pre_tokenizers.ByteLevel.alphabet(), *tokens})
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["".join(rng.choices("aab", k=rng.randrange(300))) for _ in range(40)]
    assert_matches_library(
        Transducer(ByteBpe(json.loads(tokenizer.to_str()))), tokenizer, texts
    )


def test_shared_prefix_is_encoded_once(transducer, monkeypatch):
    calls, original_extend = [], ByteBpe.extend
    monkeypatch.setattr(
        ByteBpe, "extend", lambda *args: calls.append(1) or original_extend(*args)
    )
    encode_slice(transducer.model, as_ragged(["tradeoff", "trades", "trade", "trades"]))
    assert len(calls) == len("tradeoff") + len("s")


def test_prefix_scan_matches_sequential_state_transitions():
    rng = np.random.default_rng(1)
    entry_states = np.array([rng.permutation(4) for _ in range(37)])
    exit_states, counts = rng.integers(4, size=(2, 37, 4))
    state, expected_totals = entry_states[0, 0], [0]
    for chunk in range(37):
        column = entry_states[chunk].tolist().index(state)
        state = exit_states[chunk, column]
        expected_totals.append(expected_totals[-1] + counts[chunk, column])
    actual_totals, final_state = compose_state_maps(entry_states, exit_states, counts)
    assert (actual_totals.tolist(), final_state) == (expected_totals[1:], state)


def test_queries_match_library_without_shuffle(spark, small_release, byte_library):
    round_trips, lengths = [], []
    for doc_id, text in read_stored_texts(small_release):
        ids = encode_with_library(byte_library, text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = byte_library.decode(ids, skip_special_tokens=False).encode()
        digests = (hashlib.sha256(content).hexdigest() for content in (packed, decoded))
        round_trips.append((doc_id, len(ids), *digests))
        lengths.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
    expected_by_query = {
        queries.bpe_round_trip: round_trips,
        queries.token_lengths: lengths,
    }
    for query, expected in expected_by_query.items():
        result_df = query(spark, small_release)
        assert_same_rows(result_df, expected)
        assert "Exchange" not in get_physical_plan(result_df)


def test_encodes_counts_and_decodes_edge_case_rows(odd_docs, byte_file, byte_library):
    result_df = count_tokens(
        decode_ids(encode_texts(odd_docs, byte_file), byte_file), byte_file
    )
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        ids = encode_with_library(byte_library, row.text)
        text = row.text or ""
        assert (row.token_ids, row.n_tokens, row.decoded) == (ids, len(ids), text)
        assert (row.n_bytes, row.computed) == (len(text.encode()), "extra")


def test_empty_input_returns_no_rows(no_docs, byte_file):
    assert decode_ids(encode_texts(no_docs, byte_file), byte_file).collect() == []
    assert count_tokens(no_docs, byte_file).collect() == []


def test_decoding_arbitrary_ids_matches_library(spark, byte_file, byte_library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(256), 50_256, 60_000, 1234], k=12) for _ in range(200)
    ]
    expected = [byte_library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    df = create_df(
        spark,
        "token_ids array<int>",
        [(ids,) for ids in (*id_lists, None, [64, None, -7])],
    )
    assert [row.decoded for row in decode_ids(df, byte_file).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(queries.tokenizer_path(queries.WORD_TOKENIZER))
