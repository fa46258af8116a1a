"""BPE encoding by depth-first traversal of a trie of distinct words, and BPE decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tradeflow.llm.arrays import RaggedArray, lengths_to_offsets
from tradeflow.llm.batches import with_computed_columns
from tradeflow.llm.byte_bpe import NO_TOKEN, SINGLE_BYTES, ByteBpe, load_tokenizer
from tradeflow.llm.rows import sanitize_text
from tradeflow.llm.words import encode_by_word

# Sentinel key under which a trie node stores the index of the word ending at that node.
_WORD_END_KEY = -1


def encode_texts(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, matching the tokenizers library with ``add_special_tokens=False``.

    ``tokenizer_file`` is a byte-level BPE definition on the driver. Each task builds a trie from
    the distinct words in a few megabytes of text, so shared prefixes are encoded once. No shuffle
    is needed. Null or empty text yields no tokens, a special token in the text maps to a single
    id, and long texts are not truncated. Duplicate rows are retained. An existing ``token_ids``
    column is replaced; all other columns are preserved.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))

    def encode(batch: pa.Array) -> list[pa.Array]:
        return [encode_slice(model.value, RaggedArray.from_arrow(batch)).to_lists()]

    return with_computed_columns(
        docs, sanitize_text(text_column), encode, "token_ids array<int>"
    )


def decode_ids(
    df: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` text column.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. An existing ``decoded`` column is replaced; all other columns are preserved.
    """
    vocab = df.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_file).bytes_by_id
    )

    def decode(batch: pa.Array) -> list[list[str]]:
        return [_decode_slice(vocab.value, RaggedArray.from_arrow(batch))]

    ids = coalesce(ids_column, array().cast("array<int>"))
    return with_computed_columns(df, ids, decode, "decoded string")


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one Python worker per task instead of two.

    Also adds ``packed_ids``, the ids packed as little-endian 32-bit integers for training.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))

    def round_trip(batch: pa.Array) -> tuple[pa.Array, pa.Array, list[str]]:
        ids = encode_slice(model.value, RaggedArray.from_arrow(batch))
        return (
            ids.to_lists(),
            ids.to_binary(),
            _decode_slice(model.value.bytes_by_id, ids),
        )

    schema_ddl = "token_ids array<int>, packed_ids binary, decoded string"
    return with_computed_columns(
        docs, sanitize_text(text_column), round_trip, schema_ddl
    )


def encode_slice(model: ByteBpe, texts: RaggedArray) -> RaggedArray:
    """Return the token ids of each text."""
    is_word_boundary, _ = model.split(texts)
    return encode_by_word(
        texts, is_word_boundary, lambda words: _encode_words(model, words)
    )


def _decode_slice(bytes_by_id: RaggedArray, ids: RaggedArray) -> list[str]:
    in_vocab = (ids.values >= 0) & (ids.values < len(bytes_by_id))
    texts = bytes_by_id.take(ids.values[in_vocab]).joined(
        lengths_to_offsets(in_vocab)[ids.offsets]
    )
    return [str(text, "utf-8", "replace") for text in texts]


def _encode_words(model: ByteBpe, words: list[bytes]) -> RaggedArray:
    """Encode each word by backtracking along its trie path from the last token."""
    reversed_tokens = []
    word_indices = []
    offsets = [0]
    trie = {}
    for word_index, word in enumerate(words):
        if word in model.specials:
            reversed_tokens.append(model.specials[word])
            word_indices.append(word_index)
            offsets.append(len(reversed_tokens))
        else:
            _insert_word(trie, word, word_index)
    for word_index, last_tokens in _traverse_trie(model, trie):
        depth = len(last_tokens) - 1
        while depth:
            reversed_tokens.append(last_tokens[depth])
            depth -= model.sizes[last_tokens[depth]]
        word_indices.append(word_index)
        offsets.append(len(reversed_tokens))
    tokens = np.array(reversed_tokens[::-1], np.int64)
    encodings = RaggedArray(model.ids[tokens], len(tokens) - np.array(offsets[::-1]))
    return encodings.take(np.argsort(word_indices[::-1]))


def _insert_word(node: dict, word: bytes, word_index: int) -> None:
    for byte in word:
        if byte not in node:
            node[byte] = {}
        node = node[byte]
    node[_WORD_END_KEY] = word_index


def _traverse_trie(model: ByteBpe, trie: dict) -> Iterator[tuple[int, list[int]]]:
    """Yield each word's index and the last token of each of its prefixes, in depth-first order.

    A node's last token is computed once from its ancestors and reused for all words in its subtree.
    """
    last_tokens = []
    stack = [(trie, 0, b"", NO_TOKEN)]
    while stack:
        node, depth, suffix, token = stack.pop()
        last_tokens[depth:] = (token,)
        for byte, child in node.items():
            if byte == _WORD_END_KEY:
                yield child, last_tokens
            else:
                child_suffix, child_token = model.extend(
                    suffix + SINGLE_BYTES[byte], last_tokens
                )
                stack.append((child, depth + 1, child_suffix, child_token))
