"""Train word vectors by random indexing (Kanerva et al., 2000) and pool them per document.

Each word has a sparse *index vector* with a few +1 and -1 entries at positions set by its hash.
A word's vector is the sum of its context words' index vectors across the corpus, each rotated by
its offset to encode word order. Words are hashed to a fixed number of rows to bound the table size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeflow.llm.arrays import RaggedArray, mix
from tradeflow.llm.batches import map_batches, iter_slices
from tradeflow.llm.rows import sanitize_text
from tradeflow.llm.words import BLANK, WHITE_SPACE, hash_words

WORD_ROWS, DIMENSIONS = 1 << 15, 64

# Pooling compares each word's vector with the vectors this many positions ahead.
_LAGS = (1, 2, 3)
N_FEATURES = 2 * DIMENSIONS + 2 * len(_LAGS) + 1

# Vectors with a cosine similarity above this threshold are treated as the same word.
_SAME_WORD_COSINE = 0.9999

_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_INDEX_SIGNS = (1, -1, 1, -1)

# The table is split into this many row ranges (stripes), each reduced by a single task.
_N_STRIPES = 128
_STRIPE_SCHEMA = "stripe int, sums binary"

_WORDS_PER_STEP = 4096

# A word is a case-sensitive alphanumeric run or a run of other non-whitespace characters.
_BYTE_KINDS = bytes(
    BLANK if byte in WHITE_SPACE else BLANK + 1 + (byte >= 0x80 or chr(byte).isalnum())
    for byte in range(256)
)


def train_word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Train a ``WORD_ROWS`` by ``DIMENSIONS`` table of unit vectors on the full corpus.

    Each task pre-aggregates into a local table, so shuffle size depends on the task count rather
    than the amount of text. The sums are integers, so the result is independent of partitioning.
    """
    spark = docs.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(sanitize_text(text_column).alias("text"))
    texts = texts.coalesce(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    partial_sums = map_batches(
        texts, _compute_context_sums, _STRIPE_SCHEMA
    ).repartition("stripe")
    sums = np.zeros((_N_STRIPES, WORD_ROWS * DIMENSIONS // _N_STRIPES), np.float32)
    for stripe, buffer in map_batches(
        partial_sums, _merge_partial_sums, _STRIPE_SCHEMA
    ).collect():
        sums[stripe] = np.frombuffer(buffer, np.int64)
    sums = sums.reshape(WORD_ROWS, DIMENSIONS)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return ``N_FEATURES`` features per text, all zero for a text with no words.

    The features are the mean and standard deviation of the word vectors; the mean cosine
    similarity and word repetition rate at each lag; and the log word count.
    """
    features = np.zeros((len(texts), N_FEATURES))
    words = hash_words(RaggedArray.from_arrow(texts), _BYTE_KINDS)
    widths = DIMENSIONS, DIMENSIONS, len(_LAGS)
    means, squares, cosines, repeats = np.split(
        features[:, :-1], np.cumsum(widths), axis=1
    )
    for text_idx, rows in enumerate(
        RaggedArray(_word_row_indices(words), words.offsets)
    ):
        for start in range(0, len(rows), _WORDS_PER_STEP):
            window = vectors.take(
                rows[start : start + _WORDS_PER_STEP + max(_LAGS)], axis=0
            )
            chunk = window[:_WORDS_PER_STEP]
            means[text_idx] += chunk.sum(axis=0)
            squares[text_idx] += np.einsum("wd,wd->d", chunk, chunk)
            for lag_idx, lag in enumerate(_LAGS):
                shifted = window[lag : lag + _WORDS_PER_STEP]
                similarities = np.einsum("wd,wd->w", chunk[: len(shifted)], shifted)
                cosines[text_idx, lag_idx] += similarities.sum()
                repeats[text_idx, lag_idx] += np.count_nonzero(
                    similarities > _SAME_WORD_COSINE
                )
    features /= np.maximum(words.lengths, 1)[:, None]
    squares[:] = np.sqrt(np.maximum(squares - means**2, 0))
    features[:, -1] = np.log1p(words.lengths)
    return features


def _word_row_indices(words: RaggedArray) -> np.ndarray:
    return (words.values % np.uint64(WORD_ROWS)).astype(np.int64)


def _compute_context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    sums = np.zeros(WORD_ROWS * DIMENSIONS, np.int64)
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            _add_contexts(sums, hash_words(RaggedArray.from_arrow(texts), _BYTE_KINDS))
    for stripe, stripe_sums in enumerate(sums.reshape(_N_STRIPES, -1)):
        if stripe_sums.any():
            yield [stripe], [stripe_sums.tobytes()]


def _add_contexts(sums: np.ndarray, words: RaggedArray) -> None:
    row_starts = _word_row_indices(words) * DIMENSIONS
    text_indices = np.repeat(np.arange(len(words)), words.lengths)
    # Each byte of a second hash gives the position of one entry in the word's index vector.
    hash_bytes = mix(words.values).view(np.uint8).reshape(-1, 8).T
    for offset in _CONTEXT_OFFSETS:
        left = slice(None, -abs(offset))
        right = slice(abs(offset), None)
        target, context = (left, right) if offset > 0 else (right, left)
        same_text_mask = (text_indices[left] == text_indices[right]).astype(np.int64)
        for sign, positions in zip(_INDEX_SIGNS, hash_bytes, strict=False):
            rotated = (positions[context] + np.uint8(offset % DIMENSIONS)) % np.uint8(
                DIMENSIONS
            )
            np.add.at(sums, row_starts[target] + rotated, sign * same_text_mask)


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        partial_sums = RaggedArray.from_arrow(batch["sums"])
        for stripe, partial_sum in zip(
            batch["stripe"].to_pylist(), partial_sums, strict=True
        ):
            totals[stripe] = totals.get(stripe, 0) + partial_sum.view(np.int64)
    for stripe, total in totals.items():
        yield [stripe], [total.tobytes()]
