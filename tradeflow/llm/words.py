"""Vectorised word splitting for a batch of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tradeflow.llm.arrays import RaggedArray, mix, lengths_to_offsets, concat_ranges

# Byte class for delimiters, which are not part of any word.
BLANK = 0

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_words(texts: RaggedArray, class_table: bytes) -> RaggedArray:
    """Return a 64-bit hash for each word of each text.

    ``class_table`` maps each byte value to a class. A word is a run of one non-``BLANK`` class.
    """
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(class_table), np.uint8
    )
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != BLANK
    starts = boundaries[:-1][is_word]
    stops = boundaries[1:][is_word]
    return RaggedArray(
        _hash_spans(texts.values, starts, stops), np.searchsorted(starts, texts.offsets)
    )


def encode_by_word(
    texts: RaggedArray,
    is_boundary: np.ndarray,
    encode: Callable[[list[bytes]], RaggedArray],
) -> RaggedArray:
    """Encode texts by passing each distinct word to ``encode`` once.

    ``is_boundary`` marks the byte offsets where words start or end, including text boundaries.
    """
    boundaries = np.flatnonzero(is_boundary)
    words = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
    encodings = encode(words.dictionary.to_numpy(zero_copy_only=False).tolist())
    return encodings.take(words.indices.to_numpy()).joined(
        np.searchsorted(boundaries, texts.offsets)
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each 8-byte chunk with its distance from the end of its span, then sum per span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_chunks = (stops - starts + 7) // 8
    positions = np.repeat(starts, n_chunks) + 8 * concat_ranges(
        np.zeros_like(starts), n_chunks
    )
    remaining = np.repeat(stops, n_chunks) - positions
    chunks = uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    hashes = mix(mix(chunks) + remaining.view(np.uint64))
    return np.add.reduceat(hashes, lengths_to_offsets(n_chunks)[:-1])
