"""Simple-8b encoding of token ids (Anh and Moffat, 2010), vectorised over blocks.

The top four bits of a 64-bit word select how many equal-width codes its other 60 bits hold. A code
is the id plus one. Code 0 is an escape: it marks an outlier id that would increase the bit width
of the whole word and is stored in a second Simple-8b stream instead. Every block starts on a word
boundary in both streams, so any block can be decoded independently given its word offsets.
"""

from __future__ import annotations

import numpy as np

from tradeflow.llm.arrays import RaggedArray, lengths_to_offsets

# For each selector, the number of codes in a word and their width in bits.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_IDS = 1024
FIRST_ESCAPED_ID = (1 << 15) - 1

_PAYLOAD_BITS = np.uint64(60)
_COUNTS = np.array(COUNTS)

# Maps the number of codes left in a block to the first selector that packs at most that many.
_SELECTOR_FOR_REMAINDER = np.searchsorted(-_COUNTS, -np.arange(COUNTS[0] + 1)).astype(
    np.uint8
)


def encode(ids: np.ndarray) -> tuple[RaggedArray, RaggedArray]:
    """Encode unsigned 32-bit ids and return the code words and escape words of each block."""
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escape_idx = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    codes = ids.astype(np.uint16) + np.uint16(1)
    codes[escape_idx] = 0
    escapes = RaggedArray(
        ids[escape_idx] - FIRST_ESCAPED_ID, np.searchsorted(escape_idx, block_offsets)
    )
    return pack(RaggedArray(codes, block_offsets)), pack(escapes)


def decode(code_words: np.ndarray, escape_words: np.ndarray) -> np.ndarray:
    """Decode the ids of one or more consecutive blocks from their code and escape streams."""
    codes = unpack(code_words)
    codes[codes == 0] = unpack(escape_words) + np.uint32(FIRST_ESCAPED_ID + 1)
    return codes - np.uint32(1)


def pack(blocks: RaggedArray) -> RaggedArray:
    """Bit-pack each block of codes, greedily fitting as many codes as possible in each word."""
    codes = blocks.values
    selectors = _densest_selectors(blocks.values)
    is_word_start = np.zeros(len(codes), bool)
    cursors = blocks.offsets[:-1]
    ends = blocks.offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        chosen = np.maximum(
            selectors[cursors],
            _SELECTOR_FOR_REMAINDER.take(ends - cursors, mode="clip"),
        )
        selectors[cursors], is_word_start[cursors] = chosen, True
        cursors = cursors + _COUNTS[chosen]

    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = np.empty(len(word_starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        starts = word_starts[word_idx]
        packed = np.full(len(word_idx), selector, np.uint64) << _PAYLOAD_BITS
        for slot in range(COUNTS[selector]):
            packed |= codes[slot:].take(starts) << np.uint64(slot * WIDTHS[selector])
        words[word_idx] = packed
    return RaggedArray(words, np.searchsorted(word_starts, blocks.offsets))


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into 32-bit codes, one selector and slot at a time."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(_COUNTS[selectors])
    codes = np.empty(offsets[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        starts = offsets[word_idx]
        packed = words[word_idx]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            codes[slot:][starts] = packed & np.uint64((1 << width) - 1)
            packed >>= np.uint64(width)
    return codes


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes into a word starting at each position."""
    selectors = np.full(len(codes), len(COUNTS) - 1, np.uint8)
    window_max = codes
    for selector in reversed(range(len(COUNTS) - 1)):
        shift = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-shift], window_max[shift:])
        fits = window_max < 1 << WIDTHS[selector]
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
