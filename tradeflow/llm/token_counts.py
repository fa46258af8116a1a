"""Exact token counts from a finite-state transducer, without materializing the tokens.

The transducer reads bytes tagged with an end-of-word flag. Its state is the pending bytes of the
current word, whose tokenization a later byte could still change, and each transition outputs the
number of tokens it finalizes. Texts are split into fixed-size chunks regardless of word
boundaries. Each chunk becomes a map from entry states to an exit state and a count, and a prefix
scan composes the maps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeflow.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tradeflow.llm.batches import with_computed_columns
from tradeflow.llm.byte_bpe import NO_TOKEN, SINGLE_BYTES, ByteBpe, load_tokenizer
from tradeflow.llm.rows import sanitize_text

CHUNK_BYTES = 128

# Number of chunks per prefix scan. They are processed in lockstep, one byte at a time.
CHUNKS_PER_SCAN = 4096

# Transitions are compiled lazily. The cache is reset once it exceeds this size.
MAX_TRANSITIONS = 600_000

START = 0

# A symbol is a plain byte, a byte that ends a word, or a skipped byte inside a special token.
_ENDS_WORD, _SKIPPED, _SYMBOL_BITS = 256, 512, 10

# A packed transition holds its token count in this many low bits, and its target state above them.
_COUNT_BITS = 24

_SLOT_BITS = 21
_SLOT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching the tokenizers library without added tokens.

    ``tokenizer_file`` is a byte-level BPE definition on the driver. No shuffle is required. Null or
    empty text counts as 0 tokens, a special token in the text counts as 1, and long texts are not
    truncated. Duplicate rows are each counted. Existing ``n_bytes`` and ``n_tokens`` columns are
    overwritten; all other columns are preserved.
    """
    transducer_bc = docs.sparkSession.sparkContext.broadcast(
        Transducer(load_tokenizer(tokenizer_file))
    )

    def count_batch(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = RaggedArray.from_arrow(batch)
        return texts.lengths, count_slice_tokens(transducer_bc.value, texts)

    return with_computed_columns(
        docs, sanitize_text(text_column), count_batch, "n_bytes long, n_tokens long"
    )


class Transducer:
    """A deterministic token-counting transducer, compiled lazily from a tokenizer."""

    def __init__(self, model: ByteBpe) -> None:
        self.model = model
        self._forget()

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exit state and token count of each symbol range, given its entry state."""
        lengths = stops - starts
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        states = states[longest_first]
        counts = np.zeros_like(states)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for step, n in enumerate(active_counts):
            transitions = self._take(
                states[:n] << _SYMBOL_BITS | symbols[step:].take(starts[:n])
            )
            states[:n] = transitions >> _COUNT_BITS
            counts[:n] += transitions & (1 << _COUNT_BITS) - 1
        original_order = np.argsort(longest_first)
        return states[original_order], counts[original_order]

    def make_room(self, state: int) -> int:
        """Reset the cache if it is over its limit, preserving ``state``; return its current id."""
        state_data = self._states[state]
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        return self._number(*state_data)

    def _forget(self) -> None:
        self._states: list[tuple[bytes, tuple[int, ...]]] = [(b"", (NO_TOKEN,))]
        self._numbers = {b"": START}
        self._transitions: dict[int, int] = {}
        self._slots: np.ndarray | None = None

    def _take(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions through a direct-mapped cache."""
        if self._slots is None:
            self._slots = np.full((1 << _SLOT_BITS, 2), -1, np.int64)
        slots = (
            keys.view(np.uint64) * _SLOT_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
        ).view("i8")
        cached_keys, transitions = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            transitions[misses] = [
                self._transition(key) for key in keys[misses].tolist()
            ]
            self._slots[slots[misses]] = np.column_stack(
                [keys[misses], transitions[misses]]
            )
        return transitions

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            target, count = self._compile(*divmod(key, 1 << _SYMBOL_BITS))
            self._transitions[key] = target << _COUNT_BITS | count
        return self._transitions[key]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Compute a transition's target state and the number of tokens it finalizes.

        For any continuation, the word's encoding extends the encoding of a prefix that a partial
        token can follow. Tokens common to the encodings of all such prefixes are final.
        """
        if symbol == _SKIPPED:
            return state, 0
        model, (pending, last_tokens) = self.model, self._states[state]
        pending += SINGLE_BYTES[symbol % _ENDS_WORD]
        tail, token = model.extend(pending, last_tokens)
        last_tokens += (token,)
        boundaries = {len(pending)}
        if symbol < _ENDS_WORD:
            tail_offsets = range(len(pending) - len(tail), len(pending))
            boundaries.update(
                i for i in tail_offsets if pending[i:] in model.unfinished
            )
        while len(boundaries) > 1:
            boundaries.remove(rightmost := max(boundaries))
            boundaries.add(rightmost - model.sizes[last_tokens[rightmost]])
        prefix_end = position = boundaries.pop()
        count = 0
        while position:
            position = position - model.sizes[last_tokens[position]]
            count = count + 1
        return (
            self._number(
                pending[prefix_end:], (NO_TOKEN, *last_tokens[prefix_end + 1 :])
            ),
            count,
        )

    def _number(self, pending: bytes, last_tokens: tuple[int, ...]) -> int:
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states)
            self._states.append((pending, last_tokens))
        return self._numbers[pending]


def count_slice_tokens(transducer: Transducer, texts: RaggedArray) -> np.ndarray:
    """Return the number of tokens in each text."""
    symbols = _texts_to_symbols(transducer.model, texts)
    n_chunks = -(-texts.lengths // CHUNK_BYTES)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    starts = np.repeat(texts.offsets[:-1], n_chunks) + CHUNK_BYTES * chunk_idx
    stops = np.append(starts[1:], len(symbols))
    word_stops = np.flatnonzero(symbols & _ENDS_WORD) + 1
    sync_points = np.minimum(
        word_stops[np.searchsorted(word_stops, starts, "right")], stops
    )

    totals = np.zeros(len(starts) + 1, np.int64)
    state = START
    for batch_start in range(0, len(starts), CHUNKS_PER_SCAN):
        batch = slice(batch_start, batch_start + CHUNKS_PER_SCAN)
        chunk_bounds = starts[batch], sync_points[batch], stops[batch]
        state_maps = _build_state_maps(
            transducer, symbols, *chunk_bounds, transducer.make_room(state)
        )
        counts, state = compose_state_maps(*state_maps)
        totals[1:][batch] = totals[batch_start] + counts
    return np.diff(totals[lengths_to_offsets(n_chunks)])


def compose_state_maps(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, int]:
    """Compose the state maps of consecutive chunks with a Hillis-Steele prefix scan.

    Chunk ``c`` maps entry state ``entries[c, j]`` to exit state ``exits[c, j]`` and ``counts[c, j]``
    tokens. Returns the running total per chunk and the final state, starting from ``entries[0, 0]``.
    """
    successors = np.empty_like(exits)
    for column, states in enumerate(exits[:-1].T):
        successors[:-1, column] = (entries[1:] == states[:, None]).argmax(axis=1)
    successors[-1] = exits[-1]
    counts, stride = counts.copy(), 1
    while stride < len(counts):
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], successors[:-stride], axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], successors[:-stride], axis=1
        )
        stride *= 2
    return counts[:, 0], int(successors[-1, 0])


def _texts_to_symbols(model: ByteBpe, texts: RaggedArray) -> np.ndarray:
    is_boundary, special_spans = model.split(texts)
    symbols = texts.values + is_boundary[1:] * np.uint16(_ENDS_WORD)
    # Skip all but the last byte of a special token, leaving a one-byte word that counts as 1.
    for start, stop in special_spans:
        symbols[start : stop - 1] = _SKIPPED
    return symbols


def _build_state_maps(
    transducer: Transducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    sync_points: np.ndarray,
    stops: np.ndarray,
    initial_state: int,
) -> np.ndarray:
    """Return each chunk's possible entry states with their exit states and token counts.

    All states converge to ``START`` at a chunk's sync point, the end of its first word, so the
    suffix after it is evaluated only once. The prefix is evaluated from ``START`` and then from
    each exit state of the previous chunk, until no new states appear.
    """
    entries = np.full(len(starts), START, np.int64)
    suffix_exits, suffix_counts = transducer.run(symbols, sync_points, stops, entries)

    def run_chunks(chunk_idx: np.ndarray, states: np.ndarray) -> np.ndarray:
        exits, counts = transducer.run(
            symbols, starts[chunk_idx], sync_points[chunk_idx], states
        )
        exits = np.where(
            sync_points[chunk_idx] < stops[chunk_idx], suffix_exits[chunk_idx], exits
        )
        return np.stack([states, exits, counts + suffix_counts[chunk_idx]])

    entries[0] = initial_state
    state_maps = run_chunks(np.arange(len(starts)), entries)[:, :, None]
    while True:
        previous_exits = state_maps[1, :-1, -1]
        unmapped = np.flatnonzero(
            (state_maps[0, 1:] != previous_exits[:, None]).all(axis=1)
        )
        if not len(unmapped):
            return state_maps
        state_maps = np.concatenate([state_maps, state_maps[:, :, -1:]], axis=2)
        state_maps[:, unmapped + 1, -1] = run_chunks(
            unmapped + 1, previous_exits[unmapped]
        )
