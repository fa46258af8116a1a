"""Compile a byte-level BPE tokenizer file into lookup tables for incremental encoding.

The trie encoder and the counting transducer rely on two properties of BPE. First, a token sequence
is the encoding of its bytes if and only if every adjacent pair is *compatible*, meaning that it is
unchanged when re-encoded in isolation. Second, a word's encoding is therefore determined by the
*last token* of each of its prefixes: the unique token ending at that position that is compatible
with the last token of the prefix preceding it.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Sequence
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

from tradeflow.llm.arrays import RaggedArray

# Sentinel for the last token of the empty prefix.
NO_TOKEN = -1

SINGLE_BYTES = tuple(bytes([value]) for value in range(256))

# Bytes that map to their own code point in tokenizer files. The rest map to 256 and above.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Suffixes that the byte-level pre-tokenizer keeps attached to a leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_MAX_CACHED_PAIRS = 500_000


def load_tokenizer(tokenizer_file: str) -> ByteBpe:
    """Load and compile a tokenizer file. The result's size depends only on the vocabulary."""
    return _compile(Path(tokenizer_file).read_text("utf-8"))


@lru_cache(maxsize=1)
def _compile(definition: str) -> ByteBpe:
    return ByteBpe(json.loads(definition))


class ByteBpe:
    """A byte-level BPE model with tokens indexed by rank: the 256 bytes, then the merges in order.

    Raises ``ValueError`` for unsupported normalisation, pre-tokenization or merge settings.
    """

    def __init__(self, definition: dict) -> None:
        _validate_byte_level_bpe(definition)
        non_printable = [value for value in range(256) if value not in _PRINTABLE]
        byte_decoder = {256 + index: value for index, value in enumerate(non_printable)}

        def to_bytes(token_text: str) -> bytes:
            return token_text.translate(byte_decoder).encode("latin-1")

        model = definition["model"]
        added = {token["content"]: token["id"] for token in definition["added_tokens"]}
        vocab = {
            to_bytes(text): n for text, n in model["vocab"].items() if text not in added
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        subwords = self._number_tokens([tuple(map(to_bytes, pair)) for pair in merges])

        self.ids = np.array(
            [vocab[subword] for subword in subwords] + [*added.values()], "<i4"
        )
        self.sizes = [len(subword) for subword in subwords]
        self.specials = {
            text.encode(): token for token, text in enumerate(added, len(subwords))
        }
        self.unfinished = {
            subword[:size] for subword in subwords for size in range(len(subword))
        }
        by_id = {n: text for text, n in vocab.items()} | {
            n: s.encode() for s, n in added.items()
        }
        self.bytes_by_id = RaggedArray.from_bytes(
            [by_id.get(n, b"") for n in range(max(by_id) + 1)]
        )

        ranks = {subword: token for token, subword in enumerate(subwords)}
        self._tokens_ending = {
            suffix: tuple(
                ranks[suffix[n:]] for n in range(len(suffix)) if suffix[n:] in ranks
            )
            for suffix in self.unfinished.union(subwords)
        }
        self._verdicts: dict[int, bool] = {}
        self._kinds = _classify_code_points()

    def extend(self, suffix: bytes, last_tokens: Sequence[int]) -> tuple[bytes, int]:
        """Find the last token of a prefix, given the last tokens of all shorter prefixes.

        ``suffix`` must hold enough trailing bytes of the prefix to cover any token ending at or
        after this position. Returns the shortest such suffix, for use with the next byte, and the
        token.
        """
        while suffix not in self._tokens_ending:
            suffix = suffix[1:]
        for token in self._tokens_ending[suffix]:
            prev_token = last_tokens[-self.sizes[token]]
            is_compatible = self._verdicts.get(prev_token << 32 | token)
            if is_compatible is None:
                if len(self._verdicts) >= _MAX_CACHED_PAIRS:
                    self._verdicts.clear()
                is_compatible = prev_token == NO_TOKEN or self._stay_apart(
                    prev_token, token
                )
                self._verdicts[prev_token << 32 | token] = is_compatible
            if is_compatible:
                return suffix, token
        raise ValueError(
            f"the last tokens do not belong to a prefix that ends in {suffix!r}"
        )

    def split(self, texts: RaggedArray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Pre-tokenize texts, returning a byte-level word boundary mask and special token spans.

        A word is a special token, a contraction, a run of letters, numbers or other symbols with an
        optional leading space, or a whitespace run (minus its last character if a word follows).
        """
        data = texts.values
        special_spans = self._special_spans(texts)
        is_segment_boundary = np.zeros(len(data) + 1, bool)
        is_segment_boundary[texts.offsets] = True
        is_segment_boundary[np.array(special_spans, np.int64)] = True

        categories = self._byte_kinds(data)
        is_word_boundary = is_segment_boundary.copy()
        is_word_boundary[1:-1] |= (categories[1:] != categories[:-1]) & (
            data[:-1] != ord(" ")
        )
        is_space = categories == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_segment_boundary[1:-1]
        )
        while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_word_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_segment_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            (
                is_word_boundary[matches + 1],
                is_word_boundary[matches + 1 + len(suffix)],
            ) = (False, True)
        for start, stop in special_spans:
            is_word_boundary[start + 1 : stop] = False
        return is_word_boundary, special_spans

    def _number_tokens(self, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
        """Rank the reachable tokens, record their merge pairs, and return their bytes."""
        ranks = {subword: token for token, subword in enumerate(SINGLE_BYTES)}
        declared = set(ranks)
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            if left not in declared or right not in declared:
                raise ValueError(
                    "a merge must come after the merges that make its parts"
                )
            declared.add(left + right)
            pair = ranks.get(left), ranks.get(right)
            if None not in pair and self._stay_apart(*pair):
                token = ranks[left + right] = len(ranks)
                self._parts[token], self._merged[pair] = pair, token
        return list(ranks)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible, i.e. no merge crosses their boundary.

        Merges at the boundary are undone in descending rank order. At each step, the two adjacent
        tokens must not have a merge that takes priority over the one just undone. When the same
        merge applies at two positions, the leftmost takes priority.
        """
        rank_limit = sys.maxsize
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < len(SINGLE_BYTES):
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _special_spans(self, texts: RaggedArray) -> list[tuple[int, int]]:
        content = texts.values.tobytes()
        present = sorted(
            (text for text in self.specials if text in content), key=len, reverse=True
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        text_spans = zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(content, *span)
        ]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the character category for each byte of UTF-8 text."""
        categories = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        categories[non_ascii] = np.repeat(
            self._kinds[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return categories


@cache
def _classify_code_points() -> np.ndarray:
    """Return the category of every code point, using the tokenizers library's Unicode version."""
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    categories = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for category, complement in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(complement), "").normalize_str(characters)
        categories[np.frombuffer(members.encode("utf-32-le"), "<u4")] = category
    return categories


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
