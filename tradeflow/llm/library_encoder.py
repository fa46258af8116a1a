"""Encoder backed by the tokenizers library that tokenizes each distinct word only once."""

from __future__ import annotations

import os
import string
from array import array
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer

from tradeflow.llm.arrays import RaggedArray
from tradeflow.llm.words import WHITE_SPACE, encode_by_word

# Per-worker cache limits. The first short words seen are cached, which covers the frequent ones.
MAX_REMEMBERED_WORDS = 340_000
MAX_REMEMBERED_BYTES = 32

_WORDS_PER_CALL = 64
_PROBE_TEXT = "It's 1,024.5 km,  I said...\n\nÉté à l'eau. \t x  y!? " + "the".join(
    string.punctuation
)

_VISIBLE_ASCII = bytes(range(ord("!"), ord("~") + 1))

# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_VISIBLE_UTF8_LEAD_BYTES = bytes(range(0xC3, 0xE0))


class LibraryEncoder:
    """Encodes texts using a tokenizer file, without adding special tokens, truncating or padding.

    With ``by_word``, texts are split where whitespace follows a visible character and where ASCII
    punctuation follows an ASCII letter. This is exact for any tokenizer whose pre-tokenizer also
    splits there, as common byte-level ones do. ``check`` uses a probe text to reject the others.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = True) -> None:
        self._definition = tokenizer_json
        self._by_word = by_word
        self._remembered: dict[bytes, bytes] = {}

    def check(self) -> None:
        """Raise ``ValueError`` if splitting the probe text into words changes its encoding."""
        probe = " ".join([_PROBE_TEXT, *self._added_tokens])
        ids_by_word = self.encode(RaggedArray.from_bytes([probe.encode()])).values
        if [ids_by_word.tobytes()] != self._encode_each([probe]):
            raise ValueError("this tokenizer looks across words; pass by_word=False")

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the uint32 token ids of each text."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self._by_word:
            is_boundary[2:-1] = self._safe_cuts(texts.values.tobytes())
        is_boundary[texts.offsets] = True
        return encode_by_word(texts, is_boundary, self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark runs a task on every core, so the library's own threads would only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _safe_cuts(self, data: bytes) -> np.ndarray:
        """Return a mask over ``data[2:]`` of the bytes that follow a guaranteed word boundary."""

        def byte_mask(byte_set: bytes) -> np.ndarray:
            return np.frombuffer(
                data.translate(bytes(n in byte_set for n in range(256))), bool
            )

        punctuation = "".join(
            set(string.punctuation).difference(*self._added_tokens)
        ).encode()
        after_letter = byte_mask(string.ascii_letters.encode())[1:-1]
        after_visible = (
            byte_mask(_VISIBLE_ASCII)[1:-1] | byte_mask(_VISIBLE_UTF8_LEAD_BYTES)[:-2]
        )
        return (
            after_visible & byte_mask(WHITE_SPACE)[2:]
            | after_letter & byte_mask(punctuation)[2:]
        )

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        encoded = list(map(self._remembered.get, words))
        uncached = {
            idx: words[idx].decode() for idx, ids in enumerate(encoded) if ids is None
        }
        alpha_idx = [
            idx
            for idx, word in uncached.items()
            if word[0] == " " and word[1:].isalpha()
        ]
        other_idx = list(uncached.keys() - alpha_idx)
        for indices, encode in (
            (alpha_idx, self._encode_together),
            (other_idx, self._encode_each),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch = indices[start : start + _WORDS_PER_CALL]
                for idx, ids in zip(
                    batch, encode([uncached[i] for i in batch]), strict=True
                ):
                    encoded[idx] = ids
        for idx in list(uncached)[: MAX_REMEMBERED_WORDS - len(self._remembered)]:
            if len(words[idx]) <= MAX_REMEMBERED_BYTES:
                self._remembered[words[idx]] = encoded[idx]
        return RaggedArray.from_bytes(encoded, np.uint32)

    def _encode_each(self, words: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Normalise and pre-tokenize alphabetic words in one call if each maps to one piece."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not self._by_word or pre_tokenizer is None:
            return self._encode_each(words)
        joined = "".join(words)
        normalized = joined if normalizer is None else normalizer.normalize_str(joined)
        pieces = [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        has_added_token = any(
            added in joined or added in normalized for added in self._added_tokens
        )
        if has_added_token or len(pieces) != len(words):
            return self._encode_each(words)
        encodings = map(self._tokenizer.model.tokenize, pieces)
        return [
            array("I", [token.id for token in tokens]).tobytes() for tokens in encodings
        ]
