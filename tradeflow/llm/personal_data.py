"""Detect and mask personal data (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. Kinds with a distinctive format pass the default
threshold in any context. Kinds that resemble ordinary numbers need a supporting context word.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from tradeflow.functions.expressions import let
from tradeflow.llm.batches import with_computed_columns
from tradeflow.llm.rows import sanitize_text, unique_column_name

MIN_SCORE = 0.5

# Size of the context window on each side of a span.
CONTEXT_CHARACTERS = 40
SUPPORT_BONUS, DOUBT_PENALTY = 0.3, 0.2

# Context words suggesting that a number is not a personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order placeholder serial sku version".split()
)

# Every supported kind of PII contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@:]"

_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile("[0-9]")

# Luhn lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII match at code point offsets ``[start, end)``, with a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """Detection rules for one kind of PII.

    ``hint`` is a cheap prefilter pattern; texts that do not match it are skipped. ``may_overrun``
    marks a pattern that can consume trailing words as extra groups of the number.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting_words: str
    may_overrun: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation, scored by context."""
        if not regex.search(self.hint, text):
            return
        for match in regex.finditer(self.pattern, text):
            if valid_match := self._confirmed_part(match[0]):
                start = match.start()
                end = match.start() + len(valid_match)
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                context = set(_WORD.findall(f"{before} {after}".lower()))
                bonus = SUPPORT_BONUS * bool(
                    context.intersection(self.supporting_words.split())
                )
                penalty = DOUBT_PENALTY * bool(context & _NEGATIVE_CONTEXT_WORDS)
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(self.score + bonus - penalty, 1.0), 2),
                )

    def _confirmed_part(self, match: str) -> str:
        """Return the match with any extra trailing groups trimmed, or "" if validation fails."""
        while match and not self.confirms(match):
            match = match.rpartition(" ")[0] if self.may_overrun else ""
        return match


def is_card_number(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    checksum = sum(digits[::2]) + sum(_LUHN_DOUBLED[digit] for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def is_iban(match: str) -> bool:
    """Return whether the match has 15 to 34 non-space characters and passes ISO 13616 mod-97."""
    compact = match.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ipv4(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_ipv6(match: str) -> bool:
    try:
        return ipaddress.IPv6Address(match) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_HOST_CONTEXT_WORDS = "address client host ip ipv login server"

# The lookbehinds stop a failed match from being retried within a long run, where it would fail too.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        confirms=bool,
        score=0.8,
        supporting_words="contact correo courriel email kontakt mail mailto write",
    ),
    Recognizer(
        kind="ip",
        hint=r"[0-9]\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=_is_ipv4,
        score=0.7,
        supporting_words=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="card",
        hint="[0-9]",
        pattern=r"[0-9]++(?:[\x20-][0-9]++)*",
        confirms=is_card_number,
        score=0.7,
        supporting_words="amex card carte credit debit karte mastercard payment tarjeta visa",
    ),
    Recognizer(
        kind="phone",
        hint=r"\+",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirms=_is_phone_number,
        score=0.7,
        supporting_words=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        hint="[A-Z][0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirms=is_iban,
        score=0.8,
        supporting_words="account bank compte cuenta iban konto transfer",
        may_overrun=True,
    ),
    Recognizer(
        kind="ipv6",
        hint=":",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        confirms=_is_ipv6,
        score=0.6,
        supporting_words=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        hint="-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=_is_social_security_number,
        score=0.4,
        supporting_words="security social ssn taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        hint="[0-9]",
        pattern=r"(?<![\w(+.-]|[0-9)] )\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}(?!\w)",
        confirms=_is_phone_number,
        score=0.3,
        supporting_words=_PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
) -> DataFrame:
    """Add a ``personal_data`` array of ``kind, start, end, score`` structs.

    Spans are ordered by start, then kind, and spans of different kinds may overlap. No shuffle is
    required. Null or empty text has no spans, and long texts are not truncated. Each row is
    processed independently, including duplicates. An existing ``personal_data`` column is
    overwritten; other columns are preserved.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [[find_spans(text, min_score) for text in texts.to_pylist()]]

    schema = (
        "personal_data array<struct<kind: string, start: int, end: int, score: double>>"
    )
    return with_computed_columns(docs, _prefilter_text(text_column), scan_batch, schema)


def mask_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's tag. Texts without spans (including
    nulls) and all other columns are unchanged.
    """

    def mask_batch(texts: pa.Array) -> list[list]:
        results = ((text, find_spans(text, min_score)) for text in texts.to_pylist())
        return [
            [_mask_spans(text, spans) if spans else None for text, spans in results]
        ]

    tmp_column = unique_column_name(docs, "masked")
    masked = with_computed_columns(
        docs, _prefilter_text(text_column), mask_batch, f"{tmp_column} string"
    )
    return masked.withColumn(text_column, coalesce(tmp_column, text_column)).drop(
        tmp_column
    )


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the spans in ``text`` that score at least ``min_score``."""
    spans = (
        span for recognizer in RECOGNIZERS if text for span in recognizer.find(text)
    )
    return sorted(
        (span for span in spans if span.score >= min_score), key=lambda span: span.start
    )


def _prefilter_text(text_column: str) -> Column:
    """Replace text that cannot match with an empty string to avoid serializing it to Python."""
    return let(
        sanitize_text(text_column),
        lambda text: when(text.rlike(_PREFILTER_PATTERN), text).otherwise(""),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
