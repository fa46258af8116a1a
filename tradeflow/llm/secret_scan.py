"""Detect credentials using known patterns and a randomness score.

Two first-order character Markov models are trained on labelled samples: one on random strings and
one on ordinary words and identifiers. A string is flagged if its log-likelihood ratio favours the
random model. Training and scanning use only built-in Spark functions.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    sha1,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tradeflow.functions.expressions import let
from tradeflow.llm.rows import bounded_sample, sanitize_text
from tradeflow.llm.spans import matches_with_positions, running

# Secret kinds detected by regex alone, and the kind detected by the Markov models.
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEXADECIMAL = "[0-9a-f]{16,}"

# Character classes used in keys and identifiers, and a pattern for runs long enough to be a key.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_",
    "-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = f"(?<!{_CHARACTER_PATTERN}){_CHARACTER_PATTERN}{{16,}}"

# Interpolation weight of the character-class transition probability. This smoothing keeps bigrams
# from languages missing in the training samples from being scored as random.
_CLASS_SHARE = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Per-bigram log probability ratios between the random and ordinary Markov models."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of ``token`` being random versus ordinary."""
        lookup = lit(np.array(self.log_ratios))
        return aggregate(
            _transitions(token), lit(0.0), lambda acc, idx: acc + lookup[idx]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Count the character transitions of all rows of ``sample string, is_random boolean``.

    Rows with a null are ignored. A label without samples gets a model in which all characters are
    equally likely. Only the counts leave the cluster, at most two for each pair of characters.
    """
    bigrams = samples.select(
        "is_random", explode(_transitions(col("sample"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, n in (
        bigrams.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][
            tuple(_ALPHABET[idx] for idx in divmod(bigram, len(_ALPHABET)))
        ] = n
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in probs)
    )


def generate_training_samples(
    docs: DataFrame,
    max_documents: int = 1000,
    max_phrases: int = 20_000,
    text_column: str = "text",
) -> DataFrame:
    """Generate synthetic training samples for a corpus with no labelled secrets.

    Up to ``max_phrases`` three-word phrases are sampled from up to ``max_documents`` texts. Each
    produces an ordinary sample (the phrase in one identifier format) and a random sample (its hash
    in one key format).
    """
    texts = bounded_sample(
        docs.select(sanitize_text(text_column).alias("text")), max_documents, "text"
    )
    word = "[A-Za-z]{1,24}"
    trigrams = regexp_extract_all("text", lit(f"(?<![A-Za-z]){word} {word} {word}"), 0)
    phrases = texts.select(explode(trigrams).alias("phrase")).distinct()
    phrases = phrases.orderBy(xxhash64("phrase"), "phrase").limit(max_phrases)

    lower = F.lower("phrase")
    number = pmod(xxhash64("phrase"), lit(2100))
    identifiers = [
        translate(lower, " ", separator) for separator in ("", "_", "-", "/")
    ] + [
        translate(initcap(lower), " ", ""),
        translate(upper(lower), " ", ""),
        translate(upper(lower), " ", "_"),
        translate(concat(initcap(lower), number), " ", ""),
        translate(concat_ws(" ", lower, number), " ", "_"),
        translate(concat_ws(" ", number, lower), " ", "-"),
    ]
    hex_digest = sha1("phrase")
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/", "")
    keys = [hex_digest, base64, translate(base64, "+/", "-_"), F.lower(alphanumeric)]
    keys += [upper(hex_digest), upper(alphanumeric)]

    def make_sample(variants: list[Column], is_random: bool) -> Column:
        sample = array(*variants)[pmod(F.hash("phrase"), lit(len(variants)))]
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    return phrases.select(
        inline(array(make_sample(identifiers, False), make_sample(keys, True)))
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 10.0,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of ``kind, start, end, log_ratio`` structs.

    ``assign`` is a value of 12 or more characters assigned to a name such as ``password``,
    ``access`` is a cloud access key id, and ``hex`` is a run of 16 or more hex digits. These are
    reported regardless of log ratio and may overlap. ``random`` is any other run of 16 or more key
    characters with a log ratio of at least ``min_log_ratio``.

    Spans are ordered by start, then kind. No shuffle is required. Null or empty text has no spans,
    and long texts are not truncated. Each row is processed independently. An existing ``secrets``
    column is overwritten; other columns are preserved.
    """

    def is_long_assignment(match: Column) -> Column:
        return (
            length(regexp_extract(match["match"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def score_matches(matches: Column, rank: Column) -> Column:
        def to_span(match: Column) -> Column:
            start, end = (match[name].alias(name) for name in ("start", "end"))
            log_ratio = model.log_likelihood_ratio(match["match"]).alias("log_ratio")
            return struct(start, rank.alias("rank"), end, log_ratio)

        return transform(matches, to_span)

    def scan_text(text: Column) -> Column:
        matches_by_kind = array(
            F.filter(
                matches_with_positions(text, _ASSIGNMENT_PATTERN), is_long_assignment
            ),
            *(
                matches_with_positions(text, p)
                for p in (_ACCESS_KEY, _HEXADECIMAL, _CANDIDATE_PATTERN)
            ),
        )
        spans = flatten(transform(matches_by_kind, score_matches))
        flagged = F.filter(
            spans, lambda s: _is_pattern_span(s) | (s["log_ratio"] >= min_log_ratio)
        )
        return transform(let(sort_array(flagged), _drop_covered_spans), _with_kind_name)

    return docs.withColumn("secrets", let(sanitize_text(text_column), scan_text))


def _is_pattern_span(span: Column) -> Column:
    return span["rank"] < len(PATTERN_KINDS)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop ``random`` spans contained in an earlier span. ``spans`` must be sorted."""

    def filter_spans(running_max_ends: Column) -> Column:
        def should_keep(span: Column, idx: Column) -> Column:
            prev_max_end = coalesce(get(running_max_ends, idx - 1), lit(0))
            return _is_pattern_span(span) | (span["end"] > prev_max_end)

        return F.filter(spans, should_keep)

    ends = transform(spans, lambda span: span["end"])
    return let(running(ends, greatest), filter_spans)


def _with_kind_name(span: Column) -> Column:
    kind = lit([*PATTERN_KINDS, RANDOM_KIND])[span["rank"]].alias("kind")
    return struct(
        kind, *(span[name].alias(name) for name in ("start", "end", "log_ratio"))
    )


def _transitions(token: Column) -> Column:
    """Return the id of each bigram in ``token`` whose characters are both in the alphabet."""

    def encode_character(character: Column) -> Column:
        return position(character, lit(_ALPHABET)) - 1

    def to_bigram_ids(char_ids: Column) -> Column:
        def encode_bigram(first: Column, idx: Column) -> Column:
            second = get(char_ids, idx + 1)
            return when((first >= 0) & (second >= 0), first * len(_ALPHABET) + second)

        return F.filter(
            transform(char_ids, encode_bigram), lambda bigram: bigram.isNotNull()
        )

    return let(transform(split(token, ""), encode_character), to_bigram_ids)


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return P(second | first) for every bigram, smoothed with character-class probabilities."""
    char_class = {
        character: members for members in _CHARACTER_CLASSES for character in members
    }
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (first, second), n in counts.items():
        char_totals[first] += n
        class_totals[char_class[first]] += n
        class_counts[char_class[first], char_class[second]] += n

    def estimate_probability(first: str, second: str) -> float:
        source = char_class[first]
        target = char_class[second]
        # Spread about 1% of the mass uniformly so that no transition has zero probability.
        pseudocount = 1 + class_totals[source] / 100
        count_per_char = class_counts[source, target] / len(target) + pseudocount / len(
            _ALPHABET
        )
        class_prob = count_per_char / (class_totals[source] + pseudocount)
        bigram_prob = (counts[first, second] + class_prob * len(_ALPHABET)) / (
            char_totals[first] + len(_ALPHABET)
        )
        return _CLASS_SHARE * class_prob + (1 - _CLASS_SHARE) * bigram_prob

    return [
        estimate_probability(first, second)
        for first, second in product(_ALPHABET, repeat=2)
    ]
