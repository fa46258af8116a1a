"""Tests for secret and PII detection. All credentials and addresses here are synthetic."""

import base64
import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import avg, lit, size

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, read_stored_texts
from tests.support import assert_same_rows, create_df, get_physical_plan
from tradeflow.llm import queries
from tradeflow.llm.personal_data import (
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from tradeflow.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *" \n.-+@=:\"'()_%😀é٣",
    *("token", "API_KEY", "PassWd", "ſecret=", "toKen=", "secret=", " = "),
    *("AKIA", "AKIAQ7X2M9Z4K1"),
    *(
        "abcdef01",
        "23456789",
        "0000",
        "4111 1111",
        "1.2",
        ".255",
        ".256",
        "+1",
        "a@b.c",
        "x.org",
    ),
]


def find_reference_spans(rules, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus(spark, small_release, tmp_path_factory):
    rng = random.Random(3)
    fuzz_rows = [(n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(1000, 4000)]
    rows = read_stored_texts(small_release) + fuzz_rows + EDGE_CASE_ROWS[:4]
    folder = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    return str(folder), rows


@pytest.fixture(scope="module")
def model(spark, small_release):
    docs = queries.read_table(spark, small_release, "documents")
    return train_randomness_model(generate_training_samples(docs))


@pytest.mark.parametrize(
    ("query", "rules"),
    [(queries.secret_report, SECRET_RULES), (queries.personal_data_report, PII_RULES)],
)
def test_report_matches_reference_regexes(spark, corpus, query, rules):
    folder, rows = corpus
    expected, actual = [], []
    for doc_id, text in rows:
        spans = find_reference_spans(rules, text)
        spans_csv = ",".join(":".join(map(str, span)) for span in spans)
        counts = ([span[0] for span in spans].count(kind) for kind in rules)
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_csv.encode()).hexdigest(), spans_csv)
        )
    for *row, spans_csv in query(spark, folder).collect():
        actual.append(
            (
                *row,
                ",".join(s for s in spans_csv.split(",") if s.split(":")[0] in rules),
            )
        )
    assert_same_rows(actual, expected)
    assert all(
        any(row[column] for row in expected) for column in range(1, len(rules) + 1)
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(4)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    words = "get user account balance request handler factory index window value network".split()
    phrases = [rng.sample(words, 4) for _ in range(100)]
    identifiers = [sep.join(parts) for parts in phrases for sep in ("_", "")]
    identifiers += [parts[0] + "".join(map(str.title, parts[1:])) for parts in phrases]
    rows = [(1, f"see {key} here") for key in keys] + [
        (0, name) for name in identifiers
    ]
    secrets_df = find_secrets(documents(spark, rows), model)
    detection_rates = dict(
        secrets_df.groupBy("doc_id").agg(avg(size("secrets"))).collect()
    )
    assert detection_rates[1] >= 0.95 and detection_rates[0] <= 0.01


def test_log_likelihood_ratio_is_learned_from_labelled_samples(spark):
    samples = (
        [("abababab", True)] * 50
        + [("aaaabbbb", False)] * 50
        + [(None, True), ("ab", None)]
    )
    schema = "sample string, is_random boolean"
    tokens = ("bababa", "bbbaaa", "", "é😀")
    for rows, signs in ((samples, [1, -1, 0, 0]), ([], [0, 0, 0, 0])):
        trained = train_randomness_model(create_df(spark, schema, rows))
        ratios = spark.range(1).select(
            *(trained.log_likelihood_ratio(lit(t)) for t in tokens)
        )
        assert [ratio and math.copysign(1, ratio) for ratio in ratios.first()] == signs


def test_reports_random_values_once_and_detects_plain_values_by_key_name(spark, model):
    text = "😀 token=q8Zr2LkX9vB4mW7pT1yC6nH3 password: averyplainphrase x7Gq2ZpL9wK4vR8mB3tY6cJ1"
    (spans,) = (
        find_secrets(documents(spark, [(1, text)]), model).select("secrets").first()
    )
    expected = [("assign", 2, 32), ("assign", 33, 59), ("random", 60, 84)]
    assert [span[:3] for span in spans] == expected


def test_secret_scan_handles_edge_cases_without_udfs_or_shuffles(spark, model, no_docs):
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT + " 0123456789abcdef" * 20_000),
        (2, "z" * 200_000),
    ]
    secrets_df = find_secrets(documents(spark, rows), model)
    assert not re.search(
        "Python|Pandas|ArrowEval|Exchange", get_physical_plan(secrets_df)
    )
    counts = [(doc_id, 20_000 * (doc_id == 1)) for doc_id, _ in rows]
    assert_same_rows(secrets_df.select("doc_id", size("secrets")), counts)
    assert (
        find_secrets(
            no_docs, train_randomness_model(generate_training_samples(no_docs))
        ).collect()
        == []
    )


# All numbers and addresses below are synthetic test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111", [("card", 0.7)]),
        ("my Visa card 4111-1111-1111-1111", [("card", 1.0)]),
        ("serial 4111111111111111", [("card", 0.5)]),
        ("my card 4111 1111 1111 1112", []),
        ("to GB82 WEST 1234 5698 7654 32.", [("iban", 0.8)]),
        ("IBAN: GB82WEST12345698765432", [("iban", 1.0)]),
        ("IBAN: GB83WEST12345698765432", []),
        ("BE69 5390 0754 7034 BIC ABCDBEBB", []),
        ("123-45-6789", []),
        ("SSN 123-45-6789", [("ssn", 0.7)]),
        ("SSN 666-45-6789", []),
        ("(202) 555-0143", []),
        ("call (202) 555-0143", [("local_phone", 0.6)]),
        ("call +1 (202) 555-0143", [("phone", 1.0)]),
        ("from 2001:db8::8a2e:370:7334 at 12:30:45", [("ipv6", 0.6)]),
        ("version 1.2.3.4, not 1.2.3.256", [("ip", 0.5)]),
    ],
)
def test_validators_filter_matches_and_context_adjusts_scores(text, expected):
    assert [(span.kind, span.score) for span in find_spans(text)] == expected


@pytest.mark.parametrize(
    "sequel", ["", " BIC ABCDBEBB", " EUR", " BANK CODE 12", " 2024"]
)
def test_iban_span_excludes_trailing_tokens_that_resemble_groups(sequel):
    iban = "BE68 5390 0754 7034"
    spans = [span[:3] for span in find_spans(iban + sequel) if span.kind == "iban"]
    assert spans == [("iban", 0, len(iban))]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a.", "a@", "+1", "ab12:", "AB12 "]
)
def test_finds_match_at_end_of_long_repetitive_text(unit):
    text = f"{unit * 100_000} 9.9 - end@mail.example"
    assert find_spans(text)[-1][:3] == ("email", len(text) - 16, len(text))


def test_masking_replaces_only_pii_spans(spark, no_docs):
    pii_text = "😀 +12025550143@mail.example or 192.0.2.7!"
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, pii_text), (2, f"{LONG_TEXT} {pii_text}")]
    )
    masked_df = mask_personal_data(docs)
    masked_text = "😀 [EMAIL] or [IP]!"
    assert masked_df.columns == docs.columns
    expected = [*EDGE_CASE_ROWS, (1, masked_text), (2, f"{LONG_TEXT} {masked_text}")]
    assert_same_rows(masked_df.select("doc_id", "text"), expected)
    assert (
        mask_personal_data(no_docs).collect()
        == find_personal_data(no_docs).collect()
        == []
    )
