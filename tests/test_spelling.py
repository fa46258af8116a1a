"""Tests for fuzzy name matching. The names and misspellings are synthetic test data."""

import random

from tests.support import assert_same_rows, create_df
from tradeflow import schemas
from tradeflow.columns import NAME, SOURCE, TONNES
from tradeflow.operators.spelling import nearest_names, unmatched_names
from tradeflow.operators.taxonomy import normalize_taxonomy


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_nearest_names_matches_brute_force_search(spark):
    rng = random.Random(11)
    alphabet = "ab é 🦈"

    def misspell(word):
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randrange(2) :]
            )
        return word

    known_names = {
        "".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(80)
    }
    names = {misspell(word) for word in sorted(known_names) for _ in range(12)} | {
        "",
        "a" * 3000,
    }
    best_matches = {
        name: min((edit_distance(name, word), word) for word in known_names)
        for name in names
    }
    input_dfs = (
        create_df(spark, f"{NAME} string", [(word,) for word in words])
        for words in (names, known_names)
    )
    expected = [
        (name, word) for name, (distance, word) in best_matches.items() if distance <= 2
    ]
    assert 300 < len(expected) < len(names)
    assert_same_rows(nearest_names(*input_dfs), expected)


def test_genus_name_is_unmatched_in_landings_but_not_in_flows(spark):
    checklist_df = normalize_taxonomy(
        create_df(spark, schemas.TAXONOMY, [("Raja alba", "Raja", *[None] * 4)])
    )
    rows = [
        ("A", "raja", 1.0),
        ("A", "raja albo", 2.0),
        (None, "raja albo", 4.0),
        ("A", "raja alba", 8.0),
    ]
    flows_df = create_df(
        spark, f"{SOURCE} string, {NAME} string, {TONNES} double", rows
    )
    landings_df = create_df(
        spark,
        f"{SOURCE} string, {NAME} string, landings double",
        [*rows, ("A", None, 1.0)],
    )
    assert_same_rows(
        unmatched_names(flows_df, landings_df, checklist_df),
        [
            ("flows", "raja albo", 6, 1, "raja alba"),
            ("landings", "raja albo", 6, 1, "raja alba"),
            ("landings", "raja", 1, 1, None),
        ],
    )
