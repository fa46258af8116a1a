import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    as_ragged,
    documents,
    replace_words,
    generate_text,
    read_stored_texts,
)
from tests.support import assert_same_rows, create_df, get_physical_plan
from tradeflow.llm import near_duplicates, queries
from tradeflow.llm.components import connected_components
from tradeflow.llm.minhash import MinHash
from tradeflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_groups_brute_force(rows, threshold_pct):
    """Group near-duplicates by exact Jaccard similarity over all row pairs sharing a shingle."""
    shingle_sets = [shingle_set(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_idx, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
    groups = {row_idx: {row_idx} for row_idx in range(len(rows))}
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    for (a, b), overlap in overlaps.items():
        if (
            100 * overlap
            >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    for row_idx, (doc_id, _) in enumerate(rows):
        component_id = min(
            (rows[i][0] for i in groups[row_idx] if rows[i][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[row_idx]), component_id, doc_id == component_id


def test_query_matches_brute_force(spark, medium_release):
    expected = find_groups_brute_force(read_stored_texts(medium_release), 85)
    assert_same_rows(queries.near_duplicates(spark, medium_release), expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_finds_near_threshold_duplicates_in_large_lsh_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    rng = random.Random(1)
    original = generate_text(130, 1)
    shared_prefix = generate_text(60, 2)
    texts = [
        replace_words(original, rng.sample(range(130), 1 + n % 4), n)
        for n in range(240)
    ]
    texts += [
        f"{shared_prefix} {generate_text(3 + n % 20, 100 + n)}" for n in range(80)
    ]
    texts += [generate_text(200, 3)] * 30
    for step in range(30):
        texts.append(replace_words(texts[-1], [6 * step, 6 * step + 3], "chain"))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    groups_df = near_duplicate_groups(documents(spark, rows), MinHash(threshold=0.85))
    assert_same_rows(groups_df, find_groups_brute_force(rows, 85))


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    words = [f"w{n}" for n in range(24)]
    rows = [
        *EDGE_CASE_ROWS,
        (8, replace_words(LONG_TEXT, range(0, 120_000, 100), 0)),
        (None, "twice the same"),
    ]
    rows += [(20, " ".join(words)), (21, " ".join(words[:21]))]
    rows += [(22, " ".join(words[4:])), (30, "É a"), (31, "é a"), (32, "é\xa0a")]
    actual = near_duplicate_groups(
        documents(spark, rows), MinHash(threshold=0.85)
    ).collect()
    assert_same_rows(actual, find_groups_brute_force(rows, 85))
    assert {(21, 20), (22, 22), (9, 8)} <= {
        (row.doc_id, row.component_id) for row in actual
    }


@pytest.mark.parametrize("broadcast", [True, False])
def test_deduplication_keeps_one_row_per_group_and_preserves_schema(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (6, generate_text(99, 1)),
        (6, replace_words(generate_text(99, 1), [0], 0)),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    # The broadcast path shuffles only duplicate rows; otherwise rows and keys to drop shuffle once each.
    assert get_physical_plan(deduped_df).count("Exchange hashpartitioning") == (
        1 if broadcast else 2
    )
    assert_same_rows(
        deduped_df.select("doc_id"), zip([5, 4, 3, 9, None, None, 7, 7, 6])
    )


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_bayesian_filter_keeps_threshold_pairs_and_prunes_dissimilar_pairs():
    minhash, n_pairs = MinHash(threshold=0.85), 2000

    def measure_pass_rate(n_shared):
        texts = [
            " ".join(f"p{pair}w{n}" for n in range(n_shingles + 4))
            for n_shingles in (100, n_shared)
            for pair in range(n_pairs)
        ]
        signatures = minhash.signatures(minhash.shingle_sets(as_ragged(texts)))
        match_rates = (signatures[:n_pairs] == signatures[n_pairs:]).mean(axis=1)
        expected = n_shared / 100
        assert match_rates.mean() == pytest.approx(expected, abs=0.006)
        assert match_rates.var() < 1.2 * expected * (1 - expected) / signatures.shape[1]
        pairs = np.arange(n_pairs)
        return len(minhash.survivors(signatures, pairs, pairs + n_pairs)) / n_pairs

    assert measure_pass_rate(85) == 1
    assert measure_pass_rate(55) == 0


def test_lower_miss_probability_uses_more_bands_and_prunes_later():
    aggressive = MinHash(miss_probability=1e-2)
    conservative = MinHash(miss_probability=1e-9)
    assert (
        aggressive.bands < conservative.bands
        and aggressive.matches_needed[0] > conservative.matches_needed[0]
    )
    min_matches = aggressive.matches_needed[0]
    assert (
        aggressive.posterior(min_matches - 1, 32)
        < 1e-2
        <= aggressive.posterior(min_matches, 32)
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((150, n) for n in range(100, 200)),
        (300, 301),
        (301, 300),
    ]
    expected = (
        [(n, 0) for n in range(1, 40)]
        + [(n, 100) for n in range(101, 200)]
        + [(301, 300)]
    )
    assert_same_rows(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )
