import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    read_stored_rows,
    read_stored_texts,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan
from tradeflow.llm import queries
from tradeflow.llm.decontamination import (
    ContainmentRule,
    contamination_report,
    drop_contaminated,
    find_leaks,
)


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_leaks_brute_force(rows, items, threshold_pct=80):
    shingled_items = [(item_id, shingle_set(text)) for item_id, text in set(items)]
    for doc_id, text in set(rows):
        doc_shingles = shingle_set(text)
        for item_id, item_shingles in shingled_items:
            if item_shingles and 100 * len(
                item_shingles & doc_shingles
            ) >= threshold_pct * len(item_shingles):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


def benchmark(spark, items):
    return with_colliding_columns(
        create_df(spark, "n long, text string", items)
    ).withColumn("item_id", col("n"))


def test_query_matches_brute_force(spark, medium_release):
    rows = read_stored_texts(medium_release)
    leaks = list(
        find_leaks_brute_force(
            rows, read_stored_rows(medium_release, "benchmark", "item_id", "text")
        )
    )
    expected = []
    for doc_id, _ in rows:
        matches = sorted(
            (-containment, item_id)
            for leak_doc_id, item_id, containment in leaks
            if leak_doc_id == doc_id
        )
        neg_containment, item_id = matches[0] if matches else (0, None)
        expected.append(
            (doc_id, bool(matches), len(matches), item_id, -neg_containment)
        )
    report_df = queries.benchmark_contamination(spark, medium_release)
    assert leaks and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(report_df)
    )
    assert_same_rows(report_df, expected)


@pytest.mark.parametrize(("percent", "broadcast"), [(80, True), (50, False)])
def test_detects_items_of_varying_length_at_or_above_threshold(
    spark, request, percent, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(1)
    sizes = (5, 6, 9, 14, 20, 24, 37, 104, 504, 3004)
    items, texts = [(size, generate_text(size, size)) for size in sizes], []
    for size, item in items:
        for n_edits in range(0, 40, 3):
            positions = rng.sample(range(size), min(size, size * n_edits // 200))
            texts.append(replace_words(item, positions, n_edits))
        threshold_length = 4 + (size - 4) * percent // 100
        texts += [
            " ".join(item.split()[:length])
            for length in (threshold_length - 1, threshold_length)
        ]
    prefixes = [generate_text(n_words, seed=9000) for n_words in (0, 30, 3000)]
    rows = [
        (doc_id, f"{rng.choice(prefixes)} {text}") for doc_id, text in enumerate(texts)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, items), ContainmentRule(percent / 100)
    )
    assert_same_rows(leaks_df, find_leaks_brute_force(rows, items, percent))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = [(1, suffix.upper().replace(" ", ", ")), (None, "A text without an id?")]
    items += [(2, None), (3, ""), (4, "?!"), (6, "text")] + [(5, "twice the same")] * 2
    docs = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = benchmark(spark, items)
    assert_same_rows(
        find_leaks(docs, benchmark_df),
        [(9, 1, 1), (None, None, 1), (7, 5, 1), (-2, 5, 1)],
    )
    report = contamination_report(docs, benchmark_df).collect()
    assert (len(report), sum(row.contaminated for row in report)) == (
        len(EDGE_CASE_ROWS),
        5,
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id"), [(5,), (4,), (3,), (None,), (7,)])


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        contamination_report(
            no_docs, benchmark(spark, [(1, generate_text(9, 1))])
        ).collect()
        == []
    )


def test_sketch_length_is_monotonic_and_bounded():
    lengths = [ContainmentRule().sketch_length(2**partition) for partition in range(32)]
    assert (
        lengths == sorted(lengths)
        and lengths[4] == 5
        and lengths[-1] == lengths[8] < 20
    )
