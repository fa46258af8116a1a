import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import test_decontamination, test_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_library,
    read_stored_rows,
    read_stored_texts,
)
from tests.llm.test_span_scans import PII_RULES, find_reference_spans
from tests.support import assert_same_rows, create_df
from tradeflow.llm import queries


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("prepared")


def test_each_stage_processes_full_output_of_previous_stage(
    spark, small_release, out, byte_library
):
    encoded_df = corpus_pipeline.run(spark, small_release, str(out))
    stage_dfs = [
        spark.read.parquet(str(out / name)) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_dtypes = queries.read_table(spark, small_release, "documents").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    filtered, deduped, decontaminated, masked = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    scores = queries.quality_scores(spark, small_release).collect()
    accepted_ids = {row.doc_id for row in scores if row.predicted}
    assert filtered == {
        doc_id: text
        for doc_id, text in read_stored_texts(small_release)
        if doc_id in accepted_ids
    }
    groups = test_near_duplicates.find_groups_brute_force(list(filtered.items()), 80)
    assert deduped == {
        doc_id: filtered[doc_id]
        for doc_id, _, _, is_canonical in groups
        if is_canonical
    }
    items = read_stored_rows(small_release, "benchmark", "item_id", "text")
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in test_decontamination.find_leaks_brute_force(
            deduped.items(), items
        )
    }
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduped.items()
        if doc_id not in contaminated_ids
    }
    assert (
        len(read_stored_texts(small_release))
        > len(filtered)
        > len(deduped)
        > len(decontaminated)
    )

    assert masked.keys() == decontaminated.keys() and masked != decontaminated
    for doc_id, text in decontaminated.items():
        assert (masked[doc_id] != text) == bool(find_reference_spans(PII_RULES, text))
        assert not find_reference_spans(PII_RULES, masked[doc_id])
    assert stage_dfs[-1].where(col("n_chars") != length("text")).isEmpty()
    expected = [
        (doc_id, encode_with_library(byte_library, text))
        for doc_id, text in masked.items()
    ]
    assert_same_rows(encoded_df.select("doc_id", "token_ids"), expected)


def test_rerun_recomputes_only_encoding_when_tokenizer_changes(
    spark, small_release, out, byte_file, tmp_path, monkeypatch
):
    corpus_pipeline.run(spark, small_release, str(out))
    initial_files = set(out.rglob("*.parquet"))
    corpus_pipeline.run(spark, small_release, str(out))
    assert set(out.rglob("*.parquet")) == initial_files

    tokenizer_config = json.loads(Path(byte_file).read_text("utf-8"))
    del tokenizer_config["model"]["merges"][100:]
    (tmp_path / queries.BYTE_TOKENIZER).write_text(json.dumps(tokenizer_config))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    encoded_df = corpus_pipeline.run(spark, small_release, str(out))
    assert {
        path.parent.name for path in set(out.rglob("*.parquet")) ^ initial_files
    } == {"bpe_encoding"}
    reduced_tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    masked = (
        spark.read.parquet(str(out / "personal_data"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, encode_with_library(reduced_tokenizer, text))
        for doc_id, text in masked
    ]
    assert_same_rows(encoded_df.select("doc_id", "token_ids"), expected)


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_ROWS, [5, 4, 3, 9, None, 7, -2]), ([], [])]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows, kept):
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(spark, "doc_id long, quality int", [(9, 1), (None, 0)]),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, "A text without an id.")]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"), zip(kept)
    )
