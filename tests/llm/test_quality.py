import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    generate_words,
)
from tests.support import assert_same_rows, create_df
from tradeflow.llm import queries
from tradeflow.llm.network import MlpClassifier
from tradeflow.llm.quality import score_quality, train_quality_model
from tradeflow.llm.random_indexing import (
    DIMENSIONS,
    pool_word_vectors,
    train_word_vectors,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, medium_release):
    return queries.quality_scores(spark, medium_release).collect()


def test_held_out_predictions_meet_accuracy_and_brier_score_targets(
    scores, medium_release
):
    labels = dict(read_stored_rows(medium_release, "labels", "doc_id", "quality"))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    y_score, y_true = np.array(
        [(row.score, labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert ((y_score >= 0.5) == y_true).mean() >= 0.93
    assert np.square(y_score - y_true).mean() < 0.5 * y_true.var()


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, scores, medium_release, tmp_path
):
    held_out_ids = [row.doc_id for row in scores if row.held_out]
    flipped_label = F.abs(col("quality") - col("doc_id").isin(held_out_ids).cast("int"))
    labels_df = queries.read_table(spark, medium_release, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_table(spark, medium_release, "documents").select(
        "doc_id", "text"
    )
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)), scores, tolerance=1e-6
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"the hungry {fish} swims away" for fish in ("shark", "ray")]
    texts.append("we count all tonnes now")
    vectors = train_word_vectors(documents(spark, list(enumerate(texts))))
    shark_vec, ray_vec, unrelated_vec = pool_word_vectors(
        vectors, pa.array(["shark", "ray", "all"])
    )[:, :DIMENSIONS]
    assert (
        shark_vec @ ray_vec == pytest.approx(1) and abs(shark_vec @ unrelated_vec) < 0.6
    )
    long_text_vec, short_text_vec = pool_word_vectors(
        vectors, pa.array(["shark " * 3 * n + "all " * n for n in (3000, 1)])
    )
    assert long_text_vec[: 2 * DIMENSIONS] == pytest.approx(
        short_text_vec[: 2 * DIMENSIONS], abs=5e-3
    )


def test_mlp_learns_nonlinear_boundary_and_calibration_reduces_log_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 2))
    y_true = features[:, 0] * features[:, 1] > 0
    clean_targets, noisy_targets = (
        np.eye(2)[labels * 1] for labels in (y_true, y_true ^ (rng.random(6000) < 0.2))
    )
    model = MlpClassifier.fit(
        features[:2000], clean_targets[:2000], hidden_units=16, steps=400, decay=1e-3
    )
    calibrated_model = model.calibrated(features[2000:4000], noisy_targets[2000:4000])
    raw_log_probs, calibrated_log_probs = (
        m.log_probabilities(features[4000:]) for m in (model, calibrated_model)
    )
    assert (calibrated_log_probs.argmax(axis=1) == y_true[4000:]).mean() > 0.95
    assert calibrated_model.temperature > 2
    assert (calibrated_log_probs * noisy_targets[4000:]).sum() > (
        raw_log_probs * noisy_targets[4000:]
    ).sum()


def test_handles_edge_case_rows_and_labels(spark):
    # The spam documents are synthetic test data.
    spam_rows = [
        (doc_id, "!!! ".join(generate_words(40, doc_id)).upper())
        for doc_id in range(100, 130)
    ]
    good_rows = [(doc_id, generate_text(40, doc_id)) for doc_id in range(200, 230)]
    docs = documents(spark, EDGE_CASE_ROWS + spam_rows + good_rows)
    labels = [(doc_id, 0) for doc_id, _ in spam_rows[5:]] + [
        (doc_id, 1) for doc_id, _ in good_rows[5:]
    ]
    labels += [(None, 1), (4, None), (7, 0), (7, 1), (9, 1), (9, 1), (3, 5), (999, 0)]
    model = train_quality_model(
        docs, create_df(spark, LABELS_SCHEMA, labels), max_examples=45
    )
    rows = score_quality(docs, model).select("doc_id", "score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 60 and all(
        0 <= row.score <= 1 for row in rows
    )
    score_by_id = dict(rows)
    assert score_by_id[5] == pytest.approx(score_by_id[4])
    assert (
        max(score_by_id[doc_id] for doc_id, _ in spam_rows)
        < 0.5
        < min(score_by_id[doc_id] for doc_id, _ in good_rows)
    )


def test_empty_training_set_gives_neutral_scores(spark, odd_docs, no_docs):
    model = train_quality_model(no_docs, create_df(spark, LABELS_SCHEMA, []))
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
    assert score_quality(no_docs, model).collect() == []


def test_model_trained_on_one_positive_example_accepts_all_documents(spark, odd_docs):
    model = train_quality_model(odd_docs, create_df(spark, LABELS_SCHEMA, [(9, 1)]))
    assert all(row.score > 0.5 for row in score_quality(odd_docs, model).collect())
