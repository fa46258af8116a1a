"""Score text quality with pooled random-indexing vectors and a calibrated MLP classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from tradeflow.llm.arrays import RaggedArray
from tradeflow.llm.batches import with_computed_columns
from tradeflow.llm.network import MlpClassifier
from tradeflow.llm.random_indexing import (
    N_FEATURES,
    pool_word_vectors,
    train_word_vectors,
)
from tradeflow.llm.rows import bounded_sample, sanitize_text
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import broadcast_if_small

# Every Nth example is held out from training for temperature scaling.
_CALIBRATION_STRIDE = 5

_HIDDEN_UNITS, _STEPS, _DECAY = 32, 1000, 0.01


@dataclass(frozen=True)
class QualityModel:
    """Corpus word vectors and a classifier, which is None if there were no labelled examples.

    The model has a fixed size of about 8 MB.
    """

    vectors: np.ndarray
    network: MlpClassifier | None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        if self.network is None:
            return np.full(len(texts), 0.5)
        return np.exp(
            self.network.log_probabilities(pool_word_vectors(self.vectors, texts))[:, 1]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train word vectors on all ``docs`` and a classifier on up to ``max_examples`` labelled ones.

    ``labels`` maps ids to 1 (good) or 0 (bad). Rows with a null id or any other label are ignored,
    and multiple labels for one id are averaged. Duplicate documents count as one example. With no
    examples, every text scores 0.5. Text is the model's only input, and the result does not depend
    on row order.
    """
    vectors = train_word_vectors(docs, text_column)
    labels = labels.select(id_column, col(label_column).cast("double")).toDF(
        "id", "label"
    )
    labels = labels.where("id IS NOT NULL AND label IN (0, 1)")
    labels = labels.groupBy("id").agg(avg("label").alias("label"))
    texts = docs.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    matched = materialize(
        labels.join(texts.select("id").distinct(), "id", "left_semi"), "labels"
    )
    sampled = materialize(bounded_sample(matched, max_examples, "id"), "chosen-labels")
    features, y = _collect_training_examples(
        texts.join(broadcast_if_small(sampled), "id"), vectors, max_examples
    )
    if not len(features):
        return QualityModel(vectors, None)

    targets = np.column_stack([1 - y, y])
    calibration_mask = np.arange(1, len(features) + 1) % _CALIBRATION_STRIDE == 0
    network = MlpClassifier.fit(
        features[~calibration_mask],
        targets[~calibration_mask],
        _HIDDEN_UNITS,
        _STEPS,
        _DECAY,
    )
    if calibration_mask.any():
        network = network.calibrated(
            features[calibration_mask], targets[calibration_mask]
        )
    return QualityModel(vectors, network)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add ``score_column``, the calibrated probability that the text is of good quality.

    No shuffle is required. Null text is scored as an empty string, and long texts are not
    truncated. Each row is scored independently, including duplicates. An existing ``score_column``
    is overwritten; other columns are preserved.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    text = sanitize_text(text_column)
    schema = f"`{score_column}` double"
    return with_computed_columns(
        docs, text, lambda texts: [model_bc.value.scores(texts)], schema
    )


def _collect_training_examples(
    labelled_docs: DataFrame, vectors: np.ndarray, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect pooled features and labels for at most ``max_examples`` rows, ordered by row hash."""
    vectors_bc = labelled_docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(texts: pa.Array) -> list[list[bytes]]:
        return [
            [
                row.tobytes()
                for row in pool_word_vectors(vectors_bc.value, texts).astype(np.float32)
            ]
        ]

    hashed_docs = labelled_docs.withColumn("order", xxhash64("id", "text"))
    examples = with_computed_columns(
        hashed_docs, col("text"), extract_features, "features binary"
    )
    examples = examples.select("order", "features", "label").dropDuplicates(["order"])
    examples = bounded_sample(materialize(examples, "examples"), max_examples, "order")
    table = examples.toArrow().sort_by("order")
    buffer = RaggedArray.from_arrow(table["features"].combine_chunks()).values
    return (
        buffer.view(np.float32).reshape(-1, N_FEATURES).astype(float),
        table["label"].to_numpy(),
    )
