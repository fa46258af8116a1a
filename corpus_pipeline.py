"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, mask PII and encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Run with ``spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tradeflow.llm.decontamination import drop_contaminated
from tradeflow.llm.near_duplicates import drop_near_duplicates
from tradeflow.llm.personal_data import mask_personal_data
from tradeflow.llm.quality import score_quality
from tradeflow.llm.queries import (
    BYTE_TOKENIZER,
    MIN_QUALITY,
    train_corpus_quality_model,
    encode_and_verify,
    read_table,
    tokenizer_path,
)
from tradeflow.llm.rows import unique_column_name
from tradeflow.runtime import files
from tradeflow.runtime.scratch import scratch_path
from tradeflow.runtime.session import build_session
from tradeflow.sources.published import Workspace

_INPUTS = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and keep documents scoring at least ``MIN_QUALITY``."""
    score_column = unique_column_name(docs, "score")
    scored_df = score_quality(
        docs, train_corpus_quality_model(docs, sf_dir), score_column=score_column
    )
    return scored_df.where(col(score_column) >= MIN_QUALITY).drop(score_column)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (five-word shingle Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text."""
    return encode_and_verify(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_private_details),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to a subdirectory of ``output_dir`` (scratch space by default) named
    after the stage, and the next stage reads from it. A rerun on the same input files skips
    completed stages; changing the tokenizer reruns only the encoding. Edge-case rows are handled
    as documented by each operator, extra columns pass through all but the last stage, and empty
    input produces empty output.
    """
    tokenizer_hash = hashlib.sha256(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes()
    ).hexdigest()
    workspace = Workspace(spark, output_dir or scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = " ".join(
        files.signature(spark, f"{sf_dir}/{name}.parquet") for name in _INPUTS
    )
    for name, stage in STAGES:
        table = workspace.table(name)
        if stage is encode:
            fingerprint = f"{fingerprint} {tokenizer_hash}"
        if (last_commit := table.current()) is None or last_commit.stamp != fingerprint:
            table.write(stage(spark, docs, sf_dir), stamp=fingerprint)
        docs = table.read()
        fingerprint = table.finished().write_id
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents, labels and benchmark")
    parser.add_argument("out", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.out)
