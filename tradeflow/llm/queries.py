"""Run this package's operators with production settings on a folder of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Tokenizer
files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from tradeflow.llm.bpe_trie import encode_and_decode
from tradeflow.llm.decontamination import contamination_report
from tradeflow.llm.minhash import MinHash
from tradeflow.llm.near_duplicates import near_duplicate_groups
from tradeflow.llm.neighbours import build_index
from tradeflow.llm.page_archive import archive_pages, read_archived_pages
from tradeflow.llm.personal_data import find_personal_data
from tradeflow.llm.quality import QualityModel, score_quality, train_quality_model
from tradeflow.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from tradeflow.llm.spans import format_spans
from tradeflow.llm.token_counts import count_tokens
from tradeflow.llm.token_files import read_token_files, write_token_files
from tradeflow.runtime.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 512
MIN_QUALITY = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file on the submitting machine."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a 0.85 similarity threshold and flag which to keep."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(threshold=0.85)
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    out = out or scratch_path(spark, "tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, folder, "documents"), out, tokenizer, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, out, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    return encode_and_verify(documents, tokenizer_dir).drop("token_ids")


def token_lengths(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding the model's context length."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = count_tokens(
        documents, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).drop("text")
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def warc_round_trip(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Archive the pages with payload deduplication, then read the WARC records back."""
    out = out or scratch_path(spark, "warc")
    archive_pages(read_table(spark, folder, "pages"), out)
    return read_archived_pages(spark, out)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each document, using Markov models trained on corpus samples."""
    documents = read_table(spark, folder, "documents")
    findings = find_secrets(
        documents, train_randomness_model(generate_training_samples(documents))
    )
    return findings.select("doc_id", *_span_summary(col("secrets"), PATTERN_KINDS))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the item with highest containment."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return contamination_report(documents, benchmark)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data in each document, with counts of the four most common kinds."""
    findings = find_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    summary = _span_summary(col("personal_data"), ("email", "ip", "card", "phone"))
    return findings.select("doc_id", *summary)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, train_corpus_quality_model(documents, folder))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(embeddings.where("vec_id % 100 = 0"))


def train_corpus_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train a quality model, holding out a third of the labels in ``folder`` for evaluation."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return train_quality_model(documents, labels.where(~_is_held_out()))


def encode_and_verify(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return encode_and_decode(documents.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _span_summary(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return a count for each of ``kinds``, a digest of their spans, and all spans formatted."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    return [
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
