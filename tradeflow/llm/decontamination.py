"""Detect benchmark contamination in documents using only built-in Spark functions.

The *containment* of an item in a document is the fraction of the item's distinct word shingles that
also occur in the document. Unlike Jaccard similarity, it does not decrease with document length.

Items are partitioned by size, in powers of two. An item's MinHash sketch consists of its smallest
shingle hashes, and each partition uses a sketch long enough to detect an item of its maximum size.
A document is searched against the partitions whose items are small enough for it to contain. The
document's sketch keeps every hash up to the maximum hash in those partitions' sketches, so it grows
with the document. This is required to detect a short item in a long text. Candidate pairs whose
sketches share enough hashes are then verified against the exact shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tradeflow.functions.expressions import let
from tradeflow.llm.rows import row_key, sanitize_text, unique_column_name
from tradeflow.operators.joins import salted_join
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import broadcast_if_small, is_small

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Sketches are sized to require this many shared hashes, so one common phrase yields no candidate.
_MIN_SHARED_HASHES = 2

# An array holds fewer than 2**31 shingles.
_N_PARTITIONS = 32


@dataclass(frozen=True)
class ContainmentRule:
    """The containment threshold, shingle size and maximum false negative rate for matching items.

    Words are lower-cased runs of letters and digits, so punctuation and spacing are ignored.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError("threshold must lie in (0, 1], and a shingle needs a word")

    def shingles_needed(self, item_size: Column) -> Column:
        """Return the number of shared shingles required for a match, using exact arithmetic."""
        return ceil(item_size * lit(Decimal(str(self.threshold))))

    def sketch_length(self, max_item_size: int) -> int:
        """Return the minimum sketch length at which a matching document shares enough hashes.

        Detection is guaranteed for small items, as the sketch is longer than the number of shingles
        allowed to be missing. Large items are missed with probability at most ``miss_probability``.
        """
        max_missing = max_item_size - math.ceil(
            max_item_size * Decimal(str(self.threshold))
        )

        def false_negative_rate(length: int) -> float:
            hit, miss = self.threshold, 1 - self.threshold
            hit_counts = range(_MIN_SHARED_HASHES)
            return sum(
                math.comb(length, n) * hit**n * miss ** (length - n) for n in hit_counts
            )

        return next(
            length
            for length in count(_MIN_SHARED_HASHES)
            if length >= max_missing + _MIN_SHARED_HASHES
            or false_negative_rate(length) <= self.miss_probability
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``item_id`` and ``containment`` of each matching document-item pair.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null texts and texts without words
    never match. An item shorter than a shingle only matches a document with exactly the same words.
    Long texts are not truncated. Rows are keyed by id and text, so null and non-unique ids are
    supported and duplicate rows count once. Other columns are ignored; empty input yields no pairs.
    """
    leaks = _find_leaked_pairs(docs, benchmark, rule, id_column, text_column)
    ids = col("key.id").alias(id_column), col("item.id").alias("item_id")
    return leaks.select(*ids, "containment")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``contaminated`` flag and match count ``n_items`` for every input row.

    ``item_id`` and ``containment`` describe the match with the highest containment, with ties
    broken by smallest id. They are null and 0 for a clean document. Duplicate rows are retained;
    other edge cases are handled as in ``find_leaks``.
    """
    top_item = F.min(struct((-col("containment")).alias("order"), "item"))["item"]["id"]
    per_document = _find_leaked_pairs(
        docs, benchmark, rule, id_column, text_column
    ).groupBy("key")
    per_document = per_document.agg(
        F.count("*").alias("n_items"),
        top_item.alias("item_id"),
        F.max("containment").alias("most"),
    )
    keys = docs.select(row_key(id_column, text_column).alias("key"))
    return keys.join(per_document, "key", "left").select(
        col("key.id").alias(id_column),
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("most", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_leaks`` matches to a benchmark item, preserving all columns."""
    join_key = unique_column_name(docs, "key")
    leaks = _find_leaked_pairs(docs, benchmark, rule, id_column, text_column)
    leak_keys = materialize(
        leaks.select(col("key").alias(join_key)).distinct(), "contaminated"
    )
    keyed_docs = docs.withColumn(join_key, row_key(id_column, text_column))
    return keyed_docs.join(broadcast_if_small(leak_keys), join_key, "left_anti").drop(
        join_key
    )


def _find_leaked_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    texts = docs.select(
        row_key(id_column, text_column), sanitize_text(text_column)
    ).toDF("key", "text")
    items = benchmark.select(row_key("item_id", "text"), sanitize_text("text")).toDF(
        "item", "text"
    )
    items = items.distinct().select("item", _shingles(rule).alias("shingles"))
    items = materialize(items.withColumn("size", F.size("shingles")), "items").where(
        "size > 0"
    )
    candidates = materialize(
        _find_candidate_pairs(texts, items, rule), "leak-candidates"
    )
    return _verify_candidates(candidates, texts, items, rule)


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the ``key, item`` pairs whose sketches share at least ``hashes_needed`` hashes."""
    sketches = materialize(_build_item_sketches(items, rule), "item-sketches")
    partitions = (
        sketches.groupBy("partition").agg(F.min("fits_into"), F.max("hash")).collect()
    )

    def sketch(hashes: Column) -> Column:
        cutoffs = [
            when(F.size(hashes) >= size, lit(bound)) for _, size, bound in partitions
        ]
        cutoff = array_max(array(*cutoffs).cast("array<long>"))
        return array_distinct(
            let(cutoff, lambda bound: F.filter(hashes, lambda h: h <= bound))
        )

    probes = texts.select(
        "key", explode(let(_shingle_hashes(rule), sketch)).alias("hash")
    )
    index = sketches.select("hash", "item", "hashes_needed")
    if is_small(index):
        hits = probes.join(broadcast(index), "hash")
    else:
        hits = salted_join(probes, index, ["hash"], spread_by=["key"])
    hit_counts = hits.groupBy("key", "item", "hashes_needed").count()
    return hit_counts.where("count >= hashes_needed").select("key", "item")


def _build_item_sketches(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Build each item's MinHash sketch, exploded to one row per hash."""
    lengths = lit(
        [rule.sketch_length(2**partition) for partition in range(_N_PARTITIONS)]
    )
    partition = ceil(log2("size")).cast("int")
    min_doc_size = rule.shingles_needed(col("size"))
    hashes = transform(
        "shingles", lambda shingle: xxhash64(_hash_words(split(shingle, " ")))
    )
    return items.select(
        "item",
        partition.alias("partition"),
        min_doc_size.alias("fits_into"),
        least(min_doc_size, lit(_MIN_SHARED_HASHES)).alias("hashes_needed"),
        explode(F.slice(sort_array(hashes), 1, lengths[partition])).alias("hash"),
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Filter candidate pairs by exact shingle overlap. No join key spans multiple documents."""
    item_shingles = items.select("item", "size", explode("shingles").alias("shingle"))
    pair_shingles = candidates.join(broadcast_if_small(item_shingles), "item")
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("key").distinct()), "key"
    )
    doc_shingles = candidate_docs.select(
        "key", explode(_shingles(rule)).alias("shingle")
    )
    if is_small(item_shingles):
        doc_shingles = doc_shingles.join(
            broadcast(item_shingles), "shingle", "left_semi"
        )
    return (
        pair_shingles.join(
            doc_shingles.distinct().hint("merge"), ["shingle", "key"], "left_semi"
        )
        .groupBy("key", "item", "size")
        .count()
        .where(col("count") >= rule.shingles_needed(col("size")))
        .selectExpr("key", "item", "count / size AS containment")
    )


def _shingles(rule: ContainmentRule) -> Column:
    """Return the distinct shingles of ``text`` as strings of space-separated words."""

    def build_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return array_join(F.slice(words, start + 1, rule.shingle_words), " ")

        return transform(_shingle_starts(words, rule), build_shingle)

    return array_distinct(let(_extract_words(), build_shingles))


def _shingle_hashes(rule: ContainmentRule) -> Column:
    """Hash each shingle of ``text`` by combining the hashes of its words."""

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(F.slice(word_hashes, start + 1, rule.shingle_words))

        return transform(_shingle_starts(word_hashes, rule), hash_shingle)

    return let(_hash_words(_extract_words()), hash_shingles)


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _shingle_starts(words: Column, rule: ContainmentRule) -> Column:
    last_start = greatest(F.size(words) - rule.shingle_words, lit(0))
    return when(F.size(words) > 0, sequence(lit(0), last_start)).otherwise(array())
