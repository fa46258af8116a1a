"""Synthetic text and small DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df
from tradeflow.llm.arrays import RaggedArray

_SYLLABLES = "ba de ki lo mu na pe ri so tu an el in or us the ing".split()

# Names that collide with the operators' output and intermediate columns.
COLLIDING_COLUMNS = (
    "id key Key_ node label salt ticket computed masked score kept n_tokens n_shingles token_ids "
    "decoded secrets personal_data item_id contaminated size page vector partition a.b"
).split()

# Tokenizer edge cases: whitespace, contractions, multibyte characters and special tokens.
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0 '.,!=-1²aelsJÉİΣß漢😀́̌",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        "aa",
        " the",
        "23",
        "<|",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=60).map("".join)
    | st.text(),
    min_size=1,
)


def generate_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed))


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with placeholders containing ``tag``."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


LONG_TEXT = generate_text(120_000, seed=0)

# Null, empty, whitespace-only and very long texts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_ROWS = [
    (5, None),
    (4, ""),
    (3, " \t\n"),
    (9, LONG_TEXT),
    (None, "a text without an id"),
    (None, None),
    (7, "twice the Same"),
    (7, "twice the Same"),
    (7, "same id, other text: it's 漢字 😀 <|endoftext|>"),
    (-2, "TWICE  the\nsame"),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and all ``COLLIDING_COLUMNS``."""
    return with_colliding_columns(create_df(spark, "doc_id long, text string", rows))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def read_stored_texts(data_dir: str) -> list[tuple]:
    return read_stored_rows(data_dir, "documents", "doc_id", "text")


def as_ragged(texts: Sequence[str]) -> RaggedArray:
    return RaggedArray.from_bytes([text.encode() for text in texts])


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids
