from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tradeflow.llm.queries import BYTE_TOKENIZER, tokenizer_path


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def byte_file() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def byte_library(byte_file: str) -> Tokenizer:
    return Tokenizer.from_file(byte_file)
