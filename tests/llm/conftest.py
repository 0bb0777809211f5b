"""Shared table and tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql.functions import lit

from daymark.llm.reports import BYTE_TOKENIZER, PACKING_TOKENIZER
from daymark.llm.tokenizer import Tokenizer
from tests.llm.corpus import CLASHING_COLUMNS, documents, make_edge_case_rows


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    """The folder of the tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files.",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def byte_library(tokenizer_folder) -> tokenizers.Tokenizer:
    """Load the reference byte-level tokenizer using the ``tokenizers`` library."""
    return tokenizers.Tokenizer.from_file(str(tokenizer_folder / BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_library(tokenizer_folder) -> tokenizers.Tokenizer:
    """Load the reference tokenizer with end-of-word markers using the ``tokenizers`` library."""
    return tokenizers.Tokenizer.from_file(str(tokenizer_folder / PACKING_TOKENIZER))


@pytest.fixture(scope="session")
def byte_tokenizer(spark, tokenizer_folder) -> Tokenizer:
    """Load the byte-level tokenizer and distribute it to the executors."""
    return Tokenizer.from_file(spark, BYTE_TOKENIZER, str(tokenizer_folder))


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return Parquet-backed edge-case documents, with extra columns that collide with the operators' column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
    documents(spark, make_edge_case_rows()).withColumns(extra_columns).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    """Return an empty documents DataFrame."""
    return odd_docs.filter("doc_id = -1")
