"""Fixtures for the sample corpus and the public tokenizers."""

import os

import pyarrow.parquet as pq
import pytest

from mirrorhouse.llm.encoders import BytePairEncoder, SentencePieceEncoder
from tests.support.folders import require_sample_folder


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return require_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def byte_pairs(tokenizer_dir) -> BytePairEncoder:
    return BytePairEncoder.load()


@pytest.fixture(scope="session")
def pieces(tokenizer_dir) -> SentencePieceEncoder:
    return SentencePieceEncoder.load(
        f"{tokenizer_dir}/{SentencePieceEncoder.default_file}"
    )
