"""Shared tokenizer and corpus fixtures for the LLM tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tests.llm.made_up import generate_edge_case_corpus, write_corpus
from tillhouse.llm.corpus import load_training_vocabulary
from tillhouse.llm.tokens import BroadcastTokenizer


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> BroadcastTokenizer:
    return load_training_vocabulary(spark)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Return a local reference tokenizer with the same vocabulary as the broadcast tokenizer."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )


@pytest.fixture(scope="session")
def corpus_dirs(
    spark: SparkSession, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    return {
        "typical": str(samples / "sf0.01"),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_corpus()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("nothing")),
    }
