from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table from texts; ids are positions. A column clashes with names the operators use inside."""

    def build(texts, source="web"):
        rows = [(i, t, source, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, digest string")

    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


# Texts made up for the tests: missing, empty, blank, repeated and very long ones, odd spaces, and special strings.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  \n ",
    "one",
    "The same words here again",
    "the SAME words here again",
    "it's  two   spaces\tand \x1f odd\xa0ones 　x ",
    "<|endoftext|> in the middle<|endoftext|>",
    "word " * 30_000,
    "a" * 5_000,
    "日本語のテキスト " * 50,
]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    return list(ODD_TEXTS)
