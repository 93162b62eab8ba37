"""Small tables for the training-text operators; all texts are made up for the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def odd_docs(spark):
    """Documents with nulls, empty and long texts, copies and columns whose names clash with results."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, base, "en", "a"),
        (2, base, "en", "a"),
        (3, base.replace("word59", "other"), "en", None),
        (4, base.upper().replace(" ", "\t \n"), None, "b"),
        (5, None, None, None),
        (6, "", "de", "b"),
        (7, " \n ", "de", "b"),
        (8, "two words", "de", "c"),
        (8, "two words", "de", "c"),
        (9, "Two  WORDS", "de", "c"),
        (10, "é漢字 <|endoftext|> I'm  12\n\n x " * 3000, "de", "c"),
    ]
    return spark.createDataFrame(
        [(*r, 0, "x") for r in rows], "doc_id long, text string, lang string, source string, size int, ids string"
    )
