"""Files that the corpus tests need beside the shared session."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def odd_docs(spark):
    """Nulls in every column, empty and repeated rows, a long text, and columns with names the operators use."""
    rows = [
        (None, None, None, 1), (1, "", "en", 2), (2, "a b c", None, None), (2, "a b c", None, None), (None, "a b c", "xx", 3),
        (3, "word " * 30_000, "en", 4), (4, " \n\t \n", "de", 5), (5, "Ünï ½ 漢字 😀 <|endoftext|>  x", "fr", 6),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, spans int")
