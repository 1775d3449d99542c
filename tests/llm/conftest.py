"""Small tables that the corpus tests share."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts with repeated rows, odd spaces, marks and scripts."""
    return [
        None, "", " ", " \t\n\x0b\x0c\r", "a", "a", "A b", "a  b", " a b ", "ab", "\u00a0", "x\u2581y  z", "\u2581", "</s> <unk> [INST]", "\x00 zero",
        "emoji \U0001f600 and \u0130stanbul", "e\u0301 combining", "\u6f22\u5b57 \u304b\u306a", "tab\tnew\nline", "word " * 3000, "z" * 5000, "12345 67,8 -- ..",
    ]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The odd texts as documents, with columns whose names the operators use themselves."""
    rows = [(i, t, "n", 0, -1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, hash string, n int, component int")
