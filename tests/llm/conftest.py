"""Small made-up corpora: every text here is invented for the tests."""

from __future__ import annotations

import os
import random

import pytest

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "un") for b in ("ra", "ve", "so", "pi") for c in ("", "n", "st", "dor", "el")]
#: Columns that operators use inside; an input may have columns of the same names.
CLASHING = (
    "7 AS key", "'x' AS member", "1 AS bucket", "'l' AS line", "2 AS node",
    "3 AS component", "4 AS shard", "5 AS size", "'w' AS words", "6 AS place",
)


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, with extra columns."""

    def make(rows):
        full = [(*r, None)[:3] if len(r) == 2 else r for r in rows]
        docs = spark.createDataFrame(full, "doc_id long, text string, source string")
        return docs.selectExpr("*", "'en' AS lang", *CLASHING)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
