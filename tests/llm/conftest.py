"""Small made-up document tables for the text operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, score double, id string, spans int"


@pytest.fixture(scope="module")
def documents(spark):
    """Build a table from (id, text) pairs, with columns named like the operators' own."""
    return lambda pairs: spark.createDataFrame([(i, t, 0.5, "x", 1) for i, t in pairs], DOCUMENTS)


@pytest.fixture()
def prose():
    """Made-up sentences of one language, given its syllables."""
    def write(rng: random.Random, syllables: list[str], words: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))
    return write
