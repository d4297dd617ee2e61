"""Small corpora that the tests build: invented prose with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, document string, node string, row string"


def prose(seed: int, n_words: int) -> str:
    """Invented words in lines of ten, the same for the same seed."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(rng.randint(1, 4))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n_words, 10))


def odd_texts() -> list[tuple[int | None, str | None]]:
    shared = "This line stands in many documents, word for word."
    texts: list[tuple[int | None, str | None]] = [(i, f"{prose(i, 80)}\n  {shared.upper() if i % 2 else shared}\t") for i in range(8)]
    texts += [(20, None), (21, ""), (22, "\n\n"), (None, prose(90, 60)), (None, None), (23, "é" * 50), (24, "one")]
    texts += [(25, prose(25, 70))] * 3 + [(26, prose(25, 70)), (27, prose(27, 40_000)), (28, "again and " * 60)]
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with NULLs in every column, repeated rows, a very long text and columns with clashing names."""
    rows = [(i, t, "en" if i else None, None if i == 3 else "s", None, "d", None, "r") for i, t in odd_texts()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
