"""Small corpora with the odd rows that crawls contain. All texts are made up."""

from __future__ import annotations

import random

import pytest

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, hash long, metrics string, p string, length string"
WORDS = [a + b + c for a in ("ba", "lo", "mi", "ter") for b in ("na", "ro", "du") for c in ("", "s", "ti", "ken")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts, first_id=0):
    """Documents numbered from ``first_id``; an item may also be (id, text)."""
    rows = [item if isinstance(item, tuple) else (first_id + i, item) for i, item in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "web", 1, "x", "y", "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """NULL, empty, blank, short, repeated and very long texts; a repeated id and a NULL id."""
    base = prose(1, 60)
    return [
        None, "", " \t\n ", "one", base, base, base + " tail", prose(2, 30_000), "x" * 50_000, "7" * 5_000,
        "Grüße   <|endoftext|> 🙂", (4, base), (None, base), (None, None),
    ]
