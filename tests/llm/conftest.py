"""Small invented documents that the text operators are tested on."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vor", "el", "din", "qua", "po", "zi"]


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def prose(rng):
    """A function that invents a text of ``n`` words."""

    def text(n: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))

    return text


@pytest.fixture
def documents(spark):
    """A DataFrame of ``(doc_id, text)`` rows with extra columns whose names operators use themselves."""

    def frame(rows):
        rows = [(i, t, "x", 1.0, 2) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, key string, score double, group int")

    return frame
