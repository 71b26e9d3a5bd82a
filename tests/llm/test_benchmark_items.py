"""Copies of benchmark items equal those that a plain alignment of all pairs finds."""

from __future__ import annotations

import random

import pytest

from loadsmith.llm import decontamination as D

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string"


def plain_score(item: list[str], words: list[str]) -> float:
    """Smith-Waterman over a whole text, cell by cell, as a share of an exact copy's score."""
    before, best = [0] * (len(words) + 1), 0
    for w in item:
        row = [0]
        for j, other in enumerate(words):
            row.append(max(0, row[j] - D.GAP, before[j + 1] - D.GAP, before[j] + (D.MATCH if w == other else D.MISMATCH)))
        before, best = row, max(best, *row)
    return best / (D.MATCH * len(item))


def test_equals_plain_alignment_of_all_pairs(spark):
    # Texts made up for the test: random words, with items copied, edited or left out.
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, rng.choices(vocabulary, k=rng.choice([5, 6, 7, 8, 12, 30, 60]))) for i in range(40)]
    docs = []
    for i in range(120):
        words = list(rng.choice(items)[1]) if i % 4 else []
        for _ in range(rng.choice([0, 0, 1, len(words) // 6])):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
        docs.append((i, rng.choices(vocabulary, k=rng.randint(0, 60)) + words + rng.choices(vocabulary, k=rng.randint(5, 60))))
    found = D.contaminated_documents(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs], DOCS), spark.createDataFrame([(i, " ".join(w)) for i, w in items], ITEMS)
    )
    expected = {}
    for doc_id, words in docs:
        runs = {tuple(words[k : k + D.SEED_WORDS]) for k in range(len(words))}
        for item_id, item in items:
            score = plain_score(item, words)
            seeded = any(tuple(item[k : k + D.SEED_WORDS]) in runs for k in range(len(item) - D.SEED_WORDS + 1))
            if seeded and score >= (D.LEAST_SCORE if len(item) >= D.EDITED_WORDS else 1):
                expected[doc_id, item_id] = score
    assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == pytest.approx(expected) and len(expected) > 60


@pytest.mark.parametrize(
    "item,text,score",
    [
        ("What is a dog called?", "He asked: what is a dog called? Nobody knew.", 1.0),
        ("What is a dog called?", "He asked: what is a cat called? Nobody knew.", None),
        ("Name a dog.", "name a dog", 1.0),
        ("Name a dog.", "Please name a dog here", None),
        ("???", "???", None),
        ("???", "", None),
    ],
)
def test_short_items_count_as_exact_copies(spark, item, text, score):
    found = D.contaminated_documents(spark.createDataFrame([(1, text), (2, None)], DOCS), spark.createDataFrame([(7, item), (8, None)], ITEMS))
    assert [tuple(r) for r in found.collect()] == ([(1, 7, score)] if score else [])
