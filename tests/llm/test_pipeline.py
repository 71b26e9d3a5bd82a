"""The whole corpus pipeline on small tables with extra columns, nulls, repeats and planted texts."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline as P


@pytest.fixture
def tables(spark, rng, prose):
    """Invented documents; invented insults stand for toxic language."""
    item = prose(40)
    shared = prose(200)
    texts = {i: prose(60) + (" grumbface snotwit grumbface" if i % 4 == 0 else "") for i in range(400)}
    texts |= {401: prose(50) + " " + item, 403: shared, 405: shared, 407: f"{prose(40)} mail a@b.example now", 409: "", 410: None}
    rows = [(i, t, None if i == 410 else "en", "s", len(t or ""), 0.9, "f", "r", 1) for i, t in texts.items()] + [(None, prose(30) + " " + item, "en", "s", 1, 0.9, "f", "r", 1)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, found string, row string, fill int"
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]

    def write(rows, labels, items):
        folder = tempfile.mkdtemp(prefix="run-")
        tables = {"documents": (rows, columns), "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": (items, "item_id long, text string")}
        for name, (content, schema) in tables.items():
            spark.createDataFrame(content, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder

    return write, rows, labels, [(1, item), (2, None)]


def test_stages_keep_clean_documents_and_their_columns(spark, tables):
    write, rows, labels, items = tables
    folder = write(rows, labels, items)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    for _, stage in P.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    after = {r.doc_id: r for r in docs.collect()}
    clean = [i for i in range(400) if i % 4]
    assert sum(after.get(i) == before[i] for i in clean) >= 0.97 * len(clean)
    assert sum(i in after for i in range(0, 400, 4)) <= 5
    assert 401 not in after and None not in after and len({403, 405} & set(after)) == 1
    assert "a@b.example" not in after[407].text and after[407].n_chars == len(after[407].text)
    packed = P.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == set(after)


def test_empty_tables(spark, tables):
    write, *_ = tables
    assert P.run(spark, write([], [], [])).count() == 0
