"""Moving the middle of texts to their end."""

from __future__ import annotations

import hashlib
import re

import pytest

from loadsmith.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42, moved=50, suffix_first=80):
    """One document, cut step by step."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= moved:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < suffix_first:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture
def rows(rng, prose):
    odd = [None, "", " ", "\n\n", "a", " a ", "é  ü\x85 x", "a<P>b", "a <M", "> b<", "\x00 \x00", "  two\t\tunits \n", "日本語 テキスト", "x" * 50_000]
    texts = odd + [prose(rng.randint(1, 80)).replace("ka", rng.choice(["\n", "  ", "ß", "<"])) for _ in range(300)]
    return list(enumerate(texts)) + [(7, "repeated id"), (7, "repeated id"), (None, "no id at all"), (None, None)]


@pytest.mark.parametrize("settings", [{}, {"moved": 100, "suffix_first": 30, "seed": 5}])
def test_every_text_is_cut_as_drawn_and_can_be_restored(spark, documents, rows, settings, monkeypatch):
    names = {"moved": "moved_percent", "suffix_first": "suffix_first_percent"}
    moved = fim.fill_in_middle(documents(rows), **{names.get(k, k): v for k, v in settings.items()})
    key = lambda r: (str(r[0]), r[-1])
    assert sorted(map(tuple, moved.collect()), key=key) == sorted((expected(*r, **settings) for r in rows), key=key)
    back = moved.select("doc_id", fim.restored("output", "form")).collect()
    assert sorted((str(i), t) for i, t in back) == sorted((str(i), t or "") for i, t in rows)


def test_slices_cover_all_rows():
    import pyarrow as pa

    texts = pa.array([b"", b"x" * (fim.SLICE_BYTES * 2), b"", b"y" * fim.SLICE_BYTES, b"z", b""])
    assert [n for _, n in fim.slices(texts)] == [1, 1, 2, 2]
    assert list(fim.slices(texts[:0])) == []


def test_no_documents(documents):
    assert fim.fill_in_middle(documents([])).count() == 0
