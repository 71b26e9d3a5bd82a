"""Secrets in known formats and random strings."""

from __future__ import annotations

import re
import string

from pyspark.sql import functions as F

from loadsmith.llm.secret_scan import KINDS, as_text, find_secrets


def plain_search(text):
    """Each pattern as it is described, with the conditions checked afterwards."""
    found = []
    assigned = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(assigned, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_known_formats_equal_plain_search(documents, rng, prose):
    # Invented credentials: random characters behind the usual names.
    parts = ["token", "toKen ", "Key", "api_Key", "passwd'", ' = "', ":", "==", "AKIA", "AKIAAKIA", "0f" * 12, "0f" * 11, "ABCDEFGHIJKLMNOP", "abcdef", "x.y", " ", "ü", "\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 12)))) for i in range(2000)] + [(-1, None), (-2, ""), (-3, "ab12" * 100_000)]
    found = find_secrets(documents(rows)).select("doc_id", as_text(F.col("base")).alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {i: plain_search(t or "") for i, t in rows}


def test_random_strings_are_told_from_words(documents, rng, prose):
    # Invented keys of random characters in a sentence.
    alphabets = [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/"]
    rows = [(i, f"{prose(5)} ü {''.join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 60)))} {prose(5)}") for i in range(500)]
    found = {r.doc_id: r.added for r in find_secrets(documents(rows)).collect()}
    exact = sum(len(found[i]) == 1 and text[found[i][0].start : found[i][0].end] == text.split(" ü ")[1].split(" ")[0] for i, text in rows)
    assert exact >= 0.97 * len(rows)


def test_digests_identifiers_and_known_secrets_are_not_added(documents):
    texts = [
        "550e8400-e29b-41d4-a716-446655440000",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "DA39A3EE5E6B4B0D3255BFEF95601890AFD80709",
        "2019-01-01_00-00-00_123456",
        "getElementByClassNameAndIdentifier my-very-long-css-class-name IMG_20190101_123456_HDR",
        "Donaudampfschifffahrtsgesellschaft https://example.com/some/long/path/to/a/page",
        "token = 'q8ZxW2vB7nM4kL9pR3tY6uI1'",  # invented; already found as an assignment
        "=" * 40 + "-" * 40 + "A" * 40,
    ]
    assert all(not r.added for r in find_secrets(documents(list(enumerate(texts)))).collect())


def test_no_documents(documents):
    assert find_secrets(documents([])).count() == 0
