"""Sources compared by their words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from loadsmith.llm import source_divergence as sd


def compare_all(rows):
    """Every pair of sources over every term."""
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ([x or "" for x in r] for r in rows):
        ascii_lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        in_docs[lang].update(set(terms))
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        shares = {}
        for key in [lang, *((lang, s) for s in sources)]:
            total = sum(counts[key][t] for t in kept)
            shares[key] = {t: 1 + 10**9 * (counts[key][t] + 1) // (total + len(kept)) for t in kept}
        f = lambda t, a, b: (shares[a][t] - shares[b][t]) ** 2 // shares[b][t]
        for s in sources:
            pairs = [(-sum(f(t, (lang, s), (lang, o)) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-f(t, (lang, s), lang), t.encode()) for t in kept if counts[lang, s][t] and shares[lang, s][t] > shares[lang][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                result |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return result


@pytest.fixture
def rows(rng, prose):
    common = prose(400).split()
    sources = ["a", "b", "ß", "é", "z", "", None]
    found = [(" ".join(rng.choices(common, k=rng.randint(1, 60))) + rng.choice(["", "İX ü-Ü", " 12"]), rng.choice(["en", "en", "en", "de", None]), rng.choice(sources)) for _ in range(400)]
    return found + found[:20] + [(None, "en", "no words"), ("12 34", "xx", "p"), ("rare", "xx", "q"), ("!", "one", "only"), (" ".join(common) * 50, "de", "long")]


@pytest.mark.parametrize("held", [None, 50])
def test_equals_comparison_of_all_terms(spark, rows, held, monkeypatch):
    if held:  # tasks pass their counts on many times
        monkeypatch.setattr(sd, "HELD_TERMS", held)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, value int, term string").repartition(3)
    found = sd.audit_sources(docs).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == compare_all(rows)


def test_tree_counts_each_node_once_per_ancestor():
    row = lambda *counts: [(place, 10 * n, 10) for place, n in enumerate(counts) if n]
    tree = sd.PatternTree("en")
    for words, counts in ((4, (2, 3, 5)), (6, (2, 3, 7)), (1, (2, 0, 7))):
        tree.insert(row(*counts), words)
    tree.leave(0)
    assert sorted(tree.times) == [1, 4, 4, 6, 6, 10]


def test_pairs_passed_on_early_add_up(rng, monkeypatch):
    row = lambda: [{"place": place, "p": rng.randint(20, 40), "p0": 10 + place} for place in range(6) if rng.random() < 0.5] or [{"place": 7, "p": 9, "p0": 8}]
    rows = sorted(({"lang": lang, "row": row(), "words": rng.randint(1, 9)} for lang in ("de", "en") for _ in range(200)), key=lambda r: (r["lang"], [tuple(x.values()) for x in r["row"]]))
    batches = [pa.RecordBatch.from_pylist(rows[i : i + 70]) for i in range(0, len(rows), 70)]

    def sums():
        found = Counter()
        for batch in sd._pair_nodes(iter(batches)):
            for r in batch.to_pylist():
                found[r["lang"], r["place"], r["other"]] += r["value"]
        return found

    at_once = sums()
    monkeypatch.setattr(sd, "HELD_PAIRS", 10)
    assert sums() == at_once and len(at_once) == 60


def test_no_documents(spark):
    assert sd.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
