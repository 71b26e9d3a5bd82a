"""Near copies, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import pytest

from loadsmith.llm.decontamination import contaminated_documents, without_leaks
from loadsmith.llm.jaccard_join import JoinRule, _signatures, jaccard_components, without_near_copies
from loadsmith.llm.repeated_passages import repeated_passages
from loadsmith.llm.words import kept


def edited(rng, words, share):
    return [w if rng.random() > share else "changed" for w in words]


@pytest.fixture
def copies(rng, prose):
    rows, n = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One"), (5, "one two"), (6, "one two")], 7
    for size in [*range(3, 26), 60, 150, 400]:
        base = prose(size).split()
        for share in (0, 0, 0.01, 0.03, 0.06):
            rows.append((n, " ".join(edited(rng, base, share))))
            n += 1
        rows.append((n, " ".join(base[:-1])))
        n += 1
    return rows


def brute_force(rows, rule):
    sets, root, links = {}, {}, defaultdict(int)
    for i, text in rows:
        words = (text or "").lower().split()
        n = rule.shingle_words
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        root[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i], links[i]) for i in sets}


@pytest.mark.parametrize("rule", [JoinRule(3, 90), JoinRule(5, 80)])
def test_components_equal_brute_force(documents, copies, rule):
    got = {r[0]: tuple(r[1:]) for r in jaccard_components(documents(copies), rule).collect()}
    assert got == brute_force(copies, rule)


def test_one_document_of_each_component_stays(documents, copies):
    docs = documents(copies + copies[-1:])
    kept = without_near_copies(docs)
    components = {v[1] for v in brute_force(copies, JoinRule()).values()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(components)
    assert kept.columns == docs.columns
    assert without_near_copies(docs.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(documents, prose):
    shared, longer = prose(55).split(), prose(300).split()
    rows = [(0, None), (1, "short"), (2, "a " * 300)]
    for i in range(3, 40):
        part = shared if i % 3 else longer[: 60 + 5 * i]
        # words around the passage that no other document has
        rows.append((i, " ".join([*(w + str(i) for w in prose(30 + i).split()), *part, *(w + str(i) for w in prose(i).split())])))
    rows += [(50, prose(400)), (51, rows[5][1])]
    where = defaultdict(set)
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - 49):
            where[tuple(words[k : k + 50])].add(i)
    want = defaultdict(set)
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - 49):
            if len(where[tuple(words[k : k + 50])]) > 1:
                want[i].update(range(k, k + 50))
    got = defaultdict(set)
    for r in repeated_passages(documents(rows)).collect():
        got[r.doc_id].update(range(r.start_word, r.end_word))
    assert got == want
    assert repeated_passages(documents(rows).limit(0)).count() == 0


def test_passages_that_end_in_a_frequent_text_are_found(documents, prose):
    frequent = prose(40)
    rows = [(i, f"{prose(60)} {frequent} {prose(60)}") for i in range(100)]
    pairs = {}
    for i in range(100, 140, 2):
        start = prose(20)
        for k in (i, i + 1):
            rows.append((k, f"{prose(60)} {start} {frequent} {prose(60)}"))
            pairs[k] = (60, 120)
    found = {r.doc_id: (r.start_word, r.end_word) for r in repeated_passages(documents(rows)).collect()}
    assert found.keys() == pairs.keys()
    # words next to a passage can be equal by chance
    assert all(found[k][0] <= 60 and found[k][1] >= 120 and found[k][1] - found[k][0] <= 63 for k in pairs)


def test_edited_benchmark_items_are_found(spark, documents, rng, prose):
    items = [(i, prose(40)) for i in range(20)] + [(20, None), (21, "too short"), (22, None)]
    benchmark = spark.createDataFrame([*items, (99, items[0][1])], "item_id long, text string")
    rows = [(i, " ".join([prose(80), *edited(rng, items[i][1].split(), 0.1), prose(50)])) for i in range(20)]
    clean = [(100 + i, prose(200)) for i in range(20)] + [(200, None), (201, ""), (202, items[3][1][:30])]
    docs = documents(rows + clean)
    found = contaminated_documents(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert all(0.5 <= r.score <= 1 for r in found)
    assert without_leaks(docs, benchmark).count() == len(clean)
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_edited_copies_are_found_beside_exact_ones(spark, documents, rng, prose):
    items = [(i, prose(50)) for i in range(40)]
    exact = [(i, " ".join([prose(60), text, prose(60)])) for i, text in items]
    changed = []
    for i, text in items:
        words = text.split()
        for k in rng.sample(range(50), 12):
            words[k] = "changed"
        changed.append((100 + i, " ".join([prose(60), *words, prose(60)])))
    found = contaminated_documents(documents(exact + changed), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(at + i, i) for at in (0, 100) for i, _ in items}


def test_tasks_on_texts_free_what_others_kept():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": [f"text number {i}" for i in range(1000)]})
    assert kept(("table",), dict) is kept(("table",), dict)
    before = kept(("table",), dict)
    found = list(_signatures(JoinRule())(iter([batch])))
    assert max(b.num_rows for b in found) < 1000 and sum(b.num_rows for b in found) == 1000
    assert kept(("table",), dict) is not before
