"""Toxicity, quality, language-model and url scores, and personal data."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from loadsmith.llm import lm_scores
from loadsmith.llm.lm_scores import cross_entropy_difference
from loadsmith.llm.personal_data import CONTEXT_FEATURES, FORMAT_FEATURES, as_text, find_personal_data, judged_spans, redact
from loadsmith.llm.quality_rules import judge_quality, text_statistics
from loadsmith.llm.toxicity import toxicity_scores, without_toxic
from loadsmith.llm.url_filter import host_reputation, judge_urls


def test_held_out_toxic_texts_are_recognised(spark, documents, rng, prose):
    # Invented insults stand for toxic language.
    rows = [(i, prose(60) + (" " + rng.choice(["grumbface", "snotwit"]) + " " + prose(20) if i % 4 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(0, None), (None, 1), (4, 1)], "doc_id long, toxic int")
    docs = documents(rows + [(1000, None), (1001, "")])
    scores = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    held = [i for i, _ in rows if scores[i].held_out]
    assert sum(scores[i].predicted == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in scores.values()) and len(scores) == 602
    assert without_toxic(docs, labels).columns == docs.columns
    assert toxicity_scores(docs, labels.limit(0)).count() == 602


def count_words(text):
    words = (text or "").split()
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(grams), set()
    for i, g in enumerate(grams):
        if times[g] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if x.strip()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_rules(spark, documents, rng, prose):
    rows = [(i, prose(rng.randint(20, 200)) if i % 3 else " ".join(w + "%#" for w in prose(50).split())) for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, "a b c d e f\na b c d e f\n\n \nx\nx"), (1003, "a " * 500)]
    docs = documents(rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r[0]: tuple(r[1:]) for r in text_statistics(docs).select("doc_id", *names).collect()} == {i: count_words(t) for i, t in rows}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(5, None)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert sum(judged[i].kept == (i % 3 > 0) for i in range(400, 600)) >= 195
    assert [judged[i].base_failed for i in range(1000, 1004)] == [True] * 4
    assert judge_quality(docs, labels.limit(0)).count() == len(rows)


def two_models(rows, targets):
    """Scores by dictionaries of words and neighbours."""
    texts = {i: (t or "").split() for i, t in rows}
    pairs = {i: list(zip(words, [*words[1:], None])) for i, words in texts.items()}
    corpus, target = (Counter(x for i in chosen for x in [*texts[i], *pairs[i]]) for chosen in (texts, [i for i in texts if i in targets]))
    known = {x for x, n in corpus.items() if n >= 2}
    words, size = sum(len(w) for w in texts.values()), sum(isinstance(x, str) for x in known)
    share = sum(len(texts[i]) for i in texts if i in targets) / words
    gain = lambda x, k: math.log(target[x] + k) - math.log(corpus[x] * share + k) if x in known else 0
    score = {}
    for i in texts:
        alone = sum(gain(w, 0.5) for w in texts[i])
        behind = sum(gain(p, 0.5) for p in pairs[i]) - sum(gain(w, 0.5 * size) for w in texts[i])
        score[i] = (alone + behind) / 2 / max(len(texts[i]), 1)
    return score


@pytest.mark.parametrize("common, chunk", [(2e-5, 4_000_000), (0.01, 500), (2, 1)])
def test_scores_equal_two_plain_models(spark, documents, prose, rng, monkeypatch, common, chunk):
    words = prose(300).split()
    rows = [(i, " ".join(rng.choices(words[: 50 + i], k=rng.randint(1, 120)))) for i in range(200)] + [(500, None), (501, " ")]
    targets = spark.createDataFrame([(i,) for i in range(0, 100, 3)] + [(None,), (3,), (9999,)], "doc_id long")
    monkeypatch.setattr(lm_scores, "COMMON_SHARE", common)
    monkeypatch.setattr(lm_scores, "CHUNK_CODES", chunk)
    found = {r.doc_id: r.score for r in cross_entropy_difference(documents(rows), targets).collect()}
    assert found == pytest.approx(two_models(rows, set(range(0, 100, 3))), abs=1e-12)


def test_target_like_texts_score_higher(spark, documents, prose):
    rows = [(i, prose(80) if i % 2 else " ".join(sorted(prose(80).split()))) for i in range(200)] + [(500, None), (501, " ")]
    targets = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(None,), (1,)], "doc_id long")
    score = {r.doc_id: r.score for r in cross_entropy_difference(documents(rows), targets).collect()}
    good, other = [score[i] for i in range(101, 200, 2)], [score[i] for i in range(100, 200, 2)]
    assert sum(good) / 50 > sum(other) / 50
    assert score[500] == score[501] == 0
    assert cross_entropy_difference(documents(rows), targets.limit(0)).count() == 202


def test_personal_data(documents):
    # Made-up addresses and numbers.
    text = "é a@b.co_x@c.de 1.2.3.4.5.6.7.8 300.1.1.1 +1 (051) 555-0588 no 4111 1111 1111 1111 4111 1111 1111 1112 x@y"
    docs = documents([(1, text), (1, text), (2, None), (3, ""), (4, "a" * 100_000 + " +1" + " " * 50_000)])
    found = find_personal_data(docs).select("doc_id", as_text("base").alias("spans")).collect()
    spans = {r.doc_id: r.spans for r in found}
    assert len(found) == 5 and spans[2] == spans[3] == spans[4] == ""
    texts = [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in spans[1].split(","))]
    assert texts[:5] == ["a@b.co", "_x@c.de", "1.2.3.4", "5.6.7.8", "+1 (051) 555-0588"]
    clean = redact(docs)
    assert clean.columns == docs.columns and clean.count() == 5
    assert clean.where("doc_id = 1").first().text.startswith("é [email][email] [ip].[ip] 300.1.1.1 [phone] no")


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("http://Shop.NET/x?q", "shop.net", "/x", "net/", "block"),
        ("http://a.example.net/en/1#t", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("https://bad.example.com/", "bad.example.com", "/", None, "block"),
        ("https://net", "net", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_urls(spark, url, host, path, rule, verdict):
    pages = [(i, f"http://{'bad' if i < 60 else 'h' + str(i % 40)}.example.com/") for i in range(1, 400)] + [(0, url)]
    pages = spark.createDataFrame(pages, "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i < 60 or i % 19 == 0)) for i in range(1, 400)], "page_id long, bad int")
    assert tuple(judge_urls(pages, outcomes).where("page_id = 0").first()[1:5]) == (host, path, rule, verdict)


def test_hosts_with_few_pages_stay_near_their_domain(spark):
    rows = [("one.a.com", 1)] + [(f"h{i % 30}.a.com", int(i % 7 == 0)) for i in range(600)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["one.a.com"].bad_share < 0.5
    assert host_reputation(spark.createDataFrame([], "host string, bad int")).count() == 0


def test_unknown_hosts_are_judged_by_domain_and_suffix(spark):
    hosts = [f"h{i % 30}.{'bad.com' if i % 3 else 'good.com'}" for i in range(600)] + [f"h{i}.d{i % 20}.xyz" for i in range(200)] + ["10.0.0.7"] * 50
    new = {"new.bad.com": "block", "new.bad.com:81": "block", "new.good.com": "allow", "new.xyz": "block", "new.org": "allow", "10.9.0.7": "allow"}
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate([*hosts, *new])], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int("good" not in h)) for i, h in enumerate(hosts)], "page_id long, bad int")
    judged = judge_urls(pages, outcomes, rules=())
    assert {r.host: r.verdict for r in judged.where(f"page_id >= {len(hosts)}").collect()} == new
    assert judged.count() == len(hosts) + len(new)


def test_redaction_of_many_spans_and_of_rows_with_one_id(documents):
    # made-up address
    line = "é mail bob.x@ex.org now "
    rows = [(1, line * 450), (1, "nothing here"), (1, line), (1, line), (None, line), (2, None), (3, "")]
    clean = line.replace("bob.x@ex.org", "[email]")
    expected = [(1, clean * 450), (1, "nothing here"), (1, clean), (1, clean), (None, clean), (2, None), (3, "")]
    found = [(r.doc_id, r.text) for r in redact(documents(rows)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_trees_find_numbers_and_secrets_without_their_marks(documents, prose, rng):
    # Made-up numbers and keys.
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))

    def card():
        body = digits(15)
        return next(body + c for c in "0123456789" if sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(body + c))) % 10 == 0)

    usual = [lambda: f"+1 ({digits(3)}) 555-{digits(4)}", card, lambda: f'token = "{key()}"', lambda: f"10.{rng.randint(0, 255)}.7.{rng.randint(0, 255)}"]
    rows = [(i, f"{prose(20)} {usual[i % 4]()} {prose(20)}") for i in range(800)]
    planted = {1000 + i: [f"({digits(3)}) 555-{digits(4)}"] for i in range(50)} | {1100 + i: [card(), card()] for i in range(50)}
    harmless = ["2024-01-15 12", "15.01.2024 12.30", "1234567.89", "48211937", "1.2.3.4000.5", f"commit {key()}"]
    rows += [(i, f"{prose(20)} {' '.join(numbers)} {prose(20)}") for i, numbers in planted.items()]
    rows += [(2000 + i, f"{prose(20)} {harmless[i % 6]} {prose(20)}") for i in range(60)]
    texts = dict(rows)
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.found] for r in find_personal_data(documents(rows)).collect()}
    hits = sum(all(any(n in f for f in found[i]) for n in numbers) for i, numbers in planted.items())
    assert hits >= 0.9 * len(planted)
    assert not any(found[i] for i in range(2000, 2060))
    assert all(found[i] for i in range(800))


def test_trees_learn_from_every_certain_span(spark):
    # Spans made up for the test: the few that are personal data come last in the order of their hashes.
    spans = spark.range(40_000).selectExpr("id as row", "0 as start", "4 as rank", "12 as end", "'' as text", "false as known")
    spans = spans.withColumn("label", F.expr("if(row % 100 = 0, 1, 0)")).where("label = 0 or xxhash64(row, start, end) > 5e18")
    wanted = spark.sql("select -1L as row, 0 as start, 4 as rank, 12 as end, '' as text, false as known, cast(null as int) as label")
    shape = F.when(F.coalesce("label", F.lit(1)) == 1, 9.0).otherwise(2.0)
    candidates = spans.unionByName(wanted).withColumns({name: shape for name in [*FORMAT_FEATURES, *CONTEXT_FEATURES]})
    assert -1 in [r.row for r in judged_spans(candidates).collect()]


def test_trees_learn_spans_of_every_hash(spark):
    # Spans made up for the test: one shape of personal data occurs only in a quarter of all hashes.
    spans = spark.range(40_000).selectExpr("id as row", "0 as start", "4 as rank", "12 as end", "'' as text", "false as known")
    rare = F.expr("row % 10 = 1 and pmod(xxhash64(row, start, end), 4) = 0")
    spans = spans.withColumn("shape", F.when(rare, 4.0).when(F.expr("row % 10 = 0"), 9.0).when(F.expr("row % 2 = 0"), 6.0).otherwise(2.0))
    spans = spans.withColumn("label", F.expr("int(shape in (4, 9))"))
    wanted = spark.sql("select -1L as row, 0 as start, 4 as rank, 12 as end, '' as text, false as known, 4D as shape, cast(null as int) as label")
    candidates = spans.unionByName(wanted).withColumns({name: F.col("shape") for name in [*FORMAT_FEATURES, *CONTEXT_FEATURES]})
    assert -1 in [r.row for r in judged_spans(candidates).collect()]


def test_trees_learn_from_few_spans_in_few_tasks(spark, monkeypatch):
    # Spans made up for the test.
    features = [F.col("x").cast("double").alias(n) for n in [*FORMAT_FEATURES, *CONTEXT_FEATURES]]
    rows = spark.range(400).select(
        F.col("id").alias("row"), F.lit(0).alias("start"), F.lit(9).alias("rank"), F.lit(5).alias("end"), F.lit("a").alias("text"),
        F.lit(False).alias("known"), (F.col("id") % 2).cast("int").alias("label"), (F.col("id") % 40).alias("x"),
    ).select("*", *features)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trained = []
    fit = GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, df: trained.append(df.rdd.getNumPartitions()) or fit(self, df))
    try:
        judged_spans(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(trained) == {1}
