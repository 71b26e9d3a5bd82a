"""Learn readable quality rules and apply them as one Spark expression.

Rules are conjunctions of thresholds on text statistics, such as "more than 0.4
symbols a word and fewer than 300 words".  They are found by sequential covering:
a rule grows by the condition that gains most on one part of the labelled texts, is
pruned on the other part, and the texts that it covers are set aside before the next
rule.  The ordered list becomes a ``CASE WHEN`` over columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.sources.tables import table_path

SPACE = "[\\x20\\x09-\\x0D]+"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WORDS = 5
FEATURES = ("n_words", "word_length", "symbols", "capitals", "marks", "dup_lines", "repeats", "distinct")
#: Most labelled texts that rules are learned from, in order of a hash of their id.
TRAINING_ROWS = 20_000
BINS = 20
MOST_RULES = 12
MOST_CONDITIONS = 3
#: A rule must be right this often, and cover this many low-quality texts, on texts it was not grown on.
LEAST_PRECISION = 0.9
LEAST_COVERED = 3


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repeat counts of ``text``, and the ratios that rules use.

    Columns of ``docs`` with the same names are replaced.  A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({"_words": F.array_remove(F.split(text, SPACE), ""), "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_SPACE))})
    rows = rows.withColumns({"_codes": F.transform("_words", lambda w: F.xxhash64(w)), "n_words": F.size("_words").cast("long")})
    last = F.col("n_words").cast("int") - REPEAT_WORDS
    grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("_codes", i + k) for k in range(REPEAT_WORDS))))
    rows = rows.withColumn("_grams", F.when(last > 0, grams))
    # only texts with a repeated window need the places of all windows in order
    repeated = F.size(F.array_distinct("_grams")) < F.size("_grams")
    placed = F.sort_array(F.transform("_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(repeated, placed))
    twice = F.filter("_placed", lambda x, i: (x.g == F.get("_placed", i + 1).g) | (x.g == F.get("_placed", i - 1).g) & (i > 0))
    rows = rows.withColumn("_at", F.sort_array(F.transform(twice, lambda x: x.i)))
    covered = F.transform("_at", lambda p, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get("_at", i + 1) - p, F.lit(REPEAT_WORDS))))
    rows = rows.withColumns(
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
            "_distinct": F.size(F.array_distinct("_codes")),
            "_capitals": F.length(text) - F.length(F.translate(text, CAPITALS, "")),
            "_marks": F.length(text) - F.length(F.translate(text, "!?", "")),
        }
    )
    share = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    ratios = {"word_length": share("word_chars"), "symbols": share("n_symbols"), "capitals": share("_capitals"), "marks": share("_marks")}
    ratios |= {"dup_lines": share("n_dup_lines"), "repeats": share("n_repeat_words"), "distinct": share("_distinct")}
    return rows.withColumns(ratios).drop("_words", "_lines", "_codes", "_grams", "_placed", "_at", "_distinct", "_capitals", "_marks")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


def _all(conditions: list[Condition]) -> Column:
    found = F.lit(True)
    for c in conditions:
        found = found & c.column()
    return found


def _gain(bad: int, n: int, bad_before: int, n_before: int) -> float:
    """Information that a condition adds about the low-quality texts that it keeps (FOIL's measure)."""
    return bad * (math.log2(bad / n) - math.log2(bad_before / n_before)) if bad else 0.0


def learn_rules(statistics: DataFrame) -> list[list[Condition]]:
    """Rules for low quality from the features and ``quality`` (0 or 1) of at most ``TRAINING_ROWS`` texts.

    Without both classes there is nothing to learn and the list is empty.
    """
    sample = statistics.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = sample.select(*FEATURES, (F.col("quality") == 0).cast("int").alias("bad"), (F.abs(F.xxhash64("doc_id", F.lit(1))) % 3 > 0).alias("growing"))
    rows = rows.repartition(4, *FEATURES).persist()
    try:
        points = [k / BINS for k in range(1, BINS)]
        cuts = {}
        for bad in (0, 1):
            found = rows.where(F.col("bad") == bad).agg(*(F.percentile_approx(f, points, 1000).alias(f) for f in FEATURES)).first()
            for f in FEATURES:
                cuts[f] = sorted({*cuts.get(f, []), *map(float, found[f] or [])})
        rules: list[list[Condition]] = []
        left = rows
        while len(rules) < MOST_RULES:
            rule = _prune(left.where("not growing"), _grow(left.where("growing"), cuts))
            if not rule:
                break
            rules.append(rule)
            left = left.where(~_all(rule))
        return rules
    finally:
        rows.unpersist()


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        inside = rows.where(_all(rule))
        # one pass counts every feature's bins; sums over the bins give the counts of each threshold
        bins = F.array(*(F.struct(F.lit(f).alias("f"), sum(((F.col(f) > c).cast("int") for c in cuts[f]), F.lit(0)).alias("b")) for f in FEATURES))
        counts = inside.select("bad", F.explode(bins).alias("x")).groupBy("x.f", "x.b").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
        n, bad = sum(r.n for r in counts if r.f == FEATURES[0]), sum(r.bad for r in counts if r.f == FEATURES[0])
        if not bad or bad == n:
            break
        best, chosen = 0.0, None
        for f in FEATURES:
            for k, cut in enumerate(cuts[f]):
                upper = [r for r in counts if r.f == f and r.b > k]
                more, more_bad = sum(r.n for r in upper), sum(r.bad for r in upper)
                for above, size, found in ((True, more, more_bad), (False, n - more, bad - more_bad)):
                    gain = _gain(found, size, bad, n)
                    if gain > best:
                        best, chosen = gain, Condition(f, above, cut)
        if not chosen:
            break
        rule.append(chosen)
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The shortest start of a rule that is precise enough on other texts; empty if none is."""
    if not rule:
        return []
    sums = []
    for k in range(1, len(rule) + 1):
        inside = _all(rule[:k]).cast("int")
        sums += [F.coalesce(F.sum(inside), F.lit(0)), F.coalesce(F.sum(inside * F.col("bad")), F.lit(0))]
    counts = rows.agg(*(s.alias(f"c{i}") for i, s in enumerate(sums))).first()
    for k in range(1, len(rule) + 1):
        n, bad = counts[2 * k - 2], counts[2 * k - 1]
        if bad >= LEAST_COVERED and bad >= LEAST_PRECISION * n:
            return rule[:k]
    return []


def rule_number(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that fits, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        found = F.when(_all(rules[k - 1]), k).otherwise(found)
    return found


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  A
    document fails the base rules with fewer than 10 words or more than 20% of its words in
    repeated windows; ``kept`` is false then, or if a learned rule (``failed_rule``) fits.
    Repeated labels count once, as low quality if any says so.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rules = learn_rules(text_statistics(docs.join(F.broadcast(chosen), "doc_id")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = text_statistics(docs).withColumns({"base_failed": failed, "failed_rule": rule_number(rules)})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule",
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, by rules learned from ``labels``."""
    return judge_quality(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "labels")))
