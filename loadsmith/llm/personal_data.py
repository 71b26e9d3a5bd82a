"""Find personal data: fixed formats, and more that boosted trees recognise.

Emails, IP addresses, card and phone numbers in their usual formats are found by
patterns and checks.  Looser patterns then propose further spans, which may overlap:
any run of digit groups, the long groups within such runs, and any long token of
letters and digits.  Gradient-boosted trees judge them by format and context.  They
learn from spans whose nature is certain, without seeing what made it certain: a
phone number counts without its country code, a secret without the name before it.  So
they also recognise numbers and secrets that lack these.  A threshold per kind,
calibrated on chances from trees that did not see the span, decides which are added.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.session import checkpoint_root, new_run_folder
from loadsmith.sources.tables import table_path

SPAN = "struct<start:int,rank:int,end:int,text:string>"
#: A span with the text before it and the character after it, up to the next span of its kind.
MATCH = "struct<start:int,rank:int,end:int,text:string,before:string,after:string>"
LEAST_PRECISION = 0.95
LEAST_CHANCE = 0.5
CONTEXT_CHARS = 24
#: Parts of the certain spans, each judged by trees that learned from the others.
PARTS = 4
#: Groups of certain spans that one task learns from: each tree takes dozens of passes over them.
GROUPS_PER_TASK = 10_000
CHUNK_MATCHES = 200


@dataclass(frozen=True)
class Format:
    """A kind of personal data: where it may be, what it looks like and which matches count."""

    kind: str
    hint: str
    pattern: str

    def valid(self, text: Column) -> Column:
        digits = F.regexp_replace(text, "[^0-9]", "")
        if self.kind == "ip":
            part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
            return text.rlike(f"^{part}(?:\\.{part}){{3}}$")
        if self.kind == "card":
            return F.length(digits).between(14, 19) & luhn(digits)
        if self.kind == "phone":
            return F.length(digits).between(10, 15)
        return F.lit(True)


def luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 from 10 on."""
    values = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), lambda d, i: (F.ascii(d) - 48) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


# A match can start only where a run of its first characters starts or where the last match
# ended, which keeps long runs without a match from being tried at every place.
FORMATS = (
    Format("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Format("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Format("card", r"[0-9](?:[\x20-]?[0-9]){13}", r"[0-9](?:[\x20-]?[0-9])++"),
    Format("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
PROPOSED = (
    Format("number", "[0-9]{3}", r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"),
    Format("secret", "[A-Za-z0-9_]{20}", r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+"),
    Format("account", r"[0-9](?:[\x20-]?[0-9]){13}", r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9])"),
)
SECRET = len(FORMATS) + 1
#: Features of ``bare``, a span without its plus sign and the country code set apart behind it.
BARE = r"regexp_replace(text, r'^[+]([0-9]{1,3}[ .-]+(?=[(0-9]))?', '')"
FORMAT_FEATURES = {
    "n_chars": "length(bare)",
    "n_digits": "length(regexp_replace(bare, '[^0-9]', ''))",
    "n_groups": "size(regexp_extract_all(bare, '[A-Za-z0-9]+', 0))",
    "n_letters": "length(regexp_replace(bare, '[^A-Za-z]', ''))",
    "n_switches": "size(split(bare, '(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])'))",
    "n_dots": "length(bare) - length(replace(bare, '.', ''))",
    "first_group": "length(regexp_extract(bare, '[A-Za-z0-9]+', 0))",
    "last_group": "length(regexp_extract(bare, '[A-Za-z0-9]+$', 0))",
}
CONTEXT_FEATURES = {
    "quoted": "int(before rlike '[\"\\']$')",
    "announced": "int(lower(before) rlike '(card|phone|tel|call|fax|mobile|account)[^a-z]*$')",
    "word_before": "int(before rlike '[a-z],? $')",
}
#: What rules a span out as personal data: parts of longer tokens, dates, decimals, versions and named digests.
PART_OF_TOKEN = "before rlike '[A-Za-z0-9_]$' or after rlike '^[A-Za-z0-9_]'"
DATE = (
    "text rlike '^(19|20)[0-9]{2}[-./ ]?(0[1-9]|1[0-2])[-./ ]?([0-2][0-9]|3[01])([^0-9]|$)'"
    " or text rlike '^([0-2]?[0-9]|3[01])[-./ ](0?[1-9]|1[0-2])[-./ ](19|20)[0-9]{2}([^0-9]|$)'"
)
DOTTED = "text rlike '^[0-9]+([.][0-9]+|([.][0-9]+){3,})$'"
#: Longer runs are several numbers.
MOST_DIGITS = 19
DIGEST = "lower(before) rlike '(sha[0-9]*|md5|commit|digest|checksum|hash|uuid|etag)[^a-z]*$'"
SECRET_NAME = "lower(before) rlike '(token|key|secret|password|passwd)[^a-z]*$' and before rlike '[=:][^A-Za-z0-9]*$'"


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def in_chunks(items: Column) -> Column:
    """``items`` in arrays of at most ``CHUNK_MATCHES``."""
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / CHUNK_MATCHES).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * CHUNK_MATCHES + 1, CHUNK_MATCHES))


def spans_of(text: Column, form: Format, rank: int) -> Column:
    """All matches with their places, counted in characters, and the text next to them, from left to right.

    The text between the matches tells where each one starts.  Places are summed up in
    two levels, first over chunks of matches, so that no long array grows match by match.
    """
    matches = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0))
    gaps = F.split(text, form.pattern, -1)
    row = lambda m, g: F.transform(g, lambda gap, i: F.struct(F.get(m, i).alias("m"), gap.alias("gap"), F.substring(F.get(g, i + 1), 1, 1).alias("after")))
    pairs = let(matches, lambda m: let(gaps, lambda g: row(m, g)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{MATCH}>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        end = at + F.length(pair["m"])
        before = F.substring(pair["gap"], -CONTEXT_CHARS, CONTEXT_CHARS)
        span = F.struct(at.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["m"].alias("text"), before.alias("before"), pair["after"].alias("after"))
        return F.when(pair["m"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found")))

    def add_chunk(state: Column, chunk: Column) -> Column:
        inner = F.aggregate(chunk, F.struct(state["at"].alias("at"), F.array().cast(f"array<{MATCH}>").alias("found")), add)
        return let(inner, lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], F.array(s["found"])).alias("found")))

    found = let(pairs, lambda p: F.aggregate(in_chunks(p), start, add_chunk, lambda state: F.flatten(state["found"])))
    return F.when(text.rlike(form.hint), found).otherwise(F.array().cast(f"array<{MATCH}>"))


def _valid_spans(form: Format) -> Column:
    valid = F.filter(f"_{form.kind}", lambda s: form.valid(s["text"]))
    return F.transform(valid, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "rank", "end", "text"))))


def base_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``, the valid spans of all formats by start, and ``proposed``, loose spans with context."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumns({f"_{f.kind}": spans_of(F.col("text"), f, i) for i, f in enumerate(FORMATS + PROPOSED)})
    base = F.sort_array(F.concat(*(_valid_spans(f) for f in FORMATS)))
    proposed = F.concat(*(F.col(f"_{f.kind}") for f in PROPOSED))
    return docs.withColumns({"base": base, "proposed": proposed}).drop(*(f"_{f.kind}" for f in FORMATS + PROPOSED))


def _candidates(found: DataFrame) -> DataFrame:
    """One row per proposed span with its features and, where its nature is certain, a ``label``."""
    # by place, with base spans at their start and proposed ones at their end, the farthest end
    # of a base span so far tells whether one overlaps
    as_row = lambda s, at, own: F.struct(
        at.alias("at"), F.lit(own).alias("own"), *(s[c].alias(c) for c in ("start", "rank", "end", "text")),
        *((F.lit(None).cast("string") if own else s[c]).alias(c) for c in ("before", "after")),
    )
    both = F.concat(F.transform("proposed", lambda s: as_row(s, s["end"], 0)), F.transform("base", lambda s: as_row(s, s["start"], 1)))
    so_far = Window.partitionBy("row").orderBy("at", "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = found.select("row", F.explode(both).alias("s")).select("row", "s.*")
    spans = spans.withColumn("reach", F.max(F.when(F.col("own") == 1, F.col("end"))).over(so_far)).where("own = 0")
    spans = spans.withColumn("bare", F.expr(BARE))
    spans = spans.withColumns({k: F.expr(v).cast("double") for k, v in (FORMAT_FEATURES | CONTEXT_FEATURES).items()})
    known = F.coalesce(F.col("reach") > F.col("start"), F.lit(False))
    secret = F.col("rank") == SECRET
    several = ~secret & (F.col("n_digits") > MOST_DIGITS)
    no_number = several | F.expr(f"{PART_OF_TOKEN} or {DATE} or {DOTTED}") | ((F.col("n_digits") >= 14) & ~luhn(F.regexp_replace("text", "[^0-9]", "")))
    label = F.when(known & several, None).when(known, 1).when(secret & ((F.col("n_digits") == 0) | F.expr(DIGEST)), 0).when(secret & F.expr(SECRET_NAME), 1)
    label = label.when(~secret & no_number, 0)
    return spans.withColumns({"known": known, "label": label.cast("int")}).drop("at", "own", "reach", "bare")


def judged_spans(candidates: DataFrame) -> DataFrame:
    """Proposed spans that nothing rules out and the trees accept; none if the certain ones are all of one class.

    Every certain span counts, for the trees and for the thresholds: these come from chances that
    trees gave which learned from the other parts only.  The features are small numbers, so spans are
    alike in all of them far more often than not, and each such group is one row with its size as weight.
    """
    names = [*FORMAT_FEATURES, *CONTEXT_FEATURES]
    alike = ["part", "rank", "label", *names]
    certain = candidates.where("label is not null").withColumn("part", F.pmod(F.xxhash64("row", "start", "end"), F.lit(PARTS)))
    checkpoint_root(candidates.sparkSession)
    groups = certain.groupBy(*alike).agg(F.count("*").cast("double").alias("weight")).sortWithinPartitions(*alike).checkpoint()
    classes = groups.groupBy("label").agg(F.count_distinct("part").alias("parts"))
    if classes.where("parts > 1").count() < 2:  # trees for some part would learn one class only
        return candidates.where("false").select("row", "start", "rank", "end", "text")
    features = VectorAssembler(inputCols=names, outputCol="features")
    n_groups = groups.count()
    groups = groups.coalesce(-(-n_groups // GROUPS_PER_TASK))
    # split points come from as many rows as the square of the bins
    bins = max(32, math.isqrt(n_groups) + 1)
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxDepth=4, maxIter=10, maxBins=bins, seed=1)

    def scored(learned: DataFrame, rows: DataFrame) -> DataFrame:
        model = trees.fit(features.transform(learned))
        return model.transform(features.transform(rows)).withColumn("chance", vector_to_array("probability")[1])

    apart = reduce(DataFrame.unionByName, (scored(groups.where(f"part <> {i}"), groups.where(f"part = {i}")) for i in range(PARTS)))
    step = F.floor(F.col("chance") * 100).alias("step")
    right = F.sum(F.col("label") * F.col("weight")).alias("right")
    steps = apart.groupBy("rank", step).agg(right, F.sum("weight").alias("n")).orderBy("rank", F.desc("step")).collect()
    so_far, least = {}, {}
    for s in steps:  # at most 101 rows per kind, from the surest down
        right, n = so_far.get(s["rank"], (0, 0))
        so_far[s["rank"]] = right, n = right + s["right"], n + s["n"]
        if right >= LEAST_PRECISION * n:
            least[s["rank"]] = LEAST_CHANCE
        elif least.get(s["rank"]) == LEAST_CHANCE:  # up to here, but not with this step
            least[s["rank"]] = max((s["step"] + 1) / 100, LEAST_CHANCE)
    accepted = F.lit(False)
    for rank, chance in least.items():
        accepted = accepted | ((F.col("rank") == rank) & (F.col("chance") >= chance))
    open_spans = candidates.where("not known and coalesce(label, 1) = 1")
    return scored(groups, open_spans).where(accepted).select("row", "start", "rank", "end", "text")


def _row_id(doc_id: str) -> Column:
    return F.xxhash64(F.col(doc_id).cast("long"), F.coalesce("text", F.lit("")))


def _found(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (equal for equal rows), ``base`` and ``found`` of every row."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "personal-data")
    rows = base_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).withColumn("row", _row_id("doc_id"))
    rows = rows.select("doc_id", "row", "base", "proposed")
    rows.write.parquet(f"{folder}/spans")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/spans")
    candidates = _candidates(rows.where("size(proposed) > 0").dropDuplicates(["row"]))
    candidates.write.parquet(f"{folder}/candidates")
    added = judged_spans(spark.read.schema(candidates.schema).parquet(f"{folder}/candidates"))
    added = added.groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end", "text")).alias("added"))
    found = F.sort_array(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
    return rows.join(added, "row", "left").select("doc_id", "row", "base", found.alias("found"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per document, in characters from 0 with the end exclusive.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and null texts count as empty.
    Result: ``doc_id``, the spans found by format (``base``) and those with the accepted ones
    added (``found``), each an array of start, rank of the kind, end and text, by start.
    Equal rows get equal spans.
    """
    return _found(docs).drop("row")


def kind_of(span: Column) -> Column:
    return F.element_at(F.array(*(F.lit(f.kind) for f in FORMATS + PROPOSED)), span["rank"] + 1)


def as_text(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind_of(s), s["start"], s["end"])), ",")


def _without_spans(text: Column, spans: Column) -> Column:
    """``text`` with kinds in place of spans, put together chunk by chunk so that long texts are not copied per span."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        first = state["at"]
        reach = F.greatest(F.array_max(F.transform(chunk, lambda s: s["end"])), first)

        def add(part: Column):
            def step(inner: Column, s: Column) -> Column:
                gap = F.substring(part, inner["at"] - first + 1, F.greatest(s["start"] - inner["at"], F.lit(0)))
                mark = F.when(s["start"] >= inner["at"], F.concat(F.lit("["), kind_of(s), F.lit("]"))).otherwise("")
                return F.struct(F.greatest(s["end"], inner["at"]).alias("at"), F.concat(inner["out"], gap, mark).alias("out"))

            return F.aggregate(chunk, F.struct(first.alias("at"), F.lit("").alias("out")), step)

        done = let(F.substring(text, first + 1, reach - first), add)
        return let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["parts"], F.array(d["out"])).alias("parts")))

    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(in_chunks(spans), start, add_chunk, rest)


def redact(docs: DataFrame) -> DataFrame:
    """Replace every found span of ``text`` by its kind in brackets; all columns of ``docs`` stay.

    Of overlapping spans the first is named and all are removed.
    """
    found = _found(docs).where("size(found) > 0").select(F.col("row").alias("_row"), F.col("found").alias("_spans")).dropDuplicates(["_row"])
    joined = docs.join(found, _row_id("doc_id") == found["_row"], "left")
    clean = F.when(found["_spans"].isNull(), docs["text"]).otherwise(_without_spans(docs["text"], found["_spans"]))
    return joined.select(*(clean.alias(c) if c == "text" else docs[c] for c in docs.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every row of ``documents``."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size("base") - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{f.kind}") for i, f in enumerate(FORMATS)]
    return found.select("doc_id", *counts, F.sha2(as_text("base"), 256).alias("base_sha256"), as_text("found").alias("spans"))
