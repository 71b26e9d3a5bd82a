"""Measure how far the sources of each language differ in their words.

Every pair of sources is compared over the whole vocabulary, yet almost all words are
absent from most sources.  The value of a pair therefore starts as if both sources had no
word at all, and is corrected where one of them has a word, and again where both have it.
For the last, each word is a row of its sources' shares.  The rows form a
frequent-pattern tree: sources come in a fixed order, rows that start alike share a path,
and every node is compared once with each of its ancestors, however many words pass
through it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.session import new_run_folder
from loadsmith.sources.tables import table_path

LEAST_DOCUMENTS = 3
#: Shares are counted in billionths.
SCALE = 1_000_000_000
TERM_RANKS = 200
#: ASCII letters in lower case and all bytes of other characters; everything else separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
#: Most terms that a task counts before it passes its counts on.
HELD_TERMS = 300_000
HELD_PAIRS = 500_000
COUNTS = "lang string, source string, term binary, n long, docs long"
NODE_PAIRS = "lang string, place int, other int, value long"


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` per language, source and term, pre-aggregated per task.

    Every group also has a row for the empty term, so that groups without terms are known.
    """

    def emit(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, in_docs) in counts.items():
            terms = [b"", *n]
            columns = [repeat(lang, len(terms)), repeat(source, len(terms)), terms, [0, *n.values()], [0, *map(in_docs.__getitem__, n)]]
            types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = {}, 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                n, in_docs = counts.setdefault((lang, source), (Counter(), Counter()))
                terms, before = text.as_py().translate(TERM_BYTES).split(), len(n)
                n.update(terms)
                in_docs.update(set(terms))
                held += len(n) - before
                if held > HELD_TERMS:
                    yield from emit(counts)
                    counts, held = {}, 0
        yield from emit(counts)

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return rows.mapInArrow(run, T.StructType.fromDDL(COUNTS))


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus 1; exact for any counts."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * cast({n} + 1 as decimal(20, 0))) div cast({total} + {terms} as decimal(20, 0))")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


class PatternTree:
    """The path to the current row in the tree of sorted rows, and the pairs of all nodes left behind.

    A node is left when a row no longer starts with its path; its number of words is final
    then, and it is paired with each of its ancestors.  Only the current path and a bounded
    number of pairs are held.
    """

    def __init__(self, lang: str):
        self.lang, self.path, self.words = lang, [], []
        self.nodes, self.ancestors, self.times = [], [], []

    def insert(self, row: list[tuple[int, int, int]], words: int) -> None:
        shared = 0
        for ours, theirs in zip(self.path, row):
            if ours != theirs:
                break
            shared += 1
        self.leave(shared)
        self.path += row[shared:]
        self.words += [0] * (len(row) - shared)
        self.words[-1] += words

    def leave(self, depth: int) -> None:
        while len(self.path) > depth:
            node, words = self.path.pop(), self.words.pop()
            if self.path:
                self.words[-1] += words
                self.nodes += repeat(node, len(self.path))
                self.ancestors += self.path
                self.times += repeat(words, len(self.path))

    def pairs(self) -> pa.RecordBatch | None:
        """Corrections of all pairs so far, summed per pair of sources; they start anew afterwards."""
        if not self.nodes:
            return None
        (place, p, p0), (other, q, q0) = (np.array(side, np.int64).T for side in (self.nodes, self.ancestors))
        times = np.array(self.times, np.int64)
        f = lambda a, b: (a - b) ** 2 // b
        values = np.concatenate([times * (f(a, b) - f(a, b0) - f(a0, b) + f(a0, b0)) for a, a0, b, b0 in ((p, p0, q, q0), (q, q0, p, p0))])
        place, other = np.r_[place, other], np.r_[other, place]
        order = np.lexsort((other, place))
        place, other = place[order], other[order]
        starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (other[1:] != other[:-1])])
        self.nodes, self.ancestors, self.times = [], [], []
        return pa.RecordBatch.from_arrays(
            [
                pa.array([self.lang] * len(starts), pa.string()), pa.array(place[starts], pa.int32()), pa.array(other[starts], pa.int32()),
                pa.array(np.add.reduceat(values[order], starts)),
            ],
            ["lang", "place", "other", "value"],
        )


def _pair_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree = None
    for batch in batches:
        nodes = batch.column("row").flatten()
        nodes = list(zip(*(pc.struct_field(nodes, c).to_pylist() for c in ("place", "p", "p0"))))
        ends = np.cumsum(batch.column("row").value_lengths()).tolist()
        for lang, start, end, words in zip(batch.column("lang").to_pylist(), [0, *ends], ends, batch.column("words").to_pylist()):
            if tree is None or tree.lang != lang:
                if tree:
                    tree.leave(0)
                    yield from filter(None, [tree.pairs()])
                tree = PatternTree(lang)
            tree.insert(nodes[start:end], words)
            if len(tree.nodes) > HELD_PAIRS:
                yield tree.pairs()
    if tree:
        tree.leave(0)
        yield from filter(None, [tree.pairs()])


def _pair_values(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (the other source) and their exact ``value``."""
    one = groups.select("lang", "source", "place", "p0", "terms")
    two = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"), F.col("p0").alias("q0"))
    pairs = one.join(two, "lang").where("place <> other")
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "p", "p0"))).alias("row"))
    # words with equal rows are one path, and sorted paths share their starts
    paths = rows.groupBy("lang", "row").agg(F.count("*").alias("words")).sortWithinPartitions("lang", "row")
    both = paths.mapInArrow(_pair_nodes, T.StructType.fromDDL(NODE_PAIRS))
    alone = shares.groupBy("lang", "place", "p", "p0").agg(F.count("*").alias("words")).join(two, "lang").where("place <> other")
    exact = lambda value: value.cast("decimal(38, 0)").alias("value")
    # what a word of one source adds when the other has it not, seen from both
    ways = F.inline(F.array(
        F.struct("place", "other", exact(F.col("words") * (divergence("p", "q0") - divergence("p0", "q0")))),
        F.struct(F.col("other").alias("place"), F.col("place").alias("other"), exact(F.col("words") * (divergence("q0", "p") - divergence("q0", "p0")))),
    ))
    total = (
        pairs.select("lang", "place", "other", exact(F.col("terms") * divergence("p0", "q0")))
        .unionByName(alone.select("lang", ways))
        .unionByName(both.select("lang", "place", "other", exact(F.col("value"))))
    )
    sums = total.groupBy("lang", "place", "other").agg(F.sum("value").cast("long").alias("value"))
    return sums.join(pairs.select("lang", "place", "other", "source", "item"), ["lang", "place", "other"]).select("lang", "source", "item", "value")


def audit_sources(docs: DataFrame) -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty text, other columns are
    ignored and repeated rows count each time.  Terms are runs of letters, ASCII ones in lower
    case, that at least 3 documents of the language hold.  With ``p`` a term's smoothed share in
    the source and ``q`` that in what it is compared with, a term adds ``(p - q)**2 / q``, rounded down.

    Result: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has every
    other source of the language with the sum over all terms, also where a language has none
    (0).  Part ``term`` has the 200 terms that the source uses most above its language.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "source-divergence")
    counts = count_terms(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    rows = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("row"))
    rows = rows.where((F.col("docs") >= LEAST_DOCUMENTS) | (F.length("term") == 0))
    rows = rows.select("lang", "term", "in_lang", F.posexplode("row").alias("at", "x"))
    rows.select("lang", "term", "in_lang", "at", "x.*").write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")

    is_term = F.length("term") > 0
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(is_term).alias("held"))
    langs = kept.where(is_term).groupBy("lang").agg(F.count_if(F.col("at") == 0).alias("terms"), F.sum("n").alias("lang_total"))
    groups = groups.join(langs, "lang", "left").fillna(0, ["terms", "lang_total"])
    # common sources first, so that many rows start alike
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("held"), "source"))
    groups = groups.withColumns({"place": place, "p0": F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(1)})
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    shares = kept.where(is_term).join(groups, ["lang", "source"])
    shares = shares.withColumns({"p": share("n", "total", "terms"), "q": share("in_lang", "lang_total", "terms")})
    by_term = shares.where("p > q").select("lang", "source", F.col("term").cast("string").alias("item"), divergence("p", "q").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = by_term.withColumn("rank", ranked).where(F.col("rank") <= TERM_RANKS)
    pairs = _pair_values(shares, groups).withColumn("rank", ranked)
    labelled = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return labelled(pairs, "pair").unionByName(labelled(terms, "term"))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources of the ``documents`` table compared within each language."""
    return audit_sources(spark.read.parquet(table_path(data_dir, "documents")))
