"""Exact Jaccard self-join of documents on word shingles.

The join is size-aware.  A *light* set enumerates its subsets of the sizes that
an overlap with a partner can have, so two linked sets meet in a common subset.
A *heavy* set would have too many; it is cut by hash range into more blocks
than a partner may differ in, and posts each block to an inverted list, so two
linked sets meet in a block that is the same in both.  The size at which a set
turns heavy is where enumerating starts to cost more than posting.

Sets that meet are only candidates.  Histograms of their hashes bound from below how
much two of them differ, which rules most chance meetings out.  The others are
gathered into loose components, and within each the overlaps are counted exactly by
scanning the inverted lists of single shingles.  Exact copies are one set throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.llm.components import connected_components
from loadsmith.llm.words import few_texts, mix, ngram_hashes, word_hashes
from loadsmith.session import new_run_folder
from loadsmith.sources.tables import table_path

LIGHT, HEAVY = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Shingles of the sets that one task compares on either side.
CHUNK_SHINGLES = 500_000
#: Fewest buckets of a histogram, and the mean number of shingles from which one has twice as many.
BUCKETS = 64
BUCKET_SHINGLES = 8
SIGNATURES = "doc_id long, n_shingles long, set_id long, keys array<long>, histogram binary"


@dataclass(frozen=True)
class JoinRule:
    """Sets link when ``100 * intersection >= percent * union``."""

    shingle_words: int = 5
    percent: int = 80

    def least_overlap(self, size: int) -> int:
        """The smallest intersection that a set of this size can have with a linked one."""
        return -(-size * self.percent // 100)

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def class_factor(self) -> float:
        """Heavy sets of similar size are cut alike; a class spans more than two linked sets can differ."""
        return 125 / self.percent

    def n_subsets(self, size: int) -> int:
        return sum(math.comb(size, k) for k in range(size - self.least_overlap(size) + 1))

    def boundary(self) -> int:
        """Smallest heavy size: enumerating its subsets costs more rows than two postings a shingle."""
        size = 1
        while self.n_subsets(size) <= 2 * size:
            size += 1
        return size


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles; a shorter text is one shingle."""
    words = word_hashes(text)
    if 0 < len(words) < n:
        return ngram_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(ngram_hashes(words, n))


@np.errstate(over="ignore")
def set_code(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


@np.errstate(over="ignore")
def light_keys(shingles: np.ndarray, rule: JoinRule, largest: int) -> np.ndarray:
    """Keys of all subsets with at least the overlap of a linked pair and at most ``largest`` members."""
    size = len(shingles)
    member = mix(shingles)
    sums = [(member.sum(), 0)]
    found = [member.sum()] if size <= largest else []
    for dropped in range(1, size - rule.least_overlap(size) + 1):
        sums = [(s - member[i], i + 1) for s, start in sums for i in range(start, size)]
        if size - dropped <= largest:
            found += [s for s, _ in sums]
    return mix(np.array(found, np.uint64) + LIGHT)


@np.errstate(over="ignore")
def heavy_keys(shingles: np.ndarray, rule: JoinRule, smallest: int) -> np.ndarray:
    """Keys of the blocks of a set, for each size class in which it can meet a partner.

    A linked pair differs in at most ``d`` shingles, so of ``d + 1 + spare`` blocks
    more than ``spare`` are the same in both.  A set with at most ``spare`` empty
    blocks therefore leaves those out; one with more posts them too.
    """
    size, member, keys = len(shingles), mix(shingles), []
    own = int(math.log(size / smallest) / math.log(rule.class_factor()) + 1e-9)
    for c in (own - 1, own):
        end = math.ceil(smallest * rule.class_factor() ** (c + 1)) + 1
        if c < 0 or size > rule.largest_partner(end):
            continue
        differ = rule.largest_partner(end) * (100 - rule.percent) // 100
        spare = 1 + differ // 25
        blocks = differ + 1 + spare
        at = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        base = HEAVY * np.uint64(2 * c + 1)
        keys.append(mix(np.add.reduceat(member, starts) + mix(base + at[starts])))
        if blocks - len(starts) > spare:
            keys.append(mix(mix(base + np.setdiff1d(np.arange(blocks, dtype=np.uint64), at[starts]))))
    return np.concatenate(keys)


def candidate_keys(shingles: np.ndarray, rule: JoinRule) -> np.ndarray:
    heavy_from, size = rule.boundary(), len(shingles)
    keys = [shingles[:0]]
    if size and size <= rule.largest_partner(heavy_from - 1):
        keys.append(light_keys(shingles, rule, heavy_from - 1))
    if size >= heavy_from:
        keys.append(heavy_keys(shingles, rule, heavy_from))
    return np.concatenate(keys)


def histogram(shingles: np.ndarray) -> bytes:
    """Members per hash bucket, 255 at most: two sets differ by at least as much as their histograms.

    Longer sets have more buckets, always a power of two, as full ones look alike by chance.
    """
    buckets = BUCKETS
    while len(shingles) > BUCKET_SHINGLES * buckets:
        buckets *= 2
    return np.minimum(np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets), 255).astype(np.uint8).tobytes()


def folded(counts: bytes, buckets: int) -> np.ndarray:
    """The histogram with fewer buckets; the bound holds for it as well."""
    return np.frombuffer(counts, np.uint8).reshape(-1, buckets).sum(axis=0, dtype=np.int32)


def _possible(rule: JoinRule):
    """Over rows sorted by key: a link from each set to one of those with the key that it can be near to."""

    def near(counts: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        differ = np.abs(counts - others).sum(axis=-1, dtype=np.int64)
        return (100 + rule.percent) * differ <= (100 - rule.percent) * (sizes + other_sizes)

    def links(sets: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        left = np.arange(len(sets))
        while len(left) > 1:
            root, todo, left = left[0], [left[0]], left[1:]
            while todo and len(left):
                i = todo.pop()
                found = near(counts[i], sizes[i], counts[left], sizes[left])
                yield from ((int(sets[j]), int(sets[root])) for j in left[found])
                todo.extend(left[found])
                left = left[~found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in _with_end(batches):
            parts = [b for b in (kept, batch) if b is not None and b.num_rows]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            key = table.column("key").to_numpy()
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            if batch is not None:  # the last list can go on in the next batch
                kept = table.slice(starts[-1]).combine_chunks().to_batches()[0]
                table, ends = table.slice(0, starts[-1]), starts[1:]
                starts = starts[:-1]
            else:
                ends = np.r_[starts[1:], len(key)]
            if not len(starts):
                continue
            sets, sizes = table.column("set_id").to_numpy(), table.column("n_shingles").to_numpy()
            histograms = table.column("histogram").to_pylist()
            lengths, found = np.array([*map(len, histograms)]), set()
            pairs = starts[(ends - starts == 2) & (lengths[starts] == lengths[np.minimum(starts + 1, len(key) - 1)])]
            for buckets in np.unique(lengths[pairs]).tolist():  # lists of two, as most are, at once
                at = pairs[lengths[pairs] == buckets]
                counts = [np.frombuffer(b"".join(histograms[i] for i in part), np.uint8).reshape(-1, buckets).astype(np.int16) for part in (at, at + 1)]
                at = at[near(counts[0], sizes[at], counts[1], sizes[at + 1])]
                found.update(zip(sets[at].tolist(), sets[at + 1].tolist()))
            longer = (ends - starts > 1) & ~np.isin(starts, pairs)
            for a, b in zip(starts[longer].tolist(), ends[longer].tolist()):
                buckets = int(lengths[a:b].min())
                found.update(links(sets[a:b], sizes[a:b], np.array([folded(h, buckets) for h in histograms[a:b]])))
            columns = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return run


def _with_end(batches):
    yield from batches
    yield None


def _signatures(rule: JoinRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in few_texts(batches):
            sizes, sets, keys, counts = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, rule.shingle_words)
                code = set_code(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                sets.append(code)
                # copies of a set in this partition need no further keys
                if code is None or code in seen:
                    keys.append(None)
                    counts.append(None)
                else:
                    seen.add(code)
                    keys.append(candidate_keys(shingles, rule).view(np.int64))
                    counts.append(histogram(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "keys", "histogram"],
            )

    return run


def linked_sets(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, rule: JoinRule) -> tuple[np.ndarray, np.ndarray]:
    """Exact links among sets: each set's root in the group and its number of linked documents.

    Every set scans the inverted lists of its shingles.  ``side`` is 0 or 1 where the
    group compares two chunks with each other, and 2 where it compares one chunk.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    lists = owner[order]
    ends = np.cumsum(np.bincount(shingle))
    lengths = np.diff(ends, prepend=0)
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    first = np.cumsum(size) - size
    for i in range(len(sets)):
        own = shingle[first[i] : first[i] + size[i]]
        own = own[lengths[own] > 1]
        if not len(own):
            continue
        n = lengths[own]
        at = np.repeat(ends[own] - np.cumsum(n), n) + np.arange(n.sum())
        overlap = np.bincount(lists[at], minlength=len(sets))
        near = 100 * overlap >= rule.percent * (size + size[i] - overlap)
        near &= (side != side[i]) | (side == 2)
        near[i] = False
        if near.any():
            links[i] = copies[near].sum()
            near[i] = True
            joined = np.unique(root[near])
            root[np.isin(root, joined)] = joined[0]
    return root, links


def _compare(rule: JoinRule):
    """Over rows sorted by cell: one row per set with its root there and its links."""

    def finish(cell, rows) -> pa.RecordBatch:
        ids = np.array([r[0] for r in rows])
        side = np.array([2 if cell[1] == cell[2] else int(r[2] == cell[2]) for r in rows])
        root, links = linked_sets([r[3] for r in rows], np.array([r[1] for r in rows]), side, rule)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(links)], ["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows, seen = None, [], set()
        for batch in few_texts(batches):
            for loose, low, high, chunk, set_id, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (loose, low, high) != cell:
                    if len(rows) > 1:
                        yield finish(cell, rows)
                    cell, rows, seen = (loose, low, high), [], set()
                if set_id not in seen:
                    seen.add(set_id)
                    rows.append((set_id, copies, chunk, shingle_set(text, rule.shingle_words)))
        if len(rows) > 1:
            yield finish(cell, rows)

    return run


def jaccard_components(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Link near-equal documents and return one row for each with its component.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Result:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by
    links) and ``n_links`` (documents it links with).  Null or blank texts have no
    shingles and link with nothing; a repeated row counts as one more copy; rows
    without a ``doc_id`` keep a null component unless their text links them.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "jaccard")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.mapInArrow(_signatures(rule), SIGNATURES).write.parquet(f"{folder}/signatures")
    signatures = spark.read.schema(SIGNATURES).parquet(f"{folder}/signatures")

    met = signatures.select("set_id", F.explode("keys").alias("key"))
    same_key = Window.partitionBy("key")
    met = met.withColumns({"low": F.min("set_id").over(same_key), "high": F.max("set_id").over(same_key)}).where("low < high")
    # equal lists, as near copies have for most of their blocks, need only one look
    met = met.withColumn("key", F.sum(F.xxhash64("set_id") % 1_000_000_007).over(same_key) * 31 + F.xxhash64("low", "high") % 1_000_000_007)
    histograms = signatures.where("histogram is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("histogram").alias("histogram"))
    lists = met.select("key", "set_id").distinct().join(histograms, "set_id").select("key", "set_id", "n_shingles", "histogram")
    near = lists.repartition("key").sortWithinPartitions("key").mapInArrow(_possible(rule), "a long, b long")
    loose = connected_components(near)

    sets = signatures.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    members = loose.select(F.col("node").alias("set_id"), F.col("root").alias("loose")).join(sets, "set_id")
    chunks = members.groupBy("loose").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    members = members.join(chunks, "loose").withColumn("chunk", F.expr("int(pmod(set_id, chunks))"))
    members = members.withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    cells = members.join(docs, "doc_id").select(
        "loose", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "set_id", "copies", "text"
    )
    compared = cells.repartition("loose", "low", "high").sortWithinPartitions("loose", "low", "high")
    compared.mapInArrow(_compare(rule), "a long, b long, n long").write.parquet(f"{folder}/links")
    links = spark.read.schema("a long, b long, n long").parquet(f"{folder}/links")

    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_id")
    degree = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("n"))
    sets = sets.join(roots, "set_id", "left").join(degree, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = sets.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    sets = sets.join(smallest, "root").select(
        "set_id", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signatures.join(sets, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def without_near_copies(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest ``doc_id``."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-copies")
    jaccard_components(docs, rule).select("doc_id", "component_id").write.parquet(f"{folder}/components")
    found = spark.read.schema("doc_id long, component_id long").parquet(f"{folder}/components")
    kept = docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the ``documents`` table that share 90% of their three-word shingles."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return jaccard_components(docs, JoinRule(shingle_words=3, percent=90))
