"""Find passages that repeat across documents with a sparse suffix array.

A full suffix array would hold one suffix per word.  Here a suffix is kept only
where the text itself selects it: at the smallest n-gram hash (the minimiser) of
each window.  Two copies of a passage select the same places, so every repeat of
the least length holds a common one.  All kept suffixes are sorted over the
cluster, each is compared with its neighbours from other documents, and matches
are extended word by word to the right and to the left.  Where more suffixes share an
n-gram than are compared, a partner may lie behind those that share more text to the
right.  There, every window of the least length around the n-gram is looked up by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.llm.words import STEP, mix, ngram_hashes, word_hashes
from loadsmith.session import new_run_folder
from loadsmith.sources.tables import table_path

LEAST_WORDS = 50
SEED_WORDS = 8
WINDOW = LEAST_WORDS - SEED_WORDS + 1
LEFT = LEAST_WORDS - SEED_WORDS
#: Documents on either side of a sorted suffix that it is compared with.
NEIGHBOURS = 4
SUFFIX = "suffix binary, left binary, doc_id long, position long"
FOUND = f"start long, end long, crowded boolean, {SUFFIX}"


def minimisers(grams: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the smallest hash, the first of equals, in every window."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    place = np.uint64(max(1, int(len(grams)).bit_length()))
    value = (grams >> place << place) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        value = np.minimum(value[:-step], value[step:])
        width += step
    at = (value & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    return at[np.r_[True, at[1:] != at[:-1]]]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each kept suffix: its n-gram hash and next words, and the words to its left, as 16-bit codes."""
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = word_hashes(text)
            if len(words) < LEAST_WORDS:
                continue
            grams = ngram_hashes(words, SEED_WORDS)
            at = minimisers(grams)
            # code 0 stands for places outside the text and never matches
            short = np.r_[np.zeros(LEFT, np.uint16), (words >> np.uint64(48)) % np.uint64(65535) + np.uint64(1), np.zeros(LEAST_WORDS, np.uint16)].astype(np.uint16)
            right = short[at[:, None] + np.arange(LEFT, LEFT + LEAST_WORDS)]
            left = short[at[:, None] + np.arange(LEFT - 1, -1, -1)]
            suffix = np.hstack([grams[at].astype(">u8").view(np.uint8).reshape(-1, 8), right.view(np.uint8)])
            yield pa.RecordBatch.from_arrays(
                [_binary(suffix), _binary(left.view(np.uint8)), pa.array(np.full(len(at), doc_id)), pa.array(at)],
                ["suffix", "left", "doc_id", "position"],
            )


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = (np.arange(len(rows) + 1) * rows.shape[1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over sorted suffixes: the repeated span around each, and the suffixes at the ends of the partition.

    Neighbouring suffixes of one document form a run.  A suffix is compared with the
    nearest one of each of the ``NEIGHBOURS`` runs on either side.  The first and last runs
    of a partition have neighbours in other partitions.
    """
    kept: pa.Table | None = None
    first = True
    for batch in _with_end(batches):
        rows = pa.Table.from_batches([batch]) if batch is not None else None
        table = rows if kept is None else kept if rows is None else pa.concat_tables([kept, rows])
        if table is None or not table.num_rows:
            continue
        table = table.combine_chunks()
        doc = table.column("doc_id").to_numpy()
        starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        bounds = np.r_[starts, len(doc)]
        if rows is not None and len(starts) <= 2 * NEIGHBOURS:
            kept = table
            continue
        # the kept runs were compared before, unless the partition starts with them
        low = 0 if first else min(NEIGHBOURS, len(starts))
        high = len(starts) - NEIGHBOURS if rows is not None else len(starts)
        yield from _spans(table, doc, bounds, low, high)
        if first:
            yield from _whole(table.slice(0, bounds[min(NEIGHBOURS, len(starts))]), False)
        if rows is None:
            yield from _whole(table.slice(bounds[max(0, len(starts) - NEIGHBOURS)]), False)
        else:
            kept, first = table.slice(bounds[high - NEIGHBOURS]), False


def _with_end(batches):
    yield from batches
    yield None


def _spans(table: pa.Table, doc: np.ndarray, bounds: np.ndarray, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans around the suffixes of the runs from ``low`` to ``high``, and the crowded ones of these suffixes.

    A suffix is crowded if the farthest run it is compared with still shares its n-gram.  Of
    suffixes with equal text on both sides, those of two documents stand for all.
    """
    suffix, left = _matrix(table.column("suffix"), 8 + 2 * LEAST_WORDS), _matrix(table.column("left"), 2 * LEFT).view(np.uint16)
    right = np.ascontiguousarray(suffix[:, 8:]).view(np.uint16)
    position = table.column("position").to_numpy()
    rows, runs = np.arange(bounds[low], bounds[high]), len(bounds) - 1
    run = np.repeat(np.arange(low, high), np.diff(bounds[low : high + 1]))
    before, after = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    crowded, equal_above = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)
    for k in range(1, NEIGHBOURS + 1):
        for above, there, other in ((True, run >= k, bounds[np.maximum(run - k + 1, 0)] - 1), (False, run + k < runs, bounds[np.minimum(run + k, runs)])):
            near = np.flatnonzero(there)
            near = near[(suffix[rows[near], :8] == suffix[other[near], :8]).all(axis=1)]
            if k == NEIGHBOURS:
                crowded[near] = True
            near = near[doc[rows[near]] != doc[other[near]]]
            a, b = rows[near], other[near]
            if above and k <= 2:
                equal_above[near] += (suffix[a] == suffix[b]).all(axis=1) & (left[a] == left[b]).all(axis=1)
            reach, back = _equal_words(right[a], right[b]), _equal_words(left[a], left[b])
            long = reach + back >= LEAST_WORDS
            near = near[long]
            before[near] = np.maximum(before[near], back[long])
            after[near] = np.maximum(after[near], reach[long])
    some = after > 0
    at = position[rows[some]]
    empty = pa.nulls(len(at), pa.binary())
    yield pa.RecordBatch.from_arrays(
        [pa.array(at - before[some]), pa.array(at + after[some]), pa.nulls(len(at), pa.bool_()), empty, empty, pa.array(doc[rows[some]]), pa.array(at)],
        ["start", "end", "crowded", "suffix", "left", "doc_id", "position"],
    )
    yield from _whole(table.take(pa.array(rows[crowded & (equal_above < 2)])), True)


def _whole(rows: pa.Table, crowded: bool) -> Iterator[pa.RecordBatch]:
    """Suffixes with their text, for a later step."""
    for part in rows.to_batches():
        none = pa.nulls(part.num_rows, pa.int64())
        columns = [part.column(c) for c in ("suffix", "left", "doc_id", "position")]
        yield pa.RecordBatch.from_arrays(
            [none, none, pa.array(np.full(part.num_rows, crowded)), *columns], ["start", "end", "crowded", "suffix", "left", "doc_id", "position"]
        )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash for each run of ``LEAST_WORDS`` words that holds the n-gram of a suffix and a word before it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        suffix = _matrix(batch.column("suffix"), 8 + 2 * LEAST_WORDS)
        right, left = np.ascontiguousarray(suffix[:, 8:]).view(np.uint16), _matrix(batch.column("left"), 2 * LEFT).view(np.uint16)
        doc, position = batch.column("doc_id").to_numpy(), batch.column("position").to_numpy()
        after = [np.zeros(len(doc), np.uint64)]
        for k in range(LEAST_WORDS):
            after.append(mix(after[-1] + STEP) + right[:, k])
        before = np.zeros(len(doc), np.uint64)
        for k in range(1, LEFT + 1):
            before = mix(before + STEP) + left[:, k - 1]
            inside = (left[:, k - 1] != 0) & (right[:, LEAST_WORDS - k - 1] != 0)
            window = mix(mix(before) + after[LEAST_WORDS - k])[inside].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(window), pa.array(doc[inside]), pa.array(position[inside] - k)], ["window", "doc_id", "start"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that another document holds too.

    ``docs`` has ``doc_id`` and ``text``; other columns, rows without an id and null texts
    are ignored.  Words lie between white space, A-Z in lower case.  Result:
    ``doc_id``, ``start_word``, ``end_word`` (exclusive) and ``n_words``, with overlapping
    passages joined.  A repeat within one document alone does not count.
    Words are compared by 16-bit codes outside the common n-gram, so an end can be
    a word too far once in 65,535 cases.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "passages")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = ["suffix", "left", "doc_id", "position"]
    suffixes = docs.mapInArrow(_suffixes, SUFFIX).repartitionByRange(*order).sortWithinPartitions(*order)
    suffixes.mapInArrow(_compare, FOUND).write.parquet(f"{folder}/found")
    found = spark.read.schema(FOUND).parquet(f"{folder}/found")
    # a few suffixes of each partition: the neighbours that partition borders had parted
    ends = found.where("not crowded").select("suffix", "left", "doc_id", "position").distinct()
    ends.coalesce(1).sortWithinPartitions(*order).mapInArrow(_compare, FOUND).write.parquet(f"{folder}/across")
    found = found.unionByName(spark.read.schema(FOUND).parquet(f"{folder}/across"))
    windows = found.where("crowded").select("suffix", "left", "doc_id", "position").mapInArrow(_windows, "window long, doc_id long, start long")
    shared = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("window")
    shared.write.parquet(f"{folder}/shared")
    behind = windows.join(spark.read.schema("window long").parquet(f"{folder}/shared"), "window", "left_semi")
    behind = behind.select("doc_id", "start", (F.col("start") + LEAST_WORDS).alias("end"))
    spans = found.where("start is not null").select("doc_id", "start", "end").unionByName(behind).distinct()

    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int"))
    spans = spans.withColumn("passage", F.sum("new").over(by_start))
    joined = spans.groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
    return joined.select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"))


def repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
