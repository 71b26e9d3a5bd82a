"""Score documents by the cross-entropy difference of two language models.

A target model learns from documents labelled as good and a background model from the
whole corpus.  Both predict each word of a text, and its end, from the word before and from
nothing, over one vocabulary.  Background counts are scaled to the target's size, so that
both are smoothed alike and the difference of their losses tells how much a document reads
like the target and not how rare its words are.

The difference is a sum of one weight per word and per pair of neighbours.  The table of
weights grows with the corpus, so it is never sent to the tasks: words and pairs are cut
into buckets by their hash, and the ones of documents meet the weights of their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.llm.words import STEP, mix, word_hashes
from loadsmith.session import new_run_folder
from loadsmith.sources.tables import table_path

#: Words and pairs that occur less often in the corpus are unknown to both models.
LEAST_COUNT = 2
PAIR_WEIGHT = 0.5
SMOOTHING = 0.5
#: Codes with at least this share of all words are common: at most 500,000 words and as many pairs.
#: Their weights go to every task, so that they make no bucket larger than others.
COMMON_SHARE = 2e-6
#: Codes that a task handles at once, and characters of text per bucket (about 2 million codes).
CHUNK_CODES = 3_000_000
BUCKET_CHARS = 6_000_000
#: Most target ids that are sent to every task instead of joining by id.
BROADCAST_IDS = 2_000_000

END = np.uint64(0x5851F42D4C957F2D)
TARGET, PAIR = np.uint64(1), np.uint64(2)
MODEL = "bucket long, codes binary, n binary, target binary, words long, target_words long, vocabulary long"
PARTS = "bucket long, kind int, chunk long, a binary, b binary, c binary"
SCORES = "doc_id long, n_words long, score double"


def text_codes(text: str | None) -> tuple[np.ndarray, int]:
    """A code for each word and for each pair of neighbours, the end of the text included, and the number of words.

    The two lowest bits are left for the kind of code and for the target's mark.
    """
    words = word_hashes(text)
    if not len(words):
        return words, 0
    pairs = mix(mix(words + STEP) + np.r_[words[1:], END])
    return np.r_[words & ~np.uint64(3), pairs & ~np.uint64(3) | PAIR], len(words)


def _bucket(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket numbers; they rise with the codes."""
    return (codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _pack(values: np.ndarray) -> bytes:
    """First bytes of all values, then second ones, and so on: sorted codes and small counts shrink well this way."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(column: pa.Array, row: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(column[row].as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _rows(columns: dict[str, list], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64()}
    kinds = dict(part.split() for part in schema.split(", "))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], types[k]) for c, k in kinds.items()], list(kinds))


def _starts(codes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, np.int64)


def _count(buckets: int):
    """Occurrences of each code in a chunk of texts, packed by bucket."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        marked = np.sort(np.concatenate(held))
        codes = marked & ~TARGET
        at = _starts(codes)
        n, target, codes = np.diff(np.r_[at, len(codes)]), np.add.reduceat(marked & TARGET, at), codes[at]
        edges = _starts(_bucket(codes, buckets))
        parts = [slice(a, b) for a, b in zip(edges, [*edges[1:], len(codes)])]
        return _rows(
            {
                "bucket": [int(b) for b in _bucket(codes[edges], buckets)],
                "codes": [_pack(codes[p]) for p in parts],
                "n": [_pack(n[p].astype(np.int32)) for p in parts],
                "target": [_pack(target[p].astype(np.int32)) for p in parts],
            },
            "bucket long, codes binary, n binary, target binary",
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text, good in zip(batch.column("text"), batch.column("target").to_pylist()):
                codes, _ = text_codes(text.as_py())
                held.append(codes | TARGET if good else codes)
                size += len(codes)
                if size >= CHUNK_CODES:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket with the known codes and their counts, and sums over all its words."""
    bucket, held = None, []

    def merged() -> pa.RecordBatch:
        codes, n, target = map(np.concatenate, zip(*held))
        order = np.argsort(codes)
        codes = codes[order]
        at = _starts(codes)
        n, target, codes = np.add.reduceat(n[order], at), np.add.reduceat(target[order], at), codes[at]
        word, known = codes & PAIR == 0, n >= LEAST_COUNT
        sums = {"words": n[word].sum(), "target_words": target[word].sum(), "vocabulary": np.sum(word & known)}
        arrays = {"codes": codes, "n": n, "target": target}
        return _rows({"bucket": [bucket]} | {k: [int(v)] for k, v in sums.items()} | {k: [_pack(v[known])] for k, v in arrays.items()}, MODEL)

    for batch in batches:
        for row, here in enumerate(batch.column("bucket").to_pylist()):
            if here != bucket:
                if held:
                    yield merged()
                bucket, held = here, []
            codes, *numbers = (_unpack(batch.column(c), row, kind) for c, kind in (("codes", np.uint64), ("n", np.int32), ("target", np.int32)))
            held.append((codes, *(x.astype(np.int64) for x in numbers)))
    if held:
        yield merged()


def weights(codes: np.ndarray, n: np.ndarray, target: np.ndarray, words: int, target_words: int, vocabulary: int) -> np.ndarray:
    """What one occurrence of each code adds to the background's loss less the target's."""
    scaled = n * (target_words / max(words, 1))
    seen = np.log(target + SMOOTHING) - np.log(scaled + SMOOTHING)
    every = SMOOTHING * vocabulary
    # a word is predicted from nothing, and predicts the word behind it
    as_context = np.log(target + every) - np.log(scaled + every)
    return np.where(codes & PAIR > 0, PAIR_WEIGHT * seen, (1 - PAIR_WEIGHT) * seen - PAIR_WEIGHT * as_context)


def _weigh(totals: tuple[int, int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bucket in enumerate(batch.column("bucket").to_pylist()):
                codes, n, target = (_unpack(batch.column(c), row, kind) for c, kind in (("codes", np.uint64), ("n", np.int64), ("target", np.int64)))
                common = n >= COMMON_SHARE * totals[0]
                w = weights(codes, n, target, *totals)
                # the rare ones for their bucket, the common ones for every task
                for kind, chosen in ((0, ~common), (-1, common)):
                    yield _rows({"bucket": [bucket], "kind": [kind], "chunk": [0], "a": [_pack(codes[chosen])], "b": [w[chosen].tobytes()], "c": [None]}, PARTS)

    return run


def _look_up(codes: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each code, 0 where it is not known, and whether it is."""
    if not len(known):
        return np.zeros(len(codes)), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    found = known[at] == codes
    return np.where(found, values[at], 0.0), found


def _deal(buckets: int, known: np.ndarray, values: np.ndarray):
    """For each chunk of documents, one row with what common codes add, and one per bucket with the other codes."""

    def dealt(chunk: int, ids: list, sizes: list[int], held: list[np.ndarray]) -> pa.RecordBatch:
        codes, of_doc = np.concatenate(held), np.repeat(np.arange(len(held), dtype=np.int32), [len(c) for c in held])
        gain, common = _look_up(codes, known, values)
        sums = np.bincount(of_doc, gain, len(held))
        codes, of_doc = codes[~common], of_doc[~common]
        order = np.argsort(codes)
        codes, of_doc = codes[order], of_doc[order]
        edges = _starts(_bucket(codes, buckets))
        parts = [slice(a, b) for a, b in zip(edges, [*edges[1:], len(codes)])]
        missing = np.array([i is None for i in ids])
        return _rows(
            {
                "bucket": [chunk % buckets, *(int(b) for b in _bucket(codes[edges], buckets))],
                "kind": [2, *[1] * len(parts)],
                "chunk": [chunk] * (len(parts) + 1),
                "a": [np.array([i or 0 for i in ids], np.int64).tobytes(), *(_pack(codes[p]) for p in parts)],
                "b": [missing.tobytes(), *(_pack(of_doc[p]) for p in parts)],
                "c": [np.array([sizes, sums]).tobytes(), *[None] * len(parts)],
            },
            PARTS,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, sizes, held, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                codes, n = text_codes(text.as_py())
                ids.append(doc_id)
                sizes.append(n)
                held.append(codes)
                size += len(codes) + 1
                if size >= CHUNK_CODES:
                    yield dealt(chunk, ids, sizes, held)
                    chunk, ids, sizes, held, size = chunk + 1, [], [], [], 0
        if ids:
            yield dealt(chunk, ids, sizes, held)

    return run


def _add_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the codes of documents by the sum of their weights; a bucket's weights come before its codes."""
    at, known, values = None, np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        a, b = batch.column("a"), batch.column("b")
        for row, (bucket, kind) in enumerate(zip(batch.column("bucket").to_pylist(), batch.column("kind").to_pylist())):
            if kind == 0:
                at, known, values = bucket, _unpack(a, row, np.uint64), np.frombuffer(b[row].as_buffer()).copy()
            elif kind == 2:
                yield batch.slice(row, 1)
            elif at == bucket:
                gain, found = _look_up(_unpack(a, row, np.uint64), known, values)
                docs, place = np.unique(_unpack(b, row, np.int32)[found], return_inverse=True)
                sums = np.bincount(place, gain[found], len(docs))
                yield _rows({"bucket": [bucket], "kind": [1], "chunk": [batch.column("chunk")[row].as_py()], "a": [docs.tobytes()], "b": [sums.tobytes()], "c": [None]}, PARTS)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores of each chunk's documents; the row with their ids comes first."""
    ids, missing, sizes, sums = None, None, None, None

    def scores() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, mask=missing), pa.array(sizes.astype(np.int64)), pa.array(sums / np.maximum(sizes, 1))], ["doc_id", "n_words", "score"])

    for batch in batches:
        for _, kind, _, a, b, c in zip(*(column.to_pylist() for column in batch.columns)):
            if kind == 2:
                if ids is not None:
                    yield scores()
                ids, missing, (sizes, sums) = np.frombuffer(a, np.int64), np.frombuffer(b, bool), np.frombuffer(c).reshape(2, -1).copy()
            else:
                sums[np.frombuffer(a, np.int32)] += np.frombuffer(b)
    if ids is not None:
        yield scores()


def cross_entropy_difference(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` of every document; higher reads more like the target.

    ``targets`` holds the ``doc_id`` of target documents; nulls and repeats are ignored.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null and blank texts, and
    all texts where there is no target document, score 0.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "lm-scores")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = targets.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct().withColumn("target", F.lit(True))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    buckets = max(64, (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS)
    parts = max(64, buckets // 4)
    marked = docs.join(ids, "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = marked.mapInArrow(_count(buckets), "bucket long, codes binary, n binary, target binary")
    counts.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_merge, MODEL).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(MODEL).parquet(f"{folder}/counts")
    totals = tuple(int(x or 0) for x in counts.agg(F.sum("words"), F.sum("target_words"), F.sum("vocabulary")).first())
    model = counts.mapInArrow(_weigh(totals), PARTS)
    common = model.where("kind = -1").select("a", "b").toPandas()
    packed = pa.array(common.a, pa.binary())
    known = np.concatenate([np.zeros(0, np.uint64), *(_unpack(packed, row, np.uint64) for row in range(len(packed)))])
    values = np.frombuffer(b"".join(common.b))
    order = np.argsort(known)
    dealt = docs.mapInArrow(_deal(buckets, known[order], values[order]), PARTS).unionByName(model.where("kind = 0"))
    summed = dealt.repartition(parts, "bucket").sortWithinPartitions("bucket", "kind").mapInArrow(_add_weights, PARTS)
    by_chunk = summed.repartition("chunk").sortWithinPartitions("chunk", F.desc("kind"), "bucket")
    return by_chunk.mapInArrow(_sum_up, T.StructType.fromDDL(SCORES))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` against those that ``labels`` marks as good and not toxic."""
    good = spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1 and coalesce(toxic, 0) = 0")
    return cross_entropy_difference(spark.read.parquet(table_path(data_dir, "documents")), good)
