"""Find copies of benchmark items in training documents, edited ones included.

Every word n-gram of an item is a seed, so an edited copy is found by any run of
words that the edits left.  Where a document holds a seed and the words around it
include enough of the item's, the two are aligned by the Smith-Waterman algorithm,
which tolerates replaced, missing and added words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.llm.words import WordCodes
from loadsmith.sources.tables import table_path

SEED_WORDS = 3
#: Shorter items count only as exact runs of words: half of so few are a common phrase.
EDITED_WORDS = 8
#: Still shorter ones are phrases themselves and count only where they are the whole text.
RUN_WORDS = 5
#: Longer items are cut, so that an alignment stays small.
PASSAGE_WORDS = 200
#: Share of the score of an exact copy from which a document counts as contaminated.
LEAST_SCORE = 0.5
#: Characters of items that one pass over the documents looks for; this bounds what is sent to tasks.
BLOCK_CHARS = 8_000_000
MATCH, MISMATCH, GAP = 2, -1, 1
#: Windows of a document that are compared with items at once.
WINDOWS_AT_ONCE = 20_000
NOT_WORD = re.compile(r"[\W_]+")


@dataclass
class Items:
    """Passages of one block of items as word numbers, with the places of every n-gram."""

    vocabulary: dict[str, int]
    whole: dict[bytes, list[int]]  # items by their words, where these must be a document's only ones
    item_ids: list[int]
    least_score: np.ndarray
    words: np.ndarray  # of all passages, one after another
    bounds: np.ndarray  # where each passage starts in ``words``, and the end
    seeds: np.ndarray  # sorted n-gram codes
    first_place: np.ndarray  # of each seed in the two columns below, and the end
    passage: np.ndarray
    position: np.ndarray  # in the passage


def _words(text: str | None) -> list[str]:
    return [w for w in (NOT_WORD.sub("", w) for w in (text or "").lower().split()) if w]


def _seed_codes(words: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``SEED_WORDS`` known words, -1 where one is unknown."""
    code = np.zeros(max(0, len(words) - SEED_WORDS + 1), np.int64)
    known = np.ones(len(code), bool)
    for k in range(SEED_WORDS):
        part = words[k : k + len(code)]
        code = code * size + part
        known &= part > 0
    return np.where(known, code, -1)


def index_items(rows: list[tuple[int, str]]) -> Items:
    vocabulary: dict[str, int] = {}
    whole: dict[bytes, list[int]] = {}
    ids, passages, least = [], [], []
    for item_id, text in rows:
        words = _words(text)
        if not words:
            continue
        numbers = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], np.int64)
        if len(words) < RUN_WORDS:
            whole.setdefault(numbers.tobytes(), []).append(item_id)
            continue
        for part in np.array_split(numbers, -(-len(numbers) // PASSAGE_WORDS)):
            ids.append(item_id)
            passages.append(part)
            least.append(LEAST_SCORE if len(words) >= EDITED_WORDS else 1)
    codes = [_seed_codes(part, len(vocabulary) + 1) for part in passages]
    lengths = [len(c) for c in codes]
    every = np.concatenate([*codes, np.zeros(0, np.int64)])
    passage = np.repeat(np.arange(len(codes)), lengths)
    position = np.concatenate([*map(np.arange, lengths), np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(every, kind="stable")
    seeds, first_place = np.unique(every[order], return_index=True)
    bounds = np.cumsum([0, *map(len, passages)])
    words = np.concatenate([*passages, np.zeros(0, np.int64)])
    first_place = np.r_[first_place, len(every)]
    return Items(vocabulary, whole, ids, np.array(least), words, bounds, seeds, first_place, passage[order], position[order])


def _document_words(items: Items):
    """Function from a text to its word numbers: 0 for words of no item, punctuation left out."""

    numbers, unknown = {w: np.int64(n).tobytes() for w, n in items.vocabulary.items()}, bytes(8)

    def number(word: str) -> bytes:
        if not word.isalnum():
            word = NOT_WORD.sub("", word)
        return numbers.get(word, unknown) if word else b""

    codes = WordCodes(number)
    return lambda text: np.frombuffer(codes.join((text or "").lower().split()), np.int64)


def _hits(words: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a document that hold a seed, and which."""
    codes = _seed_codes(words, len(items.vocabulary) + 1)
    at = np.flatnonzero(codes >= 0)
    seed = np.searchsorted(items.seeds, codes[at])
    seed[seed == len(items.seeds)] = 0
    same = items.seeds[seed] == codes[at]
    return at[same], seed[same]


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``count`` of them, one range after another."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def alignment_score(passage: np.ndarray, words: np.ndarray) -> float:
    """Best local alignment as a share of the score of an exact copy."""
    column = np.arange(len(words) + 1) * GAP
    before, best = np.zeros(len(words) + 1, np.int64), 0
    for word in passage:
        row = np.maximum(before - GAP, 0)
        row[1:] = np.maximum(row[1:], before[:-1] + np.where(words == word, MATCH, MISMATCH))
        before = np.maximum.accumulate(row + column) - column
        best = max(best, int(before.max()))
    return best / (MATCH * len(passage))


def _windows(words: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of which a document holds a seed, with the start and end of the words around it."""
    at, seed = _hits(words, items)
    count = items.first_place[seed + 1] - items.first_place[seed]
    place = _ranges(items.first_place[seed], count)
    passage = items.passage[place]
    start = np.repeat(at, count) - items.position[place]
    passage, start = np.unique(np.stack([passage, start]), axis=1) if len(place) > 1 else (passage, start)
    length = items.bounds[passage + 1] - items.bounds[passage]
    slack = length // 3 + 3
    return passage, np.maximum(start - slack, 0), np.minimum(start + length + slack, len(words))


def _can_align(words: np.ndarray, items: Items, passage: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each window has so many words of the passage that an alignment can reach the least score."""
    sorted_places = np.sort(words * len(words) + np.arange(len(words)))
    enough = np.zeros(len(passage), bool)
    for low in range(0, len(passage), WINDOWS_AT_ONCE):
        part = slice(low, low + WINDOWS_AT_ONCE)
        first = items.bounds[passage[part]]
        length = items.bounds[passage[part] + 1] - first
        word = items.words[_ranges(first, length)] * len(words)
        next_place = np.searchsorted(sorted_places, word + np.repeat(start[part], length))
        held = np.r_[sorted_places, np.iinfo(np.int64).max][next_place] < word + np.repeat(end[part], length)
        enough[part] = np.add.reduceat(held.astype(np.int64), np.cumsum(length) - length) >= items.least_score[passage[part]] * length
    return enough


def aligned_items(words: np.ndarray, items: Items) -> dict[int, float]:
    """Items with a passage that aligns well with a document, and their best score."""
    if len(words) < RUN_WORDS or not items.item_ids:
        return dict.fromkeys(items.whole.get(words.tobytes(), ()), 1.0)
    found: dict[int, float] = {}
    passage, start, end = _windows(words, items)
    some = _can_align(words, items, passage, start, end)
    passage, start, end = passage[some], start[some], end[some]
    if not len(passage):
        return found
    # windows of one passage are in order and of one width: those that overlap are aligned as one
    new = np.flatnonzero(np.r_[True, (passage[1:] != passage[:-1]) | (start[1:] > end[:-1])])
    last = np.r_[new[1:], len(passage)] - 1
    for p, low, high in zip(passage[new].tolist(), start[new].tolist(), end[last].tolist()):
        item = items.item_ids[p]
        if found.get(item, 0) < 1:
            score = alignment_score(items.words[items.bounds[p] : items.bounds[p + 1]], words[low:high])
            if score >= items.least_score[p]:
                found[item] = max(found.get(item, 0), score)
    return found


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored.  Equal items count as the one with the smallest id.  Null texts and items
    without words match nothing.  The score is 1 for an exact copy.  Items of five to seven words
    are found as exact copies only, and those of fewer only where a document says nothing else.
    Items are searched in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    unique = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    chars = unique.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    result = spark.createDataFrame([], "doc_id long, item_id long, score double")
    for block in range(blocks):
        rows = unique.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").orderBy("item_id").collect()
        items = index_items([tuple(r) for r in rows])
        if items.vocabulary:
            result = result.unionByName(_search(docs, items))
    return result


def _search(docs: DataFrame, items: Items) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _document_words(items)
        for batch in batches:
            rows = [
                (doc_id, item, score)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for item, score in sorted(aligned_items(number(text), items).items())
            ]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "item_id", "score"]
            )

    return docs.mapInArrow(run, "doc_id long, item_id long, score double")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item.  Rows without an id are told apart by their text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    found = contaminated_documents(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("__leaking")).distinct()
    return docs.join(found, key == F.col("__leaking"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``documents`` that hold items of ``benchmark``."""
    return contaminated_documents(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
