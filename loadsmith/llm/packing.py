"""Pack token pieces into fixed-length training sequences with little padding.

Pieces are dealt evenly over groups of bounded size.  Each group is packed by
best fit, longest piece first, and then improved by local search: the emptiest
sequence gives pieces away or exchanges one or two of them for a shorter one of
a fuller sequence.  Every exchange raises the sum of squared fills, so room
gathers in few sequences until those are empty.  What a group leaves in poorly
filled sequences is packed again together with the leftovers of other groups.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.llm.words import WordCodes, kept
from loadsmith.session import new_run_folder
from loadsmith.sources.tables import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PUNCTUATION = ".,!?;:\"%$&*#()"
GROUP_PIECES = 20_000
#: What may be a special token, and letters whose lower case depends on their neighbours.
EXCEPTIONS = re.compile("<\\||\u03a3|\u0130")
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def text_encoder(tokenizer_path: str) -> Callable[[str], bytes]:
    """A function from texts to token ids that keeps those of words.

    Texts with ``EXCEPTIONS`` go through the whole tokenizer.  In all others a word is a run without spaces.  Punctuation behind letters is looked up on its own, as
    the tokenizer never joins the two, and plain words go straight to its merge step.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    merge, pieces, clean = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.normalizer.normalize_str

    def ids(word: str) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if letters != word and letters.isalpha():
            return words[letters] + words[word[len(letters) :]]
        parts = [word] if word.isascii() and word.isalpha() and word.islower() else [p for p, _ in pieces(clean(word))]
        return array("i", [t.id for p in parts for t in merge(p)]).tobytes()

    words = WordCodes(ids, limit=700_000)

    def encode(text: str) -> bytes:
        if EXCEPTIONS.search(text):
            return array("i", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return words.join(text.lower().replace("\n", " ").split(" "))

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut where longer than ``capacity``.

    Ids are little-endian 32-bit integers.  A null text counts as empty and gives the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept(("text_encoder", tokenizer_path), lambda: text_encoder(tokenizer_path))
        end = array("i", [end_id]).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, ids = [], []
                part = batch.slice(at, 500)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    tokens = encode(text or "") + end
                    for piece, start in enumerate(range(0, len(tokens) // 4, capacity)):
                        ids.append(tokens[4 * start : 4 * (start + capacity)])
                        rows.append((doc_id, piece, start, len(ids[-1]) // 4))
                doc, piece, start, length = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each piece into the fullest sequence that still has room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some sequence has room r
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, k = capacity, len(bins)
            bins.append([])
        bins[k].append(int(i))
        if room > length:
            by_room[room - length].append(k)
            rooms |= 1 << (room - length)
    return bins


def exchange(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty the least filled sequences by moves and by one-for-one and two-for-one exchanges."""
    fill = np.array([lengths[b].sum() for b in bins])
    least = -(-int(lengths.sum()) // capacity)
    owner = np.empty(len(lengths), np.int64)
    for k, b in enumerate(bins):
        owner[b] = k
    left = len(bins)
    for source in np.argsort(fill, kind="stable"):
        if left <= least:
            break
        while bins[source]:
            room = capacity - fill
            room[(fill < fill[source]) | (fill == 0)] = -1
            room[source] = -1
            own = sorted(bins[source], key=lambda i: -lengths[i])
            given = next(((i,) for i in own if room.max() >= lengths[i]), None)
            if given:
                fits = np.where(room >= lengths[given[0]], room, capacity + 1)
                target, back = int(fits.argmin()), None
            else:
                others = np.flatnonzero(room[owner] > 0)
                best = (0, None, None)
                for given in [(i,) for i in own] + [(i, j) for n, i in enumerate(own) for j in own[n + 1 :]]:
                    gain = lengths[list(given)].sum() - lengths[others]
                    gain[gain > room[owner[others]]] = 0
                    if len(gain) and gain.max() > best[0]:
                        best = (gain.max(), given, int(others[gain.argmax()]))
                if not best[0]:
                    break
                _, given, back = best
                target = int(owner[back])
            for i in given:
                bins[source].remove(i)
                bins[target].append(i)
                owner[i] = target
            moved = lengths[list(given)].sum()
            if back is not None:
                bins[target].remove(back)
                bins[source].append(back)
                owner[back] = source
                moved -= lengths[back]
            fill[source] -= moved
            fill[target] += moved
        left -= not bins[source]
    return [b for b in bins if b]


def _pack_group(capacity: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins = exchange(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate(bins)
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, number[1:] != number[:-1]]
        fill = np.array([lengths[b].sum() for b in bins])
        return rows.iloc[order].assign(
            sequence_id=(rows["group"].iloc[order].to_numpy() << 24) + number,
            offset=before - before[first][number],
            fill=fill[number],
        )

    return run


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    All other columns are carried along, so leave out wide ones such as the ids.
    Columns named ``sequence_id``, ``offset``, ``group`` or ``fill`` are replaced.
    """
    spark = pieces.sparkSession
    folder = new_run_folder(spark, "packing")
    pieces = pieces.drop("sequence_id", "offset", "group", "fill")
    names = pieces.columns
    pieces.write.parquet(f"{folder}/pieces")
    todo = spark.read.schema(pieces.schema).parquet(f"{folder}/pieces")
    count, step, done = todo.count(), 0, None
    while True:
        groups = max(1, -(-count // GROUP_PIECES))
        dealt = todo.withColumn("group", F.pmod(F.xxhash64(F.lit(step), *names), F.lit(groups)).cast("long") + F.lit(step << 32))
        schema = T.StructType(dealt.schema.fields + [T.StructField(c, T.LongType()) for c in ("sequence_id", "offset", "fill")])
        dealt.groupBy("group").applyInPandas(_pack_group(capacity), schema).write.parquet(f"{folder}/packed-{step}")
        packed = spark.read.schema(schema).parquet(f"{folder}/packed-{step}")
        poor = packed.where(F.col("fill") < capacity - capacity // 50)
        left = poor.count() if groups > 1 else 0
        last = groups == 1 or left > count // 2 or not left
        kept = (packed if last else packed.where(F.col("fill") >= capacity - capacity // 50)).select(*names, "sequence_id", "offset")
        done = kept if done is None else done.unionByName(kept)
        if last:
            return done
        todo, count, step = poor.select(*names), left, step + 1


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by their CRC-32."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_pieces(with_checksums(token_pieces(docs, path)))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
