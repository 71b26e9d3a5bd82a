"""Find secrets in texts: known formats, and random strings that no format describes.

Passwords and keys in assignments, access keys and long hexadecimal strings are found by
patterns.  Other secrets are strings that a tokenizer can hardly shorten: its vocabulary
holds the pieces of words and names, but not those of random characters, so these cost a
token for every one or two characters.  Digests and identifiers, which look random but
are no secrets, are set aside before.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.sources.tables import table_path

ASSIGNED = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6
LEAST_ACCESS = 20
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Strings of at least 20 characters that may be random.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
#: Digests, numbers, UUIDs, and names or dates whose parts are words or numbers.
HARMLESS = re.compile(
    r"(?:sha(?:1|256|384|512)[-=])[A-Za-z0-9+/=_-]+"
    r"|(?:0x)?[0-9A-Fa-f]{24,}"
    r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[0-9+/_=-]+"
    r"|(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))+[+/_=-]*"
)
#: Random letters and digits stay below this ratio, words and names above it.
MOST_CHARS_PER_TOKEN = 1.9
#: How the vocabulary's texts were split before their bytes were merged.
PRE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 10_000
SPANS = "doc_id long, base array<struct<start:int,rank:int,end:int>>, added array<struct<start:int,rank:int,end:int>>"


@lru_cache(maxsize=1)
def encoding(ranks_path: str):
    """The tokenizer of a rank file, kept as long as the Python worker lives."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PRE_SPLIT, mergeable_ranks=ranks, special_tokens={})


def chars_per_token(text: str, ranks_path: str) -> float:
    # parts keep the tokenizer's work linear in the length of a string without a break
    tokens = sum(len(encoding(ranks_path).encode_ordinary(text[i : i + CHUNK_CHARS])) for i in range(0, len(text), CHUNK_CHARS))
    return len(text) / tokens


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """Start, rank of the kind and end of every secret in a known format, by start and kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def random_strings(text: str, known: list[tuple[int, int, int]], ranks_path: str) -> list[tuple[int, int, int]]:
    """Spans of random strings that touch none of the ``known`` spans."""
    spans, k, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while k < len(known) and known[k][0] < m.end():
            reach = max(reach, known[k][2])
            k += 1
        if reach > m.start() or not MIXED.search(m[0]) or HARMLESS.fullmatch(m[0]):
            continue
        if chars_per_token(m[0], ranks_path) < MOST_CHARS_PER_TOKEN:
            spans.append((m.start(), 3, m.end()))
    return spans


def find_secrets(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Spans of secrets in every text, in characters from 0 with the end exclusive.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and a null text counts as
    empty.  Result, one row per input row: ``doc_id``, the spans in known formats (``base``) and
    the random strings outside them (``added``), each an array of start, rank in ``KINDS`` and
    end, by start.  Spans of different known formats may overlap.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = T.StructType.fromDDL(SPANS)
    to_arrow = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())]))

    def column(found: list[list[tuple[int, int, int]]]) -> pa.Array:
        return pa.array([[dict(zip(("start", "rank", "end"), span)) for span in spans] for spans in found], to_arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, added = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base.append(known_formats(text))
                added.append(random_strings(text, base[-1], ranks_path))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column(base), column(added)], schema.fieldNames())

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every row of ``documents``."""
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:3])),
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"), as_text(F.sort_array(F.concat("base", "added"))).alias("spans"),
    )
