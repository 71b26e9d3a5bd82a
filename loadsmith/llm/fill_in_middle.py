"""Rearrange texts so that a model learns to fill in their middle.

Each text is cut into units, a word with the white space before it.  Two places drawn
from the document's number split the units into prefix, middle and suffix, and the
middle moves to the end behind marks.  A whole batch is cut, sorted by role and joined
again with Arrow's kernels; no loop runs over documents or units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.sources.tables import table_path

UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
#: A byte that UTF-8 never uses, put behind every unit.
CUT = b"\xff"
MARKS = (b"<P>", b"<S>", b"<M>")
#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 8 << 20
COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def drawn(doc_id: str, number: int, seed: int) -> Column:
    """The ``number``-th 32-bit integer, from 0, that ``seed`` and the id determine."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def slices(texts: pa.BinaryArray) -> Iterator[tuple[int, int]]:
    """Start and number of rows for parts of about ``SLICE_BYTES``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield start, stop - start
        start = stop


def _as_text(values: pa.Array) -> pa.Array:
    return pc.cast(values, options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))


def split_units(texts: pa.BinaryArray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of units of each text, and its prefix, middle and suffix.

    The prefix ends after the smaller of ``first % (n + 1)`` and ``second % (n + 1)`` of the
    ``n`` units, the middle after the larger.
    """
    units = pc.split_pattern(pc.replace_substring_regex(texts, UNIT, b"\\1" + CUT), CUT)
    n = pc.list_value_length(units).to_numpy() - 1  # an empty piece follows the last cut
    places = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    pieces, parents = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    starts = np.concatenate([[0], np.cumsum(n + 1)])
    ordinals = np.arange(len(pieces)) - starts[parents]
    role = (ordinals >= places[0][parents]).astype(np.int8) + (ordinals >= places[1][parents])
    joined = []
    for k in range(3):
        offsets = np.searchsorted(parents[role == k], np.arange(len(texts) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pc.filter(pieces, pa.array(role == k)))
        joined.append(pc.binary_join(lists, b""))
    return n, joined


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    p, s, m = (pa.scalar(mark) for mark in MARKS)
    empty = pa.scalar(b"")
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for start, rows in slices(texts):
            part, text = batch.slice(start, rows), texts.slice(start, rows)
            n, (prefix, middle, suffix) = split_units(text, part.column("h1").to_numpy(), part.column("h2").to_numpy())
            marked = pc.match_substring_regex(text, b"|".join(MARKS))
            form = pc.if_else(pc.or_(marked, pa.array(n == 0)), "plain", part.column("form"))
            plain, psm = pc.equal(form, "plain"), pc.equal(form, "psm")
            join = lambda *pieces: pc.binary_join_element_wise(*pieces, empty)
            moved = pc.if_else(psm, join(p, prefix, s, suffix, m, middle), join(s, suffix, p, prefix, m, middle))
            length = lambda piece: pc.if_else(plain, None, pc.utf8_length(_as_text(piece)).cast(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), form, length(prefix), length(middle), _as_text(pc.if_else(plain, text, moved))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def fill_in_middle(docs: DataFrame, seed: int = 42, moved_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Move the middle of about ``moved_percent`` of all texts to their end.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Result, one row per input
    row: ``doc_id``, ``n`` units, ``form``, length of prefix and middle in characters, and the
    ``output`` text.  Form ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle; ``spm``, for
    ``suffix_first_percent`` of the moved texts, is ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.
    Empty texts and those that hold a mark stay as they are (``plain``, lengths null).  A null
    text counts as empty.  Rows with the same id are cut by the same draw; a null id draws too.
    """
    form = F.when(drawn("doc_id", 2, seed) % 100 >= moved_percent, "plain").when(drawn("doc_id", 3, seed) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        drawn("doc_id", 0, seed).alias("h1"), drawn("doc_id", 1, seed).alias("h2"), form.alias("form"),
    )
    return rows.mapInArrow(_transform, T.StructType.fromDDL(COLUMNS))


def restored(output: str, form: str) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    pieces = F.split(output, "<[PSM]>", -1)
    psm = F.concat(F.get(pieces, 1), F.get(pieces, 3), F.get(pieces, 2))
    spm = F.concat(F.get(pieces, 2), F.get(pieces, 3), F.get(pieces, 1))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table rearranged, with digests of each output and of the text restored from it."""
    moved = fill_in_middle(spark.read.parquet(table_path(data_dir, "documents")))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
