"""Cut large CSV files into records by many tasks, also where quoted fields hold line breaks.

A task that starts in the middle of a file cannot know whether its first line lies inside
a quoted field.  Quotes tell: they come in pairs, so a line starts inside a field exactly if
the number of quotes before it in the file is odd.

1. Every split of a file counts its quotes, and the records that start in it for both cases:
   that it begins outside a quoted field, or inside one.
2. Running sums over the splits of each file settle which case holds, and number the records.
3. Every split joins the lines of its records.  A record that crosses into other splits
   leaves a piece in each; only such pieces are shuffled and put together.

The files must quote as the common CSV form does: a field with a quote, separator or line
break stands in quotes, and quotes inside are doubled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.session import new_run_folder
from loadsmith.sources.row_index import file_order

SPLIT = ["path", "block"]
COUNTS = "path string, block long, odd boolean, outside long, inside long"
PIECES = "split int, number long, whole boolean, record string"


def _runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows that agree in all ``columns``."""
    n = len(columns[0])
    changes = [np.flatnonzero(c[1:] != c[:-1]) + 1 for c in columns]
    edges = np.unique(np.concatenate([[0, n], *changes])) if n else []
    return zip(edges[:-1], edges[1:])


def _count_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each split has an odd number of quotes, and the records that start in it if it begins outside or inside a field."""
    split, odd, starts = None, False, [0, 0]

    def counted() -> pa.RecordBatch:
        values = [*split, bool(odd), *starts]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["path", "block", "odd", "outside", "inside"])

    for batch in batches:
        paths, blocks = batch.column("path"), batch.column("block").to_numpy()
        quotes, text = batch.column("quotes").to_numpy(), ~batch.column("blank").to_numpy(zero_copy_only=False)
        for start, end in _runs(pc.dictionary_encode(paths).indices.to_numpy(), blocks):
            here = (paths[int(start)].as_py(), int(blocks[start]))
            if here != split:
                if split:
                    yield counted()
                split, odd, starts = here, False, [0, 0]
            after = np.cumsum(quotes[start:end]) + odd
            before = (after - quotes[start:end]) % 2 == 1
            starts = [starts[0] + int(np.sum(~before & text[start:end])), starts[1] + int(np.sum(before & text[start:end]))]
            odd = after[-1] % 2 == 1
    if split:
        yield counted()


def _join_lines(names: list[str]):
    """Join the lines of each record; ``names`` are columns with one value per file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, constants = None, []
        inside = torn = False  # whether the next line starts in a field, and the open record in an earlier split
        number, held = 0, []  # the latest record's number, and its lines while it is open

        def pieces(numbers: np.ndarray, whole: bool, records: pa.Array) -> pa.RecordBatch:
            n = len(records)
            fixed = [pa.repeat(value, n) for value in constants]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, split, np.int32)), pa.array(numbers, pa.int64()), pa.array(np.full(n, whole)), records, *fixed],
                ["split", "number", "whole", "record", *names],
            )

        def open_record(whole: bool) -> Iterator[pa.RecordBatch]:
            if held:
                yield pieces([number], whole, pa.array(["\n".join(held)]))

        for batch in batches:
            for start, end in _runs(batch.column("split").to_numpy()):
                part = batch.slice(start, end - start)
                if part.column("split")[0].as_py() != split:
                    yield from open_record(False)
                    split, inside, number = (part.column(c)[0].as_py() for c in ("split", "inside", "first"))
                    constants, number, torn, held = [part.column(c)[0] for c in names], number - 1, inside, []
                lines = part.column("value")
                quotes = pc.count_substring(lines, '"').to_numpy()
                after = np.cumsum(quotes) + inside
                before = (after - quotes) % 2 == 1
                inside = bool(after[-1] % 2)
                kept = before | (pc.binary_length(lines).to_numpy() > 0)
                lines, first = lines.filter(pa.array(kept)), np.flatnonzero(~before[kept])
                until = int(first[0]) if len(first) else len(lines)
                held += lines.slice(0, until).to_pylist()
                if len(first) or not inside:
                    yield from open_record(not torn)
                    torn, held = False, []
                if len(first):
                    edges = first if inside else np.r_[first, len(lines)]
                    if len(edges) > 1:
                        within = lines.slice(until, int(edges[-1]) - until)
                        lists = pa.ListArray.from_arrays(pa.array(edges - until, pa.int32()), within)
                        yield pieces(number + np.arange(1, len(edges)), True, pc.binary_join(lists, "\n"))
                    number += len(first)
                    held = lines.slice(int(first[-1])).to_pylist() if inside else []
        yield from open_record(False)

    return run


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the files at ``path``, header lines included.

    Columns: ``record``, its text without the final line break; ``file``, the number of its file
    and ``place``, its number in the file, both from 0; then columns from the names of folders
    such as ``year=2020``.  Files are in folder order, then by part number.  Blank lines between
    records are skipped.  The records are stored once in the session's checkpoint folder,
    since most jobs read their input more than once.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    folders = [c for c in lines.columns if c != "value"]
    lines = lines.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counts = lines.select(*SPLIT, quotes.alias("quotes"), (F.col("value") == "").alias("blank")).mapInArrow(_count_splits, COUNTS)

    # one row per split: small, so one task may order them all
    in_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = counts.withColumn("inside_field", F.coalesce(F.sum(F.col("odd").cast("int")).over(in_file), F.lit(0)) % 2 == 1)
    splits = splits.withColumn("starts", F.when(F.col("inside_field"), F.col("inside")).otherwise(F.col("outside"))).withColumn("order", file_order(F.col("path")))
    in_order = Window.orderBy("order", "block")
    splits = splits.select(
        *SPLIT,
        F.col("inside_field").alias("inside"),
        F.coalesce(F.sum("starts").over(in_file), F.lit(0)).alias("first"),
        (F.dense_rank().over(Window.orderBy("order")) - 1).alias("file"),
        F.row_number().over(in_order).alias("split"),
    )
    # lines stay in order only if the splits come to them
    placed = lines.join(F.broadcast(splits), SPLIT).select("value", "split", "inside", "first", "file", *folders)
    names = ["file", *folders]
    schema = T.StructType([*T.StructType.fromDDL(PIECES).fields, *(placed.schema[c] for c in names)])
    folder = new_run_folder(spark, "csv-records")
    placed.mapInArrow(_join_lines(names), schema).write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(schema).parquet(f"{folder}/pieces")
    torn = pieces.where("not whole").groupBy("file", "number").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "record"))), lambda x: x["record"]), "\n").alias("record"),
        *(F.first(c).alias(c) for c in folders),
    )
    columns = ["record", "file", F.col("number").alias("place"), *folders]
    return pieces.where("whole").select(*columns).unionByName(torn.select(*columns))
