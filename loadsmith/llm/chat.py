"""Format chats as training texts that fit a token budget.

A conversation is cut between turns.  Prefix sums of the turns' token counts give
the longest span of turns that fits into each window.  Every window starts with the
system turn and a little repeated history, so that it can be understood alone; only
assistant texts that no earlier window holds count for the training loss.

Turns read ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  Inside
texts every ``<|`` gets a backslash between its characters, which :func:`read_turns`
takes out again, so no text can pass for a control string.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.session import new_run_folder

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: Turns of a conversation that are formatted together; longer ones are spread over tasks.
SEGMENT_TURNS = 256
#: Turns before a segment that it gets as possible history.
HISTORY_TURNS = 4
COUNTED = "conv_id long, turn long, role string, text string, tokens long"
WINDOWS = "conv_id long, segment long, window long, text string, n_tokens long, repeated_turns int, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The formatted turn and where its text starts."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + END, len(head)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window, as they were before."""
    line_breaks = re.compile(r"\\(.)")
    return [(line_breaks.sub(lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)) for role, text in TURN.findall(formatted)]


def spans(tokens: list[int], first: int, system: int, budget: int, history: int, system_at: int = -1) -> list[tuple[int, int, int]]:
    """Windows over turns as ``(start of history, start, end)``; turns before ``first`` are history only.

    ``system`` tokens are set aside in windows that start behind ``system_at``.  A turn too
    long for the budget gets a window of its own.
    """
    before = np.r_[0, np.cumsum(tokens)]
    found, start = [], first
    while start < len(tokens):
        room = budget - (system if start > system_at else 0)
        oldest = max(int(np.searchsorted(before, before[start] - history)), system_at + 1 if start > system_at else start)
        while oldest < start and before[start + 1] - before[oldest] > room:
            oldest += 1
        end = max(start + 1, int(np.searchsorted(before, before[oldest] + room, side="right")) - 1)
        found.append((oldest, start, end))
        start = end
    return found


def _count_tokens(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.encode_special_tokens = True
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                turns = [format_turn(r or "", t or "")[0] for r, t in zip(part.column("role").to_pylist(), part.column("text").to_pylist())]
                counts = pa.array([len(t.ids) for t in tokenizer.encode_batch(turns, add_special_tokens=False)], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, counts], [*part.schema.names, "tokens"])

    return run


def _windows(budget: int, history: int):
    """Over turns sorted by conversation, segment and kind (0 system, 1 history, 2 own)."""

    def build(key, number, system, context, own) -> list[tuple]:
        turns = context + own
        inside = next((i for i, t in enumerate(turns) if t is system), -1)
        reserve = system[2] if system else 0
        rows = []
        for oldest, start, end in spans([t[2] for t in turns], len(context), reserve, budget, history, inside):
            shown = ([system] if system and start > inside else []) + turns[oldest:end]
            repeated, text, loss = len(shown) - (end - start), [], []
            at = 0
            for i, (role, content, _) in enumerate(shown):
                formatted, head = format_turn(role, content)
                if role == "assistant" and i >= repeated:
                    loss.append({"start": at + head, "end": at + len(formatted) - len(END)})
                text.append(formatted)
                at += len(formatted)
            rows.append((*key, number + len(rows), "".join(text), sum(t[2] for t in shown), repeated, loss))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "segment", "window", "text", "n_tokens", "repeated_turns", "loss"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
        key, number, system, context, own = None, 0, None, [], []
        for batch in _with_end(batches):
            rows = []
            turns = zip(*(c.to_pylist() for c in batch.columns)) if batch else [(None, None, None, None, None, None, None, None)]
            for conv_id, segment, kind, _, role, text, tokens, *_ in turns:
                if (conv_id, segment) != key or len(own) >= SEGMENT_TURNS:
                    if own:
                        rows += build(key, number, system, context, own)
                        number += len(own)
                        context, own = [t for t in (context + own)[-HISTORY_TURNS:] if t is not system], []
                    if (conv_id, segment) != key:
                        key, number, system, context, own = (conv_id, segment), 0, None, [], []
                if kind is None:
                    continue
                turn = (role or "", text or "", tokens)
                if kind == 0:
                    system = turn
                elif kind == 1:
                    context.append(turn)
                else:
                    if not own and not context and not system and role == "system":
                        system = turn
                    own.append(turn)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def _with_end(batches):
    yield from batches
    yield None


def chat_windows(turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of all conversations in ``turns(conv_id, turn, role, text)``.

    Turns are taken in order of ``turn`` (nulls last), then role and text; repeated rows stay.
    Null roles and texts count as empty, other columns are ignored.  Result, in order of
    ``segment`` and ``window`` within a conversation: the formatted ``text``, its ``n_tokens``,
    the number of ``repeated_turns`` at its start and the ``loss`` spans in code points.
    Only a window of a single turn can exceed the budget.
    """
    counted = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    counted = counted.mapInArrow(_count_tokens(tokenizer_path), COUNTED)
    folder = new_run_folder(turns.sparkSession, "chat")
    counted.write.parquet(f"{folder}/turns")  # tokenized once, read several times
    counted = turns.sparkSession.read.schema(COUNTED).parquet(f"{folder}/turns")
    order = F.coalesce("turn", F.lit(2**62))
    own = counted.select("conv_id", F.floor(order / SEGMENT_TURNS).cast("long").alias("segment"), F.lit(2).alias("kind"), order.alias("turn"), "role", "text", "tokens")
    last = own.where(F.pmod("turn", F.lit(SEGMENT_TURNS)) >= SEGMENT_TURNS - HISTORY_TURNS)
    context = last.withColumn("segment", F.col("segment") + 1).withColumn("kind", F.lit(1))
    # later segments of long conversations get the system turn that opens the first
    opening = own.groupBy("conv_id").agg(F.min("segment").alias("low"))
    later = own.select("conv_id", "segment").distinct().join(opening, "conv_id").where("segment > low")
    long = own.join(later.select("conv_id").distinct(), "conv_id", "left_semi")
    system = long.groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text", "tokens")).alias("s")).where("s.role = 'system'")
    system = later.join(system, "conv_id").select("conv_id", "segment", F.lit(0).alias("kind"), "s.*")
    rows = own.unionByName(context).unionByName(system).repartition("conv_id", "segment")
    return rows.sortWithinPartitions(*own.columns[:6]).mapInArrow(_windows(budget, history), WINDOWS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, state, rows = object(), None, []
    for batch in batches:
        for conv_id, _, _, text, _, repeated, loss in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conv:
                conv, state = conv_id, [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                rows.append(state)
            for role, content in read_turns(text)[repeated:]:
                state[1] += 1
                state[2].update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
            for span in loss:
                learned = unescape(text[span["start"] : span["end"]])
                state[3] += len(learned)
                state[4].update(learned.encode("utf-8", "surrogatepass"))
            state[5] += len(text)
        if len(rows) > 1:
            yield _digest_rows(rows[:-1])
            rows = rows[-1:]
    if rows:
        yield _digest_rows(rows)


def _digest_rows(rows: list[list]) -> pa.RecordBatch:
    done = [(c, n, t.hexdigest(), k, s.hexdigest(), f) for c, n, t, k, s, f in rows]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back and sum up each conversation, to verify that nothing was lost.

    Hashes go over all turns (role, line break, text, line break) and over all text that
    counts for the loss.  Conversations stream through, so their length does not matter.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window")
    return ordered.mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def formatted_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format ``turns`` and return the digest of every conversation, read back from the windows."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return conversation_digests(chat_windows(turns, path))
