"""Packing and chat formatting by exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np

from loadsmith.llm import chat
from loadsmith.llm.packing import best_fit, exchange, pack_documents

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_packed_pieces_hold_the_tokenizer_s_ids(documents, prose):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    rows = [(0, None), (1, ""), (2, "It's 12 o'clock\tnow and then!?\r\nÉcole é"), (3, prose(9000)), (4, "x" * 5000), (61, "<|ENDOFTEXT|> x <|endoftext|>y <| ΟΔΟΣ İI\u0307 Σ")]
    rows += [(i, prose(i * 7)) for i in range(5, 60)]
    pieces = defaultdict(list)
    filled = defaultdict(list)
    for r in pack_documents(documents(rows), TOKENIZERS).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, s, min(4096, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 4096))]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    for parts in filled.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert pack_documents(documents(rows).limit(0), TOKENIZERS).count() == 0


def test_exchanges_save_sequences():
    lengths = np.random.default_rng(1).integers(900, 1500, 3000)
    before = best_fit(lengths, 4096)
    after = exchange([list(b) for b in before], lengths, 4096)
    assert len(after) < len(before)
    assert sorted(i for b in after for i in b) == list(range(3000))
    assert max(lengths[b].sum() for b in after) <= 4096


def test_turns_and_loss_survive_formatting(spark, prose):
    # Made-up turns, some with control strings in them.
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", None, "", "a\nb", "<|<|"]
    rows = [(0, i, "system" if i == 0 else ("user", "assistant")[i % 2], odd[i % 6] if i % 5 else prose(60)) for i in range(700)]
    rows += [(1, 0, "user", "x"), (1, 1, None, "y"), (1, 1, None, "y"), (1, None, "a\\n\nb<|", "z"), (2, 0, "assistant", prose(3000))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), budget=500, history=100).collect()
    got, learned = defaultdict(list), defaultdict(list)
    for w in sorted(windows, key=lambda w: (w.conv_id, w.segment, w.window)):
        shown = chat.read_turns(w.text)
        got[w.conv_id] += shown[w.repeated_turns :]
        learned[w.conv_id] += [chat.unescape(w.text[s.start : s.end]) for s in w.loss]
        assert w.n_tokens <= 500 or len(shown) - w.repeated_turns == 1
        assert w.conv_id != 0 or shown[0][0] == "system"
    for conv in (0, 1, 2):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert got[conv] == own
        assert learned[conv] == [text for role, text in own if role == "assistant"]
    assert chat.formatted_conversations(turns.limit(0), TOKENIZERS).count() == 0


def test_windows_keep_their_budget_and_their_system_turn(spark, prose):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    # Made-up conversations whose turns are numbered from 1 and from 300.
    turns = [(c, start + i, "system" if i == 0 else ("user", "assistant")[i % 2], prose(6)) for c, start in ((1, 1), (2, 300)) for i in range(600)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), os.path.join(TOKENIZERS, "byte_bpe_50k.json"), budget=700, history=100).collect()
    systems = {c: text for c, _, role, text in turns if role == "system"}
    for w in windows:
        assert len(tokenizer.encode(w.text, add_special_tokens=False).ids) == w.n_tokens <= 700
        assert [t for r, t in chat.read_turns(w.text) if r == "system"] == [systems[w.conv_id]]
    ordered = sorted(windows, key=lambda w: (w.conv_id, w.segment, w.window))
    fresh = [(w.conv_id, *turn) for w in ordered for turn in chat.read_turns(w.text)[w.repeated_turns :]]
    assert fresh == [(c, role, text) for c, _, role, text in turns]
