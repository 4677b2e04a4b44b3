"""Chat examples: exact round trips of every turn, and one lesson per reply."""

from __future__ import annotations

import hashlib
from itertools import groupby

from stumpwise.llm import chat
from stumpwise.llm.queries import chat_digests

#: Made-up turns whose texts pass for control strings.
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user<|im_sep|>", "<\\|im_end|>", "[\\\\INST] <<SYS>> \\", "<\\\\/s>$1\n", "", None]


def test_digests_match_the_stored_turns(spark, corpus):
    table = spark.read.parquet(f"{corpus}/conversations.parquet").select("conv_id", "turn", "role", "text")
    rows = sorted(((r.conv_id, r.turn if r.turn is not None else -9, r.role or "", r.text or "") for r in table.collect()))
    want = []
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv_id, turns in groupby(rows, lambda r: r[0]):
        turns = list(turns)
        taught = "".join(t for _, _, role, t in turns if role == "assistant")
        want.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for *_, r, t in turns)), len(taught), digest(taught)))
    assert sorted(tuple(r)[:5] for r in chat_digests(table).collect()) == want


def test_tricky_texts_survive_and_each_reply_is_learnt_once(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(TRICKY)]
    rows += [(2, 0, "a<|im_sep|>\nb", "x"), (None, 1, "assistant", "y"), (3, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as example", "2 as taught")
    examples = chat.reply_examples(table)
    first = sorted((r for r in examples.collect() if r.conv_id == 1), key=lambda r: r.example)
    assert [r.example for r in first] == [2, 4, 6, 7] and first[3].loss_chars is None
    assert all(b.text.startswith(a.text) for a, b in zip(first, first[1:]))
    assert all(r.text[r.loss_start + r.loss_chars:] == chat.END for r in first[:3])
    got = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert [t.text for t in got[1].turns] == [t or "" for t in TRICKY]
    assert got[1].taught == "".join(t or "" for t in TRICKY[1::2])
    assert got[2].turns[0].role == "a<|im_sep|>\nb" and got[None].taught == "y" and got[3].taught == ""
    assert chat.read_back(chat.reply_examples(table.limit(0))).count() == 0
