"""Packed sequences put back together, and how full they are."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stumpwise.llm import packing
from stumpwise.llm.queries import packed_documents


def test_pieces_make_up_every_document(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {}
    docs = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    for r in docs:
        want.setdefault(r.doc_id, []).append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
    pieces = packed_documents(spark, corpus).collect()
    covered, places = defaultdict(int), defaultdict(list)
    for p in pieces:
        assert any(len(ids) == p.doc_tokens and p.ids_crc32 == zlib.crc32(
            np.array(ids[p.start:p.start + p.length], "<u4").tobytes()) for ids in want[p.doc_id])
        covered[p.doc_id] += p.length
        places[p.sequence_id].append((p.offset, p.length, p.context_size, p.step))
    assert covered == {i: sum(map(len, copies)) for i, copies in want.items()}
    full, steps = 0, defaultdict(int)
    for held in places.values():
        held.sort()
        assert [o for o, *_ in held] == [sum(n for _, n, *_ in held[:i]) for i in range(len(held))]
        used = sum(n for _, n, *_ in held)
        assert used <= held[0][2] <= 2048
        full += used == held[0][2]
        steps[held[0][3]] += held[0][2]
    assert full >= len(places) - 8  # one sequence with a gap for each task at most
    assert sorted(steps.values())[len(steps) // 2] == 8 * 2048


def test_special_strings_odd_texts_and_empty_tables(spark, documents):
    docs = documents("a<|endoftext|>b", None, "", "word " * 30_000, (3, "word " * 30_000), (None, "x"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs.coalesce(1)).collect()
    ids = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pieces if p.doc_id in (0, 1, 2)}
    assert ids == {0: [*tokenizer.encode("a<|endoftext|>b", add_special_tokens=False).ids, 1], 1: [1], 2: [1]}
    assert sum(p.length for p in pieces if p.doc_id == 3) == 2 * pieces[0].doc_tokens
    assert packing.pack(docs.limit(0)).count() == 0


def test_long_white_space_gives_the_ids_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for gap in (" " * 2_000_000, "\t" * 2_000_000, "\n" * 2_000_000, " \n\u2003" * 20_000, "\x85" * 10_001, "\x1f" * 10_001):
        for text in (gap, f"a{gap}b", f"{gap}{gap}\n", f"{gap}!{gap}\u00e9 c"):
            assert packing.token_ids(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packer_fills_windows_and_keeps_most_documents_whole():
    random.seed(2)
    packer, sizes = packing.Packer(), [min(2047, int(random.paretovariate(0.8) * 40)) for _ in range(5000)]
    windows = [w for i, n in enumerate(sizes) for w in packer.add(n, i)] + list(packer.finish())
    assert all(sum(n for n, *_ in pieces) == size for size, pieces in windows[:-1])
    whole = sum(n == sizes[doc] for _, pieces in windows for n, doc, _ in pieces)
    assert whole > 0.8 * len(sizes)
    assert {size for size, _ in windows} == set(packing.TIERS)
