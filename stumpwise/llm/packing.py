"""Pack tokenised documents into training sequences of several context sizes.

Documents are routed by length to tiers (256 to 2048 tokens by default). Each tier fills
windows of its own size, and what a long document leaves free in a window is filled from
shorter tiers, so nearly every window is exactly full. Windows of the smaller sizes are
gathered into rows of the largest size and rows into training steps of equal weight.
Packing needs no shuffle: each task packs the documents it reads.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

TIERS = (256, 512, 1024, 2048)
#: How byte-level BPE of this vocabulary splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
#: White space as the pattern above means it, in runs that are too long for a regular expression.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file, one token in base 64 and its id per line."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={_END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, however long its runs of white space are.

    Such a run is one piece for the merging of bytes, without its last character if text
    follows. Long ones are therefore merged by themselves, and the rest of the text as usual.
    """
    ids, place = [], 0
    for gap in _LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        ids += encoding.encode(text[place:gap.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[gap.start():end])
        place = end
    return ids + encoding.encode(text[place:], allowed_special="all")


class Packer:
    """Packs pieces of documents into full windows; holds a bounded number of them.

    A piece is (length, doc, start); ``doc`` is whatever the caller needs to find it.
    ``windows`` come out as (size, pieces).
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS, held: int = 256):
        self.tiers, self.held = sorted(tiers), held
        self.pools: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.serial = 0

    def add(self, length: int, doc, start: int = 0) -> Iterator[tuple[int, list[tuple]]]:
        """Take in a piece that fits into the largest window; may complete a window."""
        tier = self._keep(length, doc, start)
        if len(self.pools[tier]) > self.held:
            yield tier, self._fill(tier)

    def finish(self) -> Iterator[tuple[int, list[tuple]]]:
        """Pack what is left: full windows from the largest size down, then one with a gap."""
        for tier in reversed(self.tiers):
            while self._total() >= tier:
                yield tier, self._fill(tier)
        if rest := [piece for pool in self.pools.values() for piece in pool]:
            yield self.tiers[0], [(n, doc, start) for n, _, start, doc in rest]

    def _total(self) -> int:
        return sum(piece[0] for pool in self.pools.values() for piece in pool)

    def _keep(self, length: int, doc, start: int) -> int:
        tier = next(t for t in self.tiers if length <= t)
        self.serial += 1  # orders pieces of one length, so that documents are never compared
        insort(self.pools[tier], (length, self.serial, start, doc))
        return tier

    def _fill(self, size: int) -> list[tuple]:
        """One full window: the longest pieces that fit, and a cut piece for the last gap."""
        gap, pieces = size, []
        while gap:
            for tier in reversed([t for t in self.tiers if t <= size]):
                if at := bisect_right(self.pools[tier], (gap, float("inf"))):
                    length, _, start, doc = self.pools[tier].pop(at - 1)
                    break
            else:
                # every piece is longer than the gap: cut the shortest, keep the rest
                pool = next(p for p in self.pools.values() if p)
                whole, _, start, doc = pool.pop(0)
                length = min(gap, whole)
                if whole > length:
                    self._keep(whole - length, doc, start + length)
            pieces.append((length, doc, start))
            gap -= length
        return pieces


class Steps:
    """Numbers training steps of ``rows`` rows, each row as many tokens as the largest tier."""

    def __init__(self, largest: int, rows: int):
        self.largest, self.rows, self.next_row = largest, rows, 0
        self.open: dict[int, tuple[int, int]] = {}

    def place(self, size: int) -> int:
        row, used = self.open.pop(size, (None, 0))
        if row is None:
            row, self.next_row = self.next_row, self.next_row + 1
        if used + size < self.largest:
            self.open[size] = (row, used + size)
        return row // self.rows


def pack(docs: DataFrame, tokenizer_dir: str | None = None, tiers: tuple[int, ...] = TIERS,
         end_id: int = 1, step_rows: int = 8, ranks_name: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """One row per piece of a document: where it came from, where it went, and its token ids.

    ``docs`` has doc_id and text. A document is the ids of its text and ``end_id``; a null
    text is empty, and very long texts are tokenised whole. ``start`` and ``length`` give the piece in its document of
    ``doc_tokens`` ids, ``sequence_id`` and ``offset`` its place; ``context_size`` is the
    sequence's tier and ``step`` the training step it belongs to. ``ids`` holds the tokens
    as little-endian unsigned 32-bit numbers. Repeated rows are packed as often as they
    come. Each task leaves at most one sequence that is not full. ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR on the executors.
    """
    def run(batches):
        encoding = load_encoding(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], ranks_name))
        largest = max(tiers)
        packer, steps = Packer(tiers), Steps(largest, step_rows)
        task, sequence = TaskContext.get().partitionId() << 40, 0
        out: dict[str, list] = {f.name: [] for f in _PIECES}
        waiting = 0

        def place(windows):
            nonlocal sequence, waiting
            for size, pieces in windows:
                step, offset = task + steps.place(size), 0
                for length, (doc_id, total, first, ids), start in pieces:
                    row = (start, length, total, task + sequence, offset, size, step,
                           ids[start - first:start - first + length].tobytes())
                    for column, value in zip(out.values(), (doc_id, *row)):
                        column.append(value)
                    offset += length
                sequence, waiting = sequence + 1, waiting + size

        def flush():
            nonlocal waiting
            arrays = [pa.array(column, id_type if f.name == "doc_id" else f.type)
                      for f, column in zip(_PIECES, out.values())]
            for column in out.values():
                column.clear()
            waiting = 0
            return pa.RecordBatch.from_arrays(arrays, names=list(out))

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = token_ids(encoding, text.as_py() or "")
                ids.append(end_id)
                ids, total, doc_id = np.array(ids, "<u4"), len(ids), doc_id.as_py()
                whole = total - total % largest
                place((largest, [(largest, (doc_id, total, 0, ids), start)]) for start in range(0, whole, largest))
                if whole < total:  # a copy, so that a long document is not held for its last piece
                    place(packer.add(total - whole, (doc_id, total, whole, ids[whole:].copy()), whole))
                if waiting > 2_000_000:
                    yield flush()
        place(packer.finish())
        yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, "
             "context_size int, step long, ids binary")


_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                     ("context_size", pa.int32()), ("step", pa.int64()), ("ids", pa.binary())])
