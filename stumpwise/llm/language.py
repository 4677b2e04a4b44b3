"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A suffix automaton of sample text in a language accepts every substring of that sample.
A text is parsed from left to right into the longest phrases that the automaton accepts;
the language whose sample covers the text with the fewest phrases is the answer.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts are parsed in blocks of this many bytes, side by side.
BLOCK = 256
_LETTER = re.compile(r"[^\W\d_]")
#: A state is its number and the offset of its transitions; a cell adds the state that it belongs to.
_OFFSET_BITS, _STATE_BITS = 22, 43
_OFFSET, _STATE = (1 << _OFFSET_BITS) - 1, (1 << _STATE_BITS) - 1


class Automaton:
    """A suffix automaton over UTF-8 bytes whose transitions share one sparse table.

    A state's transition for a byte is in the cell at its offset plus the byte, if that cell
    belongs to the state. From ``dead`` no byte leads on. The table takes about 25 bytes for
    each byte of the sample, which may have a million.
    """

    def __init__(self, sample: bytes):
        if len(sample) > 1_000_000:
            raise ValueError("a language's sample has a million bytes at most")
        steps = suffix_automaton(sample)
        used, offset = bytearray(sum(map(len, steps)) * 2 + 1024), [0] * len(steps)
        at = free = 0
        for state in sorted(range(len(steps)), key=lambda i: -len(steps[i])):  # single transitions fill the gaps last
            signs = list(steps[state])
            if len(signs) == 1:
                while used[free]:
                    free += 1
                offset[state] = free - signs[0] + 256
                used[free] = 1
            elif signs:
                while any(used[at + c] for c in signs):
                    at += 1
                    if at + 512 > len(used):
                        used.extend(bytes(len(used)))
                offset[state] = at + 256
                for c in signs:
                    used[at + c] = 1
        packed = [number << _OFFSET_BITS | place for number, place in enumerate(offset)]
        self.cells = np.full(used.rfind(1) + 513, -1, np.int64)
        for state, onward in enumerate(steps):
            for c, after in onward.items():
                self.cells[offset[state] + c] = state << _STATE_BITS | packed[after]
        self.dead = len(steps) << _OFFSET_BITS
        self.start = np.full(256, self.dead, np.int64)
        for c, after in steps[0].items():
            self.start[c] = packed[after]

    def step(self, state: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states, and where a phrase ended before the sign and a new one began."""
        found = self.cells[(state & _OFFSET) + signs]
        after, ended = found & _STATE, np.flatnonzero((found >> _STATE_BITS) != (state >> _OFFSET_BITS))
        after[ended] = self.start[signs[ended]]
        return after, ended

    def phrases(self, lanes: np.ndarray, sizes: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Phrases that begin in each block (a column of ``lanes``, the longest first).

        ``follows`` is the block before in the same text, or -1. Every block is parsed as if a
        phrase began with it. A phrase that really runs over from the block before is then
        followed until its parse meets that one; from there on both are the same.
        """
        states, counts = np.empty(lanes.shape, np.int64), np.empty(lanes.shape, np.uint16)
        state, count = np.full(lanes.shape[1], self.dead, np.int64), np.zeros(lanes.shape[1], np.uint16)
        active = np.searchsorted(-sizes, -np.arange(len(lanes)), "left")  # blocks longer than so many bytes
        for t, n in enumerate(active):
            state[:n], ended = self.step(state[:n], lanes[t, :n])
            count[ended] += 1
            states[t], counts[t] = state, count
        begun, final = count.astype(np.int64), state.copy()
        lane = np.flatnonzero((follows >= 0) & (sizes > 0))
        state, own = state[follows[lane]], np.zeros(len(lane), np.int64)
        for t in range(len(lanes)):
            over = sizes[lane] == t  # never met: the block's own parse was wrong to its end
            begun[lane[over]], final[lane[over]] = own[over], state[over]
            lane, state, own = lane[~over], state[~over], own[~over]
            if not len(lane):
                break
            state, ended = self.step(state, lanes[t, lane])
            own[ended] += 1
            met = state == states[t, lane]
            begun[lane[met]] = own[met] + count[lane[met]] - counts[t, lane[met]]
            lane, state, own = lane[~met], state[~met], own[~met]
        begun[lane], final[lane] = own, state
        self._carry_on(lanes, sizes, follows, states, counts, begun, final)
        return begun

    def _carry_on(self, lanes, sizes, follows, states, counts, begun, final) -> None:
        """Parse blocks again, one after the other, whose block before ended otherwise than thought."""
        ends, cells, start = states[np.maximum(sizes, 1) - 1, np.arange(len(sizes))], self.cells.data, self.start.data
        after = {int(before): i for i, before in enumerate(follows) if before >= 0} if (ends != final)[sizes > 0].any() else {}
        wrong = {after[i] for i in np.flatnonzero((ends != final) & (sizes > 0)).tolist() if i in after}
        for first in sorted(wrong - {after.get(i) for i in wrong}):
            lane = first
            while lane is not None:
                state, own, before = int(final[follows[lane]]), 0, int(final[lane])
                for t, sign in enumerate(lanes[:sizes[lane], lane].tolist()):
                    found = cells[(state & _OFFSET) + sign]
                    if found >> _STATE_BITS == state >> _OFFSET_BITS:
                        state = found & _STATE
                    else:
                        state, own = start[sign], own + 1
                    if state == states[t, lane]:
                        own += int(counts[sizes[lane] - 1, lane]) - int(counts[t, lane])
                        state = int(ends[lane])
                        break
                begun[lane], final[lane] = own, state
                lane = after.get(lane) if state != before or after.get(lane) in wrong else None


@dataclass
class LanguageModel:
    """The languages' names and their automata."""

    names: list[str]
    automata: list[Automaton]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases needed for each text (rows) in each language (columns)."""
        plain = [np.frombuffer(t.lower().encode("utf-8", "replace"), np.uint8) for t in texts]
        blocks = np.array([max(1, -(-len(c) // BLOCK)) for c in plain])
        first = np.cumsum([0, *blocks[:-1]])
        sizes, held = np.full(blocks.sum(), BLOCK), np.zeros((blocks.sum(), BLOCK), np.uint8)
        sizes[first + blocks - 1] = [len(c) - BLOCK * (n - 1) for c, n in zip(plain, blocks)]
        for at, c in zip(first, plain):
            held.reshape(-1)[at * BLOCK:at * BLOCK + len(c)] = c
        order = np.argsort(-sizes, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        follows = np.append(-1, place[:-1])
        follows[first] = -1
        lanes = np.ascontiguousarray(held[order].T)
        return np.stack([np.add.reduceat(a.phrases(lanes, sizes[order], follows[order])[place], first)
                         for a in self.automata], axis=1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and confidence (0 to 1) of each text; ``und`` and 0 where it has no letter."""
        out = [("und", 0.0)] * len(texts)
        spoken = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        if spoken and self.names:
            for i, needed in zip(spoken, self.phrases([texts[i] for i in spoken])):
                order = np.argsort(needed, kind="stable")
                rival = needed[order[1]] if len(order) > 1 else np.inf
                out[i] = self.names[order[0]], float(1 - needed[order[0]] / rival)
        return out


def suffix_automaton(codes: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts the substrings of ``codes``; state 0 starts."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(steps)
        steps.append({}), link.append(0), length.append(length[last] + 1)
        p, last = last, new
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = steps[p][c]
        if length[q] == length[p] + 1:
            link[new] = q
            continue
        copy = len(steps)
        steps.append(dict(steps[q])), link.append(link[q]), length.append(length[p] + 1)
        while p >= 0 and steps[p].get(c) == q:
            steps[p][c] = copy
            p = link[p]
        link[q] = link[new] = copy
    return steps


def build_model(samples: dict[str, str]) -> LanguageModel:
    """The automata of one sample text per language."""
    names = sorted(samples)
    return LanguageModel(names, [Automaton(samples[name].lower().encode("utf-8", "replace")) for name in names])


def learn(labelled: DataFrame, sample_chars: int = 40_000, sample_docs: int = 200) -> LanguageModel:
    """Model from rows (doc_id, text, lang): a bounded sample of whole texts per language.

    The model goes to every worker. With the default sample a language takes about 1 MB, or
    3 MB in a script of three bytes a character, so a hundred languages take 100 to 300 MB.

    Of each language, the ``sample_docs`` distinct texts of least hash that are no longer
    than a tenth of ``sample_chars`` are considered, and taken until they hold
    ``sample_chars`` characters. Rows with a null or wordless text or a null language
    teach nothing. Languages that only have longer texts are learnt from their shortest.
    """
    size = F.greatest(F.length("text"), F.lit(sample_chars // 10))
    usable = (labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
              .select("lang", size.alias("size"), F.xxhash64("text").alias("hash"), "text"))
    # Copies are removed before ranking, else those of one text could fill the sample.
    order = Window.partitionBy("lang").orderBy("size", "hash")
    ranked = (usable.select("lang", "size", "hash").dropDuplicates()
              .withColumn("at", F.row_number().over(order)).where(F.col("at") <= sample_docs))
    chosen = usable.join(F.broadcast(ranked), ["lang", "size", "hash"]).select("lang", "text", "at").distinct()
    taken: dict[str, dict[str, None]] = {}
    held = Counter()
    for lang, text, _ in chosen.orderBy("lang", "at").toLocalIterator():
        texts = taken.setdefault(lang, {})
        if text not in texts and held[lang] < sample_chars:
            texts[text] = None
            held[lang] += len(text)
    return build_model({lang: "\n".join(texts)[:2 * sample_chars] for lang, texts in taken.items()})


def identify(docs: DataFrame, model: LanguageModel, slice_chars: int = 4_000_000) -> DataFrame:
    """The rows' doc_id with ``lang_pred`` and ``score``, from their whole texts alone.

    ``score`` is 0 where another language needs as few phrases and nears 1 where all
    others need many more. Languages that need equally few phrases go by name. A null text,
    or one without a letter, gives ``und`` and 0. Repeated rows get the same answer; very long
    texts are parsed whole.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found, texts, size = [], [], 0
            for text in batch.column(1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > slice_chars:
                    found, texts, size = found + held.value.predict(texts), [], 0
            found += held.value.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name for name, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
