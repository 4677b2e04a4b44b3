"""Stretches of words that repeat with a period, such as looped or pasted text.

Every maximal run is found from Lyndon words (Bannai et al., The Runs Theorem, 2017): under
one of two opposite word orders, the longest Lyndon word at some place of a run is as long
as the run's period. Both arrays of longest Lyndon words come from the grouping phase of
Baier's suffix sorter (2016); how far each word goes on repeating to either side is then
looked up in a table of equal blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def lyndon_lengths(text: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``text``.

    Places are grouped by the word known to start there, at first a single sign. The
    greatest group is complete: its word is final, and it is appended to the word of the
    nearest open place before each of its own. Places that gain it once, twice and so on
    form new groups just above the one that they leave.
    """
    n = len(text)
    places: dict[int, list[int]] = {}
    for i, sign in enumerate(text):
        places.setdefault(sign, []).append(i)
    signs = sorted(places)
    members = [places[sign] for sign in signs]
    number = {sign: g for g, sign in enumerate(signs)}
    group = [number[sign] for sign in text]
    size = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n - 1)), list(range(1, n + 2))
    lengths = [0] * n
    at = len(members) - 1
    while at >= 0:
        own, gained = size[at], {}
        for i in members[at]:
            if group[i] == at:
                lengths[i] = own
                before, after = left[i], right[i]
                if after < n:
                    left[after] = before
                if before >= 0:
                    right[before] = after
                    gained[before] = gained.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in gained.items():
            moved.setdefault((group[i], times), []).append(i)
        under = origin = -1
        for (source, times), rising in sorted(moved.items()):
            under, origin = (under if source == origin else source), source
            new, over = len(members), above[under]
            members.append(rising)
            size.append(size[source] + times * own)
            below.append(under)
            above.append(over)
            below[over], above[under] = new, new
            for i in rising:
                group[i] = new
            under = new
        at = below[at]
    return lengths


def block_names(text: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words: equal numbers at the places where equal blocks start."""
    names = [np.unique(text, return_inverse=True)[1].astype(np.int32)]
    while len(names[-1]) > 1 << (len(names) - 1):
        last, width = names[-1].astype(np.int64), 1 << (len(names) - 1)
        found, name = np.unique(last[:-width] * len(text) + last[width:], return_inverse=True)
        if len(found) == len(name):
            break
        names.append(name.astype(np.int32))
    return names


def shared_words(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words are equal from places a < b on, and how many just before them."""
    end = len(names[0])
    ahead, behind = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        width, name = 1 << level, names[level]
        fits = np.flatnonzero(b + ahead + width <= end)
        fits = fits[name[a[fits] + ahead[fits]] == name[b[fits] + ahead[fits]]]
        ahead[fits] += width
        fits = np.flatnonzero(a - behind >= width)
        fits = fits[name[a[fits] - behind[fits] - width] == name[b[fits] - behind[fits] - width]]
        behind[fits] += width
    return ahead, behind


def runs_in(text: np.ndarray, least_words: int) -> np.ndarray:
    """(start, length, period) of all maximal runs of ``least_words`` and two periods or more."""
    names, places, found = block_names(text), np.arange(len(text)), []
    for order in (names[0], -names[0]):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        ahead, behind = shared_words(names, places, places + period)
        length = behind + period + ahead
        kept = length >= np.maximum(least_words, 2 * period)
        found.append(np.stack([places - behind, length, period], axis=1)[kept])
    return np.unique(np.concatenate(found), axis=0)


def repeated_parts(words: list[bytes], least_words: int) -> list[tuple[int, int]]:
    """Stretches of words outside of which no run can lie.

    Half of a run recurs one period later, so each of its words is in a sequence of half
    ``least_words`` that occurs twice. Sequences are told apart by hash: a collision only
    makes a stretch longer than it need be.
    """
    width = max(1, (least_words + 1) // 2)
    if len(words) < max(2, least_words):
        return []
    signs = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - width + 1
    grams = signs[:count].copy()
    for j in range(1, width):
        grams = grams * _STEP + signs[j:j + count]
    in_order = np.sort(grams)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return []
    edges = np.zeros(len(words) + 2, np.int64)
    starts = np.flatnonzero(np.isin(grams, twice))
    edges[starts + 1] += 1
    edges[starts + width + 1] -= 1
    inside = np.diff((np.cumsum(edges) > 0).astype(np.int8), append=0)
    parts = zip(np.flatnonzero(inside == 1).tolist(), np.flatnonzero(inside == -1).tolist())
    return [(a, b) for a, b in parts if b - a >= least_words]


def runs_of_words(words: list[bytes], least_words: int = 12) -> np.ndarray:
    """(start, length, period) of every maximal run in a list of words, in that order."""
    found = [np.zeros((0, 3), np.int64)]
    for a, b in repeated_parts(words, least_words):
        numbers: dict[bytes, int] = {}
        text = np.array([numbers.setdefault(word, len(numbers)) for word in words[a:b]])
        found.append(runs_in(text, least_words) + [a, 0, 0])
    return np.concatenate(found)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that are left when every run keeps only its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def find_repeats(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, ``runs`` and the text ``collapsed`` to one period of each.

    A run is a maximal stretch of at least ``least_words`` words and two periods; words are
    what stands between ASCII white space. ``runs`` holds word number, length and smallest
    period, ordered by start, then period. Null, empty and wordless texts have no words, no
    runs and an empty collapsed text. Each row is read by itself and whole, so repeated rows
    give repeated results; a part of n words that occur in repeated passages takes about
    4 log2(n) + 300 bytes a word while it is searched. Other columns play no part.
    """
    def run(batches):
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                runs = runs_of_words(words, least_words)
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
                texts.append(b" ".join(without_repeats(words, runs) if len(runs) else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, _RUNS),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
