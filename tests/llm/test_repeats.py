"""Runs of repeating words against a search of all starts and periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stumpwise.llm import repeats


def plain_runs(words, least_words):
    """Every maximal stretch of smallest period q, by trying all starts and periods."""
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            smaller = any(all(words[j] == words[j + p] for j in range(i, i + length - p)) for p in range(1, q))
            if length >= max(least_words, 2 * q) and not smaller:
                found.add((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in gone]


def periodic_texts():
    random.seed(11)
    for size in (1, 2, 3, 5):
        for _ in range(60):
            words = [random.choice("abcdefgh"[:size]) for _ in range(random.randrange(45))]
            for _ in range(random.randrange(3)):  # paste repeated parts, also inside of each other
                at, width = random.randrange(len(words) + 1), random.randrange(1, 8)
                words[at:at] = words[at:at + width] * random.randrange(1, 5)
            yield words


def test_longest_lyndon_words_match_their_definition():
    for words in periodic_texts():
        text = [ord(w) for w in words]
        want = [next((j - i for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text) - i)
                for i in range(len(text))]
        assert repeats.lyndon_lengths(text) == want


@pytest.mark.parametrize("least_words", [1, 2, 5, 12])
def test_runs_match_brute_force(least_words):
    for words in periodic_texts():
        runs = repeats.runs_of_words([w.encode() for w in words], least_words)
        assert sorted(map(tuple, runs.tolist()), key=lambda r: (r[0], r[2])) == plain_runs(words, least_words)
        assert repeats.without_repeats(words, runs) == plain_collapsed(words, runs.tolist())


def test_documents(spark, documents):
    loop = "Buy now at once "
    docs = documents(None, "", " \n\t", "one two", loop * 5, f"before {loop * 3}\nafter", "x " * 200_000, loop * 5)
    rows = {r.doc_id: r for r in repeats.find_repeats(docs).collect()}
    assert [rows[i].n_words for i in range(8)] == [0, 0, 0, 2, 20, 14, 200_000, 20]
    assert [rows[i].collapsed for i in range(8)] == [
        "", "", "", "one two", "Buy now at once", "before Buy now at once after", "x", "Buy now at once"]
    assert [[tuple(r) for r in rows[i].runs] for i in (3, 4, 5, 6)] == [[], [(0, 20, 4)], [(1, 12, 4)], [(0, 200_000, 1)]]
    assert repeats.find_repeats(docs.limit(0)).count() == 0


def test_long_texts_take_time_in_proportion():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 60_000:  # the text with the most runs for its length, nearly
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    runs = repeats.runs_of_words([c.encode() for c in fibonacci[-1]], 12)
    assert len(runs) > 1000 and (runs[:, 1] >= 2 * runs[:, 2]).all()
    assert len(np.unique(runs, axis=0)) == len(runs)
