"""Text scores: exact counts by brute force, the filter's counts, held-out probability."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stumpwise.llm import language_model
from stumpwise.llm.queries import document_scores


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_base_scores_match_brute_force(spark, corpus):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text in docs if not held(i) for t in tokens(text))
    total, mass = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    want = sorted((i, held(i), len(ts := tokens(text)), sum(t in counts for t in ts), total,
                   sum(math.log10((counts[t] + 0.5) / mass) for t in ts)) for i, text in docs)
    got = sorted(tuple(r) for r in document_scores(spark, corpus).collect())
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in want], rel=1e-9)
    out = [g for g in got if g[1]]
    assert sum(g[6] for g in out) > sum(g[5] for g in out)  # neighbours help on texts never seen
    assert all(g[6] <= 0 for g in got)


def test_filter_gives_quantised_counts_back():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    counts = np.random.default_rng(2).zipf(1.5, 20_000).clip(1, 10**6)
    made = language_model.LogFrequencyFilter(2_000_000, 1)
    made.add(keys[:10_000], counts[:10_000])
    ratio = made.counts(keys[:10_000]) / counts[:10_000]
    assert np.quantile(ratio, 0.97) <= 1 and ratio.min() > 1 / 1.5 - 1e-9
    assert (made.counts(keys[10_000:]) > 0).mean() < 0.03


def test_next_words_share_one(spark, documents):
    docs = documents(*["a b a b c", "a b d", "b a"] * 20)
    model = language_model.learn(docs)
    following = documents(*[f"a {w}" for w in "abcdz"], "a")
    rows = {r.doc_id: r.score for r in language_model.score(following, model).collect()}
    first = {r.doc_id: r.score for r in language_model.score(documents("a b", "b"), model).collect()}
    assert rows[1] > rows[2] and rows[1] > rows[4] and first[0] < 0


def plain_score(text, words, pairs, smoothing=50):
    """The pair model with exact pair counts."""
    mass, before, total = words.total() + 0.5 * (len(words) + 1), None, 0
    for token in tokens(text):
        own = smoothing * (words[token] + 0.5) / mass
        total += math.log10((pairs[before, token] + own) / (words[before] + smoothing))
        before = token
    return total


def test_scores_match_exact_pair_counts(spark, documents):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.3, 60).clip(1, 300)) for _ in range(300)]
    words, pairs = Counter(), Counter()
    for text in texts:
        words.update(tokens(text)), pairs.update(zip([None, *tokens(text)], tokens(text)))
    exact = {i: plain_score(text, words, pairs) for i, text in enumerate(texts)}
    rounded = Counter({pair: 1.5 ** math.floor(math.log(n, 1.5) + 1e-9) for pair, n in pairs.items()})
    least = {i: plain_score(text, words, rounded) for i, text in enumerate(texts)}
    docs = documents(*texts)
    for settings in ({}, {"resolution": 1, "most_frequent": 0}):  # with and without broadcast words and pairs
        for r in language_model.score(docs, language_model.learn(docs, **settings)).collect():
            assert least[r.doc_id] - 1e-4 <= r.score <= exact[r.doc_id] + 1e-4


def test_probabilities_of_the_next_word_sum_to_one_at_most(spark, documents):
    docs = documents(*["red fox " * 2_000] * 29, *["red hen", "blue fox", "red"] * 7)
    model = language_model.learn(docs)
    assert all(r.score < 0 for r in language_model.score(docs, model).collect())
    words, ends = Counter(), Counter()
    for r in docs.collect():
        words.update(tokens(r.text)), ends.update(r.text.split()[-1:])
    mass = words.total() + 0.5 * (len(words) + 1)

    def end(word):
        """The model's probability that a text ends after ``word``, whose count is held on a scale of 1.5."""
        held = 1.5 ** math.floor(math.log(ends[word], 1.5) + 1e-9) if ends[word] else 0
        return (held + 50 * (words[None] + 0.5) / mass) / (words[word] + 50)

    following = ["red", "fox", "hen", "blue", "new"]
    for start in ("red", "fox", "blue", "new"):
        asked = documents(start, *[f"{start} {word}" for word in following])
        chance = {r.doc_id: 10 ** r.score for r in language_model.score(asked, model).collect()}
        first = chance[0] / end(start)
        shares = [chance[i] / first / end(word) for i, word in enumerate(following, 1)]
        assert 0.3 < sum(shares) + end(start) < 1 + 1e-6


def test_rare_pairs_count_in_a_large_corpus(spark, documents):
    docs = documents(*["word " * 50_000] * 60, *["green apple", "red pear"] * 2)
    asked = documents("green apple", "green pear", "red pear", "red apple", "green word new")
    every = {r.doc_id: r for r in language_model.score(asked, language_model.learn(docs)).collect()}
    assert every[0].score > every[1].score + 0.5 and every[2].score > every[3].score + 0.5
    # the same without any word or pair held by every worker
    other = language_model.learn(docs, resolution=1, most_frequent=0)
    assert not other.frequent and not len(other.common)
    for r in language_model.score(asked, other).collect():
        assert tuple(r) == pytest.approx(tuple(every[r.doc_id]), rel=1e-6)


def test_odd_rows(spark, documents):
    docs = documents(None, "", "word " * 50_000, "new word", "new word", (4, "other"), (None, "x"))
    model = language_model.learn(docs.where("doc_id < 3"))
    got = language_model.score(docs, model).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 2, 2, 3, 3, 50_001] and len(got) == 7
    assert language_model.score(docs.limit(0), model).count() == 0
    empty = language_model.learn(docs.limit(0))
    assert {r.n_known for r in language_model.score(docs, empty).collect()} == {0}
