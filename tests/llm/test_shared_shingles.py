"""Groups of documents that share shingles against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from stumpwise.llm import shared_shingles
from stumpwise.llm.queries import documents_sharing_shingles


def plain_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(docs, width, percent):
    """(doc_id, set size, smallest doc_id reachable) for (doc_id, text) pairs, all pairs compared."""
    sets = [plain_set(text, width) for _, text in docs]
    root = list(range(len(docs)))
    for a, own in enumerate(sets):
        for b in range(a):
            if root[a] != root[b] and own and sets[b]:
                low, high = sorted((len(own), len(sets[b])))
                if 100 * low >= percent * high:
                    common = len(own & sets[b])
                    if 100 * common >= percent * (len(own) + len(sets[b]) - common):
                        root = [root[b] if r == root[a] else r for r in root]
    least = {}
    for (doc_id, _), r in zip(docs, root):
        least[r] = min(least.get(r, doc_id), doc_id)
    return sorted((doc_id, len(s), least[r]) for (doc_id, _), s, r in zip(docs, sets, root))


def test_stored_documents(spark, corpus):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()]
    assert sorted(map(tuple, documents_sharing_shingles(spark, corpus).collect())) == plain_groups(docs, 4, 85)


def test_edited_copies_near_the_limit(spark, documents):
    random.seed(5)
    words = [f"w{i}" for i in range(400)]
    texts, passage = [], random.choices(words, k=60)
    for size in (3, 4, 9, 30, 80, 200, 700):
        for _ in range(4):
            base = random.choices(words, k=size)
            if size >= 80:
                base[10:70] = passage  # in all the longer ones
            for share in (0, 0.01, 0.02, 0.035, 0.05):
                copy = [random.choice(words) if random.random() < share else w for w in base]
                texts.append(" ".join(copy + random.choices(words, k=int(size * random.choice((0, 0, 0.05, 0.12))))))
    random.shuffle(texts)
    want = plain_groups(list(enumerate(texts)), 5, 80)
    assert 40 < len({group for _, _, group in want}) < len(texts)
    for tile_bytes in (32_000_000, 3_000):  # whole tiles, and tiles in parts
        got = shared_shingles.similar_groups(documents(*texts), tile_bytes=tile_bytes, most_broadcast=tile_bytes // 3_001)
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == want


def test_similar_sets_always_share_a_part():
    rng = np.random.default_rng(7)
    for percent in (50, 85, 95):
        bands = shared_shingles.SizeBands(percent)
        for size in [*range(1, 40), 100, 333, 2000]:
            union = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
            common = -(-percent * len(union) // 100)  # just similar enough
            rest = rng.permutation(len(union))
            cut = rng.integers(common, len(union) + 1)
            a, b = np.sort(union[rest[:cut]]), np.sort(union[np.append(rest[:common], rest[cut:])])
            assert shared_shingles.similar(a, b, percent)
            assert np.intersect1d(bands.part_hashes(a), bands.part_hashes(b)).size


def test_odd_texts(spark, documents):
    docs = documents(None, "", " \t\n", "One two", "one  TWO\n", "one two three", "a b c " * 50_000, (None, "one two"),
                     (3, "One two"), (None, "alone"))
    rows = shared_shingles.similar_groups(docs).collect()
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=str)
    assert got == sorted([(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (3, 1, 3), (4, 1, 3), (5, 1, 5), (6, 3, 6),
                          (None, 1, 3), (None, 1, None)], key=str)
    assert shared_shingles.similar_groups(docs.limit(0)).count() == 0
