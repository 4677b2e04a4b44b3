"""Ranked search against scores worked out term by term."""

from __future__ import annotations

import math
import re
from collections import Counter

from stumpwise.llm import search
from stumpwise.llm.queries import documents_for_test_items


def plain_terms(text):
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain)


def plain_ranking(docs, items, most):
    """(item_id, rank, doc_id, score) for lists of (id, text)."""
    counted = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    n_docs, n_terms = len(counted), sum(sum(terms.values()) for _, terms in counted)
    holding = Counter(term for _, terms in counted for term in terms)
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))) for term in holding}
    out = []
    for item_id, text in items:
        asked, scores = plain_terms(text), []
        for doc_id, terms in counted:
            length = 25 + 75 * sum(terms.values()) * n_docs // n_terms
            score = sum(weight[t] * (10**9 * terms[t] // (1000 * terms[t] + 8 * length)) for t in asked if t in terms)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


def test_stored_documents(spark, corpus):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()]
    items = {}
    for r in spark.read.parquet(f"{corpus}/benchmark.parquet").collect():
        if r.text is not None:
            items.setdefault(r.item_id, set()).add(r.text)
    items = [(item_id, "\n".join(texts)) for item_id, texts in items.items()]
    got = sorted(map(tuple, documents_for_test_items(spark, corpus).collect()), key=str)
    assert got == plain_ranking(docs, items, 10)


def test_ties_odd_texts_and_blocks(spark, documents):
    texts = [None, "", "?!", "red fox", "RED fox.", "red red fox", "blue", "été", (None, "red fox"), (3, "red fox"),
             "red " * 100_000]
    items = [(1, "Red-fox"), (2, "été"), (3, None), (4, "..."), (5, "absent"), (None, "blue blue"), (1, "Red-fox")]
    queries = spark.createDataFrame([(i, text, 0) for i, text in items], "item_id long, text string, doc_id int")
    rows = [text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)]
    want = plain_ranking(rows, items[:-1], 4)
    for block_chars in (4_000_000, 5):
        got = search.rank_documents(documents(*texts).repartition(3), queries, most=4, block_chars=block_chars)
        assert sorted(map(tuple, got.collect()), key=str) == want
    assert search.rank_documents(documents(*texts).limit(0), queries).count() == 0
    assert search.rank_documents(documents(*texts), queries.limit(0)).count() == 0
