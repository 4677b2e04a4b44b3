"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import hashlib
import re

import pytest

from stumpwise.llm import decontamination
from stumpwise.llm.queries import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_overlap_matches_brute_force(spark, corpus):
    docs = [tuple(r) for r in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()]
    items = {tuple(r) for r in spark.read.parquet(f"{corpus}/benchmark.parquet").select("item_id", "text").collect()}
    owners = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            owners.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    sizes = {len(k) for k in owners}
    want = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if own := owners.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size)), found.update(own)
        digest = hashlib.sha256(",".join(sorted(found - {"None"})).encode()).hexdigest()
        want.append((doc_id, len(w), len(hit), len(found - {"None"}), digest, bool(hit)))
    assert any(row[5] for row in want)
    assert sorted(tuple(r) for r in benchmark_overlap(spark, corpus).collect()) == sorted(want)


def test_spans_are_offsets_of_the_original(spark, documents):
    docs = documents("Oh: Größe  IST—nicht, alles!", "größe ist nicht", None, "", "--", "is nicht alles")
    items = spark.createDataFrame([(1, "größe ist—nicht", "alles"), (1, None, "..."), (None, "oh", None)],
                                  "item_id long, question string, answer string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, items, item_columns=("question", "answer")).collect()}
    text = "Oh: Größe  IST—nicht, alles!"
    assert [text[s.start:s.end] for s in got[0]["spans"]] == ["Oh: Größe  IST—nicht, alles"] and got[0]["items"] == ["1"]
    assert [got[i].n_hit for i in range(6)] == [4, 0, 0, 0, 0, 1]
    assert decontamination.find_benchmark_text(docs, items.limit(0), item_columns=("question",)).where("n_hit > 0").count() == 0
    assert decontamination.find_benchmark_text(docs.limit(0), items, item_columns=("question",)).count() == 0
    with pytest.raises(ValueError):
        decontamination.find_benchmark_text(docs, items, item_columns=("question",), most_item_chars=3)
