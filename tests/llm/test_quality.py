"""Quality counts by brute force, and the guarantee on rejected good documents."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from stumpwise.llm import quality
from stumpwise.llm.queries import document_quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    inside = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_counts_match_brute_force(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()
    got = document_quality(spark, corpus).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted((d.doc_id, *plain_counts(d.text)) for d in docs)
    assert not any(r.kept and r.base_failed for r in got)


def test_odd_texts(spark, documents):
    texts = [None, "", " \n\x0b", "a b", "a a a a", "x y z x y z x y", "é ß c\r\nc\n\nc", "one two three four " * 5_000]
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge(documents(*texts), labels).collect()}
    assert [tuple(got[i])[2:8] for i in range(len(texts))] == [plain_counts(t) for t in texts]
    assert quality.judge(documents("x").limit(0), labels).count() == 0
    assert quality.judge(documents("x"), labels.limit(0)).count() == 1


def test_binomial_limits(spark):
    cases = [(n, c) for n in (0, 10, 300, 5000) for c in (0.05, 0.001)]
    table = spark.createDataFrame(cases, "n long, chance double")
    got = {(r.n, r.chance): r.k for r in table.select("n", "chance", quality.most_rejected(
        F.col("n"), 0.02, F.col("chance")).alias("k")).collect()}
    for (n, chance), k in got.items():
        below = lambda k: sum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                                       + j * math.log(0.02) + (n - j) * math.log(0.98)) for j in range(k + 1))
        assert below(k) <= chance < below(k + 1)


def test_few_labels_are_enough(spark):
    random.seed(5)
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(5))
    rows = []
    for lang, n in (("en", 400), ("de", 150), ("fr", 150), ("es", 150)):  # made up: bad documents have a symbol after each word
        rows += [(len(rows) + i, " ".join(word() + "&" * (i % 8 == 0) for _ in range(60)), lang, int(i % 8 > 0)) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r.doc_id for r in quality.judge(table, table).where("kept").collect()}
    assert not any(i in kept for i, _, _, good in rows if not good)
    assert sum(i not in kept for i, _, _, good in rows if good) <= 0.02 * len(rows)


def test_thresholds_catch_bad_documents_and_spare_good_ones(spark):
    random.seed(4)
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(5))
    rows = []
    for i in range(3000):  # made up: bad documents are full of symbols
        good = i % 3 > 0
        text = " ".join(word() + ("#" if random.random() < (0.01 if good else 0.4) else "") for _ in range(60))
        rows.append((i, text, "en" if i % 2 else None, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r.doc_id for r in quality.judge(table, table.where("doc_id < 2400"), share=0.05).where("kept").collect()}
    fresh = rows[2400:]
    assert sum(i not in kept for i, _, _, good in fresh if good) <= 0.05 * 400
    assert sum(i not in kept for i, _, _, good in fresh if not good) >= 0.95 * 200
