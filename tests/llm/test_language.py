"""Language identification: the parse against a plain one, and held-out accuracy."""

from __future__ import annotations

import random

from stumpwise.llm import language
from stumpwise.llm.queries import predicted_languages


def plain_phrases(text, sample):
    """Longest matches one after the other, by searching the sample's bytes for each."""
    text, sample, at, n = text.encode(), sample.encode(), 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        at, n = at + size, n + 1
    return n


def test_long_texts_match_a_plain_parse():
    random.seed(12)
    word = lambda: "".join(random.choice("aeinrst\u00e9\u4e2d\u6587") for _ in range(random.randrange(1, 7)))
    words = [word() for _ in range(80)]
    some = lambda n: " ".join(random.choices(words, k=n))
    sample = f"{some(900)} {'ab' * 40}"
    model = language.build_model({"x": sample, "y": some(200)})
    texts = [some(random.randrange(1, 900)) for _ in range(30)]
    # where repeats never meet the parse of their block, and texts that end with a block
    texts += ["ab" * 3000, "b" + "ab" * 1500 + some(300), "a" * 256, "a" * 512, "", sample[:1000] * 3]
    assert model.phrases(texts)[:, 0].tolist() == [plain_phrases(t, sample) for t in texts]


def test_many_scripts():
    """Short made-up samples and questions in six scripts, read with one model."""
    samples = {
        "zh": "\u4eca\u5929\u5929\u6c14\u5f88\u597d\uff0c\u6211\u4eec\u53bb\u516c\u56ed\u770b\u4e66\u3002\u4ed6\u6ca1\u6709\u65f6\u95f4\u3002",
        "ja": "\u4eca\u65e5\u306f\u5929\u6c17\u304c\u3044\u3044\u306e\u3067\u516c\u5712\u3067\u672c\u3092\u8aad\u307f\u307e\u3059\u3002\u6642\u9593\u304c\u3042\u308a\u307e\u305b\u3093\u3002",
        "ko": "\uc624\ub298\uc740 \ub0a0\uc528\uac00 \uc88b\uc544\uc11c \uacf5\uc6d0\uc5d0\uc11c \ucc45\uc744 \uc77d\uc2b5\ub2c8\ub2e4.",
        "ru": "\u0421\u0435\u0433\u043e\u0434\u043d\u044f \u0445\u043e\u0440\u043e\u0448\u0430\u044f \u043f\u043e\u0433\u043e\u0434\u0430, \u0438 \u043c\u044b \u0447\u0438\u0442\u0430\u0435\u043c \u043a\u043d\u0438\u0433\u0443.",
        "el": "\u03a3\u03ae\u03bc\u03b5\u03c1\u03b1 \u03bf \u03ba\u03b1\u03b9\u03c1\u03cc\u03c2 \u03b5\u03af\u03bd\u03b1\u03b9 \u03ba\u03b1\u03bb\u03cc\u03c2.",
        "en": "The weather is fine today, so we read a book in the park.",
    }
    asked = {"zh": "\u6211\u4eec\u770b\u4e66", "ja": "\u672c\u3092\u8aad\u307f\u307e\u3059", "ko": "\ucc45\uc744 \uc77d\uc2b5\ub2c8\ub2e4",
             "ru": "\u0447\u0438\u0442\u0430\u0435\u043c \u043f\u043e\u0433\u043e\u0434\u0430", "el": "\u03ba\u03b1\u03b9\u03c1\u03cc\u03c2", "en": "we read the book"}
    model = language.build_model(samples | {f"x{i}": "lorem made up " * 9 for i in range(100)})
    assert [name for name, _ in model.predict(list(asked.values()))] == list(asked)


def test_phrases_match_a_search_in_the_sample():
    sample = "the theory of the thing is that other things are there"
    model = language.build_model({"en": sample})
    text = "other theories thaw? é!"

    def plain(text):
        return plain_phrases(text, sample)

    for part in (text, "the", "x", "thethethe"):
        assert model.phrases([part])[0, 0] == plain(part)
    assert model.phrases(["the " * 1000, "", "the"])[1:, 0].tolist() == [0, 1]


def test_held_out_documents(spark, data_root):
    docs = f"{data_root}/sf0.1/documents.parquet"
    lang = {r.doc_id: r.lang for r in spark.read.parquet(docs).select("doc_id", "lang").collect()}
    got = [r for r in predicted_languages(spark, f"{data_root}/sf0.1").collect() if r.held_out]
    right = sum(r.lang_pred == lang[r.doc_id] for r in got)
    assert len(got) > 3000 and right >= 0.99 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_copies_do_not_fill_the_sample(documents):
    texts = [f"{chr(97 + i) * 3} made up {chr(122 - i) * 4}" for i in range(12)]
    model = language.learn(documents(*texts * 250))
    assert model.phrases(texts)[:, 0].tolist() == [1] * len(texts)


def test_odd_rows(spark, corpus, documents):
    rows = predicted_languages(spark, corpus).collect()
    assert len(rows) == spark.read.parquet(f"{corpus}/documents.parquet").count()
    docs = documents(None, "", "123 ?!", "the thing", "ж", "the " * 100_000)
    model = language.learn(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert [got[i][0] for i in range(6)] == ["und", "und", "und", "en", "en", "en"]
    nothing = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0
