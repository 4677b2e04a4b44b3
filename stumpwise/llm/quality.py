"""Quality rules whose thresholds come with a bound on how many good documents they reject.

Every document gets counts of its whole text. For each group of documents, as many rules
are used as labelled good documents allow: an exact binomial test says that together they
reject more than the allowed share of good documents with at most the stated chance,
corrected for the number of groups (Bonferroni). Everything is expressed in DataFrame
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stumpwise.llm.rows import cut_lineage, text_hash

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, lang and the counts of each whole text.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words inside three-word windows that
    occur twice or more). A null text has no words. Store the result (``cut_lineage``)
    before filtering by a count: Spark would else move the filter into the steps below and
    compute a text's counts anew for each of its words.
    """
    text = F.coalesce("text", F.lit(""))
    words, hashes, order = F.col("_words"), F.col("_windows"), F.col("_sorted")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "lang",
                       F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("_words"), lines.alias("_lines"),
                       (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"))
    step = step.select(
        "doc_id", "text_hash", "lang", "n_symbols", F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(words) > 2, F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).alias("_windows"))
    counts = ["doc_id", "text_hash", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    # Windows in order of hash and place; equal ones are neighbours. Most short texts have none.
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    step = step.select(*counts, F.when(repeats, F.array_sort(F.transform(
        hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_sorted"))
    again = F.filter(order, lambda x, k: F.coalesce(F.get(order, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(order, k + 1)["h"] == x["h"], F.lit(False)))
    step = step.select(*counts, F.array_sort(F.transform(again, lambda x: x["i"])).alias("_at"))
    at = F.col("_at")
    # A window adds up to three words, fewer where the next repeated one starts inside it.
    steps = F.zip_with(F.slice(at, 2, F.greatest(F.size(at) - 1, F.lit(0))),
                       F.slice(at, 1, F.greatest(F.size(at) - 1, F.lit(0))), lambda b, a: F.least(b - a, F.lit(3)))
    return step.select(*counts, F.when(F.size(at) > 0, F.aggregate(steps, F.lit(3), lambda n, x: n + x))
                       .otherwise(0).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _rules() -> dict[str, Column]:
    """Rule name to a whole number that is larger for worse texts: thousandths of the measure."""
    words = F.greatest("n_words", F.lit(1))
    measures = {"symbols": F.col("n_symbols") / words, "long_words": F.col("word_chars") / words,
                "short_words": words / F.greatest("word_chars", F.lit(1)),
                "repeated_words": F.col("n_repeat_words") / words, "repeated_lines": F.col("n_dup_lines") / words}
    return {name: F.floor(1000 * value).cast("long") for name, value in measures.items()}


def most_rejected(n: Column, share: float, chance: Column) -> Column:
    """The largest k with P(X <= k) <= chance for X binomial of n draws at ``share``; -1 if none.

    If k or fewer of n good documents are rejected, a true share above ``share`` is as
    unlikely as ``chance``. Terms are added on a logarithmic scale, up to the mean.
    """
    odds = F.lit(share / (1 - share))
    start = F.struct((n * F.log(F.lit(1 - share))).alias("log"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("k"))

    def add(state: Column, j: Column) -> Column:
        total = state["sum"] + F.exp(state["log"])
        return F.struct((state["log"] + F.log((n - j) / (j + 1) * odds)).alias("log"), total.alias("sum"),
                        F.when(total <= chance, j).otherwise(state["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * share).cast("long")), start, add)["k"]


def learn_thresholds(counts: DataFrame, labels: DataFrame, share: float = 0.02, chance: float = 0.05,
                     folds: int = 5) -> DataFrame:
    """(lang, rule, threshold): a document of that language fails at the threshold or above.

    ``counts`` are the stored rows of ``measured`` (they are read several times), ``labels``
    has doc_id and quality (1: good, 0: bad; null labels are ignored). One in ``folds`` good
    documents and all bad ones choose a threshold for each rule, where that rejects more bad
    than good documents, and put the rules in order of that surplus. The other good documents
    then test how many rules, from the first on, may be used: one test for each language.
    All rules together reject more than ``share`` of the good documents of some language
    with at most ``chance``. Languages with too few labels for a test are tested as one, and
    the bound holds for them together; a language without good labels gets no threshold.
    """
    rules = _rules()
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chooses = (F.col("quality") == 0) | (F.pmod(F.xxhash64("doc_id"), F.lit(folds)) == 0)
    marked = cut_lineage(counts.where(~base_failed()).join(marks, "doc_id").where("quality in (0, 1)").select(
        "lang", text_hash(F.col("lang")).alias("group"), "quality", chooses.alias("chooses"),
        *(value.alias(name) for name, value in rules.items())))
    sizes = marked.groupBy("lang", "group").agg(F.sum((~F.col("chooses")).cast("long")).alias("n")).where("n > 0")
    level = F.lit(chance / max(1, sizes.count()))
    most = lambda n: most_rejected(F.col(n), share, level)
    groups = cut_lineage(sizes.select("lang", "group", "n", F.when(most("n") >= 0, F.col("group")).otherwise(0).alias("tested")))
    tests = groups.groupBy("tested").agg(F.sum("n").alias("n")).select("tested", most("n").alias("most"))
    marked = marked.join(F.broadcast(groups.select("group", "tested")), "group")

    named = F.array(*(F.struct(F.lit(name).alias("rule"), F.col(name).alias("value")) for name in rules))
    tally = (marked.where("chooses").select("tested", "quality", F.inline(named)).groupBy("tested", "rule", "value")
             .agg(F.sum(F.when(F.col("quality") == 1, -folds).otherwise(1)).alias("surplus")))
    worst_first = Window.partitionBy("tested", "rule").orderBy(F.desc("value"))
    chosen = (tally.withColumn("surplus", F.sum("surplus").over(worst_first)).where("surplus > 0")
              .groupBy("tested", "rule").agg(F.max(F.struct("surplus", "value")).alias("best")))
    # the rules of a group, best first; a document's place is that of the first one it breaks
    ordered = cut_lineage(chosen.groupBy("tested").agg(F.sort_array(F.collect_list(
        F.struct("best.surplus", "rule", F.col("best.value").alias("threshold"))), asc=False).alias("rules")))
    value = F.create_map(*(x for name in rules for x in (F.lit(name), F.col(name))))
    breaks = F.transform("rules", lambda r: F.element_at(value, r["rule"]) >= r["threshold"])
    places = (marked.where("not chooses").join(F.broadcast(ordered), "tested")
              .groupBy("tested", F.array_position(breaks, True).alias("place")).count().where("place > 0"))
    lost = places.groupBy("tested").agg(F.collect_list(F.struct("place", "count")).alias("lost"))
    rejected = lambda place: F.aggregate(F.coalesce("lost", F.array().cast("array<struct<place:bigint,count:bigint>>")),
                                         F.lit(0).cast("long"), lambda n, x: n + F.when(x["place"] <= place, x["count"]).otherwise(0))
    allowed = (ordered.join(tests, "tested").join(lost, "tested", "left")
               .select("tested", "most", "lost", F.posexplode("rules").alias("at", "r")).where(rejected(F.col("at") + 1) <= F.col("most")))
    return groups.join(allowed, "tested").select("lang", "r.rule", "r.threshold")


def judge(docs: DataFrame, labels: DataFrame, share: float = 0.02, chance: float = 0.05) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): the counts, ``base_failed`` and ``kept``.

    Thresholds are learnt from the rows that ``labels`` covers. Repeated rows are judged
    alike; a null language is a group of its own; no labels leave the fixed rules alone.
    """
    counts = cut_lineage(measured(docs))
    found = learn_thresholds(counts, labels, share, chance)
    lines = cut_lineage(found.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "threshold")))
                                                  .alias("thresholds")).withColumnRenamed("lang", "_lang"))
    if lines.count() <= 10_000:  # one row for each language
        lines = F.broadcast(lines)
    fails = reduce(lambda a, b: a | b, (F.coalesce(value >= F.col("thresholds")[name], F.lit(False))
                                        for name, value in _rules().items()))
    return (counts.join(lines, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed().alias("base_failed"), (~base_failed() & ~fails).alias("kept")))
