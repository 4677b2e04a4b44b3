"""Remove personal data, and the words that give it away.

Addresses and numbers are found by their form. What else identifies somebody is learnt from
the corpus, after the information-theoretic sanitisation of Sanchez and Batet (C-sanitized,
2016): a term discloses a protected value to the degree that their co-occurrence makes up
the value's own information. Terms above the threshold are replaced by a general label,
those that all but name the value are removed. Everything is expressed in DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpwise.llm.components import smallest_reachable
from stumpwise.llm.rows import cut_lineage, text_hash

#: Patterns by kind. Possessive repeats and the look-behinds keep each search linear in the
#: text's length without changing the leftmost matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TERM = r"[\p{L}\p{M}][\p{L}\p{M}\p{N}'’-]*+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    size = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, size - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0


def _is_real(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def spans(text: Column, kind: str, pattern: Column, real=None) -> Column:
    """Array of (kind, start, end, value) of the pattern's matches, as character offsets.

    Splitting the text by the pattern gives what lies between its matches; the lengths of
    both add up to the offsets.
    """
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

    def add(state: Column, x: Column) -> Column:
        first = state["at"] + F.length(x["gap"])
        last = first + F.coalesce(F.length(x["value"]), F.lit(0))
        one = F.struct(first.alias("start"), last.alias("end"), x["value"].alias("value"))
        return F.struct(last.alias("at"), F.when(x["value"].isNull(), state["out"])
                        .otherwise(F.concat(state["out"], F.array(one))).alias("out"))

    every = F.aggregate(found, start, add, lambda state: state["out"])
    kept = F.filter(every, lambda m: real(m["value"])) if real else every
    return F.transform(kept, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                m["end"].alias("end"), m["value"].alias("value")))


_NO_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def typed_spans(text: Column) -> Column:
    """All spans of the built-in kinds, by kind in the order of ``PATTERNS``, then by start."""
    by_kind = []
    for kind, pattern in PATTERNS.items():
        # most texts have no such match, and finding that out needs no splitting
        hint = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, text.rlike("[0-9]"))
        found = spans(text, kind, F.lit(pattern), lambda value, kind=kind: _is_real(kind, value))
        by_kind.append(F.when(hint & text.rlike(pattern), found).otherwise(F.array().cast(_NO_SPANS)))
    return F.concat(*by_kind)


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _if_small(table: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """Broadcast a stored table of short rows if it has few of them."""
    return F.broadcast(table) if table.count() <= most_rows else table


def _near_copies(texts: DataFrame) -> DataFrame:
    """(text_hash, group) for texts (text_hash, terms) that share three quarters of their words with another.

    Texts meet if they have the same least hashes of words in one of six bands. There, each is
    compared with the text whose words are the most common ones, as an unedited original's
    are; what such comparisons link is one group.
    """
    word, words = F.xxhash64("term"), texts.select("text_hash", F.explode("terms").alias("term"))
    usual = (words.join(words.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term")
             .groupBy("text_hash").agg(F.avg("n").alias("usual")))
    least = words.groupBy("text_hash", F.pmod(word, F.lit(12)).alias("part")).agg(F.min(word).alias("hash"))
    bands = (least.groupBy("text_hash", F.floor(F.col("part") / 2).alias("band")).agg(F.bit_xor("hash").alias("key"))
             .join(usual, "text_hash"))
    first = bands.groupBy("band", "key").agg(F.max_by("text_hash", F.struct("usual", "text_hash")).alias("first"))
    pairs = bands.join(first, ["band", "key"]).where("first <> text_hash").select("text_hash", "first").distinct()
    other = texts.select(F.col("text_hash").alias("first"), F.col("terms").alias("other"))
    alike = (pairs.join(texts, "text_hash").join(other, "first")
             .where(4 * F.size(F.array_intersect("terms", "other")) >= 3 * F.size(F.array_union("terms", "other"))))
    return smallest_reachable(alike.select("text_hash", "first")).toDF("text_hash", "group")


def disclosing_terms(found: DataFrame, least_documents: int = 3, threshold: float = 0.7,
                     removal: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Terms whose use in the same documents as a protected value discloses it, and the texts that hold them.

    ``found`` has text and spans (of ``typed_spans``) of every document. A term is a word
    in lower case, wherever in the document it stands. With p(v) the share of documents that
    hold value v and p(v|t) the share of those with term t, a term discloses
    log(p(v|t)/p(v)) / log(1/p(v)) of the value. Copies say nothing new: equal texts count
    once, and so do near copies among the texts with a value. A term and a value must be
    together in ``least_documents`` documents counted that way.

    The first table is (term, kind): ``name`` from ``removal`` on (such terms all but name
    the value and go), else ``term`` (they give way to a general label). The second is
    (text_hash, term) for all terms that were looked into.
    """
    value, every = ["kind", "value"], found.select(text_hash(F.col("text")).alias("text_hash"), "text")
    n_texts = F.lit(max(2, every.select("text_hash").distinct().count()))
    each = (found.where(F.size("spans") > 0).select(text_hash(F.col("text")).alias("text_hash"), F.inline("spans"))
            .select("text_hash", *value).distinct())
    often = each.groupBy(*value).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_documents)
    held = cut_lineage(each.join(often, value).select("text_hash", *value))
    beside_value = replaced(F.col("text"), F.transform(typed_spans(F.col("text")), lambda s: s.withField("kind", F.lit("name"))))
    texts = cut_lineage(every.join(_if_small(held.select("text_hash").distinct()), "text_hash", "left_semi")
                        .dropDuplicates(["text_hash"]).select("text_hash", _words(beside_value).alias("terms")))
    groups = cut_lineage(_near_copies(texts))

    def counted(rows: DataFrame, *by: str) -> DataFrame:
        """In how many documents, near copies once, each combination of ``by`` is."""
        return (rows.join(_if_small(groups), "text_hash", "left")
                .groupBy(*by).agg(F.countDistinct(F.coalesce("group", "text_hash")).alias("documents")))

    words = texts.select("text_hash", F.explode("terms").alias("term"))
    own = F.log(n_texts / F.col("n_value")) + 1e-9
    # so many documents may hold a term at most if it is to reach the threshold
    allowed = F.col("n_both") * n_texts / F.col("n_value") / F.exp(threshold * own)
    linked = cut_lineage(
        counted(held.join(words, "text_hash"), "term", *value).withColumnRenamed("documents", "n_both")
        .where(F.col("n_both") >= least_documents)
        .join(counted(held, *value).withColumnRenamed("documents", "n_value"), value)
        .withColumn("allowed", allowed).join(counted(words, "term"), "term").where("documents <= allowed").drop("documents"))
    terms = cut_lineage(linked.groupBy("term").agg(F.max("allowed").alias("allowed")))
    # most terms have too many documents in a part of the corpus already, and need not be counted in all
    part = every.where(F.pmod("text_hash", F.lit(16)) == 0).select("text_hash", F.explode(_words(F.col("text"))).alias("term"))
    common = counted(part.join(_if_small(terms), "term"), "term", "allowed").where("documents > allowed")
    asked = cut_lineage(terms.join(common, "term", "left_anti").select("term"))
    holds = cut_lineage(every.select("text_hash", F.explode(_words(F.col("text"))).alias("term"))
                        .join(_if_small(asked), "term").distinct())
    degree = F.log(F.col("n_both") * n_texts / (F.col("documents") * F.col("n_value"))) / own
    disclosing = (linked.join(counted(holds, "term"), "term").groupBy("term").agg(F.max(degree).alias("degree"))
                  .where(F.col("degree") >= threshold)
                  .select("term", F.when(F.col("degree") >= removal, "name").otherwise("term").alias("kind")))
    return disclosing, holds.select("text_hash", "term")


def find_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with a column ``spans``: (kind, start, end, value) of what is to be replaced.

    Kinds are email, ip, card and phone, then ``name`` and ``term`` for disclosing terms
    (``settings`` are those of ``disclosing_terms``); within a kind, spans are in text order
    and do not overlap. Very long texts are searched whole. A null or empty text has none. Repeated rows are treated alike. An
    existing column ``spans`` is replaced.
    """
    text, kinds = F.coalesce("text", F.lit("")), ("name", "term")
    base = docs.withColumn("spans", typed_spans(text))
    terms, holds = disclosing_terms(base.select("text", "spans"), **settings)
    # A text is searched for its own terms only.
    quoted = F.concat(F.lit(r"\Q"), F.col("term"), F.lit(r"\E"))
    named = cut_lineage(holds.join(terms, "term").groupBy(F.col("text_hash").alias("_hash")).agg(*(
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("kind") == kind, quoted)), asc=False), "|").alias(f"_{kind}s")
        for kind in kinds)))
    joined = base.join(_if_small(named), text_hash(base["text"]) == F.col("_hash"), "left")

    def more(kind: str) -> Column:
        either = F.coalesce(F.col(f"_{kind}s"), F.lit(""))
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}'’-])(?:"), either, F.lit(r")(?![\p{L}\p{M}\p{N}'’-])"))
        return F.when(either != "", spans(text, kind, pattern)).otherwise(F.array().cast(_NO_SPANS))

    return (joined.withColumn("spans", F.concat("spans", *(more(kind) for kind in kinds)))
            .drop("_hash", *(f"_{kind}s" for kind in kinds)))


def replaced(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets, names by nothing.

    Of overlapping spans, the first one stands for all.
    """
    order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        label = F.when(s["kind"] == "name", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        more = F.when(s["start"] >= state["at"], F.array(gap, label))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], F.coalesce(more, F.array().cast("array<string>"))).alias("out"))

    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(order, start, add, rest)).otherwise(text)


def sanitise(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with its personal data replaced in ``text``; all other columns and rows stay."""
    rows = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    found = find_personal_data(rows, **settings)
    return found.select(*((replaced(F.col("text"), F.col("spans")) if c == "text" else F.col("_row").getField(c)).alias(c)
                          for c in docs.columns))
