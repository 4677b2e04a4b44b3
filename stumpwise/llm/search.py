"""Ranked search for many queries at once, with the roles of queries and documents reversed.

The queries' terms make a small inverted index that goes to every worker. Documents are not
indexed: each one's term counts run through the index once and update a bounded heap for
each query. A last step merges the heaps. The work grows with the documents' text, and the
result of a task is at most ``most`` documents for each query.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces, in UTF-8.
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Letters and digits between other ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(_TO_TERMS).split()


class QueryIndex:
    """Which queries hold each term, and how often."""

    def __init__(self, texts: list[bytes]):
        counts = [Counter(terms_of(text)) for text in texts]
        self.n_queries = len(texts)
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        held = sorted((self.numbers[term], query, times) for query, c in enumerate(counts) for term, times in c.items())
        terms, self.queries, self.times = np.array(held, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(terms, np.arange(len(self.numbers) + 1))

    def counts_in(self, terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the index's terms in a document, rising, and their occurrences."""
        known = np.fromiter((i for i in map(self.numbers.get, terms) if i is not None), np.int64)
        return np.unique(known, return_counts=True)

    def scores(self, found: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Sum of the found terms' points for each query, a term repeated in it repeated."""
        first, size = self.first[found], self.first[found + 1] - self.first[found]
        at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        total = np.zeros(self.n_queries, np.int64)
        np.add.at(total, self.queries[at], np.repeat(points, size) * self.times[at])
        return total


def _corpus_counts(docs: DataFrame, held) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and in how many documents each index term is."""
    def count(batches):
        index = held.value
        n_docs = n_terms = 0
        holding = np.zeros(len(index.numbers), np.int64)
        for batch in batches:
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                n_docs, n_terms = n_docs + bool(terms), n_terms + len(terms)
                holding[index.counts_in(terms)[0]] += 1
        known = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *known]), pa.array([n_docs, n_terms, *holding[known]])],
                                         names=["term", "count"])

    holding = np.zeros(len(held.value.numbers) + 2, np.int64)  # the two totals come last
    for term, n in docs.mapInArrow(count, "term long, count long").groupBy("term").agg(F.sum("count")).collect():
        holding[term] = n
    return int(holding[-2]), int(holding[-1]), holding[:-2]


def _best_of_block(docs: DataFrame, queries: list, most: int) -> DataFrame:
    """(query number in ``queries``, doc_id, score): the best of every task."""
    context = docs.sparkSession.sparkContext
    held = context.broadcast(QueryIndex([text for _, text in queries]))
    n_docs, n_terms, holding = _corpus_counts(docs, held)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    shared = context.broadcast(weights)

    def search(batches):
        index, weights = held.value, shared.value
        heaps: list[list] = [[] for _ in range(index.n_queries)]
        bar = np.zeros(index.n_queries, np.int64)  # a score below it can't enter the heap
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                found, times = index.counts_in(terms)
                if not len(found):
                    continue
                length = 25 + 75 * len(terms) * n_docs // n_terms
                scores = index.scores(found, weights[found] * (1_000_000_000 * times // (1000 * times + 8 * length)))
                for query in np.flatnonzero((scores >= bar) & (scores > 0)).tolist():
                    # of equal scores the smaller id is better, and any id is better than none
                    entry = (int(scores[query]), doc_id is not None, -(doc_id or 0))
                    heap = heaps[query]
                    if len(heap) < most:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == most:
                        bar[query] = heap[0][0]
        rows = [(query, -least if named else None, score) for query, heap in enumerate(heaps)
                for score, named, least in heap]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return docs.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """The ``most`` best documents for each query: item_id, rank, doc_id and score.

    ``docs`` has doc_id (a whole number) and text, ``queries`` has item_id and text. A term
    that few documents hold weighs more, and its occurrences count less the more there are
    and the longer the document is. Scores are whole numbers, so they don't depend on how
    the rows are spread. Of equal scores the smaller doc_id comes first, one without an id last.

    Null and wordless texts have no terms: such documents are never found and such queries
    find nothing. Documents repeated as rows are ranked each by itself; queries that repeat
    both id and text count once, and those that share an id are one query of all their terms.
    Texts are read whole. Queries are searched in blocks of about ``block_chars`` characters,
    so that the index in each worker stays small however many there are.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items = (queries.where("text is not null").select("item_id", "text").distinct()
             .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text")))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_chars + 1
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, query long"
    best = None
    for block in range(blocks):
        held = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
                .select("item_id", F.col("text").cast("binary")).collect())
        if held:
            names = spark.createDataFrame([(row.item_id, i) for i, row in enumerate(held)], schema)
            found = _best_of_block(texts, [(row.item_id, bytes(row.text)) for row in held], most).join(names, "query")
            best = found if best is None else best.unionByName(found)
    if best is None:
        return spark.createDataFrame([], f"{schema.split(',')[0]}, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))
