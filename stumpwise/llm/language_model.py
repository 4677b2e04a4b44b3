"""Score texts with a word-pair language model held in a log-frequency Bloom filter.

After Talbot and Osborne (Smoothed Bloom Filter Language Models, 2007): the count of a word
pair is quantised on a logarithmic scale, and the pair is entered once for every step up to
its own. Probing step after step until one is missing gives the count back. Every pair is
held: the filter is cut into shards of bounded size by the hash of the pair, and texts send
their pairs to the shards. Only the most common words and pairs go to every worker.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpwise.llm.rows import cut_lineage

#: Stands for the end of a text, and before its first word; white space can't be in a word.
END = b"\n"
HASHES = 4
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def tokens_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then one end."""
    return [*text.lower().split(), END]


def _mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads keys evenly over 64 bits."""
    x = x + _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


class LogFrequencyFilter:
    """Quantised counts of 64-bit keys. ``least`` is the smallest count held, ``base`` the scale's."""

    def __init__(self, bits: int, least: float, base: float = 1.5):
        self.words = np.zeros(max(1, -(-bits // 64)), np.uint64)
        self.least, self.base = max(1.0, least), base

    def _places(self, keys: np.ndarray, step: int):
        first = _mixed(keys + _MIX[1:2] * np.uint64(step))
        second = _mixed(first) | np.uint64(1)
        for i in range(HASHES):
            at = (first + np.uint64(i) * second) % np.uint64(64 * len(self.words))
            yield (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        steps = self.steps(counts)
        for step in range(1, int(steps.max(initial=0)) + 1):
            for word, bit in self._places(keys[steps >= step], step):
                np.bitwise_or.at(self.words, word, bit)

    def steps(self, counts: np.ndarray) -> np.ndarray:
        return np.floor(np.log(counts / self.least) / np.log(self.base) + 1e-9).astype(np.int64) + 1

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimates: 0 where not even the first step is there, else the least count of the last one."""
        found, asked, step = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        while len(asked):
            there = np.ones(len(asked), bool)
            for word, bit in self._places(keys[asked], step):
                there &= (self.words[word] & bit) != 0
            asked = asked[there]
            found[asked] = step
            step += 1
        return self.estimates(found)

    def estimates(self, steps: np.ndarray) -> np.ndarray:
        return np.where(steps == 0, 0.0, self.least * self.base ** (steps - 1.0))


@dataclass
class PairModel:
    """A learnt model: exact totals, the frequent words with their counts, and the filter of pairs.

    ``filters`` stays a distributed table with one row for each of ``shards``: the filter's
    bits for its pairs, and exact counts: of its words that are not frequent, and of the few
    pairs whose count the filter would overstate.
    ``common`` are the sorted keys of the most common pairs, ``common_counts`` what the
    filter says of them.
    """

    total: int
    distinct: int
    frequent: dict[bytes, int]
    frequent_counts: np.ndarray
    shards: int
    filters: DataFrame
    common: np.ndarray
    common_counts: np.ndarray

    @property
    def mass(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


def count_tokens(docs: DataFrame, held: int = 300_000) -> DataFrame:
    """(token, n) over whole texts (one ``text`` column); each task sums before the shuffle."""
    def run(batches):
        counts: Counter[bytes] = Counter()

        def rows():
            out = pa.RecordBatch.from_pydict({"token": pa.array(list(counts), pa.binary()),
                                              "n": pa.array(list(counts.values()), pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens_of(text.as_py() or b""))
                if len(counts) > held:
                    yield rows()
        yield rows()

    return (docs.select(F.col("text").cast("binary")).mapInArrow(run, "token binary, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def _hashes(tokens: list[bytes]) -> np.ndarray:
    values = np.empty(len(tokens), object)
    values[:] = tokens
    return pd.util.hash_array(values, categorize=False)


class _Reader:
    """Turns tokens into the ids of frequent words (-1: another word), word hashes and pair keys."""

    def __init__(self, frequent: dict[bytes, int], shards: int):
        self.look_up, self.shards = frequent.get, np.uint64(shards)
        self.hashes = np.append(_hashes(list(frequent)), np.uint64(0))

    def read(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token of whole texts: id, hash, and the key of the pair that it ends.

        A key's upper half is the shard. Pairs that end in a word that is not frequent are
        in the shard of that word, which knows its count.
        """
        ids = np.array([self.look_up(t, -1) for t in tokens], np.int64)
        words = self.hashes[ids]
        rare = np.flatnonzero(ids < 0)
        words[rare] = _hashes([tokens[i] for i in rare.tolist()])
        before = np.concatenate([_hashes([END]), words[:-1]])
        pairs = _mixed(before * _MIX[1] + words)
        return ids, words, self.shard_of(np.where(ids < 0, words, pairs)) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) % self.shards


def _dealt(shards: np.ndarray, *columns: np.ndarray):
    """Each shard with its part of the columns."""
    order = np.argsort(shards, kind="stable")
    found, starts = np.unique(shards[order], return_index=True)
    for shard, at in zip(found.tolist(), np.split(order, starts[1:])):
        yield shard, *(c[at] for c in columns)


def count_pairs(docs: DataFrame, frequent: dict[bytes, int], shards: int) -> DataFrame:
    """(shard, rare, keys, n): counts of pairs, and of words that are not frequent (``rare``), in packed parts.

    Words have 64-bit keys; of a pair's key only the half that the shard doesn't tell is packed.
    """
    held = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        reader = _Reader(held.value, shards)

        def rows(pairs, words):
            out = []
            for rare, keys in ((False, pairs), (True, words)):
                keys, n = np.unique(np.concatenate(keys), return_counts=True)
                of = reader.shard_of(keys) if rare else keys >> np.uint64(32)
                out += [(shard, rare, k.tobytes(), m.tobytes()) for shard, k, m in _dealt(
                    of, keys if rare else keys.astype(np.uint32), n.astype(np.uint32)) if len(k)]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], kind) for i, kind in enumerate((pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                names=["shard", "rare", "keys", "n"])

        none = np.zeros(0, np.uint64)
        pairs, words, tokens, size = [none], [none], [], 0
        for batch in batches:
            for text in batch.column(0):
                tokens += tokens_of(text.as_py() or b"")
                if len(tokens) > 100_000:
                    ids, hashes, keys = reader.read(tokens)
                    pairs.append(keys), words.append(hashes[ids < 0])
                    tokens, size = [], size + len(keys)
                if size > 3_000_000:
                    yield rows(pairs, words)
                    pairs, words, size = [none], [none], 0
        if tokens:
            ids, hashes, keys = reader.read(tokens)
            pairs.append(keys), words.append(hashes[ids < 0])
        yield rows(pairs, words)

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "shard int, rare boolean, keys binary, n binary")


def _by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """Rows dealt by shard in turn, so that no partition has more than two or three shards, however many there are."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(max(least, shards // 2), "shard")


def learn(docs: DataFrame, resolution: int = 1_000_000, most_frequent: int = 300_000,
          bits_per_step: int = 12, shard_tokens: int = 2_000_000) -> PairModel:
    """Learn from the whole texts of ``docs`` (column text; a null text is an empty one).

    Every pair is held, however rare. ``most_frequent`` bounds the words and ``resolution``
    the pairs (those that make up at least one in so many tokens) that are broadcast to
    save look-ups; scores do not depend on either. The number of shards grows with the
    corpus, one for every ``shard_tokens``, and a pair has 32 bits of its hash inside one.
    """
    counts = cut_lineage(count_tokens(docs))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    floor, held = 1 << 62, 0
    for size, n in sizes:
        held += n
        if held > most_frequent:
            break
        floor = 1 << size
    chosen = counts.where(F.col("n") >= floor).toArrow()
    order = np.argsort(-chosen["n"].to_numpy(), kind="stable")
    words, n = chosen["token"].to_pylist(), chosen["n"].to_numpy()[order]
    frequent = {words[i]: at for at, i in enumerate(order)}
    shards, least = 64 + total // shard_tokens, max(1.0, total / resolution)

    def fill(parts: pd.DataFrame) -> pd.DataFrame:
        """One shard's filter, what it must know exactly, and its common pairs."""
        def summed(of: pd.DataFrame, kind: type):
            keys, at = np.unique(np.frombuffer(b"".join(of["keys"]), kind), return_inverse=True)
            n = np.frombuffer(b"".join(of["n"]), np.uint32)
            return keys.astype(np.uint64), np.bincount(at, n, len(keys)).astype(np.int64)

        pairs, n = summed(parts[~parts["rare"]], np.uint32)
        pairs |= np.uint64(int(parts["shard"].iloc[0]) << 32)
        words, word_counts = summed(parts[parts["rare"]], np.uint64)
        made = LogFrequencyFilter(1, 1)
        steps = made.steps(n)
        made = LogFrequencyFilter(int(steps.sum()) * bits_per_step, 1)
        made.add(pairs, n)
        common, over = n >= least, made.counts(pairs) > n
        exact, exact_counts = np.append(words, pairs[over]), np.append(word_counts, n[over])
        order = np.argsort(exact)
        packed = (made.words, exact[order], exact_counts[order], pairs[common], made.estimates(steps[common]))
        return pd.DataFrame([(parts["shard"].iloc[0], *(a.tobytes() for a in packed))],
                            columns=["shard", "bits", "words", "counts", "common", "common_counts"])

    filters = cut_lineage(_by_shard(count_pairs(docs, frequent, shards), shards).groupBy("shard").applyInPandas(
        fill, "shard int, bits binary, words binary, counts binary, common binary, common_counts binary"))
    found = filters.select("common", "common_counts").toArrow()
    common, common_counts = (np.frombuffer(b"".join(found[name].to_pylist()), kind)
                             for name, kind in (("common", np.uint64), ("common_counts", np.float64)))
    order = np.argsort(common)
    return PairModel(total, distinct, frequent, n.astype(float), shards, filters.drop("common", "common_counts"),
                     common[order], common_counts[order])


#: Rows on their way through the shards: a filter, a slice's own sums, pairs that end in a frequent word, in another.
_FILTER, _OWN, _PAIRS, _RARE = range(4)


def score(docs: DataFrame, model: PairModel, smoothing: float = 50.0, slice_tokens: int = 500_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, base_score and score.

    ``base_score`` sums the log10 probability of every token by its exact count alone, half
    a count added to each distinct token and to an unknown one. ``score`` lets the word
    before it change a token's probability: the pair's count in the filter, and
    ``smoothing`` further counts shared out by the tokens' own probability, over the count
    of the word before. A pair's count is never overstated, so no token is more than certain
    and the words that followed one in training share a probability of one at most; a pair
    never seen is taken for one seen once in about 150 cases, as the filter can't tell. A null text is empty and has the end as its only token. Repeated
    rows are scored separately.
    """
    held = docs.sparkSession.sparkContext.broadcast(
        (model.frequent, model.frequent_counts, model.common, model.common_counts))
    mass, shards = model.mass, model.shards
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def by_count(counts):
        """What a word adds to both sums by itself; it stands before another one as often as after one."""
        return np.log10((counts + 0.5) / mass), np.log10(smoothing / (counts + smoothing))

    def ask(batches):
        frequent, counts, common, common_counts = held.value
        reader = _Reader(frequent, shards)
        alone, before = (np.append(a, 0.0) for a in by_count(counts))  # the last entry serves all other words, whose id is -1
        prior = np.append(smoothing * (counts + 0.5) / mass, 1.0)

        def asked(first_row, doc_ids, tokens, starts):
            ids, words, pairs = reader.read(tokens)
            texts = np.repeat(np.arange(len(starts)), np.diff([*starts, len(tokens)])).astype(np.uint16)
            gain, known = before[ids], ids >= 0
            at = np.minimum(np.searchsorted(common, pairs), max(0, len(common) - 1))
            here = np.flatnonzero(known & (common[at] == pairs)) if len(common) else np.zeros(0, np.int64)
            gain[here] += np.log10(1 + common_counts[at[here]] / prior[ids[here]])
            sums = [np.bincount(texts, weights, len(starts)) for weights in (None, known, alone[ids], gain)]
            rows = [(first_row % shards, _OWN, b"", b"", np.array(sums, float).tobytes())]
            elsewhere = known.copy()
            elsewhere[here] = False
            for kind, chosen, third in ((_PAIRS, elsewhere, prior[ids].astype(np.float32)), (_RARE, ~known, words)):
                chosen = np.flatnonzero(chosen)
                rows += [(shard, kind, t.tobytes(), k.tobytes(), x.tobytes()) for shard, t, k, x in _dealt(
                    pairs[chosen] >> np.uint64(32), texts[chosen], pairs[chosen].astype(np.uint32), third[chosen]) if len(t)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))]
            own = pa.ListArray.from_arrays(pa.array([0] + [len(doc_ids)] * len(rows), pa.int32()), doc_ids)
            return pa.RecordBatch.from_arrays([pa.array([first_row] * len(rows), pa.int64()), *columns, own],
                                              names=["slice", "shard", "kind", "texts", "keys", "data", "doc_ids"])

        for batch in batches:
            first, tokens, starts = 0, [], []
            for i, text in enumerate(batch.column(2)):
                starts.append(len(tokens))
                tokens += tokens_of(text.as_py() or b"")
                if len(tokens) > slice_tokens or len(starts) > 65_535 or i == batch.num_rows - 1:
                    doc_ids = pa.concat_arrays([batch.column(1)[first:i + 1]])
                    yield asked(batch.column(0)[first].as_py(), doc_ids, tokens, starts)
                    first, tokens, starts = i + 1, [], []

    def answer(batches):
        """Every shard's filter comes before what is asked of it."""
        shard = None
        for batch in batches:
            texts_out, data_out = [], []
            for of, kind, texts, keys, data in zip(*(batch.column(i).to_pylist() for i in range(1, 6))):
                if kind == _FILTER:
                    shard, pairs = of, LogFrequencyFilter(1, 1)
                    pairs.words = np.frombuffer(texts, np.uint64)
                    words, counts = np.frombuffer(keys, np.uint64), np.frombuffer(data, np.int64)
                elif kind != _OWN:
                    texts, keys = np.frombuffer(texts, np.uint16), np.frombuffer(keys, np.uint32)
                    n = np.zeros(len(keys))
                    if of == shard:
                        keys = keys.astype(np.uint64) | np.uint64(of << 32)
                        n = pairs.counts(keys)
                        if len(words):
                            at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
                            n = np.where(words[at] == keys, counts[at], n)
                    if kind == _PAIRS:
                        seen = np.flatnonzero(n)
                        texts, at = np.unique(texts[seen], return_inverse=True)
                        gain = np.log10(1 + n[seen] / np.frombuffer(data, np.float32)[seen])
                        data = np.bincount(at, gain, len(texts)).astype(np.float32).tobytes()
                    else:
                        asked, count = np.frombuffer(data, np.uint64), np.zeros(len(keys))
                        if of == shard and len(words):
                            at = np.minimum(np.searchsorted(words, asked), len(words) - 1)
                            count = np.where(words[at] == asked, counts[at], 0)
                        base, gain = by_count(count)
                        gain = gain + np.log10(1 + n * mass / (smoothing * (count + 0.5)))
                        texts, at = np.unique(texts, return_inverse=True)
                        data = np.array([np.bincount(at, x, len(texts)) for x in (count > 0, base, gain)]).tobytes()
                    texts = texts.tobytes()
                texts_out.append(None if kind == _FILTER else texts), data_out.append(None if kind == _FILTER else data)
            out = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(texts_out, pa.binary()), pa.array(data_out, pa.binary()), batch.column(6)],
                names=["slice", "kind", "texts", "data", "doc_ids"])
            yield out.filter(out.column(3).is_valid())

    def add_up(parts: pa.Table) -> pa.Table:
        rows = sorted(zip(*(parts[name].to_pylist() for name in ("kind", "texts", "data"))))
        sums = np.frombuffer(rows[0][2], float).reshape(4, -1).copy()
        for kind, texts, data in rows[1:]:
            texts = np.frombuffer(texts, np.uint16)
            if kind == _PAIRS:
                sums[3, texts] += np.frombuffer(data, np.float32)
            else:
                sums[1:, texts] += np.frombuffer(data, float).reshape(3, -1)
        doc_ids = pa.chunked_array([c.flatten() for c in parts["doc_ids"].chunks], parts["doc_ids"].type.value_type)
        n_tokens, n_known = sums[:2].round().astype(np.int64)
        return pa.table([doc_ids, pa.array(n_tokens), pa.array(n_known), pa.array(sums[2]), pa.array(sums[2] + sums[3])],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    asked = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary"))
             .mapInArrow(ask, "slice long, shard int, kind int, texts binary, keys binary, data binary, "
                              f"doc_ids array<{id_type}>"))
    filters = model.filters.select(F.lit(-1).cast("long"), "shard", F.lit(_FILTER), "bits", "words", "counts",
                                   F.lit(None).cast(f"array<{id_type}>"))
    return (_by_shard(asked.union(filters), shards).sortWithinPartitions("shard", "kind")
            .mapInArrow(answer, f"slice long, kind int, texts binary, data binary, doc_ids array<{id_type}>")
            .groupBy("slice").applyInArrow(add_up, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"))
