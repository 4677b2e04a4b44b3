"""Documents that share most of their word shingles, linked exactly by Jaccard similarity.

Sets of shingles are compared in tiles of similar size. Every set has a hashed bitmap: the
bits in which two bitmaps differ bound the overlap of the sets from above, and only pairs
that may still reach the similarity have their sorted shingles intersected.

Which sets meet in a tile is decided without loss. Two similar sets differ in few shingles,
so if shingles are dealt into more parts than that by hash, at least one part is the same in
both. Sets are brought together by the hashes of whole parts: a passage that many documents
repeat does not join them, as the rest of their parts differ.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stumpwise.llm.components import smallest_reachable
from stumpwise.llm.rows import cut_lineage, text_hash

SEED = 42
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit keys spread evenly (the splitmix64 finaliser)."""
    x = x + _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, remembered for the most recent million."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word, SEED)
        return found


def shingles_of(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    signs = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    found = mixed(signs[:count])
    for j in range(1, width):
        found = mixed(found + signs[j:j + count])
    return np.unique(found)


def set_hash(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes(), SEED)


class SizeBands:
    """Bands of set sizes, and into how many parts the sets of each are dealt."""

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1]
        self.parts: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}

    def band(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(self.starts[-1] * 7 // 5 + 1)
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def parts_of(self, band: int) -> tuple[int, np.ndarray, np.ndarray]:
        """How many parts may be empty, the least hash of each part, and a sign for each."""
        if band not in self.parts:
            self.band(self.starts[band])  # makes sure that the next band's start is known
            most = (self.starts[band + 1] - 1) * (100 - self.percent) // self.percent
            spare = 2 + most // 16
            parts = most + 1 + spare
            least = np.array([-(-(i << 64) // parts) for i in range(parts)], np.uint64)
            self.parts[band] = spare, least, mixed(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32))
        return self.parts[band]

    def part_hashes(self, shingles: np.ndarray) -> np.ndarray:
        """Hashes of which two sets share at least one if ``percent`` of their union is common.

        The smaller set's band decides; a set also takes part in the bands that a smaller
        partner may be in. Similar sets differ in fewer shingles than there are parts, even
        without the spare ones: of the equal parts one is filled, or more than that are empty.
        """
        size, found = len(shingles), []
        sums = np.append(np.uint64(0), np.cumsum(mixed(shingles)))
        for band in range(self.band(-(-size * self.percent // 100)), self.band(size) + 1):
            spare, least, signs = self.parts_of(band)
            cuts = np.append(np.searchsorted(shingles, least), size)
            names = mixed(sums[cuts[1:]] - sums[cuts[:-1]] + signs)
            filled = cuts[1:] > cuts[:-1]
            found.append(names[filled] if len(signs) - filled.sum() <= spare else names)
        return np.concatenate(found)


def bitmaps_of(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """Per set, for each of ``bits`` (a power of two) whether an odd number of shingles fall on it."""
    out = np.empty((len(sets), bits // 64), np.uint64)
    for i, shingles in enumerate(sets):
        counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
        out[i] = np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)
    return out


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether ``percent`` of the union of two sorted sets is common to them."""
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int((b[at] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def tile_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Index pairs of similar sets that connect the same sets as all similar pairs do.

    Pairs that are connected already are not compared again, so a large group of near
    copies takes about one exact comparison for each member.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bitmaps = bitmaps_of(sets, 64 << max(0, math.ceil(math.log2(max(1, 2 * sizes[-1] / 64)))))
    block = max(16, int(math.sqrt(4_000_000 / bitmaps.shape[1])))
    block, root, links = min(block, 512), np.arange(len(sets)), []
    for i in range(0, len(sets), block):
        own = slice(i, min(i + block, len(sets)))
        last = np.searchsorted(sizes, sizes[own.stop - 1] * 100 // percent, "right")
        for j in range(i, last, block):
            other = slice(j, min(j + block, last))
            if (root[own][:, None] == root[other]).all():
                continue
            total = sizes[own][:, None] + sizes[other]
            differing = np.bitwise_count(bitmaps[own][:, None] ^ bitmaps[other]).sum(axis=2, dtype=np.int64)
            # the sets differ in at least as many shingles; of what is left, half is common
            common = (total - differing) // 2
            possible = 100 * common >= percent * (total - common)
            for a in np.flatnonzero((possible & (root[own][:, None] != root[other])).any(axis=1)) + i:
                for b in np.flatnonzero(possible[a - i] & (root[other] != root[a])) + j:
                    if root[a] != root[b] and similar(sets[a], sets[b], percent):
                        root[root == root[b]] = root[a]
                        links.append((order[a], order[b]))
    return links


def _taken(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, number of shingles and hash of the set, per row."""
    def take(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles_of(text.as_py(), width, hashes) for text in batch.column(2)]
            names = np.array([set_hash(s) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(names)],
                names=["doc_id", "text_hash", "n_shingles", "set"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(take, f"doc_id {kind}, text_hash long, n_shingles long, set long")


def _meetings(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(tile, set): sets that share the hash of a part, gathered by the least set among them."""
    def deal(batches):
        hashes, bands, seen = WordHashes(), SizeBands(percent), set()
        for batch in batches:
            parts, owners, rows = [], [], 0
            for text in batch.column(2):
                shingles = shingles_of(text.as_py(), width, hashes)
                name = set_hash(shingles)
                if len(shingles) and name not in seen:  # copies in one task are dealt once
                    seen.add(name)
                    parts.append(bands.part_hashes(shingles))
                    owners.append(np.full(len(parts[-1]), name, np.uint64))
                    rows += len(parts[-1])
                if rows > 200_000:
                    yield _pairs(parts, owners)
                    parts, owners, rows = [], [], 0
            if rows:
                yield _pairs(parts, owners)

    dealt = docs.mapInArrow(deal, "part long, set long")
    same = Window.partitionBy("part")
    return (dealt.select("set", F.min("set").over(same).alias("tile"), F.max("set").over(same).alias("last"))
            .where("tile < last").select("tile", "set").distinct())


def _pairs(parts: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in (parts, owners)],
                                      names=["part", "set"])


def _shingles_of_rows(docs: DataFrame, rows: DataFrame, width: int, most_broadcast: int) -> DataFrame:
    """(set, shingles as bytes) of the listed rows (set, doc_id, text_hash), each set once."""
    ids = rows.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    if ids.count() <= most_broadcast:  # a few dozen bytes each; otherwise the texts are shuffled
        ids = F.broadcast(ids)
    chosen = docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]) & (docs["text_hash"] == ids["_hash"]), "left_semi")

    def read(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles_of(text.as_py(), width, hashes) for text in batch.column(2)]
            names = np.array([set_hash(s) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["set", "shingles"])

    return chosen.mapInArrow(read, "set long, shingles binary").dropDuplicates(["set"])


def _links(met: DataFrame, shingles: DataFrame, percent: int, tile_bytes: int) -> DataFrame:
    """Links between the sets of every tile; a large tile is compared in pairs of its parts."""
    sized = met.join(shingles.select("set", F.length("shingles").alias("bytes")), "set")
    tiles = (sized.groupBy("tile").agg(F.ceil(F.sum("bytes") / tile_bytes).cast("int").alias("parts")))
    own = F.pmod(F.hash("set"), F.col("parts"))
    cells = (met.join(tiles, "tile").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where((F.col("parts") == 1) | (F.col("own") != F.col("other")))
             .select("tile", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
        pairs = np.array(tile_links(sets, percent), np.int64).reshape(-1, 2)
        names = cell["set"].to_numpy()
        return pd.DataFrame({"a": names[pairs[:, 0]], "b": names[pairs[:, 1]]})

    return cells.join(shingles, "set").groupBy("tile", "i", "j").applyInPandas(compare, "a long, b long")


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, tile_bytes: int = 32_000_000,
                   most_broadcast: int = 300_000) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_shingles and component_id.

    Two documents are linked if ``percent`` of the shingles that either has are in both.
    ``component_id`` is the smallest doc_id that links reach, the row's own included. Every
    link counts, however common the shared text is; copies are compared once for all.

    Null, empty and wordless texts have no shingles and are linked with nothing, not even
    with each other. A text of fewer words than a shingle is one shingle. Rows without a
    doc_id take part; a group of such rows only has a null component_id. Very long texts are
    used whole. Shingles and sets are told apart by 64-bit hashes.
    """
    rows = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.col("text").cast("binary"))
    taken = cut_lineage(_taken(rows, shingle_words))
    met = cut_lineage(_meetings(rows, shingle_words, percent))
    one = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("one")
    distinct = taken.where("n_shingles > 0").groupBy("set").agg(one)
    needed = cut_lineage(distinct.join(met.select("set").distinct(), "set").select("set", "one.doc_id", "one.text_hash"))
    shingles = cut_lineage(_shingles_of_rows(rows, needed, shingle_words, most_broadcast))
    reached = smallest_reachable(_links(met, shingles, percent, tile_bytes)).toDF("set", "root")
    rooted = (distinct.select("set", "one.doc_id").join(reached, "set", "left")
              .select("set", "doc_id", F.coalesce("root", "set").alias("root")))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = rooted.join(least, "root").select("set", "component_id")
    return (taken.join(groups, "set", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
