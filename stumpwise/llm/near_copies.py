"""Near copies by SimHash: fingerprints of word shingles, linked within a few bits.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit counts.
Two fingerprints at most r bits apart agree in one of r + 1 bands, so tiles are made of
fingerprints that share a band's hash bucket; within a bucket, rows lie in order of their
population count and tiles whose counts differ by more than r are skipped. The number of
comparisons is the number of fingerprints times the bucket size, not its square.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpwise.llm.components import smallest_reachable
from stumpwise.llm.rows import cut_lineage, text_hash

SEED = 42
_BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint of UTF-8 text: the majority of each bit over its shingles' XXH64.

    Words are runs without ASCII white space, A-Z in lower case. Every shingle counts as
    often as it occurs; a text of fewer words is one shingle, one without words gives 0.
    """
    plain = b" ".join(text.lower().split())
    if not plain:
        return 0
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(plain))
    k = min(shingle_words, len(starts)) - 1
    starts, ends = starts[:len(starts) - k], ends[k:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _BLOCK):
        pairs = zip(starts[i:i + _BLOCK].tolist(), ends[i:i + _BLOCK].tolist())
        hashes = np.array([digest(plain[a:b], SEED) for a, b in pairs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint as a signed long) per row; a null text is an empty one."""
    def take(batches):
        for batch in batches:
            prints = np.array([simhash(t.as_py() or b"", shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", text_hash(F.col("text")), F.col("text").cast("binary"))
            .mapInArrow(take, f"doc_id {kind}, text_hash long, fingerprint long"))


def close_pairs(prints: np.ndarray, most_bits: int, tile: int = 256):
    """Index pairs (a, b) of ``prints``, sorted by population count, within ``most_bits``."""
    weights = np.bitwise_count(prints).astype(np.int64)
    for i in range(0, len(prints), tile):
        own = prints[i:i + tile]
        last = np.searchsorted(weights, weights[min(i + tile, len(prints)) - 1] + most_bits, "right")
        for j in range(i, last, tile):
            near = np.bitwise_count(own[:, None] ^ prints[None, j:min(j + tile, last)]) <= most_bits
            a, b = np.nonzero(near)
            yield a + i, b + j


def spanning_links(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all close pairs do, at most one for each."""
    prints = np.unique(prints)
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    root = np.arange(len(prints))
    for a, b in close_pairs(prints, most_bits):
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
            while (root[root] != root).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return prints[moved], prints[root[moved]]


def fingerprint_links(prints: DataFrame, most_bits: int = 2, bucket_rows: int = 2048) -> DataFrame:
    """Links between distinct fingerprints (one long column) at most ``most_bits`` apart.

    Not every pair is listed, but what the pairs connect is connected. A bucket of more
    rows than planned is split into parts and each pair of parts is compared by itself.
    """
    buckets = max(1, prints.count() // bucket_rows)
    edges = [64 * i // (most_bits + 1) for i in range(most_bits + 2)]
    bands = F.array(*(F.struct(F.lit(i).alias("band"), F.pmod(F.xxhash64(
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))), F.lit(buckets)).alias("bucket"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))))
    held = prints.toDF("fingerprint").select("fingerprint", F.inline(bands))
    parts = (held.groupBy("band", "bucket").count()
             .select("band", "bucket", F.ceil(F.col("count") / (4 * bucket_rows)).cast("int").alias("parts")))
    own = F.pmod(F.hash("fingerprint", F.lit("part")), F.col("parts"))
    cells = (held.join(parts, ["band", "bucket"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where((F.col("parts") == 1) | (F.col("own") != F.col("other")))
             .select("band", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "fingerprint"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(cell["fingerprint"].to_numpy(np.int64).view(np.uint64), most_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.groupBy("band", "bucket", "i", "j").applyInPandas(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that chains of fingerprints at most
    ``most_bits`` apart reach, the row's own included. Null, empty and wordless texts share
    the fingerprint zero and are linked like any others. Copies collapse to one
    fingerprint before anything is compared. Rows without a doc_id take part; a group of
    such rows only has a null component_id.
    """
    taken = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(taken.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    joined = smallest_reachable(fingerprint_links(distinct.select("fingerprint"), most_bits))
    rooted = (distinct.join(joined.toDF("fingerprint", "root"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return (taken.join(groups, "fingerprint")
            .select("doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, text_hash) of the row that stays from each group: the one of least doc_id."""
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    return (groups.groupBy(F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint")))
            .agg(F.min(row).alias("kept")).select("kept.doc_id", "kept.text_hash"))
