"""Find passages of test sets in training text with an Aho-Corasick automaton.

Test items are normalised to words and cut into windows of consecutive words. One
automaton holds all windows, so every text is scanned once however many items there are.
Matches are mapped back to word numbers and to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
#: Works on UTF-8 bytes: those of other characters stay and count as letters.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_TO_WORDS).split()


def windows_of(words: list[bytes], size: int) -> Iterator[bytes]:
    """Runs of ``size`` words between single spaces; fewer words make one shorter run."""
    for i in range(max(1, len(words) - size + 1) if words else 0):
        yield b" " + b" ".join(words[i:i + size]) + b" "


def build_automaton(items: Iterable[tuple[int, str]], size: int) -> ahocorasick.Automaton:
    """Automaton of the items' windows; a match gives (length, words, numbers of the items)."""
    owners: dict[bytes, set[int]] = {}
    for number, text in items:
        for window in windows_of(words_of(text), size):
            owners.setdefault(window, set()).add(number)
    automaton = ahocorasick.Automaton()
    for window, numbers in owners.items():
        # Latin-1 gives one character per byte, which the automaton takes as text
        automaton.add_word(window.decode("latin-1"), (len(window), window.count(b" ") - 1, tuple(numbers)))
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: str) -> tuple[int, list[tuple[int, int]], set[int]]:
    """Number of words, merged runs (first, end) of words inside a window, and the items found."""
    words = words_of(text)
    if not len(automaton) or not words:
        return len(words), [], set()
    plain = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(plain.decode("latin-1")))
    if not found:
        return len(words), [], set()
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    runs: list[tuple[int, int]] = []
    ends = np.searchsorted(spaces, [at for at, _ in found])
    for first, end in sorted((int(end) - n, int(end)) for end, (_, (_, n, _)) in zip(ends, found)):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((first, end))
    return len(words), runs, {i for _, (_, _, items) in found for i in items}


def character_spans(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """The runs of words as character offsets of the original text."""
    if not runs:
        return []
    at = [m.span() for m in _WORD.finditer(text)]
    return [{"start": at[first][0], "end": at[end - 1][1]} for first, end in runs]


_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                        item_columns: tuple[str, ...] = ("text",), most_item_chars: int = 20_000_000) -> DataFrame:
    """Per document: doc_id, text_hash, n_words, n_hit, items and spans of benchmark text.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and ``item_columns`` (such as
    question and answer, scanned as separate texts). ``n_hit`` counts words inside any
    occurrence of an item's window, ``items`` holds the ids of the items found, sorted as
    strings, ``spans`` the character offsets of each stretch of hit words.

    A null or wordless text has no words and no hits; a null or wordless item matches
    nothing; repeated items and ids count once; an item without an id marks words but is
    not listed. The automaton is broadcast, so ``most_item_chars`` bounds the items' size
    (about 100 times that in memory per Python worker at most); larger sets raise
    ValueError and are to be scanned in parts, which are independent.
    """
    from stumpwise.llm.rows import text_hash

    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.explode(F.array(*item_columns)).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > most_item_chars:
        raise ValueError(f"benchmark of {size} characters; scan it in parts of at most {most_item_chars}")
    rows = [tuple(r) for r in items.collect()]
    held = spark.sparkContext.broadcast(rows)

    def scan_batches(batches):
        ids = [item_id for item_id, _ in held.value]
        automaton = build_automaton(((i, text) for i, (_, text) in enumerate(held.value)), window_words)
        for batch in batches:
            out = []
            for text in batch.column(2):
                text = text.as_py() or ""
                n, runs, items = scan(automaton, text)
                out.append({"n_words": n, "n_hit": sum(end - first for first, end in runs),
                            "items": sorted({ids[i] for i in items if ids[i] is not None}),
                            "spans": character_spans(text, runs)})
            found = pa.array(out, _FOUND)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found.flatten()],
                                             names=["doc_id", "text_hash", *(f.name for f in _FOUND)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_hash(F.col("text")), "text").mapInArrow(
        scan_batches, f"doc_id {kind}, text_hash long, n_words long, n_hit long, items array<string>, "
                      "spans array<struct<start: long, end: long>>")
