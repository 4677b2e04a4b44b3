"""Spark operators over crawled pages: latest fetch per address, links and table cells.

Parsing runs inside ``mapInPandas`` on the executors, one Arrow batch of pages at
a time, right after the scan: the raw HTML is never shuffled and never reaches
the driver. What leaves the parser is compact (links, or the cells of one table),
and all later grouping and joining happens on that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpwise.functions.html import nth_visible_table, player_anchors
from stumpwise.functions.names import player_id_after

PLAYER_MARKER = "/content/player/"

#: Rows that a task parses before it passes them on. A batch of pages may hold many millions of cells.
ROWS_PER_PIECE = 20_000


def usable(pages: DataFrame) -> DataFrame:
    """Fetches that can be parsed: HTTP 200 with a page body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def latest_fetch(pages: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Per address: the fetch with the greatest ``fetched_at`` (ties: greater ``page_id``).

    Reads only the small columns; returns the keys, ``page_id``, ``fetched_at``,
    ``status`` and ``fetches`` (rows for that address). The aggregate is keyed by
    the address and combined map-side, so a page fetched many times costs no more
    in the shuffle than one fetched once.
    """
    order = F.struct("fetched_at", "page_id")
    chosen = F.max_by(F.struct("page_id", "fetched_at", "status"), order)
    return (pages.groupBy(*keys)
                 .agg(chosen.alias("c"), F.count(F.lit(1)).alias("fetches"))
                 .select(*keys, "c.page_id", "c.fetched_at", "c.status", "fetches"))


def parsed(pages: DataFrame, rows_of: Callable[[dict], Iterable[tuple]], schema: T.StructType) -> DataFrame:
    """The rows that ``rows_of`` yields for each page, passed on in pieces of ``ROWS_PER_PIECE``."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = (row for rec in pdf.itertuples(index=False) for row in rows_of(rec._asdict()))
            while piece := list(islice(rows, ROWS_PER_PIECE)):
                yield pd.DataFrame(piece, columns=schema.names)

    return pages.mapInPandas(parse, schema)


def extract_links(pages: DataFrame, keep: Sequence[str] = ("page_id",),
                  css_class: str = "data-link", href_marker: str = PLAYER_MARKER) -> DataFrame:
    """One row per qualifying anchor: ``keep`` columns, ``position``, ``href``, ``link_text``,
    ``player_id`` (href text after the marker, up to the first ``.html``)."""
    keep = list(keep)
    src = pages.select(*keep, "html")
    schema = T.StructType([src.schema[c] for c in keep] + [
        T.StructField("position", T.IntegerType()), T.StructField("href", T.StringType()),
        T.StructField("link_text", T.StringType())])

    def rows_of(page: dict) -> Iterator[tuple]:
        for pos, (href, text) in enumerate(player_anchors(page["html"], css_class, href_marker)):
            yield (*(page[c] for c in keep), pos, href, text)

    links = parsed(src, rows_of, schema)
    return links.withColumn("player_id", player_id_after("href", href_marker))


def header_and_rows(html: str, index: int) -> tuple[list[str], list[list[str]]]:
    """First row with cells of the page's ``index``-th visible table, and all rows after it.

    Rows without cells keep their place, so that rows are numbered as in the page.
    """
    rows = nth_visible_table(html, index) or []
    at = next((i for i, cells in enumerate(rows) if cells), len(rows))
    return (rows[at] if at < len(rows) else []), rows[at + 1:]


def extract_table_cells(pages: DataFrame, index: int = 3,
                        keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Long form of each page's ``index``-th visible table: one row per data cell.

    Columns: ``keep``, ``row_index`` (1-based among data rows), ``col_index``
    (0-based), ``header`` (text of the first row's cell in that column, '' when
    blank or missing) and ``cell``.
    """
    keep = list(keep)
    src = pages.select(*keep, "html")
    schema = T.StructType([src.schema[c] for c in keep] + [
        T.StructField("row_index", T.IntegerType()), T.StructField("col_index", T.IntegerType()),
        T.StructField("header", T.StringType()), T.StructField("cell", T.StringType())])

    def rows_of(page: dict) -> Iterator[tuple]:
        header, body = header_and_rows(page["html"], index)
        for r_i, cells in enumerate(body, start=1):
            for c_i, text in enumerate(cells):
                yield (*(page[c] for c in keep), r_i, c_i, header[c_i] if c_i < len(header) else "", text)

    return parsed(src, rows_of, schema)


def extract_table_columns(pages: DataFrame, columns: Mapping[str, str], index: int = 3,
                          keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Wide form: one row per data row of the ``index``-th visible table.

    ``columns`` maps output names to header texts; the first column with that
    header is taken, and a missing header or cell gives NULL. Used when a job needs
    a few named columns, so the cells of the other columns are never materialised.
    """
    keep = list(keep)
    src = pages.select(*keep, "html")
    names = list(columns)
    schema = T.StructType([src.schema[c] for c in keep] + [
        T.StructField("row_index", T.IntegerType())] +
        [T.StructField(n, T.StringType()) for n in names])

    def rows_of(page: dict) -> Iterator[tuple]:
        header, body = header_and_rows(page["html"], index)
        where = [header.index(h) if h in header else None for h in columns.values()]
        for r_i, cells in enumerate(body, start=1):
            if cells:
                yield (*(page[c] for c in keep), r_i,
                       *(cells[at] if at is not None and at < len(cells) else None for at in where))

    return parsed(src, rows_of, schema)
