"""Write innings pages as CSV exports: one file per player, as ``exports.read_innings_csv`` reads them."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpwise.operators.pages import header_and_rows
from stumpwise.sources.exports import BATTING_HEADER, BOWLING_HEADER


def innings_csv(header: list[str], rows: list[list[str]], kind: str) -> str:
    """An innings table as an export: numbered lines under the export's header.

    Cells are found by the text above them. The blank columns of the page are taken in
    order, the match reference from its last column. Missing and blank cells stay empty.
    """
    names = [name for name, _ in (BATTING_HEADER if kind == "batting" else BOWLING_HEADER)]
    where = {name: header.index(name) for name in names if name in header[:-1]}
    where[names[-1]] = len(header) - 1
    blank = next(name for name in names if name.startswith("Unnamed"))
    if "" in header[:-1]:
        where[blank] = header.index("")
    where.pop("", None)
    out = io.StringIO()
    lines = csv.writer(out, lineterminator="\n")
    lines.writerow(names)
    for number, cells in enumerate(rows):
        found = (cells[where[name]] if where.get(name, len(cells)) < len(cells) else "" for name in names[1:])
        lines.writerow([number, *found])
    return out.getvalue()


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the path in it."""
    if "://" not in folder:
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_innings_files(pages: DataFrame, folder: str, kind: str, table_index: int = 3) -> int:
    """Write ``<player_id>_<kind>.csv`` for each page (player_id, html); returns how many files.

    There must be one page per player. A page without the table gives no file. Tasks write
    the files themselves, each under a hidden name first, so one that is run again or twice
    leaves whole files only. ``folder`` is a new one on storage that all executors share.
    """
    store, path = _place(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _place(folder)
        for batch in batches:
            written = 0
            for player_id, html in zip(batch["player_id"], batch["html"]):
                header, rows = header_and_rows(html, table_index)
                if header:
                    hidden = f"{path}/.{uuid.uuid4().hex}"
                    with store.open_output_stream(hidden) as out:
                        out.write(innings_csv(header, rows, kind).encode())
                    store.move(hidden, f"{path}/{player_id}_{kind}.csv")
                    written += 1
            yield pd.DataFrame({"files": [written]})

    return pages.select("player_id", "html").mapInPandas(write, "files long").agg(F.sum("files")).first()[0] or 0
