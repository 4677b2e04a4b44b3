"""Keys taken from file names, page addresses and team cells."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stumpwise.functions.cells import trimmed


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def player_from_file_name(c: str | Column) -> Column:
    """The player named by an innings file: the second-to-last ``_`` piece.

    ``old_AB_batting.csv`` gives ``AB``; a name without ``_`` gives NULL.
    """
    return F.try_element_at(F.split(_col(c), "_"), F.lit(-2))


def title_from_file_name(c: str | Column) -> Column:
    """The chart title of an innings file: its name without a final ``.csv``."""
    return F.regexp_replace(_col(c), r"[.]csv$", "")


def decoded_file_name(c: str | Column) -> Column:
    """Decode ``_metadata.file_name`` (percent-encoded, but ``+`` left as is)."""
    return F.url_decode(F.replace(_col(c), F.lit("+"), F.lit("%2B")))


def opposition_name(c: str | Column) -> Column:
    """The opposing team of an ``Opposition`` cell: text after a leading ``v ``, trimmed."""
    return trimmed(F.regexp_replace(_col(c), r"^v ", ""))


def player_id_after(c: str | Column, marker: str) -> Column:
    """Text after ``marker`` up to the first ``.html`` (or to the end); NULL without marker."""
    col = _col(c)
    rest = F.regexp_extract(col, "(?s)^.*?" + re.escape(marker) + "(.*)$", 1)
    return F.when(col.contains(marker), F.split_part(rest, F.lit(".html"), F.lit(1)))


def player_id_from_url(c: str | Column) -> Column:
    """Digits that follow ``/player/`` in an innings page address."""
    return F.nullif(F.regexp_extract(_col(c), r"/player/([0-9]+)", 1), F.lit(""))


def innings_url(base: str, player_id: str | Column, kind: str | Column) -> Column:
    """Address of a player's innings list page under ``base`` (which ends in ``/player/``)."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(F.lit(base), _col(player_id), F.lit("/innings?type="), kind, F.lit("&view=list"))
