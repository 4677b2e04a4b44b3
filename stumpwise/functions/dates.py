"""Dates as exported by the statistics site: ``d MMM yyyy`` with a one- or two-digit day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's date layout: day without padding, English month abbreviation, year.
EXPORT_DATE_FORMAT = "d MMM yyyy"


def export_date(c: str | Column) -> Column:
    """The date of a ``d MMM yyyy`` cell; NULL when the whole text is not in that form."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z"), F.try_to_date(col, EXPORT_DATE_FORMAT))


def year_from_date(c: str | Column) -> Column:
    """Calendar year of a ``d MMM yyyy`` cell, NULL when it does not read."""
    return F.year(export_date(c))


def season_from_suffix(c: str | Column) -> Column:
    """Season as the last four characters of the date text read as an integer.

    The forecasts have always keyed seasons this way; an ISO date such as
    ``2016-03-01`` ends in ``3-01`` and so has no season.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, -4, 4).try_cast("int")


def days_since_epoch(c: Column) -> Column:
    """Whole days from 1970-01-01 to a DATE, independent of the session time zone."""
    return F.unix_date(c)
