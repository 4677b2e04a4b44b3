"""Column expressions that turn exported innings cells into numbers.

Innings files store every cell as text: counts may be ``-`` (nothing recorded),
runs may carry a trailing ``*`` (not out), and ``DNB`` / ``TDNB`` mark a player or
team that did not bat or bowl. These helpers state one rule each and return a
``Column``, so every job cleans cells the same way inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers for "did not bat / bowl" (player) and "team did not bat / bowl".
ABSENT_TOKENS = ("DNB", "TDNB")

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
DIGITS_PATTERN = r"^[0-9]+\z"
RUNS_PATTERN = r"^[0-9]+[*]?\z"
OVERS_PATTERN = r"^[0-9]+([.][0-5])?\z"

# Exact type for summing stored rates and counts; means divide once at the end so
# that the result does not depend on how rows are spread over partitions.
EXACT = "decimal(18,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# What counts as white space around a cell: ASCII white space and the no-break space.
WHITE_SPACE = " \t\n\x0b\f\r\u00a0"


def trimmed(c: str | Column) -> Column:
    """The cell without surrounding white space (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_decimal_text(c: str | Column) -> Column:
    """True when the (already trimmed) text is a plain decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_digits(c: str | Column) -> Column:
    return _col(c).rlike(DIGITS_PATTERN)


def decimal_or_null(c: str | Column) -> Column:
    """Exact value of a decimal-number cell, NULL for any other text."""
    t = _col(c)
    return F.when(is_decimal_text(t), t.try_cast(EXACT))


def dash_zero_number(c: str | Column) -> Column:
    """A stored count or rate: ``-`` counts as 0, a number is itself, other text is NULL.

    Counting ``-`` as zero means that innings without a value lower the mean, which
    is how the yearly charts and forecasts have always been computed.
    """
    t = trimmed(c)
    return F.when(t == "-", F.lit(0).cast(EXACT)).otherwise(decimal_or_null(t))


def runs_value(c: str | Column) -> Column:
    """Runs scored: one trailing ``*`` is dropped, ``DNB``/``TDNB`` and ``-`` count as 0."""
    t = F.regexp_replace(trimmed(c), r"[*]$", "")
    return (
        F.when(t.isin(*ABSENT_TOKENS), F.lit(0).cast(EXACT))
        .when(t == "-", F.lit(0).cast(EXACT))
        .otherwise(decimal_or_null(t))
    )


def whole_overs_value(c: str | Column) -> Column:
    """Overs bowled, whole overs only (``5.4`` is 5); ``DNB``/``TDNB`` and ``-`` count as 0."""
    t = trimmed(c)
    number = decimal_or_null(t)
    return (
        F.when(t.isin(*ABSENT_TOKENS), F.lit(0).cast(EXACT))
        .when(t == "-", F.lit(0).cast(EXACT))
        .otherwise(number.cast("bigint").cast(EXACT))
    )


def exact_mean(value: Column) -> Column:
    """Mean of exact values over non-NULL rows, as a double; NULL when none.

    The sum stays exact (decimal) and is divided once, so the mean is the same for
    any partitioning of the input.
    """
    return F.sum(value).cast("double") / F.count(value)


def count_or_null(c: str | Column) -> Column:
    """A typed count cell: digits give the number, ``-`` and NULL give NULL."""
    t = trimmed(c)
    return F.when(is_digits(t), t.try_cast("int"))


def rate_or_null(c: str | Column) -> Column:
    """A typed rate cell: a decimal number gives a double, ``-`` and NULL give NULL."""
    t = trimmed(c)
    return F.when(is_decimal_text(t), t.try_cast("double"))
