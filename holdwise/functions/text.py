"""Parsing of the panel's number-like and code-like text columns.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional decimal point and fraction,
# and an optional exponent, surrounded by optional white space.
NUMBER_PATTERN = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
NA_PATTERN = r"^\s*NA\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Read text as a double; anything that is not a plain number is null.

    ``' 35'`` gives 35, ``'1.0'`` and ``'1'`` give 1, and ``'NA'``, ``'P'``,
    ``'NaN'`` or an empty string give null.  Unlike a bare cast this never
    accepts ``NaN``, ``Infinity`` or a trailing type letter such as ``'1d'``.
    """
    s = _col(c)
    return F.when(s.rlike(NUMBER_PATTERN), F.regexp_extract(s, NUMBER_PATTERN, 1).cast("double"))


def is_na_text(c: Column | str) -> Column:
    """True where the text, trimmed, is exactly the placeholder ``NA``."""
    return _col(c).rlike(NA_PATTERN)


def flag_equals(c: Column | str, token: str) -> Column:
    """1 if the value is exactly ``token``, else 0 (null included)."""
    return F.when(_col(c) == F.lit(token), F.lit(1)).otherwise(F.lit(0))


def flag_differs(c: Column | str, token: str) -> Column:
    """0 if the value is null or exactly ``token``, else 1."""
    s = _col(c)
    return F.when(s.isNull() | (s == F.lit(token)), F.lit(0)).otherwise(F.lit(1))


def extract_year(c: Column | str) -> Column:
    """The first four characters of a date text as an integer year.

    Null when the text is null, shorter than four characters, or its first
    four characters are not all digits.
    """
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def parse_nonnegative(c: Column | str) -> Column:
    """Padded integer text to a non-negative int; ``NA``, null, junk and values <= 0 give 0."""
    s = _col(c)
    parsed = F.when(s.rlike(INTEGER_PATTERN), F.regexp_extract(s, INTEGER_PATTERN, 1).try_cast("int"))
    return F.greatest(F.coalesce(parsed, F.lit(0)), F.lit(0))


def number_text(c: Column | str) -> Column:
    """A number in its shortest decimal text, without a trailing ``.0`` (1, 99, -1, 2.5)."""
    return F.regexp_replace(_col(c).cast("double").cast("string"), r"\.0$", "")
