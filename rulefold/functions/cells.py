"""Cell-level expressions for raw extract text.

Extract cells are raw text: case, leading zeros and spaces belong to a value,
so nothing here trims or normalises unless its name says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for a field or item that a source does not hold.
ABSENT = "<<DNE>>"
# Code reported for a field that the Master extract does not name.
NO_CODE = "No Match"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def seq_number(c: str | Column) -> Column:
    """A sequence text as its number truncated to an integer; null if it is no number.

    ``'10'``, ``'10.0'`` and ``' 10 '`` all give 10. The cast goes through
    double because an ANSI cast of ``'10.0'`` straight to bigint fails. Forms that
    only a programming language reads as numbers, such as ``'12D'``, are none.
    """
    text = F.trim(col_of(c))
    return F.when(text.rlike(_NUMBER), text.try_cast("double").try_cast("bigint"))


def text_or_empty(c: str | Column) -> Column:
    """A cell as text with null written as ''."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def empty_to_null(c: str | Column) -> Column:
    """'' as null, every other text unchanged."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def strip_leading_zeros(c: str | Column) -> Column:
    """Trim surrounding white space, then drop leading '0's; all zeros give '0'."""
    t = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    stripped = F.regexp_replace(t, r"^0+", "")
    return F.when((stripped == "") & (t != ""), F.lit("0")).otherwise(stripped)


def fold_name(c: str | Column) -> Column:
    """Trim surrounding white space and lower-case: the loose form of a name."""
    return F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))


def master_field(header: str, separator: str = "_") -> str:
    """Field name of a Master column: the header without its last token."""
    return header.rsplit(separator, 1)[0] if separator in header else ""


def master_code(header: str, separator: str = "_") -> str:
    """Field code of a Master column: the last token of the header."""
    return header.rsplit(separator, 1)[-1]
