"""String expressions shared by the feed parsers.

All helpers return Spark ``Column`` expressions built from built-in
functions, so they stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(delimiter: str) -> str:
    """Quote a literal delimiter for a Java regular expression."""
    return "\\Q" + delimiter + "\\E"


def split_keep_leading(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping leading and interior empty
    pieces and dropping trailing empty ones.

    This is the classic ``String.split`` rule of the JVM: an empty input
    gives ``['']`` and an input made only of delimiters gives ``[]``.
    A null input gives null.
    """
    q = _quote(delimiter)
    trimmed = F.regexp_replace(col, "(?:" + q + ")+\\z", "")
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, q, -1))
    )


def capitalize_first(col: Column) -> Column:
    """Upper-case the first character and leave the rest unchanged."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))


def is_int32_text(col: Column, trim: bool = False) -> Column:
    """True when the text is an optional sign and ASCII digits that fit a
    32-bit signed integer (optionally ignoring surrounding white space)."""
    return int32_or_null(col, trim).isNotNull()


def int32_or_null(col: Column, trim: bool = False) -> Column:
    """Parse a strict 32-bit integer text to a 64-bit value, else null."""
    c = strip_spaces(col) if trim else col
    return F.when(c.rlike("\\A[+-]?[0-9]+\\z"), c.try_cast("int").cast("bigint"))


def plain_number_or_null(col: Column) -> Column:
    """Parse ``[sign] digits [. digits]`` to a double, else null."""
    return F.when(col.rlike("\\A[+-]?[0-9]+(?:\\.[0-9]+)?\\z"), col.try_cast("double"))


def form_decode(col: Column) -> Column:
    """Form-style URL decoding as UTF-8: ``+`` becomes a space, a bad
    ``%`` escape gives null."""
    return F.try_url_decode(col)


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, "\\A\\s+|\\s+\\z", "")


def collapse_spaces(col: Column) -> Column:
    """Trim and collapse each inner run of white space into one space."""
    return F.trim(F.regexp_replace(col, "\\s+", " "))
