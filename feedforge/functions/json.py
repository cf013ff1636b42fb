"""Strict reading of JSON payloads held in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(col: Column, schema: str) -> Column:
    """The text's JSON object as a struct of ``schema``; null for anything else.

    ``from_json`` stops reading at the end of the first value, so text after it would pass. Inside
    two brackets the text has to be a whole value, and the only one, for the outer array to hold two parts."""
    wrapped = F.from_json(F.concat(F.lit("[["), col, F.lit("],[]]")), f"array<array<struct<{schema}>>>")
    first = lambda a: F.get(a, F.lit(0))
    # within lambdas, as the text is parsed once for each time that an expression names it
    whole = F.filter(F.array(wrapped), lambda w: (F.size(w) == 2) & (F.size(first(w)) == 1))
    return F.when(col.rlike("\\A\\s*\\{"), first(F.transform(whole, lambda w: first(first(w)))))
