"""Helpers for XML payloads held in string columns.

``from_xml`` ignores the root element, so the root's prefix, local name
and namespace are checked here with regular expressions over the start
of the document. Parsing itself is left to ``from_xml`` with an
explicit schema, every leaf declared as a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# prolog (declaration, comments, processing instructions) then the root start tag
_ROOT = (
    "(?s)\\A\\s*(?:(?:<\\?.*?\\?>|<!--.*?-->)\\s*)*"
    "<(?:([^\\s<>/:!?=\"']+):)?([^\\s<>/:!?=\"']+)((?:\\s[^<>]*?)?)/?>"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "false",
}


def root_prefix(col: Column) -> Column:
    """Namespace prefix of the root element, '' when it has none."""
    return F.regexp_extract(col, _ROOT, 1)


def root_name(col: Column) -> Column:
    """Local name of the root element, '' when there is no start tag."""
    return F.regexp_extract(col, _ROOT, 2)


def root_attributes(col: Column) -> Column:
    """Attribute text of the root start tag."""
    return F.regexp_extract(col, _ROOT, 3)


def root_in_namespace(col: Column, namespace: str) -> Column:
    """True when the root's own prefix (or the default namespace when it has
    no prefix) is bound to ``namespace`` on the root element."""
    ns = _java_quote(namespace)
    attrs = root_attributes(col)
    prefix = root_prefix(col)
    default_bound = attrs.rlike("(?s)(?:\\A|\\s)xmlns\\s*=\\s*(?:\"" + ns + "\"|'" + ns + "')")
    pattern = F.concat(
        F.lit("(?s)(?:\\A|\\s)xmlns:"),
        F.concat(F.lit("\\Q"), prefix, F.lit("\\E")),
        F.lit("\\s*=\\s*(?:\"" + ns + "\"|'" + ns + "')"),
    )
    prefixed_bound = F.regexp_like(attrs, pattern)
    return F.when(prefix == "", default_bound).otherwise(prefixed_bound)


def _java_quote(text: str) -> str:
    return "\\Q" + text + "\\E"


def parse_xml(col: Column, schema: str) -> Column:
    """``from_xml`` with a corrupt-record field and untrimmed values."""
    return F.from_xml(col, schema, XML_OPTIONS)


# what may hold tags that are none
_NOT_MARKUP = "(?s)<!--.*?-->|<!\\[CDATA\\[.*?\\]\\]>|<\\?.*?\\?>"


def is_one_document(col: Column) -> Column:
    """True when nothing follows the end of the root element and its prefix is declared.

    ``from_xml`` stops reading there. The root's name must not occur inside it again."""
    text = F.regexp_replace(col, _NOT_MARKUP, "")
    name = F.regexp_extract(text, "<([^\\s<>/!?]+)", 1)
    after = F.regexp_replace(text, F.concat(F.lit("(?s)\\A.*?</\\Q"), name, F.lit("\\E\\s*>")), F.lit(""))
    ends = text.rlike("\\A\\s*<[^<>]*/>\\s*\\z") | after.rlike("\\A\\s*\\z")
    prefix = root_prefix(col)
    declared = (prefix == "") | F.regexp_like(root_attributes(col), F.concat(F.lit("xmlns:\\Q"), prefix, F.lit("\\E\\s*=")))
    return ends & declared
