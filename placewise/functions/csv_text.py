"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader applies one schema to all its files and silently repairs stray quotes. These
expressions handle files that each have their own header and whose malformed lines must be detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'[^",]*+'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?,'
_FIRST_LINE = r"\A\uFEFF?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def split_lines(content: Column | str) -> Column:
    """Strip the byte order mark and split on LF or CRLF, keeping empty lines."""
    return F.split(F.regexp_replace(content, r"\A\uFEFF", ""), r"\r?\n")


def first_line(content: Column | str) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return F.regexp_extract(content, _FIRST_LINE, 1)


def is_well_formed(line: Column) -> Column:
    """Check that each field either contains no double quotes or is fully quoted."""
    return line.rlike(_LINE)


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields. Call :func:`unescape` on a field before using it."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a CSV field."""
    return F.replace(field, F.lit('""'), F.lit('"'))
