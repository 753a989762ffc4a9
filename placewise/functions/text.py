"""Helpers for string values and column names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def empty_as_null(name: str) -> Column:
    """Replace empty strings in column ``name`` with null, leaving other values unchanged."""
    return F.expr(f"CASE WHEN {quoted(name)} != '' THEN {quoted(name)} END")


def clean_name(raw: str) -> str:
    """Normalize a column name: trim, lowercase, replace spaces with underscores and remove dots."""
    return raw.strip(ASCII_WHITE_SPACE).lower().replace(" ", "_").replace(".", "")


def clean_name_of(raw: Column) -> Column:
    """Apply the :func:`clean_name` normalization to header names stored in a column."""
    return F.translate(F.lower(F.btrim(raw, F.lit(ASCII_WHITE_SPACE))), " .", "_")


def clean_header(raw_names: Sequence[str]) -> list[str]:
    """Normalize a header's column names. Raises ``ValueError`` if two of them collide."""
    names = [clean_name(raw) for raw in raw_names]
    name_counts = Counter(names)
    colliding = [
        raw for raw, name in zip(raw_names, names, strict=True) if name_counts[name] > 1
    ]
    if colliding:
        raise ValueError(f"column names collide once they are cleaned: {colliding}")
    return names
