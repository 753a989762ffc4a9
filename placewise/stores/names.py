"""Table name validation and status values shared by the stores."""

from __future__ import annotations

import re

WRITTEN, SKIPPED = "written", "skipped"
DROPPED = "dropped"
MISSING = "missing"
EMPTY = "empty"

# Name prefix for tables that are still being written.
STAGING_PREFIX = "unfinished__"


def is_valid_table_name(name: str) -> bool:
    """Return whether ``name`` is safe as both a SQL identifier and a directory name."""
    return re.fullmatch(r"[a-z][a-z0-9_]*", name) is not None


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a valid table name, otherwise raise ``ValueError``."""
    if not is_valid_table_name(name):
        raise ValueError(
            f"a table name has lower-case letters, digits and '_', unlike {name!r}"
        )
    return name
