"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: Column | str, ddl_type: str) -> Column:
    """Parse ``text`` as ``ddl_type``; return null unless it is exactly one JSON value of that type.

    ``from_json`` stops after the first value and ignores trailing content, such as an error page
    appended to a response. Parsing ``[text, null]`` forces it to consume the entire input.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",null]"))
    parsed = F.from_json(wrapped, f"array<{ddl_type}>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        F.array(parsed), lambda pair: (F.size(pair) == 2) & F.get(pair, 1).isNull()
    )
    return F.get(F.get(validated, 0), 0)


def get_json_string(variant: Column | str, path: str) -> Column:
    """Return the JSON string at ``path`` in a variant, or null if it is missing or not a string."""
    value = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
