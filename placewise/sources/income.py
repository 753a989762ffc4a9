"""Normalize the income source: one row per year and population group, with no place dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from placewise.sources.feeds import require_columns
from placewise.sources.layout import Field, conform_to_layout, with_clean_names

INCOME_TABLE = "income_data"

INCOME_LAYOUT = (
    Field("year", "int"),
    Field("stratification"),
    Field("characteristic"),
    Field("population_thousands", "int"),
    Field("median_income", "double"),
)
OPTIONAL_LAYOUT = (Field("margin_of_error", "double"),)


def typed_income(raw: DataFrame) -> DataFrame:
    """Normalize column names and types, keeping all rows. Unknown columns are kept as strings."""
    raw = with_clean_names(raw)
    require_columns(raw, [field.name for field in INCOME_LAYOUT], "income")
    known_fields = {field.name: field for field in INCOME_LAYOUT + OPTIONAL_LAYOUT}
    return conform_to_layout(
        raw, [known_fields.get(name, Field(name)) for name in raw.columns]
    )
