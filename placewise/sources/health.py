"""Normalize the health source: percentages by year, metric and demographic.

Input is in wide format, with one column per place, or long format, with one row (a cell) per place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from placewise.functions.text import clean_header, clean_name, quoted
from placewise.sources.feeds import require_columns
from placewise.sources.layout import Field, conform_to_layout, with_clean_names

HEALTH_TABLE = "health_data"
LOCAL_HEALTH_TABLE = "local_health_data"

KEY_LAYOUT = (Field("year", "int"), Field("metric"), Field("demographic"))
KEY_COLUMNS = [field.name for field in KEY_LAYOUT]
CELL_COLUMNS = [*KEY_COLUMNS, "state", "value"]


def is_long_format(df: DataFrame) -> bool:
    """Return whether a health table has all the long-format columns."""
    return set(CELL_COLUMNS) <= set(df.columns)


def place_columns(wide_df: DataFrame) -> list[str]:
    """Return the names of the place (non-key) columns in a wide table."""
    return [name for name in wide_df.columns if name not in KEY_COLUMNS]


def column_to_place_name(column: str) -> str:
    """Convert a name like ``north_velmar`` to 'North Velmar'. Non-normalized names are unchanged."""
    if column != clean_name(column):
        return column
    return " ".join(word.capitalize() for word in column.split("_"))


def _with_clean_keys(raw: DataFrame) -> DataFrame:
    name_pairs = zip(raw.columns, clean_header(raw.columns), strict=True)
    wide_df = raw.toDF(
        *(
            normalized if normalized in KEY_COLUMNS else name
            for name, normalized in name_pairs
        )
    )
    require_columns(wide_df, KEY_COLUMNS, "health")
    return wide_df


def typed_wide(raw: DataFrame) -> DataFrame:
    """Return the wide table with place columns cast to double. Unparseable values become null."""
    wide_df = _with_clean_keys(raw)
    return conform_to_layout(
        wide_df,
        [*KEY_LAYOUT, *(Field(name, "double") for name in place_columns(wide_df))],
    )


def unpivot_wide_table(raw: DataFrame) -> DataFrame:
    """Unpivot a raw or typed wide table to one row per input row and place, keeping null values."""
    wide_df = _with_clean_keys(raw)
    places = place_columns(wide_df)
    schema = wide_df.schema
    double_columns = [
        name for name in places if isinstance(schema[name].dataType, DoubleType)
    ]
    fields_to_cast = [
        Field(name, "double") for name in places if name not in double_columns
    ]
    typed_df = conform_to_layout(
        wide_df,
        [*KEY_LAYOUT, *fields_to_cast],
        keep=[quoted(name) for name in double_columns],
    )
    renamed_df = typed_df.withColumnsRenamed(
        {name: column_to_place_name(name) for name in places}
    )
    return long_cells(renamed_df.unpivot(KEY_COLUMNS, None, "state", "value"))


def long_cells(raw: DataFrame) -> DataFrame:
    """Normalize a long-format table. Unparseable and non-finite values become null."""
    long_df = with_clean_names(raw)
    require_columns(long_df, CELL_COLUMNS, "health")
    numeric_fields = [Field("year", "int"), Field("value", "double")]
    return conform_to_layout(
        long_df, numeric_fields, keep=["metric", "demographic", "state"]
    ).select(*CELL_COLUMNS)


def union_health_cells(wide_df: DataFrame, long_df: DataFrame) -> DataFrame:
    """Unpivot the wide-format state data and union it with the long-format local area data."""
    return unpivot_wide_table(wide_df).unionByName(long_cells(long_df))
