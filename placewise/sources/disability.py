"""Convert the disability source, with one published statistic per row, into typed fact records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.sources.feeds import require_columns
from placewise.sources.layout import Field, conform_to_layout, with_clean_names

FACT_TABLE = "disability_stats"

# Fact table schema, with source column names where they differ.
FACT_LAYOUT = (
    Field("year", "int"),
    Field("state", header="locationabbr"),
    Field("state_name", header="locationdesc"),
    Field("category"),
    Field("indicator"),
    Field("response"),
    Field("data_value_type"),
    Field("data_value", "double"),
    Field("number", "double"),
    Field("weightednumber", "int"),
    Field("strat_category1", header="stratificationcategory1"),
    Field("strat_value1", header="stratification1"),
    Field("strat_category2", header="stratificationcategory2"),
    Field("strat_value2", header="stratification2"),
)
FACT_COLUMNS = [field.name for field in FACT_LAYOUT]

# The non-measurement columns form the natural key. A revision changes only the measurements.
MEASUREMENTS = ["data_value", "number", "weightednumber"]
FIGURE_KEY = [name for name in FACT_COLUMNS if name not in MEASUREMENTS]

# The columns that identify a fact's stratum, and their values for "disability prevalence".
STRATUM = ("strat_category1", "strat_value1")
PREVALENCE_STRATUM = ("Disability Status", "Any Disability")

# For each lookup table of distinct values, map the fact columns to its column names.
LOOKUP_COLUMNS = {
    "categories": {"category": "category_name"},
    "indicators": {"indicator": "indicator_name"},
    "stratifications": {
        "strat_category1": "strat_category",
        "strat_value1": "strat_value",
    },
}


def in_prevalence_stratum(columns: Sequence[str] = STRATUM) -> Column:
    """Whether a figure is about people with any disability."""
    category, value = PREVALENCE_STRATUM
    return (F.col(columns[0]) == category) & (F.col(columns[1]) == value)


def _drop_suppressed_values(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    raw = with_clean_names(raw)
    require_columns(
        raw, [*keep, *(field.source for field in FACT_LAYOUT)], "disability"
    )
    return raw.filter(F.col("data_value").cast("string") != "")


def typed_facts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows with suppressed values and select the ``keep`` columns, then the typed fact columns.

    Strings and duplicates are preserved. Unparseable numbers become null without dropping the row.
    """
    return conform_to_layout(_drop_suppressed_values(raw, keep), FACT_LAYOUT, keep)


def prevalence_facts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Those of :func:`typed_facts` that are about people with any disability.

    The raw columns are tested rather than the typed ones, so the condition reaches the scan.
    """
    raw_stratum_columns = [
        field.source for field in FACT_LAYOUT if field.name in STRATUM
    ]
    prevalence_df = _drop_suppressed_values(raw, keep).filter(
        in_prevalence_stratum(raw_stratum_columns)
    )
    return conform_to_layout(prevalence_df, FACT_LAYOUT, keep)


def lookup_table(facts: DataFrame, name: str) -> DataFrame:
    """Build the lookup table ``name`` from the distinct values in ``facts``, including null."""
    column_mapping = LOOKUP_COLUMNS[name]
    return facts.select(*column_mapping).distinct().withColumnsRenamed(column_mapping)
