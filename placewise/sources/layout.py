"""Rename and cast source columns to match a target table schema."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from placewise.functions.numbers import read_as
from placewise.functions.text import clean_header


class Field(NamedTuple):
    """A target column's name and data type, plus its normalized source name if that differs."""

    name: str
    kind: str = "string"
    header: str | None = None

    @property
    def source(self) -> str:
        return self.header or self.name


def with_clean_names(df: DataFrame) -> DataFrame:
    """Normalize the column names of ``df``. Raise ``ValueError`` if any of them collide."""
    names = clean_header(df.columns)
    return df if names == df.columns else df.toDF(*names)


def conform_to_layout(
    df: DataFrame, layout: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the renamed and cast ``layout`` columns."""
    schema = df.schema
    typed_columns = [
        read_as(schema[field.source], field.kind).alias(field.name) for field in layout
    ]
    return df.select(*keep, *typed_columns)
