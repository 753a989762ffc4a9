"""Data quality checks on the sources: values lost in permissive parsing and join key mismatches."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.numbers import INTEGER_PATTERN, is_number, read_double
from placewise.functions.text import quoted
from placewise.session import create_small_dataframe
from placewise.sources import deliveries, education
from placewise.sources.disability import FACT_LAYOUT

# Possible outcomes of a numeric cast, and the inferable column types from narrowest to widest.
CAST_OUTCOMES = ["missing", "unreadable", "out_of_range", "truncated", "intact"]
INFERRED_TYPES = ["int", "bigint", "double", "string"]

SAMPLE_ROWS = 5


def count_cast_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count values by cast outcome for each numeric column of the raw disability data."""
    numeric_fields = [field for field in FACT_LAYOUT if field.kind != "string"]

    def classify_cast(name: str, data_type: str) -> Column:
        double_value = F.col(f"{name}_read")
        outcome = F.when(F.coalesce(name, F.lit("")) == "", "missing")
        outcome = outcome.when(double_value.isNull(), "unreadable")
        if data_type == "int":
            int_value = double_value.try_cast("int")
            outcome = outcome.when(int_value.isNull(), "out_of_range")
            outcome = outcome.when(int_value != double_value, "truncated")
        return outcome.otherwise("intact").alias(name)

    parsed_df = raw_df.withColumns(
        {f"{field.source}_read": read_double(field.source) for field in numeric_fields}
    )
    # There are only a few dozen outcome combinations, so aggregate before unpivoting.
    combinations_df = parsed_df.groupBy(
        *(classify_cast(field.source, field.kind) for field in numeric_fields)
    ).count()
    outcome_counts_df = combinations_df.unpivot("count", None, "column_name", "outcome")
    column_name_rows = [(field.source,) for field in numeric_fields]
    all_columns_df = create_small_dataframe(
        raw_df.sparkSession, column_name_rows, "column_name string"
    )
    count_exprs = [
        F.sum(F.when(F.col("outcome") == name, F.col("count")).otherwise(0)).alias(name)
        for name in CAST_OUTCOMES
    ]
    combined_df = outcome_counts_df.unionByName(
        all_columns_df, allowMissingColumns=True
    )
    return combined_df.groupBy("column_name").agg(*count_exprs)


def summarize_fetches(payloads_df: DataFrame) -> DataFrame:
    """Count education requests, usable responses and returned rows for each requested year."""
    is_response = F.col("item_no") == 0
    is_valid = F.col("reason").isNull()
    is_accepted = education.is_accepted()
    metric_conditions = {
        "requests": is_response,
        "usable": is_response & is_valid,
        "accepted_rows": is_accepted,
        "rejected_rows": ~is_response & ~is_valid,
        "null_percents": is_accepted & F.col(education.PERCENT).isNull(),
    }
    place_counts_df = (
        education.parse_response_items(
            payloads_df.filter(education.is_requested_year())
        )
        .groupBy("year", F.when(is_accepted, F.col("state")).alias("place"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    all_years_df = create_small_dataframe(
        payloads_df.sparkSession, zip(education.REQUESTED_YEARS), "year int"
    )
    total_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_conditions
    ]
    return (
        place_counts_df.unionByName(all_years_df, allowMissingColumns=True)
        .groupBy("year")
        .agg(*total_exprs, F.count("place").alias("places"))
    )


def check_place_names(
    facts_df: DataFrame,
    education_df: DataFrame,
    health_cells_df: DataFrame,
    state_list_df: DataFrame,
) -> DataFrame:
    """Return each place name's row count per source, state list membership and spelling count."""
    sources = {
        "fact_rows": facts_df.select("state_name"),
        "education_rows": education_df.select("state"),
        "health_rows": health_cells_df.select("state"),
        "listed": state_list_df.select("state_name"),
    }
    tagged_dfs = (
        source_df.toDF("state_name").withColumns(
            {name: F.lit(name == source_name) for name in sources}
        )
        for source_name, source_df in sources.items()
    )
    count_exprs = [F.count_if(name).alias(name) for name in sources]
    name_counts_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("state_name")
        .agg(*count_exprs)
        .dropna()
    )
    # The window runs after aggregation, so it counts distinct spellings rather than source rows.
    spelling_count = F.count("*").over(
        Window.partitionBy(F.lower(F.trim("state_name")))
    )
    return name_counts_df.withColumns(
        {"listed": F.col("listed") > 0, "spellings": spelling_count}
    )


def header_names(files_df: DataFrame) -> DataFrame:
    """Return the raw and normalized name of each file's header fields, flagging collisions."""
    header_fields = F.posexplode_outer("raw_names").alias("position", "raw_name")
    clean_name = F.col("clean_name")
    occurrences = F.size("clean_names") - F.size(
        F.array_remove("clean_names", clean_name)
    )
    return (
        deliveries.parse_headers(files_df)
        .select("file_id", "clean_names", header_fields)
        .filter(F.col("position").isNotNull())
        .withColumns(
            {
                "column_no": F.col("position") + 1,
                "clean_name": F.get("clean_names", "position"),
            }
        )
        .select(
            "file_id",
            "column_no",
            "raw_name",
            clean_name,
            (occurrences > 1).alias("collides"),
        )
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type and count non-empty values for each column of the valid files."""
    lines_df = deliveries.parse_file_lines(deliveries.parse_headers(files_df))
    # Keep the header row, with null values, so that header-only files still list their columns.
    cells_df = (
        lines_df.filter(F.col("role").isin("header", "record"))
        .select("*", F.posexplode("fields").alias("position", "field"))
        .withColumn("text", F.when(F.col("role") == "record", F.col("field")))
    )
    text = F.col("text")
    is_integer = text.rlike(INTEGER_PATTERN)
    type_index = (
        F.when(
            is_integer & text.try_cast("int").isNotNull(), INFERRED_TYPES.index("int")
        )
        .when(
            is_integer & text.try_cast("bigint").isNotNull(),
            INFERRED_TYPES.index("bigint"),
        )
        .when(is_number("text"), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("string"))
    )
    widest_type = F.get(F.lit(INFERRED_TYPES), F.max(F.when(text != "", type_index)))
    return cells_df.groupBy(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        F.get("clean_names", "position").alias("clean_name"),
    ).agg(
        F.count_if(text != "").alias("filled"),
        F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    non_null_counts_sql = ", ".join(f"count({quoted(column)})" for column in df.columns)
    column_names, column_types = (F.lit(list(values)) for values in zip(*df.dtypes))
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
    )
    return counts_df.select(
        "row_count", F.posexplode("filled").alias("position", "filled")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.get(column_names, "position").alias("column_name"),
        F.get(column_types, "position").alias("column_type"),
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type, row count and null count of every column, scanning each table once."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def sample_tables(
    tables: Mapping[str, DataFrame], num_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return up to ``num_rows`` rows from each table as JSON strings."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("sample")
    sample_dfs = (
        df.limit(num_rows).select(F.lit(name).alias("table_name"), row_json)
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, sample_dfs)
