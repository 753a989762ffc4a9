"""Analysis of disability prevalence against access to health care."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.statistics import is_notable
from placewise.operators.bootstrap import bootstrap_mean_intervals
from placewise.operators.correlation import correlate
from placewise.plans.prevalence import NAME_YEAR, PLACE, PLACE_YEAR, PREVALENCE, YEAR

NO_DOCTOR_RATE = "no_doctor_rate"

# A no-doctor metric has a name that contains NO_DOCTOR_METRIC but not EXCLUDED_BREAKDOWN.
NO_DOCTOR_METRIC = "Adults Reporting Not Having a Personal Doctor"
EXCLUDED_BREAKDOWN = "by Race/Ethnicity"

# Maps the side whose unmatched rows are kept to the corresponding join type.
_JOIN_TYPE_BY_KEPT_SIDE = {
    "neither": "inner",
    "health": "left",
    "disability": "right",
    "both": "full",
}


def _is_no_doctor_metric() -> Column:
    metric = F.col("metric")
    return metric.contains(NO_DOCTOR_METRIC) & ~metric.contains(EXCLUDED_BREAKDOWN)


def no_doctor_by_place(cells: DataFrame) -> DataFrame:
    """Return the ``cell_count`` and mean share of adults without a doctor per year and state."""
    return (
        cells.filter(_is_no_doctor_metric())
        .dropna(subset=["year", "state", "value"])
        .groupBy("year", "state")
        .agg(F.count("*").alias("cell_count"), F.avg("value").alias(NO_DOCTOR_RATE))
    )


def cells_by_place(cells: DataFrame) -> DataFrame:
    """Return total and non-null cell counts and the no-doctor rate, if any, per year and state.

    Groups with a null year or state are kept, with a null rate.
    """
    is_rate_cell = (
        _is_no_doctor_metric() & F.col("year").isNotNull() & F.col("state").isNotNull()
    )
    return cells.groupBy("year", "state").agg(
        F.count("*").alias("cell_rows"),
        F.count("value").alias("filled_rows"),
        F.avg(F.when(is_rate_cell, F.col("value"))).alias(NO_DOCTOR_RATE),
    )


def no_doctor_by_name(cells: DataFrame) -> DataFrame:
    """Return :func:`no_doctor_by_place` rates with the join keys ``year`` and ``state_name``."""
    return (
        no_doctor_by_place(cells)
        .drop("cell_count")
        .withColumnRenamed("state", "state_name")
    )


def beside_prevalence(
    place_years: DataFrame, rates: DataFrame, keep_unmatched: str = "neither"
) -> DataFrame:
    """Join each place's yearly prevalence to its rate, recording each row's source in ``side``.

    ``keep_unmatched`` must be 'neither', 'health', 'disability' or 'both'.
    """
    if keep_unmatched not in _JOIN_TYPE_BY_KEPT_SIDE:
        raise ValueError(
            f"keep_unmatched is one of {list(_JOIN_TYPE_BY_KEPT_SIDE)}, not {keep_unmatched!r}"
        )
    side = (
        F.when(F.col("fact_rows").isNull(), "health_only")
        .when(F.col(NO_DOCTOR_RATE).isNull(), "disability_only")
        .otherwise("both")
    )
    joined = rates.join(place_years, NAME_YEAR, _JOIN_TYPE_BY_KEPT_SIDE[keep_unmatched])
    return joined.select(*PLACE_YEAR, NO_DOCTOR_RATE, PREVALENCE, side.alias("side"))


def format_for_report(matched: DataFrame) -> DataFrame:
    """Drop ``side`` and set ``state`` to the full name, as in the health source."""
    return matched.withColumn("state", F.col("state_name")).drop("side")


def correlation_by_year(matched: DataFrame) -> DataFrame:
    """Correlate the rate with prevalence per year, flag notable results and colour them by sign."""
    colour = F.when(F.col("correlation") > 0, "green").otherwise("red")
    yearly = correlate(matched, NO_DOCTOR_RATE, PREVALENCE, by=YEAR)
    return yearly.withColumns(
        {"significant": is_notable("correlation"), "colour": colour}
    )


def yearly_confidence_intervals(matched: DataFrame) -> DataFrame:
    """Return the yearly mean rate and prevalence across places, with 95% bootstrap intervals."""
    values = matched.unpivot(
        PLACE_YEAR, [NO_DOCTOR_RATE, PREVALENCE], "measure", "value"
    )
    return bootstrap_mean_intervals(values, "value", by=["year", "measure"], keys=PLACE)


def screen_metrics(cells: DataFrame, place_years: DataFrame) -> DataFrame:
    """Correlate each health metric's place-year means with prevalence."""
    means = (
        cells.filter((F.col("metric") != "") & F.col("value").isNotNull())
        .groupBy("metric", "year", F.col("state").alias("state_name"))
        .agg(F.avg("value").alias("value"))
    )
    pairs = means.join(place_years, NAME_YEAR, "left")
    correlations = correlate(pairs, "value", PREVALENCE, by=["metric"])
    return correlations.withColumn("significant", is_notable("correlation"))
