"""DuckDB reference queries for validating streaming output once all input has been processed."""

from __future__ import annotations

from placewise.ingest.sql import LATEST_EDUCATION
from placewise.plans.sql import MEAN_EDUCATION_RATES, NO_DOCTOR_CELL_COUNTS, pearson
from placewise.sources.sql import (
    ANY_DISABILITY,
    FACTS,
    MEAN_PREVALENCE,
    PUBLISHED_FACTS,
    parse_number,
)

DISTINCT_FACTS = f"SELECT DISTINCT * EXCLUDE (published_at) FROM ({PUBLISHED_FACTS})"

CURRENT_PREVALENCE = f"""
    SELECT year, state, state_name, count(*) AS fact_rows,
           {MEAN_PREVALENCE} AS disability_prevalence
    FROM ({FACTS}) GROUP BY ALL"""

CURRENT_EDUCATION = LATEST_EDUCATION

CURRENT_NO_DOCTOR_RATES = NO_DOCTOR_CELL_COUNTS

DAILY_LOAD_COUNTS = f"""
    SELECT CAST(make_timestamp(epoch_us(published_at)) AS DATE) AS release_day,
           nullif(category, '') AS category, count(*) AS received,
           count(*) FILTER (coalesce(data_value, '') = '') AS withheld,
           count(*) FILTER (data_value <> '' AND {parse_number("data_value")} IS NULL) AS unreadable,
           count({parse_number("data_value")}) AS usable
    FROM disability_raw GROUP BY 1, 2"""

EDUCATION_CORRELATION_BY_YEAR = f"""
    SELECT year, {pearson("education_rate", "data_value")}
    FROM ({FACTS}) JOIN ({MEAN_EDUCATION_RATES}) USING (year, state_name)
    WHERE {ANY_DISABILITY} GROUP BY year HAVING pairs > 0"""
