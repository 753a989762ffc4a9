"""DuckDB reference SQL for the analyses and data quality checks, used to verify the Spark plans."""

from __future__ import annotations

from placewise.sources.sql import (
    ANY_DISABILITY,
    DELIVERED_FILES,
    DELIVERED_RECORDS,
    EDUCATION,
    EDUCATION_ITEMS,
    EDUCATION_RESPONSES,
    FACTS,
    HEALTH_CELLS,
    HEALTH_WIDE,
    INCOME,
    MEAN_PREVALENCE,
    PUBLISHED_FACTS,
    parse_number,
)

_MEASURES = [
    "no_doctor_rate",
    "avg_median_income",
    "education_rate",
    "disability_prevalence",
]
_MEANS = ", ".join(f"avg({measure}) AS {measure}" for measure in _MEASURES)


def varies(value: str) -> str:
    """Build a SQL aggregate testing if the range of ``value`` exceeds 1e-9 of its magnitude."""
    return f"max({value}) - min({value}) > 1e-9 * max(abs({value}))"


def _varies_in_pairs(value: str, paired_value: str) -> str:
    return varies(f"CASE WHEN {paired_value} IS NOT NULL THEN {value} END")


def pearson(x: str, y: str, with_line: bool = False) -> str:
    """Build SQL aggregates: ``pairs``, optional ``slope`` and ``intercept``, and ``correlation``."""
    x_varies = _varies_in_pairs(x, y)
    y_varies = _varies_in_pairs(y, x)
    regression_sql = f"""CASE WHEN {x_varies} THEN regr_slope({y}, {x}) END AS slope,
        CASE WHEN {x_varies} THEN regr_intercept({y}, {x}) END AS intercept,"""
    return f"""count({x} + {y}) AS pairs, {regression_sql if with_line else ""}
        CASE WHEN {x_varies} AND {y_varies} THEN corr({y}, {x}) END AS correlation"""


def _correlation_matrix(rows: str, pairs: list[tuple[str, str]]) -> str:
    pair_queries = (
        f"SELECT '{x}' AS measure_x, '{y}' AS measure_y, {pearson(x, y)} FROM measured"
        for x, y in pairs
    )
    return f"WITH measured AS MATERIALIZED ({rows}) " + " UNION ALL ".join(pair_queries)


PREVALENCE_BY_STATE = f"""
    SELECT state, state_name, {MEAN_PREVALENCE} AS disability_prevalence
    FROM ({FACTS}) GROUP BY ALL ORDER BY disability_prevalence DESC NULLS FIRST"""

PREVALENCE_BY_STATE_YEAR = f"""
    SELECT year, state, state_name, {MEAN_PREVALENCE} AS disability_prevalence
    FROM ({FACTS}) GROUP BY ALL ORDER BY disability_prevalence DESC NULLS FIRST"""

STATE_TREND_LINES = f"""
    SELECT state, state_name, count(*) AS year_count,
           min(year) AS first_year, max(year) AS last_year,
           CASE WHEN count(*) > 1 THEN regr_slope(disability_prevalence, year) END AS slope,
           arg_max(disability_prevalence, year) - arg_min(disability_prevalence, year)
               AS total_change
    FROM ({PREVALENCE_BY_STATE_YEAR})
    WHERE year IS NOT NULL AND disability_prevalence IS NOT NULL GROUP BY state, state_name"""

TOP_STATES_BY_YEAR = f"""
    SELECT year,
           CAST(row_number() OVER (
               PARTITION BY year ORDER BY round(disability_prevalence, 9) DESC, state_name, state
           ) AS INTEGER) AS place_rank,
           state, state_name, disability_prevalence
    FROM ({PREVALENCE_BY_STATE_YEAR}) JOIN state_list USING (state, state_name)
    WHERE kind = 'state' AND year IS NOT NULL AND disability_prevalence IS NOT NULL
    QUALIFY place_rank <= 10"""

_EDUCATION_RATES = f"""
    SELECT year, state AS state_name, percent_bachelors_or_higher AS education_rate
    FROM ({EDUCATION})"""

MEAN_EDUCATION_RATES = f"""
    SELECT year, state_name, avg(education_rate) AS education_rate
    FROM ({_EDUCATION_RATES}) GROUP BY ALL"""

EDUCATION_PREVALENCE = f"""
    SELECT year, state, state_name, education_rate,
           CAST(round(CAST({MEAN_PREVALENCE} AS DECIMAL(38, 6)), 2) AS DOUBLE)
               AS disability_prevalence
    FROM ({FACTS}) JOIN ({_EDUCATION_RATES}) USING (year, state_name)
    GROUP BY ALL ORDER BY disability_prevalence DESC NULLS FIRST"""

EDUCATION_TREND_LINE = f"""
    SELECT {pearson("education_rate", "disability_prevalence", with_line=True)}
    FROM ({EDUCATION_PREVALENCE})"""

NOTABLE_PREVALENCE_POINTS = f"""
    SELECT * FROM ({EDUCATION_PREVALENCE})
    QUALIFY CAST(disability_prevalence AS DECIMAL(30, 2))
        > 0.98 * max(CAST(disability_prevalence AS DECIMAL(30, 2))) OVER ()"""

INDICATOR_EDUCATION_TRENDS = f"""
    SELECT indicator, {pearson("education_rate", "mean_value", with_line=True)}
    FROM (
        SELECT indicator, year, state_name, avg(data_value) AS mean_value FROM ({FACTS})
        WHERE {ANY_DISABILITY} AND indicator IS NOT NULL AND data_value IS NOT NULL GROUP BY ALL
    ) JOIN (SELECT DISTINCT * FROM ({_EDUCATION_RATES})) USING (year, state_name)
    WHERE education_rate IS NOT NULL GROUP BY indicator"""

NO_DOCTOR_CELL_COUNTS = f"""
    SELECT year, state, count(*) AS cell_count, avg(value) AS no_doctor_rate FROM ({HEALTH_CELLS})
    WHERE contains(metric, 'Adults Reporting Not Having a Personal Doctor')
      AND NOT contains(metric, 'by Race/Ethnicity')
      AND year IS NOT NULL AND state IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL"""

NO_DOCTOR_RATES = f"SELECT * EXCLUDE (cell_count) FROM ({NO_DOCTOR_CELL_COUNTS})"

_NO_DOCTOR_BY_NAME = (
    f"SELECT year, state AS state_name, no_doctor_rate FROM ({NO_DOCTOR_RATES})"
)

HEALTH_PREVALENCE = f"""
    SELECT year, state_name AS state, state_name, no_doctor_rate, disability_prevalence
    FROM ({_NO_DOCTOR_BY_NAME}) JOIN ({PREVALENCE_BY_STATE_YEAR}) USING (year, state_name)"""

HEALTH_PREVALENCE_OUTER = f"""
    SELECT year, state, state_name, no_doctor_rate, disability_prevalence,
           CASE WHEN has_health AND has_facts THEN 'both'
                WHEN has_health THEN 'health_only' ELSE 'disability_only' END AS side
    FROM (SELECT *, true AS has_health FROM ({_NO_DOCTOR_BY_NAME}))
    FULL JOIN (SELECT *, true AS has_facts FROM ({PREVALENCE_BY_STATE_YEAR}))
    USING (year, state_name)"""

HEALTH_CORRELATION_BY_YEAR = f"""
    SELECT year, {pearson("no_doctor_rate", "disability_prevalence")},
           coalesce(abs(correlation) > 0.1, false) AS significant,
           CASE WHEN correlation > 0 THEN 'green' ELSE 'red' END AS colour
    FROM ({HEALTH_PREVALENCE}) GROUP BY year"""

HEALTH_METRIC_SCREENING = f"""
    SELECT metric, {pearson("mean_value", "disability_prevalence")},
           coalesce(abs(correlation) > 0.1, false) AS significant
    FROM (
        SELECT metric, year, state AS state_name, avg(value) AS mean_value FROM ({HEALTH_CELLS})
        WHERE metric <> '' AND value IS NOT NULL GROUP BY ALL
    ) LEFT JOIN ({PREVALENCE_BY_STATE_YEAR}) USING (year, state_name)
    GROUP BY metric"""

HEALTH_STATE_CORRELATIONS = f"""
    WITH wide AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, * EXCLUDE (year, metric, demographic)
        FROM (({HEALTH_WIDE}) UNION ALL BY NAME SELECT NULL AS year)
    ), cells AS (
        FROM wide UNPIVOT INCLUDE NULLS (value FOR place IN (COLUMNS(* EXCLUDE (row_no)))))
    SELECT x.place AS column_x, y.place AS column_y, {pearson("x.value", "y.value")}
    FROM cells x JOIN cells y ON x.row_no = y.row_no AND x.place > y.place
    GROUP BY x.place, y.place"""

_REGIONS = f"SELECT * FROM ({INCOME}) WHERE stratification = 'Region'"

INCOME_PREVALENCE = f"""
    SELECT *
    FROM (SELECT year, {MEAN_PREVALENCE} AS disability_prevalence FROM ({FACTS}) GROUP BY year)
    JOIN (SELECT year, avg(median_income) AS avg_median_income FROM ({_REGIONS}) GROUP BY year)
    USING (year)"""

WEIGHTED_INCOME_PREVALENCE = f"""
    SELECT year, weighted_prevalence, CAST(coalesce(people, 0) AS BIGINT) AS fact_weight,
           weighted_income, CAST(coalesce(thousands, 0) AS BIGINT) AS income_weight
    FROM ({INCOME_PREVALENCE})
    LEFT JOIN (
        SELECT year, sum(weightednumber) AS people,
               sum(data_value * weightednumber) / people AS weighted_prevalence
        FROM ({FACTS})
        WHERE {ANY_DISABILITY} AND data_value IS NOT NULL AND weightednumber > 0 GROUP BY year
    ) USING (year)
    LEFT JOIN (
        SELECT year, sum(population_thousands) AS thousands,
               sum(median_income * population_thousands) / thousands AS weighted_income
        FROM ({_REGIONS})
        WHERE median_income IS NOT NULL AND population_thousands > 0 GROUP BY year
    ) USING (year)"""

ANALYSIS_MART = f"""
    SELECT year, health.state, state_name, no_doctor_rate, avg_median_income, education_rate,
           education.disability_prevalence
    FROM ({HEALTH_PREVALENCE}) health
    JOIN ({INCOME_PREVALENCE}) income USING (year)
    JOIN ({EDUCATION_PREVALENCE}) education USING (year, state_name)"""

MART_CORRELATIONS = _correlation_matrix(
    ANALYSIS_MART,
    [(x, y) for index, x in enumerate(_MEASURES) for y in _MEASURES[:index]],
)


def _z_score(value: str, window: str = "()", tolerance: float = 1e-9) -> str:
    return f"""CASE WHEN {value} IS NULL THEN NULL
        WHEN max({value}) OVER {window} - min({value}) OVER {window}
            <= {tolerance} * max(abs({value})) OVER {window} THEN 0
        ELSE ({value} - avg({value}) OVER {window}) / stddev_pop({value}) OVER {window} END"""


YEARLY_TRENDS = f"""
    SELECT *, {_z_score("no_doctor_rate")} AS no_doctor_z,
           {_z_score("avg_median_income")} AS income_z,
           {_z_score("education_rate")} AS education_z
    FROM (SELECT year, {_MEANS} FROM ({ANALYSIS_MART}) GROUP BY year)
    QUALIFY count(*) OVER () > 1"""

STATE_AVERAGES = f"""
    SELECT state_name, count(*) AS mart_rows, count(DISTINCT year) AS year_count, {_MEANS}
    FROM ({ANALYSIS_MART}) GROUP BY state_name"""

TOP_STATES = f"""
    SELECT CAST(row_number() OVER (
               ORDER BY round(disability_prevalence, 9) DESC NULLS LAST, state_name
           ) AS INTEGER) AS place_rank,
           * EXCLUDE (mart_rows, year_count)
    FROM ({STATE_AVERAGES}) QUALIFY place_rank <= 10"""

TOP_STATES_CORRELATIONS = _correlation_matrix(
    TOP_STATES, [(x, y) for x in _MEASURES for y in _MEASURES]
)

MART_COVERAGE = f"""
    WITH mart AS MATERIALIZED ({ANALYSIS_MART}), places AS (
        SELECT DISTINCT year, state_name FROM ({FACTS}) WHERE year IS NOT NULL
    ), found AS (
        SELECT year, state_name, 'health' AS source FROM ({_NO_DOCTOR_BY_NAME})
        UNION SELECT year, state_name, 'education' FROM ({_EDUCATION_RATES})
        UNION SELECT year, state_name, 'mart' FROM mart
        UNION SELECT year, state_name, 'complete' FROM mart
        WHERE {" + ".join(_MEASURES)} IS NOT NULL)
    SELECT year, count(DISTINCT state_name) AS places,
           count(*) FILTER (source = 'health') AS with_health,
           count(*) FILTER (source = 'education') AS with_education,
           year IN (SELECT year FROM ({INCOME_PREVALENCE})) AS has_income,
           count(*) FILTER (source = 'mart') AS in_mart,
           count(*) FILTER (source = 'complete') AS complete
    FROM places LEFT JOIN found USING (year, state_name) GROUP BY year"""

MART_REPEATS = f"""
    SELECT year, state_name, codes, education_rates, mart_rows
    FROM (SELECT year, state_name, count(*) AS mart_rows FROM ({ANALYSIS_MART}) GROUP BY ALL)
    JOIN (
        SELECT year, state_name, count(DISTINCT [state]) AS codes,
               count(DISTINCT [education_rate]) AS education_rates
        FROM ({EDUCATION_PREVALENCE}) GROUP BY ALL
    ) USING (year, state_name)
    WHERE mart_rows > 1"""

DRIVER_CORRELATIONS = f"""
    SELECT *, printf('%.4f', correlation) AS label FROM (
        SELECT 'education' AS driver, {pearson("education_rate", "disability_prevalence")}
        FROM ({EDUCATION_PREVALENCE})
        UNION ALL
        SELECT 'health', {pearson("no_doctor_rate", "disability_prevalence")}
        FROM ({HEALTH_PREVALENCE})
        UNION ALL
        SELECT 'income', {pearson("avg_median_income", "disability_prevalence")}
        FROM ({INCOME_PREVALENCE}))"""

FACTS_WITH_DRIVERS = f"""
    SELECT row_id, year, state_name, strat_category1, strat_value1, data_value,
           no_doctor_rate, avg_median_income, education_rate
    FROM ({PUBLISHED_FACTS})
    LEFT JOIN ({_NO_DOCTOR_BY_NAME}) USING (year, state_name)
    LEFT JOIN ({INCOME_PREVALENCE}) USING (year)
    LEFT JOIN ({MEAN_EDUCATION_RATES}) USING (year, state_name)"""

FACT_Z_SCORES = f"""
    SELECT row_id, data_value, {_z_score("data_value", tolerance=0)} AS overall_z,
           {_z_score("data_value", "(PARTITION BY indicator, response)", 0)} AS indicator_z
    FROM ({PUBLISHED_FACTS})"""

STRATUM_GAPS_BY_INDICATOR = f"""
    WITH strata AS (
        SELECT indicator, response, strat_category1, strat_value1,
               count(data_value) AS value_count, avg(data_value) AS mean_value
        FROM ({FACTS}) GROUP BY ALL)
    SELECT strata.*, strata.mean_value - baseline.mean_value AS gap
    FROM strata LEFT JOIN (SELECT * FROM strata WHERE {ANY_DISABILITY}) baseline
      ON strata.indicator IS NOT DISTINCT FROM baseline.indicator
     AND strata.response IS NOT DISTINCT FROM baseline.response"""


def _count_cast_outcomes(column: str, is_integer: bool) -> str:
    outcomes = ("missing", "unreadable", "out_of_range", "truncated", "intact")
    counts_sql = ", ".join(
        f"count(*) FILTER (outcome = '{name}') AS {name}" for name in outcomes
    )
    return f"""
        SELECT '{column}' AS column_name, {counts_sql} FROM (
            SELECT {parse_number(column)} AS value, CASE
                WHEN coalesce({column}, '') = '' THEN 'missing'
                WHEN value IS NULL THEN 'unreadable'
                WHEN {is_integer} AND trunc(value) NOT BETWEEN -2147483648 AND 2147483647
                    THEN 'out_of_range'
                WHEN {is_integer} AND trunc(value) <> value THEN 'truncated'
                ELSE 'intact' END AS outcome
            FROM disability_raw)"""


CAST_LOSSES = f"""
    {_count_cast_outcomes("year", True)} UNION ALL {_count_cast_outcomes("data_value", False)}
    UNION ALL {_count_cast_outcomes("number", False)} UNION ALL {_count_cast_outcomes("weightednumber", True)}"""

EDUCATION_FETCH_LOG = f"""
    WITH replies AS ({EDUCATION_RESPONSES}), items AS ({EDUCATION_ITEMS}), accepted AS ({EDUCATION})
    SELECT CAST(asked AS INTEGER) AS year,
           (SELECT count(*) FROM replies r WHERE r.year = asked) AS requests,
           (SELECT count(*) FROM replies r WHERE r.year = asked AND reason IS NULL) AS usable,
           (SELECT count(*) FROM accepted a WHERE a.year = asked) AS accepted_rows,
           (SELECT count(reason) FROM items i WHERE i.year = asked) AS rejected_rows,
           (SELECT count(*) FROM accepted a
            WHERE a.year = asked AND percent_bachelors_or_higher IS NULL) AS null_percents,
           (SELECT count(DISTINCT state) FROM accepted a WHERE a.year = asked) AS places
    FROM range(2015, 2023) years(asked)"""

STATE_NAME_CHECK = f"""
    SELECT state_name, count(*) FILTER (source = 'facts') AS fact_rows,
           count(*) FILTER (source = 'education') AS education_rows,
           count(*) FILTER (source = 'health') AS health_rows, bool_or(source = 'list') AS listed,
           count(*) OVER (PARTITION BY lower(trim(state_name, ' '))) AS spellings
    FROM (
        SELECT state_name, 'facts' AS source FROM ({FACTS})
        UNION ALL SELECT state, 'education' FROM ({EDUCATION})
        UNION ALL SELECT state, 'health' FROM ({HEALTH_CELLS})
        UNION ALL SELECT state_name, 'list' FROM state_list)
    WHERE state_name IS NOT NULL GROUP BY state_name"""

_HEADER_FIELDS = f"""
    SELECT file_id, status, CAST(generate_subscripts(names, 1) AS INTEGER) AS column_no,
           unnest(raw_names) AS raw_name, unnest(names) AS clean_name
    FROM ({DELIVERED_FILES})"""

CLEAN_HEADER_NAMES = f"""
    SELECT * EXCLUDE (status), count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS collides
    FROM ({_HEADER_FIELDS})"""

INFERRED_COLUMN_TYPES = f"""
    SELECT file_id, column_no, clean_name, count(field) AS filled,
           CASE WHEN count(field) = 0 THEN 'string'
                WHEN bool_and(is_whole AND try_cast(field AS INTEGER) IS NOT NULL) THEN 'int'
                WHEN bool_and(is_whole AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and({parse_number("field")} IS NOT NULL) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM ({_HEADER_FIELDS})
    LEFT JOIN (
        SELECT *, regexp_full_match(field, '[+-]?[0-9]+') AS is_whole
        FROM (
            SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
            FROM ({DELIVERED_RECORDS}))
        WHERE field <> ''
    ) USING (file_id, column_no)
    WHERE status = 'ok' GROUP BY file_id, column_no, clean_name"""
