"""DuckDB reference queries for validating the results of loads and updates."""

from __future__ import annotations

from placewise.plans.sql import ANALYSIS_MART, NO_DOCTOR_RATES
from placewise.sources.sql import (
    DELIVERED_FILES,
    DELIVERED_LINES,
    DELIVERED_RECORDS,
    DOCUMENTS,
    EDUCATION,
    EDUCATION_ITEMS,
    EDUCATION_RESPONSES,
    FACTS,
    HEALTH_CELLS,
    HEALTH_WIDE,
    INCOME,
    MEAN_PREVALENCE,
    PUBLISHED_FACTS,
    TYPED_FACT_COLUMNS,
    parse_integer,
    parse_number,
)

STORED_FACTS = FACTS

EDUCATION_REJECTS = f"""
    SELECT fetch_id, 0 AS item_no, year, reason FROM ({EDUCATION_RESPONSES}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT fetch_id, item_no, year, reason FROM ({EDUCATION_ITEMS}) WHERE reason IS NOT NULL"""

COPIED_DOCUMENTS = f"""
    SELECT * EXCLUDE (collection_name) FROM ({DOCUMENTS})
    WHERE collection_name = 'education_data'"""

DELIVERY_ACTIONS = """
    SELECT file_id, file_name, action,
           CASE WHEN action = 'stored' THEN strlen(content) END AS stored_bytes
    FROM (
        SELECT *, CASE
            WHEN count(content) OVER (
                PARTITION BY file_name ORDER BY landed_at, file_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN 'skipped'
            WHEN content IS NULL THEN 'failed' ELSE 'stored' END AS action
        FROM landed_files)"""

FILE_AUDIT = f"""
    SELECT file_id, status, CAST(if(status = 'ok', len(names), NULL) AS INTEGER) AS column_count,
           if(status = 'ok', count(*) FILTER (len(fields) = len(names)) - 1, NULL) AS records,
           count(*) - 1 - records AS malformed
    FROM ({DELIVERED_FILES}) LEFT JOIN ({DELIVERED_LINES}) USING (file_id)
    GROUP BY file_id, status, names"""


def _delivered_records_sql(dataset: str, column_names: str) -> str:
    select_list = ", ".join(
        f"fields[list_position(names, '{name}')] AS {name}"
        for name in column_names.split()
    )
    return f"SELECT *, {select_list} FROM ({DELIVERED_RECORDS}) WHERE dataset = '{dataset}'"


_DISABILITY_HEADER = """year locationabbr locationdesc category indicator response data_value_type
    data_value number weightednumber stratificationcategory1 stratification1
    stratificationcategory2 stratification2"""
_INCOME_HEADER = "year stratification characteristic population_thousands median_income"

DELIVERED_FACTS = f"""
    SELECT file_id, line_no, {TYPED_FACT_COLUMNS}
    FROM ({_delivered_records_sql("disability", _DISABILITY_HEADER)}) records WHERE records.data_value <> ''"""

DELIVERED_INCOME = f"""
    SELECT file_id, line_no, {parse_integer("year")} AS year,
           nullif(stratification, '') AS stratification,
           nullif(characteristic, '') AS characteristic,
           {parse_integer("population_thousands")} AS population_thousands,
           {parse_number("median_income")} AS median_income
    FROM ({_delivered_records_sql("income", _INCOME_HEADER)})"""

DELIVERED_HEALTH_CELLS = f"""
    SELECT file_id, line_no, {parse_integer("year")} AS year, nullif(metric, '') AS metric,
           nullif(demographic, '') AS demographic, state, {parse_number("cell")} AS value
    FROM (
        SELECT *, unnest(names) AS name, unnest(raw_names) AS state, unnest(fields) AS cell
        FROM ({_delivered_records_sql("health", "year metric demographic")})
        WHERE list_has_all(names, ['year', 'metric', 'demographic']))
    WHERE name NOT IN ('year', 'metric', 'demographic')"""

LOADED_DELIVERY_SIZES = f"""
    WITH landed AS (SELECT file_id FROM ({DELIVERY_ACTIONS}) WHERE action = 'stored')
    SELECT 'tables' AS store, 'delivered_facts' AS name, count(*) AS row_count
    FROM ({DELIVERED_FACTS}) JOIN landed USING (file_id)
    UNION ALL SELECT 'tables', 'delivered_income', count(*)
    FROM ({DELIVERED_INCOME}) JOIN landed USING (file_id)
    UNION ALL SELECT 'tables', 'delivered_health', count(*)
    FROM ({DELIVERED_HEALTH_CELLS}) JOIN landed USING (file_id)
    UNION ALL SELECT 'quarantine', 'malformed_lines', CAST(coalesce(sum(malformed), 0) AS BIGINT)
    FROM ({FILE_AUDIT}) JOIN landed USING (file_id)"""

LOOKUP_TABLES = f"""
    WITH facts AS ({FACTS})
    SELECT 'categories' AS table_name, category AS name, NULL AS strat_value FROM facts
    UNION SELECT 'indicators', indicator, NULL FROM facts
    UNION SELECT 'stratifications', strat_category1, strat_value1 FROM facts"""

CATEGORY_SUMMARY = f"""
    SELECT category AS category_name, count(*) AS fact_rows,
           count(DISTINCT indicator) AS indicator_count, count(DISTINCT year) AS year_count,
           min(data_value) AS min_value, max(data_value) AS max_value
    FROM ({FACTS}) GROUP BY category"""


def _table_profile_sql(table_name: str, source_sql: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, column_name,
               CASE facts.kind WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                    ELSE 'string' END AS column_type,
               facts.size AS row_count, facts.size - facts.filled AS null_count
        FROM (
            SELECT {{'kind': typeof(first(COLUMNS(*))), 'size': count(*),
                     'filled': count(COLUMNS(*))}}
            FROM ({source_sql})
        ) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))"""


_EDUCATION_TABLE = f"""
    SELECT 'any' AS _id, * EXCLUDE (fetch_id, fetched_at, item_no) FROM ({EDUCATION})"""

TABLE_PROFILES = f"""
    {_table_profile_sql("disability_stats", FACTS)} UNION ALL {_table_profile_sql("income_data", INCOME)}
    UNION ALL {_table_profile_sql("health_data", HEALTH_WIDE)}
    UNION ALL {_table_profile_sql("education_data", _EDUCATION_TABLE)}"""

TABLE_LIFECYCLE = f"""
    WITH stored AS (
        SELECT table_name FROM ({LOOKUP_TABLES}) UNION ALL SELECT 'disability_stats' FROM ({FACTS}))
    SELECT *, (SELECT count(*) FROM stored WHERE table_name IN split(tables_left, ',')) AS rows_left
    FROM (VALUES
        (1, 'written', 'categories,disability_stats,indicators,stratifications'),
        (2, 'skipped', 'categories,disability_stats,indicators,stratifications'),
        (3, 'dropped', 'categories,disability_stats,stratifications'),
        (4, 'missing', 'categories,disability_stats,stratifications'),
        (5, 'dropped', ''),
        (6, 'empty', '')) steps(step_no, outcome, tables_left)"""

COLLECTION_SIZES_AFTER_APPEND = f"""
    SELECT collection_name, count(doc_id) AS docs_before, count(*) AS docs_after
    FROM (
        SELECT collection_name, doc_id FROM ({DOCUMENTS})
        UNION ALL SELECT 'education_data', NULL FROM ({EDUCATION}))
    GROUP BY collection_name"""

COLLECTION_LIFECYCLE = f"""
    WITH loaded AS (
        SELECT collection_name, count(*) AS doc_count, min(doc_id) AS first_doc_id,
               first(_id ORDER BY doc_id) AS first_id
        FROM ({DOCUMENTS}) GROUP BY collection_name)
    SELECT 'loaded' AS stage, * FROM loaded
    UNION ALL SELECT 'after_drop', * FROM loaded WHERE collection_name <> 'education_staging'"""

YEARS_AFTER_RELOAD = f"""
    SELECT year, count(*) AS fact_rows, {MEAN_PREVALENCE} AS disability_prevalence
    FROM ({PUBLISHED_FACTS})
    WHERE year = 2021 OR published_at < TIMESTAMPTZ '2023-07-01 00:00:00+00' GROUP BY year"""

LATEST_FACT_VERSIONS = f"""
    SELECT * EXCLUDE (published_at) FROM ({PUBLISHED_FACTS})
    QUALIFY row_number() OVER (
        PARTITION BY year, state, state_name, category, indicator, response, data_value_type,
                     strat_category1, strat_value1, strat_category2, strat_value2
        ORDER BY published_at DESC, row_id DESC) = 1"""

LATEST_EDUCATION = f"""
    SELECT year, state, fetch_id, state_code, percent_bachelors_or_higher,
           count(*) OVER (PARTITION BY year, state) AS versions
    FROM ({EDUCATION}) WHERE state IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, state ORDER BY fetched_at DESC, fetch_id DESC, item_no DESC) = 1"""

MERGED_EDUCATION = f"""
    SELECT year, state,
           if(fetch_id IS NULL, stored.state_code, fetched.state_code) AS state_code,
           if(fetch_id IS NULL, stored.percent_bachelors_or_higher,
              fetched.percent_bachelors_or_higher) AS percent_bachelors_or_higher,
           CASE WHEN doc_id IS NULL THEN 'inserted'
                WHEN fetch_id IS NULL THEN 'kept'
                WHEN stored.state_code IS DISTINCT FROM fetched.state_code THEN 'updated'
                WHEN stored.percent_bachelors_or_higher
                    IS DISTINCT FROM fetched.percent_bachelors_or_higher THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (
        SELECT * FROM ({COPIED_DOCUMENTS}) WHERE year IS NOT NULL AND state IS NOT NULL
        QUALIFY doc_id = max(doc_id) OVER (PARTITION BY year, state)
    ) stored FULL JOIN ({LATEST_EDUCATION}) fetched USING (year, state)"""

LONG_HEALTH_SUMMARY = f"""
    SELECT year, state, cell_rows, filled_rows, no_doctor_rate
    FROM (
        SELECT year, state, count(*) AS cell_rows, count(value) AS filled_rows
        FROM ({HEALTH_CELLS}) GROUP BY year, state)
    LEFT JOIN ({NO_DOCTOR_RATES}) USING (year, state)"""

_MART_LOAD_CUTOFF = "epoch(TIMESTAMP '2024-10-01')"

UPDATED_MART = f"""
    WITH starting AS (
        WITH disability_raw AS (
            FROM main.disability_raw WHERE epoch(published_at) < {_MART_LOAD_CUTOFF}
        ), education_payloads AS (
            FROM main.education_payloads WHERE epoch(fetched_at) < {_MART_LOAD_CUTOFF}
        )
        SELECT DISTINCT year, state_name, true AS was_there FROM ({ANALYSIS_MART})
    ), later AS (
        SELECT year, state_name, true AS has_news
        FROM ({PUBLISHED_FACTS}) WHERE epoch(published_at) >= {_MART_LOAD_CUTOFF}
        UNION
        SELECT year, state, true FROM ({EDUCATION}) WHERE epoch(fetched_at) >= {_MART_LOAD_CUTOFF}
    )
    SELECT * EXCLUDE (was_there, has_news),
           CASE WHEN was_there IS NULL THEN 'inserted'
                WHEN has_news THEN 'refreshed' ELSE 'kept' END AS action
    FROM ({ANALYSIS_MART})
    LEFT JOIN starting USING (year, state_name)
    LEFT JOIN later USING (year, state_name)"""
