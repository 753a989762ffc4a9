"""DuckDB reference queries that derive the typed sources from raw feeds to validate Spark results.

These queries, and those built on them in the other ``sql`` modules, compute each result as
directly as possible and share no code with the Spark implementation. No job runs them.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def parse_number(expr: str) -> str:
    """Return SQL that parses a string expression as a finite decimal number."""
    pattern = rf"{_WHITESPACE_PATTERN}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WHITESPACE_PATTERN}*"
    value = f"try_cast({expr} AS DOUBLE)"
    is_decimal = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def parse_integer(expr: str) -> str:
    """Return SQL that parses a number and truncates it to a 32-bit integer, or null on overflow."""
    return f"try_cast(trunc({parse_number(expr)}) AS INTEGER)"


TYPED_FACT_COLUMNS = f"""
    {parse_integer("year")} AS year,
    nullif(locationabbr, '') AS state, nullif(locationdesc, '') AS state_name,
    nullif(category, '') AS category, nullif(indicator, '') AS indicator,
    nullif(response, '') AS response, nullif(data_value_type, '') AS data_value_type,
    {parse_number("data_value")} AS data_value,
    {parse_number("number")} AS number,
    {parse_integer("weightednumber")} AS weightednumber,
    nullif(stratificationcategory1, '') AS strat_category1,
    nullif(stratification1, '') AS strat_value1,
    nullif(stratificationcategory2, '') AS strat_category2,
    nullif(stratification2, '') AS strat_value2"""

PUBLISHED_FACTS = f"""
    SELECT row_id, published_at, {TYPED_FACT_COLUMNS}
    FROM disability_raw WHERE disability_raw.data_value <> ''"""

FACTS = f"SELECT * EXCLUDE (row_id, published_at) FROM ({PUBLISHED_FACTS})"

ANY_DISABILITY = (
    "strat_category1 = 'Disability Status' AND strat_value1 = 'Any Disability'"
)
MEAN_PREVALENCE = f"avg(data_value) FILTER ({ANY_DISABILITY})"

INCOME = """
    SELECT year, nullif(stratification, '') AS stratification,
           nullif(characteristic, '') AS characteristic, population_thousands,
           CASE WHEN isfinite(median_income) THEN median_income END AS median_income,
           CASE WHEN isfinite(margin_of_error) THEN margin_of_error END AS margin_of_error
    FROM income_raw"""

_PLACE_COLUMNS = "COLUMNS(* EXCLUDE (year, metric, demographic))"

HEALTH_WIDE = f"""
    SELECT year, nullif(metric, '') AS metric, nullif(demographic, '') AS demographic,
           {parse_number(f"CAST({_PLACE_COLUMNS} AS VARCHAR)")}
    FROM health_wide"""

HEALTH_LONG = f"""
    SELECT year, metric, demographic,
           array_to_string([upper(word[1]) || word[2:] FOR word IN split(place, '_')], ' ')
               AS state,
           value
    FROM ({HEALTH_WIDE}) UNPIVOT INCLUDE NULLS (value FOR place IN ({_PLACE_COLUMNS}))"""

HEALTH_CELLS = f"""
    {HEALTH_LONG}
    UNION ALL
    SELECT year, metric, demographic, state, CASE WHEN isfinite(value) THEN value END
    FROM health_local"""

EDUCATION_RESPONSES = """
    SELECT *, CASE
        WHEN year NOT BETWEEN 2015 AND 2022 THEN 'year_not_requested'
        WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
        WHEN json_type(parsed) IS DISTINCT FROM 'ARRAY'
          OR len([kind FOR kind IN json_type(parsed, '$[*]') IF kind <> 'ARRAY']) > 0
        THEN 'bad_body' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM education_payloads)"""

EDUCATION_ITEMS = f"""
    SELECT fetch_id, fetched_at, CAST(position - 1 AS INTEGER) AS item_no, year,
           item[1] AS state, item[3] AS state_code,
           {parse_number("item[2]")} AS percent_bachelors_or_higher,
           CASE WHEN len(item) < 3 THEN 'short_row'
                WHEN item[2] <> '' AND {parse_number("item[2]")} IS NULL THEN 'bad_number' END AS reason
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM (
            SELECT fetch_id, fetched_at, year, from_json(parsed, '[["VARCHAR"]]') AS items
            FROM ({EDUCATION_RESPONSES}) WHERE reason IS NULL))
    WHERE position > 1"""

EDUCATION = f"SELECT * EXCLUDE (reason) FROM ({EDUCATION_ITEMS}) WHERE reason IS NULL"

DOCUMENTS = f"""
    SELECT collection_name, doc_id,
           CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN doc ->> '$._id'
                WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"'
           END AS _id,
           {parse_integer("(doc ->> 'year')")} AS year,
           doc ->> 'state' AS state, doc ->> 'state_code' AS state_code,
           {parse_number("(doc ->> 'percent_bachelors_or_higher')")} AS percent_bachelors_or_higher
    FROM (SELECT * REPLACE (CASE WHEN json_valid(doc) THEN doc END AS doc) FROM education_docs)
    WHERE json_type(doc) = 'OBJECT'"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

DELIVERED_LINES = rf"""
    SELECT file_id, CAST(line_no AS INTEGER) AS line_no,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
               CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_id, regexp_split_to_array(
                regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
            FROM landed_files))
    WHERE line <> ''"""

DELIVERED_FILES = f"""
    SELECT file_id, dataset, fields AS raw_names,
           [replace(replace(lower(regexp_replace(name, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')),
                    ' ', '_'), '.', '') FOR name IN fields] AS names,
           CASE WHEN line_no IS NULL THEN 'empty'
                WHEN fields IS NULL OR list_unique(names) < len(names) THEN 'bad_header'
                ELSE 'ok' END AS status
    FROM landed_files
    LEFT JOIN (SELECT * FROM ({DELIVERED_LINES}) WHERE is_header) USING (file_id)"""

DELIVERED_RECORDS = f"""
    SELECT * FROM ({DELIVERED_FILES}) JOIN ({DELIVERED_LINES}) USING (file_id)
    WHERE status = 'ok' AND NOT is_header AND len(fields) = len(names)"""
