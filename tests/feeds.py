"""Small test feeds. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NO_DOCTOR = "Adults Reporting Not Having a Personal Doctor"

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")

DISABILITY_FIELDS = (
    """year locationabbr locationdesc category indicator response data_value_type
    data_value number weightednumber stratificationcategory1 stratification1
    stratificationcategory2 stratification2""".split()
)
_HEALTH_KEYS = {"year": _INT, "metric": _TEXT, "demographic": _TEXT}

SCHEMAS = {
    "disability_raw": {
        "row_id": _LONG,
        **dict.fromkeys(DISABILITY_FIELDS, _TEXT),
        "published_at": _TIME,
    },
    "income_raw": {
        "year": _INT,
        "stratification": _TEXT,
        "characteristic": _TEXT,
        "population_thousands": _INT,
        "median_income": _DOUBLE,
        "margin_of_error": _DOUBLE,
    },
    "health_wide": {
        **_HEALTH_KEYS,
        "north_vale": _DOUBLE,
        "alder": _DOUBLE,
        "far_isles": _TEXT,
        "flatland": _DOUBLE,
        "nowhere": _DOUBLE,
    },
    "health_local": {**_HEALTH_KEYS, "state": _TEXT, "value": _DOUBLE},
    "education_payloads": {
        "fetch_id": _LONG,
        "year": _INT,
        "fetched_at": _TIME,
        "http_status": _INT,
        "body": _TEXT,
    },
    "education_docs": {"doc_id": _LONG, "collection_name": _TEXT, "doc": _TEXT},
    "landed_files": {
        "file_id": _LONG,
        "dataset": _TEXT,
        "file_name": _TEXT,
        "landed_at": _TIME,
        "content": _TEXT,
    },
    "state_list": {
        "state": _TEXT,
        "state_name": _TEXT,
        "state_code": _TEXT,
        "kind": _TEXT,
    },
}

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        " 45.2 ",
        "\t7\r\n",
        "4.5e1",
        "+3",
        "-1",
        ".5",
        "5.",
        "-0.9",
        "-0",
        "12.7",
    ),
    *(
        "1,200",
        "12%",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "*",
        "1_0",
        ".",
        "e5",
        "\x017",
    ),
    *("\N{FULLWIDTH DIGIT FIVE}", "\N{NO-BREAK SPACE}5", "2018-2019", "2019.0"),
    *(
        "1.2.3",
        "1e5e5",
        "1 2",
        "1x1p3",
        "1f1",
        "7\x01",
        "1\N{FULLWIDTH DIGIT FIVE}1",
        "1e+1",
    ),
]
BOUNDARY_INTEGERS = [
    "2147483647.9",
    "2147483648",
    "-2147483648.9",
    "-2147483649",
    "3000000000",
]
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "#note",
    ),
    'nul\0"quote',
    *(
        "two\nlines",
        "two\r\nlines",
        "cr\ronly",
        "\n",
        "null",
        "Île",
        "île",
        "😀",
        "long " * 9000,
    ),
]
PLACES = [
    ("NV", "North Vale"),
    ("AL", "Alder"),
    ("FI", "Far Isles"),
    ("FL", "Flatland"),
    ("OB", "O'Brien, St. `Anne`"),
    ("IS", "Île Sud"),
]


def utc_datetime(year, month=1, day=1, hour=0):
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def write_feed(path, feed, rows):
    """Write tuples or dicts as one Parquet file with the schema of ``feed``."""
    schema = pa.schema(SCHEMAS[feed])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_feeds(folder, **rows):
    """Write all feeds to ``folder``. Omitted feeds are written with no rows."""
    for feed in SCHEMAS:
        write_feed(f"{folder}/{feed}.parquet", feed, rows.get(feed, []))
    return str(folder)


def write_csv_feed(folder, data_dir, feed):
    """Write a feed as a CSV file in ``folder`` and return its path."""
    table = pq.read_table(f"{data_dir}/{feed}.parquet")
    path = f"{folder}/{feed}.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL)
        writer.writerow(table.column_names)
        writer.writerows(row.values() for row in table.to_pylist())
    return path


def write_csv_sources(folder, data_dir):
    """Write three feeds as CSV files in ``folder`` and return the paths of all four sources."""
    feeds = {
        "disability": "disability_raw",
        "income": "income_raw",
        "health": "health_wide",
    }
    paths = {
        source: write_csv_feed(folder, data_dir, feed) for source, feed in feeds.items()
    }
    return {**paths, "education": f"{data_dir}/education_payloads.parquet"}


def make_disability_row(**overrides):
    """Build a raw disability row that counts towards prevalence, then apply ``overrides``."""
    return {
        "row_id": 1,
        "year": "2019",
        "locationabbr": "NV",
        "locationdesc": "North Vale",
        "category": "Habits",
        "indicator": "Walks daily",
        "response": "Yes",
        "data_value": "40",
        "weightednumber": "1000",
        "stratificationcategory1": "Disability Status",
        "stratification1": "Any Disability",
        "published_at": utc_datetime(2021),
        **overrides,
    }


def make_response_body(*rows):
    return json.dumps([["NAME", "PERCENT", "state"], *rows])


def _edge_case_disability_rows(rng):
    rows = [
        make_disability_row(
            year=str(year),
            locationabbr=code,
            locationdesc=name,
            indicator=indicator,
            data_value=f"{rng.uniform(20, 60):.1f}",
            stratification1=stratum,
            published_at=utc_datetime(year + 1) + timedelta(hours=rng.randrange(20000)),
        )
        for year in range(2017, 2024)
        for code, name in PLACES
        for indicator in ("Walks daily", "Walks daily", "Sleeps well")
        for stratum in ("Any Disability", "No Disability")
        if (code, year, stratum) != ("AL", 2019, "Any Disability")
    ]
    for text in EDGE_CASE_NUMBERS:
        rows += [
            make_disability_row(data_value=text),
            make_disability_row(year=text, number=text, weightednumber=text),
        ]
    rows += [make_disability_row(weightednumber=text) for text in BOUNDARY_INTEGERS]
    for text in EDGE_CASE_STRINGS:
        rows.append(
            make_disability_row(
                category=text, indicator=text, response=text, stratification2=text
            )
        )
        rows.append(
            make_disability_row(locationdesc=text, stratificationcategory1=text)
        )
    rows += [
        make_disability_row(locationabbr=None, data_value="33"),
        make_disability_row(locationabbr="NV2", stratification1="any disability"),
        make_disability_row(locationdesc=" north vale"),
        make_disability_row(year="2015", locationdesc=None),
        make_disability_row(year="2020", locationabbr="H", data_value="2.67"),
        make_disability_row(year="2020", locationabbr="H", data_value="2.68"),
        make_disability_row(year="2020", published_at=utc_datetime(2023, 7)),
        make_disability_row(year="2020", published_at=utc_datetime(2023, 6, 30, 23)),
        make_disability_row(
            response="Revised",
            data_value="10",
            published_at=utc_datetime(2021, 12, 31, 23),
        ),
        make_disability_row(
            response="Revised", data_value="*", published_at=utc_datetime(2022)
        ),
        make_disability_row(
            response="Revised", data_value=None, published_at=utc_datetime(2023)
        ),
        make_disability_row(published_at=utc_datetime(1969, 12, 31, 23)),
    ]
    rows = [{**row, "row_id": row_id} for row_id, row in enumerate(rows, start=-3)]
    rows += rows[::7] + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _edge_case_income_rows(rng):
    rows = [
        (year, "Region", region, rng.randrange(1, 900), rng.uniform(4e4, 7e4), 50.0)
        for year in (2015, 2018, 2019, 2020, 2021, 2023)
        for region in ("Coast", "Plains")
    ]
    return [
        *rows,
        rows[2],
        (2017, "Region", "Coast", 0, NAN, INFINITY),
        (2019, "Region", "", -5, 1.0, None),
        (2019, "Region", None, 2**31 - 1, 5e4, NAN),
        (2019, "Region", 'a "b",\nc ', 2**31 - 1, -INFINITY, 1e-7),
        (2022, "region", "Coast", 5, 9e4, 1.0),
        (2022, "Region ", "Coast", 5, 9e4, 1.0),
        (None, "Region", "Coast", None, 9e4, 1.0),
        (None,) * 6,
    ]


def _edge_case_health_rows(rng):
    def random_percent():
        return round(rng.uniform(5, 35), 1)

    metrics = [
        NO_DOCTOR,
        f"{NO_DOCTOR} by Sex",
        f"{NO_DOCTOR} by Race/Ethnicity",
        "Smokers",
    ]
    keys = [(year, metric, "All") for year in range(2016, 2024) for metric in metrics]
    keys += [(None, NO_DOCTOR, ""), (2019, None, None), (2019, "", " ")]
    keys.append((2019, NO_DOCTOR.lower(), "x"))
    wide_rows = [
        (*key, random_percent(), random_percent(), str(random_percent()), 20.0, None)
        for key in keys
    ]
    wide_rows += [
        wide_rows[0],
        (2019, NO_DOCTOR, "Men", NAN, INFINITY, "N/A", 20.000000001, None),
        (2019, "Rare", "Men", None, 1e12, " 7 ", None, 3.0),
        (None,) * 8,
    ]
    local_rows = [
        (*key, name, random_percent()) for key in keys for _, name in PLACES[-2:]
    ]
    local_rows += [
        (2019, NO_DOCTOR, "All", name, 9.0) for name in (None, "", "Alder", "île sud")
    ]
    local_rows += [
        (2019, NO_DOCTOR, "All", "Gone", NAN),
        (None, "Unmatched", None, None, 1.0),
    ]
    return wide_rows, local_rows


def _edge_case_payloads(rng):
    def random_body():
        return make_response_body(
            *([name, f"{rng.uniform(10, 50):.1f}", code] for code, name in PLACES)
        )

    years = (2014, 2017, 2018, 2019, 2020, 2020, 2021, 2022, 2023)
    responses = [(year, 200, random_body()) for year in years]
    valid_body = make_response_body(["Alder", "99", "02"])
    malformed_bodies = [
        None,
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        '[["h"],null]',
        '[["h"],"x"]',
        "<html>",
    ]
    malformed_bodies += [
        valid_body[:-1],
        valid_body + "]",
        valid_body + " oops",
        f"{valid_body},{valid_body}",
        valid_body.replace('"', "'"),
    ]
    responses += [
        (2019, 200, body)
        for body in [
            *malformed_bodies,
            "[]",
            "[[]]",
            make_response_body(),
            f" {make_response_body()}\n",
        ]
    ]
    responses += [(2019, status, valid_body) for status in (None, 503)]
    responses += [
        responses[3],
        (
            2016,
            200,
            make_response_body(
                *(["Numbers", text, "07"] for text in EDGE_CASE_NUMBERS)
            ),
        ),
        (
            2016,
            200,
            make_response_body(*([text, "1", text] for text in EDGE_CASE_STRINGS)),
        ),
        (
            2021,
            200,
            make_response_body(
                [], ["Alder", "x"], ["Alder", "", None, "extra"], ["ALDER", 12.5, 7]
            ),
        ),
    ]
    return [
        (fetch_id, year, utc_datetime(2024, hour=rng.randrange(3)), status, body)
        for fetch_id, (year, status, body) in enumerate(responses)
    ]


def _edge_case_documents():
    def make_doc(**overrides):
        return json.dumps(
            {"_id": {"$oid": "a1"}, "year": 2016, "state": "Alder", **overrides}
        )

    percent_field = "percent_bachelors_or_higher"
    texts = [
        *(
            "",
            "null",
            "5",
            "[]",
            f"[{make_doc()}]",
            make_doc()[:-1],
            make_doc() + "}",
            "{'a': 1}",
        ),
        *(
            make_doc(_id=value)
            for value in (None, "plain", 5, {"$oid": 5}, {}, '{"$oid": "x"}')
        ),
        *(
            make_doc(**{percent_field: value})
            for value in ("pending", " 7.5 ", True, [1], 1e-7, 23)
        ),
        *(
            make_doc(year=value)
            for value in ("2015", 2014.9, 3e9, None, {"year": 2016})
        ),
        make_doc(state=None),
        make_doc(year=2018, state_code="02", notes={"state": "Nested"}),
        make_doc(state="a,b", state_code="a,b", **{percent_field: 1}),
        make_doc(year=2021, state="ALDER", state_code=7, **{percent_field: None}),
        json.dumps({"Year": 2016, "STATE": "Alder"}, indent=2),
        "{}",
    ]
    rows = [("education_data", text) for text in texts]
    collection_names = [
        "education_staging",
        "Education_Data",
        "",
        "a/../b c+%41",
        "Île",
        "x'; DROP TABLE y; --",
    ]
    rows += [
        (name, make_doc(_id=name))
        for name in [*collection_names, "__HIVE_DEFAULT_PARTITION__"] * 2
    ]
    rows.append(("only_broken", "{"))
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def _edge_case_files():
    income_header = "Year,Stratification ,Median Income.,Population_Thousands"
    health_header = 'Metric,"St. Anne, ""North""", YEAR ,Demographic,Ka`i,ÎLE'
    files = [
        *(
            ("income", text)
            for text in (None, "", "\n\r\n", BYTE_ORDER_MARK, "\r", ",", "a,")
        ),
        *(
            ("income", text)
            for text in (income_header, 'a,"b\n1,2', "No.,no\n1,2", "<html>\n<p>")
        ),
        (
            "income",
            f'{BYTE_ORDER_MARK}\r\n\n{income_header}\r\n2019,"a ""b"", c","41,960",12.7\r\n\r\n,"",,',
        ),
        (
            "income",
            f'{income_header}\n{income_header}\n1,2,3\n1,2,3,4,5\n1,a"b,3,4\n1,"a"b,3,4\n1,"a,3,4\n1,2,3,4\r',
        ),
        (
            "income",
            "i,l,d,e,s,p\n-2147483648,2147483648,9223372036854775808,,1, 1\n+7,1,1,,N/A,2",
        ),
        ("income", 'Year,Characteristic\n2019,"' + 'long, "" ' * 20000 + '"'),
        ("Income", f"{income_header}\n2019,Region,1,1"),
        (
            "disability",
            'Data_Value,Extra,LocationDesc,Year\n4.5,x," A,b ",2019\n,x,B,1\n"",x,B,1\n*,,,z',
        ),
        ("disability", "Year,LocationDesc\n2019,No values"),
        ("health", f'{health_header}\nSmokers,1.5,2019,All,N/A,\n,"2",x,"",3,4\nshort'),
        ("health", "Year,Metric,Alder\n2019,Smokers,1"),
        ("health", "Year,Metric,Demographic\n2019,Smokers,All"),
        ("health", None),
    ]
    return [
        (
            file_id,
            dataset,
            f"../file {file_id % 9}.csv",
            utc_datetime(2024, hour=file_id % 2),
            content,
        )
        for file_id, (dataset, content) in enumerate(files)
    ] + [(99, "health", "never.csv", utc_datetime(2024), None)]


def make_edge_case_rows():
    """Build rows for every feed: enough valid rows for model training, plus many edge cases."""
    rng = random.Random(7)
    wide_rows, local_rows = _edge_case_health_rows(rng)
    kinds = ["state", "state", "territory", "state"]
    return {
        "disability_raw": _edge_case_disability_rows(rng),
        "income_raw": _edge_case_income_rows(rng),
        "health_wide": wide_rows,
        "health_local": local_rows,
        "education_payloads": _edge_case_payloads(rng),
        "education_docs": _edge_case_documents(),
        "landed_files": _edge_case_files(),
        "state_list": [
            (code, name, "01", kind) for (code, name), kind in zip(PLACES, kinds)
        ],
    }
