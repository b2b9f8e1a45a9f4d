"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import hashlib
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import row_by_row
from tests.workbooks import build_xlsx_from_rows
from yearbook.sources.tables import SCHEMAS, table_path

JANUARY_TIMESTAMP = datetime(2026, 1, 10)

YEAR_CELLS = [
    *(
        "2021",
        "2022",
        "2023",
        "2019",
        " 2024\xa0",
        "+2021",
        "2020/2021",
        "2020-2021",
        "Year 2021",
        "FY-2021",
    ),
    *(
        "2021.0",
        "0",
        "-0",
        "-",
        "",
        None,
        "99999999999",
        "9" * 20,
        "-2147483648",
        "2147483648",
        "٢٠٢١",
        "--5",
    ),
]
VALUE_CELLS = [
    *(
        "25",
        "25.0",
        "1,500",
        "1500.0",
        "1,234.5",
        "1.234,56",
        "1.234.567",
        "12,5",
        "1 000",
        "Cr. 1,500",
        "45%",
    ),
    *(
        "1e3",
        "1e",
        "1e999",
        "(500)",
        "-7",
        ".5",
        "5.",
        "-0",
        "0",
        "-",
        "n/a",
        "NaN",
        "Infinity",
        "",
        " ",
        None,
    ),
    *(
        "0.00005",
        "-0.00005",
        "1.00005",
        "0.000000123",
        "0.1234567890123456789",
        "12345678.5",
        ", 5",
        "1" + "0" * 23,
    ),
    *("99999999999999.9", "100000000000000", "282879384806159000", "9" * 400),
]
NAME_CELLS = [
    *(
        "Beds",
        "Beds",
        " Beds\t",
        "\ufeffBeds\u3000",
        "beds",
        "Café",
        "Cafe\u0301",
        "CAFE",
        "a|b",
        "null",
    ),
    *("", " \n", None, "🌾" * 255, "x" * 256, "\x85next line"),
]
UNIT_CELLS = ["t", "t", " t ", "m²", "m2", "null", "", None, None, "u" * 64, "u" * 65]
CONTACT_CELLS = [
    "a@b.c",
    "a@b",
    "a b@c.d",
    "a@@b.c",
    "a@b.c\n",
    " a@b.c",
    "@b.c",
    "a@.b",
    "a@b.",
    "a@.b.c",
    " ",
    None,
]

EDGE_CASE_JSON = [
    *(
        None,
        "",
        " ",
        "null",
        " 17 ",
        "17 18",
        "false",
        '" "',
        '"x"',
        '"{}"',
        "[]",
        "[1,[2]]",
        "[1,2]]",
        "{}",
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"x\ty"}',
    ),
    *('{"name":"Cut', "<p>later</p>", "1,2]", '\ufeff{"a":1}'),
]
WIDE_RECORDS = [
    '{"name":" Beds ","unit":"","Satuan":"t","Data 2023":"1,234.5","Data 2020":null}',
    '{"name":"Clinics","unit":null,"Satuan":" t ","Data 2024 (est)":"-","Data 2019":0,"data 2021":9} \n',
    '{"name":"  ","Data 2019":7}',
    '{"name":"First","name":"Last","Data 2023":1,"Data 2024":3,"Data 2023":2,"meta":{"a":1,"a":2}}',
    '{"name":25.0,"unit":true,"Data 2021":true,"Data 2022":[1],"Data 2023":{"v":1},"Data 2024":1e3,"Data 2025":-0.0}',
    '{"name":"Caf\\u00e9","unit":{"x":1},"Satuan":"kg","Data 2021":12345678.5,"Data 2022":1.5e-7,"Data 2023":1e14}',
    '{"name":"Own","__value_from__":"old","Data 2023":"5","Data \\"2024\\" Data 2025":"6"}',
    '{"name":["x"],"Data 2021":1}',
    json.dumps({"name": "x" * 256, "Data 2023": 1}),
    json.dumps(
        {
            "name": "Many years",
            **{f"Data {year}": year for year in range(2140, 2015, -1)},
        }
    ),
]
LONG_RECORDS = [
    '{"indicator":{"name":"Schools"},"period":"2020/2021","obs":[{"v":"1,200"},{"v":2.50}]}',
    '{"indicator.name":"Literal","indicator":{"name":"Nested","unit":" t "},"period":2023.0,"obs":{"0":{"v":3}}}',
    '{"indicator.name":null,"indicator":{"name":"Hidden"},"period":2021}',
    '{"indicator":{"name":"No figures"},"obs":[],"No. counted":5,"meta":{"title":false}}',
    '{"indicator":"{\\"name\\":\\"Text\\"}","No":{" counted":1e2},"meta":[{"title":"x"}]}',
    '{"indicator":{"name":"Far"},"period":"99999999999","obs":[{"v":null}],"__value_from__":"kept"}',
]

HEADER = "name,year,value,unit"
FILES = {
    "a/plain.csv": f"{HEADER}\nBeds,2021,25,t\nBeds,2021,25.0,t\n,2022,1,t\nBeds,2023,{10**14},\n".encode(),
    "b/plain.csv": b"unit;value;year;name\r\n\r\nt;25;2021;Beds\r\nt;1,5;2024;Caf\xe9",
    "a/quoted.CSV": f'\ufeff{HEADER}\n"Say ""hi"",\r\nthere",2023,"1,500","" \n\n x ,2024, 0 ,\xa0\n'.encode(),
    "a/headless.csv": b"Beds\t2023\t7\tt\n\t\t\t\n",
    "a/twice named.csv": f"{HEADER}, name ,\nOld,2023,1,t,New,x\n".encode(),
    "a/bad bytes.csv": f"{HEADER}\n".encode() + b"Caf\xe9,2023,1,t",
    "a/no unit.csv": b"name,value\nBeds,1\n",
    "a/ragged.csv": f"{HEADER}\nBeds,2021,25\n".encode(),
    "a/stray.csv": f'{HEADER}\n5" pipes,2021,25,t\n'.encode(),
    "a/after quote.csv": f'{HEADER}\n"Pipes"x,2021,25,t\n'.encode(),
    "a/unclosed.csv": f'{HEADER}\n"Pipes,2021,25,t\n'.encode(),
    "a/header only.csv": f"{HEADER}\n".encode(),
    "a/empty.csv": b"",
    "a/long.csv": "\n".join(
        [HEADER, *(f"Row {row},{2020 + row % 6},{row},t" for row in range(2_100))]
    ).encode(),
    "a/notes.txt": f"{HEADER}\nBeds,2021,25,t\n".encode(),
    "a/book.XLSX": build_xlsx_from_rows(
        [
            [],
            HEADER.split(","),
            ["Beds", 2023.0, 0],
            [" "],
            [" Wells ", "2024", 1e-7, True, 5],
        ]
    ),
    "a/blank.xlsx": build_xlsx_from_rows([]),
    "a/cut.xlsx": build_xlsx_from_rows([["x"]])[:200],
}
CSV_OPTIONS = {
    "b/plain.csv": {"csv_delimiter": ";", "csv_encoding": "LATIN1"},
    "a/quoted.CSV": {"csv_delimiter": "", "csv_header": True},
    "a/headless.csv": {"csv_delimiter": "\t", "csv_header": False}
    | {"element_field": "0", "year_field": "1", "value_field": "2", "unit_field": "3"},
    "a/book.XLSX": {"csv_header": False},
}


def create_input_df(spark, table_name, rows):
    """Create a DataFrame with an input table's schema. Rows are dicts and may omit columns."""
    return spark.createDataFrame(rows, SCHEMAS[table_name])


def write_tables(output_dir, **rows_by_table):
    """Write all input tables and return the output directory. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    file_rows = _file_rows(rng)
    return write_tables(
        output_dir,
        api_sources=_api_sources(),
        api_records=_api_records(),
        api_responses=_api_responses(),
        file_sources=_file_sources(),
        source_files=[
            {"file_path": path, "modified_at": JANUARY_TIMESTAMP, "file_bytes": content}
            for path, content in (
                FILES | {"a/unlisted.csv": FILES["a/plain.csv"]}
            ).items()
        ],
        file_rows=file_rows,
        stored_facts=_stored_facts(rng, file_rows),
        load_checkpoints=_checkpoints(),
        run_log=_run_log(rng),
        log_patches=_log_patches(rng),
    )


def make_stored_fact(number, **overrides):
    """Build a stored fact row from default values and column overrides."""
    return {
        "hash_key": hashlib.sha256(str(number).encode()).hexdigest(),
        "category": "health",
        "element_name": "Beds",
        "source_type": "csv",
        "ingested_at": datetime(2025, 3, 1),
        "updated_at": datetime(2025, 3, 1),
    } | overrides


def make_page_body(records, total=None):
    return f'{{"success":true,"result":{{"records":[{",".join(records)}],"total":{json.dumps(total)}}}}}'


def _with_sequential_ids(id_column, rows):
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, 1)]


def _api_sources():
    wide = {
        "category": "health",
        "element_field": "name",
        "unit_field": "unit",
        "year_column_regex": r"Data (\d{4})",
    }
    long = {
        "category": "Schooling",
        "element_field": "indicator.name",
        "unit_field": "indicator.unit",
    }
    long |= {"year_field": "period", "value_field": "obs.0.v"}
    patterns = [
        None,
        "",
        r"Data \d{4}",
        r"Data (\d{4}",
        r"(?:Data) \(\d+\)[(]",
        r"^Data (19)?",
        r"(\d\d)(\d\d)$",
    ]
    return _with_sequential_ids(
        "source_id",
        [
            long | {"resource_id": "long", "year_column_regex": "("},
            wide | {"resource_id": "wide"},
            wide | {"resource_id": "wide", "year_field": "period", "value_field": ""},
            wide | {"resource_id": "resumed", "unit_field": None},
            *(
                wide
                | {
                    "resource_id": "wide",
                    "category": "Héalth",
                    "year_column_regex": regex,
                }
                for regex in patterns
            ),
            *(
                wide | {"resource_id": name}
                for name in ("WIDE", "broken", "refused", "past end", "unheard of")
            ),
            wide | {"resource_id": "wide", "element_field": None},
            long | {"resource_id": "long", "element_field": ""},
            long | {"resource_id": "long", "category": "c" * 65},
        ],
    )


def _api_records():
    payloads = {
        "wide": WIDE_RECORDS + EDGE_CASE_JSON,
        "long": LONG_RECORDS + EDGE_CASE_JSON,
        "undefined": LONG_RECORDS,
    }
    payloads |= {"resumed": WIDE_RECORDS, "past end": WIDE_RECORDS[:2]}
    rows = [
        (name, position, text)
        for name, records in payloads.items()
        for position, text in enumerate(records)
    ]
    rows += [
        ("wide", 0, WIDE_RECORDS[0]),
        ("wide", 0, WIDE_RECORDS[0].replace("234", "235")),
        ("long", 90, "{}"),
    ]
    columns = ("resource_id", "row_pos", "record_json")
    records = _with_sequential_ids(
        "record_id",
        [dict(zip(columns, row), fetched_at=JANUARY_TIMESTAMP) for row in rows],
    )
    return records + records[:10:4]


def _api_responses():
    attempts = [
        ("wide", 0, None, None),
        ("wide", 0, 503, make_page_body(LONG_RECORDS)),
        ("wide", 0, 200, make_page_body(WIDE_RECORDS[:5], 10)),
        ("wide", 3, 200, make_page_body(WIDE_RECORDS[3:], 14)),
        ("wide", 1, 200, make_page_body(WIDE_RECORDS[:2], 14)),
        (
            "wide",
            12,
            200,
            make_page_body(['"{}"', "null", "3", "[1]", '"x"', "true"], 14),
        ),
        ("wide", 40, 200, make_page_body([], 14)),
        ("long", 0, 200, make_page_body(LONG_RECORDS, "6")),
        ("resumed", 0, 200, make_page_body(WIDE_RECORDS, 4)),
        ("past end", 0, 200, make_page_body(WIDE_RECORDS[:2], -1)),
        ("undefined", 5, 200, make_page_body(LONG_RECORDS, 6.5)),
        ("refused", 0, 200, '{"success":false,"result":{"records":[]}}'),
        ("broken", 0, 200, make_page_body(WIDE_RECORDS, 30)),
        ("broken", 10, 200, make_page_body(WIDE_RECORDS) + "x"),
        ("broken", 10, 200, make_page_body(WIDE_RECORDS)[:-1]),
        ("broken", 10, 200, '{"success":"true","result":{"records":[]}}'),
        ("broken", 20, 200, '{"success":true,"result":{"records":{}}}'),
        ("broken", 20, 200, '{"success":true,"result":{"records":"[]"}}'),
        ("broken", 20, 200, '{"success":1,"result":{"records":[]}}'),
        ("broken", 20, 200, f"[{make_page_body([])}]"),
    ]
    columns = ("resource_id", "page_offset", "http_status", "body")
    rows = [
        dict(
            zip(columns, attempt),
            page_limit=10,
            attempt=1,
            fetched_at=JANUARY_TIMESTAMP,
        )
        for attempt in attempts
    ]
    return _with_sequential_ids("response_id", rows)


def _file_sources():
    defaults = {
        "category": "health",
        "element_field": "name",
        "year_field": "year",
        "value_field": "value",
    }
    defaults |= {"unit_field": "unit"}
    paths = [*FILES, "a/plain.csv", "a/absent.csv", "A/plain.csv"]
    definitions = [
        defaults | {"file_path": path} | CSV_OPTIONS.get(path, {}) for path in paths
    ]
    variants = [
        {"category": "HEALTH"},
        {"unit_field": None, "year_field": "Year"},
        {"csv_delimiter": ";"},
    ]
    return _with_sequential_ids(
        "source_id", definitions + [definitions[0] | variant for variant in variants]
    )


def _file_rows(rng):
    column_choices = {
        "file_name": ["one.csv"] * 8 + ["One.csv", "two.csv", "two.csv", "f" * 256],
        "category": ["health"] * 8 + [" Health", "c" * 65],
        "element_text": NAME_CELLS,
        "year_text": YEAR_CELLS,
        "value_text": VALUE_CELLS,
        "unit_text": UNIT_CELLS,
        "remark": [None, "", " checked ", 'a "quote"'],
        "contact": CONTACT_CELLS,
        "landed_at": [JANUARY_TIMESTAMP, datetime(2026, 1, 16), datetime(2026, 1, 20)],
    }
    rows = [
        {name: rng.choice(choices) for name, choices in column_choices.items()}
        for _ in range(400)
    ]
    for column in ("remark", "value_text", "landed_at"):
        rows += [
            row | {column: rng.choice(column_choices[column])} for row in rows[:80]
        ]
    return _with_sequential_ids(
        "row_id", [*rows, rows[0] | {"file_name": "no facts.csv", "element_text": None}]
    )


def _stored_facts(rng, file_rows):
    timestamps = [
        datetime(2025, 3, 1),
        datetime(2025, 7, 1),
        datetime(2025, 7, 1, 0, 0, 1),
        datetime(2025, 9, 1),
    ]
    values = [
        "0",
        "5",
        "5",
        "6",
        "7.5",
        "-10",
        "-5",
        "0.125",
        "-0.004",
        "999.995",
        "1234567.891",
    ]
    values.append("12345678901234.5678")
    cells = [
        "12,5",
        " -1.234,56\xa0",
        "1.234.567",
        "1,234",
        "1.234",
        "12,5\nx",
        "1234.567,8",
        "-0,0",
        12.5,
        None,
    ]
    records = [
        json.dumps({"Data 2020": cell, "__value_from__": "Data 2020"}) for cell in cells
    ]
    records += [
        '{"5":"1\\u002c5","__value_from__":"5"}',
        '{"5":"1,5","__value_from__":5}',
        records[0] + "x",
    ]
    column_choices = {
        "category": ["health"] * 4 + ["HÉALTH", "health ", "Tourism"],
        "element_name": ["Cafés", "CAFES", "Cafe\u0301s", "Share of " + "🌾" * 32],
        "data_year": [*range(2018, 2025)] * 3
        + [None, 0, 1899, 1900, 2036, 2037, 20202021],
        "data_value": [None, *map(Decimal, values)],
        "unit": ["m²", "M²", "m2", None],
        "raw_json": [None, "[", '{"remark":5}', '{"remark":"kept"}', *records],
        "source_type": ["api", "csv"],
        "source_ref": ["wide", "WIDE", "no facts.csv", None],
        "ingested_at": timestamps,
        "updated_at": timestamps,
    }
    facts = [
        {name: rng.choice(choices) for name, choices in column_choices.items()}
        for _ in range(900)
    ]
    names = [
        "abcdefg",
        "abcdefh",
        "abcdefgh",
        "abcdefgi",
        "bacdefgh",
        "abcdefghh",
        "🌾bcdefghh",
        "abcdefghhxy",
        "",
    ]
    facts += [{"element_name": name, "source_ref": name} for name in names]
    previous_load = row_by_row.merge(
        {}, row_by_row.extract_file_facts(file_rows[:120]), timestamps[0]
    ).values()
    manual_edits = cycle([{"data_year": None, "unit": "edited"}, {}, {}, {}, {}])
    facts += [fact | edit for fact, edit in zip(previous_load, manual_edits)]
    facts += [
        fact | {"hash_key": fact["hash_key"][::-1], "data_value": None}
        for fact in previous_load
    ][:20]
    return [make_stored_fact(number, **fact) for number, fact in enumerate(facts)]


def _checkpoints():
    offsets = {
        ("api", "resumed"): 3,
        ("api", "past end"): 9,
        ("api", "long"): None,
        ("api", "unheard of"): 4,
    }
    offsets |= {("csv", "wide"): 5, ("api", "retired"): 2}
    return [
        {
            "source_type": source_type,
            "source_ref": ref,
            "last_offset": offset,
            "last_processed_at": datetime(2025, 5, 1),
        }
        for (source_type, ref), offset in offsets.items()
    ]


def _run_log(rng):
    def make_event():
        return {
            "source_type": rng.choice(["api", "api", "csv"]),
            "source_ref": rng.choice(
                ["wide", "wide", "wide", "WIDE", "plain.csv", "long"]
            ),
            "status": rng.choice(
                ["started", "started", "completed", "failed", "failed", "Started"]
            ),
            "started_at": datetime(2025, 12, 1)
            + rng.randint(-9, 2) * timedelta(hours=9, microseconds=400_000),
            **{
                column: rng.randint(0, 9)
                for column in ("total_records", "new_records", "updated_records")
            },
        }

    return _with_sequential_ids("log_id", [make_event() for _ in range(150)])


def _log_patches(rng):
    def make_patch():
        return {
            "log_id": rng.choice([*range(1, 25), 999]),
            "status": rng.choice([None, "", " ", "started", "completed", "failed"]),
            "error_message": rng.choice([None, "", " ", "timed out"]),
            "patched_at": JANUARY_TIMESTAMP + timedelta(days=rng.randint(0, 2)),
            **{
                column: rng.choice([None, 0, 4])
                for column in ("total_records", "new_records", "updated_records")
            },
        }

    patches = _with_sequential_ids("patch_id", [make_patch() for _ in range(60)])
    return patches + patches[:10]
