"""Row-by-row Python reference implementation of the load logic, used to verify the Spark jobs."""

import csv
import hashlib
import io
import json
import math
import re
import unicodedata
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import pyarrow.parquet as pq

ROLES = ("element", "year", "value", "unit")
INVALID_JSON = object()

_SEPARATORS = "".join(
    chr(code) for code in range(0x3001) if unicodedata.category(chr(code))[0] == "Z"
)
_PADDING = "\t\n\v\f\r\N{BYTE ORDER MARK}" + _SEPARATORS


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def sort_rows_by(rows, column):
    return sorted(rows, key=lambda row: row[column])


def fold(text):
    if text is None:
        return None
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    ).lower()


def clean(text):
    return (text or "").strip(_PADDING) or None


def plain(number):
    return (
        None if number is None else format(Decimal(repr(number + 0.0)).normalize(), "f")
    )


def api_year(text):
    match = re.match(r"[+-]?[0-9]+", clean(text) or "")
    return int(match[0]) if match and -(2**63) <= int(match[0]) < 2**63 else None


def api_value(text):
    match = re.match(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        clean((text or "").replace(",", "")) or "",
    )
    return float(match[0]) + 0.0 if match and math.isfinite(float(match[0])) else None


def file_year(text):
    return api_year("".join(char for char in text or "" if char in "0123456789-"))


def file_value(text):
    return api_value("".join(char for char in text or "" if char in "0123456789.-"))


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def json_kind(value):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    return json_types.get(type(value), "null")


def to_scalar_text(value):
    return {"string": str, "number": plain, "boolean": json.dumps}.get(
        json_kind(value), lambda _: None
    )(value)


def get_field_text(record, field_path):
    if not field_path or not isinstance(record, dict):
        return None
    for key in [field_path] if field_path in record else field_path.split("."):
        if isinstance(record, list):
            record = {str(index): entry for index, entry in enumerate(record)}
        record = record.get(key) if isinstance(record, dict) else None
    return to_scalar_text(record)


def make_fact(
    source_type, category, element, year, value, unit, source_ref, **extra_fields
):
    key_parts = (category, clean(element), year, plain(value), clean(unit), source_ref)
    hash_input = "|".join("null" if part is None else str(part) for part in key_parts)
    return extra_fields | {
        "hash_key": hashlib.sha256(hash_input.encode()).hexdigest(),
        "category": category,
        "element_name": clean(element),
        "data_year": year,
        "data_value": value,
        "unit": clean(unit),
        "source_type": source_type,
        "source_ref": source_ref,
    }


def is_storable(fact):
    max_lengths = {"category": 64, "element_name": 255, "unit": 64, "source_ref": 255}
    return (
        all(len(fact[column] or "") <= limit for column, limit in max_lengths.items())
        and -(2**31) <= (fact["data_year"] or 0) < 2**31
        and abs(fact["data_value"] or 0) < 1e14
    )


def merge(stored_facts, facts, loaded_at):
    """Upsert the storable facts into ``stored_facts`` by ``hash_key`` and return the same dict."""
    for fact in filter(is_storable, facts):
        value = plain(fact["data_value"])
        insert_only_fields = {
            column: fact[column]
            for column in ("hash_key", "category", "element_name", "data_year")
        }
        row = stored_facts.setdefault(
            fact["hash_key"], insert_only_fields | {"ingested_at": loaded_at}
        )
        row.update(
            {column: fact[column] for column in ("unit", "source_type", "source_ref")},
            updated_at=loaded_at,
        )
        row["data_value"] = (
            value and Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP) + 0
        )
        row["raw_json"] = json.dumps(fact["record"])
    return stored_facts


def detect_layout(definition):
    if definition["year_field"] and definition["value_field"]:
        return "long"
    try:
        return (
            "wide"
            if re.compile(definition["year_column_regex"] or "").groups
            else "invalid"
        )
    except re.error:
        return "invalid"


def extract_record_facts(definition, record):
    element, year, value, unit = (
        get_field_text(record, definition[f"{role}_field"]) for role in ROLES
    )

    def make_api_fact(year, value, unit, **extra_fields):
        fields = (element, api_year(year), api_value(value), unit)
        return make_fact(
            "api",
            definition["category"],
            *fields,
            definition["resource_id"],
            **extra_fields,
        )

    if not clean(element) or detect_layout(definition) == "invalid":
        return []
    if detect_layout(definition) == "long":
        return [make_api_fact(year, value, unit, year_key=None, record=record)]
    unit = get_field_text(record, "Satuan") if unit is None else unit
    return [
        make_api_fact(
            match[1],
            to_scalar_text(cell),
            unit,
            year_key=key,
            record=record | {"__value_from__": key},
        )
        for key, cell in record.items()
        if (match := re.search(definition["year_column_regex"], key))
    ]


def extract_api_facts(definitions, records):
    records_by_resource = group_rows_by(
        sort_rows_by(records, "record_id"), "resource_id"
    )
    return [
        fact | {"source_id": definition["source_id"], "record_id": row["record_id"]}
        for definition in sort_rows_by(definitions, "source_id")
        for row in records_by_resource[definition["resource_id"]]
        for fact in extract_record_facts(definition, parse_json(row["record_json"]))
    ]


def make_file_fact(category, element, year, value, unit, file_name, **extra_fields):
    return make_fact(
        "csv",
        category,
        element,
        file_year(year),
        file_value(value),
        unit,
        file_name,
        **extra_fields,
    )


def extract_file_facts(rows):
    columns = [*(f"{role}_text" for role in ROLES), "remark", "contact"]
    return [
        make_file_fact(
            row["category"],
            *(row[column] for column in columns[:4]),
            row["file_name"],
            row_id=row["row_id"],
        )
        | {"record": {column: row[column] for column in columns}}
        for row in sort_rows_by(rows, "row_id")
        if clean(row["element_text"])
    ]


def page_result(response):
    """Return the ``result`` object of a successful, well-formed response, or None otherwise."""
    match response["http_status"], parse_json(response["body"]):
        case 200, {"success": True, "result": {"records": list()} as result}:
            return result
    return None


def count_failed_pages(responses):
    return sum(
        not any(map(page_result, attempts))
        for attempts in group_rows_by(responses, "page_offset").values()
    )


def get_records_by_position(responses):
    """Map each position in one resource to the ID and record of its latest successful response."""
    return {
        position: (response["response_id"], record)
        for response in filter(page_result, sort_rows_by(responses, "response_id"))
        for position, record in enumerate(
            page_result(response)["records"], response["page_offset"]
        )
    }


def read_start_offsets(data_dir):
    checkpoints = (
        row
        for row in table(data_dir, "load_checkpoints")
        if row["source_type"] == "api"
    )
    return defaultdict(
        int, {row["source_ref"]: row["last_offset"] or 0 for row in checkpoints}
    )


def parse_csv_rows(content, definition):
    is_latin1 = (definition["csv_encoding"] or "").lower() == "latin1"
    text = content.decode("latin-1" if is_latin1 else "utf-8-sig", "replace")
    delimiter = definition["csv_delimiter"] or ","
    escaped_delimiter = re.escape(delimiter)
    if '"' in re.sub(
        rf'(?<![^{escaped_delimiter}\n]) *"(?:[^"]|"")*" *(?![^{escaped_delimiter}\r\n])',
        "",
        text,
    ):
        raise ValueError("bad quoting")
    rows = [
        row
        for row in csv.reader(
            io.StringIO(text, newline=""), delimiter=delimiter, skipinitialspace=True
        )
        if row
    ]
    if len(set(map(len, rows))) > 1:
        raise ValueError("uneven rows")
    if rows and definition["csv_header"] is False:
        rows.insert(0, map(str, range(len(rows[0]))))
    return [dict(enumerate(map(clean, row))) for row in rows]


def parse_sheet_rows(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, xpath):
        return (
            ElementTree.fromstring(archive.read(part)).findall(xpath)
            if part in archive.namelist()
            else []
        )

    def get_cell_text(cell):
        value = cell.findtext("{*}v")
        parsers = {
            "s": lambda: shared_strings[int(value)],
            "b": lambda: json.dumps(value == "1"),
            "str": lambda: value,
        }
        return (
            parsers.get(cell.get("t"), lambda: plain(float(value)))()
            if value
            else "".join(cell.itertext())
        )

    shared_strings = [
        "".join(item.itertext())
        for item in find_elements("xl/sharedStrings.xml", "{*}si")
    ]
    first_sheet = find_elements("xl/workbook.xml", ".//{*}sheet")[0]
    (relationship_id,) = (
        value for name, value in first_sheet.items() if name.endswith("}id")
    )
    (relationship,) = find_elements(
        "xl/_rels/workbook.xml.rels", f"*[@Id='{relationship_id}']"
    )
    sheet_path = "xl/" + relationship.get("Target").removeprefix("/xl/")
    rows = [
        {cell.get("r").rstrip("0123456789"): clean(get_cell_text(cell)) for cell in row}
        for row in find_elements(sheet_path, ".//{*}row")
    ]
    return [row for row in rows if any(row.values())]


def audit_files(data_dir):
    """Return each file definition with its ``verdict``, ``data_rows``, ``missing_fields`` and ``records``."""
    contents = {
        row["file_path"]: row["file_bytes"] for row in table(data_dir, "source_files")
    }

    def audit_file(definition):
        path = definition["file_path"]
        if path not in contents:
            return {"verdict": "missing"}
        if not path.lower().endswith((".csv", ".xlsx", ".xls")):
            return {"verdict": "unsupported"}
        try:
            rows = (
                parse_csv_rows(contents[path], definition)
                if path.lower().endswith("csv")
                else parse_sheet_rows(contents[path])
            )
        except (ValueError, zipfile.BadZipFile):
            return {"verdict": "unreadable"}
        records = [
            {name: row.get(column) for column, name in rows[0].items() if name}
            for row in rows[1:]
        ]
        if not records:
            return {"verdict": "no_data", "data_rows": 0}
        missing_fields = (
            ",".join(
                role for role in ROLES if definition[f"{role}_field"] not in records[0]
            )
            or None
        )
        verdict = "missing_fields" if missing_fields else "valid"
        return {
            "verdict": verdict,
            "data_rows": len(records),
            "missing_fields": missing_fields,
            "records": records,
        }

    defaults = {"data_rows": None, "missing_fields": None, "records": []}
    return [
        row | defaults | audit_file(row)
        for row in sort_rows_by(table(data_dir, "file_sources"), "source_id")
    ]


def read_sources(data_dir, offsets):
    """Yield each source definition in load order with its ``facts`` (None on failure) and ``next_offset``."""
    responses = group_rows_by(table(data_dir, "api_responses"), "resource_id")
    for definition in sort_rows_by(table(data_dir, "api_sources"), "source_id"):
        source_ref = definition["resource_id"]
        pending = sorted(
            item
            for item in get_records_by_position(responses[source_ref]).items()
            if item[0] >= offsets.get(source_ref, 0)
        )
        facts = [
            fact
            for _, (_, record) in pending
            for fact in extract_record_facts(definition, record)
        ]
        has_failed = detect_layout(definition) == "invalid" or count_failed_pages(
            responses[source_ref]
        )
        outcome = {
            "facts": None if has_failed else facts,
            "next_offset": pending[-1][0] + 1 if pending else None,
        }
        yield definition | {"source_type": "api", "source_ref": source_ref} | outcome
    for file in audit_files(data_dir):
        source_ref = file["file_path"].split("/")[-1]
        facts = (
            make_file_fact(
                file["category"],
                *(record.get(file[f"{role}_field"]) for role in ROLES),
                source_ref,
                record=record,
            )
            for record in file["records"]
        )
        named_facts = (
            [fact for fact in facts if fact["element_name"]]
            if file["verdict"] == "valid"
            else None
        )
        yield file | {
            "source_type": "csv",
            "source_ref": source_ref,
            "facts": named_facts,
            "next_offset": None,
        }


def load(
    sources, stored_facts, loaded_at, since_year=0, limit=None, stop_on_failure=False
):
    """Load the sources sequentially into ``stored_facts`` and return a report row for each source."""
    report, has_stopped = [], False
    for source in sources:
        status = (
            "not_run"
            if has_stopped
            else "failed" if source["facts"] is None else "completed"
        )
        has_stopped = stop_on_failure and status != "completed"
        facts = source["facts"] if status == "completed" else []
        selected = [
            fact
            for fact in facts
            if not since_year or (fact["data_year"] or since_year) >= since_year
        ][:limit]
        n_accepted = sum(map(is_storable, selected))
        size_before = len(stored_facts)
        n_inserted = len(merge(stored_facts, selected, loaded_at)) - size_before
        counts = {
            "total_records": len(facts),
            "kept_records": len(selected),
            "rejected_records": len(selected) - n_accepted,
        }
        report.append(
            source
            | counts
            | {
                "status": status,
                "new_records": n_inserted,
                "updated_records": n_accepted - n_inserted,
            }
        )
    return report


def stored_facts(data_dir):
    return {row["hash_key"]: row for row in table(data_dir, "stored_facts")}


def yearly_trends(facts):
    keyed_facts = (
        fact | {"key": (fact["data_year"], fold(fact["category"]))} for fact in facts
    )
    return [
        (
            year,
            min(fact["category"] for fact in group),
            len(group),
            len({fold(fact["element_name"]) for fact in group}),
        )
        for (year, _), group in group_rows_by(keyed_facts, "key").items()
        if year is not None
    ]


def rebuild_facts(data_dir):
    """Reparse each stored fact using its first matching definition; yield it with ``outcome`` and ``new_hash_key``."""
    definitions = {}
    for row in sort_rows_by(table(data_dir, "api_sources"), "source_id"):
        definitions.setdefault(("api", row["resource_id"], row["category"]), row)
    for row in sort_rows_by(table(data_dir, "file_sources"), "source_id"):
        definitions.setdefault(
            ("csv", row["file_path"].split("/")[-1], row["category"]), row
        )

    def rebuild_fact(old_fact):
        definition = definitions.get(
            (old_fact["source_type"], old_fact["source_ref"], old_fact["category"])
        )
        if not definition:
            return "no_definition", old_fact
        record = parse_json(old_fact["raw_json"])
        if old_fact["source_type"] == "api":
            year_keys = (
                (None, record.get("__value_from__")) if isinstance(record, dict) else ()
            )
            facts = [
                fact
                for fact in extract_record_facts(definition, record)
                if fact["year_key"] in year_keys
            ]
        else:
            cells = [
                get_field_text(record, definition[f"{role}_field"]) for role in ROLES
            ]
            facts = (
                [
                    make_file_fact(
                        old_fact["category"],
                        *cells,
                        old_fact["source_ref"],
                        record=record,
                    )
                ]
                if clean(cells[0])
                else []
            )
        if not any(map(is_storable, facts)):
            return "rejected" if facts else "no_fact", old_fact
        (new_fact,) = merge({}, facts, None).values()
        has_changed = any(
            new_fact[column] != old_fact[column]
            for column in ("element_name", "data_year", "data_value", "unit")
        )
        return (
            "rekeyed"
            if new_fact["hash_key"] != old_fact["hash_key"]
            else "restored" if has_changed else "unchanged"
        ), new_fact

    for old_fact in table(data_dir, "stored_facts"):
        outcome, new_fact = rebuild_fact(old_fact)
        yield new_fact | {
            "hash_key": old_fact["hash_key"],
            "new_hash_key": new_fact["hash_key"],
            "outcome": outcome,
        }
