import json

import pytest

from tests import row_by_row as model
from tests.awkward_tables import FILES, create_input_df
from tests.comparing import assert_rows, collect_sorted_rows
from tests.test_file_formats import LEGACY_WORKBOOK
from tests.workbooks import build_xlsx_from_rows
from yearbook.plans.load import FileSources
from yearbook.queries.reading import detect_file_layouts
from yearbook.sources.drop_folder import DropFolder
from yearbook.sources.files import (
    file_records,
    file_validation_results,
    read_files,
    scan_files,
)
from yearbook.sources.layouts import detect_layouts
from yearbook.sources.tables import read_table
from yearbook.storage.folders import ScratchDirectory, scratch_scope
from yearbook.storage.reports import write_failure_report

HEADER = b"name,year,value,unit\n"

# Synthetic files that CSV dialects tend to parse differently. The last three are intentionally malformed.
AMBIGUOUS_FILES = {
    "padded.csv": HEADER + '\u00a0 "Beds" ,2024,"1,5"\u3000,t\r\n\r\n'.encode() * 9,
    "marked.csv": b'\xef\xbb\xbf\n\n"name",year,value,unit\n'
    + b'"Two\nlines, ""quoted""\n",2024,1,\n' * 9,
    "stray.csv": HEADER + b'Be"ds,2024,1,t\n' + b"Beds,2024,1,t\n" * 9,
    "strays.csv": HEADER + b'Be"ds,2024,1,t\n' * 10,
    "narrowing.csv": HEADER + b"Long enough to fill a part,2024,1\n" * 9,
}


def create_file_sources_df(spark, paths, **options):
    mapping = {
        "element_field": "name",
        "year_field": "year",
        "value_field": "value",
        "unit_field": "unit",
    }
    rows = [
        {"source_id": 100 + i, "file_path": path, "category": "trade"}
        for i, path in enumerate(paths)
    ]
    return create_input_df(
        spark, "file_sources", [row | mapping | options for row in rows]
    )


def create_source_files_df(spark, contents):
    return create_input_df(
        spark,
        "source_files",
        [{"file_path": path, "file_bytes": data} for path, data in contents.items()],
    )


def drop(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


@pytest.mark.parametrize("part_bytes", [7, 1 << 20])
def test_split_folder_scan_matches_whole_file_table_scan(
    spark, awkward_tables, tmp_path, part_bytes
):
    drop(tmp_path / "drop box", FILES | AMBIGUOUS_FILES)
    definitions_df = read_table(spark, awkward_tables, "file_sources").union(
        create_file_sources_df(spark, AMBIGUOUS_FILES)
    )
    whole_file_scan = scan_files(
        definitions_df, create_source_files_df(spark, FILES | AMBIGUOUS_FILES)
    )
    split_scan = scan_files(
        definitions_df, DropFolder(f"{tmp_path}/drop box/", part_bytes)
    )
    validation_rows = collect_sorted_rows(
        file_validation_results(whole_file_scan).drop("error_message")
    )
    assert (
        collect_sorted_rows(file_validation_results(split_scan).drop("error_message"))
        == validation_rows
    )
    assert [row[3:5] for row in validation_rows if row[0] >= 100] == [
        ("valid", 9)
    ] * 2 + [("unreadable", None)] * 3
    assert collect_sorted_rows(file_records(split_scan)) == collect_sorted_rows(
        file_records(whole_file_scan)
    )


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_reads_only_configured_paths_and_isolates_failures(spark, tmp_path, scheme):
    valid_paths = [
        "_2024.csv",
        ".hidden/50% + more.csv",
        "../beside.csv",
        f"{tmp_path}/elsewhere/absolute.csv",
    ]
    other_files = {
        "empty.csv": b"",
        "large.xlsx": build_xlsx_from_rows([["a"]]),
        "undefined.xlsx": b"x" * 999,
    }
    drop(
        tmp_path / "drop",
        dict.fromkeys(valid_paths, HEADER + b"Beds,2024,1,t") | other_files,
    )
    definitions_df = create_file_sources_df(
        spark, [*valid_paths, "empty.csv", "large.xlsx", "absent.csv"]
    )
    validation_df = file_validation_results(
        scan_files(
            definitions_df, DropFolder(f"{scheme}{tmp_path}/drop", max_bytes=500)
        )
    )
    assert [row.verdict for row in sorted(validation_df.collect())] == ["valid"] * 4 + [
        "no_data",
        "unreadable",
        "missing",
    ]


def test_large_file_is_split_across_tasks_with_sequential_input_ids(spark, tmp_path):
    lines = [
        "unit;name; year ;value",
        *(f't;"Café\n""{number}""";2024;1,{number:03}' for number in range(900)),
    ]
    (tmp_path / "big.csv").write_text("\n".join(lines), "latin-1")
    definitions_df = create_file_sources_df(
        spark, ["big.csv"], csv_delimiter=";", csv_encoding="latin1"
    )
    source = FileSources(
        definitions_df, DropFolder(str(tmp_path), part_bytes=1000, max_bytes=1000)
    )

    facts = (
        source.extract(None, ScratchDirectory(spark))
        .facts.orderBy("input_id")
        .collect()
    )
    expected = (
        model.make_file_fact(
            "trade", f'Café\n"{n}"', "2024", str(1000 + n), "t", "big.csv"
        )
        for n in range(900)
    )
    assert [(fact.input_id, fact.hash_key) for fact in facts] == list(
        enumerate((f["hash_key"] for f in expected), 1)
    )
    assert json.loads(facts[0].raw_json) == {
        "unit": "t",
        "name": 'Café\n"0"',
        "year": "2024",
        "value": "1,000",
    }


def test_failure_report_lists_all_unreadable_files_and_survives_scratch_cleanup(spark):
    malformed_files = {f"{i}.csv": b'never "closed' for i in range(150)}
    with scratch_scope(spark):
        report_path = write_failure_report(
            read_files(
                create_file_sources_df(spark, malformed_files),
                create_source_files_df(spark, malformed_files),
            )[1],
            "files",
        )
    assert {
        row.file_path for row in spark.read.parquet(report_path).collect()
    } == malformed_files.keys()


def test_legacy_workbooks_are_read_unless_extension_is_excluded(spark):
    definitions_df = create_file_sources_df(
        spark,
        ["old.XLS"],
        element_field="Beds",
        year_field="Café北",
        value_field="Beds",
    )
    files_df = create_source_files_df(spark, {"old.XLS": LEGACY_WORKBOOK})
    assert collect_sorted_rows(
        file_validation_results(scan_files(definitions_df, files_df, [".xlsx"])),
        "verdict",
    ) == [("unsupported",)]
    records_df = file_records(scan_files(definitions_df, files_df))
    assert collect_sorted_rows(records_df, "row_no", "year_text", "unit_text") == [
        (1, "-7", "1.5"),
        (2, "ha", "false"),
    ]


def test_formula_error_is_read_as_text_and_loaded_as_null(spark):
    definitions_df = create_file_sources_df(spark, ["a.xlsx"])
    files_df = create_source_files_df(
        spark,
        {
            "a.xlsx": build_xlsx_from_rows(
                [["name", "year", "value", "unit"], ["Beds", 2024, "#DIV/0!", "t"]]
            )
        },
    )
    assert collect_sorted_rows(
        read_files(definitions_df, files_df)[0], "value_text"
    ) == [("#DIV/0!",)]
    facts_df = (
        FileSources(definitions_df, files_df)
        .extract(None, ScratchDirectory(spark))
        .facts
    )
    assert collect_sorted_rows(facts_df, "data_year", "data_value") == [(2024, None)]


def test_layouts_are_inferred_from_content_only(spark):
    contents = {
        "local.txt": "no;unité;valeur;année;nom\n1;t;1,5;2023;Blé d'hiver\n2;t;2;2024;Maïs doux\n".encode(
            "latin-1"
        ),
        "bare": b'Ward beds|FY 2021|"1,204"|beds\nMidwives in post|2022|88|\n',
        "book.csv": build_xlsx_from_rows(
            [["a", "b", "c", "d"], [2023, 7.5, "%", "Share of pupils"]]
        ),
        "cut.csv": b"a,b\n1,2\n3",
        "empty.csv": b"",
    }
    files_df = spark.createDataFrame(
        list(contents.items()), "file_path string, file_bytes binary"
    )
    assert_rows(
        detect_layouts(files_df).drop("column_names", "column_types"),
        [
            (
                "local.txt",
                "csv",
                "latin1",
                ";",
                True,
                2,
                "nom",
                "année",
                "valeur",
                "unité",
                None,
            ),
            ("bare", "csv", "utf8", "|", False, 2, "0", "1", "2", "3", None),
            ("book.csv", "xlsx", None, None, True, 1, "d", "a", "b", "c", None),
            (
                "cut.csv",
                "csv",
                "utf8",
                ",",
                *[None] * 6,
                "record 3 has 1 fields instead of 2",
            ),
            ("empty.csv", "csv", "utf8", ",", *[None] * 7),
        ],
    )


def test_inferred_mappings_match_configured_mappings(spark, large_tables):
    layouts_by_path = {
        row.file_path: row for row in detect_file_layouts(spark, large_tables).collect()
    }
    assert len(layouts_by_path) == len(model.table(large_tables, "source_files"))
    valid_files = [
        file for file in model.audit_files(large_tables) if file["verdict"] == "valid"
    ]
    for column in (f"{role}_field" for role in model.ROLES):
        match_count = sum(
            layouts_by_path[file["file_path"]][column] == file[column]
            for file in valid_files
        )
        assert match_count >= 0.97 * len(valid_files), column
    assert all(
        layouts_by_path[file["file_path"]].data_rows == file["data_rows"]
        for file in valid_files
    )
