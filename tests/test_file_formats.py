"""The corrupt files in these tests are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from tests.workbooks import (
    xls_record,
    build_xls,
    build_xlsx_from_rows,
    build_xlsx_from_xml,
)
from yearbook.sources.blocks import CSV, read_records, split_cells
from yearbook.sources.formats import UnreadableFileError, xls
from yearbook.sources.formats.delimited import iter_csv_records, decode
from yearbook.sources.formats.xlsx import read_xlsx

CELLS = strategies.text('ab ",;|\t\r\né', max_size=6)

SHARED_STRINGS = xls_record(
    xls.SST, "IIHBH4s4xHB3s", 2, 2, 4, 0x08, 1, b"Beds", 5, 0, b"Caf"
) + xls_record(xls.CONTINUE, "B4s", 1, "é北".encode("utf-16-le"))
LEGACY_CELLS = [
    xls_record(xls.LABELSST, "3HI", 0, 0, 0, 0),
    xls_record(xls.LABELSST, "3HI", 0, 1, 0, 1),
    xls_record(xls.LABEL, "3HHB4s", 0, 3, 0, 4, 0, b"unit"),
    xls_record(xls.NUMBER, "3Hd", 2, 0, 0, 25.0),
    xls_record(xls.RK, "3Hi", 2, 1, 0, -7 << 2 | 2),
    xls_record(xls.MULRK, "2HHiHiH", 2, 2, 0, 1234 << 2 | 3, 0, 0x3FF80000, 3),
    xls_record(xls.FORMULA, "3Hd8x", 3, 0, 0, 8.39),
    xls_record(xls.FORMULA, "3HB5xH8x", 3, 1, 0, 0, 0xFFFF),
    xls_record(xls.STRING, "HB2s", 2, 0, b"ha"),
    xls_record(xls.FORMULA, "3HBxB3xH8x", 3, 2, 0, 1, 1, 0xFFFF),
    xls_record(xls.BOOLERR, "3HBB", 3, 3, 0, 0, 0),
    xls_record(xls.BOOLERR, "3HBB", 3, 4, 0, 7, 1),
]
LEGACY_WORKBOOK = build_xls(b"".join(LEGACY_CELLS), SHARED_STRINGS)


def parse_csv_cells(spark, text, delimiter):
    records_df = spark.createDataFrame(
        [(record,) for record in iter_csv_records(text, delimiter)], "record string"
    )
    return [
        cells
        for (cells,) in records_df.select(
            split_cells(col("record"), lit(delimiter))
        ).collect()
    ]


@pytest.mark.parametrize("delimiter", ",;|\t\\.")
@settings(max_examples=4, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(CELLS, min_size=3, max_size=3), min_size=100, max_size=100
    )
)
def test_csv_writer_output_round_trips(spark, delimiter, rows):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    assert parse_csv_cells(spark, buffer.getvalue(), delimiter) == [
        [cell.strip() for cell in row] for row in rows
    ]


def test_csv_allows_padded_quotes_blank_lines_long_delimiters_and_long_cells(spark):
    assert parse_csv_cells(spark, ' "a::b" ::c\r\n \r\n""::\n:x::y:', "::") == [
        ["a::b", "c"],
        ["", ""],
        [":x", "y:"],
    ]
    assert parse_csv_cells(
        spark, "x" * 200_000 + ',"' + '""y' * 100_000 + '"', ","
    ) == [["x" * 200_000, '"y' * 100_000]]


@pytest.mark.parametrize(
    "text", ['a,b\n5" pipe,c', 'a,b\n"open,c\n', 'a,b\n"x"y,c', "a,b\nc", "a,b\nc,d,e"]
)
def test_malformed_csv_is_rejected(text):
    with pytest.raises(UnreadableFileError, match=" 2"):
        list(iter_csv_records(text, ","))


def test_encodings():
    assert decode("é".encode("utf-8-sig"), None) == decode(b"\xe9", "Latin1") == "é"
    assert decode(b"\xff\xfe\xe9\x00", "utf16le") == "é"
    assert decode(b"\xe9", "utf8") == "\N{REPLACEMENT CHARACTER}"


def test_large_file_is_fully_validated_and_read():
    content = "".join(f"{i},x\n" for i in range(120_000)).encode()
    assert read_records(content, CSV, None, ",") == content.decode().split()
    with pytest.raises(UnreadableFileError):
        read_records(content + b"cut", CSV, None, ",")


def test_reads_all_xlsx_cell_types():
    shared_strings = "<si><r><t>Ward </t></r><r><t>beds</t></r><rPh><t>hint</t></rPh></si><si><t>a_x000D_b</t></si>"
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="D1"><v>25.0</v></c><c><f>1/1E7</f><v>1E-7</v></c></row>'
        '<row/><row><c t="b"><v>0</v></c><c t="str"><f>A1</f><v>x</v></c><c t="e"><v>#DIV/0!</v></c><c/></row>'
        '<row><c r="AB9"><v>-0</v></c></row>'
    )
    assert list(read_xlsx(build_xlsx_from_xml(rows_xml, shared_strings))) == [
        ["Ward beds", "a\rb", "", "25", "0.0000001"],
        [],
        ["false", "x", "#DIV/0!", ""],
        [""] * 27 + ["0"],
    ]


def test_reads_all_xls_cell_types():
    assert xls.read_xls(LEGACY_WORKBOOK) == [
        ["Beds", "Café北", "", "unit"],
        ["25", "-7", "12.34", "1.5"],
        ["8.39", "ha", "true", "false", "#DIV/0!"],
    ]


def test_encrypted_xls_is_rejected():
    with pytest.raises(UnreadableFileError, match="encrypted"):
        xls.read_xls(build_xls(b"", xls_record(xls.FILEPASS, "6x")))


@pytest.mark.parametrize(
    ("read", "content"),
    [(read_xlsx, build_xlsx_from_rows([["a", 1]])), (xls.read_xls, LEGACY_WORKBOOK)],
    ids=["xlsx", "xls"],
)
def test_corrupt_workbooks_raise_only_unreadable_file_error(read, content):
    for position in range(len(content.rstrip(b"\0"))):
        prefix = content[:position]
        suffix = content[position + 1 :]
        for corrupted in (prefix, prefix + b"\xff" + suffix, prefix + b"\x01" + suffix):
            try:
                list(read(corrupted))
            except UnreadableFileError as error:
                assert "not a readable" in str(error)
