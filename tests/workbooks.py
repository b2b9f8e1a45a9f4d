"""Build minimal XLSX and XLS workbooks for tests."""

import io
import struct
from xml.sax.saxutils import escape
from zipfile import ZipFile

from yearbook.sources.formats import xls

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_xlsx_from_rows(rows):
    """Build an XLSX workbook from rows of strings, numbers and booleans. None omits the cell."""

    def render_cell(column_index, value):
        column_letter = chr(ord("A") + column_index)
        if isinstance(value, str):
            return f'<c r="{column_letter}1" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        if isinstance(value, bool):
            return f'<c r="{column_letter}1" t="b"><v>{int(value)}</v></c>'
        return "" if value is None else f'<c r="{column_letter}1"><v>{value}</v></c>'

    return build_xlsx_from_xml(
        "".join(
            f"<row>{''.join(render_cell(*item) for item in enumerate(row))}</row>"
            for row in rows
        )
    )


def build_xlsx_from_xml(rows_xml, strings_xml=""):
    """Build an XLSX workbook with the given rows in its first tab, stored as the archive's second sheet."""
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><row><c><v>9</v></c></row></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def xls_record(record_type, struct_format="", *values):
    body = struct.pack(f"<{struct_format}", *values)
    return struct.pack("<HH", record_type, len(body)) + body


def build_xls(cell_records, global_records=b""):
    """Build a single-sheet XLS workbook. Its stream must be under 4,096 bytes to be stored in OLE mini sectors."""
    end_of_chain, free_sector = 0xFFFFFFFE, 0xFFFFFFFF

    def build_substream(records):
        return xls_record(xls.BOF, "H14x", 0x0600) + records + xls_record(xls.EOF)

    def build_globals(sheet_offset):
        return build_substream(
            xls_record(xls.BOUNDSHEET, "I4x", sheet_offset) + global_records
        )

    def pack_sector_ids(sector_ids, count=128):
        return struct.pack(
            f"<{count}I", *sector_ids, *[free_sector] * (count - len(sector_ids))
        )

    def pack_dir_entry(name, start_sector, size):
        return struct.pack(
            "<64sH50xIQ",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            start_sector,
            size,
        )

    stream = build_globals(len(build_globals(0))) + build_substream(cell_records)
    header = (
        xls.SIGNATURE
        + struct.pack("<22xH16xI8xI4xI4x", 9, 1, 2, end_of_chain)
        + pack_sector_ids([0], 109)
    )
    directory = (
        pack_dir_entry("Root Entry", 3, 4096)
        + pack_dir_entry("Workbook", 0, len(stream))
    ).ljust(512, b"\0")
    fat = pack_sector_ids(
        [end_of_chain, end_of_chain, end_of_chain, *range(4, 11), end_of_chain]
    )
    mini_fat = pack_sector_ids([*range(1, 64), end_of_chain])
    return header + fat + directory + mini_fat + stream.ljust(4096, b"\0")
