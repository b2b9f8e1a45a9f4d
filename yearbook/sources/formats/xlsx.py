"""Read cell values from the first sheet of an ``.xlsx`` workbook."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

from yearbook.sources.formats import UnreadableFileError, dense_row, format_cell_number

_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_COLUMN_LETTERS = re.compile(r"([A-Z]{1,3})[0-9]*")
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def read_xlsx(content: bytes) -> Iterator[list[str]]:
    """Yield the rows of the first sheet. Formulas are read as cached results, and dates as serial numbers."""
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _locate_parts(archive)
            shared_strings = (
                [
                    _rich_text(item)
                    for item in _iter_elements(archive, strings_part, "si")
                ]
                if strings_part
                else []
            )
            for row in _iter_elements(archive, sheet_part, "row"):
                yield _read_row(row, shared_strings)
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError(f"not a readable workbook: {error}") from error


def _locate_parts(archive: ZipFile) -> tuple[str, str | None]:
    """Return the paths of the first sheet and the shared strings. Sheet order may differ from archive order."""
    workbook_part = (
        _read_relationships(archive, "")["officeDocument"]
        if "_rels/.rels" in archive.namelist()
        else "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_part)
    for sheet in _iter_elements(archive, workbook_part, "sheet"):
        attributes = {_local_name(name): value for name, value in sheet.items()}
        return relationships[attributes["id"]], relationships.get("sharedStrings")
    raise ValueError("it has no sheet")


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _iter_elements(archive: ZipFile, part: str, tag_name: str) -> Iterator[Element]:
    """Stream matching XML elements, clearing each after use to avoid holding a large sheet's full tree in memory."""
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(tag_name) and _local_name(element.tag) == tag_name:
                yield element
                element.clear()


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _read_row(row: Element, shared_strings: list[str]) -> list[str]:
    cells, column = {}, -1
    for cell in row:
        column = _column_index(cell.attrib["r"]) if "r" in cell.attrib else column + 1
        cells[column] = _cell_text(cell, shared_strings)
    return dense_row(cells)


def _column_index(cell_reference: str) -> int:
    match = _COLUMN_LETTERS.fullmatch(cell_reference)
    if not match:
        raise ValueError(f"bad cell name {cell_reference!r}")
    index = 0
    for letter in match[1]:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _cell_text(cell: Element, shared_strings: list[str]) -> str:
    children = {_local_name(child.tag): child for child in cell}
    if "is" in children:
        return _rich_text(children["is"])
    value = children["v"].text if "v" in children else None
    if not value:
        return ""
    match cell.get("t", "n"):
        case "n":
            return format_cell_number(float(value))
        case "s":
            return shared_strings[int(value)]
        case "b":
            return "true" if value in ("1", "true") else "false"
        case _:
            return value


def _rich_text(item: Element) -> str:
    """Concatenate a string item's text and rich text runs, excluding phonetic hints."""
    runs = [item, *(child for child in item if _local_name(child.tag) == "r")]
    text = "".join(
        child.text or ""
        for run in runs
        for child in run
        if _local_name(child.tag) == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
