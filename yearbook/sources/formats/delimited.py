"""Split CSV files into records and validate them.

Spark's built-in reader uses a single delimiter and encoding for all files in a scan. Like Python's, it also tolerates
stray quotes, so a malformed file would load with misaligned values.
"""

import re
from collections.abc import Iterator

from yearbook.functions.text import WHITE_SPACE
from yearbook.sources.formats import UnreadableFileError

# Encodings a definition can specify in addition to the default, UTF-8.
_CODECS = {"latin1": "latin-1", "utf16le": "utf-16-le"}

# In these encodings, quote and line feed bytes can also occur inside other characters.
UNSPLITTABLE_ENCODINGS = ("utf16le",)

_REST_OF_RECORD = re.compile(rb'(?:[^"\n]*+"[^"]*+")*+[^"\n]*+\n')


def decode(content: bytes, encoding: str | None) -> str:
    """Decode file bytes, stripping the byte-order mark and replacing invalid bytes with U+FFFD."""
    return content.decode(
        _CODECS.get((encoding or "").lower(), "utf-8"), "replace"
    ).removeprefix("\ufeff")


def iter_csv_records(text: str, delimiter: str) -> Iterator[str]:
    """Yield each record's text, skipping blank lines. Raise on malformed quoting or inconsistent field counts."""
    expected_count = None
    for record_number, record in enumerate(_split_records(text, delimiter), 1):
        field_count = 1 + '"'.join(record.split('"')[::2]).count(delimiter)
        expected_count = expected_count or field_count
        if field_count != expected_count:
            raise UnreadableFileError(
                f"record {record_number} has {field_count} fields instead of {expected_count}"
            )
        yield record


def find_record_end(content: bytes, is_quoted: bool) -> int | None:
    """Return the end offset of a chunk's first record, or None. ``is_quoted`` means the chunk starts inside quotes."""
    start = content.find(b'"') + 1 if is_quoted else 0
    match = None if is_quoted and not start else _REST_OF_RECORD.match(content, start)
    return match and match.end()


def as_csv_record(cells: list[str]) -> str:
    """Serialize a row as a comma-separated record with every field quoted."""
    return ",".join('"' + cell.replace('"', '""') + '"' for cell in cells)


def _split_records(text: str, delimiter: str) -> Iterator[str]:
    separator = re.escape(delimiter)
    padding = rf"(?:(?!{separator}|\n)[{WHITE_SPACE}])*+"
    quoted = rf'{padding}(?:"[^"]*+")++{padding}'
    unquoted = rf'(?:[^"\n{separator}]++|(?!{separator})[^"\n])*+'
    record_pattern = re.compile(
        rf'([^"\n]*+|(?:{quoted}|{unquoted})(?:{separator}(?:{quoted}|{unquoted}))*+)(?:\n|\Z)'
    )

    position = 0
    while position < len(text):
        match = record_pattern.match(text, position)
        if not match:
            line_number = text.count("\n", 0, position) + 1
            raise UnreadableFileError(f"stray or unclosed quote in line {line_number}")
        position = match.end()
        if delimiter in match[1] or match[1].strip(WHITE_SPACE):
            yield match[1]
