"""Read cell values from the first sheet of a binary ``.xls`` workbook (Excel 97 to 2003).

Follows the published [MS-CFB] and [MS-XLS] specifications, and reads values only.
"""

import struct
from collections import defaultdict
from collections.abc import Iterator
from io import BytesIO
from itertools import takewhile

from yearbook.sources.formats import (
    FORMULA_ERRORS,
    UnreadableFileError,
    dense_row,
    format_cell_number,
)

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")

# BIFF record types needed to locate and read cell values.
FORMULA = 0x0006
EOF = 0x000A
FILEPASS = 0x002F
CONTINUE = 0x003C
BOUNDSHEET = 0x0085
MULRK = 0x00BD
SST = 0x00FC
LABELSST = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
BOOLERR = 0x0205
STRING = 0x0207
RK = 0x027E
BOF = 0x0809

_BIFF8 = 0x0600
_LAST_SECTOR = 0xFFFFFFFA
_SMALL_STREAM_BYTES = 4096
_SMALL_SECTOR_BYTES = 64


def read_xls(content: bytes) -> list[list[str]]:
    """Return the rows of the first sheet. Formulas are read as cached results, and dates as serial numbers."""
    try:
        stream = _read_workbook_stream(content)
        sheet_offset, shared_strings = _read_globals(stream)
        rows = defaultdict(dict)
        for row, column, text in _iter_cells(
            _read_biff_records(stream, sheet_offset), shared_strings
        ):
            rows[row][column] = text
        return [dense_row(rows[row]) for row in sorted(rows)]
    except (struct.error, LookupError, ValueError) as error:
        raise UnreadableFileError(f"not a readable legacy workbook: {error}") from error


def _read_workbook_stream(content: bytes) -> bytes:
    """Reassemble the Workbook stream from the sectors of its compound file container."""
    if not content.startswith(SIGNATURE):
        raise ValueError("it is no compound file")
    sector_shift, directory_start, mini_fat_start, difat_sector_id = struct.unpack_from(
        "<30xH16xI8xI4xI", content
    )
    sectors = _split_chunks(content, 1 << sector_shift)[1:]
    fat_sector_ids = _unpack_uint32s(content[76:512])
    while difat_sector_id < _LAST_SECTOR and len(fat_sector_ids) < len(content):
        *difat_entries, difat_sector_id = _unpack_uint32s(sectors[difat_sector_id])
        fat_sector_ids += difat_entries
    fat = _unpack_uint32s(
        b"".join(
            sectors[sector_id]
            for sector_id in fat_sector_ids
            if sector_id < _LAST_SECTOR
        )
    )

    directory = list(
        struct.iter_unpack(
            "<64sH50xII4x", _read_sector_chain(sectors, fat, directory_start)
        )
    )
    stream_locations = {
        name[: length - 2].decode("utf-16-le", "replace"): location
        for name, length, *location in directory
    }
    if "Workbook" not in stream_locations:
        raise ValueError("it holds no workbook of Excel 97 or later")
    start, size = stream_locations["Workbook"]
    if size < _SMALL_STREAM_BYTES:
        mini_sectors = _split_chunks(
            _read_sector_chain(sectors, fat, directory[0][2]), _SMALL_SECTOR_BYTES
        )
        return _read_sector_chain(
            mini_sectors,
            _unpack_uint32s(_read_sector_chain(sectors, fat, mini_fat_start)),
            start,
        )[:size]
    return _read_sector_chain(sectors, fat, start)[:size]


def _split_chunks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _unpack_uint32s(data: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def _read_sector_chain(sectors: list[bytes], fat: list[int], sector_id: int) -> bytes:
    chain = []
    while sector_id < _LAST_SECTOR:
        if len(chain) > len(sectors):
            raise ValueError("its sectors form a loop")
        chain.append(sectors[sector_id])
        sector_id = fat[sector_id]
    return b"".join(chain)


def _read_biff_records(stream: bytes, offset: int) -> list[tuple[int, list[bytes]]]:
    """Return the type and payloads, including CONTINUE payloads, of each record in the substream at ``offset``."""
    if struct.unpack_from("<H2xH", stream, offset) != (BOF, _BIFF8):
        raise ValueError("it has an unknown format version")
    records = []
    while not records or records[-1][0] != EOF:
        record_type, size = struct.unpack_from("<HH", stream, offset)
        if record_type != CONTINUE:
            records.append((record_type, []))
        records[-1][1].append(stream[offset + 4 : offset + 4 + size])
        offset += 4 + size
    # Stop at a second BOF: it starts an embedded chart, which follows the cells and has its own numeric records.
    return list(takewhile(lambda record: record[0] != BOF, records[1:]))


def _read_globals(stream: bytes) -> tuple[int, list[str]]:
    """Return the offset of the first sheet and the shared string table."""
    first_record_by_type = dict(reversed(_read_biff_records(stream, 0)))
    if FILEPASS in first_record_by_type:
        raise ValueError("it is encrypted")
    shared_strings = []
    if SST in first_record_by_type:
        reader = _StringReader(first_record_by_type[SST])
        (count,) = reader.unpack("<4xI")
        shared_strings = [reader.string() for _ in range(count)]
    return (
        struct.unpack_from("<I", first_record_by_type[BOUNDSHEET][0])[0],
        shared_strings,
    )


class _StringReader:
    """Reader for strings that may span CONTINUE records and change character width at each boundary."""

    def __init__(self, payloads: list[bytes], skip: int = 0) -> None:
        self._unread = [BytesIO(payload) for payload in reversed(payloads)]
        self._take(skip)

    def unpack(self, struct_format: str) -> tuple:
        return struct.unpack(struct_format, self._take(struct.calcsize(struct_format)))

    def string(self) -> str:
        length, flags = self.unpack("<HB")
        (format_runs,) = self.unpack("<H") if flags & 0x08 else (0,)
        (phonetic_bytes,) = self.unpack("<I") if flags & 0x04 else (0,)
        text = self._characters(length, flags)
        while len(text) < 2 * length:
            text += self._characters(length - len(text) // 2, *self.unpack("<B"))
        self._take(4 * format_runs + phonetic_bytes)
        return text.decode("utf-16-le", "replace")

    def _characters(self, count: int, flags: int) -> bytes:
        """Read up to ``count`` characters from the current payload as UTF-16 bytes."""
        payload = self._unread[-1]
        return (
            payload.read(2 * count)
            if flags & 0x01
            else payload.read(count).decode("latin-1").encode("utf-16-le")
        )

    def _take(self, size: int) -> bytes:
        data = self._unread[-1].read(size)
        while len(data) < size:
            self._unread.pop()
            data += self._unread[-1].read(size - len(data))
        return data


def _iter_cells(
    records: list[tuple[int, list[bytes]]], shared_strings: list[str]
) -> Iterator[tuple[int, int, str]]:
    row = column = 0
    for record_type, payloads in records:
        payload = payloads[0]
        if record_type in (LABELSST, LABEL, NUMBER, RK, MULRK, BOOLERR, FORMULA):
            row, column = struct.unpack_from("<HH", payload)
        if record_type == LABELSST:
            yield row, column, shared_strings[struct.unpack_from("<6xI", payload)[0]]
        elif record_type == LABEL:
            yield row, column, _StringReader(payloads, skip=6).string()
        elif record_type == NUMBER or (
            record_type == FORMULA and payload[12:14] != b"\xff\xff"
        ):
            yield row, column, format_cell_number(*struct.unpack_from("<6xd", payload))
        elif record_type in (RK, MULRK):
            for index in range((len(payload) - 4) // 6):
                yield row, column + index, format_cell_number(
                    _decode_rk_number(*struct.unpack_from("<6xi", payload, 6 * index))
                )
        elif record_type == BOOLERR and not payload[7]:
            yield row, column, "true" if payload[6] else "false"
        elif record_type == FORMULA and payload[6] == 1:
            yield row, column, "true" if payload[8] else "false"
        elif record_type == BOOLERR or (record_type == FORMULA and payload[6] == 2):
            yield row, column, FORMULA_ERRORS[
                payload[6 if record_type == BOOLERR else 8]
            ]
        elif record_type == STRING:
            # The string result of the preceding FORMULA record.
            yield row, column, _StringReader(payloads).string()


def _decode_rk_number(bits: int) -> float:
    """Decode an RK value: a 30-bit integer or the upper bits of a double, with a divide-by-100 flag."""
    number = (
        bits >> 2
        if bits & 0x02
        else struct.unpack("<d", struct.pack("<4xi", bits & ~0x03))[0]
    )
    return number / 100 if bits & 0x01 else number
