"""Parse file bytes into rows of string cells. These helpers run on executors, one file at a time."""

from decimal import Decimal

# Spreadsheet formula error values, keyed by their error code in binary workbooks.
FORMULA_ERRORS = {
    0: "#NULL!",
    7: "#DIV/0!",
    15: "#VALUE!",
    23: "#REF!",
    29: "#NAME?",
    36: "#NUM!",
    42: "#N/A",
}


class UnreadableFileError(ValueError):
    """Raised when a file cannot be read in the expected format."""


def format_cell_number(number: float) -> str:
    """Format a spreadsheet number as its shortest plain decimal string, e.g. 25.0 as ``25``."""
    return format(Decimal(repr(number + 0.0)).normalize(), "f")


def dense_row(cells: dict[int, str]) -> list[str]:
    """Convert a sparse row to a list in column order, filling gaps with empty strings."""
    return [cells.get(column, "") for column in range(max(cells, default=-1) + 1)]
