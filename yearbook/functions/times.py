"""Column expressions for load timestamps and years."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

# Plausible years range from FIRST_PLAUSIBLE_YEAR to the current year plus MAX_YEARS_AHEAD, inclusive.
FIRST_PLAUSIBLE_YEAR = 1900
MAX_YEARS_AHEAD = 10


def utc_now() -> datetime:
    """Return the current time in the warehouse's format: naive UTC, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by the session time zone. A naive ``dt`` is treated as UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def is_plausible_year(year: Column, current_year: int) -> Column:
    """Check whether the year is in the plausible range for a statistic. Return null for a null year."""
    return year.between(FIRST_PLAUSIBLE_YEAR, current_year + MAX_YEARS_AHEAD)
