"""Column expressions for parsing numbers from dirty text and formatting them.

API and file sources use different lenient parsing rules. The ``leading_*`` functions (API sources) parse the
numeric prefix. The ``stripped_*`` functions (file sources) remove non-numeric characters first. Both treat commas
as thousands separators. Fingerprints depend on these rules, so changing one changes the keys of stored facts.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_string,
    get,
    greatest,
    length,
    lit,
    nullif,
    overlay,
    printf,
    regexp_replace,
    regexp_substr,
    repeat,
    replace,
    rint,
    rtrim,
    sequence,
    substring_index,
    transform,
    translate,
    when,
)

from yearbook.functions.text import trim

_INTEGER_PATTERN = r"^[+-]?[0-9]+"
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Distinct decimals of up to 15 digits map to distinct normal doubles, and 17 digits round-trip any double.
_SAFE_DIGITS = 15
_ROUND_TRIP_DIGITS = 17


def leading_integer(text: Column | str) -> Column:
    """Parse the leading integer: ``2020/2021`` gives 2020, and ``Year 2021`` gives null."""
    return _integer_prefix(trim(text))


def stripped_integer(text: Column | str) -> Column:
    """Keep only digits and minus signs, then parse the leading integer: ``Year 2021`` gives 2021."""
    return _integer_prefix(regexp_replace(text, r"[^0-9-]", ""))


def leading_number(text: Column | str) -> Column:
    """Parse the leading number, ignoring commas: ``1,234.5 t`` gives 1234.5, and ``1e3`` gives 1000."""
    return _number_prefix(trim(replace(text, lit(","))))


def stripped_number(text: Column | str) -> Column:
    """Keep only digits, decimal points and minus signs, then parse the leading number: ``(500)`` gives 500."""
    return _number_prefix(regexp_replace(text, r"[^0-9.-]", ""))


def _integer_prefix(text: Column) -> Column:
    return regexp_substr(text, lit(_INTEGER_PATTERN)).try_cast("bigint")


def _number_prefix(text: Column) -> Column:
    return finite_or_null(regexp_substr(text, lit(_NUMBER_PATTERN)).try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace infinities in a double column with null and normalize -0 to 0."""
    return _without_negative_zero(
        nullif(nullif(number, lit(float("inf"))), lit(float("-inf")))
    )


def _without_negative_zero(number: Column) -> Column:
    return number + 0.0


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip decimal, without scientific notation: 25, 0.15, 10000000."""
    as_string = number.cast("string")
    is_small_integer = (number == rint(number)) & (F.abs(number) < 10.0**_SAFE_DIGITS)
    is_short_decimal = (length(as_string) <= _SAFE_DIGITS + 1) & ~as_string.contains(
        "E"
    )
    return (
        when(number.isNull() | is_small_integer, number.cast("bigint").cast("string"))
        .when(is_short_decimal, as_string)
        .otherwise(concat(_sign(number), _shortest_round_trip_string(F.abs(number))))
    )


def _sign(number: Column) -> Column:
    return when(number < 0, "-").otherwise("")


def _shortest_round_trip_string(magnitude: Column) -> Column:
    """Format with the lowest precision that round-trips. A cast would use an exponent and may add extra digits."""
    min_digits = when(magnitude < sys.float_info.min, 1).otherwise(_SAFE_DIGITS)
    formats = transform(
        sequence(min_digits, lit(_ROUND_TRIP_DIGITS)),
        lambda n: format_string("%%.%de", n - 1),
    )
    candidates = transform(formats, lambda fmt: printf(fmt, magnitude))
    lossless = F.filter(candidates, lambda text: text.try_cast("double") == magnitude)
    return get(transform(lossless, _expand_scientific_notation), 0)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|e.*", "")
    exponent = substring_index(scientific, "e", -1).try_cast("int")
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    return strip_trailing_zeros(
        overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    )


def strip_trailing_zeros(text: Column) -> Column:
    """Strip trailing zeros, then any trailing decimal point. The input must contain a decimal point."""
    return rtrim(rtrim(text, lit("0")), lit("."))


def format_local_number(value: Column, decimals: int = 2) -> Column:
    """Format a decimal with dot thousands separators and a decimal comma: ``1.234,5``. Null is shown as a dash."""
    pattern = "#,##0." + "#" * decimals if decimals else "#,##0"
    magnitude = call_function(
        "format_number", F.round(F.abs(value), decimals), lit(pattern)
    )
    return coalesce(concat(_sign(value), translate(magnitude, ",.", ".,")), lit("-"))


def percent_change(old: Column, new: Column) -> Column:
    """Return the percent change relative to the signed old value. Any change from 0 is reported as 100."""
    return (
        when(
            old != 0,
            _without_negative_zero(
                (new - old).cast("double") / old.cast("double") * 100
            ),
        )
        .when((old == 0) & (new == 0), 0.0)
        .when((old == 0) & (new != 0), 100.0)
    )
