"""Column expressions for trimming, normalizing and truncating text."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    floor,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sha2,
    split,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

# Characters treated as whitespace: ASCII whitespace, Unicode separators and the byte-order mark.
WHITE_SPACE = (
    "\t\n\v\f\r "
    "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
    "\ufeff"
)

_EMAIL_CHAR_PATTERN = r"[^@\s\p{Z}\x{FEFF}]"

# Unicode composes Hangul syllables in order from 19 initials, 21 vowels and 28 finals (index 0 means no final).
_HANGUL_SYLLABLE_PATTERN = r"[\x{AC00}-\x{D7A3}]"
_FIRST_SYLLABLE = 0xAC00
_INITIALS = "".join(map(chr, range(0x1100, 0x1113)))
_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_FINALS = "".join(map(chr, range(0x11A7, 0x11C3)))

_DIGEST_BYTES = 32


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return clean_text(text).isNull()


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return coalesce(text, lit("")) != ""


def is_email_address(text: Column | str) -> Column:
    """Check for a non-empty local part, exactly one ``@``, a dot inside the domain and no whitespace."""
    return regexp_like(
        text, lit(rf"(?s)\A{_EMAIL_CHAR_PATTERN}++@(?=.+\..){_EMAIL_CHAR_PATTERN}++\z")
    )


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def truncate_label(text: Column, max_length: int) -> Column:
    """Truncate labels longer than ``max_length`` to that length, including a trailing ``...``."""
    if max_length < 3:
        raise ValueError(
            f"A shortened label needs room for three dots, got max_length={max_length}"
        )
    return when(
        length(text) > max_length, concat(text.substr(1, max_length - 3), lit("..."))
    ).otherwise(text)


def fold(text: Column | str) -> Column:
    """Normalize text to a case- and accent-insensitive comparison key.

    Letters are canonically decomposed, stripped of combining marks and lowercased. Spark's accent-insensitive
    collation is not equivalent: it also equates superscript and plain digits and ignores invisible characters.
    """
    composed, base_letters = _base_letter_mapping()
    text = F.col(text) if isinstance(text, str) else text
    decomposed = when(
        text.rlike(_HANGUL_SYLLABLE_PATTERN),
        array_join(transform(split(text, ""), _decompose_hangul), ""),
    )
    unaccented = regexp_replace(
        translate(decomposed.otherwise(text), composed, base_letters), r"\p{M}", ""
    )
    is_ascii = octet_length(text) == length(text)
    return lower(when(is_ascii, text).otherwise(unaccented))


def words(text: Column | str) -> Column:
    """Split text into alphanumeric tokens."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def digest(*cols: Column) -> Column:
    """Hash the columns into a null-safe 32-byte composite key.

    The key is never null and is cheaper to shuffle, sort and join on than the original labels.
    """
    return coalesce(
        unhex(sha2(to_json(array(*(col.cast("string") for col in cols))), 256)),
        lit(b""),
    )


def pack_key(key: str) -> Column:
    """Encode a string key as binary, halving the size of a hex SHA-256. Other keys are padded to avoid collisions."""
    padded = concat(lit(bytes(_DIGEST_BYTES + 1)), F.col(key).cast("binary"))
    return when(
        F.col(key).rlike(rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z"), unhex(key)
    ).otherwise(padded)


def unpack_key(packed: str) -> Column:
    """Decode the output of ``pack_key`` back to the original string."""
    unpadded = substr(packed, lit(_DIGEST_BYTES + 2)).cast("string")
    return when(length(packed) == _DIGEST_BYTES, lower(F.hex(packed))).otherwise(
        unpadded
    )


def _decompose_hangul(character: Column) -> Column:
    """Decompose a Hangul syllable into its two or three jamo. Other characters are unchanged."""
    syllable_index = F.ascii(character) - _FIRST_SYLLABLE
    initial_vowel_index = floor(syllable_index / len(_FINALS))
    final_index = syllable_index % len(_FINALS)
    jamo = concat(
        substr(lit(_INITIALS), floor(initial_vowel_index / len(_VOWELS)) + 1, lit(1)),
        substr(lit(_VOWELS), initial_vowel_index % len(_VOWELS) + 1, lit(1)),
        substr(lit(_FINALS), final_index + 1, least(final_index, lit(1))),
    )
    return when(character.rlike(_HANGUL_SYLLABLE_PATTERN), jamo).otherwise(character)


@cache
def _base_letter_mapping() -> tuple[str, str]:
    """Return ``translate`` arguments mapping each character whose NFD form is a letter plus any marks to that letter."""
    mapping = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        parts = unicodedata.normalize("NFD", character)
        letters = [
            part for part in parts if not unicodedata.category(part).startswith("M")
        ]
        if len(letters) == 1 and letters[0] != character:
            mapping[character] = letters[0]
    return "".join(mapping), "".join(mapping.values())
