"""Detect and redact personal data (PII) using regex patterns for four kinds, supplemented by a trained tagger.

The patterns have high precision, but miss phone numbers without a country code, mistyped card numbers, and names. The
tagger covers those cases. It never removes or shortens a pattern match.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from yearbook.llm.tagger import SPANS_SCHEMA, Span, SpanTagger
from yearbook.llm.texts import TextBatch, map_text_batches, to_struct_array

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and lookbehinds keep the search linear on very long words without changing what matches.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_EMAIL_FROM_WORD_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_LISTS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return each document's id, its ``pattern_spans``, and the ``tagged_spans`` not fully covered by them.

    Spans have ``kind``, ``start`` and ``end`` (code point offsets, end exclusive) and are ordered by kind, then start.
    Both lists are empty for null or empty text, and long texts are scanned in full. Duplicate rows and rows with a
    null id each produce a row, empty input produces none, and other columns are ignored.
    """

    def detect_batch(texts: TextBatch) -> pa.Array:
        matched, tagged = _detect_spans(texts, tagger)
        return to_struct_array(
            pattern_spans=pa.array(matched, _SPAN_LISTS),
            tagged_spans=pa.array(tagged, _SPAN_LISTS),
        )

    detections = map_text_batches(
        detect_batch,
        f"pattern_spans {SPANS_SCHEMA}, tagged_spans {SPANS_SCHEMA}",
        "text",
    )
    return documents.select("doc_id", detections.alias("found")).select(
        "doc_id", "found.*"
    )


def redact(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and labelled with the first span's kind. Text without PII, including null, is unchanged.
    """

    def redact_batch(texts: TextBatch) -> pa.Array:
        all_spans = [
            matched + tagged
            for matched, tagged in zip(*_detect_spans(texts, tagger), strict=True)
        ]
        rows = zip(texts.strings, all_spans, strict=True)
        return pa.array(
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in rows
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text", coalesce(map_text_batches(redact_batch, "string", "text"), "text")
    )


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation.

    IP address octets must be at most 255, card numbers must have 16 to 19 digits and pass the Luhn check, and phone
    numbers must have 8 to 15 digits.
    """
    matches_by_kind = (
        _find_emails(text) if "@" in text else (),
        (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return [
        (kind, *match.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind, strict=True)
        for match in matches
    ]


def _detect_spans(
    texts: TextBatch, tagger: SpanTagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return each text's pattern spans and the tagger spans that they do not fully cover."""
    matched = [[] for _ in range(len(texts))]
    tagged = [[] for _ in range(len(texts))]
    is_digit_or_at = ((texts.data >= ord("0")) & (texts.data <= ord("9"))) | (
        texts.data == ord("@")
    )
    for row in np.flatnonzero(texts.count(is_digit_or_at)):
        matched[row] = pattern_spans(texts.strings[row].as_py())
    for row, spans in tagger.spans(texts).items():
        covered = np.zeros(texts.bounds[row + 1] - texts.bounds[row], bool)
        for _, start, end in matched[row]:
            covered[start:end] = True
        tagged[row] = sorted(
            (kind, start, end)
            for kind, start, end in spans
            if not covered[start:end].all()
        )
    return matched, tagged


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches that begin at the start of a word or immediately after the previous match."""
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_FROM_WORD_START.search(
        text, position
    ):
        yield match
        position = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _is_card(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
