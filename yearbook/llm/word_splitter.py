"""Vectorized pre-tokenization: split batches of text into the words within which byte-level BPE applies merges.

A word is a run of letters, digits or other symbols with an optional leading space, an English contraction suffix, or
any remaining whitespace. Comparing the classes of adjacent characters finds the same boundaries as the tokenizer's
regex at a fraction of the cost.
"""

import re

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from yearbook.llm.texts import TextBatch, to_binary_array, to_list_array

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_MARK, _LETTER, _NUMBER, _SPACE = range(4)

# Letters, numbers and whitespace only occur in the first four Unicode planes.
_CLASSIFIED_CODE_POINTS = 0x40000


class WordSplitter:
    """Byte-level pre-tokenizer that treats every occurrence of an added token as a single word."""

    def __init__(self, added_tokens: list[str]) -> None:
        self._added = re.compile(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._classes = _character_classes()

    def split(self, batch: TextBatch) -> pa.Array:
        """Split each text into a list of UTF-8 encoded words that concatenate back to the original text."""
        text = batch.data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(np.append(~batch.is_continuation(), True))
        bounds = np.searchsorted(byte_offsets, batch.bounds).tolist()
        added_spans = [
            match.span()
            for span in zip(bounds, bounds[1:])
            for match in self._added.finditer(text, *span)
        ]

        # The edges of texts and added tokens are hard boundaries: no splitting rule looks across them.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[[*bounds, *(offset for span in added_spans for offset in span)]] = (
            True
        )
        is_start = is_boundary | _mark_word_starts(
            code_points, self._classes.take(code_points, mode="clip"), is_boundary
        )
        _split_contractions(code_points, is_start, is_boundary)
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        return to_list_array(
            to_binary_array(batch.data, byte_offsets[starts]),
            np.searchsorted(starts, bounds),
        )


def _mark_word_starts(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word start positions, ignoring contractions."""
    is_start = np.zeros(len(is_boundary), bool)
    is_start[1:-1] = (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    # The last character of a whitespace run starts a new word, unless a hard boundary follows.
    is_start[:-2] |= (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    return is_start


def _split_contractions(
    code_points: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Update ``is_start`` in place so that a word-initial apostrophe and its contraction suffix form one word."""
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the ``tokenizers`` regex engine, since Python may ship an older Unicode version.
    """
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, _CLASSIFIED_CODE_POINTS)])
    )
    classes = np.full(_CLASSIFIED_CODE_POINTS, _MARK, np.uint8)
    for class_id, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
            characters
        )
        classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = class_id
    return classes
