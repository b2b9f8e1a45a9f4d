"""Encode full texts several times faster than the ``tokenizers`` library, with identical token ids.

The library spends most of its time normalizing and splitting repeated words. Two fast paths avoid that work. Each is
first validated on a probe text, and a tokenizer that fails the check falls back to regular encoding.
"""

import array
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from yearbook.llm.texts import (
    TextBatch,
    to_binary_array,
    flatten_bytes,
    dictionary_encode,
)

# Per-encoder cache limits on word count and word size. A full cache uses about 100 MB.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_BOUNDARY_PUNCTUATION = ".,;:!?"

# Word-by-word encoding requires these pipe-delimited parts to tokenize the same separately as when concatenated.
_PROBE_TEXT = "Of| the| 12| 3| don't|  stop|.|\n\nNew| York|,|\t(é)| -| -|\r\n x|.com|,'s| É|!| A|;| b|:| c|?!| \n"

# Excludes the dotted capital I, which lowercases to a letter plus a combining mark.
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x250)) if letter.lower().isalpha()
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


class CachingEncoder:
    """A tokenizer wrapper with a word cache. Ids are little-endian uint32, and no special tokens are added."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, self._known = tokenizer, {}
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        has_conflicting_tokens = any(
            token.isalpha() or re.search(rf"[\s{_BOUNDARY_PUNCTUATION}]", token)
            for token in added_tokens
        )

        parts = _PROBE_TEXT.split("|")
        self._keeps_words_apart = not has_conflicting_tokens and all(
            sum(map(tokenize, parts), []) == tokenize("".join(parts))
            for tokenize in (self._words, self._ids)
        )
        alphabet = f" {_LATIN_LETTERS}"
        self._spelling = {
            ord(character): "".join(self._words(character)) for character in alphabet
        }
        self._spells_by_letter = not has_conflicting_tokens and all(
            self._words(word) == [word.translate(self._spelling)]
            for word in (alphabet, _LATIN_LETTERS[::-1])
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat byte buffer, with the offsets of each text.

        If tokens never cross word boundaries, only uncached words are encoded.
        """
        if not self._keeps_words_apart:
            return flatten_bytes(
                pa.array(self.encode_each(texts.strings.to_pylist()), pa.large_binary())
            )
        boundaries = _find_word_boundaries(texts)
        indices, words = dictionary_encode(to_binary_array(texts.data, boundaries))
        ids = self._recall(words.to_numpy(zero_copy_only=False).tolist())
        data, offsets = flatten_bytes(pa.array(ids, pa.large_binary()).take(indices))
        return data, offsets[np.searchsorted(boundaries, texts.bounds)]

    def encode_each(self, strings: list[str]) -> list[bytes]:
        """Encode each string. Plain words that only need a per-character mapping are passed directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling

        def encode_string(string: str) -> list[int]:
            if self._spells_by_letter and _PLAIN_WORD.fullmatch(string):
                return [token.id for token in tokenize(string.translate(char_map))]
            return self._ids(string)

        return [array.array("I", encode_string(string)).tobytes() for string in strings]

    def _recall(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        ids = list(map(cache.get, words))
        misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, encoded in zip(
            misses,
            self.encode_each([words[index].decode() for index in misses]),
            strict=True,
        ):
            ids[index] = encoded
            if (
                len(cache) < _MAX_CACHED_WORDS
                and len(words[index]) <= _MAX_CACHED_WORD_BYTES
            ):
                cache[words[index]] = encoded
        return ids

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the words passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return byte offsets of text boundaries, whitespace runs that start with ASCII, and punctuation after a letter."""
    data, is_space = texts.data, texts.is_space()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    for byte in _WIDE_SPACE_BYTES:
        is_boundary[2:] &= data[:-1] != byte

    punct_offsets = (
        np.flatnonzero(
            np.isin(
                data[2:],
                np.frombuffer(_BOUNDARY_PUNCTUATION.encode(), np.uint8),
                kind="sort",
            )
        )
        + 2
    )
    prev_byte = data[punct_offsets - 1]
    lower = data[punct_offsets - 1] | 0x20
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_accented = (
        (data[punct_offsets - 2] == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    )
    is_boundary[
        punct_offsets[is_accented | ((lower >= ord("a")) & (lower <= ord("z")))]
    ] = is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
