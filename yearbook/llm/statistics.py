"""Surface-level text statistics: word, character class and repetition counts."""

import string

import numpy as np

from yearbook.llm.texts import (
    TextSegments,
    TextBatch,
    count_per_group,
    dictionary_encode,
    group_indices,
    split_words,
)

# ASCII characters by class. Unlisted ASCII characters are "other", and non-ASCII characters are "wide".
_ASCII_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\v\f\r",
    "newline": "\n",
    "stop": ".",
    "pause": ",;:",
    "outcry": "!?",
    "symbol": "#*$%&<>",
    "bar": "|",
    "bracket": "()[]{}",
    "quote": "\"'`",
    "dash": "-_=+/\\",
}
CHARACTER_CLASSES = (*_ASCII_CLASSES, "other", "wide")


def count_character_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count characters by class in each UTF-8 byte range between consecutive ``offsets``."""
    byte_to_class = np.full(256, CHARACTER_CLASSES.index("other"))
    for class_id, chars in enumerate(_ASCII_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    ignored_class = len(CHARACTER_CLASSES)
    byte_to_class[0x80:0xC0], byte_to_class[0xC0:] = (
        ignored_class,
        CHARACTER_CLASSES.index("wide"),
    )
    bins = (
        group_indices(offsets) * (ignored_class + 1)
        + byte_to_class[data[offsets[0] : offsets[-1]]]
    )
    return np.bincount(
        bins, minlength=(len(offsets) - 1) * (ignored_class + 1)
    ).reshape(-1, ignored_class + 1)[:, :ignored_class]


def in_repeated_trigram(words: TextSegments, word_ids: np.ndarray) -> np.ndarray:
    """Flag words in trigrams that occur more than once in the same text. ``word_ids`` are dictionary-encoded words."""
    vocab_size = word_ids.max(initial=0) + 1
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    bigram_ids, _ = dictionary_encode(
        (words.owners[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigram_ids, _ = dictionary_encode(bigram_ids * vocab_size + word_ids[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(words), bool)
    mask[repeated_starts] = mask[repeated_starts + 1] = mask[repeated_starts + 2] = True
    return mask


def mark_duplicates_in_group(
    group_ids: np.ndarray, value_ids: np.ndarray
) -> np.ndarray:
    """Flag duplicate values within each group, excluding the first occurrence."""
    pair_ids, _ = dictionary_encode(
        group_ids * (value_ids.max(initial=0) + 1) + value_ids
    )
    return np.diff(np.maximum.accumulate(pair_ids), prepend=-1) == 0


def document_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    """Return per-text counts for each character class, keyed by class name, plus the following counts.

    - ``n_words`` and ``word_chars``: words, and the code points they contain.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated trigrams, including the first occurrence.
    - ``n_echo_words``: words identical to the preceding word.
    """
    words = split_words(texts)
    word_ids, _ = dictionary_encode(words.contents())
    repeats_previous = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    lines = TextSegments(texts, texts.data == 0x0A)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    class_counts = dict(
        zip(
            CHARACTER_CLASSES,
            count_character_classes(texts.data, texts.bounds).T,
            strict=True,
        )
    )
    return class_counts | {
        "n_words": np.diff(words.bounds),
        "word_chars": sum(class_counts.values())
        - class_counts["space"]
        - class_counts["newline"],
        "n_symbols": class_counts["symbol"] + class_counts["bar"],
        "n_lines": count_per_group(has_word, lines.bounds),
        "n_dup_lines": count_per_group(
            has_word
            & mark_duplicates_in_group(
                lines.owners, dictionary_encode(lines.contents())[0]
            ),
            lines.bounds,
        ),
        "n_repeat_words": count_per_group(
            in_repeated_trigram(words, word_ids), words.bounds
        ),
        "n_echo_words": count_per_group(repeats_previous, words.bounds),
    }
