"""Per-text counts of words, character classes and repetition."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from changelake.llm.arrays import to_binary_array, to_struct_array, factorize
from changelake.llm.texts import Texts, map_texts

# Maps each output field to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": ".,;:!?",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_REPEAT_WINDOW_WORDS = 3

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column with the ``COUNT_FIELDS``, all zero for null text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by trigrams that occur more than once in the text.
    """
    return map_texts(text, _count, ", ".join(f"{name} bigint" for name in COUNT_FIELDS))


def _count(texts: Texts) -> pa.StructArray:
    is_char_start = (texts.data & 0xC0) != 0x80
    n_lines, n_distinct_lines = _count_lines(texts)
    return to_struct_array(
        n_words=texts.word_counts,
        word_chars=texts.total(is_char_start & ~texts.is_space),
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(texts),
        **_count_characters(texts),
    )


def _count_characters(texts: Texts) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = byte_to_class[texts.data]
    return {
        name: texts.total(class_ids == class_id)
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }


def _count_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    line_offsets = np.append(0, np.flatnonzero(texts.data == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(texts.word_spans[:, 0], line_offsets)) > 0
    line_ids = factorize(to_binary_array(texts.data, line_offsets))[0][has_word]
    text_indices = (
        np.searchsorted(texts.bounds, line_offsets[:-1][has_word], "right") - 1
    )
    deduped_text_indices = np.unique(line_ids * len(texts) + text_indices) % len(texts)
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _count_repeated_words(texts: Texts) -> np.ndarray:
    word_ids, vocabulary = factorize(texts.words)
    ngram_starts = texts.windows(_REPEAT_WINDOW_WORDS)
    # Group n-grams by source text, then refine the groups word by word, dropping singletons at each step.
    group_ids = texts.word_owners[ngram_starts]
    for offset in range(_REPEAT_WINDOW_WORDS):
        group_ids, _ = factorize(
            group_ids * len(vocabulary) + word_ids[ngram_starts + offset]
        )
        has_duplicate = np.bincount(group_ids)[group_ids] > 1
        ngram_starts = ngram_starts[has_duplicate]
        group_ids = group_ids[has_duplicate]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[ngram_starts[:, None] + np.arange(_REPEAT_WINDOW_WORDS)] = True
    return np.bincount(texts.word_owners[is_repeated], minlength=len(texts))
