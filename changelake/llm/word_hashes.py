"""Convert texts to sequences of word hashes, ignoring case, accents, punctuation and whitespace."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from changelake.llm.arrays import sizes_to_offsets, ranges, splitmix64

_BMP_SIZE = 0x10000
# Kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_FIRST, _UNSPACED_LAST = 0x3040, 0x9FFF
_HASH_BASE = 0x100000001B3


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts. The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def ngram_counts(self, length: int) -> np.ndarray:
        return np.maximum(np.diff(self.bounds) - length + 1, 0)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and bigint hash of each n-gram of ``length`` words. N-grams never span texts."""
        starts = ranges(self.bounds[:-1], self.ngram_counts(length))
        ngram_hashes = np.zeros(max(len(self.hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            ngram_hashes = (
                ngram_hashes * np.uint64(_HASH_BASE)
                + self.hashes[offset : offset + len(ngram_hashes)]
            )
        return starts, ngram_hashes[starts].view(np.int64)


class WordHasher:
    """Split texts into words (runs of letters and digits) and hash each normalized word."""

    def __init__(self):
        self.folded = np.zeros(sys.maxunicode + 1, np.uint32)
        self.folded[:_BMP_SIZE] = [_fold(codepoint) for codepoint in range(_BMP_SIZE)]

    def __call__(self, column: pa.Array) -> HashedWords:
        texts = [
            (text or b"").decode(errors="replace") + " "
            for text in column.cast(pa.large_binary()).to_pylist()
        ]
        codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        non_bmp = np.unique(codepoints[codepoints >= _BMP_SIZE])
        self.folded[non_bmp] = [_fold(codepoint) for codepoint in non_bmp]
        codepoints = self.folded[codepoints]

        is_word_start = codepoints != 0
        is_joinable = is_word_start & (
            codepoints - np.uint32(_UNSPACED_FIRST) > _UNSPACED_LAST - _UNSPACED_FIRST
        )
        is_word_start[1:] &= ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(is_word_start)
        # Polynomial hash of the code points, rebased to the start of each word. Separators contribute zero.
        powers = np.full(len(codepoints), _HASH_BASE, np.uint64).cumprod()
        inverse_powers = powers[::-1][starts] * np.uint64(
            pow(_HASH_BASE, -len(codepoints), 2**64)
        )
        hashes = splitmix64(
            np.add.reduceat(codepoints * powers, starts) * inverse_powers
        )
        return HashedWords(
            hashes,
            np.searchsorted(starts, sizes_to_offsets([len(text) for text in texts])),
        )


def _fold(codepoint: int) -> int:
    """Return the code point of a character's case-folded base letter, or zero for a word separator."""
    character = chr(codepoint)
    if unicodedata.category(character)[0] not in "LNM":
        return 0
    base, *marks = unicodedata.normalize("NFKD", character)
    return (
        ord(base.casefold()[0]) if all(map(unicodedata.combining, marks)) else codepoint
    )
