"""Batch encoding with the ``tokenizers`` library, encoding each distinct word only once when that is safe."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from changelake.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    factorize,
    flatten_lists,
)
from changelake.llm.texts import Texts

_CACHED_WORDS, _LONGEST_CACHED_WORD = 2**19, 64
_WORDS_PER_CALL = 2000
# Detects tokenizers that depend on whitespace or cross word boundaries: they encode this differently word by word.
_PROBE_TEXT = " One, two.\n\nIt's  3.5,\tor e.g. x.y,z... (Été).\r\n\x0b\x0c'tis - a.'s b,\u0301 \u0301 "


class TokenEncoder:
    """Per-worker encoder that converts texts to a flat array of token ids and per-text offsets."""

    def __init__(self, tokenizer: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array(
            [
                " ".join(
                    [
                        _PROBE_TEXT,
                        *map(str, self._tokenizer.get_added_tokens_decoder().values()),
                    ]
                )
            ]
        )
        self.is_word_wise = np.array_equal(
            self._by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._by_word(column) if self.is_word_wise else self._whole(column)

    def _whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in column.to_pylist()
        ]
        return flatten_lists(pa.array(ids, pa.list_(pa.int32())))

    def _by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = _separate_punctuation(Texts.of(column))
        word_indices, unique_words = factorize(texts.words)
        packed_ids = pc.binary_join(
            to_list_array(
                self._look_up(unique_words).take(word_indices), texts.word_bounds
            ),
            b"",
        )
        ids = np.frombuffer(b"".join(packed_ids.to_pylist()), np.int32)
        return ids, sizes_to_offsets(
            pc.binary_length(packed_ids).to_numpy() // ids.itemsize
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids. Caches the first words seen, which include the frequent ones."""
        cache = self._known_words
        keys = words.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(cache.get, keys), object, len(keys))
        misses = np.flatnonzero(np.equal(packed_ids, None))
        is_alpha = pc.utf8_is_alpha(
            words.take(misses).view(pa.large_string())
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_alpha], self._encode_plain_words),
            (misses[~is_alpha], self._encode_words),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                packed_ids[batch_indices] = _pack_ids(
                    *encode(b" ".join(keys[batch_indices]).decode(), len(batch_indices))
                )
        cacheable_indices = misses[
            pc.binary_length(words).to_numpy()[misses] <= _LONGEST_CACHED_WORD
        ]
        if len(cache) < _CACHED_WORDS:
            cache.update(zip(keys[cacheable_indices], packed_ids[cacheable_indices]))
        return pa.array(packed_ids, pa.binary())

    def _encode_plain_words(
        self, joined_words: str, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words, skipping token-to-word alignment if end-of-word suffixes mark the boundaries."""
        ids = np.array(
            self._tokenizer.encode_batch_fast([joined_words], add_special_tokens=False)[
                0
            ].ids,
            np.int32,
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends))
            if len(ends) == num_words
            else self._encode_words(joined_words, num_words)
        )

    def _encode_words(
        self, joined_words: str, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            joined_words.split(" "), is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32), np.searchsorted(
            encoding.word_ids, np.arange(num_words + 1)
        )


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split ``ids`` at ``offsets`` and serialize each slice to bytes."""
    return to_binary_array(ids, ids.itemsize * offsets).to_numpy(zero_copy_only=False)


def _separate_punctuation(texts: Texts) -> Texts:
    """Insert a space between a lowercase letter and a full stop or comma, leaving far fewer distinct words."""
    is_punctuation = (texts.data == ord(".")) | (texts.data == ord(","))
    positions = np.flatnonzero(texts.between("a", "z")[:-1] & is_punctuation[1:]) + 1
    return Texts(
        np.insert(texts.data, positions, ord(" ")),
        texts.bounds + np.searchsorted(positions, texts.bounds),
    )
