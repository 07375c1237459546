"""Vectorized byte and word operations on batches of text, with helpers for size-bounded chunking."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from changelake.llm.arrays import to_binary_array, sizes_to_row_indices, portions

# Bytes of text a task processes at a time, chosen so its arrays stay small and fit in the CPU cache.
CHUNK_BYTES = 2**20


class Texts:
    """A batch of newline-terminated UTF-8 texts in a single buffer. Nulls are treated as empty.

    Text ``i``, including its newline, is ``data[bounds[i]:bounds[i + 1]]``. A word is a run of bytes
    other than ASCII whitespace.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.bounds = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        _, offsets_buffer, data = terminated.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(terminated) + 1)
        return cls(np.frombuffer(data, np.uint8, offsets[-1]), offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in the inclusive ASCII range ``low`` to ``high``."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum per-byte values for each text."""
        return np.add.reduceat(
            per_byte, self.bounds[:-1], dtype=np.result_type(per_byte, np.int64)
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.bounds)

    def single_spaced(self) -> "Texts":
        """Normalize whitespace by joining each text's words with a single space."""
        word_lists = pa.LargeListArray.from_arrays(self.word_bounds, self.words)
        return Texts.of(pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())))

    @cached_property
    def is_space(self) -> np.ndarray:
        return (self.data == ord(" ")) | self.between("\t", "\r")

    @cached_property
    def word_spans(self) -> np.ndarray:
        """Start and end byte offsets of each word in the buffer."""
        return np.flatnonzero(np.diff(self.is_space, prepend=True)).reshape(-1, 2)

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Offsets into ``words``: text ``i`` contains ``words[word_bounds[i]:word_bounds[i + 1]]``."""
        return np.searchsorted(self.word_spans[:, 0], self.bounds)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    @cached_property
    def word_owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return sizes_to_row_indices(self.word_counts)

    @cached_property
    def words(self) -> pa.Array:
        words_and_separators = to_binary_array(
            self.data, np.append(self.word_spans, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def windows(self, length: int) -> np.ndarray:
        """Return the first word's index for each n-gram of ``length`` words that lies within a single text."""
        end_text_indices = self.word_owners[length - 1 :]
        return np.flatnonzero(
            self.word_owners[: len(end_text_indices)] == end_text_indices
        )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for rows in text_chunk_slices(batch["text"], chunk_bytes):
            yield batch[rows]


def text_chunk_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    return portions(pc.binary_length(column).fill_null(0).to_numpy(), chunk_bytes)


def map_texts(
    text: Column | str,
    func: Callable[[Texts], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks of about ``chunk_bytes`` bytes."""

    @arrow_udf(return_type)
    def map_texts_udf(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(Texts.of(column[rows]))
                for rows in text_chunk_slices(column, chunk_bytes)
            ]
        )

    return map_texts_udf(text)
