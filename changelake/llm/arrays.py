"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored contiguously in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``ufunc`` and repeat the result for each of its elements. Runs must be non-empty."""
    return np.repeat(ufunc.reduceat(values, offsets[:-1]), np.diff(offsets))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def portions(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices that each total about ``target_size``, without splitting any row."""
    return (
        slice(*span)
        for span in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the bytes of ``data``, delimited by ascending ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read each eight-byte sliding window of ``data`` as a big-endian unsigned integer."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
