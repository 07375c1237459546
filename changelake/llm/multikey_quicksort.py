"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized across all active partitions."""

import numpy as np

from changelake.llm.arrays import sizes_to_offsets, ranges

_TOKEN_BYTES = 8


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows of a byte matrix, and the boundaries of each run of equal rows.

    Each step does a three-way partition around a pivot on one 8-byte token. Only rows equal to the
    pivot advance to the next token, so a common prefix is never compared twice.
    """
    num_rows = len(strings)
    tokens = _token_columns(strings)
    order = np.arange(num_rows)
    is_boundary = np.zeros(num_rows + 1, bool)
    is_boundary[num_rows] = True
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [num_rows], [0]])
    while True:
        is_boundary[starts] = True
        is_active = (sizes > 1) & (depths < len(tokens))
        if not is_active.any():
            return order, np.flatnonzero(is_boundary)
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]

        offsets = sizes_to_offsets(sizes)[:-1]
        row_indices = order[ranges(starts, sizes)]
        current_tokens = tokens.take(row_indices + np.repeat(depths * num_rows, sizes))
        a, b, c = current_tokens[
            offsets + (rng.random((3, 1)) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(np.clip(a, np.minimum(b, c), np.maximum(b, c)), sizes)

        masks = (
            current_tokens < pivots,
            current_tokens == pivots,
            current_tokens > pivots,
        )
        num_less, num_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )
        starts = np.concatenate(
            [starts, starts + num_less, starts + num_less + num_equal]
        )
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        depths = np.concatenate([depths, depths + 1, depths])
        order[ranges(starts, sizes)] = row_indices[
            np.concatenate([np.flatnonzero(mask) for mask in masks])
        ]


def _token_columns(strings: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``d`` holds each string's ``d``-th token as an order-preserving integer."""
    padded = np.pad(strings, [(0, 0), (0, -strings.shape[1] % _TOKEN_BYTES)])
    return np.ascontiguousarray(padded).view(">u8").T.astype(np.uint64, order="C")
