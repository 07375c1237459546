"""Smith-Waterman local alignment of word sequences, vectorized over a batch of pairs."""

import numpy as np

from changelake.llm.arrays import (
    sizes_to_offsets,
    reduce_over_runs,
    sizes_to_row_indices,
    ranges,
)

MATCH, MISMATCH, GAP = 2, -1, -1
# Exclusive upper bound on the passage words per item word that an alignment with a positive score can span.
MAX_SPAN_RATIO = 1 + MATCH // -GAP

# Each DP cell packs its score into the high bits and its alignment's start column into the low bits.
_START_BITS = 28


def align(
    items: np.ndarray,
    item_offsets: np.ndarray,
    passages: np.ndarray,
    passage_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align each item with its passage and return the best local score and its start and end in the passage.

    Items and passages must be non-empty. Passages are concatenated into one row of the DP matrix, sorted
    by descending item length, so the row shrinks as the shorter items finish.
    """
    item_lens = np.diff(item_offsets)
    passage_lens = np.diff(passage_offsets)
    order = np.argsort(-item_lens, kind="stable")
    item_lens = item_lens[order]
    passage_lens = passage_lens[order]
    item_starts = item_offsets[order]
    words = passages[ranges(passage_offsets[order], passage_lens)]
    offsets = sizes_to_offsets(passage_lens)

    columns = np.arange(len(words))
    zero_cells = columns + 1
    # Horizontal gaps are scored with a cumulative max over this bias, which jumps between passages to isolate them.
    gap_bias = (
        -GAP * columns + MATCH * item_lens[0] * sizes_to_row_indices(passage_lens)
    ) << _START_BITS
    row, best = zero_cells, zero_cells.copy()
    for i in range(item_lens[0]):
        num_active = np.count_nonzero(item_lens > i)
        width = offsets[num_active]
        diagonal = np.roll(row[:width], 1)
        diagonal[offsets[:num_active]] = offsets[:num_active]
        diagonal += MISMATCH << _START_BITS
        is_match = words[:width] == np.repeat(
            items[item_starts[:num_active] + i], passage_lens[:num_active]
        )
        diagonal[is_match] += (MATCH - MISMATCH) << _START_BITS
        row = np.maximum(
            np.maximum(diagonal, row[:width] + (GAP << _START_BITS)), zero_cells[:width]
        )
        np.maximum(best[:width], row, out=best[:width])
        row = np.maximum.accumulate(row + gap_bias[:width]) - gap_bias[:width]

    is_best = best == reduce_over_runs(np.maximum, best, offsets)
    last_columns = np.minimum.reduceat(
        np.where(is_best, columns, len(words)), offsets[:-1]
    )
    scores, first_columns = np.divmod(best[last_columns], 2**_START_BITS)
    inverse = np.argsort(order)
    return (
        scores[inverse],
        (first_columns - offsets[:-1])[inverse],
        (last_columns + 1 - offsets[:-1])[inverse],
    )
