"""Suffix extraction for a sparse suffix array that finds every repeated substring of a given length.

Each window of that length has an anchor (minimizer): the position whose prefix, the next ``lead``
bytes, has the lowest hash. The anchor depends only on the window's bytes, so equal windows have it
at the same offset. Adjacent windows usually share an anchor. It is therefore enough to sort the
suffixes that start at anchors, each with the surrounding bytes that its windows cover.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from changelake.llm.arrays import (
    sliding_uint64,
    reduce_over_runs,
    ranges,
    find_run_offsets,
)
from changelake.llm.multikey_quicksort import multikey_quicksort
from changelake.llm.packing import compress_array, decompress_array
from changelake.llm.texts import Texts

# The start position of a suffix, and how many bytes its windows extend to the left and right of it.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("version", "i8"),
        ("position", "i4"),
        ("left", "i2"),
        ("right", "i2"),
    ]
)

_SCAN_BYTES = 2**16
_POSITION_MASK = np.uint64(2**20 - 1)
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowConfig:
    """Sizes in bytes derived from the window ``length``."""

    length: int

    @property
    def lead(self) -> int:
        """Prefix length, chosen so unrelated texts rarely share a prefix. A longer one would need more anchors."""
        return max(8, 2 * self.length // 5)

    @property
    def slack(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.length - self.lead

    @property
    def context(self) -> int:
        return self.slack + self.length


@dataclass(frozen=True)
class Suffixes:
    """A ``LOCATION_DTYPE`` record and a row of context bytes per suffix, with the anchor in column ``slack``."""

    shape: WindowConfig
    places: np.ndarray
    contexts: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(
            self.shape, self.places.take(indices), self.contexts.take(indices, axis=0)
        )

    def leads(self) -> np.ndarray:
        prefix_bytes = self.contexts[:, self.shape.slack : self.shape.length]
        return np.ascontiguousarray(prefix_bytes).view(f"S{self.shape.lead}").ravel()

    def packed(self) -> tuple[bytes, bytes]:
        return compress_array(self.places), compress_array(
            self.contexts[_coverage_mask(self.shape, self.places)]
        )

    @classmethod
    def unpacked(
        cls,
        shape: WindowConfig,
        location_blocks: list[bytes],
        context_blocks: list[bytes],
    ) -> "Suffixes":
        """Decompress and concatenate packed blocks. Context bytes outside a suffix's windows are zero-filled."""
        locations = np.concatenate(
            [decompress_array(block, LOCATION_DTYPE) for block in location_blocks]
        )
        contexts = np.zeros((len(locations), shape.context), np.uint8)
        contexts[_coverage_mask(shape, locations)] = np.concatenate(
            [decompress_array(block, np.uint8) for block in context_blocks]
        )
        return cls(shape, locations, contexts)

    def sorted(self) -> tuple["Suffixes", np.ndarray]:
        """Return the sorted suffixes and a mask of those for which a smaller ``doc_id`` has identical windows."""
        slack = self.shape.slack
        extents = np.stack([self.places["left"], self.places["right"]], axis=1).view(
            np.uint8
        )
        sort_keys = np.hstack(
            [self.contexts[:, slack:], self.contexts[:, :slack], extents]
        )
        order, is_duplicate = _sort_and_flag_duplicates(
            sort_keys, self.places["doc_id"]
        )
        return self[order], is_duplicate

    def windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Compare individual windows, one anchor offset at a time.

        Yields the offset, the indices of the suffixes with a window at that offset, the window bytes,
        and a mask of the windows that also occur under a smaller ``doc_id``.
        """
        for offset in range(self.shape.slack + 1):
            has_window = (self.places["left"] >= offset) & (
                self.places["right"] >= self.shape.length - offset
            )
            rows = np.flatnonzero(has_window)
            if len(rows):
                start = self.shape.slack - offset
                window_bytes = self.contexts[rows, start : start + self.shape.length]
                order, is_duplicate = _sort_and_flag_duplicates(
                    window_bytes, self.places["doc_id"][rows]
                )
                yield offset, rows[order], window_bytes[order], is_duplicate


def extract_anchored_suffixes(
    texts: Texts,
    doc_ids: np.ndarray,
    versions: np.ndarray,
    shape: WindowConfig,
    block_bytes: int,
) -> Iterator[Suffixes]:
    """Yield the anchored suffixes that cover all windows of ``texts``, ``block_bytes`` windows at a time."""
    contexts = sliding_window_view(
        np.pad(texts.data, (shape.slack, shape.length)), shape.context
    )
    for block_start in range(0, len(texts.data), block_bytes):
        block_end = min(block_start + block_bytes, len(texts.data))
        scans = [
            _find_anchors(texts, pos, min(pos + _SCAN_BYTES, block_end), shape)
            for pos in range(block_start, block_end, _SCAN_BYTES)
        ]
        anchors, first_starts, last_starts = np.concatenate(scans, axis=1)
        text_indices = np.searchsorted(texts.bounds, anchors, "right") - 1
        locations = np.empty(len(anchors), LOCATION_DTYPE)
        locations["doc_id"], locations["version"] = (
            doc_ids[text_indices],
            versions[text_indices],
        )
        locations["position"] = anchors - texts.bounds[text_indices]
        locations["left"], locations["right"] = (
            anchors - first_starts,
            last_starts + shape.length - anchors,
        )
        yield Suffixes(shape, locations, contexts[anchors])


def _find_anchors(
    texts: Texts, begin: int, end: int, shape: WindowConfig
) -> np.ndarray:
    """Return the anchors of windows starting in ``[begin, end)``, with each anchor's first and last window start."""
    offsets = texts.bounds[
        np.searchsorted(texts.bounds, begin, "right")
        - 1 : np.searchsorted(texts.bounds, end)
        + 1
    ]
    lower_bounds = np.maximum(offsets[:-1], begin)
    upper_bounds = np.minimum(offsets[1:] - shape.length, end)
    starts = ranges(lower_bounds - begin, np.maximum(upper_bounds - lower_bounds, 0))
    if not len(starts):
        return np.empty((3, 0), np.int64)

    uint64_values = sliding_uint64(
        texts.data[begin : begin + starts[-1] + shape.length]
    )
    hashes = np.zeros(len(uint64_values) - (shape.lead - 8), np.uint64)
    for offset in [*range(0, shape.lead - 8, 8), shape.lead - 8]:
        hashes = (
            (hashes ^ hashes >> 32) + uint64_values[offset : offset + len(hashes)]
        ) * _HASH_FACTOR
    # Store the position in the low bits so the minimum also gives the argmin, with ties going to the leftmost.
    hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    num_compared = 1
    while num_compared <= shape.slack:
        step = min(num_compared, shape.slack + 1 - num_compared)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_compared = num_compared + step

    anchors = (hashes[starts] & _POSITION_MASK).view(np.int64)
    run_offsets = find_run_offsets(anchors)
    return begin + np.stack(
        [
            anchors[run_offsets[:-1]],
            starts[run_offsets[:-1]],
            starts[run_offsets[1:] - 1],
        ]
    )


def _coverage_mask(shape: WindowConfig, locations: np.ndarray) -> np.ndarray:
    """Return a mask of the context bytes covered by each suffix's windows."""
    before_column = np.tri(shape.context + 1, shape.context, -1, dtype=bool)
    before_end = before_column.take(shape.slack + locations["right"], axis=0)
    return before_end ^ before_column.take(shape.slack - locations["left"], axis=0)


def _sort_and_flag_duplicates(
    strings: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of ``strings`` and a mask, in that order, of those also found in a smaller ``doc_id``."""
    order, run_offsets = multikey_quicksort(strings)
    return order, doc_ids[order] > reduce_over_runs(
        np.minimum, doc_ids[order], run_offsets
    )
