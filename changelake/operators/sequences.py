"""Skew-tolerant lag, lead and running aggregates over the ordered rows of each key.

A plain window sorts all rows of a key in one task. Here a key's rows can be split into blocks of
consecutive rows. Blocks are processed independently, and only their boundary rows are shuffled to
one task to propagate values between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    shiftright,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)

from changelake.operators.skew import has_hot_key
from changelake.tables import CHANGE_ORDER_COLUMNS

_BLOCKS_PER_CORE = 16
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def sampled_range_blocks(source_df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return a block ID that range-partitions ``source_df`` on ``order_by`` into small blocks, even under skew.

    A few sampled rows per core serve as block boundaries, and each row is assigned to a block
    by binary search. The choice of boundaries does not affect the final results.
    """
    num_blocks = (
        _BLOCKS_PER_CORE * source_df.sparkSession.sparkContext.defaultParallelism
    )
    sort_key = struct(*order_by)
    sample = source_df.select(sort_key.alias("place")).sample(
        num_blocks / max(num_blocks, source_df.count()), seed=0
    )
    sample = sample.agg(sort_array(collect_set("place")).alias("bounds"))
    (bounds_json,) = sample.select(
        to_json("bounds", _MICROSECOND_TIMESTAMP_OPTIONS)
    ).first()
    bounds = from_json(
        lit(bounds_json),
        sample.schema["bounds"].dataType,
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )

    def advance_search(index: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds, index + step) <= sort_key, index + step
        ).otherwise(index)

    steps = [2**power for power in range(num_blocks.bit_length(), -1, -1)]
    return F.aggregate(lit(steps), lit(0), advance_search)


def offset_blocks(offset_col: str) -> Column:
    """Return a block ID for rows ordered by ``offset_col``, with 16,384 offsets per block."""
    return shiftright(offset_col, 14)


@dataclass(frozen=True)
class KeyedSequences:
    """Window operations over each key's rows, sorted by ``order``, which must be a total order within a key.

    ``block`` must be non-decreasing along ``order``. If it is omitted, each key is a single block.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None = None

    @classmethod
    def of(
        cls,
        source_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = CHANGE_ORDER_COLUMNS,
    ) -> KeyedSequences:
        """Create sequences for rows derived from ``source_df``, split into blocks if it has a hot key."""
        return cls(
            keys,
            order_by,
            (
                sampled_range_blocks(source_df, order_by)
                if has_hot_key(source_df, keys)
                else None
            ),
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with ``columns`` from the preceding row; null for a key's first row."""
        return self._with_neighbour(df, "previous", lag(struct(*columns)))

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``next`` struct with ``columns`` from the following row; null for a key's last row."""
        return self._with_neighbour(df, "next", lead(struct(*columns)))

    def with_running_count(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self._with_running(
            df,
            name,
            lit(1),
            F.sum,
            lambda local_count, carry: local_count + zeroifnull(carry),
        )

    def with_running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum non-null ``value`` up to and including each row."""
        return self._with_running(df, name, value, F.max, greatest)

    def _window(self, *extra_keys: str | Column) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _across_edges(self) -> WindowSpec:
        """Return a window that groups a key's boundary rows together and partitions its other rows by block."""
        return self._window(expr("IF(_edge, NULL, _block)"))

    def _with_neighbour(
        self, df: DataFrame, name: str, lag_or_lead: Column
    ) -> DataFrame:
        """Apply lag or lead within each block, then fill the gaps from the blocks' boundary (first and last) rows."""
        if self.block is None:
            return df.withColumn(name, lag_or_lead.over(self._window()))
        block_window = self._window("_block")
        is_boundary = (
            lag(lit(0)).over(block_window).isNull()
            | lead(lit(0)).over(block_window).isNull()
        )
        return (
            df.withColumn("_block", self.block)
            .withColumns({name: lag_or_lead.over(block_window), "_edge": is_boundary})
            .withColumn(name, coalesce(name, lag_or_lead.over(self._across_edges())))
            .drop("_block", "_edge")
        )

    def _with_running(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Compute a running aggregate per block, carrying in the preceding blocks' result via each block's last row."""
        start = Window.unboundedPreceding
        if self.block is None:
            return df.withColumn(
                name, aggregate(value).over(self._window().rowsBetween(start, 0))
            )
        block_window = self._window("_block")
        local_agg = aggregate(value).over(block_window.rowsBetween(start, 0))
        is_last = lead(lit(0)).over(block_window).isNull()
        preceding_blocks_agg = aggregate(name).over(
            self._across_edges().rowsBetween(start, -1)
        )
        carry = F.max("_carried").over(Window.partitionBy(*self.keys, "_block"))
        return (
            df.withColumn("_block", self.block)
            .withColumns({name: local_agg, "_edge": is_last})
            .withColumn("_carried", when(col("_edge"), preceding_blocks_agg))
            .withColumn(name, combine(col(name), carry))
            .drop("_block", "_edge", "_carried")
        )
