"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the lookup table slots. The table is filled round-robin, with
each shard taking the next free slot in its permutation. Slot counts therefore differ by at most one,
and adding or removing a shard reassigns few slots among the other shards.
"""

import math
from collections.abc import Sequence
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from changelake.llm.corpus import read_documents, unique_column_name
from changelake.workspace import new_workspace

# Both table sizes are prime. The default balances up to 655 shards within 1%. The maximum limits broadcast size.
TABLE_SLOTS = 65_537
MAX_TABLE_SLOTS = 2_097_169
MAX_NAME_LENGTH = 64


def generate_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(
    shards: Sequence[str], num_slots: int = TABLE_SLOTS
) -> list[str]:
    """Build the slot-to-shard lookup table. The result depends only on the set of names, not their order."""
    names = sorted(set(shards))
    if not 2 <= num_slots <= MAX_TABLE_SLOTS or any(
        num_slots % factor == 0 for factor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime up to {MAX_TABLE_SLOTS}."
        )
    if not 1 <= len(names) <= num_slots or not all(
        0 < len(name) <= MAX_NAME_LENGTH for name in names
    ):
        raise ValueError(
            f"There must be 1 to {num_slots} shards, with names of 1 to {MAX_NAME_LENGTH} characters."
        )

    # The table size is prime, so any stride visits every slot.
    probe_positions = {
        name: xxhash.xxh64_intdigest(name.encode(), seed=0) % num_slots
        for name in names
    }
    strides = {
        name: xxhash.xxh64_intdigest(name.encode(), seed=1) % (num_slots - 1) + 1
        for name in names
    }
    table = [""] * num_slots
    for name in islice(cycle(names), num_slots):
        slot = probe_positions[name]
        stride = strides[name]
        while table[slot]:
            slot = (slot + stride) % num_slots
        table[slot], probe_positions[name] = name, slot
    return table


def assign_shards(
    docs: DataFrame, shards: Sequence[str], num_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Add or replace the ``shard`` column, using a broadcast join to avoid a shuffle.

    The slot is a hash of ``doc_id``, so duplicate rows and edited texts map to the same shard. Rows
    with a null id are hashed on ``text`` instead, even if it is null, empty or long. All rows and other
    columns are preserved, and empty input returns an empty DataFrame.
    """
    slot_col = unique_column_name(docs, "slot")
    lookup = docs.sparkSession.createDataFrame(
        pa.table(
            {
                slot_col: np.arange(num_slots),
                "shard": build_lookup_table(shards, num_slots),
            }
        )
    )
    join_key = expr(
        f"pmod(IF(doc_id IS NULL, xxhash64(text), xxhash64(bigint(doc_id))), {num_slots})"
    )
    return (
        docs.drop("shard")
        .join(broadcast(lookup), join_key == col(slot_col), "left")
        .drop(slot_col)
    )


def write_shards(
    docs: DataFrame, path: str, shards: Sequence[str], num_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``path``, and return the stored rows.

    Large shards are split across multiple write tasks.
    """
    sharded_docs = assign_shards(docs, shards, num_slots)
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def write_shards_and_report(
    spark: SparkSession, data_dir: str, shards: int = 64, path: str | None = None
) -> DataFrame:
    """Write the documents to shards and report each stored document's shard and text size in bytes."""
    docs = read_documents(spark, data_dir)
    stored_docs = write_shards(
        docs, path or new_workspace(spark, "shards"), generate_shard_names(shards)
    )
    return stored_docs.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
