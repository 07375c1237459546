from collections import Counter

import pytest
import xxhash

from changelake.llm.sharding import (
    MAX_TABLE_SLOTS,
    TABLE_SLOTS,
    assign_shards,
    build_lookup_table,
    generate_shard_names,
    write_shards_and_report,
    write_shards,
)
from tests.llm.building import (
    to_multiset,
    to_dataframe,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)


def test_lookup_table_is_filled_round_robin_from_preference_lists():
    names, size = ["a", "b", "c"], 31
    preferences = {}
    for name in names:
        offset, stride = (
            xxhash.xxh64_intdigest(name.encode(), seed) for seed in (0, 1)
        )
        preferences[name] = [
            (offset + i * (stride % (size - 1) + 1)) % size for i in range(size)
        ]
    shard_by_slot = {}
    for name in (names * size)[:size]:
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    assert build_lookup_table(["c", "a", "b", "a"], size) == [
        shard_by_slot[slot] for slot in range(size)
    ]


def test_slot_counts_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(generate_shard_names(100))).values()
    assert len(slot_counts) == 100 and max(slot_counts) - min(slot_counts) == 1


def test_adding_a_shard_reassigns_few_slots():
    before = build_lookup_table(generate_shard_names(50))
    after = build_lookup_table(generate_shard_names(51))
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * TABLE_SLOTS / 51


@pytest.mark.parametrize(
    "shards, slots",
    [(["a"], 65_536), ([], 7), ([""], 7), (["a"], 2 * MAX_TABLE_SLOTS + 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_documents_are_written_to_the_shard_for_their_hash_slot(spark, corpus_dir):
    lookup_table = build_lookup_table(generate_shard_names(64))

    def get_expected_shard(doc_id, text):
        key = (
            text and text.encode()
            if doc_id is None
            else doc_id.to_bytes(8, "little", signed=True)
        )
        key_hash = (
            42
            if key is None
            else int.from_bytes(xxhash.xxh64_digest(key, 42), signed=True)
        )
        return lookup_table[key_hash % TABLE_SLOTS]

    rows = read_rows(corpus_dir)
    expected = [
        (doc_id, get_expected_shard(doc_id, text), len((text or "").encode()))
        for doc_id, text, *_ in rows
    ]
    assert to_multiset(write_shards_and_report(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_write_shards_preserves_rows_and_columns(spark, tmp_path):
    docs = with_conflicting_columns(to_dataframe(spark, make_edge_case_documents()))
    sharded_df = write_shards(
        docs.selectExpr("*", "0 AS shard"), str(tmp_path / "shards"), ["007", "b/c"], 7
    )
    assert to_multiset(sharded_df.drop("shard")) == to_multiset(docs)
    assert {row.shard for row in sharded_df.select("shard").collect()} == {"007", "b/c"}


def test_assign_shards_uses_broadcast_join_without_shuffle(spark, small_corpus):
    sharded_df = assign_shards(
        spark.read.parquet(f"{small_corpus}/documents.parquet"), generate_shard_names(4)
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
