import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from changelake.llm import suffix_dedup
from changelake.llm.multikey_quicksort import multikey_quicksort
from changelake.llm.suffix_dedup import (
    with_substring_dedup_columns,
    repeated_passage_report,
    deduplicate_substrings,
)
from tests.llm.building import (
    to_multiset,
    document,
    to_dataframe,
    prose,
    read_rows,
    with_conflicting_columns,
)


def compute_expected_dedup(rows, length=50):
    """Yield (doc_id, original bytes, removed spans, kept bytes) for each row, computed by brute force."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    min_doc_ids = {}
    for doc_id, data in texts:
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            min_doc_ids[data[i : i + length]] = min(
                min_doc_ids.get(data[i : i + length], doc_id), doc_id
            )
    for doc_id, data in texts:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_doc_ids[data[i : i + length]] < doc_id:
                removed_mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        yield doc_id, data, spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def assert_matches_brute_force(result_df, rows, length):
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in compute_expected_dedup(rows, length)
    )


@settings(deadline=None, database=None)
@given(
    arrays(
        np.uint8,
        st.tuples(st.integers(0, 60), st.integers(1, 20)),
        elements=st.sampled_from([0, 1, 255]),
    )
)
def test_multikey_quicksort_sorts_and_groups_equal_rows(strings):
    order, bounds = multikey_quicksort(strings)
    sorted_rows = [row.tobytes() for row in strings[order]]
    assert sorted(order) == list(range(len(strings))) and sorted_rows == sorted(
        sorted_rows
    )
    assert [sorted_rows[start] for start in bounds[:-1]] == sorted(set(sorted_rows))


def test_report_matches_brute_force(spark, corpus_dir):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in compute_expected_dedup(
            read_rows(corpus_dir)
        )
    ]
    report = repeated_passage_report(spark, corpus_dir)
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 4 + ["string"]
    assert to_multiset(report) == to_multiset(expected)


@pytest.mark.parametrize("length, waves", [(8, 1), (21, 3)])
def test_binary_alphabet_texts_are_deduplicated_across_bucket_boundaries(
    spark, monkeypatch, length, waves
):
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 400)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("a\0", [3, 1], k=rng.randrange(700))) for _ in range(200)
    ]
    rows = [document(rng.randrange(150), text) for text in texts]
    assert_matches_brute_force(
        with_substring_dedup_columns(
            to_dataframe(spark, rows), length, bucket_suffixes=50, waves=waves
        ),
        rows,
        length,
    )


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["dealt at once", "dealt in steps"])
def test_common_passage_is_kept_only_in_first_document(spark, monkeypatch, fan_out):
    monkeypatch.setattr(suffix_dedup, "_MAX_FAN_OUT", fan_out)
    rows = [
        document(500 - n, f"{prose(n, 9)} {prose(-1, 30)} {prose(1000 + n, 9)}")
        for n in range(2, 500)
    ]
    assert_matches_brute_force(
        with_substring_dedup_columns(to_dataframe(spark, rows), bucket_suffixes=100),
        rows,
        50,
    )


def test_long_single_character_run_does_not_skew_buckets(spark, monkeypatch):
    original_search = suffix_dedup._search_bucket

    def search_with_size_limit(suffixes, boundaries):
        if len(suffixes.places) > 100_000:
            raise MemoryError
        return original_search(suffixes, boundaries)

    monkeypatch.setattr(suffix_dedup, "_search_bucket", search_with_size_limit)
    rows = [document(1, "a" * 60), document(2, "b" + "a" * 500_000)]
    assert_matches_brute_force(
        with_substring_dedup_columns(to_dataframe(spark, rows), bucket_suffixes=20_000),
        rows,
        50,
    )


def test_duplicate_substring_must_reach_minimum_length(spark):
    shared = "".join(map(chr, range(65, 115)))
    rows = [
        document(1, shared),
        document(2, f"1{shared[:49]}2"),
        document(3, f"3{shared}4"),
    ]
    assert to_multiset(
        deduplicate_substrings(to_dataframe(spark, rows))
    ) == to_multiset([*rows[:2], document(3, "34")])


def test_dedup_preserves_utf8_boundaries_and_other_columns(spark):
    shared = prose(1, 30)
    rows = [
        document(1, f"é{shared}é"),
        document(2, f"aɩ{shared}èb"),
        document(3, f" {shared}\n"),
        document(4, None),
    ]
    docs = with_conflicting_columns(to_dataframe(spark, rows))
    result_df = deduplicate_substrings(docs)
    assert result_df.dtypes == docs.dtypes
    assert to_multiset(result_df) == to_multiset(
        with_conflicting_columns(
            to_dataframe(spark, [rows[0], document(2, "ab"), rows[3]])
        )
    )
