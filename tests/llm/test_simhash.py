import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from changelake.llm import vantage_tree
from changelake.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    near_duplicate_report,
)
from changelake.llm.vantage_tree import VantageTree, find_pairs_within_radius
from changelake.session import configured
from tests.llm.building import (
    to_multiset,
    document,
    to_dataframe,
    lowered,
    make_edge_case_documents,
    prose,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def simhash(text, shingle_size=3):
    words = split_words(lowered(text))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_clusters(rows, shingle_size=3, max_bits=2):
    fingerprints = [(doc_id, simhash(text, shingle_size)) for doc_id, text, *_ in rows]
    distinct = {value for _, value in fingerprints}
    for doc_id, fingerprint in fingerprints:
        component = [fingerprint]
        for member in component:
            component += {
                other for other in distinct if (member ^ other).bit_count() <= max_bits
            } - set(component)
        ids = [
            other_id
            for other_id, other in fingerprints
            if other in component and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None)


def generate_clustered_points(seed):
    """Generate sparse 64-bit points with a few neighbours each, plus a dense cluster that fills an 8-bit subcube."""
    rng = random.Random(seed)
    centers = [rng.getrandbits(64) for _ in range(600)]
    neighbours = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for center in centers
        for n in range(4)
    }
    return np.array(
        list(neighbours | {centers[0] ^ bits << 56 for bits in range(256)}), np.uint64
    )


def find_all_close_pairs(points, radius):
    signed = points.view(np.int64)
    rows, columns = np.nonzero(
        (np.bitwise_count(points[:, None] ^ points) <= radius)
        & (signed[:, None] < signed)
    )
    return list(zip(signed[rows].tolist(), signed[columns].tolist()))


def test_report_matches_brute_force(spark, corpus_dir):
    report = near_duplicate_report(spark, corpus_dir)
    assert report.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert to_multiset(report) == to_multiset(
        compute_expected_clusters(read_rows(corpus_dir))
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_sharded_trees_find_every_pair_once(spark, radius):
    points = generate_clustered_points(radius)
    fingerprints = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    )
    pairs_df = find_pairs_within_radius(fingerprints, radius, shard_points=50)
    assert to_multiset(pairs_df) == to_multiset(find_all_close_pairs(points, radius))


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    tree = VantageTree.grow(points, 32)
    assert np.bincount(tree.home(points)).max() <= 32
    assert len(tree.reach(points[:100], 2)[0]) / 100 < 0.05 * np.count_nonzero(
        tree.inner == 0
    )


def test_large_near_duplicate_group_is_clustered_transitively(spark, monkeypatch):
    monkeypatch.setattr(vantage_tree, "_COMPARISONS_AT_ONCE", 64)
    rows = [document(n, f"{prose(0, 200)} {prose(n, n % 9)}") for n in range(1, 250)]
    clusters = cluster_near_duplicates(
        to_dataframe(spark, rows), shingle_words=2, max_bits=3
    ).select("doc_id", "component_id")
    assert to_multiset(clusters) == to_multiset(
        (doc_id, component)
        for doc_id, _, component in compute_expected_clusters(rows, 2, 3)
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    docs = with_conflicting_columns(to_dataframe(spark, make_edge_case_documents()))
    sorted_rows = sorted(
        make_edge_case_documents(),
        key=lambda row: (row[0] is None, row[0] or 0),
        reverse=True,
    )
    first_by_fingerprint = {simhash(row[1]): row for row in sorted_rows}
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and to_multiset(deduped_df) == to_multiset(
        with_conflicting_columns(
            to_dataframe(spark, list(first_by_fingerprint.values()))
        )
    )


def test_document_text_is_shuffled_once(spark, small_corpus):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(
            spark.read.parquet(f"{small_corpus}/documents.parquet")
        )
        plan_above_scan = (
            deduped_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("FileScan")[0]
        )
    assert plan_above_scan.count("Exchange") == 1
