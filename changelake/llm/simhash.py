"""Detect near-duplicate documents by clustering SimHash fingerprints within a small Hamming distance.

Exact duplicates share a fingerprint, so any number of them adds only one point to the neighbor search.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lower,
    lpad,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from changelake.llm.arrays import sizes_to_row_indices, ranges, find_run_offsets
from changelake.llm.corpus import document_key, read_documents, unique_column_name
from changelake.llm.texts import Texts, map_texts
from changelake.llm.vantage_tree import find_pairs_within_radius
from changelake.operators.components import connected_components
from changelake.operators.skew import join_dimension
from changelake.workspace import materialize, new_workspace

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_HASH_SEED = 42
# Small enough that the per-bit counts for a batch fit in 16 bits.
_SHINGLE_BATCH_SIZE = 2**14


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash from the bits set in over half of the XXH64 hashes of a text's word shingles.

    Text is ASCII-lowercased first. Text shorter than ``shingle_words`` is one shingle; null or blank text gives zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's minimum id) for each input row.

    Clustering is transitive and includes blank and null texts. Rows with the same id are clustered
    independently by their text, and ``component_id`` is null if every id in the cluster is null.
    Long texts are not truncated, empty input returns an empty DataFrame, and other columns are ignored.
    """
    fingerprints, components, representatives = _build_clusters(
        docs, shingle_words, max_bits
    )
    clusters = join_dimension(components, representatives, "component").selectExpr(
        "fingerprint", "key.doc_id AS component_id"
    )
    return join_dimension(fingerprints, clusters, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`cluster_near_duplicates`, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by content hash.
    """
    *_, representatives = _build_clusters(docs, shingle_words, max_bits)
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    metadata_json = to_json(struct("*").dropFields("text"))
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .withColumn(
            rank_col,
            row_number().over(
                Window.partitionBy(key_col).orderBy(xxhash64(metadata_json))
            ),
        )
        .filter(col(rank_col) == 1)
    )
    # Use an inner join: Spark would push a semi join below the window and shuffle the texts twice.
    return deduplicated.join(representatives.select("key").toDF(key_col), key_col).drop(
        key_col, rank_col
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _build_clusters(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Map each row's ``key`` to a ``fingerprint``, that to a ``component``, and that to its representative ``key``."""
    scratch_dir = new_workspace(docs.sparkSession, "simhash")
    fingerprints = docs.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, f"{scratch_dir}/fingerprints")
    sort_key = expr("struct(key.doc_id IS NULL AS lacks_id, key)")
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        f"{scratch_dir}/points",
    )

    components = connected_components(
        find_pairs_within_radius(points, max_bits, spanning_only=True),
        f"{scratch_dir}/components",
    )
    labelled = points.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    labelled = materialize(labelled, f"{scratch_dir}/labels")
    representatives = labelled.groupBy("component").agg(
        F.min("first")["key"].alias("key")
    )
    return fingerprints, labelled.drop("first"), representatives


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    texts = texts.lowered().single_spaced()
    shingle_lengths = np.minimum(texts.word_counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, texts.word_counts - shingle_lengths + 1, 0
    )
    row_indices = sizes_to_row_indices(shingle_counts)
    first_words = ranges(texts.word_bounds[:-1], shingle_counts)
    starts = texts.word_spans[first_words, 0]
    ends = texts.word_spans[first_words + shingle_lengths[row_indices] - 1, 1]

    data = texts.data.tobytes()
    digest = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(row_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [digest(data[start:end], _HASH_SEED) for start, end in spans], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        run_starts = find_run_offsets(row_indices[batch])[:-1]
        # View as uint64 to add four 16-bit counters at a time.
        bit_counts[row_indices[batch][run_starts]] += np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), run_starts
        ).view(np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)
    )
