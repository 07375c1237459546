"""Exact substring deduplication across documents, using a range-partitioned suffix array.

Suffixes are partitioned into buckets by prefix, using sampled splitters. Each bucket is sorted with
multikey quicksort so that equal strings are adjacent. A prefix that equals a splitter may span many
buckets, so its strings are compared across bucket boundaries in a later pass. Matching compares
bytes rather than hashes, so the result is exact.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from changelake.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    flatten_lists,
    merge_spans,
    reduce_over_runs,
    find_run_offsets,
    splitmix64,
)
from changelake.llm.corpus import read_documents, unique_column_name
from changelake.llm.memory import limit_arrow_batch_size
from changelake.llm.suffixes import Suffixes, WindowConfig, extract_anchored_suffixes
from changelake.llm.texts import Texts, chunk_batches, text_chunk_slices
from changelake.operators.frames import union_all
from changelake.operators.skew import join_dimension
from changelake.session import configured
from changelake.workspace import materialize, new_workspace

MIN_REPEAT_BYTES = 50
SUFFIXES_PER_BUCKET = 200_000
# Caps the splitters broadcast to every task at 20 MB. Past this limit, buckets get larger instead.
MAX_BUCKETS = 2**20

_BLOCK_BYTES = 4 * 2**20
_MAX_FAN_OUT, _BUCKETS_PER_TASK = 1024, 4
# 1-in-N sampling rates for suffixes and for the short texts they are drawn from. Long texts are always included.
_SAMPLED_SUFFIX = 1024
_SAMPLED_TEXT = 16
_LONG_TEXT_BYTES = 2**16
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BLOCK_SCHEMA = "route bigint, places binary, contexts binary"
_MATCH_SCHEMA = "doc_id bigint, version bigint, start int, length int, undecided binary"


def with_substring_dedup_columns(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    waves: int = 2,
) -> DataFrame:
    """Add columns with the duplicate spans of each ``text`` and the bytes that remain without them.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in a document with a
    smaller ``doc_id``. ``removed`` lists the maximal such spans as half-open byte ranges (``start``,
    ``end``), and ``kept`` holds the remaining bytes. Both overwrite existing columns of the same name.
    A span boundary may split a multi-byte character.

    No rows are dropped. Null text is treated as empty. Rows that share an id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Long texts are never
    truncated, and empty input produces empty output.

    Buckets are processed in ``waves`` passes. Each pass scans the texts once and stores only its own
    share of the suffixes on executor disks.
    """
    dedup_col = unique_column_name(docs, "cut")
    dedup_df = _with_removed_spans(
        docs, dedup_col, min_bytes, bucket_suffixes, waves, whole_characters=False
    )
    kept_bytes = coalesce(col(dedup_col).kept, col("text").cast("binary"), lit(b""))
    return dedup_df.withColumns(
        {"removed": col(dedup_col).removed, "kept": kept_bytes}
    ).drop(dedup_col)


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, waves: int = 2
) -> DataFrame:
    """Remove duplicate substrings from ``text`` and update ``n_chars`` if the column exists.

    A character split by a span boundary is removed entirely, and documents reduced to whitespace are
    dropped. Rows without duplicates are unchanged. See :func:`with_substring_dedup_columns` for edge cases.
    """
    dedup_col = unique_column_name(docs, "cut")
    dedup_df = _with_removed_spans(
        docs, dedup_col, min_bytes, SUFFIXES_PER_BUCKET, waves, whole_characters=True
    )
    remaining_text = col(dedup_col).kept.cast("string")
    updates = {"text": coalesce(remaining_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(remaining_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        dedup_df.filter(coalesce(remaining_text.rlike(r"\S"), lit(True)))
        .withColumns(updates)
        .drop(dedup_col)
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a SHA-256 of the remaining bytes."""
    return with_substring_dedup_columns(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _with_removed_spans(
    docs: DataFrame,
    name: str,
    min_bytes: int,
    bucket_suffixes: int,
    waves: int,
    whole_characters: bool,
) -> DataFrame:
    """Add a struct column ``name`` with the ``removed`` spans and the ``kept`` bytes (null if nothing is removed)."""
    if not 8 <= min_bytes <= 2048:
        raise ValueError("Repeats must be between 8 and 2048 bytes long.")
    scratch_dir = new_workspace(docs.sparkSession, "suffix-dedup")
    key_expr, texts = _distinct_texts(docs, min_bytes, scratch_dir)
    join_key = unique_column_name(docs, "text_key")
    # Spans that start within one window length overlap. Merging them keeps the list small even for repetitive text.
    spans = (
        _find_duplicate_spans(
            texts, WindowConfig(min_bytes), bucket_suffixes, waves, scratch_dir
        )
        .repartition("doc_id", "version")
        .groupBy("doc_id", "version", expr(f"start DIV {min_bytes}"))
        .agg(expr("shiftleft(bigint(min(start)), 32) + max(start + length) AS span"))
        .groupBy("doc_id", "version")
        .agg(collect_list("span").alias(name))
        .select(struct("doc_id", "version").alias(join_key), name)
    )

    @arrow_udf("removed array<struct<start: int, end: int>>, kept binary")
    def remove_spans_udf(column: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(column, span_lists, whole_characters)

    joined_df = join_dimension(
        docs.withColumn(join_key, key_expr), spans, join_key
    ).drop(join_key)
    affected_text = when(col(name).isNotNull(), col("text").cast("binary"))
    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return joined_df.withColumn(
        name, remove_spans_udf.asNondeterministic()(affected_text, name)
    )


def _distinct_texts(
    docs: DataFrame, min_bytes: int, scratch_dir: str
) -> tuple[Column, DataFrame]:
    """Return the (``doc_id``, ``version``) key expression and the distinct texts eligible for matching.

    The version distinguishes texts that share an id. If all ids are unique it is zero, which compresses away.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().filter("count > 1"), f"{scratch_dir}/shared-ids"
    )
    version = lit(0).cast("bigint")
    if not duplicate_ids.isEmpty():
        variants = materialize(
            texts.join(duplicate_ids, "doc_id", "left_semi").distinct(),
            f"{scratch_dir}/variants",
        )
        version = xxhash64("text")
        texts = texts.join(duplicate_ids, "doc_id", "left_anti").union(variants)
    key_cols = col("doc_id").cast("bigint").alias("doc_id"), version.alias("version")
    return struct(*key_cols), texts.filter(octet_length("text") >= min_bytes).select(
        *key_cols, "text"
    )


def _find_duplicate_spans(
    texts: DataFrame,
    shape: WindowConfig,
    bucket_suffixes: int,
    waves: int,
    scratch_dir: str,
) -> DataFrame:
    """Return possibly overlapping spans (``start``, ``length``) that cover exactly the duplicate bytes."""
    spark = texts.sparkSession
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(texts, shape, bucket_suffixes, waves, scratch_dir)
    )
    with configured(spark, _SHUFFLE_CLEANUP_CONF), limit_arrow_batch_size(spark):
        matches = union_all(
            materialize(
                _search_wave(texts, shape, splitters, wave, waves),
                f"{scratch_dir}/wave-{wave}",
            )
            for wave in range(waves)
        )

    boundary_windows = matches.filter("undecided IS NOT NULL")
    first_ids = boundary_windows.groupBy("undecided").agg(
        F.min("doc_id").alias("first_id")
    )
    cross_bucket_matches = join_dimension(
        boundary_windows, first_ids, "undecided", "inner"
    ).filter("doc_id > first_id")
    return union_all([matches.filter("undecided IS NULL"), cross_bucket_matches]).drop(
        "undecided", "first_id"
    )


def _search_wave(
    texts: DataFrame, shape: WindowConfig, splitters: Broadcast, wave: int, waves: int
) -> DataFrame:
    """Return the matches in every ``waves``-th bucket, starting at bucket ``wave``.

    With a very high fan-out, shuffle blocks would be too small to compress or fetch efficiently. In
    that case, suffixes are first shuffled into coarse bucket ranges and then repartitioned.
    """
    num_buckets = len(splitters.value) // waves + 1
    route_widths = [1]
    while num_buckets > route_widths[0] * _MAX_FAN_OUT:
        route_widths.insert(0, route_widths[0] * _MAX_FAN_OUT)

    def partition_blocks(
        df: DataFrame, reader: Callable[..., Iterator[Suffixes]], width: int
    ) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _partition_suffixes(
                reader(batches, shape), splitters.value, wave, waves, width
            ),
            _BLOCK_SCHEMA,
        )

    def find_matches(blocks: pa.Table) -> pa.Table:
        bucket_id = blocks["route"][0].as_py() * waves + wave
        boundaries = splitters.value[max(bucket_id - 1, 0) : bucket_id + 1]
        return pa.concat_tables(
            _search_bucket(_unpack_suffixes(blocks, shape), boundaries)
        )

    blocks_df = partition_blocks(texts, _extract_suffixes, route_widths[0])
    for width in route_widths[1:]:
        blocks_df = partition_blocks(
            blocks_df.hint("rebalance", "route").sortWithinPartitions("route"),
            _unpack_suffix_batches,
            width,
        )
    num_partitions = max(
        num_buckets // _BUCKETS_PER_TASK,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        blocks_df.repartition(num_partitions, "route")
        .groupBy("route")
        .applyInArrow(find_matches, _MATCH_SCHEMA)
    )


def _sample_splitters(
    texts: DataFrame,
    shape: WindowConfig,
    bucket_suffixes: int,
    waves: int,
    scratch_dir: str,
) -> np.ndarray:
    """Return sorted prefixes that split the suffixes into balanced buckets. Frequent prefixes may repeat."""
    sample_weight = when(
        octet_length("text") < _LONG_TEXT_BYTES, _SAMPLED_TEXT
    ).otherwise(1)
    sampled_texts = texts.withColumn("weight", sample_weight).filter(
        "xxhash64(doc_id, version) % weight = 0"
    )
    prefixes = sampled_texts.mapInArrow(
        partial(_sample_prefixes, shape=shape), "lead binary, lot double"
    )
    prefixes = materialize(prefixes, f"{scratch_dir}/sample")
    sample_size = prefixes.count()
    target_buckets = sample_size * _SAMPLED_SUFFIX / bucket_suffixes
    num_buckets = min(
        max(
            target_buckets,
            2 * waves * texts.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_BUCKETS,
    )
    step = max(math.ceil(sample_size / num_buckets), 1)
    # Start each sorted partition at a pseudorandom offset so that small partitions are sampled fairly too.
    row_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    splitters_df = prefixes.orderBy("lead", "lot").filter(row_index % step == 0)
    return np.sort(
        np.array(splitters_df.toArrow()["lead"].to_pylist(), f"S{shape.lead}")
    )


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], shape: WindowConfig
) -> Iterator[Suffixes]:
    for batch in chunk_batches(batches, _BLOCK_BYTES):
        doc_ids = batch["doc_id"].to_numpy()
        versions = batch["version"].to_numpy()
        yield from extract_anchored_suffixes(
            Texts.of(batch["text"]), doc_ids, versions, shape, 5 * _BLOCK_BYTES // 4
        )


def _unpack_suffix_batches(
    batches: Iterator[pa.RecordBatch], shape: WindowConfig
) -> Iterator[Suffixes]:
    for batch in batches:
        yield from (
            _unpack_suffixes(batch[rows], shape)
            for rows in text_chunk_slices(batch["contexts"], _BLOCK_BYTES)
        )


def _unpack_suffixes(
    blocks: pa.Table | pa.RecordBatch, shape: WindowConfig
) -> Suffixes:
    return Suffixes.unpacked(
        shape, blocks["places"].to_pylist(), blocks["contexts"].to_pylist()
    )


def _sample_prefixes(
    batches: Iterator[pa.RecordBatch], shape: WindowConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for weight in batch["weight"].unique():
            for suffixes in _extract_suffixes(
                [batch.filter(pc.equal(batch["weight"], weight))], shape
            ):
                sample = suffixes[
                    np.flatnonzero(
                        _deterministic_uniform(suffixes)
                        < weight.as_py() / _SAMPLED_SUFFIX
                    )
                ]
                yield pa.record_batch(
                    {
                        "lead": pa.array(sample.leads().tolist(), pa.binary()),
                        "lot": _deterministic_uniform(sample),
                    }
                )


def _deterministic_uniform(suffixes: Suffixes) -> np.ndarray:
    """Return a uniform value in [0, 1) for each suffix, stable across scans."""
    doc_ids, positions = (
        suffixes.places[field].astype(np.uint64) for field in ("doc_id", "position")
    )
    return (
        splitmix64(
            splitmix64(doc_ids)
            + suffixes.places["version"].astype(np.uint64)
            + positions
        )
        >> 32
    ) / 2**32


def _partition_suffixes(
    chunks: Iterator[Suffixes], splitters: np.ndarray, wave: int, waves: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Serialize one wave's suffixes into blocks keyed by ``route``, a range of ``width`` of the wave's buckets.

    Suffixes whose prefix equals one or more splitters are spread over all adjacent buckets to avoid skew.
    """
    for suffixes in chunks:
        prefixes = suffixes.leads()
        bucket_ids = np.searchsorted(splitters, prefixes)
        if len(splitters):
            tied_rows = np.flatnonzero(
                splitters.take(bucket_ids, mode="clip") == prefixes
            )
            bucket_counts = (
                np.searchsorted(splitters, prefixes[tied_rows], "right")
                - bucket_ids[tied_rows]
                + 1
            )
            bucket_ids[tied_rows] += (
                _deterministic_uniform(suffixes[tied_rows]) * bucket_counts
            ).astype(np.int64)

        routes, rows = bucket_ids // (waves * width), np.flatnonzero(
            bucket_ids % waves == wave
        )
        rows = rows[np.argsort(routes[rows], kind="stable")]
        run_offsets = find_run_offsets(routes[rows])
        if len(rows):
            locations, contexts = zip(
                *(
                    suffixes[rows[start:end]].packed()
                    for start, end in pairwise(run_offsets)
                )
            )
            yield pa.record_batch(
                {
                    "route": routes[rows[run_offsets[:-1]]],
                    "places": locations,
                    "contexts": contexts,
                }
            )


def _search_bucket(suffixes: Suffixes, boundaries: np.ndarray) -> Iterator[pa.Table]:
    """Yield the duplicates within a bucket, plus the windows that may also occur in an adjacent bucket."""
    window_length = suffixes.shape.length
    suffixes, is_duplicate_suffix = suffixes.sorted()
    duplicates = suffixes.places[is_duplicate_suffix]
    yield _build_match_table(duplicates, duplicates["left"], duplicates["right"])

    # The remaining suffixes can still share individual windows, but only with neighbours that have the same prefix.
    suffixes = suffixes[np.flatnonzero(~is_duplicate_suffix)]
    prefixes = suffixes.leads()
    doc_ids = suffixes.places["doc_id"]
    run_offsets = find_run_offsets(prefixes)
    is_shared = reduce_over_runs(np.minimum, doc_ids, run_offsets) < reduce_over_runs(
        np.maximum, doc_ids, run_offsets
    )
    at_boundary = np.isin(prefixes, boundaries)
    candidate_rows = np.flatnonzero(is_shared | at_boundary)
    suffixes = suffixes[candidate_rows]
    at_boundary = at_boundary[candidate_rows]

    # All windows of a suffix overlap, so its duplicate windows merge into a single span.
    left, right = np.zeros((2, len(candidate_rows)), np.int64)
    for offset, rows, windows, is_duplicate in suffixes.windows():
        duplicate_rows = rows[is_duplicate]
        left[duplicate_rows], right[duplicate_rows] = offset, np.maximum(
            right[duplicate_rows], window_length - offset
        )
        is_undecided = at_boundary[rows] & ~is_duplicate
        yield _build_match_table(
            suffixes.places[rows[is_undecided]],
            offset,
            window_length - offset,
            windows[is_undecided],
        )
    yield _build_match_table(
        suffixes.places[right > 0], left[right > 0], right[right > 0]
    )


def _build_match_table(
    places: np.ndarray,
    left: np.ndarray | int,
    right: np.ndarray | int,
    undecided: np.ndarray | None = None,
) -> pa.Table:
    windows = (
        [None] * len(places)
        if undecided is None
        else [window.tobytes() for window in undecided]
    )
    return pa.table(
        {
            "doc_id": places["doc_id"].copy(),
            "version": places["version"].copy(),
            "start": (places["position"] - left).astype(np.int32),
            "length": np.full(len(places), left + right, np.int32),
            "undecided": pa.array(windows, pa.binary()),
        }
    )


def _remove_spans(
    texts: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.StructArray:
    """Merge each text's spans and remove them from it. Spans are encoded as ``start << 32 | end``."""
    spans, offsets = flatten_lists(span_lists)
    kept_bytes = [None] * len(texts)
    span_counts = np.zeros(len(texts), np.int64)
    merged_spans = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(np.diff(offsets)):
        row_spans = np.sort(spans[offsets[row] : offsets[row + 1]])
        starts, ends = merge_spans(row_spans >> 32, row_spans & 0xFFFFFFFF)
        text = texts[row].as_py()
        segments = [
            text[start:end]
            for start, end in zip([0, *ends.tolist()], [*starts.tolist(), None])
        ]
        if whole_characters:
            segments = [
                segment.decode(errors="ignore").encode() for segment in segments
            ]
        kept_bytes[row], span_counts[row] = b"".join(segments), len(starts)
        merged_spans.append(np.stack([starts, ends]))
    starts, ends = np.concatenate(merged_spans, axis=1).astype(np.int32)
    removed = to_list_array(
        to_struct_array(start=starts, end=ends), sizes_to_offsets(span_counts)
    )
    return to_struct_array(removed=removed, kept=pa.array(kept_bytes, pa.binary()))
