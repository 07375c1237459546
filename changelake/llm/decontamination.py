"""Detect benchmark contamination in training documents, including near-duplicate copies.

Benchmark n-grams serve as seeds, regardless of their frequency in the corpus. A single scan extracts the
passages around seed hits. These are joined to benchmark items on the seeds, and each candidate pair is scored
by Smith-Waterman alignment. A Bloom filter drops all other text before the shuffles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
)

from changelake.llm.alignment import MATCH, MAX_SPAN_RATIO, align
from changelake.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    flatten_lists,
    merge_spans,
    portions,
    ranges,
)
from changelake.llm.bloom import BloomFilter
from changelake.llm.corpus import (
    KEY_TYPE,
    document_key,
    filter_by_keys,
    read_benchmark,
    read_documents,
)
from changelake.llm.texts import chunk_batches
from changelake.llm.word_hashes import HashedWords, WordHasher
from changelake.operators.skew import join_dimension
from changelake.workspace import materialize, new_workspace

_ALIGNMENT_BATCH_WORDS = 2**14


@dataclass(frozen=True)
class ContaminationConfig:
    """Seed selection settings and match thresholds for contamination detection.

    Every n-gram of ``seed_words`` words is a seed unless it lies within boilerplate: a phrase of at least
    ``min_words`` words shared by more than ``few_items`` distinct items, such as a common instruction prefix.
    Boilerplate that makes up at least half of an item is treated as its content and still produces seeds.
    Document frequency does not affect seed selection.

    A match must score at least as high as an exact copy of ``min_share`` of the item. An exact match of
    ``enough_words`` words always qualifies; one shorter than ``min_words`` must cover the whole item.
    """

    seed_words: int = 3
    few_items: int = 8
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    @property
    def phrase_words(self) -> int:
        return max(self.min_words, self.seed_words)

    def required_score(self, item_length: Column) -> Column:
        required_words = greatest(item_length * self.min_share, lit(self.min_words))
        return MATCH * least(required_words, item_length, lit(self.enough_words))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching pair of a passage in ``docs`` and an item in ``benchmark``.

    The output columns are ``doc_id``, ``item_id``, the alignment ``score``, ``similarity`` (1 for an exact
    copy of the whole item), the half-open word range in the document (``first_word``, ``end_word``) and the
    document ``key``. A copy must contain at least one intact seed to be detected.

    Null or empty texts and items shorter than a seed never match. IDs may be null or duplicated. Duplicate
    items are deduplicated, while duplicate documents produce duplicate rows. Ties between alignments in a
    passage go to the one that starts last. Long texts are not truncated, the result is empty if either
    input is empty, and extra columns are ignored.
    """
    workspace = new_workspace(docs.sparkSession, "decontamination")
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .distinct()
        .mapInArrow(
            partial(_hash_benchmark_items, rules=rules),
            "item_id bigint, item_words array<int>, ngrams array<bigint>, phrases array<bigint>",
        )
        .withColumn("item", monotonically_increasing_id())
    )
    items = materialize(items, f"{workspace}/items")
    seeds = materialize(_build_seeds(items, rules), f"{workspace}/seeds")

    reach = MAX_SPAN_RATIO * (seeds.agg(F.max("item_length")).first()[0] or 0)
    passages = docs.select(document_key().alias("key"), "text").mapInArrow(
        partial(
            _extract_candidate_passages,
            seeds=BloomFilter.of(seeds, "ngram"),
            reach=reach,
            rules=rules,
        ),
        f"key {KEY_TYPE}, first_word bigint, words array<int>, hits array<struct<ngram: bigint, at: bigint>>",
    )
    passages = materialize(
        passages.withColumn("passage", monotonically_increasing_id()),
        f"{workspace}/passages",
    )

    # Restrict each passage to the range that an alignment through one of its seeds could cover.
    candidates = (
        passages.select("passage", inline("hits"))
        .join(seeds, "ngram")
        .groupBy("passage", "item")
        .agg(
            expr(f"int(greatest(min(at - {MAX_SPAN_RATIO} * offset), 0)) AS low"),
            expr(f"int(max(at + {MAX_SPAN_RATIO} * (item_length - offset))) AS high"),
        )
    )
    alignments = (
        candidates.join(items, "item")
        .join(passages, "passage")
        .withColumn("words", expr("slice(words, low + 1, high - low)"))
        .selectExpr(
            "key", "item_id", "item_words", "first_word + low AS origin", "words"
        )
        .mapInArrow(
            _align_candidates,
            f"key {KEY_TYPE}, item_id bigint, item_length bigint, score bigint, first_word bigint, end_word bigint",
        )
    )
    similarity = (col("score") / (MATCH * col("item_length"))).alias("similarity")
    matches = alignments.filter(
        col("score") >= rules.required_score(col("item_length"))
    )
    matches = matches.select(
        "key.doc_id", "item_id", "score", similarity, "first_word", "end_word", "key"
    )
    return materialize(matches, f"{workspace}/leaks")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, preserving all columns."""
    return filter_by_keys(
        docs,
        document_key(),
        find_contamination(docs, benchmark, rules).select("key"),
        "left_anti",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match."""
    docs = read_documents(spark, data_dir)
    match_stats = (
        find_contamination(docs, read_benchmark(spark, data_dir))
        .groupBy("key")
        .agg(
            expr("size(collect_set(struct(item_id))) AS n_items"),
            expr("max(struct(similarity, score, item_id)) AS best"),
        )
    )
    return join_dimension(
        docs.select(document_key().alias("key")), match_stats, "key"
    ).selectExpr(
        "key.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.score, 0) AS score",
        "coalesce(best.similarity, 0) AS similarity",
    )


def _build_seeds(items: DataFrame, rules: ContaminationConfig) -> DataFrame:
    """Return one row per seed with its ``ngram``, ``item``, ``offset`` within the item and ``item_length``."""
    phrases = items.selectExpr(
        "item",
        "xxhash64(item_words) AS wording",
        "posexplode(phrases) AS (start, phrase)",
    )
    phrase_counts = phrases.groupBy("phrase").agg(
        count_distinct("wording").alias("n_items")
    )
    boilerplate_offsets = (
        join_dimension(
            phrases,
            phrase_counts.filter(col("n_items") > rules.few_items),
            "phrase",
            "inner",
        )
        .selectExpr(
            "item",
            f"explode(sequence(start, start + {rules.phrase_words - rules.seed_words})) AS offset",
        )
        .groupBy("item")
        .agg(collect_set("offset").alias("stock"))
    )
    return (
        items.join(boilerplate_offsets, "item", "left")
        .selectExpr("*", "posexplode(ngrams) AS (offset, ngram)")
        .filter(
            "stock IS NULL OR 2 * size(stock) >= size(ngrams) OR NOT array_contains(stock, offset)"
        )
        .selectExpr("ngram", "item", "offset", "size(item_words) AS item_length")
    )


def _hash_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, HashedWords]]:
    hasher = None
    for batch in chunk_batches(batches, 2**18):
        hasher = hasher or WordHasher()
        yield batch, hasher(batch["text"])


def _hash_benchmark_items(
    batches: Iterator[pa.RecordBatch], rules: ContaminationConfig
) -> Iterator[pa.RecordBatch]:
    for batch, words in _hash_batches(batches):
        _, ngrams = words.ngrams(rules.seed_words)
        _, phrases = words.ngrams(rules.phrase_words)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "item_words": to_list_array(
                    words.hashes.astype(np.int32), words.bounds
                ),
                "ngrams": to_list_array(
                    ngrams, sizes_to_offsets(words.ngram_counts(rules.seed_words))
                ),
                "phrases": to_list_array(
                    phrases, sizes_to_offsets(words.ngram_counts(rules.phrase_words))
                ),
            }
        )


def _find_seed_hits(
    words: HashedWords, seed_filter: BloomFilter, rules: ContaminationConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, text index and hash of each n-gram that passes the Bloom filter."""
    starts, ngrams = words.ngrams(rules.seed_words)
    hits = seed_filter.hits(ngrams)
    return (
        starts[hits],
        np.searchsorted(words.bounds, starts[hits], "right") - 1,
        ngrams[hits],
    )


def _extract_candidate_passages(
    batches: Iterator[pa.RecordBatch],
    seeds: BloomFilter,
    reach: int,
    rules: ContaminationConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield the passages within ``reach`` words of a seed hit, along with the hits they contain."""
    for batch, words in _hash_batches(batches):
        positions, doc_indices, ngrams = _find_seed_hits(words, seeds, rules)
        window_starts = np.maximum(positions - reach, words.bounds[doc_indices])
        window_ends = np.minimum(positions + reach, words.bounds[doc_indices + 1])
        # Use inclusive ends so that windows from adjacent documents are not merged.
        starts, inclusive_ends = merge_spans(window_starts, window_ends - 1)
        lengths = inclusive_ends + 1 - starts
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        hit_offsets = np.append(np.searchsorted(positions, starts), len(positions))
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices),
                "first_word": starts - words.bounds[doc_indices],
                "words": to_list_array(
                    words.hashes[ranges(starts, lengths)].astype(np.int32),
                    sizes_to_offsets(lengths),
                ),
                "hits": to_list_array(
                    to_struct_array(
                        ngram=ngrams,
                        at=positions - np.repeat(starts, np.diff(hit_offsets)),
                    ),
                    hit_offsets,
                ),
            }
        )


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in portions(
            pc.list_value_length(batch["words"]).to_numpy(), _ALIGNMENT_BATCH_WORDS
        ):
            pairs = batch[row_slice]
            item_words, item_offsets = flatten_lists(pairs["item_words"])
            scores, starts, ends = align(
                item_words, item_offsets, *flatten_lists(pairs["words"])
            )
            window_starts = pairs["origin"].to_numpy()
            yield pa.record_batch(
                {
                    "key": pairs["key"],
                    "item_id": pairs["item_id"],
                    "item_length": np.diff(item_offsets),
                    "score": scores,
                    "first_word": window_starts + starts,
                    "end_word": window_starts + ends,
                }
            )
