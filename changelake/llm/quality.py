"""Filter out documents whose text statistics are outliers for their language and source.

Each group is hash-partitioned into blocks of bounded size. A minimum covariance determinant estimate
identifies the inliers in each block, and their moments are pooled. This uses every document without
loading an entire group into one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    size,
    sqrt,
    struct,
    xxhash64,
)

from changelake.llm.arrays import to_struct_array, flatten_lists
from changelake.llm.corpus import document_key, filter_by_keys, read_documents
from changelake.llm.robust_covariance import inlier_moments, robust_stddev, whitening
from changelake.llm.text_statistics import COUNT_FIELDS, text_statistics
from changelake.operators.skew import join_dimension
from changelake.workspace import materialize, new_workspace

# Fewer than one in ten million normally distributed vectors exceed this distance.
MAX_DISTANCE = 7.0
MIN_GROUP_ROWS = 50
BLOCK_ROWS = 1000

_BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Maps each feature, transformed to be roughly normal, to a cap on its standard deviation floor.
# Without the cap, low-quality documents would set the floor for features that only vary among them.
_FEATURE_EXPRESSIONS = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_punctuation / word_chars)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.07,
    "sqrt(n_digits / word_chars)": 0.09,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
_NUM_FEATURES = len(_FEATURE_EXPRESSIONS)
_HISTOGRAM_BIN_WIDTH = 1e-4
_MODEL_SCHEMA = "center array<double>, matrix array<double>"


def evaluate_quality(
    docs: DataFrame,
    max_distance: float = MAX_DISTANCE,
    min_group_rows: int = MIN_GROUP_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept`` for each input row.

    A text fails the base rule if it has fewer than 50 words (including null and empty text) or over half
    of its words are repeats. Other texts are kept unless their Mahalanobis distance exceeds ``max_distance``.

    A (``lang``, ``source``) group with fewer than ``min_group_rows`` distinct vectors falls back to its
    language, then to the corpus. If the corpus is also too small, the distance is null and the document
    is kept. Null is a valid language or source. Duplicate texts and rows count once in the estimates
    and get the same result. Long texts are not truncated, empty input returns an empty DataFrame, and
    other columns are ignored.
    """
    scratch_dir = new_workspace(docs.sparkSession, "quality")
    counts = docs.select(
        _quality_join_key().alias("key"), text_statistics("text").alias("counts")
    )
    stats = (
        materialize(counts, f"{scratch_dir}/statistics")
        .select("key", "key.group", "counts.*")
        .withColumn("base_failed", expr(_BASE_RULE))
    )
    floors = _compute_stddev_floors(stats.filter("NOT base_failed"))
    features_sql = ", ".join(
        f"{feature} / {floor}D" for feature, floor in floors.items()
    )
    stats = stats.withColumn(
        "vector", expr(f"IF(base_failed, NULL, array({features_sql}))")
    )
    vectors = stats.filter("NOT base_failed").select("group", "vector").distinct()
    models = materialize(
        _fit_group_models(vectors, min_group_rows, block_rows), f"{scratch_dir}/models"
    )
    return (
        stats.join(models, "group", "left")
        .select(
            "key.document.doc_id",
            *COUNT_FIELDS,
            "base_failed",
            _mahalanobis_distance().alias("distance"),
            "key",
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & coalesce(F.col("distance") <= max_distance, lit(True)),
        )
    )


def filter_by_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns."""
    rejected_keys = evaluate_quality(docs, **settings).filter("NOT kept").select("key")
    return filter_by_keys(docs, _quality_join_key(), rejected_keys, "left_anti")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main statistics and whether it passes the training quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def _quality_join_key() -> Column:
    group = array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return struct(document_key().alias("document"), group.alias("group"))


def _compute_stddev_floors(stats: DataFrame) -> dict[str, float]:
    """Compute each feature's standard deviation floor from its robust spread over the deduplicated corpus.

    Without a floor, any document containing a date would be rejected from a source that otherwise has no digits.
    """
    histograms = (
        stats.selectExpr(f"array({', '.join(_FEATURE_EXPRESSIONS)}) AS vector")
        .distinct()
        .selectExpr("posexplode(vector) AS (place, value)")
        .groupBy("place", F.floor(F.col("value") / _HISTOGRAM_BIN_WIDTH).alias("step"))
        .count()
        .toArrow()
    )
    feature_ids, bins, counts = (column.to_numpy() for column in histograms.columns)
    return {
        feature: min(
            _HISTOGRAM_BIN_WIDTH
            * robust_stddev(bins[feature_ids == i], counts[feature_ids == i])
            or cap,
            cap,
        )
        for i, (feature, cap) in enumerate(_FEATURE_EXPRESSIONS.items())
    }


def _fit_group_models(vectors: DataFrame, min_rows: int, block_rows: int) -> DataFrame:
    """Fit a ``model`` for each ``group`` on its scope: the longest prefix of the group key with enough rows."""
    scopes = explode(
        expr("array(group, slice(group, 1, 1), slice(group, 1, 0))")
    ).alias("scope")
    group_scopes = vectors.groupBy("group").count().select("group", "count", scopes)
    scope_sizes = (
        group_scopes.groupBy("scope")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_rows)
    )
    selected_scopes = (
        join_dimension(group_scopes, scope_sizes, "scope", "inner")
        .groupBy("group")
        .agg(max_by("scope", size("scope")).alias("scope"), F.min("size").alias("size"))
    )
    selected_scopes = materialize(
        selected_scopes, new_workspace(vectors.sparkSession, "quality-scopes")
    )

    pooled_moments = array(
        *[F.sum(F.col("moments")[i]) for i in range((_NUM_FEATURES + 1) ** 2)]
    )
    models = (
        join_dimension(
            vectors.select(scopes, "vector"),
            selected_scopes.select("scope", "size").distinct(),
            "scope",
            "inner",
        )
        .select(
            "scope",
            "vector",
            pmod(xxhash64("vector"), ceil(F.col("size") / block_rows)).alias("block"),
        )
        .distinct()
        .groupBy("scope", "block")
        .applyInArrow(_fit_block, "scope array<string>, moments array<double>")
        .groupBy("scope")
        .agg(pooled_moments.alias("moments"))
        .select("scope", arrow_udf(_to_models, _MODEL_SCHEMA)("moments").alias("model"))
    )
    return join_dimension(selected_scopes, models, "scope", "inner").select(
        "group", "model"
    )


def _fit_block(block: pa.Table) -> pa.Table:
    points = flatten_lists(block["vector"].combine_chunks())[0].reshape(
        -1, _NUM_FEATURES
    )
    # Sort so that random initialization is independent of input row order.
    moments = inlier_moments(points[np.lexsort(points.T)])
    return pa.table({"scope": block["scope"][:1], "moments": [moments.ravel()]})


def _to_models(moments: pa.Array) -> pa.Array:
    centers, matrices = zip(
        *map(
            whitening,
            flatten_lists(moments)[0].reshape(-1, _NUM_FEATURES + 1, _NUM_FEATURES + 1),
        )
    )
    return to_struct_array(
        center=pa.array(centers),
        matrix=pa.array([matrix.ravel() for matrix in matrices]),
    )


def _mahalanobis_distance() -> Column:
    centered = [f"(vector[{i}] - model.center[{i}])" for i in range(_NUM_FEATURES)]
    whitened = (
        " + ".join(
            f"model.matrix[{row * _NUM_FEATURES + col}] * {centered[col]}"
            for col in range(row + 1)
        )
        for row in range(_NUM_FEATURES)
    )
    return sqrt(expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)))
