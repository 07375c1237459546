from collections import Counter
from itertools import combinations

import numpy as np

from changelake.llm.quality import evaluate_quality, filter_by_quality, quality_report
from changelake.llm.robust_covariance import inlier_moments, find_mcd_subset, whitening
from tests.llm.building import (
    to_multiset,
    document,
    to_dataframe,
    make_edge_case_documents,
    prose,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def compute_expected_quality(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def make_tabular_text(seed):
    return prose(seed).replace(" ", " | ")


def make_capitalized_prose(seed):
    return ". ".join(sentence.capitalize() for sentence in prose(seed).split(". "))


def get_rejected_ids(spark, rows, **kwargs):
    return {
        row.doc_id
        for row in evaluate_quality(to_dataframe(spark, rows), **kwargs).collect()
        if not row.kept
    }


def test_quality_metrics_match_brute_force(spark, corpus_dir):
    report_df = quality_report(spark, corpus_dir)
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 6 + [
        "boolean",
        "boolean",
        "double",
    ]
    rows = report_df.collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        compute_expected_quality(*row[:2]) for row in read_rows(corpus_dir)
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_mcd_subset_minimizes_covariance_determinant():
    points = 10 * np.random.default_rng(1).standard_t(2, size=(13, 2))

    def compute_determinant(indices):
        return np.linalg.det(np.cov(points[list(indices)].T, bias=True) + np.eye(2))

    assert tuple(find_mcd_subset(points)) == min(
        combinations(range(13), 8), key=compute_determinant
    )


def test_pooled_moments_recover_distribution_with_one_third_outliers():
    rng = np.random.default_rng(2)
    covariance = np.array([[400.0, 240.0], [240.0, 225.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -5], covariance, 8000),
            rng.normal([60, -90], 3, (4000, 2)),
        ]
    )
    center, whitening_matrix = whitening(
        sum(map(inlier_moments, np.split(rng.permutation(points), 6)))
    )
    assert np.allclose(center, [5, -5], atol=1)
    assert np.allclose(
        whitening_matrix @ covariance @ whitening_matrix.T, np.eye(2), atol=0.15
    )


def test_quality_predictions_match_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    report_df = quality_report(spark, sample).filter("NOT base_failed")
    confusion_matrix = to_multiset(
        report_df.join(labels_df, "doc_id").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_outliers_are_detected_per_source(spark):
    rows = [document(n, prose(n)) for n in range(200)] + [
        document(n, make_tabular_text(n)) for n in range(200, 280)
    ]
    rows += [
        document(n, make_tabular_text(n), source="tables") for n in range(300, 380)
    ]
    rows += [document(n, prose(n), source="books") for n in range(500, 700)]
    rows += [
        document(400, make_tabular_text(400), source="small"),
        document(401, prose(401), source="small"),
    ]
    rows += [
        document(402, make_tabular_text(402), None, None),
        document(403, prose(403), None, None),
    ]
    assert get_rejected_ids(spark, rows, block_rows=100) == {*range(200, 280), 400, 402}


def test_rejects_mildly_corrupted_text_and_keeps_clean_documents(spark):
    rows = [
        document(n, make_capitalized_prose(n) + " in 1999" * (n % 10 == 0))
        for n in range(300)
    ]
    # Synthetic, mildly corrupted texts: about one-third digits, one-sixth uppercase, and excess commas, respectively.
    rows.append(
        document(300, make_capitalized_prose(300).translate(str.maketrans("en", "30")))
    )
    rows.append(document(301, prose(301)[:120].upper() + prose(301)[120:]))
    rows.append(document(302, make_capitalized_prose(302).replace(" ", ", ")))
    assert get_rejected_ids(spark, rows) == {300, 301, 302}


def test_duplicates_do_not_skew_outlier_detection(spark):
    rows = [document(n, prose(n)) for n in range(80)] + [
        document(n, make_tabular_text(0)) for n in range(80, 400)
    ]
    assert get_rejected_ids(spark, rows) == set(range(80, 400))


def test_quality_filter_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(to_dataframe(spark, make_edge_case_documents()))
    expected_rows = [
        row
        for row in make_edge_case_documents()
        if not compute_expected_quality(*row[:2])[-1]
    ]
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df
    ) == to_multiset(with_conflicting_columns(to_dataframe(spark, expected_rows)))
