import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm import bloom
from changelake.llm.alignment import GAP, MATCH, MISMATCH, align
from changelake.llm.arrays import flatten_lists
from changelake.llm.decontamination import (
    contamination_report,
    decontaminate,
    find_contamination,
)
from changelake.llm.word_hashes import WordHasher
from tests.llm.building import (
    to_multiset,
    document,
    to_dataframe,
    make_edge_case_documents,
    prose,
    read_rows,
    with_conflicting_columns,
)


def smith_waterman(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (MATCH if item_word == passage_word else MISMATCH),
                    prev_row[j + 1] + GAP,
                    row[j] + GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def embed_in_prose(seed, passage):
    return f"{prose(seed, 150)} {passage} {prose(-seed, 150)}"


sequences = st.lists(st.integers(0, 3), min_size=1, max_size=14)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=6))
def test_alignment_matches_reference_smith_waterman(pairs):
    items, passages = zip(*pairs)
    alignments = align(
        *flatten_lists(pa.array(items)), *flatten_lists(pa.array(passages))
    )
    for item, passage, score, start, end in zip(items, passages, *alignments):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:end])
        )


def test_word_hashes_ignore_case_accents_and_punctuation():
    words = WordHasher()(
        pa.array(
            ["Crème—BRÛLÉE, 2 “漢字”!", None, "creme brulee\n2 漢 字", "cream 😀 rceme"]
        )
    )
    accented_hashes, null_hashes, plain_hashes, other_hashes = np.split(
        words.hashes, words.bounds[1:-1]
    )
    assert len(accented_hashes) == 5 and np.array_equal(accented_hashes, plain_hashes)
    assert (
        len(null_hashes) == 0
        and len(other_hashes) == 2
        and not np.isin(other_hashes, accented_hashes).any()
    )


def test_report_flags_documents_containing_benchmark_items(spark, corpus_dir):
    items = [
        normalized
        for _, text in read_rows(corpus_dir, "benchmark")
        if (normalized := " ".join(tokenize_words(text)))
    ]
    texts = [
        (doc_id, " ".join(tokenize_words(text)))
        for doc_id, text, *_ in read_rows(corpus_dir)
    ]
    report_df = contamination_report(spark, corpus_dir).select("doc_id", "contaminated")
    assert to_multiset(report_df) == to_multiset(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )


def test_edited_copy_scores_match_full_alignment(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BITS", 2**10)
    rng = random.Random(0)
    items = [(n, prose(1000 + n, 20 + 2 * n)) for n in range(1, 21)]
    rows = []
    for n, text in items:
        edits = [
            rng.choices([[word], [], ["changed"], [word, "added"]], [17, 1, 1, 1])[0]
            for word in text.split()
        ]
        rows.append(
            document(
                n,
                embed_in_prose(
                    n, " ".join(word for edit in edits for word in edit).upper()
                ),
            )
        )
    clean_rows = [
        document(100 + n, embed_in_prose(100 + n, " ".join(text.split()[3:8])))
        for n, text in items
    ]

    matches = find_contamination(
        to_dataframe(spark, rows + clean_rows), to_dataframe(spark, items, "benchmark")
    ).collect()
    assert sorted((match.doc_id, match.item_id) for match in matches) == [
        (n, n) for n, _ in items
    ]
    for match in matches:
        item_words = tokenize_words(items[match.item_id - 1][1])
        doc_words = tokenize_words(rows[match.doc_id - 1][1])
        assert (
            match.score
            == smith_waterman(item_words, doc_words)
            == smith_waterman(item_words, doc_words[match.first_word : match.end_word])
        )


def test_removes_widely_leaked_item_but_ignores_boilerplate(spark):
    boilerplate = prose(1, 14)
    leaked_item = prose(2, 30)
    items = [(1, f"{boilerplate} {prose(3, 40)}"), (2, leaked_item)]
    items += [(n, f"{boilerplate} {prose(1000 + n, 40)}") for n in range(3, 11)]
    rows = [
        document(n, embed_in_prose(n, leaked_item if n % 2 else boilerplate))
        for n in range(10, 110)
    ]
    rows.append(document(110, embed_in_prose(110, items[0][1])))
    clean_df = decontaminate(
        to_dataframe(spark, rows), to_dataframe(spark, items, "benchmark")
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(10, 110, 2))


def test_finds_partial_matches_regardless_of_document_frequency(spark):
    items = [(1, prose(1001, 40)), (2, prose(1002, 54))]
    # Synthetic contamination: an edited copy and a verbatim excerpt.
    edited = " ".join(
        "changed" if i % 5 == 4 else word for i, word in enumerate(items[0][1].split())
    )
    excerpt = " ".join(items[1][1].split()[:13])
    rows = [
        document(n, embed_in_prose(n, excerpt if n % 2 else edited))
        for n in range(10, 110)
    ]
    matches_df = find_contamination(
        to_dataframe(spark, [*rows, document(110, prose(110))]),
        to_dataframe(spark, items, "benchmark"),
    )
    assert to_multiset(matches_df.select("doc_id", "item_id", "score")) == to_multiset(
        (
            n,
            n % 2 + 1,
            smith_waterman(tokenize_words(items[n % 2][1]), tokenize_words(text)),
        )
        for n, text, *_ in rows
    )


def test_duplicate_and_near_duplicate_items_are_not_treated_as_boilerplate(spark):
    duplicate_text = prose(1001, 60)
    question = prose(1002, 30)
    items = [(n, duplicate_text) for n in range(12)] + [
        (n, f"{question} {n}") for n in range(12, 24)
    ]
    rows = [
        document(1, embed_in_prose(1, " ".join(duplicate_text.split()[:15]))),
        document(2, embed_in_prose(2, question)),
    ]
    matches_df = find_contamination(
        to_dataframe(spark, rows), to_dataframe(spark, items, "benchmark")
    )
    assert to_multiset(matches_df.select("doc_id", "item_id")) == to_multiset(
        (n // 12 + 1, n) for n in range(24)
    )


def test_duplicate_documents_do_not_mask_partial_matches(spark):
    item = prose(1, 70)
    prefix = " ".join(item.split()[:15])
    suffix = " ".join(item.split()[-15:])
    rows = [document(n, embed_in_prose(5, prefix)) for n in range(100)]
    rows += [
        document(100, embed_in_prose(100, f"{suffix} " * 50)),
        document(101, prose(101)),
    ]
    clean_df = decontaminate(
        to_dataframe(spark, rows), to_dataframe(spark, [(1, item)], "benchmark")
    )
    assert [row.doc_id for row in clean_df.collect()] == [101]


def test_decontaminate_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(to_dataframe(spark, make_edge_case_documents()))
    benchmark_df = to_dataframe(
        spark,
        [(None, prose(11)), (1, prose(16)), (1, None), (2, "two words")],
        "benchmark",
    )
    expected_rows = [
        row
        for row in make_edge_case_documents()
        if row[1] not in (prose(11), prose(16))
    ]
    clean_df = decontaminate(docs_df, with_conflicting_columns(benchmark_df))
    assert clean_df.dtypes == docs_df.dtypes and to_multiset(clean_df) == to_multiset(
        with_conflicting_columns(to_dataframe(spark, expected_rows))
    )
