import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from changelake.llm import context_mixing
from changelake.llm.context_mixing import (
    MixerTrainer,
    MixerConfig,
    train_mixer,
    with_code_length,
)
from changelake.llm.scoring import language_model_scores, score_documents
from changelake.llm.texts import Texts
from tests.llm.building import (
    document,
    to_dataframe,
    lowered,
    make_edge_case_documents,
    prose,
    read_rows,
    with_conflicting_columns,
    split_words,
)

SMALL_MIXER_SHAPE = MixerConfig(table_bits=18)
BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def compute_expected_scores(rows, is_held_out):
    tokenized_docs = [
        (doc_id, is_held_out(doc_id), [*split_words(lowered(text)), ""])
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (repr(row[:5]), row[5]))
        for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


def make_texts(*texts):
    return Texts.of(pa.array(texts))


def trained(shape):
    trainer = MixerTrainer(shape)
    trainer.learn(make_texts(*map(prose, range(150))))
    return trainer.finish()


@pytest.fixture(scope="module")
def mixer():
    return trained(SMALL_MIXER_SHAPE)


def test_baseline_scores_match_brute_force(spark, corpus_dir):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    scores_df = language_model_scores(spark, corpus_dir)
    assert scores_df.columns[:7] == [*BASE_COLUMNS, "score"]
    assert [dtype for _, dtype in scores_df.dtypes[:7]] == [
        "bigint",
        "boolean",
        *["bigint"] * 3,
        "double",
        "double",
    ]
    rows = scores_df.collect()
    assert_same_rows(
        [row[:6] for row in rows],
        compute_expected_scores(read_rows(corpus_dir), is_held_out),
    )
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("held_out_from", [10, -(2**63)])
def test_rare_word_join_matches_brute_force(spark, held_out_from):
    docs_df = with_conflicting_columns(to_dataframe(spark, make_edge_case_documents()))
    held_out = col("doc_id").isNull() | (col("doc_id") >= held_out_from)
    scores_df = score_documents(
        docs_df, held_out, SMALL_MIXER_SHAPE, frequent_words=30
    ).select(BASE_COLUMNS)
    expected = compute_expected_scores(
        make_edge_case_documents(),
        lambda doc_id: doc_id is None or doc_id >= held_out_from,
    )
    assert_same_rows(scores_df.collect(), expected)


def test_untrained_model_uses_eight_bits_per_byte():
    assert MixerTrainer(SMALL_MIXER_SHAPE).finish().bits(
        make_texts("four", None)
    ) == pytest.approx([40, 8])


def test_next_byte_probabilities_sum_to_one(mixer):
    ngrams = np.uint64(int.from_bytes(b" the\0")) + np.arange(256, dtype=np.uint64)
    assert np.exp(-mixer.costs(ngrams)).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_outperforms_single_order_models_and_zlib(mixer):
    train_texts = [prose(n) for n in range(150)]
    held_out_text = prose(999, 2000)
    mixer_bits = mixer.bits(make_texts(held_out_text))[0]
    for order in SMALL_MIXER_SHAPE.orders:
        assert (
            mixer_bits
            < trained(MixerConfig((order,), 18)).bits(make_texts(held_out_text))[0]
        )
    train_bytes = " ".join(train_texts).encode()
    assert mixer_bits < 0.85 * 8 * (
        len(zlib.compress(train_bytes + held_out_text.encode(), 9))
        - len(zlib.compress(train_bytes, 9))
    )


def test_scores_are_independent_of_batching_and_block_size(mixer, monkeypatch):
    texts = [prose(500), "", "a", prose(501)]
    unbatched_bits = [mixer.bits(make_texts(text))[0] for text in texts]
    monkeypatch.setattr(context_mixing, "_BLOCK_BYTES", 14)
    assert mixer.bits(make_texts(*texts)) == pytest.approx(unbatched_bits, rel=1e-5)


def test_small_table_does_not_cause_context_collisions(mixer):
    held_out_texts = make_texts(prose(999))
    assert trained(MixerConfig(table_bits=8)).bits(held_out_texts) == pytest.approx(
        mixer.bits(held_out_texts)
    )


@pytest.mark.parametrize("order", [0, 2, 7])
def test_bit_counts_match_brute_force(order):
    text = prose(1, 400, "de")
    trainer = MixerTrainer(MixerConfig((0, 2, 7), 8))
    trainer.learn(make_texts(text))

    def extract_ngrams(text):
        data = bytes(order) + text.encode() + b"\n"
        return [
            int.from_bytes(data[i : i + order + 1]) for i in range(len(data) - order)
        ]

    prefix_counts = Counter(
        (shift, ngram >> shift) for ngram in extract_ngrams(text) for shift in range(8)
    )
    query_ngrams = sorted(extract_ngrams(prose(2, 100, "de")))
    shifts = range(7, -1, -1)
    expected = [
        [
            [prefix_counts[shift, ngram >> shift & ~1 | bit] for ngram in query_ngrams]
            for shift in shifts
        ]
        for bit in (0, 1)
    ]
    assert (
        trainer.counts[order].of_bits(np.array(query_ngrams, np.uint64)).tolist()
        == expected
    )


def test_rare_context_join_matches_in_memory_model(spark, tmp_path):
    shape = MixerConfig((0, 1, 3, 7), 10)
    docs_df = to_dataframe(spark, make_edge_case_documents()).select("doc_id", "text")
    mixer, rare_contexts_df = train_mixer(docs_df, str(tmp_path / "mixer"), shape)
    assert (
        0
        < sum(len(counts.grams) for counts in mixer.counts[0].values())
        <= 2**10
        < rare_contexts_df.count()
    )
    rows = with_code_length(
        docs_df, mixer, rare_contexts_df, str(tmp_path / "portions")
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in make_edge_case_documents()
    )

    texts = make_texts(*(row.text for row in rows)).lowered().single_spaced()
    reference_trainer = MixerTrainer(shape)
    reference_trainer.learn(texts)
    assert [row.code.bits for row in rows] == pytest.approx(
        replace(mixer, counts=[reference_trainer.counts]).bits(texts)
    )


def test_held_out_text_is_excluded_from_training_and_gibberish_scores_worse(spark):
    # Generate synthetic gibberish by shuffling characters.
    gibberish = "".join(random.Random(0).sample(prose(0), 500))
    rows = [document(n, prose(n)) for n in range(101)] + [
        document(n, gibberish) for n in range(101, 200)
    ]
    scores_df = score_documents(
        to_dataframe(spark, rows), col("doc_id") >= 100, SMALL_MIXER_SHAPE
    )
    bits_per_byte = dict(scores_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[100] < 3 and bits_per_byte[101] > 2 * bits_per_byte[100]
