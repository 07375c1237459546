import math
import random
from itertools import cycle, islice

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from changelake.llm.corpus import read_tokenizer
from changelake.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceCodec,
    decode,
    encode,
    sentence_piece_ids,
    tokenize,
)
from changelake.llm.viterbi import MergeLattice, UnigramLattice
from tests.llm.building import (
    to_multiset,
    document,
    to_dataframe,
    prose,
    read_rows,
    with_conflicting_columns,
)

SCORES = {
    "a": -2.0,
    "b": -2.1,
    "c": -2.3,
    "ab": -2.9,
    "bc": -2.6,
    "ca": -3.7,
    "abc": -5.3,
    "aab": -4.4,
    "bcab": -5.1,
}
fragments = st.sampled_from(
    [*"ethrsina  \n-=.é漢😀▁0", "the", "tion", "<s>", "inter", " " * 9, "-" * 20]
)
texts = st.lists(fragments, max_size=120).map("".join) | st.text(max_size=40)


@pytest.fixture(scope="module")
def model(spark):
    return read_tokenizer(spark, DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(model)


def best_segmentation_score(text):
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[start] + SCORES.get(text[start:end], -math.inf)
                for start in range(end)
            )
        )
    return best_scores[-1]


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=80))
def test_unigram_segmentation_is_optimal(text):
    pieces = list(UnigramLattice(SCORES).segment(text))
    assert "".join(pieces) == text and sum(map(SCORES.get, pieces)) == pytest.approx(
        best_segmentation_score(text)
    )


@pytest.mark.parametrize("lattice", [UnigramLattice, MergeLattice])
def test_streaming_segmentation_has_bounded_lookahead(lattice):
    consumed_chars, emitted_length = [], 0
    for piece in islice(
        lattice(SCORES).segment(
            consumed_chars.append(char) or char for char in cycle("abcaabcbc")
        ),
        2000,
    ):
        emitted_length += len(piece)
        assert len(consumed_chars) - emitted_length <= 4 * max(map(len, SCORES))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(texts, min_size=1, max_size=3))
def test_bpe_encode_and_decode_match_sentencepiece(codec, library, batch):
    ids = codec.encode(pa.array(batch))
    assert ids.to_pylist() == library.encode(batch)
    assert [text.decode() for text in codec.decode(ids).to_pylist()] == [
        library.decode(row) for row in ids.to_pylist()
    ]


def as_unigram(model):
    """Convert ``model`` to a unigram model with synthetic scores and no byte fallback."""
    model_proto = model_format.ModelProto.FromString(model)
    model_proto.trainer_spec.model_type, model_proto.trainer_spec.byte_fallback = (
        model_proto.trainer_spec.UNIGRAM,
        False,
    )
    del model_proto.pieces[3:259]
    for rank, piece in enumerate(model_proto.pieces):
        piece.score = -math.log(rank + 2)
    return model_proto.SerializeToString()


def test_unigram_ids_match_sentencepiece(model):
    unigram_model = as_unigram(model)
    batch = [prose(1, 40), prose(2, 40, "de").replace(" ", ""), "", "𓀀𓀁 a\n\nb𓀂", "𓀀"]
    expected = sentencepiece.SentencePieceProcessor(model_proto=unigram_model).encode(
        batch
    )
    assert (
        SentencePieceCodec(unigram_model).encode(pa.array(batch)).to_pylist()
        == expected
    )


# Ignore order for unigram IDs: paths that permute the same pieces tie, and rounding in SentencePiece breaks the tie.
@pytest.mark.parametrize(
    "convert, compared",
    [(bytes, list), (as_unigram, lambda ids: sorted(filter(None, ids)))],
)
def test_user_defined_piece_ids_match_sentencepiece(model, convert, compared):
    model_proto = model_format.ModelProto.FromString(convert(model))
    user_pieces = ["<turn>", "<turn>>", "\n\n", "e.g.", "a▁t"]
    for piece in user_pieces:
        model_proto.pieces.add(piece=piece, type=model_proto.SentencePiece.USER_DEFINED)
    extended_model = model_proto.SerializeToString()
    rng = random.Random(0)
    parts = [*user_pieces[:4], *"<>at \n.", "the", "turn", "e.", " a t"]
    batch = ["".join(rng.choices(parts, k=i % 30)) for i in range(600)]
    codec = SentencePieceCodec(extended_model)
    reference = sentencepiece.SentencePieceProcessor(model_proto=extended_model)
    ids = codec.encode(pa.array(batch))
    assert list(map(compared, ids.to_pylist())) == list(
        map(compared, reference.encode(batch))
    )
    assert [text.decode() for text in codec.decode(ids).to_pylist()] == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_document_token_ids_match_sentencepiece_and_round_trip(
    spark, corpus_dir, library
):
    rows = sentence_piece_ids(spark, corpus_dir).collect()
    actual = [
        (row.doc_id, tuple(row.ids), row.n_tokens, row.round_trip) for row in rows
    ]
    expected = [
        (doc_id, tuple(library.encode(text or "")))
        for doc_id, text, *_ in read_rows(corpus_dir)
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )


def test_decode_round_trips_and_handles_edge_case_ids(spark, model, library):
    docs_df = to_dataframe(spark, [document(1, "  Two\tlines\n😀 "), document(2, None)])
    assert to_multiset(
        docs_df.select(decode(encode("text", model), model))
    ) == to_multiset([("  Two\tlines\n😀 ",), ("",)])
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xE2>")
    ids_df = spark.createDataFrame(
        [([1, word_id, None, word_id, 2],), (None,), ([word_id, -5, lead_byte_id],)],
        "ids array<int>",
    )
    assert to_multiset(ids_df.coalesce(1).select(decode("ids", model))) == to_multiset(
        [("word word",), ("",), ("word ⁇ �",)]
    )


def test_tokenize_preserves_other_columns_and_flags_lossy_round_trip(spark, model):
    docs_df = with_conflicting_columns(
        to_dataframe(spark, [document(1, "a▁b")])
    ).selectExpr("*", "0 AS ids", "0 AS encoded")
    row = tokenize(docs_df, model).first()
    assert (
        row.encoded,
        row["with.dot"],
        row.n_tokens,
        len(row.ids),
        row.round_trip,
    ) == (0, "mine", 2, 2, False)
