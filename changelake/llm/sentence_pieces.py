"""Encode text to SentencePiece token ids and decode ids back to text.

The SentencePiece library is only used to load the model and normalize text. Segmentation uses the
streaming Viterbi search in :mod:`changelake.llm.viterbi`, which matches the library's ids for unigram
and BPE models, except that rounding may break ties between unigram paths differently. No shuffle is needed.
"""

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    size,
)
from sentencepiece import sentencepiece_model_pb2 as model_format

from changelake.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    flatten_lists,
)
from changelake.llm.corpus import read_documents, read_tokenizer, unique_column_name
from changelake.llm.memory import BoundedCache, cache_per_worker
from changelake.llm.texts import text_chunk_slices
from changelake.llm.viterbi import MergeLattice, UnigramLattice

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "▁"
# Characters that rarely appear in a piece after its first position.
_BOUNDARY_CHARS = f"{_SPACE}\n.,"
_WORD_CACHE_SIZE = 2**18
# Unigram score of a user-defined piece for each byte after the first.
_USER_PIECE_BONUS = 0.1

_Segmenter = Callable[[str], Iterable[str]]


class SentencePieceCodec:
    """Per-worker encoder and decoder for Arrow batches."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        trainer = proto.trainer_spec
        piece_types = model_format.ModelProto.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and byte-pair models that mark the starts of words are supported."
            )
        if any(piece.type == piece_types.UNUSED for piece in proto.pieces):
            raise ValueError("Models with unused pieces aren't supported.")

        scores = {
            piece.piece: piece.score
            for piece in proto.pieces
            if piece.type == piece_types.NORMAL
        }
        user_pieces = [
            piece.piece
            for piece in proto.pieces
            if piece.type == piece_types.USER_DEFINED
        ]
        segment = (
            _build_bpe_segmenter
            if trainer.model_type == trainer.BPE
            else _build_unigram_segmenter
        )(scores, user_pieces)
        self._unknown_id = trainer.unk_id
        self._has_byte_pieces = trainer.byte_fallback
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=model
        ).normalize
        self._stretches = _build_pretoken_pattern([*scores, *user_pieces])
        self._known_stretches = BoundedCache(
            _build_pretoken_encoder(proto, segment), _WORD_CACHE_SIZE
        )

        def decode_piece(piece, strip_prefix: bool) -> bytes:
            if piece.type == piece_types.BYTE:
                return bytes([int(piece.piece[1:-1], 16)])
            text = {
                piece_types.CONTROL: "",
                piece_types.UNKNOWN: trainer.unk_surface,
            }.get(piece.type, piece.piece)
            return (
                (text.removeprefix(_SPACE) if strip_prefix else text)
                .replace(_SPACE, " ")
                .encode()
            )

        # Store the mid-document surface forms, then the document-initial forms without the space added by encoding.
        strips_prefix = (
            proto.normalizer_spec.add_dummy_prefix
            or proto.normalizer_spec.remove_extra_whitespaces
        )
        self._surfaces = pa.array(
            [
                decode_piece(piece, strip)
                for strip in (False, strips_prefix)
                for piece in proto.pieces
            ]
        )
        self._is_visible = np.array(
            [piece.type != piece_types.CONTROL for piece in proto.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            b"".join(
                map(
                    self._known_stretches.__getitem__,
                    self._stretches.findall(self._normalize(text)),
                )
            )
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        offsets = sizes_to_offsets([len(packed) // ids.itemsize for packed in encoded])
        return (
            to_list_array(ids, offsets)
            if self._has_byte_pieces
            else self._fuse_unknowns(ids, offsets)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids, offsets = flatten_lists(id_lists)
        vocab_size = len(self._is_visible)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        visible_positions = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_positions = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        return pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b"")

    def _fuse_unknowns(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Collapse consecutive unknown tokens within each text into a single id."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown_id) | (ids[:-1] != self._unknown_id)
        keep_mask[offsets] = True
        return to_list_array(ids[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets])


def encode(text: Column | str, model: bytes) -> Column:
    """Encode text as token ids without BOS or EOS tokens. Null or empty text returns an empty array."""
    get_codec = cache_per_worker(partial(SentencePieceCodec, model))

    @arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            get_codec().encode(texts[chunk])
            for texts in batches
            for chunk in text_chunk_slices(texts)
        )

    return encode_pieces(_ensure_valid_utf8(text))


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode an array of token ids to text.

    Null and control ids are skipped, and a null array returns an empty string. Out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = cache_per_worker(partial(SentencePieceCodec, model))

    @arrow_udf("binary")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return make_valid_utf8(decode_pieces(array_compact(ids)).cast("string"))


def tokenize(docs: DataFrame, model: bytes) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    The round trip fails if normalization changes the text or the text contains the space marker U+2581.
    All rows and other columns are preserved, but existing columns with these three names are overwritten.
    Null text is treated as empty, long texts are not truncated, and empty input returns an empty DataFrame.
    Ties are broken by the longest final piece for unigram paths and by the leftmost merge for BPE.
    """
    get_codec = cache_per_worker(partial(SentencePieceCodec, model))

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode_and_verify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[chunk] for batch in batches for chunk in text_chunk_slices(batch)
        ):
            ids = get_codec().encode(texts)
            yield to_struct_array(
                ids=ids,
                round_trip=pc.equal(get_codec().decode(ids), texts.cast(pa.binary())),
            )

    temp_col = unique_column_name(docs, "encoded")
    encoded = col(temp_col)
    results = {
        "ids": encoded.ids,
        "n_tokens": size(encoded.ids).cast("bigint"),
        "round_trip": encoded.round_trip,
    }
    return (
        docs.withColumn(temp_col, encode_and_verify(_ensure_valid_utf8("text")))
        .withColumns(results)
        .drop("text", temp_col)
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and verify the ids with a round-trip decode."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return tokenize(docs, read_tokenizer(spark, DEFAULT_MODEL, tokenizer_dir))


def _build_unigram_segmenter(
    scores: dict[str, float], user_pieces: list[str]
) -> _Segmenter:
    """Build a unigram segmenter that adds user-defined pieces to the lattice with no score penalty."""
    user_scores = {
        piece: _USER_PIECE_BONUS * (len(piece.encode()) - 1) for piece in user_pieces
    }
    return UnigramLattice(scores | user_scores).segment


def _build_bpe_segmenter(
    scores: dict[str, float], user_pieces: list[str]
) -> _Segmenter:
    """Build a BPE segmenter that matches user-defined pieces first (leftmost-longest) and never merges them."""
    lattice = MergeLattice(scores)
    if not user_pieces:
        return lattice.segment
    pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(user_pieces, key=len, reverse=True)))})"
    )

    def segment(pretoken: str) -> Iterator[str]:
        for index, part in enumerate(pattern.split(pretoken)):
            yield from [part] if index % 2 else lattice.segment(part)

    return segment


def _build_pretoken_encoder(
    proto: "model_format.ModelProto", segment: _Segmenter
) -> Callable[[str], bytes]:
    """Build an encoder from pretokens to packed ids. Out-of-vocabulary characters use byte fallback or the unknown id."""
    ids = {
        piece.piece: array("i", [piece_id]).tobytes()
        for piece_id, piece in enumerate(proto.pieces)
    }
    byte_ids = (
        [ids[f"<0x{byte:02X}>"] for byte in range(256)]
        if proto.trainer_spec.byte_fallback
        else None
    )
    unknown_id = array("i", [proto.trainer_spec.unk_id]).tobytes()

    def encode_fallback(character: str) -> bytes:
        return (
            b"".join(byte_ids[byte] for byte in character.encode())
            if byte_ids
            else unknown_id
        )

    return lambda pretoken: b"".join(
        [ids.get(piece) or encode_fallback(piece) for piece in segment(pretoken)]
    )


def _build_pretoken_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits text into word-like pretokens whose boundaries no piece can span.

    Every segmentation shares these boundaries, so a pretoken's ids can be cached regardless of context.
    """
    char_bigrams = {pair for piece in pieces for pair in pairwise(piece)}
    continuations = [f"[^{_BOUNDARY_CHARS}]++"]
    for character in _BOUNDARY_CHARS:
        if preceding_chars := "".join(
            sorted(left for left, right in char_bigrams if right == character)
        ):
            continuations.append(f"[{character}](?<=[{re.escape(preceding_chars)}].)")
    return re.compile(
        f".[^{_BOUNDARY_CHARS}]*+(?:{'|'.join(continuations)})*+", re.DOTALL
    )


def _ensure_valid_utf8(text: Column | str) -> Column:
    return coalesce(make_valid_utf8(text), lit(""))
