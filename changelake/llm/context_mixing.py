"""A byte-level language model that predicts one bit at a time using logistic context mixing (Mahoney, 2005).

Each predictor counts zeros and ones, conditioned on the last few bytes and the current byte's preceding bits.
A gate selects a weight set based on how often the contexts have been seen, and those weights mix the
predictors' log odds. An adaptive probability map (APM) then refines the result.

Training is online: each block of text is predicted before it is counted, so the weights reflect how
reliable a context is on unseen text. Each task trains on its own partition of the corpus.
All learned state is additive, so the partial models are merged by summing them.

The counts are exact and grow with the corpus, so they are kept in a table. A bounded number of the most
frequent contexts is broadcast to tasks, and the rest are joined to the texts that need them.

An event packs a byte and its preceding bytes into one integer. Events are deduplicated within each block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from changelake.llm.arrays import to_struct_array, factorize, sliding_uint64
from changelake.llm.context_counts import (
    Counts,
    group_counts_by_order,
    count_contexts,
    extract_ngrams,
    find_missing_contexts,
)
from changelake.llm.packing import compress_array, decompress_array
from changelake.llm.texts import Texts, chunk_batches, map_texts
from changelake.workspace import materialize

_CHUNK_BYTES = 4 * 2**20
_FIRST_BLOCK_BYTES, _BLOCK_BYTES = 256, 5 * 2**20
_EVENTS_PER_STEP = 1024
_EVENTS_READ_AT_ONCE = 2**19
_GRAMS_READ_AT_ONCE = 2048
_LEARNING_RATE = 0.04
_PRIOR_COUNT = np.float32(0.2)
# The gate encodes how many predictors have a context count above each of these thresholds.
_CONTEXT_COUNT_THRESHOLDS = (0, 6, 60)
# A predictor's feature is 16 bits: its log odds quantized to this step size, then a two-bit confidence level.
_ODDS_STEP = np.float32(1 / 128)
_MAP_BINS, _MAP_PRIOR = 24, np.float32(30)
_MAX_LOG_ODDS, _MAX_CORRECTION = 20, 2
_NUM_MERGE_SLICES = 256
_PARTIAL_MODEL_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "state": pa.binary(),
        "event": pa.int64(),
        "count": pa.int64(),
    }
)
_CODE_LENGTH_TYPE = "struct<bits: double, n_bytes: bigint>"

_SHIFTS = np.arange(8)[:, None]
# Lookup tables by bit position and byte value: the preceding bits prefixed with a 1, and the bit itself.
_PREFIXES = (np.arange(256) + 256) >> (8 - _SHIFTS)
_BITS = (np.arange(256) >> (7 - _SHIFTS) & 1).astype(np.float32)


@dataclass(frozen=True)
class MixerConfig:
    """Context lengths in bytes, and the per-task limit on in-memory counts: ``2**table_bits``, at 16 bytes each.

    Counts beyond the limit are handled by Spark, so none are lost regardless of ``table_bits``.
    """

    orders: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    table_bits: int = 23

    def __post_init__(self):
        if (
            not self.orders
            or not set(self.orders) <= set(range(8))
            or not 8 <= self.table_bits <= 27
        ):
            raise ValueError(
                "Orders must be from 0 to 7, and the table must have 8 to 27 bits."
            )

    def events(self, texts: Texts, start: int, end: int) -> np.ndarray:
        """Return the events for a byte range of the buffer. Contexts are zero-padded at the start of each text."""
        events = sliding_uint64(
            np.pad(texts.data[max(start - 7, 0) : end], (max(7 - start, 0), 0))
        )
        masks = np.array(
            [256 ** (length + 1) - 1 for length in range(max(self.orders) + 1)],
            np.uint64,
        )
        events &= masks[-1]
        for offset, mask in enumerate(masks[:-1]):
            positions = texts.bounds[:-1] + offset
            events[positions[(positions >= start) & (positions < end)] - start] &= mask
        return events


@dataclass(frozen=True)
class ContextMixer:
    """A trained model: its partial count tables, weights per predictor and gate, and APM corrections."""

    shape: MixerConfig
    counts: list[dict[int, Counts]]
    weights: np.ndarray
    corrections: np.ndarray

    def bits(self, texts: Texts) -> np.ndarray:
        """Return the code length of each text in bits, including its terminator."""
        totals = np.zeros(len(texts))
        for start in range(0, len(texts.data), _BLOCK_BYTES):
            end = min(start + _BLOCK_BYTES, len(texts.data))
            inverse, events = factorize(self.shape.events(texts, start, end))
            chunks = np.array_split(
                events.to_numpy(), len(events) // _EVENTS_READ_AT_ONCE + 1
            )
            losses = np.concatenate([self.costs(chunk) for chunk in chunks])[inverse]
            rows = slice(
                np.searchsorted(texts.bounds, start, "right") - 1,
                np.searchsorted(texts.bounds, end),
            )
            totals[rows] += np.add.reduceat(
                losses, np.maximum(texts.bounds[rows] - start, 0), dtype=np.float64
            )
        return totals / np.log(2)

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood of each event, in nats."""
        features = _look_up(self.shape, self.counts, events)
        n_steps = len(events) // _EVENTS_PER_STEP + 1
        return np.concatenate(
            [
                *map(
                    self._costs,
                    np.array_split(features, n_steps),
                    np.array_split(events, n_steps),
                )
            ]
        )

    def _costs(self, features: np.ndarray, events: np.ndarray) -> np.ndarray:
        mixture = _mix(features, self.weights, events)
        calibrated_log_odds = mixture.log_odds + self.corrections[mixture.cells]
        return np.log1p(
            np.exp(calibrated_log_odds * (1 - 2 * _lookup_by_byte(_BITS, events)))
        ).sum(axis=0)


class MixerTrainer:
    """An online trainer holding ``counts`` and views of one flat ``state``. Both can be summed across trainers."""

    def __init__(self, shape: MixerConfig, state: np.ndarray | None = None):
        n_gates = (len(shape.orders) + 1) ** len(_CONTEXT_COUNT_THRESHOLDS)
        view_dims = [(len(shape.orders), n_gates), (n_gates,), (2, 256 * _MAP_BINS)]
        ends = np.cumsum([np.prod(dims) for dims in view_dims])
        self.shape = shape
        self.state = np.zeros(ends[-1], np.float32) if state is None else state
        views = map(np.reshape, np.split(self.state, ends[:-1]), view_dims)
        self._weight_sums, self._gate_use, self._map = views
        self.counts = dict.fromkeys(shape.orders, Counts())
        # A summed state yields the usage-weighted mean of the trainers' weights. Unused gates get uniform weights.
        self._weights = (self._weight_sums + np.float32(1 / len(shape.orders))) / (
            self._gate_use + 1
        )
        self._squared_gradients = np.ones_like(self._weights)
        self._learned_bytes = 0

    def learn(self, texts: Texts) -> None:
        """Train on ``texts``. Block size grows with the bytes processed, so even a small corpus trains the weights."""
        start = 0
        while start < len(texts.data):
            end = min(
                start + min(self._learned_bytes + _FIRST_BLOCK_BYTES, _BLOCK_BYTES),
                len(texts.data),
            )
            events, counts = np.unique(
                self.shape.events(texts, start, end), return_counts=True
            )
            n_chunks = len(events) // _EVENTS_READ_AT_ONCE + 1
            for i in range(n_chunks):
                self._predict(
                    events[i::n_chunks], counts[i::n_chunks].astype(np.float32)
                )
            self._count(events, counts)
            self._learned_bytes += end - start
            start = end
        self._weight_sums[:] = self._weights * self._gate_use

    def finish(self) -> ContextMixer:
        corrections = (self._map[0] / (self._map[1] + _MAP_PRIOR)).clip(
            -_MAX_CORRECTION, _MAX_CORRECTION
        )
        return ContextMixer(
            self.shape, [dict(self.counts)], self._weights.copy(), corrections
        )

    def _predict(self, events: np.ndarray, counts: np.ndarray) -> None:
        features = _look_up(self.shape, [self.counts], events)
        n_steps = len(events) // _EVENTS_PER_STEP + 1
        for step in range(n_steps):
            self._adapt(
                features[step::n_steps], events[step::n_steps], counts[step::n_steps]
            )

    def _adapt(
        self, features: np.ndarray, events: np.ndarray, counts: np.ndarray
    ) -> None:
        """Take one AdaGrad step on the weights, and sum gradients and Hessians for a Newton step per APM cell."""
        inputs, gates, log_odds, cells = _mix(features, self._weights, events)
        probs = 1 / (1 + np.exp(-log_odds))
        errors = (_lookup_by_byte(_BITS, events) - probs) * counts
        sum_by_gate = partial(np.bincount, gates.ravel(), minlength=len(self._gate_use))
        gradients = np.array(
            [sum_by_gate(bit_gradients.ravel()) for bit_gradients in inputs * errors],
            np.float32,
        )
        self._squared_gradients += gradients**2
        self._weights += _LEARNING_RATE * gradients / np.sqrt(self._squared_gradients)
        self._gate_use += sum_by_gate()
        for sums, terms in zip(self._map, (errors, probs * (1 - probs) * counts)):
            sums += np.bincount(cells.ravel(), terms.ravel(), len(sums))

    def _count(self, events: np.ndarray, counts: np.ndarray) -> None:
        for order in sorted(self.counts, reverse=True):
            events, inverse = np.unique(
                extract_ngrams(events, order), return_inverse=True
            )
            counts = np.bincount(inverse, counts).astype(np.int64)
            self.counts[order] = self.counts[order].plus(events, counts)


def train_mixer(
    df: DataFrame, path: str, shape: MixerConfig = MixerConfig()
) -> tuple[ContextMixer, DataFrame | None]:
    """Train a model on the ``text`` column. Duplicate rows each count; empty input gives even odds for every bit.

    Returns the model with its frequent contexts, and a DataFrame of the rare contexts, if any, which is
    materialized in the new directory ``path``. The counts are independent of partitioning and ``table_bits``,
    but the weights vary slightly with both.
    """
    partial_models_df = df.select("text").mapInArrow(
        partial(_train_partition, shape=shape),
        "slice bigint, state binary, event bigint, count bigint",
    )
    partial_models_df = materialize(partial_models_df, f"{path}/shares")
    merged_slices = (
        partial_models_df.filter("slice IS NOT NULL")
        .groupBy("slice")
        .applyInArrow(_sum_state_slices, "slice bigint, state binary")
        .toArrow()
        .sort_by("slice")
    )
    states = [
        decompress_array(state.as_py(), np.float32) for state in merged_slices["state"]
    ]
    events_df = partial_models_df.filter("event IS NOT NULL")
    frequent_table, rare_df = count_contexts(
        events_df, shape.orders, 2**shape.table_bits, f"{path}/counts"
    )
    trainer = MixerTrainer(shape, np.concatenate(states) if states else None)
    trainer.counts = group_counts_by_order(frequent_table, shape.orders)
    return trainer.finish(), rare_df


def with_code_length(
    df: DataFrame, mixer: ContextMixer, rare: DataFrame | None, path: str
) -> DataFrame:
    """Add a ``code`` struct column with the code length of ``text`` (``bits``) and the bytes encoded (``n_bytes``).

    Texts are normalized first: ASCII letters are lowercased, words are separated by single spaces, and a
    newline terminator is appended. A null or blank text is just the terminator. If there are ``rare`` contexts,
    the rows are staged in chunks in the new directory ``path``, and each chunk is joined to the contexts it needs.
    """
    shape, (model_counts,) = mixer.shape, mixer.counts
    count_arrays = {order: tuple(counts) for order, counts in model_counts.items()}
    model_bc = df.sparkSession.sparkContext.broadcast(
        (count_arrays, mixer.weights, mixer.corrections)
    )

    def get_frequent_counts() -> dict[int, Counts]:
        return {order: Counts(*counts) for order, counts in model_bc.value[0].items()}

    def score_texts(texts: Texts, *rare_counts: dict[int, Counts]) -> pa.Array:
        texts = texts.lowered().single_spaced()
        model = ContextMixer(
            shape, [get_frequent_counts(), *rare_counts], *model_bc.value[1:]
        )
        return to_struct_array(bits=model.bits(texts), n_bytes=np.diff(texts.bounds))

    def score_chunk(chunk: pa.Table, rare_table: pa.Table) -> pa.Table:
        code = score_texts(
            Texts.of(chunk["text"].combine_chunks()),
            group_counts_by_order(rare_table, shape.orders),
        )
        return chunk.drop_columns("portion").append_column("code", code)

    if rare is None:
        return df.withColumn(
            "code", map_texts("text", score_texts, _CODE_LENGTH_TYPE, _CHUNK_BYTES)
        )
    staged_df = df.mapInArrow(
        lambda batches: _emit_context_requests(batches, shape, get_frequent_counts()),
        _extend_schema(df, "portion bigint, context bigint"),
    )
    staged_df = materialize(staged_df, path)
    lookup_df = staged_df.selectExpr("portion AS wanted_by", "context").join(
        rare, "context"
    )
    chunks = staged_df.filter("context IS NULL").drop("context").groupBy("portion")
    return chunks.cogroup(lookup_df.groupBy("wanted_by")).applyInArrow(
        score_chunk, _extend_schema(df, f"code {_CODE_LENGTH_TYPE}")
    )


class _Mixture(NamedTuple):
    """Forward-pass results, indexed by bit and event. ``inputs`` also has a leading predictor axis."""

    inputs: np.ndarray
    gates: np.ndarray
    log_odds: np.ndarray
    cells: np.ndarray


def _look_up(
    shape: MixerConfig, counts: list[dict[int, Counts]], events: np.ndarray
) -> np.ndarray:
    """Return the packed feature for each event, predictor and bit."""
    features = np.empty((len(events), len(shape.orders), 8), np.int16)
    ngrams = events
    ngram_indices = np.arange(len(events))
    for predictor, order in sorted(enumerate(shape.orders), key=lambda pair: -pair[1]):
        ngrams, inverse = np.unique(extract_ngrams(ngrams, order), return_inverse=True)
        ngram_indices = inverse[ngram_indices]
        chunks = np.array_split(ngrams, len(ngrams) // _GRAMS_READ_AT_ONCE + 1)
        packed = [
            _counters_to_features(
                sum(part[order].of_bits(chunk) for part in counts)
            ).T.copy()
            for chunk in chunks
        ]
        features[:, predictor] = np.concatenate(packed).take(ngram_indices, axis=0)
    return features


def _counters_to_features(counters: np.ndarray) -> np.ndarray:
    zeros, ones = counters + _PRIOR_COUNT
    features = np.rint(np.log(ones / zeros) / _ODDS_STEP).astype(np.int16) << 2
    totals = zeros + ones
    for threshold in _CONTEXT_COUNT_THRESHOLDS:
        features += totals > threshold + 1
    return features


def _mix(features: np.ndarray, weights: np.ndarray, events: np.ndarray) -> _Mixture:
    features = features.transpose(1, 2, 0).copy()
    inputs = (features >> 2) * _ODDS_STEP
    confidence = features & 3
    gates = np.zeros(features.shape[1:], np.int64)
    for level in range(len(_CONTEXT_COUNT_THRESHOLDS)):
        gates = gates * (len(inputs) + 1) + (confidence > level).sum(
            axis=0, dtype=np.uint8
        )
    log_odds = np.einsum("ijk,ijk->jk", weights.take(gates, axis=1), inputs).clip(
        -_MAX_LOG_ODDS, _MAX_LOG_ODDS
    )
    bins = (log_odds + _MAP_BINS // 2).astype(np.int64).clip(0, _MAP_BINS - 1)
    return _Mixture(
        inputs, gates, log_odds, _lookup_by_byte(_PREFIXES, events) * _MAP_BINS + bins
    )


def _lookup_by_byte(table: np.ndarray, events: np.ndarray) -> np.ndarray:
    return table.take(events.astype(np.uint8), axis=1)


def _train_partition(
    batches: Iterator[pa.RecordBatch], shape: MixerConfig
) -> Iterator[pa.RecordBatch]:
    trainer = None
    for batch in chunk_batches(batches, _CHUNK_BYTES):
        trainer = trainer or MixerTrainer(shape)
        trainer.learn(Texts.of(batch["text"]).lowered().single_spaced())
        if (
            sum(len(counts.grams) for counts in trainer.counts.values())
            > 2**shape.table_bits
        ):
            yield from _serialize_trainer(trainer)
            trainer = None
    if trainer:
        yield from _serialize_trainer(trainer)


def _serialize_trainer(trainer: MixerTrainer) -> Iterator[pa.RecordBatch]:
    """Yield the compressed state slices and the highest-order counts, from which lower orders can be derived."""
    states = [
        compress_array(state)
        for state in np.array_split(trainer.state, _NUM_MERGE_SLICES)
    ]
    yield from _pad_to_schema(
        _PARTIAL_MODEL_SCHEMA,
        pa.table({"slice": np.arange(len(states)), "state": states}),
    )
    events, sums = trainer.counts[max(trainer.counts)]
    yield from _pad_to_schema(
        _PARTIAL_MODEL_SCHEMA,
        pa.table({"event": events.view(np.int64), "count": np.diff(sums)}),
    )


def _emit_context_requests(
    batches: Iterator[pa.RecordBatch],
    shape: MixerConfig,
    frequent_counts: dict[int, Counts],
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows tagged with a chunk id (``portion``), plus a row per ``context`` the chunk must look up."""
    for chunk_id, batch in enumerate(
        chunk_batches(batches, _CHUNK_BYTES), TaskContext.get().partitionId() << 32
    ):
        texts = Texts.of(batch["text"]).lowered().single_spaced()
        missing = []
        for start in range(0, len(texts.data), _BLOCK_BYTES):
            events = pc.unique(
                shape.events(texts, start, min(start + _BLOCK_BYTES, len(texts.data)))
            )
            missing.append(find_missing_contexts(frequent_counts, events.to_numpy()))
        fields = [
            *zip(batch.schema.names, batch.schema.types),
            ("portion", pa.int64()),
            ("context", pa.int64()),
        ]
        for table in (
            pa.table(batch),
            pa.table({"context": pc.unique(pa.chunked_array(missing))}),
        ):
            yield from _pad_to_schema(
                pa.schema(fields),
                table.append_column("portion", pa.repeat(chunk_id, len(table))),
            )


def _pad_to_schema(schema: pa.Schema, table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield ``table`` in small batches, filling any missing ``schema`` columns with nulls."""
    for batch in table.to_batches(2**16):
        cols = dict(zip(batch.schema.names, batch.columns))
        yield pa.record_batch(
            {
                field.name: cols.get(field.name, pa.nulls(len(batch), field.type))
                for field in schema
            }
        )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(columns_ddl)])


def _sum_state_slices(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        decompress_array(state.as_py(), np.float32).astype(np.float64)
        for batch in batches
        for state in batch["state"]
    )
    yield pa.record_batch(
        {"slice": [key[0].as_py()], "state": [compress_array(total.astype(np.float32))]}
    )
