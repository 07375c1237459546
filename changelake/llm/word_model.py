"""An exact word-level unigram model, used as the baseline for other language models.

The vocabulary grows with the corpus, so it is stored as a table. Only a bounded set of the most frequent
words is broadcast. This removes the hot keys from the join that looks up all other words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    length,
    log10,
    log2,
    monotonically_increasing_id,
    when,
)

from changelake.llm.arrays import to_list_array, to_struct_array, sizes_to_offsets
from changelake.llm.texts import Texts, chunk_batches, map_texts
from changelake.workspace import materialize

MAX_FREQUENT_WORDS = 2**18

_MAX_FREQUENT_WORD_LENGTH = 64
_SMOOTHING_PSEUDOCOUNT = 0.5
_CHUNK_BYTES = 4 * 2**20
# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = b""


@dataclass(frozen=True)
class WordModel:
    """Unigram model with a ``count`` per ``word``, over ``tokens`` training tokens and ``distinct`` unique ones."""

    counts: DataFrame
    tokens: int
    distinct: int
    texts: int
    frequent: pa.Table

    @classmethod
    def train(
        cls, docs: DataFrame, path: str, max_frequent_words: int = MAX_FREQUENT_WORDS
    ) -> "WordModel":
        """Count ASCII-lowercased words and one end token per ``text``, writing to the new directory ``path``."""
        counts = docs.select("text").mapInArrow(
            _count_words, "word binary, count bigint"
        )
        counts = materialize(
            counts.groupBy("word").agg(F.sum("count").alias("count")), path
        )

        band = floor(16 * log2("count"))
        histogram = counts.groupBy(band.alias("band")).agg(
            count("*").alias("words"),
            F.sum("count").alias("tokens"),
            F.sum(when(col("word") == _END_TOKEN, col("count")).otherwise(0)).alias(
                "texts"
            ),
        )
        histogram = sorted(histogram.collect(), reverse=True)
        cumulative_words = accumulate(row.words for row in histogram)
        top_bands = [
            row.band
            for row, num_words in zip(histogram, cumulative_words)
            if num_words <= max_frequent_words
        ]
        frequent_counts = counts.filter(
            (band >= min(top_bands, default=math.inf))
            & (length("word") <= _MAX_FREQUENT_WORD_LENGTH)
        )
        num_tokens, vocab_size, num_texts = (
            sum(row[name] for row in histogram) for name in ("tokens", "words", "texts")
        )
        return cls(
            counts,
            num_tokens,
            vocab_size,
            num_texts,
            frequent_counts.toArrow().combine_chunks(),
        )

    def tally(self, text: Column | str) -> Column:
        """Compute a text's partial score from the frequent words, and list the rest for :meth:`score` to look up."""
        frequent_broadcast = self.counts.sparkSession.sparkContext.broadcast(
            self.frequent
        )
        num_training_texts = self.texts
        return map_texts(
            text,
            lambda texts: _compute_token_stats(
                texts.lowered(), frequent_broadcast.value, num_training_texts
            ),
            "n_tokens bigint, n_known bigint, gain double, rare array<binary>",
            _CHUNK_BYTES,
        )

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Replace the ``tally`` column with ``n_tokens``, ``n_known`` and ``base_score`` (the log10 probability)."""
        indexed_df = materialize(
            df.withColumn("row", monotonically_increasing_id()), path
        )
        rare_word_stats = (
            indexed_df.select("row", explode("tally.rare").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") / _SMOOTHING_PSEUDOCOUNT + 1)).alias(
                    "rare_gain"
                ),
            )
        )
        oov_log_prob = -math.log10(
            self.tokens / _SMOOTHING_PSEUDOCOUNT + self.distinct + 1
        )
        scores = {
            "n_tokens": col("tally.n_tokens"),
            "n_known": expr("tally.n_known + coalesce(rare_known, 0)"),
            "base_score": col("tally.n_tokens") * oov_log_prob
            + expr("tally.gain + coalesce(rare_gain, 0)"),
        }
        return (
            indexed_df.join(rare_word_stats, "row", "left")
            .withColumns(scores)
            .drop("row", "tally", "rare_known", "rare_gain")
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, 2 * _CHUNK_BYTES):
        words, counts = pc.value_counts(
            Texts.of(batch["text"]).lowered().words
        ).flatten()
        yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})


def _compute_token_stats(
    texts: Texts, frequent_counts: pa.Table, num_training_texts: int
) -> pa.StructArray:
    """Compute per-text token statistics. A token's ``gain`` is its log10 probability ratio to an unseen token."""
    indices = (
        pc.index_in(texts.words, frequent_counts["word"].cast(pa.large_binary()))
        .fill_null(-1)
        .to_numpy()
    )
    gains = np.log10(
        np.append(frequent_counts["count"].to_numpy(), 0) / _SMOOTHING_PSEUDOCOUNT + 1
    )
    rare_positions = np.flatnonzero(indices < 0)
    rare_counts = np.bincount(texts.word_owners[rare_positions], minlength=len(texts))
    return to_struct_array(
        n_tokens=texts.word_counts + 1,
        n_known=texts.word_counts - rare_counts + (num_training_texts > 0),
        gain=np.bincount(texts.word_owners, gains[indices], len(texts))
        + math.log10(num_training_texts / _SMOOTHING_PSEUDOCOUNT + 1),
        rare=to_list_array(
            texts.words.take(rare_positions).cast(pa.binary()),
            sizes_to_offsets(rare_counts),
        ),
    )
