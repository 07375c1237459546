"""Compute per-language text likelihoods using naive Bayes on hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from changelake.llm.arrays import to_list_array
from changelake.llm.texts import Texts, chunk_batches, map_texts

# Caps the total size of the profiles at 64 MB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
# Smoothing weight of the uniform background distribution. It is the same for all languages, so a
# trigram unseen in training does not favour the language with the least training text.
_BACKGROUND_WEIGHT = 0.01
# Each byte appears in three trigrams but should count as evidence only once.
_OVERLAP = 3


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-likelihood weights, in nats, for each trigram bucket in each of the ``languages``."""

    languages: list[str]
    evidence: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> "LanguageProfiles":
        """Fit profiles from the trigram counts of rows with a non-null ``lang`` and letters in ``text``."""
        labelled = docs.filter("lang IS NOT NULL").select("lang", "text")
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
        counts = labelled.mapInArrow(
            _count_trigrams, "lang string, bucket bigint, count bigint"
        )
        counts = counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        profiles = counts.groupBy("lang").agg(
            collect_list(struct("bucket", "count")).alias("counts")
        )
        profiles = profiles.toArrow().sort_by("lang")

        frequencies = np.zeros((len(profiles), _BUCKETS + 1), np.float32)
        for row, profile in zip(frequencies, profiles["counts"]):
            buckets, bucket_counts = (
                field.to_numpy() for field in profile.values.flatten()
            )
            row[buckets] = bucket_counts / bucket_counts.sum()
        weights = (
            np.log1p(
                frequencies * (_BUCKETS * (1 - _BACKGROUND_WEIGHT) / _BACKGROUND_WEIGHT)
            )
            / _OVERLAP
        )
        return cls(profiles["lang"].to_pylist(), weights)

    def log_likelihoods(self, spark: SparkSession, text: Column | str) -> Column:
        """Return one log-likelihood per language, up to a shared constant. All are zero if no trigram is known."""
        broadcast_weights = spark.sparkContext.broadcast(self.evidence)

        def score_texts(texts: Texts) -> pa.Array:
            buckets = _trigram_buckets(texts)
            scores = np.array(
                [texts.total(row.take(buckets)) for row in broadcast_weights.value]
            ).T
            return to_list_array(
                scores.ravel(), len(broadcast_weights.value) * np.arange(len(texts) + 1)
            )

        return map_texts(text, score_texts, "array<double>")


def _trigram_buckets(texts: Texts) -> np.ndarray:
    """Hash the trigram centred on each byte to a bucket. Non-letter bytes map to the sentinel ``_BUCKETS``."""
    texts = texts.lowered()
    is_letter = texts.between("a", "z") | (texts.data >= 0x80)
    letters = np.pad(texts.data * is_letter, 1).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return np.maximum(buckets, ~is_letter * np.uint32(_BUCKETS)).astype(np.intp)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
    for batch in chunk_batches(batches):
        for language in batch["lang"].unique():
            texts = Texts.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            counts[language.as_py()] += np.bincount(
                _trigram_buckets(texts), minlength=_BUCKETS + 1
            )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[:_BUCKETS])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": bucket_counts[buckets],
            }
        )
