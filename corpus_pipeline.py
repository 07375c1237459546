"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one. Outputs are materialized in the shared checkpoint
directory, so losing an executor does not rerun earlier stages. All stages except the last preserve their
input columns. Extra columns pass through regardless of name, texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from changelake.llm import (
    decontamination,
    quality,
    sentence_pieces,
    simhash,
    suffix_dedup,
)
from changelake.llm.corpus import read_benchmark, read_documents, read_tokenizer
from changelake.workspace import materialize, new_workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null language or source forms its own group, and
    duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Identical rows count as duplicates, and null and blank texts form one cluster. Null IDs sort last,
    and content hashes break ties between rows with the same ID.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that also occur in an earlier document, and drop documents that become empty.

    Rows with a null ID, or with null or empty text, are left unchanged. Rows that share an ID are not
    deduplicated against each other.
    """
    return suffix_dedup.deduplicate_substrings(docs, min_bytes=50)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark test item.

    Null and empty texts are kept. Each row is checked on its own text, even if its ID is null or duplicated.
    """
    return decontamination.decontaminate(docs, read_benchmark(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, checked with a round-trip decode.

    All rows are kept, and null or empty text produces no tokens. Existing ``ids``, ``n_tokens`` and
    ``round_trip`` columns are overwritten.
    """
    return sentence_pieces.tokenize(
        docs, read_tokenizer(spark, sentence_pieces.DEFAULT_MODEL)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token IDs of the documents in ``sf_dir`` that pass all stages."""
    docs = read_documents(spark, sf_dir)
    workspace_dir = new_workspace(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{workspace_dir}/{name}")
    return docs
