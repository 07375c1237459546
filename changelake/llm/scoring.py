"""Score document likelihood with a language model trained on the corpus and a unigram baseline."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from changelake.llm.context_mixing import MixerConfig, train_mixer, with_code_length
from changelake.llm.corpus import read_documents
from changelake.llm.memory import limit_arrow_batch_size
from changelake.llm.word_model import MAX_FREQUENT_WORDS, WordModel
from changelake.workspace import new_workspace


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shape: MixerConfig = MixerConfig(),
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows of ``docs`` that aren't ``held_out``, then score every row.

    ``score`` is the text's log10 probability under the context mixer, also reported as ``total_bits``
    and ``bits_per_byte``. ``base_score`` is its log10 probability under the word model, which was
    trained on ``train_tokens`` tokens. Of the text's ``n_tokens``, ``n_known`` are in its vocabulary.
    Both models use the same tokens: ASCII-lowercased words plus an end-of-text token. Only the mixer
    includes the cost of spelling out-of-vocabulary words.

    Null or blank text consists of just the end-of-text token. Rows with a null ``held_out`` are used
    for training. Duplicate rows each count in training and scoring. Long texts are not truncated,
    empty input returns an empty DataFrame, and other columns are ignored.
    """
    spark = docs.sparkSession
    scratch_dir = new_workspace(docs.sparkSession, "scoring")
    all_docs = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    train_docs = all_docs.filter("NOT held_out")
    with limit_arrow_batch_size(spark):
        word_model = WordModel.train(train_docs, f"{scratch_dir}/words", frequent_words)
        mixer, rare_contexts = train_mixer(train_docs, f"{scratch_dir}/mixer", shape)
        stats = with_code_length(
            all_docs, mixer, rare_contexts, f"{scratch_dir}/portions"
        ).withColumn("tally", word_model.tally("text"))
        scored_docs = word_model.score(stats.drop("text"), f"{scratch_dir}/measured")
    return scored_docs.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(word_model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        (col("code.bits") * -math.log10(2)).alias("score"),
        col("code.bits").alias("total_bits"),
        expr("code.bits / code.n_bytes AS bits_per_byte"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, holding out about 20% of them from training."""
    return score_documents(
        read_documents(spark, data_dir), expr("crc32(binary(string(doc_id))) % 5 = 1")
    )
