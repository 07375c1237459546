import sentencepiece

import corpus_pipeline
from changelake.llm.corpus import read_documents, read_tokenizer
from changelake.llm.sentence_pieces import DEFAULT_MODEL
from changelake.workspace import materialize
from tests.llm.building import (
    to_multiset,
    document,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: prose(n, 400) for n in range(80)}
    benchmark_item = prose(1000, 30)
    duplicate_passage = clean_texts[3][100:700]
    dirty_texts = {
        100: "too short",
        101: prose(101).replace(" ", " | "),
        102: clean_texts[1],
        103: clean_texts[2].replace(" ", "  ").capitalize(),
        104: f"{prose(104)}[{duplicate_passage}]{prose(105)}",
        106: f"{prose(106)} {benchmark_item} {prose(107)}",
    }
    rows = [
        document(doc_id, text) for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_item)])
    )
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer(spark, DEFAULT_MODEL)
    )
    decoded_texts = {
        row.doc_id: tokenizer.decode(row.ids) for row in encoded_df.collect()
    }
    assert decoded_texts == clean_texts | {104: f"{prose(104)}[]{prose(105)}"}


def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, odd_corpus, tmp_path
):
    docs_df = with_conflicting_columns(read_documents(spark, odd_corpus))
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, odd_corpus), str(tmp_path / name))
    assert to_multiset(docs_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in (1, 2, 8, 10, 11, -(2**63), 2**63 - 1)
    )


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
