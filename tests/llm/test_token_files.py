import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.orc as orc
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm.arrays import to_list_array
from changelake.llm.corpus import read_tokenizer
from changelake.llm.token_encoder import TokenEncoder
from changelake.llm.token_files import (
    DEFAULT_TOKENIZER,
    OrcLayout,
    read_manifest,
    read_token_files,
    write_token_files_and_report,
    write_token_files,
)
from changelake.session import configured
from tests.llm.building import (
    to_multiset,
    document,
    to_dataframe,
    make_edge_case_documents,
    prose,
    read_rows,
    with_conflicting_columns,
)


def encoded(tokenizer: bytes, rows, end_id=2):
    reference = tokenizers.Tokenizer.from_buffer(tokenizer)
    return [
        (doc_id, (*reference.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text, *_ in rows
    ]


def assert_contiguous_in_id_order(rows):
    rows = sorted(rows, key=lambda row: row.start)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    ids = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert ids == sorted(ids)


@pytest.fixture(scope="module")
def encoders(spark):
    tokenizer = read_tokenizer(spark, DEFAULT_TOKENIZER)
    return TokenEncoder(tokenizer), tokenizers.Tokenizer.from_buffer(tokenizer)


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Write two multi-stripe ORC files holding the even doc IDs below 12,000 and return the output path."""
    path = tmp_path_factory.mktemp("tokens") / "files"
    docs = to_dataframe(
        spark, [document(2 * n, prose(n, 30)) for n in reversed(range(6000))]
    )
    layout = OrcLayout(
        min_text_bytes=2**20, stripe_bytes=2**15, rows_per_index_entry=1000
    )
    write_token_files(
        docs, str(path), read_tokenizer(spark, DEFAULT_TOKENIZER), layout=layout
    )
    return path


def test_stored_token_ids_match_reference_tokenizer(spark, corpus_dir):
    report = write_token_files_and_report(spark, corpus_dir)
    assert report.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    rows = report.collect()
    expected = encoded(read_tokenizer(spark, DEFAULT_TOKENIZER), read_rows(corpus_dir))
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == to_multiset(
        (doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, ids in expected
    )
    assert_contiguous_in_id_order(rows)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("ae.,'sJ \n1é<|>\u030c\u00a0\x1c", max_size=30) | st.text(max_size=20),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.is_word_wise
    assert to_list_array(ids, offsets).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark, tmp_path):
    tokenizer = read_tokenizer(spark, "byte_bpe_50k.json")
    path = str(tmp_path / "files")
    write_token_files(
        with_conflicting_columns(to_dataframe(spark, make_edge_case_documents())),
        path,
        tokenizer,
        end_id=50256,
    )
    actual = [
        (row.doc_id, tuple(row.ids)) for row in read_token_files(spark, path).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        encoded(tokenizer, make_edge_case_documents(), 50256)
    )


def test_files_are_sorted_by_doc_id_and_match_manifest(spark, striped):
    files = [orc.ORCFile(path) for path in sorted((striped / "ids").glob("*.orc"))]
    assert pa.concat_tables(file.read(["doc_id"]) for file in files)[
        "doc_id"
    ].to_pylist() == [*range(0, 12_000, 2)]
    assert [
        row.n_documents for row in read_manifest(spark, str(striped)).collect()
    ] == [file.nrows for file in files]
    assert_contiguous_in_id_order(
        read_token_files(spark, str(striped)).drop("ids").collect()
    )


def test_each_stripe_is_read_by_a_separate_task(spark, striped):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        num_tasks = (
            read_token_files(spark, str(striped))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
    assert (
        num_tasks
        == sum(orc.ORCFile(path).nstripes for path in (striped / "ids").glob("*.orc"))
        > 2
    )


@pytest.mark.parametrize("doc_id, found, most_scanned", [(4000, 1, 1024), (4001, 0, 0)])
def test_point_lookup_skips_row_groups_using_statistics_and_bloom_filters(
    spark, striped, doc_id, found, most_scanned
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = read_token_files(spark, str(striped)).filter(f"doc_id = {doc_id}")
        assert len(filtered_df.collect()) == found
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= most_scanned
