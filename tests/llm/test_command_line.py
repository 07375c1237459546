import pytest
from pyspark.errors import AnalysisException

from changelake.llm.__main__ import main
from changelake.llm.token_files import read_token_files
from tests.llm.building import document, prose, write_corpus


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    documents = [
        document(1, prose(1)),
        document(2, prose(1)),
        document(3, "too short"),
        document(4, prose(4)),
    ]
    pages = [(1, "https://example.org/", f"<article><p>{prose(1)}</article>")]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        pages=pages,
        benchmark=[(1, prose(4))],
    )


@pytest.mark.parametrize(
    "command, ids",
    [
        ("extract", [1]),
        ("identify-languages", [1]),
        ("filter-quality", [1, 2, 4]),
        ("score", [1, 2, 3, 4]),
        ("drop-near-duplicates", [1, 3, 4]),
        ("cut-repeats", [1, 3, 4]),
        ("decontaminate", [1, 2, 3]),
        ("encode-pieces", [1, 2, 3, 4]),
        ("write-shards --shards 3", [1, 2, 3, 4]),
    ],
)
def test_command_writes_expected_rows(spark, corpus, tmp_path, command, ids):
    output = str(tmp_path / "output")
    main([*command.split(), corpus, output], spark)
    assert sorted(row[0] for row in spark.read.parquet(output).collect()) == ids


def test_write_tokens_uses_end_id_and_does_not_overwrite_output(
    spark, corpus, tmp_path
):
    output = str(tmp_path / "output")
    main(["write-tokens", "--end-id", "7", corpus, output], spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["write-tokens", corpus, output], spark)
    assert [row.ids[-1] for row in read_token_files(spark, output).collect()] == [7] * 4
