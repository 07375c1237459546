import pytest

from tests.llm.building import make_edge_case_documents, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    page = (
        1,
        "https://a.example.org/",
        f"<html lang=en><article><p>{prose(1)}</article>",
    )
    pages = [
        page,
        page,
        (1, None, "plain"),
        (2, "", None),
        (None, "::", ""),
        (None, None, None),
    ]
    item = (1, " ".join(prose(11).split()[20:50]))
    benchmark = [
        item,
        item,
        (1, prose(90, 20)),
        (2, None),
        (3, ""),
        (None, " ".join(prose(16).split()[:30])),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        pages=pages,
        benchmark=benchmark,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(scope="session")
def small_corpus(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(params=["small_corpus", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize a test over the small, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
