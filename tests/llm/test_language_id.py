import pytest
from pyspark.sql.functions import expr

from changelake.llm.corpus import read_documents
from changelake.llm.language_id import (
    PRIOR_PAGES,
    identify_languages,
    identify_page_languages,
)
from changelake.llm.language_profiles import LanguageProfiles
from tests.llm.building import (
    SYLLABLES,
    to_multiset,
    document,
    to_dataframe,
    prose,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        document(n, prose(n, 200, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return LanguageProfiles.train(with_conflicting_columns(to_dataframe(spark, rows)))


def make_site_pages(host, lang, num_pages, declared=None):
    return [
        (f"https://{host}/{n}", declared, prose(100 + n, 60, lang))
        for n in range(num_pages)
    ]


def identify(spark, profiles, crawl_pages, query_pages):
    """Return predictions for ``query_pages``, with ``crawl_pages`` as context. Pages are (url, declared language, text)."""
    rows = [
        (
            page_id,
            url,
            declared and f"<!doctype html><HTML class=x lang='{declared}'>",
            text,
        )
        for page_id, (url, declared, text) in enumerate([*query_pages, *crawl_pages])
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            rows, "page_id bigint, url string, html string, text string"
        )
    )
    return sorted(identify_languages(pages_df.coalesce(2), profiles).collect())[
        : len(query_pages)
    ]


def test_returns_one_row_per_page(spark, corpus_dir):
    rows = identify_page_languages(spark, corpus_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        page[:2] for page in read_rows(corpus_dir, "pages")
    )
    assert all(
        row.lang == (row.declared_lang or "en") and 0 < row.confidence <= 1
        for row in rows
    )


def test_identifies_held_out_documents_from_text_alone(spark, sample):
    docs_df = read_documents(spark, sample)
    trained_profiles = LanguageProfiles.train(docs_df.filter("doc_id % 2 = 0"))
    pages_df = docs_df.filter("doc_id % 2 = 1").selectExpr(
        "doc_id AS page_id", "lang AS url", "'' AS html", "text"
    )
    assert (
        identify_languages(pages_df, trained_profiles)
        .agg(expr("avg(int(lang = url))"))
        .first()[0]
        > 0.98
    )


def test_priors_back_off_from_host_to_domain_to_suffix_to_crawl(spark, profiles):
    crawl_pages = make_site_pages("news.example.com", "en", 200) + make_site_pages(
        "www.zeitung.de", "de", 60
    )
    crawl_pages += make_site_pages("fr.firma.co.uk", "fr", 60) + make_site_pages(
        "de.firma.co.uk", "de", 20
    )
    urls = [
        "http://user@DE.firma.co.uk:80/",
        "http://new.firma.co.uk",
        "//neu.de?x",
        "http://new.example.net/",
        None,
    ]
    predictions = identify(
        spark, profiles, crawl_pages, [(url, None, "2025 ...") for url in urls]
    )
    assert [(row.lang, row.text_lang) for row in predictions] == [
        (lang, None) for lang in ("de", "fr", "de", "en", "en")
    ]


def test_declared_language_is_weighted_by_its_reliability_in_crawl(spark, profiles):
    crawl_pages = (
        make_site_pages("a.com", "de", 90, declared="en")
        + make_site_pages("b.com", "en", 30, "en")
        + make_site_pages("c.com", "fr", 30, "fr-CA")
    )
    query_pages = [
        (None, "fr", None),
        (None, "en", ""),
        ("https://c.com/", "fr", prose(7, 60, "en")),
    ]
    assert [
        row.lang for row in identify(spark, profiles, crawl_pages, query_pages)
    ] == ["fr", "de", "en"]


def test_confidence_equals_smoothed_prior_from_other_pages(spark, profiles):
    prior = 1 / 3
    for _ in ("crawl", "suffix", "domain", "host"):
        prior = (5 + PRIOR_PAGES * prior) / (5 + PRIOR_PAGES)
    (row,) = identify(
        spark,
        profiles,
        make_site_pages("x.a.com", "fr", 5),
        [("https://x.a.com/", None, None)],
    )
    assert (row.lang, row.confidence) == ("fr", pytest.approx(prior))


def test_ties_resolve_to_first_language_and_empty_profiles_return_null(spark, profiles):
    assert identify(spark, profiles, [], [(None, None, None)])[0].lang == "de"
    empty_profiles = LanguageProfiles.train(
        to_dataframe(spark, [document(1, "123"), document(2, "words", None)])
    )
    assert (
        identify(
            spark, empty_profiles, [], [("https://a.com/", "en", prose(1, 20_000))]
        )[0].lang
        is None
    )
