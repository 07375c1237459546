"""Identify the language of web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two terms are estimated from the crawl by summing text-only probabilities. Priors are smoothed
hierarchically: host towards domain, domain towards suffix, and suffix towards the whole crawl.
The sums are leave-one-out, so a page's own text isn't counted twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    transform,
    when,
    zip_with,
)

from changelake.llm.corpus import read_documents, read_pages
from changelake.llm.extraction import extract_articles
from changelake.llm.language_profiles import LanguageProfiles
from changelake.operators.skew import join_dimension
from changelake.workspace import materialize, new_workspace

# Smoothing strength: the parent level's weight in each prior, as a pseudo-count of pages.
PRIOR_PAGES = 10.0

# Prior probabilities that a page declares its true language, or any one incorrect language.
_TRUE_DECLARATION, _FALSE_DECLARATION = 0.8, 0.05
_DOMAIN_LEVELS = ("suffix", "domain", "host")

_HOST = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*[^/?#:\s.])"
)
# The top-level domain, or a two-label country suffix such as co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|or|org)\.[a-z]{2}|[^.]+)$"
_LANGUAGE_TAG = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATION_PATTERNS = (
    rf"(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang{_LANGUAGE_TAG}",
    rf"(?i)<meta(?=[^<>]*(?:content-language|og:locale[\"'\s]))[^<>]*?\scontent{_LANGUAGE_TAG}",
)


def identify_languages(
    pages: DataFrame, profiles: LanguageProfiles, prior_pages: float = PRIOR_PAGES
) -> DataFrame:
    """Predict a language for each row of ``pages`` (``page_id``, ``url``, ``html`` and the extracted ``text``).

    ``lang`` is the most probable language in ``profiles``, with ties broken alphabetically, and
    ``confidence`` is its probability. ``text_lang``, ``declared_lang`` and ``prior_lang`` give the language
    indicated by the text, markup and URL individually.

    Null or empty signals are ignored, so a page without any falls back to the crawl's dominant language.
    ``lang`` is null if there are no profiles. Rows are not deduplicated, long texts are not truncated,
    empty input produces empty output, and extra columns are ignored.
    """
    spark = pages.sparkSession
    num_languages = len(profiles.languages)
    log_likelihoods = profiles.log_likelihoods(spark, "text").alias("from_text")
    signals = pages.select(
        "page_id",
        "url",
        *_extract_domain_levels("url"),
        _extract_declared_language("html").alias("declared_lang"),
        log_likelihoods,
    )
    signals = materialize(signals, new_workspace(spark, "language-id"))
    has_text = array_max("from_text") > 0
    signals = signals.withColumn(
        "own", when(has_text, _softmax(col("from_text"))).otherwise(col("from_text"))
    )

    soft_counts = array(
        *[coalesce(F.sum(col("own")[i]), lit(0.0)) for i in range(num_languages)]
    ).cast("array<double>")
    crawl_counts = lit(signals.agg(soft_counts).first()[0]).cast("array<double>")
    host_counts = signals.groupBy(*_DOMAIN_LEVELS).agg(soft_counts.alias("own"))
    level_counts = host_counts.withColumnRenamed("own", "in_host")
    for level in _DOMAIN_LEVELS[:-1]:
        level_counts = join_dimension(
            level_counts,
            host_counts.groupBy(level).agg(soft_counts.alias(f"in_{level}")),
            level,
        )
    enriched = join_dimension(signals, level_counts.drop(*_DOMAIN_LEVELS[:-1]), "host")
    enriched = join_dimension(
        enriched,
        signals.groupBy("declared_lang").agg(soft_counts.alias("in_declared")),
        "declared_lang",
    )

    enriched = enriched.withColumns(
        {
            "in_crawl": crawl_counts,
            "prior": array_repeat(lit(1 / max(num_languages, 1)), num_languages),
        }
    )
    levels = ["crawl", *_DOMAIN_LEVELS]
    enriched = enriched.withColumns(
        {
            f"in_{level}": _leave_one_out(f"in_{level}")
            for level in [*levels, "declared"]
        }
    )
    for level in levels:
        smoothed = zip_with(
            f"in_{level}",
            "prior",
            lambda count, parent_prior: count + prior_pages * parent_prior,
        )
        enriched = enriched.withColumn("prior", _normalize(smoothed))

    languages = lit(profiles.languages).cast("array<string>")
    log_scores = transform(
        languages,
        lambda language, i: col("from_text")[i]
        + log(col("prior")[i] * _declaration_likelihood(language, i, prior_pages)),
    )

    def argmax_language(scores_col: str) -> Column:
        return get(
            languages,
            (array_position(scores_col, array_max(scores_col)) - 1).cast("int"),
        )

    return enriched.withColumn("posterior", _softmax(log_scores)).select(
        "page_id",
        "url",
        argmax_language("posterior").alias("lang"),
        array_max("posterior").alias("confidence"),
        when(has_text, argmax_language("from_text")).alias("text_lang"),
        "declared_lang",
        argmax_language("prior").alias("prior_lang"),
    )


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using profiles trained on the labelled documents."""
    profiles = LanguageProfiles.train(read_documents(spark, data_dir))
    return identify_languages(extract_articles(read_pages(spark, data_dir)), profiles)


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _extract_domain_levels(url_col: str) -> list[Column]:
    host = _regexp_extract_or_null(lower(url_col), _HOST)
    return [
        _regexp_extract_or_null(host, rf"(?:^|\.)({_SUFFIX})").alias("suffix"),
        _regexp_extract_or_null(host, rf"(?:^|\.)([^.]+\.{_SUFFIX})").alias("domain"),
        host.alias("host"),
    ]


def _extract_declared_language(html_col: str) -> Column:
    return lower(
        coalesce(
            *[
                _regexp_extract_or_null(col(html_col), pattern)
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            ]
        )
    )


def _declaration_likelihood(
    language: Column, index: Column, prior_pages: float
) -> Column:
    """Return P(declared | ``language``), or 1 if the page declares no language."""
    declared = col("declared_lang")
    prior = when(declared == language, _TRUE_DECLARATION).otherwise(_FALSE_DECLARATION)
    likelihood = (col("in_declared")[index] + prior_pages * prior) / (
        col("in_crawl")[index] + prior_pages
    )
    return when(declared.isNull(), 1.0).otherwise(likelihood)


def _leave_one_out(counts_col: str) -> Column:
    """Subtract the page's own contribution from its group's counts. Return zeros if it has no group."""
    return zip_with(
        coalesce(counts_col, "own"),
        "own",
        lambda total, page_prob: greatest(total - page_prob, lit(0.0)),
    )


def _let(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return _let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return _let(weights, divide_by_sum)


def _softmax(log_weights: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return _let(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return _normalize(_let(log_weights, exponentiate))
