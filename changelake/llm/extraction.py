"""Extract the main content of web pages by labelling text blocks with a minimum cut.

A logistic regression model estimates each block's log odds of being content, which set the capacities
of its source and sink edges. Smoothness edges penalize different labels on blocks that are adjacent or
close in the DOM tree. This keeps short lines inside an article and drops isolated sentences among
menus. Pages are processed independently, so extraction needs no shuffle.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, xxhash64

from changelake.llm.arrays import flatten_lists
from changelake.llm.corpus import read_pages
from changelake.llm.html_blocks import HEADING_TAGS, Block, parse_page
from changelake.llm.html_marks import Region
from changelake.llm.min_cut import solve_min_cut
from changelake.llm.page_layout import assign_block_regions

SAMPLE_PAGES = 1000
SAMPLE_BLOCKS = 200_000

# Initial feature weights. Training is L2-regularized towards these values.
PRIOR_WEIGHTS = {
    "constant": -2.5,
    "log_length": 1.0,
    "link_share": -6.0,
    "ends_sentence": 1.0,
    "is_paragraph": 1.0,
    "is_heading": 1.5,
    "is_list_item": -0.3,
    "has_copyright": -3.0,
}
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 10
# Log-odds offset per region. These can't be learned because regions also supply the training labels.
_REGION_ODDS = {
    Region.ASIDE: -14,
    Region.FRAME: -10,
    Region.MARGIN: -7,
    Region.UNMARKED: 0,
    Region.ARTICLE: 3.5,
}
_OUTSIDE_ARTICLE_ODDS = -5.0
_TRAINING_LABELS = {Region.ASIDE: False, Region.FRAME: False, Region.ARTICLE: True}

# Label mismatch penalties, in log odds, for adjacent blocks, DOM siblings and DOM cousins.
_ADJACENCY_COST, _KINSHIP_COSTS = 0.4, (1.2, 0.3)
_CAPACITY_PER_ODDS = 1000


def train_block_classifier(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_blocks: int = SAMPLE_BLOCKS,
) -> np.ndarray:
    """Fit the content classifier on weak labels derived from markup, so it can score unmarked blocks.

    Samples about ``sample_pages`` pages and at most ``sample_blocks`` of their blocks. Returns the
    ``PRIOR_WEIGHTS`` if there are no training examples.
    """
    sample_modulus = max(math.ceil(pages.count() / sample_pages), 1)
    examples = (
        pages.filter(xxhash64("html") % sample_modulus == 0)
        .select(_ensure_valid_utf8("html").alias("html"))
        .distinct()
        .mapInArrow(
            _extract_labeled_blocks, "features array<double>, is_content boolean"
        )
        .orderBy(xxhash64("features"), "is_content")
        .limit(sample_blocks)
        .toArrow()
    )
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    features = flatten_lists(examples["features"].combine_chunks())[0].reshape(
        -1, len(prior)
    )
    labels = examples["is_content"].to_numpy()
    weights = prior.copy()
    l2_strength = _PRIOR_STRENGTH * len(examples) + 1
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (labels - probs) - l2_strength * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_strength * np.eye(
            len(prior)
        )
        weights += np.linalg.solve(hessian, gradient)
    return weights


def main_text(
    html: Column | str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> Column:
    """Return a page's content blocks joined by newlines, or an empty string if it is null or has none."""

    @arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            ["\n".join(select_content_blocks(page.as_py(), weights)) for page in pages],
            pa.string(),
        )

    return extract_main_text(_ensure_valid_utf8(html))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the :func:`main_text` of ``html``, using a classifier trained on ``pages``.

    All rows, including duplicates, and all other columns are preserved. Long pages are not truncated,
    ties are labelled as content, and empty input produces empty output.
    """
    return pages.withColumn("text", main_text("html", train_block_classifier(pages)))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    articles = extract_articles(read_pages(spark, data_dir))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def select_content_blocks(page_html: str, weights: Sequence[float]) -> list[str]:
    """Return the text of each block on the content side of the minimum cut."""
    parsed = parse_page(page_html)
    blocks = parsed.blocks
    regions = assign_block_regions(parsed)
    log_odds = np.reshape(
        list(map(_extract_features, blocks)), (-1, len(weights))
    ) @ weights + _region_odds(blocks, regions)
    capacities = np.rint(log_odds * _CAPACITY_PER_ODDS).astype(int).tolist()
    edges = (
        (u, v, round(cost * _CAPACITY_PER_ODDS))
        for u, v, cost in _smoothness_edges(blocks, regions)
    )
    return [
        block.text
        for block, is_content in zip(blocks, solve_min_cut(capacities, edges))
        if is_content
    ]


def _ensure_valid_utf8(html: Column | str) -> Column:
    return coalesce(make_valid_utf8(html), lit(""))


def _extract_features(block: Block) -> tuple[float, ...]:
    """Return features in ``PRIOR_WEIGHTS`` order. Length counts six characters as a word to suit any script."""
    return (
        1.0,
        math.log1p(len(block.text) / 6),
        block.link_share,
        float(block.text[-1] in '.!?…。"”'),
        float(block.tag in ("p", "pre", "blockquote")),
        float(block.tag in HEADING_TAGS),
        float(block.tag == "li"),
        float("©" in block.text),
    )


def _region_odds(blocks: list[Block], regions: list[Region]) -> list[float]:
    """Return each block's log-odds offset. The penalty for unmarked text grows with the share of article text."""
    lengths = dict.fromkeys(Region, 0)
    for block, region in zip(blocks, regions):
        lengths[region] += len(block.text)
    article_ratio = lengths[Region.ARTICLE] / max(
        lengths[Region.ARTICLE] + lengths[Region.UNMARKED], 1
    )
    log_odds = _REGION_ODDS | {
        Region.UNMARKED: _OUTSIDE_ARTICLE_ODDS * min(2 * article_ratio, 1)
    }
    return [log_odds[region] for region in regions]


def _smoothness_edges(
    blocks: list[Block], regions: list[Region]
) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to the previous block and to the latest one under each nearby ancestor.

    This keeps the edge count linear in the number of blocks. DOM-based edges never cross region boundaries.
    """
    last_block_by_ancestor: dict[tuple[int, Region], int] = {}
    for index, (block, region) in enumerate(zip(blocks, regions)):
        if index:
            yield index - 1, index, _ADJACENCY_COST
        for ancestor, cost in zip(block.lineage[1:], _KINSHIP_COSTS):
            if (
                related_index := last_block_by_ancestor.get((ancestor, region))
            ) is not None:
                yield related_index, index, cost
        for element in block.lineage:
            last_block_by_ancestor[element, region] = index


def _extract_labeled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch["html"]:
            parsed = parse_page(page.as_py())
            examples = [
                {
                    "features": _extract_features(block),
                    "is_content": _TRAINING_LABELS[region],
                }
                for block, region in zip(parsed.blocks, assign_block_regions(parsed))
                if region in _TRAINING_LABELS
            ]
            if examples:
                yield pa.RecordBatch.from_pylist(examples)
