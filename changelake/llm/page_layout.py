"""Classify page elements into regions using markup hints and the location of the headline and body text."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator

from changelake.llm.html_blocks import HEADING_TAGS, Page
from changelake.llm.html_marks import Region

# Semantic tags and roles are more reliable than class names, which may only describe state or styling.
_ARTICLE_ROLES = frozenset({"article", "main"})
_BOILERPLATE_ROLES = frozenset(
    "aside banner complementary contentinfo dialog footer header nav navigation".split()
)
# Headings of comment and related-content sections in English, German, French and Spanish.
_ASIDE_TITLE = re.compile(
    r"[\d\W]*+(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|kommentare|commentaires|comentarios)[\d\W]*+",
    re.IGNORECASE,
)
# A wrapper must contain more than this multiple of the prose that the page would have without it.
_WRAPPER_FACTOR = 2
# Minimum fraction of the page's prose required to select an element as the article by position alone.
_ARTICLE_FRACTION = 1 / 3


def assign_block_regions(page: Page) -> list[Region]:
    """Return the region of each block. Runtime is linear in the element count, regardless of nesting depth."""
    regions = _Layout(page).regions()
    return [regions[block.element] for block in page.blocks]


class _Layout:
    """Per-element layout statistics for region classification. Prose is text outside links and headings."""

    def __init__(self, page: Page):
        self._blocks, self._elements = page
        self._headlines = self._totals(element.tag == "h1" for element in page.elements)
        self._kinds = Counter(
            (element.parent, element.tag, element.classes) for element in page.elements
        )
        self._prose = [0.0] * len(page.elements)
        for block in page.blocks:
            if block.tag not in HEADING_TAGS:
                self._prose[block.element] += len(block.text) * max(
                    1 - block.link_share, 0
                )

    def regions(self) -> list[Region]:
        hints = [element.mark for element in self._elements]
        for index in self._titled_asides():
            hints[index] = Region.ASIDE
        regions = self._inherited(hints)
        if ("h1", Region.ARTICLE) not in zip(
            (element.tag for element in self._elements), regions
        ):
            regions = self._inherited(
                self._without_wrappers(hints, sum(self._eligible_prose(regions)))
            )
        return self._around(self._article(regions), regions)

    def _titled_asides(self) -> Iterator[int]:
        """Yield indices of elements that start with a heading like "3 comments", skipping repeated sections."""
        max_seen_index = 0
        for block in self._blocks:
            section = self._elements[block.element].parent
            if (
                block.tag in HEADING_TAGS
                and section > max_seen_index
                and _ASIDE_TITLE.fullmatch(block.text)
            ):
                if not self._headlines[section] and not self._has_twin(section):
                    yield section
            max_seen_index = max(max_seen_index, block.element)

    def _inherited(self, hints: list[Region]) -> list[Region]:
        """Propagate region hints to descendants. A headline in the article's header still counts as article."""
        regions, in_article = [Region.UNMARKED], [False]
        for element, hint in zip(self._elements[1:], hints[1:]):
            parent_region = regions[element.parent]
            if element.role == "main" or (
                element.tag == "h1"
                and in_article[element.parent]
                and parent_region != Region.ASIDE
            ):
                region = Region.ARTICLE
            elif Region.ASIDE in (parent_region, hint):
                region = Region.ASIDE
            elif element.role == "article":
                region = Region.ARTICLE
            else:
                region = (
                    hint
                    if hint == Region.FRAME or parent_region == Region.UNMARKED
                    else parent_region
                )
            regions.append(region)
            in_article.append(in_article[element.parent] or region == Region.ARTICLE)
        return regions

    def _without_wrappers(
        self, hints: list[Region], remaining_prose: float
    ) -> list[Region]:
        """Clear boilerplate hints on wrappers with a headline and most of the prose, e.g. ``<div class="nav-open">``."""
        hints = list(hints)
        subtree_prose = list(self._prose)
        for index in reversed(range(1, len(hints))):
            element = self._elements[index]
            is_wrapper = (
                self._headlines[index]
                and subtree_prose[index] > _WRAPPER_FACTOR * remaining_prose
            )
            if is_wrapper and element.role not in _BOILERPLATE_ROLES:
                hints[index] = max(hints[index], Region.UNMARKED)
            if hints[index] >= Region.UNMARKED:
                subtree_prose[element.parent] += subtree_prose[index]
        return hints

    def _article(self, regions: list[Region]) -> int:
        """Find the smallest element with a headline and the longest paragraph run, falling back to the root."""
        prose = self._eligible_prose(regions)
        totals = self._totals(prose)
        run_lengths = [0.0] * len(prose)
        for index, element in enumerate(self._elements):
            run_lengths[index if self._headlines[index] else element.parent] += prose[
                index
            ]
        index = run_lengths.index(max(run_lengths))
        while index:
            element = self._elements[index]
            is_standalone = (
                regions[element.parent] != Region.ARTICLE
                and totals[index] >= _ARTICLE_FRACTION * totals[0]
            )
            if self._headlines[index] and not self._has_twin(index):
                if element.role in _ARTICLE_ROLES or is_standalone:
                    break
            index = element.parent
        return index

    def _around(self, article_index: int, regions: list[Region]) -> list[Region]:
        """Label content outside the article as margin. Overriding other articles requires an article tag or role."""
        max_overridden = (
            Region.ARTICLE
            if self._elements[article_index].role in _ARTICLE_ROLES
            else Region.UNMARKED
        )
        regions, subtree = list(regions), {article_index}
        for index, element in enumerate(self._elements):
            if index == article_index or element.parent in subtree:
                subtree.add(index)
                if element.tag == "h1" and regions[index] == Region.UNMARKED:
                    regions[index] = Region.ARTICLE
            elif Region.UNMARKED <= regions[index] <= max_overridden:
                regions[index] = Region.MARGIN
        return regions

    def _has_twin(self, index: int) -> bool:
        """Check for a sibling with the same tag and classes, as in a multi-part text. A bare ``div`` never matches."""
        element = self._elements[index]
        is_comparable = bool(element.classes) or element.tag in ("article", "section")
        return (
            is_comparable
            and self._kinds[element.parent, element.tag, element.classes] > 1
        )

    def _eligible_prose(self, regions: list[Region]) -> list[float]:
        return [
            length if region >= Region.UNMARKED else 0.0
            for length, region in zip(self._prose, regions)
        ]

    def _totals(self, values: Iterable[float]) -> list[float]:
        """Sum ``values`` over each element's subtree, including the element itself."""
        totals = list(values)
        for index in reversed(range(1, len(totals))):
            totals[self._elements[index].parent] += totals[index]
        return totals
