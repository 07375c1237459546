"""Classify HTML elements into page regions by tag, role, class names and ID."""

import re
from enum import IntEnum

# Tags, roles and class name tokens that identify page regions.
ADVERT_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored".split()
)
_ASIDE_KEYWORDS = ADVERT_KEYWORDS | frozenset(
    "alert aside breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog"
    " footer menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies"
    " reply share sharing social subscribe".split()
)
_FRAME_KEYWORDS = frozenset(
    "banner byline form header login masthead search side sidebar signup toolbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Skip tokens after "has", "with", etc., which describe something else, and generated names mixing letters and digits.
_NAME_TOKEN = re.compile(
    r"(?<![a-z\d])(?:(?:has|with|without|no|tag|category)[-_]\S*|[a-z]*+\d++[a-z\d]+)|([a-z]+)"
)
# Keywords distinctive enough to match as substrings of longer tokens.
_EMBEDDED_KEYWORD = re.compile(
    r"^ads(?!orb|orp)|advert|breadcrumb|comment(?!ary|ator)|cookie|footer|menu|sidebar"
)


class Region(IntEnum):
    """The page region that a block belongs to.

    Unlike ``ASIDE``, a ``FRAME`` may wrap the article. ``MARGIN`` covers text outside the article
    element that is not explicitly marked as boilerplate.
    """

    ASIDE = -3
    FRAME = -2
    MARGIN = -1
    UNMARKED = 0
    ARTICLE = 1


def tokenize_names(names: str) -> set[str]:
    """Tokenize class names and IDs, handling forms such as ``side-bar``, ``sideBar`` and ``leftsidebar``."""
    tokens = set(_NAME_TOKEN.findall(_CAMEL_CASE_BOUNDARY.sub("-", names).lower())) - {
        ""
    }
    return tokens.union(*map(_EMBEDDED_KEYWORD.findall, tokens))


def classify_region(tokens: set[str]) -> Region:
    """Return the region matching the tokens. Precedence is ``ASIDE``, then ``FRAME``, then ``ARTICLE``."""
    if not _ASIDE_KEYWORDS.isdisjoint(tokens):
        return Region.ASIDE
    if not _FRAME_KEYWORDS.isdisjoint(tokens):
        return Region.FRAME
    return Region.UNMARKED if _ARTICLE_KEYWORDS.isdisjoint(tokens) else Region.ARTICLE
