import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.llm.corpus import read_pages
from changelake.llm.extraction import (
    PRIOR_WEIGHTS,
    select_content_blocks,
    extract_articles,
    extract_page_texts,
    train_block_classifier,
)
from changelake.llm.html_blocks import parse_page
from changelake.llm.min_cut import solve_min_cut
from tests.llm.building import (
    to_multiset,
    to_dataframe,
    prose,
    read_rows,
    with_conflicting_columns,
)

FIRST, SECOND, OTHER = (" ".join(prose(seed, 60).split()) + "." for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
# Page layouts that wrap the same article. The reader comments and ads are synthetic.
COMMENTS = f"<div><b>someone</b><p>{OTHER}</div>" * 9
LAYOUTS = {
    "camel case": f'<div class="userComments"><p>{OTHER}</div>{STORY}<div id="rightSidebar"><p>{OTHER}</div>',
    "joined words": f'<div id="sitefooter"><p>{OTHER}</div>{STORY}<div class="commentlist"><p>{OTHER}</div>',
    "custom elements": f"<site-header><p>{OTHER}</site-header>{STORY}<site-footer><p>{OTHER}</site-footer>",
    "inline adverts": STORY.replace(
        "</p>", '<span class="ad">Buy now</span><ins class="adslot">Sale</ins></p>'
    ),
    "generated names": f'<h1>Title</h1><p id="3ad9">{FIRST}<p><span class="css-ad7x">{SECOND}</span>',
    "commentary": f'<h1>Title</h1><div class="commentary"><p>{FIRST}<p>{SECOND}</div>',
    "state of a wrapper": f'<div class="page nav-open"><ul>{LINKS}</ul><article>{STORY}</article></div>',
    "state of the article": f'<article class="post comments-open">{STORY}<div id="comments">{COMMENTS}</div></article>',
    "nested wrappers": f'<form><div class="ad-free"><div id="content">{STORY}</div><aside><p>{OTHER}</aside></div>',
    "sidebar wrapper": f'<div class="content-sidebar-wrap"><div>{STORY}</div><div class="sidebar"><p>{OTHER}</div>',
    "wordy site header": f'<div class="header"><h1>Site</h1><p>{OTHER * 9}</div><article>{STORY}</article>',
    "titled comments": f"<div>{STORY}</div><div><h3>9 Comments</h3>{COMMENTS}</div>",
    "comments in the article": f"<article>{STORY}<section><h3>Kommentare (9)</h3>{COMMENTS}</section></article>",
    "bare sidebar": f"<div><div>{STORY}</div><div><h3>About</h3><p>{OTHER}</p><ul>{LINKS}</ul></div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td><p>{OTHER}</table>",
    "notices in main": f"<main><div><p>{OTHER}</div><article>{STORY}</article><div><p>{OTHER}</div></main>",
    "teasers": f'<div class="sidebar"><article><p>{OTHER}</article></div><article>{STORY}</article>',
    "sections": f"<section><h1>Title</h1><p>{FIRST}</section><section><p>{SECOND}</section>",
    "named parts": f'<div class="post-lead"><h1>Title</h1><p>{FIRST}</div><div class="post-body"><p>{SECOND}</div>',
    "parts of an article": f"<article><div><h1>Title</h1><p>{FIRST}</div><div><p>{SECOND}</div></article>",
    "headline apart": f"<div><h1>Title</h1></div><div><p>{FIRST}</div><div><p>{SECOND}</div>",
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def weights(request, spark, small_corpus):
    if request.param == "prior":
        return list(PRIOR_WEIGHTS.values())
    return train_block_classifier(read_pages(spark, small_corpus))


nodes = st.integers(0, 6)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(nodes, nodes, st.integers(0, 6)).filter(
            lambda edge: edge[0] != edge[1]
        ),
        max_size=14,
    ),
)
def test_min_cut_cost_matches_brute_force(unary_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(unary_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        )

    assert compute_cost(solve_min_cut(unary_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<P>a <B>b</b>c<br>d<p>e&amp;f &lt;g&gt;&nbsp;\n h&#33;",
            ["a bc d", "e&f <g> h!"],
        ),
        ('<script>if (a<b) x="</p>"</script>a<!-- <p>b --><style>p{}</style>c', ["ac"]),
        (
            '<p title="a > b">1 < 2</p></div>rest<p>cut <a href="',
            ["1 < 2", "rest", "cut"],
        ),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<button><div>d</div></button>",
            ["c"],
        ),
        (
            "<svg><path/><text>a</text></svg><table><tr><td>b<td>c<tr><td>d</table>",
            ["b", "c", "d"],
        ),
        ("<title>a</title><b><p>b</b>c</p><script>never closed <p>d", ["bc"]),
    ],
)
def test_parses_visible_blocks_from_malformed_html(page, expected):
    assert [block.text for block in parse_page(page).blocks] == expected


def test_removes_prose_like_boilerplate_identified_by_markup(weights):
    page = f"""<body class="has-sidebar"><form><header><h1>Site</h1><p>{OTHER}</p></header><nav><ul>{LINKS}</ul></nav>
        <div id="cookie-notice"><p>{OTHER}</p></div><div class="with-sidebar"><main><article class="post tag-social">
        <header><h1>Title</h1><p class="byline">By someone</p></header><p>{FIRST}<div class="ad"><p>{OTHER}</div>
        <h2>Part</h2><p>No.<ul><li>one<li>two</ul><p>{SECOND} <a href="/x">source</a><ul>{LINKS}</ul>
        <section class="comments"><article><p>{OTHER}</article></section></article>
        <article class="comment"><p>{OTHER}</article></main><aside><p>{OTHER}</aside></div>
        <form><p>{OTHER}<input></form><footer><p>{OTHER}</footer></form>"""
    assert select_content_blocks(page, weights) == [
        "Title",
        FIRST,
        "Part",
        "No.",
        "one",
        "two",
        f"{SECOND} source",
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(weights, layout):
    assert select_content_blocks(LAYOUTS[layout], weights) == ["Title", FIRST, SECOND]


def test_keeps_article_section_titled_comments(weights):
    sections = f"<section><h2>Names</h2><p>{FIRST}</section><section><h2>Comments</h2><p>{SECOND}</section>"
    assert select_content_blocks(f"<article>{sections}</article>", weights) == [
        "Names",
        FIRST,
        "Comments",
        SECOND,
    ]


def test_boilerplate_only_page_has_no_content_blocks(weights):
    assert (
        select_content_blocks(
            f"<header><h1>Site</h1><p>{OTHER}</header><ul>{LINKS}</ul><footer>{OTHER}",
            weights,
        )
        == []
    )


tags = st.sampled_from(
    "div p h1 h3 li td a b form main article section site-footer svg".split()
)
names = st.sampled_from(
    ["", " class=ad", " class=nav-open", " id=post", " hidden", "/"]
)
fragments = (
    st.builds("<{}{}>".format, tags, names)
    | tags.map("</{}>".format)
    | st.sampled_from([FIRST, "Comments"])
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(fragments, max_size=40).map("".join))
def test_selected_blocks_are_subsequence_of_parsed_blocks(page):
    blocks = (block.text for block in parse_page(page).blocks)
    assert all(
        text in blocks
        for text in select_content_blocks(page, list(PRIOR_WEIGHTS.values()))
    )


def test_short_block_without_markup_hints_is_classified_by_neighbours(weights):
    page = f"""<div><ul>{LINKS}<li>In short{LINKS}</ul></div>
        <div><h1>Title</h1><div>{FIRST}</div><div>In short</div><div>{SECOND}</div></div>
        <div><div>© 2025 Example. All rights reserved.</div></div>"""
    assert select_content_blocks(page, weights) == ["Title", FIRST, "In short", SECOND]
    assert select_content_blocks("<div>In short</div>", weights) == []


def test_long_deeply_nested_page_is_not_truncated(weights):
    lines = [f"Line {n}" if n % 3 else FIRST for n in range(30_000)]
    assert (
        select_content_blocks(
            "<div>" * 20_000 + "<article>" + "".join(f"<p><b>{line}" for line in lines),
            weights,
        )
        == lines
    )


def test_extracts_article_text_from_each_page(spark, corpus_dir):
    def extract_expected_text(page):
        article_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        blocks = [
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in re.split("</?(?:p|h1)>", article_html)
        ]
        return "\n".join(" ".join(words) for words in blocks if words)

    expected = [
        (page_id, url, extract_expected_text(page))
        for page_id, url, page in read_rows(corpus_dir, "pages")
    ]
    texts_df = extract_page_texts(spark, corpus_dir)
    assert texts_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert to_multiset(texts_df) == to_multiset(
        (*row, len(row[-1])) for row in expected
    )


def test_extract_articles_overwrites_text_and_preserves_other_columns(spark):
    pages_df = with_conflicting_columns(
        to_dataframe(spark, [(1, None, f"<p>{FIRST}")], "pages")
    ).selectExpr("*", "0 AS text")
    articles_df = extract_articles(pages_df)
    assert articles_df.columns == pages_df.columns and articles_df.first().text == FIRST
