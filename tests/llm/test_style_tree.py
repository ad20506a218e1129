"""Tests for main text extraction on synthetic sites with known article text."""

import html
import math
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.branches import extract_main_blocks
from skyledger.llm.html_tree import parse_page
from skyledger.llm.page import Page
from skyledger.llm.queries import main_texts
from skyledger.llm.style_tree import (
    extract_main_text,
    get_layout_nodes,
    parse_pages,
    build_site_style_trees,
)
from tests.llm.corpus import frame, generate_text
from tests.support import sorted_rows

STORY = "<h1>Title</h1><p>The first paragraph of the story.</p><p>And the second.</p>"
STORY_BLOCKS = ["Title", "The first paragraph of the story.", "And the second."]
LINKS = "<a href=/a>Home</a> <a href=/b>News</a> <a href=/c>About</a>"


def extract_article_text(page: str) -> str:
    blocks = re.split(
        r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def extract_text_blocks(page: str) -> list[str]:
    """Extract a page's main text blocks using only its markup, without site-level statistics."""
    tree = parse_page(page)
    return extract_main_blocks(
        Page(
            tree.parents, tree.roles, tree.parents, tree.texts, tree.owners, tree.linked
        ),
        {},
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p> a \n <b>b</b>c&nbsp;&amp;amp; &lt;p&gt; &#x41;</p>",
            ["a bc &amp; <p> A"],
        ),
        ("<p><b>one<br><p>two<li>three<li>four", ["one", "two", "three", "four"]),
        (
            '<script>a="</p><p>x"</script><!-- <p>x --><P title="a>b">1 < 2 <style>p{}</STYLE >ok',
            ["1 < 2 ok"],
        ),
        (
            "<title>x</title><p hidden>x</p><p>a<span class=ad>x</span><button>x</button><svg/>b",
            ["ab"],
        ),
        ("<table><tr><td>aa<td>bb<tr><td>cc<td>dd</table>", ["aa", "bb", "cc", "dd"]),
        ("<pre><span class=comment># kept</span></pre>", ["# kept"]),
        ("<nav>x</nav><footer>x</footer>", []),
        ("a</div>b <!-- never closed", ["ab"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=range(9),
)
def test_parses_markup_like_a_browser(page, expected):
    assert extract_text_blocks(page) == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article>{STORY}<div class=share-bar>x</div></article><aside>x</aside>",
        f"<div id=cookieNotice>x</div><main>{STORY}<section id=comments><p>{'chatter ' * 99}</section></main>",
        f"<form><div>{LINKS}</div><div class='page has-sidebar'><div>{STORY}</div><div>Buy now</div></div></form>",
        f"<nav>{LINKS}<article>{STORY}</article><footer>x</footer>",
        f"<article><h2>Teaser</h2>Read on</article><article>{STORY}</article>",
        f"<article>{STORY}<section><h2>Your views</h2><article>{'chatter ' * 99}</article></section></article>",
        f"<div>{STORY}<ul>{'<li><a href=/x>Another story</a>' * 5}</ul></div>",
        f"<article><header>{STORY.replace('</h1>', '</h1></header>')}<footer>x</footer></article>",
        f"<div><div class=a>{STORY}</div><div class=b>{'<div><b>Sam</b><p>What a fine story.</div>' * 30}</div></div>",
        f"{STORY.replace('</h1>', '</h1><article>')}</article><div>Buy now</div>",
        f"<div><section>{STORY.replace('story.</p>', 'story.</p></section><section>')}</section></div>",
        f"<table><tr><td>{LINKS}<td>{STORY}<td><p>The weather today</table>",
        f"<my-app class=menu-open><div>{LINKS}</div>{STORY}</my-app>",
        f"<div><div class=entry-header>{STORY.replace('<h1>Title</h1>', '<h1 id=search>Title</h1></div>')}</div>",
    ],
    ids=range(14),
)
def test_single_page_host_falls_back_to_markup_heuristics(page):
    assert extract_text_blocks(page) == STORY_BLOCKS


@pytest.mark.parametrize(
    "layout, sizes",
    [
        (
            "<div><div><h1>{}</h1><p>{}</div><div><p>{}</div><div><p>{}</div></div>",
            (1, 300, 350, 350),
        ),
        ("<div><div><p>{}</div><div><p>{}</div></div>", (650, 350)),
        (
            "<div><h2>{}</h2></div><div><p>{}</div><div><p>{}</div><div><p>{}</div>",
            (9, 20, 5000, 8),
        ),
        (
            "<div><div><h1>{}</h1><p>{}</div></div><div class=ad>x</div><div><div><p>{}</div></div>",
            (1, 650, 350),
        ),
        (
            "<div><h1>{}</h1><p>{}</div><div>{}</div><div>{}</div><div>Buy now</div>",
            (1, 650, 20, 350),
        ),
        ("<div><h1>{}</h1>{}</div><div>{}</div>", (1, 650, 30)),
        (
            "<div><h1>{}</h1><p>{}</div><div>" + "<div><p>{}</div>" * 9,
            (1, 650, *[40] * 9),
        ),
        (
            "<div><h1>{}</h1><p>{}</div><div><table><tr><td>{}<td>{}</table></div>",
            (1, 650, 4, 4),
        ),
        # The reader comments are synthetic test data.
        (
            "<div><h1>{}</h1><p>{}</div><div><p>{}</div>"
            + "<div><b>Name</b><p>A remark.</div>" * 30,
            (1, 650, 350),
        ),
        (
            "<article><h1>{}</h1><p>{}</article><article><p>{}</article><article><h2>x</h2>"
            + "x" * 300,
            (1, 300, 350),
        ),
        (
            "<main><div><h1>{}</h1><p>{}</div><div><p>{}</div></main><div><p>"
            + "x" * 300,
            (1, 650, 350),
        ),
        (
            "<table><tr><td><h1>{}</h1><p>{}<td><p>{}<tr><td><p>{}</table>",
            (1, 650, 350, 8),
        ),
    ],
    ids=range(12),
)
def test_extracts_full_article_spanning_multiple_containers(layout, sizes):
    blocks = [letter * size for letter, size in zip("abcdefghijk", sizes)]
    assert extract_text_blocks(layout.format(*blocks)) == blocks


def test_keeps_sibling_branches_unless_repeated_across_site(spark):
    articles = [
        [
            generate_text(f"{i} {block_index}", num_words)
            for block_index, num_words in enumerate((4, 50, 60, 60))
        ]
        for i in range(9)
    ]
    boilerplate = f"<div><p>{generate_text('legal', 60)}</div>"
    layout = (
        "<div><div><h1>{}</h1><p>{}</div><div><p>{}</div>"
        + boilerplate
        + "<div><p>{}</div>"
        + boilerplate
    )
    pages_df = frame(
        spark,
        "pages",
        [(1, "http://a.example", layout.format(*article)) for article in articles],
    )
    assert sorted_rows(extract_main_text(pages_df), "text") == sorted(
        ("\n".join(article),) for article in articles
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>",
        "</p>",
        "<li><ul>",
        "<div><h1>kept</h1>",
        "<a href='",
        "<",
        "<!--",
    ],
)
def test_pathological_nesting_takes_linear_time(unit):
    assert extract_text_blocks("<p>kept</p>" + unit * 30_000)[0] == "kept"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> </a> <li> <td> <nav> <article> <h1> <br> x &".split()
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(tokens):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_text_blocks(" ".join(tokens))
    )


def test_removes_site_boilerplate_without_semantic_markup(spark):
    boilerplate = generate_text("legal", 300)

    def make_page(page_id: int) -> tuple[str, str]:
        blocks = [
            generate_text(page_id, 4),
            "Method",
            generate_text(-page_id, 60),
            "A line that many stories share.",
        ][: 3 + page_id % 2]
        article = "".join(
            f"<{tag}>{text}</{tag}>"
            for tag, text in zip(("h1", "h2", "p", "p"), blocks)
        )
        return (
            f"<div><div>Welcome</div>{article}<div><p>{boilerplate}</p></div></div><div>{boilerplate}</div>",
            "\n".join(blocks),
        )

    site_pages = [
        (
            page_id,
            f"http://{'ab'[page_id % 3 > 0]}.example/{page_id}",
            *make_page(page_id),
        )
        for page_id in range(1, 31)
    ]
    standalone_pages = [
        (40, "http://c.example/", make_page(2)[0]),
        (41, None, make_page(2)[0]),
    ]
    actual = sorted_rows(
        extract_main_text(
            frame(spark, "pages", [row[:3] for row in site_pages] + standalone_pages)
        ),
        "page_id",
        "text",
    )
    assert actual[:30] == [(page_id, text) for page_id, _, _, text in site_pages]
    assert all(boilerplate in text for _, text in actual[30:])


def test_keeps_page_specific_headline_and_table_header_row(spark):
    articles = [
        (generate_text(i, 4), generate_text(-i, 40), "Year", str(i))
        for i in range(1, 6)
    ]
    layout = "<header><h1>The site</h1></header><div><header><h1>{}</h1></header><p>{}<table><tr><th>{}<tr><td>{}"
    pages_df = frame(
        spark,
        "pages",
        [(1, "http://a.example", layout.format(*article)) for article in articles],
    )
    assert sorted_rows(extract_main_text(pages_df), "text") == sorted(
        ("\n".join(article),) for article in articles
    )


def test_preserves_duplicate_page_text_and_edge_case_rows(spark, as_if_large):
    rows = [(1, "http://a.example/", f"<article>{STORY}</article>")] * 20 + [
        (None, None, None),
        (2, "x", "😀"),
    ]
    text = "\n".join(STORY_BLOCKS)
    expected = [
        (None, None, "", 0),
        *[(1, "http://a.example/", text, len(text))] * 20,
        (2, "x", "😀", 1),
    ]
    assert sorted_rows(extract_main_text(frame(spark, "pages", rows))) == expected


@pytest.mark.parametrize(
    "copies, differ_in",
    [(100, "nothing"), (270, "advert"), (270, "markup"), (100, "headline")],
)
def test_keeps_article_bodies_when_site_duplicates_a_long_article(
    spark, copies, differ_in
):
    def make_page(page_id: int) -> tuple[str, str]:
        seed, num_words = ("copied", 1000) if page_id < copies else (page_id, 50)
        headline = generate_text(
            f"on {page_id if differ_in == 'headline' else seed}", 4
        )
        body = generate_text(seed, num_words)
        advert = f"<div class=ad>Offer {page_id}</div>" if differ_in == "advert" else ""
        class_name = "x" * page_id if differ_in == "markup" else "title"
        return (
            f"{advert}<article><h1 class='{class_name}'>{headline}</h1><div class=body><p>{body}",
            f"{headline}\n{body}",
        )

    site_pages = [
        (page_id, f"http://a.example/{page_id}", *make_page(page_id))
        for page_id in range(300)
    ]
    result_df = extract_main_text(
        frame(spark, "pages", [row[:3] for row in site_pages])
    )
    assert sorted_rows(result_df, "page_id", "text") == [
        (page_id, text) for page_id, _, _, text in site_pages
    ]


def test_keeps_article_bodies_when_most_pages_are_stubs(spark):
    articles = [
        (generate_text(f"on {i}", 4), generate_text(i, 200) if i < 5 else "More soon.")
        for i in range(30)
    ]
    layout = "<article><h1>{}</h1><div class=body><p>{}"
    pages_df = frame(
        spark,
        "pages",
        [(1, "http://a.example", layout.format(*article)) for article in articles],
    )
    assert sorted_rows(extract_main_text(pages_df), "text") == sorted(
        ("\n".join(article),) for article in articles
    )


def test_skewed_layout_node_join_is_split_across_tasks(
    spark, as_if_large, unmerged_partitions
):
    class_names = ["".join(letters) for letters in product("ghijklmn", repeat=2)]
    pages_df = frame(
        spark,
        "pages",
        [
            (1, "http://a.example", f"<div class={name}>text</div>")
            for name in class_names
        ],
    )
    nodes = sorted_rows(
        get_layout_nodes(parse_pages(pages_df)).selectExpr(
            "pages", "spark_partition_id() AS task"
        )
    )
    assert [page_count for page_count, _ in nodes] == [64] * 64 and max(
        Counter(nodes).values()
    ) < 32


def test_node_importance_matches_hand_computed_entropy(spark):
    bodies = [
        "<p>same</p>",
        "<p>same</p>",
        "<p>same</p><h2>a</h2>",
        "<h2>b</h2><p>same</p>",
    ]
    nodes_df = build_site_style_trees(
        parse_pages(
            frame(spark, "pages", [(1, "http://a.example", body) for body in bodies])
        )
    )
    heading = (2, 1, 0, 1)
    paragraph = (4, 1, 0, 1 - math.log(4, 5))
    root = (4, 3, 0.75, 1)
    actual = sorted_rows(nodes_df, "pages", "styles", "presentation", "content")
    assert actual == [
        pytest.approx(node, abs=1e-6) for node in (heading, paragraph, root)
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages = sorted_rows(pq.read_table(f"{sample_dir}/pages.parquet"))
    assert sorted_rows(main_texts(spark, sample_dir)) == [
        (*row[:2], text := extract_article_text(row[2]), len(text)) for row in pages
    ]


def test_extracts_sample_articles_without_semantic_markup(spark, sample_dir):
    def strip_semantic_markup(page: str) -> str:
        return re.sub(r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page)

    pages = sorted_rows(pq.read_table(f"{sample_dir}/pages.parquet"))
    result_df = extract_main_text(
        frame(
            spark,
            "pages",
            [(id_, url, strip_semantic_markup(page)) for id_, url, page in pages],
        )
    )
    assert sorted_rows(result_df, "page_id", "text") == [
        (id_, extract_article_text(page)) for id_, _, page in pages
    ]


def test_returns_one_row_per_page(spark, corpus_dir):
    assert (
        main_texts(spark, corpus_dir).toArrow().num_rows
        == pq.read_table(f"{corpus_dir}/pages.parquet").num_rows
    )
