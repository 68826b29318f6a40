"""Tests for HTML boilerplate removal. All pages and URLs, including the malformed markup, are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardveil.llm.html_outline import outline
from cardveil.llm.site_templates import extract_main_text
from tests.llm.support import LONG_TEXT, generate_prose, with_conflicting_columns
from tests.support import rows, table

HTML_FRAGMENTS = "<p> </p> <li> <a> </a> <svg> <tr> <td> <h1> <main> </main> <![ <!-- < & &# x <i/>".split()


def pages(spark, *values: tuple):
    return with_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", *values)
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t b&nbsp;&amp;lt; &#x1F600;&eacute; ", ["a b &lt; \U0001f600é"]),
        ("<p><b>c</b>d<p>e<br>f</p>g", ["cd", "e", "f", "g"]),
        (
            "<title>t</title><style>p{}</style><p>a<script>x='</p>'</script>b<!-- <p>c -->c</p>",
            ["abc"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f</footer>",
            ["a"],
        ),
        (
            "<div>x</div><article><header><h1>t</h1></header><p>a<p><a href=b>b</a></article>",
            ["t", "a", "b"],
        ),
        (
            "<main><p>a<span class='ad'>x</span>b<div id=cookieNotice>x</div><p hidden>x</p></main>x",
            ["ab"],
        ),
        (
            "<article>a<section class='post-comments'><article>x</article></section></article>",
            ["a"],
        ),
        (
            "<form><div class='sidebar-left'><article><h1>t</h1>a</article></div><p>x</p></form>",
            ["t", "a"],
        ),
        (
            "<body class=menu><div class='has-sidebar shadow'>a<pre><i class=comment>b</i></pre>",
            ["a", "b"],
        ),
        (
            "<ul><li><a href=x>x</a><li>a<ul><li>b</ul><li class=ad>x<li>c</ul>",
            ["a", "b", "c"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></b><![unknown[x]]>1 < 2",
            ["a", "b", "c", "1 < 2"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (f"<p title='&#{'1' * 5000};'>&#{'1' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
        (
            "<script src=x />x = 1</script><p>a<script src=y /><p>b<SCRIPT>x</Script >c",
            ["a", "bc"],
        ),
        (
            "<P title='a > b' CLASS = ad>x</P><p title=it's>a<!-->b<?php x ?>c<a href=",
            ["abc"],
        ),
        ("<p>a<style>p {} <p>x", ["a"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_outline_extracts_content_blocks_from_markup(html, blocks):
    assert [block for block in outline(html)["blocks"] if block] == blocks


@pytest.mark.parametrize(
    "left_open", ["<a ", "</a ", "<!--", "<![", "<?", "<a b='", "<script/>"]
)
def test_unclosed_markup_does_not_stall_parser(left_open):
    start_time = time.process_time()
    assert outline("<p>a" + left_open * 50_001)["blocks"] == ["a"]
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_markup_yields_valid_subtree_ranges(fragments):
    parsed = outline("".join(fragments))
    assert all(
        0 <= first <= last < len(parsed["blocks"])
        for _, first, last in parsed["subtrees"]
    )


def test_removes_per_host_boilerplate_without_markup_hints(spark, either_size):
    def make_page(page_id: int, host: str) -> tuple:
        shared = "<p>Shared.</p>" * (page_id % 2)
        body = f"<div id=m{page_id}><div>Home</div><div>Shop</div></div><p>{generate_prose(page_id)}</p>{shared}<p>Follow us.</p>"
        return (
            page_id,
            f"https://{host}/{page_id}",
            f"{body}<div>Offer {page_id % 2}</div>",
        )

    site_pages = [
        make_page(n, ["a.example", "user@A.example:80"][n % 2]) for n in range(30)
    ]
    duplicate_pages = [
        (n, f"http://c.example/?{n}", "<p>One article.</p>") for n in range(40, 50)
    ]
    full_text = f"Home\nShop\n{generate_prose(30)}\nFollow us.\nOffer 0"
    actual = extract_main_text(
        pages(spark, *site_pages, make_page(30, "b.example"), *duplicate_pages)
    )
    assert rows(actual, "page_id", "text", "template_blocks") == [
        *((n, generate_prose(n) + "\nShared." * (n % 2), 4) for n in range(30)),
        (30, full_text, 0),
        *((n, "One article.", 0) for n in range(40, 50)),
    ]


def test_article_blocks_repeated_on_half_the_pages_are_removed_except_paragraphs_and_headings(
    spark, either_size
):
    def make_page(page_id: int) -> tuple:
        container_tag = ["main", "article", "div role=main"][page_id // 20]
        shared = (
            "<h2>Background</h2><p>Shared.</p><div>Buy now</div><ul><li>Hats<li>Coats</ul>"
            * (page_id % 2)
        )
        return (
            page_id,
            f"https://{page_id // 20}.example/{page_id}",
            f"<{container_tag}><div>{generate_prose(page_id)}</div>{shared}",
        )

    assert rows(
        extract_main_text(pages(spark, *map(make_page, range(60)))),
        "page_id",
        "text",
        "template_blocks",
    ) == [
        (n, generate_prose(n) + "\nBackground\nShared." * (n % 2), 3 * (n % 2))
        for n in range(60)
    ]


def test_identical_items_in_menu_and_article_have_different_subtree_keys():
    menu_subtree, article_subtree = outline(
        "<nav><li>Hats</li></nav><article><li>Hats</li></article>"
    )["subtrees"]
    assert menu_subtree[0] != article_subtree[0]


def test_handles_edge_case_rows(spark):
    hostless_pages = [
        (n, [None, "no address"][n % 2], f"<div>Same</div>{n}") for n in range(10, 20)
    ]
    edge_case_pages = [
        (None, "//a", "\U0001f600"),
        (1, None, None),
        (2, "//a", ""),
        *[(3, "//a", f"<p>{LONG_TEXT}")] * 2,
    ]
    assert rows(
        extract_main_text(pages(spark, *edge_case_pages, *hostless_pages)).drop(
            "template_blocks"
        )
    ) == [
        (None, "//a", "\U0001f600", 1),
        (1, None, "", 0),
        (2, "//a", "", 0),
        *[(3, "//a", LONG_TEXT, len(LONG_TEXT))] * 2,
        *((n, url, f"Same\n{n}", 7) for n, url, _ in hostless_pages),
    ]


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(pages(spark)).isEmpty()
