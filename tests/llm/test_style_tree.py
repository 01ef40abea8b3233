import html
import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetrawl.llm import frames
from pagetrawl.llm.outline import extract_text_blocks
from pagetrawl.llm.queries import main_texts
from pagetrawl.llm.style_tree import extract_main_text, site_style_trees
from pagetrawl.sources.tables import create_local_table
from tests.llm.corpus import (
    sort_rows,
    random_text,
    get_sample_dir,
    read_sample_rows,
    add_conflicting_columns,
)

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain 1 < 2 &amp;amp; &#x1F600;&nbsp; text": "plain 1 < 2 &amp; 😀 text",
    "<p>a <b>b</b>c\n d<br>e<P title='x>y'>f</div></p>g": "a bc d\ne\nf\ng",
    "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x -->a<!-- b": "a",
    "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f": "a",
    "<p>a<button>b</button><span hidden><span>c</span>d</span>e<p style='display:none'>f": "ae",
    "<div id=cookieNotice>n</div><div class='has-sidebar'>a<div class=comments>c</div></div>": "a",
    "<ul><li><a href=/>Home</a><li><a href=/b>About</a></ul><p>some <a href=/>text</a> here": (
        "some text here"
    ),
    "<div>b</div><article><header><h1>T</h1></header><ul><li>a<li class=ad>x<li>b</ul>": "T\na\nb",
    "<form><main><table><tr><td>a<td>b<tr><td>c</table></main></form>": "a\nb\nc",
    "<nav>never closed<article><h1>T</h1>a<article>comment</article>b</article>": "T\na\nb",
    "<form><div class=sidebar-left><div><h1>T</h1><p>text</div><aside>s</aside>": "T\ntext",
    "<nav>only a menu</nav>": "",
    "<div>" * 20_000 + "deep": "deep",
    "<p>word " * 50_000: "\n".join(["word"] * 50_000),
}


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        create_local_table(spark, rows, "page_id bigint, url string, html string")
    )


def extract_text_by_page(spark, rows):
    return {
        row.page_id: row.text
        for row in extract_main_text(create_pages_df(spark, rows)).collect()
    }


def make_non_semantic_page(page_no, article_text):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    banner = f"<div>{random_text(1, 8)}</div>" * (page_no % 2)
    paragraphs = "".join(f"<p>{line}</p>" for line in article_text.split("\n"))
    return (
        f"<body>{banner}<div>{random_text(2, 30)}</div><div>{random_text(3 + page_no % 3, 12)}</div>"
        f"<div>{paragraphs}</div><div>Page {page_no} was made in {page_no % 7} seconds.</div>"
    )


def test_single_page_extraction_uses_markup_heuristics(spark):
    rows = [
        (n, (None, "no host")[n % 2], page) for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert extract_text_by_page(spark, rows) == dict(
        enumerate(SINGLE_PAGE_CASES.values())
    )
    assert extract_text_by_page(spark, []) == {}


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ <p <div <td <svg <!-- --> script = ' &# a /".split(" "))
    )
)
def test_parses_malformed_markup(fragments):
    assert all(
        text == text.strip() != ""
        for _, text in extract_text_blocks("".join(fragments), "site")
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_entropy_detects_boilerplate_per_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    articles = {
        n: f"{random_text(100 + n, 2 + n)}\nThanks for reading." for n in range(60)
    }
    rows = [
        (n, f"https://A.example:80/{n}", make_non_semantic_page(n, articles[n]))
        for n in articles
    ]
    # The first host's boilerplate text is main content on a different host.
    rows.append((60, "https://b.example/", f"<div>{random_text(2, 30)}</div>"))
    assert extract_text_by_page(spark, rows) == articles | {60: random_text(2, 30)}


def test_duplicate_and_near_duplicate_pages_retain_article_text(spark):
    common_text = "\n".join(random_text(n, 20) for n in range(10, 19))
    articles = [
        f"{common_text}\n{ending * 9}" for ending in ("One ending.", "Another.")
    ]
    page_article_pairs = [(1, 0), (1, 0), (None, 0), (2, 0), (3, 1)]
    rows = [
        (page_id, "http://a.example/", make_non_semantic_page(0, articles[n]))
        for page_id, n in page_article_pairs
    ]
    actual = (
        extract_main_text(create_pages_df(spark, rows))
        .select("page_id", "text")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (page_id, articles[n]) for page_id, n in page_article_pairs
    )


def test_style_tree_computes_presentation_and_content_entropy(spark):
    bodies = ["<p>alpha", "<p>beta", "<h2>gamma</h2>", "<h2>delta</h2>"]
    rows = [
        (n, "//a.example", f"<div>same</div><section>{body}")
        for n, body in enumerate(bodies)
    ]
    nodes_df = site_style_trees(create_pages_df(spark, rows)).sort("importance")
    template_node, article_node = nodes_df.select(
        "n_pages", "n_styles", "presentation", "content"
    ).collect()
    assert template_node == pytest.approx(
        (4, 1, 0, 0)
    ) and article_node == pytest.approx((4, 2, 0.5, 1))


def test_block_weight_uses_exact_page_count(spark):
    rows = [
        (n, "//a.example", f"<div>{random_text(n // 10, 30)}</div><nav>{n}")
        for n in range(200)
    ]
    article_node = (
        site_style_trees(create_pages_df(spark, rows))
        .filter("role = 'unmarked'")
        .first()
    )
    assert article_node.content == pytest.approx(1 - math.log(10) / math.log(200))


def test_branch_threshold_uses_actual_importance_of_main_branch(spark):
    # The articles score between 0.72 and 0.8, while their sibling captions score 0.9.
    page_texts = [
        (random_text(n // 10 if n < 80 else n, 60), random_text(1000 + n, 20))
        for n in range(200)
    ]
    template = "<div>{}</div><section>{}</section>"
    rows = [
        (n, "//a.example", template.format(*texts))
        for n, texts in enumerate(page_texts)
    ]
    assert extract_text_by_page(spark, rows) == dict(
        enumerate(map("\n".join, page_texts))
    )


def article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = [
        " ".join(html.unescape(part).split())
        for part in re.split("<[^>]+>", inner_html)
    ]
    return "\n".join(filter(None, blocks))


def test_entropy_alone_extracts_articles_for_large_sample_hosts(spark):
    def strip_semantic_markup(page):
        without_links = page.replace("<a href", "<a title")
        return re.sub(
            r"<(/?)(nav|article|footer|div)\b[^>]*>", r"<\1div>", without_links
        )

    rows = read_sample_rows("pages", "page_id", "url", "html", scale="sf0.1")
    pages_per_host = Counter(url.split("/")[2] for _, url, _ in rows)
    rows = [row for row in rows if pages_per_host[row[1].split("/")[2]] >= 70]
    actual = extract_text_by_page(
        spark,
        [(page_id, url, strip_semantic_markup(page)) for page_id, url, page in rows],
    )
    assert actual == {page_id: article(page) for page_id, _, page in rows} != {}


def test_sample_articles_match_reference(spark):
    rows = read_sample_rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, article(page), len(article(page))) for page_id, url, page in rows
    ]
    assert sorted(map(tuple, main_texts(spark, get_sample_dir()).collect())) == sorted(
        expected
    )
