"""Tests for HTML main text extraction. All inline pages are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    build_site_style_trees,
)
from riskloom.llm.html_layout import Layout
from riskloom.llm.queries import page_texts
from tests.llm.support import make_pages_df, generate_words
from tests.support import collect_by_key

ARTICLE_TEXT = "The harbour reopened on Monday after the storm, and the first boats went out at dawn."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt;<P>two\n  <b>li</b>nes<br>on",
            "a & b! <p>\ntwo lines on",
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>no --><style>p{}</style><p title='>'>1 < 2</p><p",
            "1 < 2",
        ),
        (
            "<article><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table></article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<p hidden>no<p style='display: none'>no<p>yes<svg/> <button>no</button><span class=ad>no</span>",
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x</p><footer>f</footer>",
            "T\nx",
        ),
        (
            "<form><nav>n</nav><main><h1>T</h1><p>x</p><form>Sign up</form></main></form><div>rest</div>",
            "T\nx",
        ),
        (
            f"<article><h1>T</h1><p>x</p></article><div id=comments><article>{ARTICLE_TEXT}</article></div>",
            "T\nx",
        ),
        (
            f"<article><h2 id=cookies>C</h2><section>{ARTICLE_TEXT}</section><section>End</section>",
            f"C\n{ARTICLE_TEXT}\nEnd",
        ),
        (
            f"<div><a href=/>Home</a></div><div><h1>T</h1><div><p>{ARTICLE_TEXT}</div></div><div>Imprint</div>",
            f"T\n{ARTICLE_TEXT}",
        ),
        ("<nav><ul><li><a href=/>cut off in the men", ""),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_page_text_without_site_style_tree(page, text):
    assert extract_page_text(page, {}) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <b> </b> <div> </div> <article> <h1> <a> < > ' = x &".split()
        )
    )
)
def test_malformed_html_yields_non_empty_normalized_blocks(parts):
    text = extract_page_text(" ".join(parts), {})
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_entropy_alone_removes_boilerplate_inside_article(spark, at_any_size):
    rng = random.Random(3)
    articles = {page_id: " ".join(generate_words(rng, 30)) for page_id in range(200)}
    template = "<div class=q1><h1>No {}</h1><p>{}</p><div class=q2><p>We have served this town since 1901.</div></div>"
    hosts = {
        page_id: "http://Big.example:80" if page_id else "https://lone.example"
        for page_id in articles
    }
    pages_df = make_pages_df(
        spark,
        [
            (n, f"{hosts[n]}/{n}", template.format(n, article))
            for n, article in articles.items()
        ],
    )
    texts = dict(extract_main_text(pages_df).select("page_id", "text").collect())
    assert texts.pop(0).endswith("since 1901.")
    assert texts == {
        page_id: f"No {page_id}\n{articles[page_id]}" for page_id in range(1, 200)
    }


def test_removes_boilerplate_from_small_section_of_large_host(spark, at_any_size):
    rng = random.Random(6)
    articles = {page_id: " ".join(generate_words(rng, 30)) for page_id in range(2)}
    template = "<div class=q1><h1>No {}</h1><p>{}</p><div class=q2><p>We have served this town since 1901.</div></div>"
    section_pages = {n: template.format(n, article) for n, article in articles.items()}
    shop_texts = {n: f"Item {n}" for n in range(2, 1000)}
    pages = section_pages | {
        n: f"<div class=shop>{text}</div>" for n, text in shop_texts.items()
    }
    result_df = extract_main_text(
        make_pages_df(
            spark, [(n, f"http://big.example/{n}", page) for n, page in pages.items()]
        )
    )
    texts = dict(result_df.select("page_id", "text").collect())
    assert texts == shop_texts | {
        n: f"No {n}\n{article}" for n, article in articles.items()
    }


def test_importance_propagates_to_root_of_deep_tree(spark):
    pages = ["<div>" * 9 + f"own {n}" for n in range(2)]
    (site,) = build_site_style_trees(
        make_pages_df(spark, [(n, "//s.example", page) for n, page in enumerate(pages)])
    ).collect()
    composite = {node.branch: node.composite for node in site.tree}
    leaf_to_root = [
        composite[branch.name] for branch in reversed(Layout(pages[0]).branches)
    ]
    assert leaf_to_root == pytest.approx([0.9**height for height in range(1, 11)])


def test_content_importance_is_one_minus_entropy_across_pages(spark):
    pages = [
        f"<div id=a>same</div><div id=b>half {n % 2}</div><div id=c>own {n}</div>"
        for n in range(4)
    ]
    rows = [(page_id, "http://s.example", page) for page_id, page in enumerate(pages)]
    (site,) = build_site_style_trees(make_pages_df(spark, rows)).collect()
    nodes = {node.branch: node for node in site.tree}
    root, *children = Layout(pages[0]).branches
    assert [nodes[child.name].content for child in children] == pytest.approx(
        [0, 0.5, 1]
    )
    assert nodes[root.name].composite == pytest.approx(0.9 * 0.9 * 0.5)


def test_extracts_articles_from_stored_pages(spark, tables):
    actual = collect_by_key(page_texts(spark, tables), "page_id")
    for page in pq.read_table(f"{tables}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>?", "", part)).split()
            for part in re.split("</?(?:p|h1)>", article)
        )
        expected_text = "\n".join(" ".join(words) for words in blocks if words)
        assert actual.pop(page["page_id"])[1:] == (
            page["url"],
            expected_text,
            len(expected_text),
        )
    assert not actual


def test_handles_edge_case_rows(spark):
    duplicate = ("http://copies.example/", f"<div><p>{ARTICLE_TEXT}</div>")
    long_html = "<p>word</p>" * 50_000
    rows = [
        (1, None, "<p>a"),
        (2, "no url", None),
        (3, *duplicate),
        (3, *duplicate),
        (4, *duplicate),
        (None, *duplicate),
        (5, "", long_html),
    ]
    texts = {
        page_id: row.text
        for page_id, row in collect_by_key(
            extract_main_text(make_pages_df(spark, rows)), "page_id"
        ).items()
    }
    assert texts == {
        1: "a",
        2: "",
        3: ARTICLE_TEXT,
        4: ARTICLE_TEXT,
        5: "\n".join(["word"] * 50_000),
    }


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
