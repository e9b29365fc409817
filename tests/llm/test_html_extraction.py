"""Tests for HTML main-text extraction. All pages, including their ads and reader comments, are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm.html_extraction import extract_main_text
from tallyline.llm.html_pages import read_page
from tallyline.llm.html_templates import infer_templates, observe_classes
from tallyline.llm.queries import page_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, table_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Layouts mark their sections with semantic tags, CSS classes, or not at all. Unmarked sections require a template.
LAYOUTS = {
    "semantic": """<html><head><title>{title}</title></head><body><header><h1>Site</h1></header>
        <nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}<aside>{aside}</aside>
        <form>Subscribe {aside}</form></article><section id="comments"><article><p>{comment}</p></article></section>
        </main><footer>{aside}</footer>""",
    "classes": """<body class="has-sidebar"><div class="cookie-notice">{aside}</div><div class="page with-sidebar">
        <div class="post-17"><h1>{title}</h1><div class="entry">{body}<div class="adSlot">{aside}</div></div></div>
        <div class="sidebar"><p>{aside}</p></div></div><ol class="comment-list"><li>{comment}</ol>""",
    "bare": """<div>Welcome to our site</div><div>{menu}</div><div><h1>{title}</h1>{body}
        <h4>Tell your friends</h4></div><div><p>{aside}</p></div><div>All rights reserved</div>""",
    "obscure": """<div class="post-header"><h1>{title}</h1></div><main><div class="a">{body}<div class="b">
        <h3>What you think</h3><div class="c"><p>{comment}</p></div></div></div><div class="d">{aside}</div></main>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<center>Printed from our site</center>
        <td><p>{aside}</table>""",
}


def make_page(layout: str, page_number: int, article_seed: object) -> tuple[str, str]:
    """Return a synthetic page's HTML and its expected main text."""
    title = prose(4, ("title", article_seed))
    paragraphs = [prose(60, (article_seed, i)) for i in range(1 + len(title) % 4)]
    links = "".join(
        f"<li><a href='/{i}'>{prose(2, (page_number, i))}</a>"
        for i in range(3 + page_number % 2)
    )
    page_html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu=f"<ul>{links}</ul>",
        aside=prose(8, ("aside", page_number)),
        comment=prose(20 + 300 * (page_number == 3), ("comment", page_number)),
    )
    return page_html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_extracts_articles_using_per_host_templates(spark, max_broadcast):
    cases = [
        (layout, *make_page(layout, page_number, min(page_number, 8)))
        for layout in LAYOUTS
        for page_number in range(14)
    ]
    cases += cases[:1] * 30
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (i, f"http://{host}.test/{i}", source)
            for i, (host, source, _) in enumerate(cases)
        ],
    )
    rows = collect_sorted(
        extract_main_text(pages_df, max_broadcast=max_broadcast), "page_id"
    )
    assert [row.text for row in rows] == [text for *_, text in cases]
    assert all(row.templated for row in rows)


def test_inferred_template_nests_classes_and_applies_to_new_pages(spark):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(i, "http://bare.test/", make_page("bare", i, i)[0]) for i in range(10)],
    )
    template_df = infer_templates(pages_df).cache()
    tokens = {row.token: row for row in template_df.collect()}
    assert len({row["class"] for row in tokens.values() if row.parent is None}) == 1
    repeating_class_parents = {
        row["class"]: tokens[row.parent] for row in tokens.values() if row.repeats
    }
    assert len(repeating_class_parents) == 2 and not any(
        parent.repeats for parent in repeating_class_parents.values()
    )

    short_article_html = LAYOUTS["bare"].format(
        title="Short", body="<p>Very.</p>", menu="", aside=prose(100, "long aside")
    )
    new_page_df = table(
        spark, PAGES_SCHEMA, [(0, "http://bare.test/", short_article_html)]
    )
    assert extract_main_text(new_page_df, template_df).first().text == "Short\nVery."
    template_df.unpersist()


def test_out_of_order_or_improperly_nested_classes_are_invalid():
    def find_invalid_classes(tokens: list[int]) -> set[int]:
        observations = observe_classes(
            tokens, [0] * len(tokens), {token: token // 10 for token in tokens}
        )
        return {
            class_id for _, class_id, _, _, is_invalid, *_ in observations if is_invalid
        }

    assert find_invalid_classes([10, 20, 21, 20, 21, 11, 30, 31, 12]) == set()
    assert find_invalid_classes([10, 20, 11, 21, 12]) == {2}
    assert find_invalid_classes([10, 20, 21, 21, 20, 11]) == {2}


def test_extracts_text_without_template(spark):
    cases = [
        *(make_page(layout, 0, 0) for layout in ("semantic", "classes")),
        (
            "<p>a &amp;lt; <b>b</b>c&nbsp;\n d<br>e &#x1F600;<p> <P>1 < 2<img alt='>'>",
            "a &lt; bc d\ne 😀\n1 < 2",
        ),
        (
            "<script>'</p><p>no'</script><style>no</style><!-- <p>no --><p hidden>no<p>yes</div></p><!-- no",
            "yes",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (f"&#{'9' * 5000};", "\ufffd"),
        (
            "<ul><li><a href=/>Home</a></ul><p><a href=/x>Linked</a><p>prose</p><a href=/>Top</a>",
            "Linked\nprose",
        ),
        ("<nav>only a menu</nav>", ""),
        *((text, " ".join((text or "").split())) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        (None, url, source)
        for source, _ in cases
        for url in (None, f"http://{len(source or '')}.test")
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            table(spark, PAGES_SCHEMA, rows), "text", "host", "templated"
        )
    )
    assert_rows(extracted_df.select("html", "text"), cases * 2)
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


@given(
    st.lists(
        st.sampled_from([*'<>/pa ="&', "div", "li", "!--", "<p>", "</div>", "<td>"])
    )
)
def test_arbitrary_markup_yields_well_nested_tokens(fragments):
    tokens = read_page("".join(fragments)).tokens
    assert all(
        token.inside.first <= i <= token.inside.last for i, token in enumerate(tokens)
    )


def test_extracts_articles_from_sample_pages(spark, small):
    def extract_article(source: str) -> str:
        blocks = re.split(
            "<[^>]*>", source.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in table_rows(small, "pages")
    ]
    assert_rows(
        page_texts(spark, small).drop("templated"),
        [(*row, len(row[2])) for row in expected],
    )
