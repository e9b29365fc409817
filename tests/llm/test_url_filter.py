import pytest

from tallyline.llm.queries import URL_RULES
from tallyline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_declared_links,
    filter_urls,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
LINKS_SCHEMA = "url string, target string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://Blog.EXAMPLE.org/es/5?x=/y#z",
            "blog.example.org",
            "/es/5",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("x://com/de/", "com", "/de/", "com/de/", BLOCK),
        ("http://É.com/fr/a\nb://c", "É.com", "/fr/a\nb://c", "com/fr/", ALLOW),
        (
            "http://a.com/de/" + "x" * 600_000,
            "a.com",
            "/de/" + "x" * 600_000,
            "com/de/",
            BLOCK,
        ),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(None, case[0]) for case in cases]),
        "host",
        "rule",
        "verdict",
    )
    result_df = filter_urls(pages_df, URL_RULES, extract_declared_links(pages_df))
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, max_broadcast):
    rules = [
        UrlRule(BLOCK, "bad.test"),
        UrlRule(ALLOW, "good.test"),
        UrlRule(BLOCK, "good.test"),
    ]
    chain = [(f"http://hop.test/{i}", f"http://hop.test/{i + 1}") for i in range(6)]
    links = [
        *chain,
        *chain,
        ("http://hop.test/6", "http://bad.test/never-crawled"),
        ("http://good.test/a", "http://hop.test/3"),
        ("http://loop.test/a", "http://loop.test/b"),
        ("http://loop.test/b", "http://loop.test/a"),
        (None, "http://bad.test/"),
        ("http://alone.test/", None),
    ]
    expected = [
        ("http://hop.test/0", BLOCK, "bad.test"),
        ("https://WWW.hop.test:443/2/?utm_source=feed#top", BLOCK, "bad.test"),
        ("http://hop.test/2?page=2", ALLOW, None),
        ("http://good.test/a", ALLOW, None),
        ("http://loop.test/a", ALLOW, None),
        ("http://alone.test/", ALLOW, None),
        (None, ALLOW, None),
    ]
    pages_df = table(spark, "url string", [row[:1] for row in expected])
    result_df = filter_urls(
        pages_df, rules, table(spark, LINKS_SCHEMA, links), max_broadcast
    )
    assert_rows(result_df.select("url", "verdict", "blocked_by"), expected)


def test_extracts_canonical_and_meta_refresh_links(spark):
    html_heads = [
        "<link href='../c?a=1&amp;copy=2' REL=canonical>",
        '<META content="0; URL=//other.test/x" http-equiv="Refresh">',
        '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>',
        '<link rel="stylesheet" href="/no"><meta http-equiv="refresh" content="5">',
        '<link rel="canonical" href="http://[broken">',
        None,
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (i, f"https://site.test/{i}/b/page", html)
            for i, html in enumerate(html_heads)
        ],
    )
    targets = [
        row.target for row in collect_sorted(extract_declared_links(pages_df), "url")
    ]
    assert targets == ["https://site.test/0/c?a=1&copy=2", "https://other.test/x", None]


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    pages_df = table(spark, PAGES_SCHEMA, [])
    assert filter_urls(pages_df, [], extract_declared_links(pages_df)).collect() == []
    with pytest.raises(ValueError, match="rule"):
        filter_urls(
            pages_df, [UrlRule("maybe", "a.test")], extract_declared_links(pages_df)
        )
