"""Main text extraction for web pages, using the slots with the most prose in each host's template."""

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import (
    MAX_BROADCAST_ENTRIES,
    LookupTable,
    map_slices,
    to_valid_utf8,
    with_struct_fields,
)
from tallyline.llm.html_pages import TEXT_LEVEL_TAGS, Element, Page, Token, read_page
from tallyline.llm.html_templates import infer_templates, host_key

# A slot counts as article content if its prose length is at least this fraction of the largest slot's.
_CONTENT_SLOT_RATIO = 0.5

# In a menu, non-link text (the separators between links) makes up less than this fraction of the text.
_MIN_PROSE_RATIO = 0.35


def extract_main_text(
    pages_df: DataFrame,
    templates_df: DataFrame | None = None,
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add ``text`` (the article extracted from ``html``) and ``templated`` (whether the host's template located it).

    The article is the smallest container enclosing the slots with the most prose across the host's pages. Boilerplate
    is removed: static template text, containers labeled by that text, and elements marked as navigation, ads, forms,
    comments or similar. Character references are decoded, whitespace within a block is collapsed to a single space,
    and blocks are joined with newlines.

    ``templates_df`` may be a saved result of ``infer_templates``; by default, templates are inferred from ``pages_df``.
    Extraction falls back to the page's own prose if its ``url`` is null, its host has too few pages, or its slots
    are empty. Null or empty HTML yields an empty string, and duplicate pages yield identical text.
    """
    if templates_df is None:
        templates_df = infer_templates(pages_df, max_broadcast=max_broadcast)
    slot_entry = F.struct(
        "token", F.when(F.col("repeats"), 0.0).otherwise(F.col("prose"))
    )
    host_slots_df = templates_df.groupBy("host").agg(
        F.map_from_entries(F.collect_list(slot_entry)).alias("slots")
    )
    pages_df, slots_col = LookupTable(
        host_slots_df, max_broadcast, F.size("slots")
    ).attach(pages_df, host_key())

    def extract_slice(documents: pa.Array, page_templates: pa.Array) -> dict:
        texts, templated = [], []
        for html, template in zip(
            documents.to_pylist(), page_templates.to_pylist(), strict=True
        ):
            page = read_page(html)
            text = _extract_by_template(page, dict(template or ()))
            templated.append(bool(text))
            texts.append(text or _extract_by_prose(page))
        return {"text": texts, "templated": templated}

    extracted = map_slices(
        extract_slice,
        "text string, templated boolean",
        to_valid_utf8("html"),
        F.col(slots_col),
    )
    return with_struct_fields(pages_df, extracted).drop(slots_col)


def _extract_by_template(page: Page, template: Mapping[int, float]) -> str:
    """Extract the article using ``template``, which maps each token key to the mean prose length of the next slot."""
    prose_lengths: Counter[Element] = Counter()
    for token in page.tokens:
        if template.get(token.key):
            prose_lengths[_find_container(token.inside)] += template[token.key]
    return _extract_article(page, prose_lengths, template)


def _extract_by_prose(page: Page) -> str:
    prose_lengths: Counter[Element] = Counter()
    for token, is_boilerplate in zip(page.tokens, page.furniture, strict=True):
        if token.text and not is_boilerplate:
            prose_lengths[_find_container(token.inside)] += token.prose
    return _extract_article(page, prose_lengths, {})


def _find_container(element: Element) -> Element:
    """Return the nearest ancestor, or the element itself, that is not a paragraph, list or plain text block."""
    while (
        element.tag in TEXT_LEVEL_TAGS
        or element.tag in ("div", "td")
        and not (element.named or element.has_children)
    ):
        element = element.parent
    return element


def _extract_article(
    page: Page, prose_lengths: Counter[Element], template: Mapping[int, float]
) -> str:
    if not prose_lengths:
        return ""
    min_length = _CONTENT_SLOT_RATIO * max(prose_lengths.values())
    content_nodes = [
        element for element, length in prose_lengths.items() if length >= min_length
    ]
    first = min(element.first for element in content_nodes)
    last = max(element.last for element in content_nodes)
    ancestors = [
        element
        for element in content_nodes[0].lineage()
        if element.first <= first and last <= element.last
    ]
    article_root = next(
        (element for element in ancestors if element.tag == "article"), ancestors[0]
    )

    # Treat containers with template text, such as "More stories", as boilerplate unless they hold the main content.
    template_nodes = {
        _find_container(token.inside)
        for token in page.tokens
        if token.text and token.key in template
    }
    boilerplate_nodes = template_nodes.difference(
        *(element.lineage() for element in content_nodes)
    )
    body = [
        token
        for token_idx, token in enumerate(
            page.tokens[article_root.first : article_root.last], article_root.first
        )
        if token.text and not page.furniture[token_idx] and token.key not in template
        if not boilerplate_nodes or boilerplate_nodes.isdisjoint(token.inside.lineage())
        if article_root.tag == "article" or not _is_menu_entry(token)
    ]
    # The title often precedes the article container. Inside a header, it can only be distinguished from the
    # site name when a template is available.
    titles = [
        token
        for token, is_boilerplate in zip(
            page.tokens[: article_root.first], page.furniture, strict=False
        )
        if token.text
        and token.inside.tag == "h1"
        and (token.key not in template if template else not is_boilerplate)
    ]
    if body and all(token.inside.tag != "h1" for token in body):
        body = titles[-1:] + body
    return "\n".join(token.text for token in body)


def _is_menu_entry(token: Token) -> bool:
    """Return whether the token is a block outside any paragraph or heading that is mostly link text."""
    return token.inside.tag in (
        "li",
        "div",
        "td",
        "",
    ) and token.prose < _MIN_PROSE_RATIO * len(token.text)
