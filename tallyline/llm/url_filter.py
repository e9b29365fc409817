"""URL filtering that propagates blocks to every alias of a blocked page.

Two URLs are aliases if they are connected by redirects or canonical links, directly or transitively, or if they
normalize to the same address.
"""

import html
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.execution import materialize
from tallyline.llm.columns import (
    MAX_BROADCAST_ENTRIES,
    LookupTable,
    map_slices,
    cache_per_worker,
    to_valid_utf8,
    with_struct_fields,
)
from tallyline.operators.components import find_connected_components

ALLOW, BLOCK = "allow", "block"

_ENTRY_BYTES = 32
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TRACKING_PARAMETER = r"^(?:utm_[a-z]+|fbclid|gclid)="

# Also match comments and scripts so that tags inside them are skipped.
_LINK_TAGS = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_IS_CANONICAL = r"""(?i)^<link(?=\s)[^>]*\srel\s*=\s*["']?\s*canonical\b"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_IS_REFRESH = r"""(?i)^<meta(?=\s)[^>]*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]*)"""


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    links: DataFrame,
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict`` and ``blocked_by`` columns for each ``url``.

    The longest matching rule wins, and allow rules win ties. A URL with no matching rule is blocked if any alias
    is blocked, whether or not that alias was crawled, and is allowed otherwise. An allow rule therefore overrides
    any inherited block. Allow rules do not propagate, since a page could then evade a block by linking to an
    allowed page. ``blocked_by`` is the rule that caused the block, or the first by name if several are inherited.

    ``links`` has one (``url``, ``target``) row per redirect or canonical link, from ``extract_declared_links``, a
    crawler's redirect log, or both. A URL that is null or lacks ``://`` has an empty host and path and no
    aliases, and is allowed. Links may contain duplicates and cycles.
    """
    get_index = cache_per_worker(pages.sparkSession, _UrlRuleIndex, _checked(rules))

    def apply_rules(df: DataFrame) -> DataFrame:
        df = df.withColumns({"host": url_host("url"), "path": _url_part("url", 2)})
        schema = "rule string, verdict string"
        return with_struct_fields(
            df,
            map_slices(
                lambda *arrays: get_index().judge(*arrays),
                schema,
                F.col("path"),
                F.col("host"),
            ),
        )

    links = materialize(links.select("url", "target"), "links")
    edges = (
        links.select(address("url"), address("target")).toDF("a", "b").filter("a != b")
    )
    alias_groups = materialize(
        find_connected_components(edges).toDF("address", "group"), "aliases"
    )

    urls = pages.select("url").union(links.select(F.explode(F.array("url", "target"))))
    direct_blocks = (
        apply_rules(urls)
        .filter(F.col("verdict") == BLOCK)
        .groupBy(address("url").alias("address"))
    )
    direct_blocks = materialize(
        direct_blocks.agg(F.min("rule").alias("rule")), "blocked"
    )
    blocked_groups = (
        direct_blocks.join(alias_groups, "address")
        .groupBy("group")
        .agg(F.min("rule").alias("rule"))
    )
    inherited_blocks = alias_groups.join(
        materialize(blocked_groups, "blocked-groups"), "group"
    ).drop("group")
    all_blocks = (
        direct_blocks.union(inherited_blocks)
        .groupBy("address")
        .agg(F.min("rule").alias("rule"))
    )

    entries_per_row = (
        1 + (F.octet_length("address") + F.octet_length("rule")) / _ENTRY_BYTES
    )
    pages, lookup_col = LookupTable(all_blocks, max_broadcast, entries_per_row).attach(
        apply_rules(pages), address("url")
    )
    blocked_by = F.when(F.col("verdict").isNull(), F.col(lookup_col)).when(
        F.col("verdict") == BLOCK, F.col("rule")
    )
    verdict = F.when(blocked_by.isNull(), ALLOW).otherwise(BLOCK)
    return pages.withColumns({"verdict": verdict, "blocked_by": blocked_by}).drop(
        lookup_col
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as rows of ``url`` and absolute ``target``.

    Null HTML produces no rows, and a target that cannot be resolved is null.
    """
    tag = F.col("tag")
    tags = pages.select(
        "url",
        F.explode(F.regexp_extract_all(to_valid_utf8("html"), F.lit(_LINK_TAGS))).alias(
            "tag"
        ),
    )
    reference = F.when(
        tag.rlike(_IS_CANONICAL), F.regexp_extract(tag, _CANONICAL_TARGET, 1)
    )
    reference = reference.when(
        tag.rlike(_IS_REFRESH), F.regexp_extract(tag, _REFRESH_TARGET, 1)
    )
    references = tags.select("url", reference.alias("reference")).filter(
        "reference != ''"
    )
    resolved = map_slices(
        _resolve_urls, "target string", F.col("reference"), to_valid_utf8("url")
    )
    return with_struct_fields(references, resolved).drop("reference")


def url_host(column: str) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters only."""
    return F.translate(_url_part(column, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def address(column: str) -> Column:
    """Normalize a URL so that variants that typically redirect to each other compare equal; null if it has no host.

    Strips the scheme, a ``www.`` or ``m.`` prefix, a default port, a trailing slash or index page, tracking
    parameters and the fragment.
    """
    host = F.regexp_replace(url_host(column), r"^(?:www|m)\.(?=.*\.)|:(?:80|443)$", "")
    path = F.regexp_replace(_url_part(column, 2), r"/(?:index\.(?:html?|php))?$", "")
    query_params = F.filter(
        F.split(_url_part(column, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    return F.concat(
        F.nullif(host, F.lit("")), path, F.lit("?"), F.array_join(query_params, "&")
    )


def _url_part(column: str, group_index: int) -> Column:
    return F.regexp_extract(to_valid_utf8(column), _HOST_PATH_QUERY, group_index)


def _checked(rules: Iterable[UrlRule]) -> list[tuple[str, str, str]]:
    normalized_rules = [(verdict, host.lower(), path) for verdict, host, path in rules]
    if any(
        verdict not in (ALLOW, BLOCK) or not host
        for verdict, host, _ in normalized_rules
    ):
        raise ValueError(f"a rule needs a host and must {ALLOW} or {BLOCK}")
    return normalized_rules


def _resolve_urls(references: pa.Array, urls: pa.Array) -> dict:
    def resolve_url(reference: str, base_url: str) -> str | None:
        try:
            return urljoin(
                base_url, html.unescape(reference) if ";" in reference else reference
            )
        except ValueError:
            return None

    return {"target": list(map(resolve_url, references.to_pylist(), urls.to_pylist()))}


class _UrlRuleIndex:
    """Indexes rules by host, so matching a URL takes one lookup per host label regardless of the number of rules."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._by_host: dict[str, list[tuple[str, str]]] = {}
        for verdict, host, path in rules:
            self._by_host.setdefault(host, []).append((path, verdict))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def judge(self, paths: pa.Array, hosts: pa.Array) -> dict:
        matches_per_url = map(self._fitting, hosts.to_pylist(), paths.to_pylist())
        _, verdicts, rules = zip(
            *(min(matches, default=(0, None, None)) for matches in matches_per_url),
            strict=True,
        )
        return {"rule": rules, "verdict": verdicts}

    def _fitting(self, host: str, path: str) -> Iterator[tuple[int, str, str]]:
        labels = host.split(".")
        for num_labels in range(1, min(len(labels), self._most_labels) + 1):
            domain = ".".join(labels[-num_labels:])
            for prefix, verdict in self._by_host.get(domain, ()):
                if path.startswith(prefix):
                    yield -len(domain + prefix), verdict, domain + prefix
