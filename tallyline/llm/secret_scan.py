"""Finding and redacting credentials with built-in expressions only.

A trigram index tells which texts each rule could match, and the rule's regular expression is run on those alone.
A rule without mandatory trigrams is run on every text.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import (
    MAX_BROADCAST_ENTRIES,
    LookupTable,
    unique_column_name,
    to_valid_utf8,
)
from tallyline.llm.trigram_index import (
    build_index,
    collect_query_trigrams,
    search_index,
    text_key,
    build_trigram_query,
)

REDACTED = "[REDACTED]"

_MATCHES_SCHEMA = "array<struct<start: long, rule: int, end: long>>"


class SecretRule(NamedTuple):
    """A Java regular expression that cannot match the empty text. Its matches are leftmost and do not overlap.

    The secret is ``group``, which must end where the match ends; one shorter than ``min_chars`` is dropped.
    With ``whole_match`` its span starts where the match does, and so includes a name that the secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("bearer", r"(?i)\bbearer +([a-z0-9+/_.~=-]+)", 1, 24),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 4),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
    name: str = "secrets",
    in_bytes: bool = False,
) -> DataFrame:
    """Add column ``name``: a list of the ``kind``, ``start`` and ``end`` of the secrets in each ``text``.

    Spans count code points, or UTF-8 bytes if ``in_bytes``, from 0 with the end excluded. They are ordered by start
    and then as the rules are, and those of different rules may overlap. A null or empty text has an empty list, and
    ids and repeats do not matter.

    ``index`` may be a stored result of ``build_index`` for these texts that covers the rules' trigrams.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    if index is None:
        index = build_index(docs, collect_query_trigrams(queries))
    docs, satisfied = LookupTable(search_index(index, queries), max_broadcast).attach(
        docs, text_key()
    )

    text = unique_column_name(docs, "text")
    length = F.octet_length if in_bytes else F.length
    nothing = F.array().cast(_MATCHES_SCHEMA)
    found = [nothing]
    for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        candidate = (
            F.col(satisfied)[number] if query else F.col(text).rlike(rule.pattern)
        )
        found.append(
            F.when(
                candidate, _find_match_spans(F.col(text), rule, number, length)
            ).otherwise(nothing)
        )

    kinds = F.array(*(F.lit(rule.kind) for rule in rules)).cast("array<string>")
    secrets = F.transform(
        F.sort_array(F.concat(*found)),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return (
        docs.withColumn(text, to_valid_utf8())
        .withColumn(name, secrets)
        .drop(satisfied, text)
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mark: str = REDACTED
) -> DataFrame:
    """Replace each secret in ``text`` by ``mark``, once for secrets that overlap or touch. A null text stays null."""
    name = unique_column_name(docs, "secrets")
    spans = F.col(name)
    # With starts and ends each in order, text is uncovered exactly between an end and the next start.
    froms = F.concat(F.array(F.lit(0).cast("long")), F.sort_array(spans["end"]))
    untils = F.concat(
        spans["start"], F.array(F.octet_length(to_valid_utf8()).cast("long"))
    )
    gaps = F.zip_with(
        froms,
        untils,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    gaps = F.filter(
        gaps, lambda gap, at: (gap["length"] > 0) | at.isin(F.lit(0), F.size(spans))
    )

    def uncovered(encoded: Column) -> Column:
        return F.transform(
            gaps,
            lambda gap: F.substring(encoded, gap["start"] + 1, gap["length"]).cast(
                "string"
            ),
        )

    # Cutting by code points would scan a long text from its start for each of its secrets.
    redacted = F.array_join(_let(to_valid_utf8().cast("binary"), uncovered), mark)
    text = F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    return (
        find_secrets(docs, rules, name=name, in_bytes=True)
        .withColumn("text", text)
        .drop(name)
    )


def _find_match_spans(
    text: Column, rule: SecretRule, number: int, length: Callable[[Column], Column]
) -> Column:
    """The rule's spans. No built-in gives the places of all matches, so they are summed up from the parts' lengths."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    advances = F.zip_with(
        F.split(text, pattern), matches, lambda gap, match: length(gap) + length(match)
    )

    def span(end: Column, covered: Column) -> Column:
        return F.struct(
            (end - length(covered)).alias("start"),
            F.lit(number).alias("rule"),
            end.alias("end"),
        )

    secrets = F.regexp_extract_all(text, pattern, rule.group)
    spans = F.zip_with(
        _prefix_sums(advances), matches if rule.whole_match else secrets, span
    )
    long_enough = F.zip_with(
        spans,
        secrets,
        lambda found, secret: F.when(length(secret) >= rule.min_chars, found),
    )
    return F.array_compact(long_enough).cast(_MATCHES_SCHEMA)


def _prefix_sums(values: Column) -> Column:
    """By doubling, since appending sum after sum would copy the list each time."""

    def add_earlier(sums: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return F.transform(
            sums,
            lambda value, at: value + F.coalesce(F.get(sums, at - reach), F.lit(0)),
        )

    def scan(known: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(known)))), known, add_earlier
        )

    return _let(values, scan)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once, however often ``use`` refers to it."""
    return F.transform(F.array(value), lambda known: use(known))[0]
