"""An inverted index of character trigrams, and the Boolean queries by which it narrows a regular expression's search.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Building and querying the index use
built-in expressions only.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.execution import create_small_df
from tallyline.llm.columns import to_valid_utf8

# A query is a list of clauses that must all hold. A clause is a set of strings, and holds if a text has every
# trigram of one of them. The empty query holds for every text.
Query = list[frozenset[str]]

# A part of a pattern that can match more strings than this is treated as matching anything.
_MAX_STRINGS = 16

# Python's parser reads the patterns, which are Java's. It would misread these: nested classes and intersections
# of classes, and the escapes for vertical white space and octal numbers.
_INCOMPATIBLE_REGEX_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]")

_UNKNOWN = None
_MASK_BITS = 63


def build_trigram_query(pattern: str) -> Query:
    """What the lower case of every text that the pattern matches must contain; empty if nothing is known."""
    if _INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return []
    try:
        parsed = syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return []
    return _sequence_query(parsed)


def collect_query_trigrams(queries: Iterable[Query]) -> list[str]:
    return sorted(
        {
            gram
            for query in queries
            for clause in query
            for string in clause
            for gram in _trigrams(string)
        }
    )


def text_key() -> Column:
    """What postings point to. Copies share their postings, and a collision only makes one more candidate."""
    return F.xxhash64(to_valid_utf8())


def build_index(docs: DataFrame, trigrams: Sequence[str] | None = None) -> DataFrame:
    """The postings (``trigram``, ``text_key``) of the bytes of every lower-cased ``text``.

    An index of all trigrams serves any later rules but is about as large as the corpus. One of the given
    ``trigrams`` serves the rules that they were taken from.
    """
    texts = docs.select(
        text_key().alias("text_key"),
        F.lower(to_valid_utf8()).cast("binary").alias("bytes"),
    )
    # Bytes are cut in constant time, whereas finding a character would scan the text from its start.
    places = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    )
    trigram = F.substring("bytes", F.col("place"), 3).cast("string")
    postings = texts.withColumn("place", places).select(
        trigram.alias("trigram"), "text_key"
    )
    wanted = (
        F.octet_length("trigram") == 3
        if trigrams is None
        else F.col("trigram").isin(*trigrams)
    )
    return postings.filter(wanted).distinct()


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Each ``text_key`` that satisfies a non-empty query, with ``satisfied``: a flag for each of the queries.

    The postings of all queries' trigrams are intersected in one aggregation, as a bit per trigram.
    """
    trigrams = collect_query_trigrams(queries)
    bit = F.expr(f"shiftleft(1L, number % {_MASK_BITS})")
    words = range(len(trigrams) // _MASK_BITS + 1)
    masks = [
        F.bit_or(F.when(F.expr(f"number DIV {_MASK_BITS}") == word, bit).otherwise(0))
        for word in words
    ]
    texts = (
        index.join(_broadcast_trigram_ids(index, trigrams), "trigram")
        .groupBy("text_key")
        .agg(F.array(*masks).alias("masks"))
    )

    def has_all(string: str) -> Column:
        places = (
            divmod(trigrams.index(gram), _MASK_BITS) for gram in _trigrams(string)
        )
        return reduce(
            and_,
            (
                F.getbit(F.col("masks")[word], F.lit(place)) == 1
                for word, place in places
            ),
        )

    def holds(query: Query) -> Column:
        return reduce(
            and_,
            (reduce(or_, map(has_all, sorted(clause))) for clause in query),
            F.lit(bool(query)),
        )

    flags = F.array(*map(holds, queries)).cast("array<boolean>")
    return texts.select("text_key", flags.alias("satisfied")).filter(
        F.array_contains("satisfied", True)
    )


def _broadcast_trigram_ids(beside: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    rows = [
        {"trigram": trigram, "number": number}
        for number, trigram in enumerate(trigrams)
    ]
    return F.broadcast(
        create_small_df(
            beside.sparkSession, rows, StructType.fromDDL("trigram string, number int")
        )
    )


def _trigrams(string: str) -> list[str]:
    return [string[start : start + 3] for start in range(len(string) - 2)]


def _sequence_query(parts: Iterable[tuple]) -> Query:
    """The query of a sequence: neighbouring parts with few possible strings are multiplied out into one clause."""
    query, run = [], {""}
    for part in parts:
        strings = _enumerate_strings(*part)
        if longer := _concat_string_sets(run, strings):
            run = longer
            continue
        query += _clause_query(run) + ([] if strings else _subpattern_query(*part))
        run = strings or {""}
    return query + _clause_query(run)


def _subpattern_query(operator, argument) -> Query:
    if (
        operator is syntax.SUBPATTERN
        or operator in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
        and argument[0] > 0
    ):
        return _sequence_query(argument[-1])
    if operator is syntax.BRANCH and all(
        queries := list(map(_sequence_query, argument[1]))
    ):
        return [
            frozenset().union(
                *(
                    max(query, key=lambda clause: min(map(len, clause)))
                    for query in queries
                )
            )
        ]
    return []


def _clause_query(strings: set[str]) -> Query:
    return [frozenset(strings)] if all(len(string) >= 3 for string in strings) else []


def _enumerate_strings(operator, argument) -> set[str] | None:
    """The lower cases of all strings that a part of a pattern can match, if they are few and ASCII."""
    match operator:
        case syntax.LITERAL:
            return {chr(argument).lower()} if argument < 128 else _UNKNOWN
        case syntax.RANGE if argument[1] - argument[0] < _MAX_STRINGS:
            return _union_string_sets(
                _enumerate_strings(syntax.LITERAL, code)
                for code in range(argument[0], argument[1] + 1)
            )
        case syntax.IN:
            return _union_string_sets(
                _enumerate_strings(*member) for member in argument
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _enumerate_sequence_strings(argument[-1])
        case syntax.BRANCH:
            return _union_string_sets(map(_enumerate_sequence_strings, argument[1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if argument[1] < _MAX_STRINGS:
            return _union_string_sets(
                _enumerate_sequence_strings(list(argument[2]) * times)
                for times in range(argument[0], argument[1] + 1)
            )
    return _UNKNOWN


def _enumerate_sequence_strings(parts: Iterable[tuple]) -> set[str] | None:
    return reduce(
        _concat_string_sets, (_enumerate_strings(*part) for part in parts), {""}
    )


def _concat_string_sets(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    return (
        _union_string_sets({head + tail for tail in tails} for head in heads)
        if heads and tails
        else _UNKNOWN
    )


def _union_string_sets(choices: Iterable[set[str] | None]) -> set[str] | None:
    choices = list(choices)
    strings = set().union(*choices) if all(choices) else _UNKNOWN
    return strings if strings and len(strings) <= _MAX_STRINGS else _UNKNOWN
