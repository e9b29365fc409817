"""Rule-based quality filtering: remove per-host boilerplate lines and flag which documents to keep."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.arrays import to_list_array
from tallyline.execution import materialize
from tallyline.llm.columns import (
    MAX_BROADCAST_ENTRIES,
    LookupTable,
    map_slices,
    to_valid_utf8,
    with_struct_fields,
)
from tallyline.llm.text_statistics import STATISTICS_SCHEMA, text_statistics
from tallyline.llm.texts import (
    Lines,
    Words,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_VERDICT_SCHEMA = f"{STATISTICS_SCHEMA}, base_failed boolean, kept boolean, n_removed_lines long, n_removed_words long, text string"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is boilerplate if it appears in more than ``line_share`` of its host's documents. This threshold is at
    least ``min_line_limit`` documents, so that small hosts keep their text, and at most ``max_line_limit``.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of
    them are in repeated n-grams. It is also rejected if boilerplate removal leaves fewer than ``min_words`` words
    or less than ``min_left_percent`` of the original word count.
    """

    line_share: float = 0.01
    min_line_limit: int = 5
    max_line_limit: int = 1000
    min_words: int = 10
    max_repeat_percent: int = 20
    min_left_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and evaluate the quality rules on each document.

    Adds the ``text_statistics`` counts for the original text, ``base_failed``, ``n_removed_lines``,
    ``n_removed_words`` and ``kept`` (passes the base rules and has enough text left). Line comparison ignores case,
    whitespace and digit values. Blank lines are never removed.

    Documents with the same host and text are counted once regardless of id, so exact duplicates do not cause each
    other's lines to be marked as boilerplate. Null hosts are treated as a single host. A null or empty text has no
    words, fails the base rules, and is returned as an empty string.

    Line counting shuffles only hashes. Boilerplate lines are broadcast if there are at most ``max_broadcast`` of
    them and joined to the documents otherwise. Both strategies give the same result.
    """
    boilerplate = materialize(
        find_boilerplate_lines(docs, rules, host_col).select("line"), "frequent-lines"
    )
    if boilerplate.count() <= max_broadcast:
        broadcast_keys = docs.sparkSession.sparkContext.broadcast(
            np.sort(boilerplate.toArrow()["line"].to_numpy())
        )
        return with_struct_fields(
            docs, _build_verdict_column(rules, host_col, lambda: broadcast_keys.value)
        )

    matched_lines = _line_occurrences(docs, host_col).join(boilerplate, "line")
    boilerplate_by_doc = matched_lines.groupBy("document").agg(
        F.collect_set("line").alias("lines")
    )
    docs, keys_col = LookupTable(boilerplate_by_doc, max_broadcast=0).attach(
        docs, _document_key(host_col)
    )
    return with_struct_fields(
        docs,
        _build_verdict_column(
            rules, host_col, lambda keys: np.sort(keys.flatten()), F.col(keys_col)
        ),
    ).drop(keys_col)


def find_boilerplate_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the ``host`` hash, ``line`` hash and document frequency (``documents``) of each boilerplate line."""
    counts = (
        _line_occurrences(docs, host_col)
        .groupBy("host", "line")
        .agg(F.count_distinct("document").alias("documents"))
    )
    counts = materialize(
        counts.filter(F.col("documents") > rules.min_line_limit), "line-counts"
    )
    threshold = F.least(
        F.col("documents") * rules.line_share, F.lit(rules.max_line_limit)
    )
    host_thresholds = counts.filter("line IS NULL").select(
        "host", threshold.alias("limit")
    )
    return (
        counts.filter("line IS NOT NULL")
        .join(host_thresholds, "host")
        .filter("documents > limit")
        .drop("limit")
    )


def _document_key(host_col: str) -> Column:
    return F.xxhash64(host_col, to_valid_utf8())


def _line_occurrences(docs: DataFrame, host_col: str) -> DataFrame:
    """Explode each document into its distinct non-blank lines, plus a null line used to count documents per host."""

    def extract_line_keys(texts: pa.Array, host_hashes: pa.Array) -> dict:
        lines, keys = _line_keys(texts, host_hashes)
        has_words = lines.word_counts > 0
        return {
            "lines": to_list_array(
                keys[has_words], segment_sums(has_words, lines.bounds)
            )
        }

    keyed_docs = docs.select(
        F.xxhash64(host_col), _document_key(host_col), to_valid_utf8()
    ).toDF("host", "document", "text")
    line_keys = map_slices(
        extract_line_keys, "lines array<long>", F.col("text"), F.col("host")
    )["lines"]
    return keyed_docs.select(
        "host",
        "document",
        F.explode(F.array_union(line_keys, F.array(F.lit(None)))).alias("line"),
    )


def _line_keys(texts: pa.Array, host_hashes: pa.Array) -> tuple[Lines, np.ndarray]:
    """Return the lines and a key for each, hashed from its host and normalized words."""
    words = Words(pc.utf8_lower(texts), _DIGITS_TO_ZERO)
    lines = Lines(words)
    positional_hashes = mix64(
        words.hashes + concat_ranges(0, lines.word_counts).view(np.uint64)
    )
    return (
        lines,
        segment_sums(positional_hashes, lines.word_bounds).view(np.int64)
        ^ host_hashes.to_numpy()[segment_ids(lines.bounds)],
    )


def _build_verdict_column(
    rules: QualityRules,
    host_col: str,
    get_boilerplate_keys: Callable[..., np.ndarray],
    *columns: Column,
) -> Column:
    """Build a struct column with each document's statistics, rule results and cleaned text.

    ``get_boilerplate_keys`` receives a batch of ``columns`` and must return sorted boilerplate line keys, including
    every one that occurs in that batch.
    """

    def evaluate_rules(
        texts: pa.Array, host_hashes: pa.Array, *extra_arrays: pa.Array
    ) -> dict:
        stats = text_statistics(texts, Words(texts))
        n_words = stats["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * stats["n_repeat_words"] > rules.max_repeat_percent * n_words
        )

        lines, keys = _line_keys(texts, host_hashes)
        boilerplate_keys = get_boilerplate_keys(*extra_arrays)
        is_boilerplate = (lines.word_counts > 0) & (
            np.searchsorted(boilerplate_keys, keys)
            < np.searchsorted(boilerplate_keys, keys, "right")
        )
        n_remaining_words = n_words - segment_sums(
            lines.word_counts * is_boilerplate, lines.bounds
        )
        is_too_short = (n_remaining_words < rules.min_words) | (
            100 * n_remaining_words < rules.min_left_percent * n_words
        )

        n_removed_lines = segment_sums(is_boilerplate, lines.bounds)
        cleaned = texts.to_pylist()
        for i in np.flatnonzero(n_removed_lines):
            keep_mask = ~is_boilerplate[lines.bounds[i] : lines.bounds[i + 1]]
            cleaned[i] = "\n".join(compress(cleaned[i].split("\n"), keep_mask))
        return stats | {
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_too_short,
            "n_removed_lines": n_removed_lines,
            "n_removed_words": n_words - n_remaining_words,
            "text": cleaned,
        }

    return map_slices(
        evaluate_rules, _VERDICT_SCHEMA, to_valid_utf8(), F.xxhash64(host_col), *columns
    )
