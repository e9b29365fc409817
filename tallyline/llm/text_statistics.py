"""Per-text word and line statistics used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.texts import (
    Lines,
    Words,
    hash_windows,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the counts in ``STATISTICS_SCHEMA`` for each text.

    ``word_chars`` counts code points within words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by a word 5-gram that occurs more than once in the text.
    """
    whitespace_bytes = pc.binary_length(texts).to_numpy() - segment_sums(
        words.ends - words.starts, words.bounds
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_bytes,
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def count_distinct(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the distinct hashes in each text."""
    keys = hashes + mix64(text_ids)
    order = np.argsort(keys)
    duplicate_indices = order[1:][np.diff(keys[order]) == 0]
    return np.bincount(text_ids, minlength=n_texts) - np.bincount(
        text_ids[duplicate_indices], minlength=n_texts
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    lines = Lines(words)
    has_words = lines.word_counts > 0
    text_ids = segment_ids(lines.bounds)[has_words]
    hashes = words.hash_spans(lines.starts[has_words], lines.ends[has_words])
    return segment_sums(has_words, lines.bounds) - count_distinct(
        hashes, text_ids, len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - REPEAT_WORDS + 1, 0)
    starts = concat_ranges(words.bounds[:-1], ngram_counts)
    keys = hash_windows(words.hashes, REPEAT_WORDS)[starts] + np.repeat(
        mix64(np.arange(len(ngram_counts))), ngram_counts
    )
    order = np.argsort(keys)
    tie_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([tie_indices, tie_indices + 1])]]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WORDS):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)
