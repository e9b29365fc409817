"""Vectorized extraction of words, lines, code points and hashes from a batch of texts into flat NumPy arrays.

Segments of a flat array, such as the words of each text, are defined by the offsets in ``bounds``: segment ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def value_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    return np.unique(keys, return_counts=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` unsigned values, preserving the input dtype."""
    n_windows = max(len(values) - width + 1, 0)
    multiplier = GOLDEN_RATIO_64.astype(values.dtype)
    hashes = np.zeros(n_windows, values.dtype)
    for offset in range(width):
        hashes += values[offset : offset + n_windows]
        hashes *= multiplier
    return hashes


class Words:
    """The words in a batch of non-null texts, split on ASCII whitespace.

    ``data`` holds the newline-terminated texts as bytes with ``translation`` applied, and ``byte_bounds`` holds each
    text's offsets into it. ``starts``, ``ends`` and ``hashes`` have one entry per word, grouped by ``bounds``.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        joined = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), bytes(8)])
        padded = joined.translate(translation) if translation else joined
        self.byte_bounds = sizes_to_bounds(pc.binary_length(texts).to_numpy() + 1)
        self.data = np.frombuffer(padded, np.uint8)[:-8]
        self._eight_bytes_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        is_whitespace = (self.data == SPACE) | (
            (self.data >= ord("\t")) & (self.data <= ord("\r"))
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span of ``data``, reading it in 8-byte blocks."""
        lengths = ends - starts
        hashes = (
            self._hash_eight(starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        span_ids = np.repeat(long_spans, n_extra_blocks)
        block_hashes = self._hash_eight(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        )
        hashes[long_spans] += segment_sums(
            mix64(block_hashes + block_offsets.astype(np.uint64)),
            sizes_to_bounds(n_extra_blocks),
        )
        return hashes

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that match any of ``byte_values``."""
        mask = self.data.tobytes().translate(
            bytes(byte in byte_values for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), self.byte_bounds)
        )

    def _hash_eight(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(
            self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )


class Lines:
    """Newline-delimited lines. ``bounds`` groups the lines by text, and ``word_bounds`` groups the words by line."""

    def __init__(self, words: Words):
        self.ends = np.flatnonzero(words.data == ord("\n"))
        line_offsets = np.concatenate([[0], self.ends + 1])
        self.starts = line_offsets[:-1]
        self.bounds = np.searchsorted(line_offsets, words.byte_bounds)
        self.word_bounds = np.searchsorted(words.starts, line_offsets)
        self.word_counts = np.diff(self.word_bounds)


def code_points(texts: Sequence[str], widths: np.ndarray) -> np.ndarray:
    """Return the concatenated code points of the texts, each right-padded with spaces to its width."""
    joined = "".join(map(str.ljust, texts, widths.tolist()))
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")


def folding(keep_digits: bool) -> np.ndarray:
    """Build a code point lookup table that lowercases letters, optionally keeps digits, and maps the rest to spaces."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    keep_mask = (
        np.strings.isalnum(characters)
        if keep_digits
        else np.strings.isalpha(characters)
    )
    table = np.where(keep_mask, codes, np.uint32(SPACE))
    uppercase_codes = np.flatnonzero(keep_mask & np.strings.istitle(characters))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table
