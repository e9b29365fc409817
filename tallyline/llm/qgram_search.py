"""Approximate substring search within an edit distance limit, using a q-gram filter and banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a passage of m characters that occurs with at most k edits shares
at least m + 1 - q(k + 1) q-grams with the text, and these lie on k + 1 adjacent diagonals. Shared q-grams are
counted in overlapping diagonal bands (Rasmussen et al., 2006), and only bands that meet this threshold are aligned.
The filter has no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.texts import (
    SPACE,
    sizes_to_bounds,
    code_points,
    folding,
    hash_windows,
    concat_ranges,
    value_counts,
)

# Batch size limits that bound memory usage, even for highly repetitive texts and passages.
_HITS_AT_ONCE = 1 << 20
_BANDS_PER_BATCH = 1 << 12

# An alignment score packs the start offset into the low _ORIGIN_BITS bits and the edit count into the high bits.
_ORIGIN_BITS = 12
_EDIT_COST = 1 << _ORIGIN_BITS
_CELL_BITS = 32


class NormalizedTexts:
    """Lowercased texts with each non-alphanumeric run collapsed to one space, stored as a flat ``codes`` array.

    Each text is padded on both sides with a space and ``gap`` zeros, which never match. ``sources`` maps each code
    point to its position before normalization, and ``starts`` holds each text's start in those same coordinates.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray, gap: int):
        widths = np.concatenate([[0], pc.utf8_length(texts).to_numpy()]) + gap + 2
        codes = table.take(code_points(["", *texts.to_pylist()], widths))
        self.starts = sizes_to_bounds(widths)[1:]
        codes[concat_ranges(self.starts - gap - 1, np.full(len(widths), gap))] = 0
        is_space = codes == SPACE
        self.sources = np.flatnonzero(
            np.concatenate([[True], ~(is_space[1:] & is_space[:-1])])
        )
        self.codes = codes.take(self.sources)

    def strings(self) -> list[str]:
        parts = np.split(self.codes, np.searchsorted(self.sources, self.starts))[1:-1]
        return [part.tobytes().decode("utf-32-le").strip("\0 ") for part in parts]


def edit_budgets(lengths: np.ndarray, q: int, error_rate: float) -> np.ndarray:
    """Return the maximum edit distance for each passage length, capped so at least one q-gram stays intact."""
    return np.minimum((lengths * error_rate).astype(np.int64), lengths // q - 1)


class PassageIndex:
    """Inverted q-gram index over normalized passages, each of which must be at least ``q`` characters long."""

    def __init__(self, passages: Sequence[str], q: int, error_rate: float):
        self._q = q
        self._table = folding(keep_digits=True)
        self._lengths = np.array([len(passage) for passage in passages])
        self._budgets = edit_budgets(self._lengths, q, error_rate)
        self._needed = self._lengths + 1 - q * (self._budgets + 1)
        # Diagonals per cell. A band spans two cells and starts at every cell, so any k + 1 adjacent diagonals fit in one.
        self._cell = max(int(self._budgets.max()), 1)
        self._longest = int(self._lengths.max())

        codes = code_points(passages, np.full(len(passages), self._longest))
        self._letters = codes.reshape(len(passages), self._longest)
        positions = concat_ranges(
            np.arange(len(passages)) * self._longest, self._lengths - q + 1
        )
        self._bucket_bits = min(len(positions).bit_length() + 2, 23)
        buckets = self._buckets(codes)[positions]
        self._sizes = np.bincount(buckets, minlength=1 << self._bucket_bits).astype(
            np.int32
        )
        self._firsts = sizes_to_bounds(self._sizes).astype(np.int32)
        self._occupied = self._sizes > 0
        passage_ids, offsets = np.divmod(positions[np.argsort(buckets)], self._longest)
        # Encoded so that (posting + text position) // cell width gives a packed (passage, cell) key.
        self._postings = (
            (passage_ids << _CELL_BITS) * self._cell + self._lead() - offsets
        )

    def search(self, texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        """Yield batches of matches with ``text`` and ``passage`` indices, ``start``, ``end`` and ``edits``.

        Each band reports its best alignment, so the same occurrence may be returned more than once.
        """
        normalized = NormalizedTexts(texts, self._table, gap=4 * self._cell)
        for bands in self._passing_bands(normalized.codes):
            for batch_start in range(0, len(bands), _BANDS_PER_BATCH):
                passage_ids, starts, ends, edits = self._align(
                    normalized.codes,
                    bands[batch_start : batch_start + _BANDS_PER_BATCH],
                )
                text_ids = (
                    np.searchsorted(
                        normalized.starts,
                        normalized.sources[(starts + ends) // 2],
                        "right",
                    )
                    - 1
                )
                text_starts = normalized.starts[text_ids]
                text_lengths = pc.utf8_length(texts).to_numpy()[text_ids]
                starts = np.maximum(
                    normalized.sources.take(starts, mode="clip") - text_starts, 0
                )
                ends = np.minimum(
                    normalized.sources.take(ends - 1, mode="clip") + 1 - text_starts,
                    text_lengths,
                )
                yield {
                    "text": text_ids,
                    "passage": passage_ids,
                    "start": starts,
                    "end": ends,
                    "edits": edits,
                }

    def _lead(self) -> int:
        """Return the offset that keeps every diagonal, and the cell before it, non-negative."""
        return self._longest + self._cell

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a bucket. Collisions only let a few extra candidates through the filter."""
        return hash_windows(codes, self._q) >> 32 - self._bucket_bits

    def _passing_bands(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """For each chunk of text, yield the first cell of every band that meets its passage's q-gram threshold."""
        buckets = self._buckets(codes)
        positions = np.flatnonzero(self._occupied.take(buckets))
        posting_starts = self._firsts.take(buckets[positions])
        posting_counts = self._sizes.take(buckets[positions])
        hit_offsets = sizes_to_bounds(posting_counts)
        start = 0
        while start < len(positions):
            stop = min(
                np.searchsorted(hit_offsets, hit_offsets[start] + _HITS_AT_ONCE),
                len(positions),
            )
            # Chunks overlap by the maximum match length, so every match is fully contained in one chunk.
            chunk = slice(
                start, np.searchsorted(positions, positions[stop - 1] + self._lead())
            )
            hits = self._postings.take(
                concat_ranges(posting_starts[chunk], posting_counts[chunk])
            )
            cells, counts = value_counts(
                (hits + np.repeat(positions[chunk], posting_counts[chunk]))
                // self._cell
            )
            counts[:-1] += np.where(np.diff(cells) == 1, counts[1:], 0)
            yield cells[counts >= self._needed.take(cells >> _CELL_BITS)]
            start = stop

    def _align(self, codes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return passage, start, end and edits arrays for bands where the full passage aligns within its edit budget.

        All bands advance in lockstep, one passage character at a time, and are pruned once they exceed the budget.
        Each band is widened by one cell on both sides, the furthest an alignment can drift from its shared q-grams.
        """
        passage_ids, cells = np.divmod(bands, 1 << _CELL_BITS)
        band_starts = (cells - 1) * self._cell - self._lead()
        diagonals = np.arange(4 * self._cell, dtype=np.int32)[:, None]
        scores = np.repeat(diagonals, len(bands), axis=1)
        matches = [np.empty((4, 0), np.int64)]
        row = 0
        while len(passage_ids):
            is_mismatch = (
                codes.take(band_starts + row + diagonals, mode="clip")
                != self._letters[passage_ids, row]
            )
            next_scores = scores + is_mismatch * np.int32(_EDIT_COST)
            np.minimum(next_scores[:-1], scores[1:] + _EDIT_COST, out=next_scores[:-1])
            scores = (
                np.minimum.accumulate(next_scores - diagonals * _EDIT_COST)
                + diagonals * _EDIT_COST
            )
            row += 1

            edits, start_offsets = np.divmod(scores.min(axis=0), _EDIT_COST)
            within_budget = edits <= self._budgets[passage_ids]
            is_complete = within_budget & (self._lengths[passage_ids] == row)
            if is_complete.any():
                ends = band_starts + row + scores.argmin(axis=0)
                matches.append(
                    np.stack([passage_ids, band_starts + start_offsets, ends, edits])[
                        :, is_complete
                    ]
                )
            is_active = within_budget & ~is_complete
            passage_ids = passage_ids[is_active]
            band_starts = band_starts[is_active]
            scores = scores.compress(is_active, axis=1)
        return np.concatenate(matches, axis=1)
