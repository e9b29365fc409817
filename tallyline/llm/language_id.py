"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in the lowercased words of a text, with each word
padded by a space on both sides. Frequency ties are broken by code point order.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.execution import materialize
from tallyline.llm.columns import (
    map_slices,
    cache_per_worker,
    iter_slices,
    to_valid_utf8,
    with_struct_fields,
)
from tallyline.llm.texts import (
    SPACE,
    code_points,
    folding,
    concat_ranges,
    segment_sums,
    value_counts,
)

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_PROFILE_ENTRIES = 1_000_000

_LONGEST_GRAM = 3
# Enough bits to index every Unicode letter. A trigram leaves ten bits of the key for the text's index in its slice.
_LETTER_BITS = 18
_GRAM_BITS = _LONGEST_GRAM * _LETTER_BITS
_GRAM_MASK = (1 << _GRAM_BITS) - 1


class NgramEncoder:
    """Encodes n-grams as integers that preserve lexicographic order."""

    def __init__(self):
        folded = folding(keep_digits=False)
        self._letters = np.union1d(folded, np.uint32(0))
        self._numbers = np.searchsorted(self._letters, folded).astype(np.uint32)

    def count_grams(
        self, texts: pa.Array, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count n-grams per group of texts. Returns (group ids, n-grams, counts), sorted by group and n-gram."""
        widths = pc.utf8_length(texts).to_numpy() + _LONGEST_GRAM
        codes = code_points([f" {text}" for text in texts.to_pylist()], widths)
        letter_ids = self._numbers.take(codes).astype(np.uint64)
        in_word = letter_ids != self._numbers[SPACE]

        unigrams = (
            np.repeat(group_ids.astype(np.uint64) << _GRAM_BITS, widths)
            | letter_ids << 2 * _LETTER_BITS
        )
        bigrams = unigrams[:-1] | letter_ids[1:] << _LETTER_BITS
        trigrams = bigrams[:-1] | letter_ids[2:]
        keys, counts = value_counts(
            np.concatenate(
                [
                    unigrams[in_word],
                    bigrams[in_word[:-1] | in_word[1:]],
                    trigrams[in_word[1:-1]],
                ]
            )
        )
        return (
            (keys >> _GRAM_BITS).view(np.int64),
            (keys & _GRAM_MASK).view(np.int64),
            counts,
        )

    def spell(self, grams: np.ndarray) -> np.ndarray:
        letter_ids = (
            grams[:, None] >> _LETTER_BITS * np.arange(_LONGEST_GRAM)[::-1]
            & (1 << _LETTER_BITS) - 1
        )
        return self._letters[letter_ids].view(f"U{_LONGEST_GRAM}").ravel()

    def pack(self, gram_strings: Sequence[str]) -> np.ndarray:
        codes = (
            np.array(gram_strings, f"U{_LONGEST_GRAM}")
            .view(np.uint32)
            .reshape(-1, _LONGEST_GRAM)
        )
        return (
            np.searchsorted(self._letters, codes)
            << _LETTER_BITS * np.arange(_LONGEST_GRAM)[::-1]
        ).sum(axis=1)


def learn_profiles(
    examples: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> dict[str, list[str]]:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over every full ``text``, including duplicates.

    Rows with a null language or no letters are ignored. Raises ``ValueError`` if there are so many languages that
    the profiles would exceed ``MAX_PROFILE_ENTRIES``.
    """
    get_encoder = cache_per_worker(examples.sparkSession, NgramEncoder)

    def count_batch_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                languages = batch["lang"][row_slice].dictionary_encode()
                lang_ids, grams, counts = get_encoder().count_grams(
                    batch["text"][row_slice], languages.indices.to_numpy()
                )
                gram_strings = pa.array(
                    get_encoder().spell(grams), languages.dictionary.type
                )
                yield pa.record_batch(
                    {
                        "lang": languages.dictionary.take(lang_ids),
                        "gram": gram_strings,
                        "n": counts,
                    }
                )

    labelled = examples.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), to_valid_utf8().alias("text")
    )
    counts = (
        labelled.mapInArrow(count_batch_grams, "lang string, gram string, n long")
        .groupBy("lang", "gram")
        .sum("n")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("sum(n)"), "gram")
    )
    ranked = materialize(
        counts.select("lang", rank.alias("rank"), "gram").filter(F.col("rank") <= size),
        "profiles",
    )
    if ranked.count() > MAX_PROFILE_ENTRIES:
        raise ValueError(f"too many languages for profiles of {size} n-grams")
    profiles: dict[str, list[str]] = {}
    for language, _, gram in sorted(ranked.collect()):
        profiles.setdefault(language, []).append(gram)
    return profiles


def identify_languages(
    docs: DataFrame,
    profiles: Mapping[str, Sequence[str]],
    document_size: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Add ``lang_pred``, the language nearest to the profile of the full ``text``, and its ``score``.

    The distance is the sum of rank differences between the text's n-grams and the language profile. A missing n-gram
    is penalized by the length of the longest profile. The score, from 0 to 1, is the relative margin between the
    nearest and second-nearest language. Ties go to the first language by name, with score 0. The result is ``und``
    with score 0 if the text is null or has no letters, or if there are no profiles. Only ``text`` is read.
    """
    get_ranker = cache_per_worker(
        docs.sparkSession, _LanguageRanker, dict(profiles), document_size
    )
    prediction = map_slices(
        lambda texts: get_ranker().nearest(texts),
        "lang_pred string, score double",
        to_valid_utf8(),
    )
    return with_struct_fields(docs, prediction)


class _LanguageRanker:
    def __init__(self, profiles: Mapping[str, Sequence[str]], document_size: int):
        self._alphabet = NgramEncoder()
        self._document_size = document_size
        self._penalty = max([document_size, *map(len, profiles.values())])
        self._names = np.array([*sorted(profiles), UNDETERMINED], object)
        self._profiles = [
            pa.array(self._alphabet.pack(profiles[name])) for name in sorted(profiles)
        ]

    def nearest(self, texts: pa.Array) -> dict:
        grams, doc_ranks, bounds = self._document_profiles(texts)
        lang_ranks = (
            pc.index_in(grams, profile).fill_null(-1).to_numpy()
            for profile in self._profiles
        )
        distances = [
            segment_sums(
                np.where(ranks < 0, self._penalty, abs(ranks - doc_ranks)), bounds
            )
            for ranks in lang_ranks
        ]
        # Sentinel distance for a language with no matching n-grams: it loses ties, and is the runner-up if there is only one language.
        max_distance = np.diff(bounds) * self._penalty
        best, second_best = np.sort([*distances, max_distance, max_distance], axis=0)[
            :2
        ]
        best_index = np.where(
            max_distance > 0, np.argmin([*distances, max_distance], axis=0), -1
        )
        return {
            "lang_pred": self._names[best_index],
            "score": (second_best - best) / np.maximum(second_best, 1),
        }

    def _document_profiles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated profile n-grams of all texts, their ranks, and the offsets delimiting each text."""
        indices = np.arange(len(texts) + 1)
        doc_indices, grams, counts = self._alphabet.count_grams(texts, indices[:-1])
        # Sorting keys suffixed with their own index is equivalent to a stable ``argsort``, but several times faster.
        keys = (doc_indices * (counts.max(initial=0) + 1) - counts) * len(
            counts
        ) + np.arange(len(counts))
        bounds = np.searchsorted(doc_indices, indices)
        sizes = np.minimum(np.diff(bounds), self._document_size)
        top_indices = np.sort(keys)[concat_ranges(bounds[:-1], sizes)] % len(counts)
        return (
            grams[top_indices],
            concat_ranges(0, sizes),
            np.searchsorted(doc_indices[top_indices], indices),
        )
