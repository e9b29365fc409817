"""Tokenizers that add ``token_ids`` (unpadded, truncated to 64 tokens) to a DataFrame with a ``text`` column."""

from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyline.arrays import list_lengths, to_list_array
from tallyline.domain import MAX_TOKENS
from tallyline.functions.text import WORD_CHARACTERS, text_or_empty, extract_words
from tallyline.operators.lookup import lookup_array_values
from tallyline.schemas import LONG

UNKNOWN_TOKEN, PAD_TOKEN = "<unk>", "<pad>"


class Tokenizer(Protocol):
    unknown_id: int
    pad_id: int

    def tokenize(self, df: DataFrame) -> DataFrame: ...


class WordTokenizer:
    """Word-level tokenizer using exact-match lookups in a vocabulary small enough to broadcast."""

    def __init__(self, spark: SparkSession, tokens: pa.Array, ids: np.ndarray):
        special_indices = {
            token: pc.index(tokens, token).as_py()
            for token in (UNKNOWN_TOKEN, PAD_TOKEN)
        }
        self.unknown_id, self.pad_id = _special_ids(
            {token: int(ids[idx]) for token, idx in special_indices.items() if idx >= 0}
        )
        self._unknown_at = special_indices[UNKNOWN_TOKEN]
        self._vocabulary = spark.sparkContext.broadcast((tokens, ids))

    def tokenize(self, df: DataFrame) -> DataFrame:
        vocabulary = self._vocabulary
        unknown_idx = self._unknown_at

        @F.arrow_udf(ArrayType(LONG))
        def tokenize_texts(texts: pa.Array) -> pa.Array:
            tokens, ids = vocabulary.value
            word_lists = split_words(texts, MAX_TOKENS)
            vocab_indices = pc.index_in(word_lists.flatten(), tokens).fill_null(
                unknown_idx
            )
            return to_list_array(
                ids[vocab_indices.to_numpy()], list_lengths(word_lists)
            )

        return df.withColumn("token_ids", tokenize_texts(text_or_empty(F.col("text"))))


class JoinTokenizer:
    """Join-based equivalent of ``WordTokenizer`` for vocabulary tables of any size. Batch only."""

    def __init__(self, vocabulary_df: DataFrame):
        self._vocabulary = vocabulary_df.select("token", "token_id")
        special_tokens_df = self._vocabulary.filter(
            F.col("token").isin(UNKNOWN_TOKEN, PAD_TOKEN)
        )
        self.unknown_id, self.pad_id = _special_ids(dict(special_tokens_df.collect()))

    def tokenize(self, df: DataFrame) -> DataFrame:
        joined_df = lookup_array_values(
            df,
            F.slice(extract_words(F.col("text")), 1, MAX_TOKENS),
            self._vocabulary,
            "token_ids",
        )
        ids_or_unknown = F.transform(
            "token_ids", lambda token_id: F.coalesce(token_id, F.lit(self.unknown_id))
        )
        return joined_df.withColumn("token_ids", ids_or_unknown)


class SubwordTokenizer:
    """Pretrained tokenizer backed by a ``tokenizers`` JSON file, which must be accessible from every executor."""

    def __init__(
        self, path: str, unknown_token: str = UNKNOWN_TOKEN, pad_token: str = PAD_TOKEN
    ):
        self._path = path
        self.unknown_id, self.pad_id = _special_ids(
            _load_subword_tokenizer(path).get_vocab(), unknown_token, pad_token
        )

    def tokenize(self, df: DataFrame) -> DataFrame:
        path, tokenizer_cache = self._path, []

        @F.arrow_udf(ArrayType(LONG))
        def tokenize_texts(texts: pa.Array) -> pa.Array:
            if not tokenizer_cache:
                tokenizer_cache.append(_load_subword_tokenizer(path))
            return pa.array(
                [
                    encoding.ids
                    for encoding in tokenizer_cache[0].encode_batch(texts.to_pylist())
                ],
                pa.list_(pa.int64()),
            )

        return df.withColumn("token_ids", tokenize_texts(text_or_empty(F.col("text"))))


def split_words(texts: pa.Array, limit: int) -> pa.Array:
    """Return the first ``limit`` words of each text, using the same word boundaries as ``extract_words``.

    Splitting in Arrow is about three times as fast as regex matching in the JVM.
    """
    parts = pc.split_pattern_regex(texts, f"[^{WORD_CHARACTERS}]+")
    # Drop the empty strings produced by leading or trailing delimiters.
    nonempty_indices = np.flatnonzero(pc.binary_length(parts.flatten()).to_numpy())
    word_counts = np.bincount(
        parts.value_parent_indices().to_numpy()[nonempty_indices], minlength=len(texts)
    )
    positions = np.arange(len(nonempty_indices)) - np.repeat(
        np.cumsum(word_counts) - word_counts, word_counts
    )
    return to_list_array(
        parts.flatten().take(nonempty_indices[positions < limit]),
        np.minimum(word_counts, limit),
    )


def _special_ids(
    ids: dict[str, int], unknown_token: str = UNKNOWN_TOKEN, pad_token: str = PAD_TOKEN
) -> tuple[int, int]:
    if unknown_token not in ids or pad_token not in ids:
        raise ValueError(
            f"the vocabulary must hold the tokens {unknown_token} and {pad_token}"
        )
    return ids[unknown_token], ids[pad_token]


def _load_subword_tokenizer(path: str):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.enable_truncation(MAX_TOKENS)
    return tokenizer
