"""Text encoders that add a ``feature`` vector, shared by all aspects, to a DataFrame with ``token_ids``.

Spark evaluates chained Arrow UDFs in one call, so the tokenizer, encoder and head need only one round
trip to the Python worker, and the features never pass through the JVM unless a query selects them.
"""

from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.arrays import from_tensor, list_lengths, to_matrix
from tallyline.domain import FEATURE_WIDTH, MAX_TOKENS
from tallyline.execution import get_shuffle_partitions
from tallyline.operators.lookup import lookup_array_values
from tallyline.plugins.networks import OnnxNetwork
from tallyline.plugins.tokenizers import JoinTokenizer, Tokenizer, WordTokenizer
from tallyline.schemas import VECTOR

# Embeddings up to this size are broadcast; larger ones are joined.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Conservative size estimate for a token's text and id.
_TOKEN_BYTES = 64


class Encoder(Protocol):
    tokenizer: Tokenizer
    width: int

    def encode(self, tokenized_df: DataFrame) -> DataFrame: ...


class EmbeddingEncoder:
    """Sum each text's token embeddings using a broadcast embedding matrix. ``ids`` must be in ascending order."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer: Tokenizer,
        ids: np.ndarray,
        vectors: np.ndarray,
    ):
        self.tokenizer = tokenizer
        self.ids = ids
        self.vectors = vectors
        self.width = vectors.shape[1]
        self.shared = spark.sparkContext.broadcast((ids, vectors))
        self._spark = spark

    def table(self) -> DataFrame:
        """Return the embedding table with ``token_id`` and ``embedding`` columns."""
        arrow_table = pa.table(
            {"token_id": self.ids, "embedding": from_tensor(self.vectors)}
        )
        return self._spark.createDataFrame(arrow_table).coalesce(1)

    def encode(self, tokenized_df: DataFrame) -> DataFrame:
        broadcast_embeddings = self.shared

        @F.arrow_udf(VECTOR)
        def encode_tokens(token_ids: pa.Array) -> pa.Array:
            ids, vectors = broadcast_embeddings.value
            return from_tensor(
                sum_embeddings(
                    vectors,
                    find_embedding_indices(ids, token_ids),
                    list_lengths(token_ids),
                )
            )

        return tokenized_df.withColumn("feature", encode_tokens("token_ids"))


class JoinEncoder:
    """Join-based equivalent of ``EmbeddingEncoder`` for embedding tables of any size. Batch only."""

    def __init__(self, tokenizer: Tokenizer, embeddings_df: DataFrame, width: int):
        self.tokenizer = tokenizer
        self.width = width
        self._embeddings = embeddings_df.select("token_id", "embedding")

    def table(self) -> DataFrame:
        """Return the embedding table with ``token_id`` and ``embedding`` columns."""
        return self._embeddings

    def encode(self, tokenized_df: DataFrame) -> DataFrame:
        joined_df = lookup_array_values(
            tokenized_df, F.col("token_ids"), self._embeddings, "feature"
        )
        sum_expr = f"aggregate(feature, array_repeat(0D, {self.width}), (sum, one) -> zip_with(sum, one, (a, b) -> a + b))"
        return joined_df.withColumn("feature", F.expr(sum_expr))


class TransformerEncoder:
    """Frozen transformer backed by an ONNX file, which must be accessible from every executor.

    The model takes token ids and an attention mask; the feature is the last hidden state of the first token.
    """

    def __init__(
        self, tokenizer: Tokenizer, path: str, width: int, batch_size: int = 16
    ):
        self.tokenizer = tokenizer
        self.width = width
        self._network = OnnxNetwork(path)
        self._batch_size = batch_size

    def encode(self, tokenized_df: DataFrame) -> DataFrame:
        network = self._network
        batch_size = self._batch_size
        pad_id = self.tokenizer.pad_id

        @F.arrow_udf(VECTOR)
        def encode_tokens(token_ids: pa.Array) -> pa.Array:
            mask = np.arange(MAX_TOKENS) < list_lengths(token_ids)[:, None]
            input_ids = np.full(mask.shape, pad_id, np.int64)
            input_ids[mask] = token_ids.flatten().to_numpy()
            batches = (
                slice(start, start + batch_size)
                for start in range(0, len(input_ids), batch_size)
            )
            hidden_states = [
                network.run(input_ids[batch], mask[batch].astype(np.int64))[
                    :, 0
                ].astype(np.float64)
                for batch in batches
            ]
            return from_tensor(np.concatenate(hidden_states))

        # Repartition for parallelism: inference costs far more per row than a shuffle, and a micro-batch may be one file.
        return tokenized_df.repartition(
            get_shuffle_partitions(tokenized_df.sparkSession)
        ).withColumn("feature", encode_tokens("token_ids"))


def load_encoder(
    embeddings_df: DataFrame,
    tokenizer: Tokenizer | None = None,
    width: int = FEATURE_WIDTH,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> EmbeddingEncoder | JoinEncoder:
    """Build a broadcast or join encoder based on table size. Defaults to a word tokenizer over the table's tokens."""
    spark = embeddings_df.sparkSession
    invalid_count_expr = F.count_if(~F.array_size("embedding").eqNullSafe(width))
    vocab_size, invalid_count = embeddings_df.agg(
        F.count("*"), invalid_count_expr
    ).first()
    if invalid_count:
        raise ValueError(f"every embedding must have {width} values")
    if vocab_size * (8 * width + _TOKEN_BYTES) > max_broadcast_bytes:
        return JoinEncoder(
            tokenizer or JoinTokenizer(embeddings_df), embeddings_df, width
        )
    arrow_table = embeddings_df.toArrow().sort_by("token_id")
    ids = arrow_table["token_id"].to_numpy()
    embeddings = arrow_table["embedding"].combine_chunks()
    tokenizer = tokenizer or WordTokenizer(
        spark, arrow_table["token"].combine_chunks(), ids
    )
    return EmbeddingEncoder(spark, tokenizer, ids, to_matrix(embeddings, width))


def find_embedding_indices(ids: np.ndarray, token_ids: pa.Array) -> np.ndarray:
    """Return the embedding matrix row index of each token in a batch of texts, as a flat array."""
    row_indices = pc.index_in(token_ids.flatten(), pa.array(ids))
    if row_indices.null_count:
        raise ValueError("the tokenizer gave a token id that has no embedding")
    return row_indices.to_numpy()


def sum_embeddings(
    vectors: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum each text's rows of ``vectors`` in token order, so identical texts get identical floating-point results."""
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[longest_first]
    sums = np.zeros((len(lengths), vectors.shape[1]))
    for position, num_active in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))
    ):
        sums[:num_active] += vectors.take(
            row_indices[offsets[:num_active] + position], axis=0
        )
    return sums[np.argsort(longest_first)]
