"""Fine-tune token embeddings: in memory for broadcast encoders, or in a DataFrame for join-based encoders."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.arrays import to_matrix
from tallyline.execution import materialize
from tallyline.models.optimizer import AdamW
from tallyline.plugins.encoders import EmbeddingEncoder, Encoder, JoinEncoder


class MatrixTuner:
    """Fine-tunes an in-memory embedding matrix. ``encoder`` reflects all updates applied so far."""

    def __init__(
        self, spark: SparkSession, encoder: EmbeddingEncoder, optimizer: AdamW
    ):
        self.encoder = self._start = encoder
        self._spark = spark
        self._optimizer = optimizer

    def step(self, gradient: pa.Table) -> None:
        prev_encoder = self.encoder
        vectors = self._optimizer.step(
            prev_encoder.vectors, to_dense_gradient(prev_encoder, gradient)
        )
        self.encoder = EmbeddingEncoder(
            self._spark, prev_encoder.tokenizer, prev_encoder.ids, vectors
        )
        if prev_encoder is not self._start:
            prev_encoder.shared.destroy()


class TableTuner:
    """Applies the same updates as ``MatrixTuner``, storing each weight and its optimizer state in a DataFrame."""

    def __init__(self, encoder: JoinEncoder, optimizer: AdamW):
        self.encoder = encoder
        self._optimizer = optimizer
        self._steps = 0
        initial_state = F.transform(
            "embedding", lambda value: _cell(value, F.lit(0.0), F.lit(0.0))
        )
        self._state = encoder.table().select("token_id", initial_state.alias("cells"))

    def step(self, gradient: DataFrame) -> None:
        def update_cell(cell: Column, index: Column) -> Column:
            grad = F.coalesce(F.get("values", index), F.lit(0.0))
            return _cell(
                *self._optimizer.update(
                    cell.value, grad, cell.mean, cell.mean_square, self._steps
                )
            )

        self._steps += 1
        joined = self._state.join(gradient, "token_id", "left")
        self._state = materialize(
            joined.select("token_id", F.transform("cells", update_cell).alias("cells")),
            "embeddings",
        )
        embeddings = self._state.select(
            "token_id", F.col("cells.value").alias("embedding")
        )
        self.encoder = JoinEncoder(
            self.encoder.tokenizer, embeddings, self.encoder.width
        )


def create_tuner(
    spark: SparkSession, encoder: Encoder, learning_rate: float
) -> MatrixTuner | TableTuner:
    if isinstance(encoder, EmbeddingEncoder):
        return MatrixTuner(spark, encoder, AdamW(learning_rate))
    if isinstance(encoder, JoinEncoder):
        return TableTuner(encoder, AdamW(learning_rate))
    raise ValueError(
        f"a {type(encoder).__name__} cannot be fine-tuned; train the head alone"
    )


def to_dense_gradient(encoder: EmbeddingEncoder, gradient: pa.Table) -> np.ndarray:
    """Convert sparse (``token_id``, ``values``) rows to a dense array shaped like the embedding matrix."""
    dense = np.zeros_like(encoder.vectors)
    row_indices = np.searchsorted(encoder.ids, gradient["token_id"].to_numpy())
    dense[row_indices] = to_matrix(gradient["values"].combine_chunks(), encoder.width)
    return dense


def _cell(value: Column, mean: Column, mean_square: Column) -> Column:
    return F.struct(
        value.alias("value"), mean.alias("mean"), mean_square.alias("mean_square")
    )
