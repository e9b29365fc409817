"""Loss and gradients over a table of samples, computed where the samples are.

Samples are tokenized once and cached as *blocks*: rows that each hold the packed arrays of many
samples of one mini-batch. A training step then reads only its own blocks, every executor takes part
in it, and a task sends on only its sums: those for the heads, and one row for each token that it met.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tallyline.arrays import from_tensor, list_lengths, to_matrix
from tallyline.domain import ASPECTS, SENTIMENTS
from tallyline.execution import (
    cached,
    has_many_partitions,
    materialize,
    get_shuffle_partitions,
)
from tallyline.models.model import LinearHead
from tallyline.operators.lookup import lookup_array_values
from tallyline.operators.ordering import assign_row_numbers
from tallyline.operators.scoring import encode_text
from tallyline.plugins.encoders import (
    EmbeddingEncoder,
    Encoder,
    JoinEncoder,
    find_embedding_indices,
    sum_embeddings,
)
from tallyline.schemas import BINARY, LONG, VECTOR, make_schema

# If the tasks' sums could exceed this together, the executors add them up by token first.
MAX_COLLECTED_BYTES = 64 * 1024 * 1024

# Small enough for a block's arrays to stay in the processor's cache.
_BLOCK_SAMPLES = 1024

# A task adds up what it holds beyond this many blocks or rows, and sends the rows on if too many remain.
_HELD_BLOCKS, _HELD_ROWS = 32, 100_000

# ``inputs`` holds features or, with ``lengths``, the place of each token among the block's distinct ``tokens``.
_BLOCK_SCHEMA = make_schema(
    step=LONG,
    draws=BINARY,
    labels=BINARY,
    inputs=BINARY,
    lengths=BINARY,
    tokens=ArrayType(LONG),
)

# The row without a token holds the number of samples, the losses and the heads' gradients.
_GRADIENT_SUM_SCHEMA = make_schema(token_id=LONG, values=VECTOR)


@dataclass(frozen=True, eq=False)
class Gradients:
    """Mean cross-entropy over ``samples`` and aspects for each head, and its gradients.

    ``embeddings`` has ``token_id`` and ``values`` for the tokens of the samples. It is collected only for an encoder
    whose embeddings fit in memory.
    """

    samples: int
    losses: np.ndarray
    heads: np.ndarray
    embeddings: pa.Table | DataFrame


class MiniBatches:
    """Cached samples, dealt at random into ``steps`` mini-batches."""

    def __init__(self, blocks: DataFrame, steps: int):
        self.steps = steps
        self._blocks = blocks
        self._partitions = blocks.rdd.getNumPartitions()

    def gradients(
        self,
        heads: Sequence[LinearHead],
        step: int = 0,
        encoder: EmbeddingEncoder | JoinEncoder | None = None,
        dropout: float = 0.0,
        max_collected_bytes: int = MAX_COLLECTED_BYTES,
    ) -> Gradients:
        """One pass over one mini-batch. Batches dealt ``as_tokens`` need the ``encoder`` as it is by now."""
        matrices = np.stack([head.matrix for head in heads])
        width = heads[0].width
        blocks = self._blocks.where(f"step = {step}")
        joined = isinstance(encoder, JoinEncoder)
        if joined:
            blocks = lookup_array_values(
                blocks, F.col("tokens"), encoder.table(), "vectors"
            )
        shared = encoder.shared if encoder and not joined else None
        sums_of_block = partial(_compute_block_gradients, matrices, shared, dropout)
        sums = blocks.mapInArrow(
            partial(_sum_partition_gradients, width, sums_of_block),
            _GRADIENT_SUM_SCHEMA,
        )
        task_bytes = matrices.nbytes + (encoder.vectors.nbytes if shared else 0)
        if joined or self._partitions * task_bytes > max_collected_bytes:
            sums = sums.repartition("token_id").sortWithinPartitions("token_id")
            sums = sums.mapInArrow(
                partial(_sum_sorted_batches, width), _GRADIENT_SUM_SCHEMA
            )
        if joined:
            sums = materialize(sums, "gradients")

        collected = _sum_by_token(
            width, (sums.where("token_id IS NULL") if joined else sums).toArrow()
        )
        total = (
            np.array(collected["values"][0].values)
            if len(collected)
            else np.zeros(1 + len(heads) + matrices.size)
        )
        tokens = collected.drop_null()
        terms = float(max(total[0], 1) * len(ASPECTS))
        if joined:
            means = F.transform("values", lambda value: value / terms)
            tokens = sums.where("token_id IS NOT NULL").withColumn("values", means)
        else:
            tokens = _build_token_rows(
                tokens["token_id"],
                to_matrix(tokens["values"].combine_chunks(), width) / terms,
            )
        losses, of_heads = np.split(total[1:] / terms, [len(heads)])
        return Gradients(
            int(total[0]), losses, of_heads.reshape(matrices.shape), tokens
        )


@contextmanager
def deal_batches(
    samples: DataFrame,
    encoder: Encoder,
    steps: int = 1,
    seed: int = 0,
    epoch: int = 0,
    as_tokens: bool = False,
    batch_size: int | None = None,
) -> Iterator[MiniBatches]:
    """Deal samples into mini-batches by a seeded hash of ``review_id``, and cache them for the block.

    There are ``steps`` batches of about equal size or, at the price of sorting the hashes, as many as hold exactly
    ``batch_size`` samples. The same hash drives dropout, so neither partitioning nor a lost executor changes what a
    step sees.
    """
    draw = F.xxhash64(F.lit(seed), F.lit(epoch), "review_id").alias("draw")
    first_draws = (
        _compute_batch_boundaries(samples, draw, batch_size) if batch_size else None
    )
    steps = steps if first_draws is None else len(first_draws)

    def step_of(draws: np.ndarray) -> np.ndarray:
        return (
            draws % steps
            if first_draws is None
            else np.searchsorted(first_draws, draws, "right") - 1
        )

    prepared = (
        encoder.tokenizer.tokenize(samples)
        if as_tokens
        else encode_text(samples, encoder)
    )
    inputs = prepared.select(
        draw, *ASPECTS, F.col("token_ids" if as_tokens else "feature").alias("inputs")
    )
    blocks = inputs.mapInArrow(partial(_pack_blocks, step_of, as_tokens), _BLOCK_SCHEMA)
    # Every partition sends its sums at every step, so the packed blocks of a large scan are gathered into fewer.
    if has_many_partitions(samples):
        blocks = blocks.repartition(get_shuffle_partitions(samples.sparkSession))
    # In step order, the cache's own statistics let a step skip the blocks of all others.
    with cached(blocks.sortWithinPartitions("step") if steps > 1 else blocks) as blocks:
        yield MiniBatches(blocks, steps)


def _compute_batch_boundaries(
    samples: DataFrame, draw: Column, batch_size: int
) -> np.ndarray:
    numbered = assign_row_numbers(samples.select(draw), ["draw"], ["draw"])
    return np.sort(
        numbered.where(f"(position - 1) % {batch_size} = 0")
        .toArrow()["draw"]
        .to_numpy()
    )


def _pack_blocks(
    step_of: Callable[[np.ndarray], np.ndarray],
    as_tokens: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def block(step: int, samples: pa.RecordBatch) -> dict:
        tokens = None
        values = samples["inputs"].flatten().to_numpy()
        arrays = {
            "draws": samples["draw"].to_numpy(),
            "labels": np.stack(
                [samples[aspect].to_numpy() for aspect in ASPECTS]
            ).astype(np.int8),
        }
        if as_tokens:
            tokens, places = np.unique(values, return_inverse=True)
            arrays |= {
                "inputs": places.astype(np.int32),
                "lengths": list_lengths(samples["inputs"]).astype(np.int32),
            }
        else:
            arrays["inputs"] = values.astype(np.float32)
        return {
            "step": step,
            "tokens": tokens,
            **{name: array.tobytes() for name, array in arrays.items()},
        }

    for batch in batches:
        step_of_row = step_of(batch["draw"].to_numpy())
        ordered = batch.take(np.argsort(step_of_row, kind="stable"))
        present, counts = np.unique(step_of_row, return_counts=True)
        parts = zip(present.tolist(), np.cumsum(counts) - counts, counts, strict=True)
        blocks = [
            block(step, ordered.slice(start, count).slice(offset, _BLOCK_SAMPLES))
            for step, start, count in parts
            for offset in range(0, count, _BLOCK_SAMPLES)
        ]
        yield pa.RecordBatch.from_pylist(blocks, to_arrow_schema(_BLOCK_SCHEMA))


def _compute_block_gradients(
    matrices: np.ndarray, shared: Broadcast | None, dropout: float, row: pa.RecordBatch
) -> pa.Table:
    """The rows of sums for one block, whose embeddings are either ``shared`` or joined to it as ``vectors``."""
    block = {
        name: row[name][0].as_py() for name in ("draws", "labels", "inputs", "lengths")
    }
    labels = np.frombuffer(block["labels"], np.int8).reshape(len(ASPECTS), 1, -1)
    count = labels.shape[-1]
    as_tokens = block["lengths"] is not None
    if as_tokens:
        tokens = row["tokens"].flatten()
        if shared:
            ids, embeddings = shared.value
            vectors = embeddings[find_embedding_indices(ids, row["tokens"])]
        else:
            vectors = to_matrix(row["vectors"].flatten(), matrices.shape[-1] - 1)
        places = np.frombuffer(block["inputs"], np.int32)
        lengths = np.frombuffer(block["lengths"], np.int32)
        features = sum_embeddings(vectors, places, lengths)
    else:
        features = np.frombuffer(block["inputs"], np.float32).reshape(count, -1)
    kept = (
        _dropout_mask(
            np.frombuffer(block["draws"], np.uint64), features.shape[1], dropout
        )
        if dropout
        else 1.0
    )
    inputs = np.ones((count, features.shape[1] + 1))
    np.multiply(features, kept, out=inputs[:, :-1])

    # Samples lie along the last axis, so sums over the three classes add whole rows at a time.
    stacked = matrices.reshape(-1, inputs.shape[1])
    logits = (stacked @ inputs.T).reshape(
        len(matrices), len(ASPECTS), len(SENTIMENTS), count
    )
    logits -= logits.max(axis=2, keepdims=True)
    is_label = labels == np.arange(len(SENTIMENTS))[:, None]
    errors = np.exp(logits)
    norms = errors.sum(axis=2, keepdims=True)
    losses = np.log(norms).sum(axis=(1, 2, 3)) - logits.reshape(
        len(matrices), -1
    ) @ is_label.ravel().astype(float)
    errors /= norms
    errors -= is_label
    errors = errors.reshape(-1, count)

    sums = _build_head_row(np.concatenate([[count], losses, (errors @ inputs).ravel()]))
    if not as_tokens:
        return sums
    of_features = errors.T @ stacked[:, :-1] * kept
    columns = [
        np.bincount(places, np.repeat(column, lengths), len(tokens))
        for column in of_features.T
    ]
    return pa.concat_tables([sums, _build_token_rows(tokens, np.column_stack(columns))])


def _dropout_mask(draws: np.ndarray, width: int, dropout: float) -> np.ndarray:
    """0 for a dropped feature value, else the factor that keeps the mean; SplitMix64 seeded by each sample's draw."""
    bits = draws[:, None] + np.arange(1, width + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits >= np.uint64(dropout * 2**64)) / (1 - dropout)


def _sum_partition_gradients(
    width: int,
    sums_of_block: Callable[[pa.RecordBatch], pa.Table],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    held = to_arrow_schema(_GRADIENT_SUM_SCHEMA).empty_table()
    for batch in batches:
        for at in range(len(batch)):
            held = pa.concat_tables([held, sums_of_block(batch.slice(at, 1))])
            if len(held) > _HELD_ROWS or held["token_id"].null_count > _HELD_BLOCKS:
                held = _sum_by_token(width, held)
            if len(held) > _HELD_ROWS:
                yield from held.to_batches()
                held = held.slice(0, 0)
    yield from _sum_by_token(width, held).to_batches()


def _sum_sorted_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The last token of a batch may go on in the next, so it is held back."""
    last = to_arrow_schema(_GRADIENT_SUM_SCHEMA).empty_table()
    for batch in batches:
        sums = _sum_by_token(
            width, pa.concat_tables([last, pa.table(batch).cast(last.schema)])
        )
        yield from sums[:-1].to_batches()
        last = sums[-1:]
    yield from last.to_batches()


def _sum_by_token(width: int, sums: pa.Table) -> pa.Table:
    """At most one row without a token, and then one per token in rising order."""
    tokens = sums.drop_null().sort_by("token_id")
    ids, starts = np.unique(tokens["token_id"].to_numpy(), return_index=True)
    added = _build_token_rows(
        ids,
        np.add.reduceat(to_matrix(tokens["values"].combine_chunks(), width), starts),
    )
    heads = sums.filter(sums["token_id"].is_null())["values"].combine_chunks()
    return (
        pa.concat_tables(
            [_build_head_row(to_matrix(heads, len(heads[0])).sum(axis=0)), added]
        )
        if len(heads)
        else added
    )


def _build_head_row(values: np.ndarray) -> pa.Table:
    return _build_token_rows([None], values[None])


def _build_token_rows(ids: Sequence, values: np.ndarray) -> pa.Table:
    return pa.table(
        [ids, from_tensor(values)], schema=to_arrow_schema(_GRADIENT_SUM_SCHEMA)
    )
