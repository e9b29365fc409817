"""Sentiment model inference on a ``text`` column. Each input row yields one output row, without a shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType

from tallyline.arrays import from_tensor, to_matrix
from tallyline.domain import ASPECTS, MAX_TOKENS, SENTIMENTS
from tallyline.functions.numbers import argmax, decode_label, softmax
from tallyline.functions.text import text_or_empty
from tallyline.models.model import LinearHead, SentimentModel
from tallyline.plugins.encoders import Encoder
from tallyline.plugins.tokenizers import Tokenizer
from tallyline.schemas import VECTOR

PROBABILITIES = ("p_negative", "p_neutral", "p_positive")
_LOGITS = tuple(f"logit_{i}" for i in range(len(SENTIMENTS)))


def pad_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``input_ids``, right-padded to the model's sequence length, and the matching ``attention_mask``."""
    pad_length = f"{MAX_TOKENS} - size(token_ids)"
    return tokenizer.tokenize(df).withColumns(
        {
            "input_ids": F.expr(
                f"concat(token_ids, array_repeat({tokenizer.pad_id}L, {pad_length}))"
            ),
            "attention_mask": F.expr(
                f"concat(array_repeat(1L, size(token_ids)), array_repeat(0L, {pad_length}))"
            ),
        }
    )


def encode_text(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize and encode the text, adding ``token_ids`` and ``feature``."""
    return encoder.encode(encoder.tokenizer.tokenize(df))


def predict_classes(df: DataFrame, models: Sequence[SentimentModel]) -> DataFrame:
    """Add ``predicted``, each model's class per aspect. Consecutive models with the same encoder reuse its output."""
    temp_cols = []
    for encoder, group in groupby(models, key=lambda model: model.encoder):
        temp_cols.append(f"_predicted_{len(temp_cols)}")
        df = encode_text(df, encoder).withColumn(
            temp_cols[-1], _argmax_classes([model.sentiment for model in group])
        )
        df = df.drop("token_ids", "feature")
    return df.withColumn(
        "predicted", F.concat(*temp_cols) if len(temp_cols) > 1 else F.col(temp_cols[0])
    ).drop(*temp_cols)


def with_labels(
    df: DataFrame, classes: Column, class_names: Sequence[str] = SENTIMENTS
) -> DataFrame:
    """Add a label column per aspect, decoded from the array of class indices in ``classes``."""
    lookup = "array({})".format(", ".join(f"'{name}'" for name in class_names))
    labels = {
        aspect: F.expr(f"{lookup}[_classes[{i}]]") for i, aspect in enumerate(ASPECTS)
    }
    return df.withColumn("_classes", classes).withColumns(labels).drop("_classes")


def label_reviews(
    df: DataFrame, model: SentimentModel, class_names: Sequence[str] = SENTIMENTS
) -> DataFrame:
    """Add ``model_id`` and a label per aspect. Pass ``class_names`` for weights trained with another class order."""
    predictions = predict_classes(df, [model]).withColumn(
        "model_id", F.lit(model.model_id).cast("long")
    )
    return with_labels(predictions, F.col("predicted")[0], class_names).drop(
        "predicted"
    )


def label_by_model_index(
    df: DataFrame, models: Sequence[SentimentModel], model_index: Column
) -> DataFrame:
    """Like ``label_reviews``, but select each row's model by zero-based ``model_index``. Runs one pass per encoder."""
    df = df.withColumn("_turn", model_index)
    df = df.withColumn(
        "model_id",
        F.get(F.lit([model.model_id for model in models]), "_turn").cast("long"),
    )
    labelled_dfs = []
    for encoder in dict.fromkeys(model.encoder for model in models):
        heads = {
            i: model.sentiment
            for i, model in enumerate(models)
            if model.encoder is encoder
        }
        encoded = encode_text(df.filter(F.col("_turn").isin(*heads)), encoder)
        labelled_dfs.append(
            with_labels(encoded, _argmax_classes_by_model_index(heads, encoder.width))
        )
    return reduce(DataFrame.unionByName, labelled_dfs).drop(
        "_turn", "token_ids", "feature"
    )


def relabel_results(results: DataFrame, model: SentimentModel) -> DataFrame:
    """Relabel stored results and add ``changed_labels``, the number of labels that differ from the stored values."""
    stored = results.select(
        text_or_empty(F.col("text")).alias("text"), F.struct(*ASPECTS).alias("stored")
    )
    change_count = " + ".join(
        f"int(stored.{aspect} IS DISTINCT FROM {aspect})" for aspect in ASPECTS
    )
    return label_reviews(stored, model).selectExpr(
        "text", *ASPECTS, f"{change_count} AS changed_labels"
    )


def aspect_logits(df: DataFrame, model: SentimentModel) -> DataFrame:
    """Return one row per input row and aspect, with ``aspect_number``, ``aspect`` and ``logit_0`` to ``logit_2``."""
    scored = encode_text(df, model.encoder).withColumn(
        "_logits", _head_outputs(model.sentiment)
    )
    exploded = scored.withColumn(
        "aspect_number", F.explode(F.lit(list(range(len(ASPECTS)))))
    )
    return exploded.select(
        *df.columns,
        "aspect_number",
        decode_label(F.col("aspect_number"), ASPECTS).alias("aspect"),
        *(
            F.expr(f"_logits[{len(_LOGITS)} * aspect_number + {i}] AS {name}")
            for i, name in enumerate(_LOGITS)
        ),
    )


def aspect_probabilities(df: DataFrame, model: SentimentModel) -> DataFrame:
    """Return ``aspect_logits`` plus the three class probabilities and ``predicted_class``."""
    logits = [F.col(name) for name in _LOGITS]
    columns = dict(
        zip(PROBABILITIES, softmax(logits), strict=True), predicted_class=argmax(logits)
    )
    return aspect_logits(df, model).withColumns(columns)


def mention_scores(df: DataFrame, model: SentimentModel) -> DataFrame:
    """Add the mention head's raw score per aspect, or null without a valid head. Scores never affect the labels."""
    if model.mention is None:
        return df.withColumns(dict.fromkeys(ASPECTS, F.lit(None).cast("double")))
    scored = encode_text(df, model.encoder).withColumn(
        "_scores", _head_outputs(model.mention)
    )
    return scored.select(
        *df.columns,
        *(F.expr(f"_scores[{i}] AS {aspect}") for i, aspect in enumerate(ASPECTS)),
    )


def _head_outputs(head: LinearHead) -> Column:
    @F.arrow_udf(VECTOR)
    def head_outputs(features: pa.Array) -> pa.Array:
        return from_tensor(head.apply(to_matrix(features, head.width)))

    return head_outputs("feature")


def _argmax_classes(heads: Sequence[LinearHead]) -> Column:
    stacked = LinearHead.stack(heads)
    shape = (len(heads), len(ASPECTS), len(SENTIMENTS))

    @F.arrow_udf(ArrayType(ArrayType(ByteType())))
    def argmax_classes(features: pa.Array) -> pa.Array:
        logits = stacked.apply(to_matrix(features, stacked.width)).reshape(
            len(features), *shape
        )
        return from_tensor(logits.argmax(axis=-1).astype(np.int8))

    return argmax_classes("feature")


def _argmax_classes_by_model_index(
    heads: Mapping[int, LinearHead], feature_width: int
) -> Column:
    @F.arrow_udf(ArrayType(ByteType()))
    def argmax_classes(features: pa.Array, model_indices: pa.Array) -> pa.Array:
        matrix = to_matrix(features, feature_width)
        row_model_indices = model_indices.to_numpy()
        classes = np.empty((len(features), len(ASPECTS)), np.int8)
        for model_index in np.unique(row_model_indices).tolist():
            mask = row_model_indices == model_index
            logits = heads[model_index].apply(matrix[mask])
            classes[mask] = logits.reshape(-1, len(ASPECTS), len(SENTIMENTS)).argmax(
                axis=-1
            )
        return from_tensor(classes)

    return argmax_classes("feature", "_turn")
