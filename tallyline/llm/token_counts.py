"""Count tokens per document using a tokenizer compiled into a finite-state transducer."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.columns import (
    map_slices,
    cache_per_worker,
    to_valid_utf8,
    with_struct_fields,
)
from tallyline.llm.transducer import Transducer, validate_tokenizer

CONTEXT_TOKENS = 2048
DEFAULT_TOKENIZER = "word_bpe_49k.json"


def load_transducer(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], Transducer]:
    """Return a getter for the worker's cached transducer, which retains transitions compiled by earlier tasks.

    The tokenizer file (default: ``$TOKENIZER_DIR/word_bpe_49k.json``) is read on the driver and sent to the
    executors. Raises ``ValueError`` if the tokenizer type cannot be compiled.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    validate_tokenizer(tokenizer_json)
    return cache_per_worker(spark, Transducer, tokenizer_json)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, max_tokens: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``max_tokens`` tokens) for each ``text``.

    Counts match the ``tokenizers`` library with no special tokens added. A special token that appears literally in
    a text counts as one token. Null and empty texts have zero bytes and tokens. Rows are processed independently
    with no shuffle, so ids, duplicate rows and other columns do not affect the result.
    """
    get_transducer = load_transducer(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> dict:
        n_tokens = get_transducer().count(texts.to_pylist())
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > max_tokens,
        }

    return with_struct_fields(
        docs,
        map_slices(
            count_batch,
            "n_bytes long, n_tokens long, over_limit boolean",
            to_valid_utf8(),
        ),
    )
