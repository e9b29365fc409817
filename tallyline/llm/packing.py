"""Pack tokenized documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of the sequence capacity is in size class k, and a class k sequence holds
exactly k pieces. No decision depends on other tasks' pieces, so each task packs its own partition in a streaming
pass, with no shuffle and one open sequence per class.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.llm.columns import iter_slices, to_valid_utf8
from tallyline.llm.token_counts import CONTEXT_TOKENS, load_transducer

PIECE_SCHEMA = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")

_SEQUENCE_BITS = 33
_PIECES_PER_BATCH = 2048


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. ``capacity`` is the sequence length in tokens, and ``end_id`` is the end-of-document token.

    Pieces too short for the first ``classes`` size classes are concatenated into separate sequences. A piece that
    would leave more than ``max_slack`` tokens of its slot unused is split to fill a slot of the next class. Setting
    ``max_slack=capacity`` keeps such pieces intact, at the cost of more padding.
    """

    capacity: int = CONTEXT_TOKENS
    end_id: int = 1
    classes: int = 16
    max_slack: int = 16


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize and pack each ``text``, returning one row per piece. Every token appears in exactly one piece.

    Each row has ``sequence_id``, ``offset`` in the sequence, ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens`` and ``ids`` as little-endian 32-bit integers. Offsets are contiguous from 0. Sequence ids are unique
    but not consecutive, and depend on the input partitioning, so write the result out before reusing it.

    A null or empty text produces only the end-of-document token. Each row is treated as a separate document, even
    if its id is null or duplicated. Other columns are ignored.
    """
    get_transducer = load_transducer(docs.sparkSession, tokenizer_path)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tokenize_documents() -> Iterator[Piece]:
            for batch in batches:
                for chunk in (
                    batch[row_slice].to_pydict()
                    for row_slice in iter_slices(batch["text"])
                ):
                    for doc_id, ids in zip(
                        chunk["doc_id"],
                        get_transducer().encode(chunk["text"]),
                        strict=True,
                    ):
                        yield Piece(
                            doc_id,
                            len(ids) + 1,
                            0,
                            np.append(ids, settings.end_id).astype(TOKEN_ID_DTYPE),
                        )

        rows = _iter_piece_rows(pack_harmonic(tokenize_documents(), settings))
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    pieces = docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8().alias("text")
    ).mapInArrow(pack_partition, PIECE_SCHEMA)
    partition_offset = F.shiftleft(F.spark_partition_id().cast("long"), _SEQUENCE_BITS)
    return pieces.withColumn("sequence_id", partition_offset + F.col("sequence_id"))


def assemble_sequences(
    pieces: DataFrame, capacity: int = CONTEXT_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, piece ``offsets`` and ``ids``.

    ``ids`` is padded to ``capacity`` unless the token count is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_ids = F.rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    output_ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        output_ids.alias("ids"),
    )


def pack_harmonic(
    documents: Iterable[Piece], settings: PackingSettings
) -> Iterator[list[Piece]]:
    """Pack a stream of documents. Sequences still incomplete at the end are concatenated with the short pieces."""
    open_by_class: dict[int, list[Piece]] = {}
    concat_packer = _ConcatPacker(settings.capacity)
    for document in documents:
        for piece in _split_to_size_classes(document, settings):
            size_class = settings.capacity // len(piece.ids)
            if size_class > settings.classes:
                yield from concat_packer.add(piece)
                continue
            open_by_class.setdefault(size_class, []).append(piece)
            if len(open_by_class[size_class]) == size_class:
                yield open_by_class.pop(size_class)
    for open_sequence in open_by_class.values():
        for piece in open_sequence:
            yield from concat_packer.add(piece)
    if concat_packer.pieces:
        yield concat_packer.pieces


def _split_to_size_classes(
    remainder: Piece, settings: PackingSettings
) -> Iterator[Piece]:
    while length := len(remainder.ids):
        size_class = settings.capacity // length
        if (
            not size_class
            or settings.capacity // size_class - length > settings.max_slack
        ):
            length = settings.capacity // (size_class + 1)
        piece, remainder = remainder.cut(length)
        yield piece


class _ConcatPacker:
    """Concatenates pieces of any length into one open sequence, splitting any piece that overflows it."""

    def __init__(self, capacity: int):
        self.pieces: list[Piece] = []
        self._capacity = self._room = capacity

    def add(self, remainder: Piece) -> Iterator[list[Piece]]:
        while len(remainder.ids):
            piece, remainder = remainder.cut(self._room)
            self.pieces.append(piece)
            self._room -= len(piece.ids)
            if not self._room:
                yield self.pieces
                self.pieces, self._room = [], self._capacity


def _iter_piece_rows(sequences: Iterable[list[Piece]]) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences):
        offset = 0
        for piece in sequence:
            yield sequence_id, offset, piece.doc_id, piece.start, len(
                piece.ids
            ), piece.doc_tokens, piece.ids.tobytes()
            offset += len(piece.ids)
