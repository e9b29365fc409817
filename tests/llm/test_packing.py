import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm.packing import (
    PackingSettings,
    Piece,
    assemble_sequences,
    pack_harmonic,
    pack_documents,
)
from tallyline.llm.queries import packed_pieces
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import table_rows


def make_unsplit_pieces(lengths) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def group_rows(rows, group_col: str, sort_col: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_col]):
        groups[row[group_col]].append(row)
    return groups


@given(
    st.lists(st.integers(1, 150), max_size=60), st.integers(0, 64), st.integers(0, 8)
)
def test_packs_each_token_once_within_sequence_capacity(
    lengths, max_slack, num_classes
):
    sequences = list(
        pack_harmonic(
            make_unsplit_pieces(lengths),
            PackingSettings(64, classes=num_classes, max_slack=max_slack),
        )
    )
    assert all(
        0 < sum(len(piece.ids) for piece in sequence) <= 64 for sequence in sequences
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    tokens = sorted((piece.doc_id, token) for piece in pieces for token in piece.ids)
    assert tokens == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]


def test_size_class_k_packs_k_pieces_per_sequence():
    def get_packed_lengths(max_slack: int) -> list[list[int]]:
        sequences = pack_harmonic(
            make_unsplit_pieces([31, 16, 30, 20, 21, 2, 17, 25]),
            PackingSettings(60, 1, 4, max_slack),
        )
        return [[len(piece.ids) for piece in sequence] for sequence in sequences]

    assert get_packed_lengths(max_slack=60) == [[31], [30, 21], [16, 20, 17], [2, 25]]
    assert get_packed_lengths(max_slack=4) == [
        [30, 30],
        [16, 20, 20],
        [1, 1, 2, 5, 17, 20],
    ]


def test_packs_entire_sample_corpus_with_low_padding(spark, tiny, library_ids):
    pieces = packed_pieces(spark, tiny).collect()
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc in table_rows(tiny, "documents"):
        ids, doc_pieces = (
            np.array([*library_ids(doc["text"]), 1], "<u4"),
            pieces_by_doc[doc["doc_id"]],
        )
        assert [*(piece.start for piece in doc_pieces), len(ids)] == list(
            accumulate((p.length for p in doc_pieces), initial=0)
        )
        for piece in doc_pieces:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[piece.start :][: piece.length]),
            )
    sequences = group_rows(pieces, "sequence_id", "offset")
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert offsets == [piece.offset for piece in sequence] and total_length <= 2048
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(sequences)


def test_edge_case_rows_round_trip_across_partitions(spark, library_ids):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(7, prose(900, 0))] * 2
    pieces_df = pack_documents(
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, rows), "ids", "start"
        ).coalesce(3)
    ).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    actual = []
    for piece in pieces_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
        actual += [
            (piece.doc_id or 0, *token)
            for token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
        ]
    pieces_df.unpersist()
    expected = [
        (doc_id or 0, pos, token)
        for doc_id, text in rows
        for pos, token in enumerate([*library_ids(text), 1])
    ]
    assert sorted(actual) == sorted(expected)
    assert pack_documents(documents(spark, [])).collect() == []


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 0, 3, bytes(12)), (1, 3, 1, b"last"), (1, 0, 3, bytes(12))]
    sequences_df = assemble_sequences(
        table(spark, "sequence_id long, offset long, length long, ids binary", rows),
        8,
        7,
    )
    assert sorted(row.ids for row in sequences_df.collect()) == [
        bytes(12) + b"\7\0\0\0" * 5,
        bytes(12) + b"last",
    ]
