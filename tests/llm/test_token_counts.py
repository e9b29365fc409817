import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.queries import token_counts
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.transducer import CHUNK_CHARS, Transducer, compose_prefixes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, table_rows

# Contractions and near misses, special tokens, combining characters, and letters with unusual lowercase mappings.
EDGE_CASE_FRAGMENTS = [
    "'",
    "'",
    "s",
    "R",
    "e",
    "l",
    "ll",
    "v",
    " ",
    "!",
    "1",
    "½",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "the",
]
EDGE_CASE_FRAGMENTS += [
    "\u0301",
    "\u0338",
    "\u1100",
    "\u1161",
    "İ",
    "Σ",
    "\u212a",
    "\x1c",
    "\x85",
    "\u200b",
]
EDGE_CASE_FRAGMENTS += ["😀", "</w>", "a" * 70]


@pytest.fixture(scope="module")
def transducer(tokenizer_path):
    return Transducer(tokenizer_path.read_text("utf-8"))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_ids_and_counts_match_reference_tokenizer(transducer, library_ids, texts):
    expected = list(map(library_ids, texts))
    assert [ids.tolist() for ids in transducer.encode(texts)] == expected
    assert transducer.count(texts).tolist() == list(map(len, expected))


def test_encodes_words_spanning_multiple_chunks(transducer, library_ids):
    units = ("a", "ha", "!", ".", "=-", "😂", "lol")
    repetitive_texts = [
        prefix + unit * (5 * CHUNK_CHARS) for unit in units for prefix in ("", "x")
    ]
    texts = [*repetitive_texts, prose(500, 0).replace(" ", "")]
    assert [ids.tolist() for ids in transducer.encode(texts)] == list(
        map(library_ids, texts)
    )


def test_encodes_correctly_when_transition_table_resets_mid_text(
    tokenizer_path, library_ids
):
    text = f"{prose(300, 0).replace(' ', '')} " * 400
    capped_transducer = Transducer(
        tokenizer_path.read_text("utf-8"), max_transitions=10
    )
    assert capped_transducer.encode([text])[0].tolist() == library_ids(text)


def test_prefix_scan_matches_sequential_composition():
    successors, counts = np.random.default_rng(0).integers(3, size=(2, 37, 3))
    composed, totals = compose_prefixes(successors, counts)
    for start_state in range(3):
        state, total = start_state, 0
        for chunk in range(37):
            state, total = successors[chunk, state], total + counts[chunk, state]
            assert (composed[chunk, start_state], totals[chunk, start_state]) == (
                state,
                total,
            )


def test_sample_corpus_counts_match_reference(spark, tiny, library_ids):
    sizes = [
        (d["doc_id"], len(d["text"].encode()), len(library_ids(d["text"])))
        for d in table_rows(tiny, "documents")
    ]
    assert_rows(token_counts(spark, tiny), [(*size, size[2] > 2048) for size in sizes])


def test_handles_edge_case_rows_and_empty_input(spark, library_ids):
    texts = [*EDGE_CASE_TEXTS, "a " * 2048, "a " * 2049, "a " * 2049]
    counts_df = count_tokens(
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, [(None, text) for text in texts]), "n_tokens"
        )
    )
    sizes = [
        (text, len((text or "").encode()), len(library_ids(text))) for text in texts
    ]
    expected = [(*size, size[2] > 2048) for size in sizes]
    assert_rows(counts_df.select("text", "n_bytes", "n_tokens", "over_limit"), expected)
    assert_conflicting_columns_preserved(counts_df)
    assert count_tokens(documents(spark, [])).collect() == []
    assert count_tokens(
        spark.sql("SELECT string(x'61FF') AS text")
    ).first().n_tokens == len(library_ids("a\ufffd"))


def test_rejects_unsupported_tokenizer(spark, tokenizer_path):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(
            documents(spark, []), str(tokenizer_path.with_name("byte_bpe_50k.json"))
        )
