import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    find_boilerplate_lines,
)
from tallyline.llm.queries import quality_verdicts
from tallyline.llm.text_statistics import text_statistics
from tallyline.llm.texts import Words
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import table_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


def assert_base_rules(row, text: str | None) -> None:
    expected = plain_statistics(text or "")
    assert {name: row[name] for name in expected} == expected
    assert row.base_failed == (
        row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
    )
    assert not (row.base_failed and row.kept)


TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "b ",
    "a b a b a ",
    "\n",
    "\n",
    "\r",
    "é|",
    "\x00",
    "\x1c",
    "\u00a0",
    "12345678",
    "123456789 ",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_statistics_match_reference_implementation(texts):
    stats = text_statistics(pa.array(texts), Words(pa.array(texts)))
    assert pa.table(stats).to_pylist() == list(map(plain_statistics, texts))


def test_sample_corpus_has_exact_statistics_and_retains_good_documents(spark, small):
    good_doc_ids = {
        label["doc_id"] for label in table_rows(small, "labels") if label["quality"]
    }
    texts = {doc["doc_id"]: doc["text"] for doc in table_rows(small, "documents")}
    rows = quality_verdicts(spark, small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert_base_rules(row, texts[row.doc_id])
    kept_flags = [
        row.kept for row in rows if row.doc_id in good_doc_ids and not row.base_failed
    ]
    assert sum(kept_flags) > 0.98 * len(kept_flags)


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_removes_host_boilerplate_and_rejects_documents_left_too_short(
    spark, max_broadcast
):
    banner = f"Copyright 2024 {prose(50, 'banner')}"
    variants = [
        banner,
        banner.upper(),
        f" {banner.replace(' ', '  ')}\r",
        banner.replace("2024", "1999"),
        banner,
    ]
    cases = [
        (f"{prose(30, i)}\n\n{line}", "a", f"{prose(30, i)}\n", True)
        for i, line in enumerate(variants)
    ]
    cases += [
        (f"{banner}\n{prose(9, 'few')}", "a", prose(9, "few"), False),
        (f"{banner}\n{prose(12, 'small share')}", "a", prose(12, "small share"), False),
        *(
            (f"{banner}\n{prose(9, i)}", "b", f"{banner}\n{prose(9, i)}", True)
            for i in range(5)
        ),
        *((f"Home\n{prose(10, i)}\nhome", None, prose(10, i), True) for i in range(6)),
        *[(prose(20, "copied"), "a", prose(20, "copied"), True)] * 20,
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, None, host) for i, (text, host, *_) in enumerate(cases)],
    )
    rows = collect_sorted(apply_quality_rules(docs_df, max_broadcast=max_broadcast))
    assert [(row.text, row.kept) for row in rows] == [case[2:] for case in cases]
    assert (
        rows[0].n_removed_lines,
        rows[0].n_removed_words,
        rows[12].n_removed_lines,
    ) == (1, 52, 2)


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    docs_df = documents(
        spark,
        [
            f"{prose(3, i)}\n{'often' if i < 11 else 'seldom' * (i < 21)}"
            for i in range(100)
        ],
    )
    assert [
        row.documents
        for row in find_boilerplate_lines(
            docs_df, QualityRules(line_share=0.1)
        ).collect()
    ] == [11]
    assert (
        find_boilerplate_lines(
            docs_df, QualityRules(line_share=0.5, max_line_limit=9)
        ).count()
        == 2
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, prose(100_000, "long"), "again " * 50]
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(None, text) for text in texts * 2])
    result_df = apply_quality_rules(
        with_conflicting_columns(docs_df, "kept", "n_words", "host", "line", "document")
    )
    assert_conflicting_columns_preserved(result_df)
    rows = result_df.collect()
    assert Counter(row.text for row in rows) == Counter(
        text or "" for text in texts * 2
    )
    for row in rows:
        assert_base_rules(row, row.text)
    assert apply_quality_rules(documents(spark, [])).collect() == []
