import random
import re

import pyarrow as pa
import pytest

from tallyline.llm import qgram_search
from tallyline.llm.decontamination import (
    LeakSearchSettings,
    find_leaks,
    flag_contaminated,
)
from tallyline.llm.queries import contaminated_documents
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

BENCHMARK_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from the passage to any substring of the text, using unbanded DP."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice("abc"), text[pos] + rng.choice("abc")])
            + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 20, 50])
@pytest.mark.parametrize("seed", range(4))
def test_qgram_filter_and_banded_alignment_find_all_matches(
    monkeypatch, seed, hits_at_once
):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(seed)

    def generate_noise(length: int) -> str:
        return "".join(rng.choices("abc", k=length))

    passages = [generate_noise(length) for length in (12, 20, 30, 40)] + ["ab" * 10]
    variants = (
        apply_random_edits(rng.choice(passages), rng.randrange(10), rng)
        for _ in range(80)
    )
    texts = [
        generate_noise(rng.choice([0, 15]))
        + variant
        + generate_noise(rng.choice([0, 15]))
        for variant in variants
    ]
    min_edits = {}
    for matches in qgram_search.PassageIndex(passages, q=4, error_rate=0.15).search(
        pa.array(texts)
    ):
        for match in pa.table(matches).to_pylist():
            pair = match["text"], match["passage"]
            min_edits[pair] = min(min_edits.get(pair, 99), match["edits"])
            assert (
                substring_edit_distance(
                    passages[pair[1]], texts[pair[0]][match["start"] : match["end"]]
                )
                <= match["edits"]
            )
    distances = {
        (t, p): substring_edit_distance(passages[p], texts[t])
        for t in range(len(texts))
        for p in range(len(passages))
    }
    assert min_edits == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= 0.15 * len(passages[pair[1]])
    }
    assert len(min_edits) > 20


@pytest.mark.parametrize("block_passages", [1000, 8])
def test_finds_exact_partial_and_fuzzy_matches(spark, block_passages):
    item = prose(40, "item")
    short_item = prose(7, "short")
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, item),
            (5, item),
            (2, short_item),
            (3, "yes it is"),
            (4, None),
            (None, ""),
        ],
    )
    texts = [
        f"😀 {item}. {prose(50, 'after')}",
        item.upper().replace(" ", ",\n  "),
        "".join("q" if i % 16 == 8 else char for i, char in enumerate(item)),
        f"{prose(90_000, 'long')} {item[90:190]}",
        short_item,
        f"yes it is {item[:50]}",
        item[50:100],
        prose(500, "clean"),
    ]
    leaks_df = find_leaks(
        documents(spark, texts).coalesce(1),
        benchmark_df,
        LeakSearchSettings(block_passages=block_passages),
    )
    leaks_by_doc = {row.doc_id: row for row in leaks_df.collect()}
    assert {doc_id: row.item_id for doc_id, row in leaks_by_doc.items()} == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 2,
    }
    assert (leaks_by_doc[0].start, leaks_by_doc[0].end) == (2, 2 + len(item))
    assert [leaks_by_doc[doc_id].edits for doc_id in range(4)] == [0, 0, 5, 0]


@pytest.mark.parametrize(
    ("block_passages", "max_broadcast"), [(1000, 1000), (2, 1000), (2, 0)]
)
def test_flags_rows_by_text_regardless_of_doc_id(spark, block_passages, max_broadcast):
    item = prose(20, "item")
    rows = [
        (None, item),
        (None, "clean"),
        (1, item),
        (1, item),
        (1, "clean"),
        *((2, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "contaminated", "item_id", "text_hash"
    )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(None, item)])
    flagged_df = flag_contaminated(
        docs_df.coalesce(2),
        benchmark_df,
        LeakSearchSettings(block_passages=block_passages),
        max_broadcast,
    )
    expected = [
        (*row, True, 1, 0) if row[1] == item else (*row, False, 0, None) for row in rows
    ]
    assert_rows(
        flagged_df.select("doc_id", "text", "contaminated", "n_items", "min_edits"),
        expected,
    )
    assert_conflicting_columns_preserved(flagged_df)


def test_handles_empty_inputs(spark):
    texts, no_rows = [prose(20, 0)], []
    assert (
        not flag_contaminated(
            documents(spark, texts), table(spark, BENCHMARK_SCHEMA, no_rows)
        )
        .first()
        .contaminated
    )
    assert (
        flag_contaminated(
            documents(spark, no_rows), table(spark, BENCHMARK_SCHEMA, enumerate(texts))
        ).collect()
        == []
    )


def test_flags_sample_documents_that_overlap_benchmark(spark, small):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(item["text"]) for item in table_rows(small, "benchmark")]
    texts = {
        doc["doc_id"]: normalize(doc["text"]) for doc in table_rows(small, "documents")
    }
    flagged_ids = {
        row.doc_id
        for row in contaminated_documents(spark, small).filter("contaminated").collect()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    for doc_id in flagged_ids - exact_match_ids:
        assert any(
            item[i : i + 40] in texts[doc_id]
            for item in items
            for i in range(len(item) - 40)
        )
