import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import near_duplicates
from tallyline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tallyline.llm.queries import duplicate_components
from tallyline.llm.shingles import (
    SimilaritySettings,
    compute_minhash_bands,
    compute_shingle_sets,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows, table_rows


def reference_components(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Compute ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` using all-pairs Jaccard similarity."""
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    min_id_by_group = {}
    for doc_id, group in sorted(
        (row[0], group)
        for row, group in zip(rows, groups, strict=True)
        if row[0] is not None
    ):
        min_id_by_group.setdefault(group, doc_id)
    component_ids = [min_id_by_group.get(group) for group in groups]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    ]


def select_component_columns(grouped_df):
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def test_sample_corpus_matches_all_pairs_reference(spark, tiny):
    rows = [(doc["doc_id"], doc["text"]) for doc in table_rows(tiny, "documents")]
    assert_rows(duplicate_components(spark, tiny), reference_components(rows, 2))


def test_skewed_buckets_preserve_components_across_tiles_and_joins(spark):
    """Cover a cluster near the similarity threshold, a transitive chain, and a pair exactly at the threshold."""
    rng = random.Random(0)
    base_words = generate_words(60, "base")
    cluster = []
    for variant in range(150):
        changed_positions = rng.sample(range(0, 48, 3), rng.randint(2, 9))
        cluster.append(
            " ".join(
                f"own{i}x{variant % 4}" if i in changed_positions else word
                for i, word in enumerate(base_words)
            )
        )
    chain = [
        " ".join(generate_words(200, "chain")[start : start + 50])
        for start in range(0, 100, 5)
    ]
    boundary_texts = [
        " ".join(generate_words(count, seed))
        for seed, counts in (("on", (11, 9)), ("off", (10, 8)))
        for count in counts
    ]
    texts = cluster + chain + boundary_texts + [cluster[0]] * 80
    rng.shuffle(texts)

    expected = reference_components(list(enumerate(texts)), 2)
    assert 10 < sum(kept for *_, kept in expected) < 120
    grouped_df = group_near_duplicates(
        documents(spark, texts),
        SimilaritySettings(2),
        max_broadcast=0,
        block_shingles=4000,
    )
    assert_rows(select_component_columns(grouped_df), expected)


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    template = prose(100, "template")
    suffixes = [prose(3 if i < 3 else 18 if i < 60 else 30, i) for i in range(300)]
    texts = [f"{template} {suffix}" for suffix in suffixes] + [
        f"{template} {suffixes[-1]} again"
    ]
    original_links_in_tiles = near_duplicates._links_in_tiles
    tile_row_counts = []

    def spy_links_in_tiles(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links_in_tiles(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    grouped_df = group_near_duplicates(documents(spark, texts), block_shingles=1000)
    assert_rows(
        select_component_columns(grouped_df),
        reference_components(list(enumerate(texts)), 5),
    )
    # With four texts per block, an all-pairs comparison would replicate each text to about 70 tiles.
    assert tile_row_counts[0] < 10 * len(texts)


def test_minhash_band_collision_rate_matches_theory():
    texts = [
        " ".join(words)
        for seed in range(400)
        for words in (generate_words(100, seed)[:90], generate_words(100, seed)[10:])
    ]
    bands = compute_minhash_bands(
        *compute_shingle_sets(pa.array(texts), 1), SimilaritySettings()
    )
    collision_counts = (bands[::2] == bands[1::2]).sum(axis=1)
    collision_prob = 0.8**5
    assert collision_counts.min() >= 2
    assert collision_counts.mean() == pytest.approx(32 * collision_prob, rel=0.05)
    assert np.var(collision_counts) == pytest.approx(
        32 * collision_prob * (1 - collision_prob), rel=0.25
    )


LONG_TEXT = prose(90_000, "long")
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    (30, LONG_TEXT),
    (29, f"{LONG_TEXT} more"),
    (None, LONG_TEXT),
    (None, "no id at all"),
    (40, "Two  Words"),
    (40, "Two  Words"),
    (40, "two\nwords"),
    (40, "the same id but other words"),
    (41, "É"),
]


def test_groups_edge_case_rows(spark):
    grouped_df = group_near_duplicates(
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS), "kept", "component_id"
        )
    ).cache()
    assert_rows(
        select_component_columns(grouped_df), reference_components(EDGE_CASE_ROWS, 5)
    )
    assert_conflicting_columns_preserved(grouped_df)
    grouped_df.unpersist()


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS), "kept", "root", "_rank"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    blank_rows = list(enumerate(EDGE_CASE_TEXTS[:3], len(EDGE_CASE_TEXTS)))
    other_retained_rows = [EDGE_CASE_ROWS[i] for i in (-8, -6, -5, -2, -1)]
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [*enumerate(EDGE_CASE_TEXTS), *blank_rows, *other_retained_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
