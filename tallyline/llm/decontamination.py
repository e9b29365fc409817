"""Benchmark decontamination: find documents containing exact or approximate matches of benchmark passages."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.execution import materialize, create_small_df
from tallyline.llm.columns import (
    MAX_BROADCAST_ENTRIES,
    LookupTable,
    map_slices,
    cache_per_worker,
    iter_slices,
    to_valid_utf8,
    with_struct_fields,
)
from tallyline.llm.qgram_search import NormalizedTexts, PassageIndex
from tallyline.llm.texts import folding

_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, start long, end long, edits long"
)

# Called in a task to load the index for one block of passages, along with each passage's item ID.
_IndexLoader = Callable[[], tuple[PassageIndex, pa.Array]]


@dataclass(frozen=True)
class LeakSearchSettings:
    """Settings for splitting benchmark items into passages and matching them against documents.

    Items are split into sliding windows of ``passage_chars`` characters (about 13 words), ``stride`` apart.
    A shorter item is a single passage; items under ``min_chars`` are skipped as too common to indicate a leak.
    Matching ignores case, punctuation and whitespace, and allows an edit distance of ``error_rate`` times the
    passage length. Executors hold ``block_passages`` passages at a time, so larger benchmarks need multiple passes.
    """

    passage_chars: int = 80
    stride: int = 20
    min_chars: int = 30
    error_rate: float = 0.1
    q: int = 8
    block_passages: int = 50_000

    def __post_init__(self):
        if (
            not self.q <= self.min_chars <= self.passage_chars
            or self.passage_chars * self.error_rate > 1000
        ):
            raise ValueError("passages must hold a q-gram and allow at most 1000 edits")

    def passages(self, text: str) -> list[str]:
        last_start = max(len(text) - self.passage_chars, 0)
        starts = (
            [*range(0, last_start, self.stride), last_start]
            if len(text) >= self.min_chars
            else []
        )
        return [text[start : start + self.passage_chars] for start in starts]


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Find documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``) that share a passage.

    Returns one row per pair with ``doc_id``, ``text_hash``, ``item_id``, ``start`` and ``end`` (code point offsets
    spanning the item's matches in the text) and ``edits`` (the minimum edit distance). A passage shared by several
    items is attributed to the lowest ID. Null and empty texts never match, null IDs are preserved, and duplicate
    rows are counted once.
    """
    return _find_leaks_in_blocks(docs_df, _build_index_loaders(benchmark_df, settings))


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (number of matched benchmark items) and ``min_edits`` (null if no match).

    Each row is flagged based on its own text, even if its ID is null or duplicated. An empty benchmark flags nothing.

    If the benchmark fits in one block, the corpus is scanned once with no shuffle. Otherwise, matches are
    aggregated first and joined back to the documents. Both paths give the same result.
    """
    index_loaders = _build_index_loaders(benchmark_df, settings)
    if len(index_loaders) == 1:
        schema_ddl = "contaminated boolean, n_items long, min_edits long"
        return with_struct_fields(
            docs_df,
            map_slices(
                partial(_flag_slice, index_loaders[0]), schema_ddl, to_valid_utf8()
            ),
        )

    leaks_by_doc = _find_leaks_in_blocks(docs_df, index_loaders).groupBy(
        F.struct("doc_id", "text_hash").alias("identity")
    )
    summary = F.struct(F.count("*").alias("n_items"), F.min("edits").alias("min_edits"))
    docs_df, leak_col = LookupTable(
        leaks_by_doc.agg(summary.alias("leak")), max_broadcast
    ).attach(docs_df, _document_key())
    flags = {
        "contaminated": F.col(leak_col).isNotNull(),
        "n_items": F.coalesce(F.col(leak_col)["n_items"], F.lit(0)),
        "min_edits": F.col(leak_col)["min_edits"],
    }
    return docs_df.withColumns(flags).drop(leak_col)


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(to_valid_utf8()).alias("text_hash"),
    )


def _distinct_passages(
    benchmark_df: DataFrame, settings: LeakSearchSettings
) -> DataFrame:
    get_folding_table = cache_per_worker(benchmark_df.sparkSession, folding, True)

    def split_passages(texts: pa.Array) -> dict:
        return {
            "passages": list(
                map(
                    settings.passages,
                    NormalizedTexts(texts, get_folding_table(), gap=1).strings(),
                )
            )
        }

    passage = F.explode(
        map_slices(split_passages, "passages array<string>", to_valid_utf8())[
            "passages"
        ]
    )
    passages_df = benchmark_df.select(
        F.col("item_id").cast("long"), passage.alias("passage")
    )
    return passages_df.groupBy("passage").agg(F.min("item_id").alias("item_id"))


def _build_index_loaders(
    benchmark_df: DataFrame, settings: LeakSearchSettings
) -> list[_IndexLoader]:
    def build_index(block: pa.Table) -> tuple[PassageIndex, pa.Array]:
        index = PassageIndex(
            block["passage"].to_pylist(), settings.q, settings.error_rate
        )
        return index, block["item_id"].combine_chunks()

    passages_df = materialize(_distinct_passages(benchmark_df, settings), "passages")
    num_blocks = math.ceil(passages_df.count() / settings.block_passages)
    blocks = (
        passages_df.filter(
            F.pmod(F.xxhash64("passage"), F.lit(num_blocks)) == i
        ).toArrow()
        for i in range(num_blocks)
    )
    return [
        cache_per_worker(benchmark_df.sparkSession, build_index, block)
        for block in blocks
        if len(block)
    ]


def _find_leaks_in_blocks(
    docs_df: DataFrame, index_loaders: list[_IndexLoader]
) -> DataFrame:
    texts_df = docs_df.select(
        _document_key().alias("identity"), to_valid_utf8().alias("text")
    ).select("identity.*", "text")
    matches_df = create_small_df(
        docs_df.sparkSession, [], StructType.fromDDL(_MATCH_SCHEMA)
    )
    for loader in index_loaders:
        matches_df = matches_df.union(
            materialize(
                texts_df.mapInArrow(partial(_match_batches, loader), _MATCH_SCHEMA),
                "leaks",
            )
        )
    grouped_matches = matches_df.groupBy("doc_id", "text_hash", "item_id")
    return grouped_matches.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )


def _match_batches(
    block: _IndexLoader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index, item_ids = block()
        for row_slice in iter_slices(batch["text"]):
            for matches in index.search(batch["text"][row_slice]):
                doc_keys = (
                    batch[row_slice].drop_columns("text").take(matches.pop("text"))
                )
                matched_ids = item_ids.take(matches.pop("passage"))
                yield pa.record_batch(
                    {
                        "doc_id": doc_keys[0],
                        "text_hash": doc_keys[1],
                        "item_id": matched_ids,
                        **matches,
                    }
                )


def _flag_slice(block: _IndexLoader, texts: pa.Array) -> dict:
    index, item_ids = block()
    edits_by_item: list[dict] = [{} for _ in range(len(texts))]
    for matches in index.search(texts):
        matched_ids = item_ids.take(matches["passage"]).to_pylist()
        for text_idx, item_id, edits in zip(
            matches["text"].tolist(),
            matched_ids,
            matches["edits"].tolist(),
            strict=True,
        ):
            edits_by_item[text_idx][item_id] = min(
                edits, edits_by_item[text_idx].get(item_id, edits)
            )
    return {
        "contaminated": list(map(bool, edits_by_item)),
        "n_items": list(map(len, edits_by_item)),
        "min_edits": [
            min(doc_edits.values(), default=None) for doc_edits in edits_by_item
        ],
    }
