"""Near-duplicate detection by MinHash with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

1. Identical texts are deduplicated into one node, and each node gets small MinHash bands.
2. Every pair of bands is the key of an LSH table. Each bucket picks its most representative member as its pivot,
   and the members of all buckets with the same pivot form a pivot group. Every candidate pair is in some group.
3. Each node is compared with one pivot, which connects a large cluster of duplicates in linear time.
4. Members that are still unconnected are compared with the rest of their group in tiles (block pairs) of bounded
   size. In skewed groups, most comparisons are first pruned by counting the shingles unique to each member.
5. Connected components are computed from the resulting edges.

All comparisons use full shingle sets. No step enumerates a bucket's pairs or caps its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.arrays import from_tensor, to_list_array
from tallyline.execution import materialize
from tallyline.llm.columns import (
    MAX_BROADCAST_ENTRIES,
    LookupTable,
    broadcast_if_small,
    map_slices,
    prepare_join_side,
    to_valid_utf8,
)
from tallyline.llm.shingles import (
    SimilaritySettings,
    compute_minhash_bands,
    compute_shingle_sets,
    find_spanning_edges,
)
from tallyline.operators.components import find_connected_components
from tallyline.operators.ordering import first_per_key

# A tile compares two blocks of about this many shingles. A fixed overhead per set also bounds the row count.
BLOCK_SHINGLES = 200_000
_SET_OVERHEAD = 100

# Above this many blocks of unconnected members, counting their shingles costs less than the tiles it can prune.
_SKEW_THRESHOLD_BLOCKS = 4
_UNLINKABLE = -1

# Number of node ids that take as much memory as one broadcast entry.
_NODES_PER_ENTRY = 4


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's lowest ``doc_id``) and ``kept`` (whether the row has that id).

    A text that is null or has no words has no shingles and forms its own component. Rows are matched on text only:
    duplicate rows get identical results, and sharing an id does not connect rows. ``component_id`` is null only if
    the component has no non-null id.
    """
    texts = _assign_components(docs, similarity, max_broadcast, block_shingles)
    by_digest = texts.select(
        "digest", F.struct("n_shingles", "component_id").alias("facts")
    )
    docs, lookup_col = LookupTable(by_digest, max_broadcast=0).attach(
        docs, _text_digest()
    )
    component_id = F.coalesce(F.col(lookup_col)["component_id"], "doc_id")
    output_cols = {
        "n_shingles": F.coalesce(F.col(lookup_col)["n_shingles"], F.lit(0)),
        "component_id": component_id,
        "kept": F.col("doc_id").eqNullSafe(component_id),
    }
    return docs.withColumns(output_cols).drop(lookup_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one full row per ``group_near_duplicates`` component, even if rows or ids are duplicated.

    Keeps the row with the lowest ``doc_id`` (nulls last), breaking ties by lowest text. Rows with no words are all kept.
    """
    duplicates = _assign_components(
        docs, similarity, max_broadcast, block_shingles
    ).filter("copies > 1 OR root IS NOT NULL")
    component = F.struct(F.coalesce("root", "node").alias("root"), "component_id")
    rows, lookup_col = LookupTable(
        duplicates.select("digest", component.alias("facts")), max_broadcast
    ).attach(docs, _text_digest())

    min_id_rows = rows.filter(
        F.col(lookup_col).isNotNull()
        & F.col("doc_id").eqNullSafe(F.col(lookup_col)["component_id"])
    )
    deduplicated = first_per_key(
        min_id_rows.select(F.struct("*").alias("row")),
        [f"row.{lookup_col}.root"],
        ["row.text"],
    )
    return (
        rows.filter(F.col(lookup_col).isNull())
        .union(deduplicated.select("row.*"))
        .drop(lookup_col)
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(to_valid_utf8()))


def _distinct_texts(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign a ``node`` id to each distinct text that has words. Exact duplicates are combined before the shuffle."""

    def compute_sketches(texts: pa.Array) -> dict:
        shingles, bounds = compute_shingle_sets(texts, similarity.shingle_words)
        bands = compute_minhash_bands(shingles, bounds, similarity)
        return {"n_shingles": np.diff(bounds), "collections": from_tensor(bands)}

    sketch = map_slices(
        compute_sketches, "n_shingles long, collections array<long>", to_valid_utf8()
    )
    rows = docs.select(
        _text_digest().alias("digest"), "doc_id", sketch.alias("sketch")
    ).filter("sketch.n_shingles > 0")
    texts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    node = F.monotonically_increasing_id().alias("node")
    return materialize(
        texts.select(node, "digest", "first_id", "copies", "sketch.*"), "texts"
    )


def _assign_components(
    docs: DataFrame,
    similarity: SimilaritySettings,
    max_broadcast: int,
    block_shingles: int,
) -> DataFrame:
    """Return each distinct text with its ``component_id`` and, if it has an edge, its component's ``root`` node."""
    texts = _distinct_texts(docs, similarity)
    node_pivots = _assign_pivots(_build_lsh_keys(texts, max_broadcast), max_broadcast)
    sets = _attach_shingle_sets(
        docs, texts.join(node_pivots, "node"), similarity, max_broadcast
    )
    labelled = _label_by_pivots(sets, similarity)
    tiles = prepare_join_side(
        _assign_block_pairs(labelled, sets, similarity, max_broadcast, block_shingles),
        max_broadcast,
    )
    pivot_edges = labelled.filter("node != label").select("node", "label")
    roots = find_connected_components(
        pivot_edges.union(_links_in_tiles(tiles, sets, similarity))
    )

    members = texts.join(broadcast_if_small(roots, max_broadcast), "node")
    component_ids = prepare_join_side(
        members.groupBy("root").agg(F.min("first_id").alias("component_id")),
        max_broadcast,
    )
    node_components = prepare_join_side(
        roots.join(component_ids, "root"), max_broadcast
    )
    return texts.join(node_components, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _build_lsh_keys(texts: DataFrame, max_broadcast: int) -> DataFrame:
    """Return one row per ``node`` and potentially shared LSH ``key``, with a representativeness score (``typical``).

    A key can only be shared if both of its bands are. Bands shared by exactly the same nodes produce identical
    buckets, so only two of them are kept. A node's score increases with the number of nodes that share its bands.
    """
    node_bands = texts.select("node", F.explode("collections").alias("collection"))
    band_stats = node_bands.groupBy("collection").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("holders")
    )
    min_max_bands = F.array_distinct(F.array(F.min("collection"), F.max("collection")))
    shared_bands = (
        band_stats.filter("n > 1")
        .groupBy("holders")
        .agg(min_max_bands.alias("two"), F.sum("n").alias("weight"))
    )
    shared_bands = prepare_join_side(
        shared_bands.select(F.explode("two").alias("collection"), "weight"),
        max_broadcast,
    )

    tie_break = F.xxhash64("node") / 2.0**64
    nodes = node_bands.join(shared_bands, "collection").groupBy("node")
    nodes = nodes.agg(
        F.sort_array(F.collect_list("collection")), F.sum("weight") + tie_break
    )
    nodes = materialize(
        nodes.toDF("node", "collections", "typical").filter(F.size("collections") > 1),
        "candidates",
    )
    first_bands = nodes.select("*", F.posexplode("collections").alias("place", "first"))
    band_pairs = first_bands.withColumn(
        "second", F.explode(F.slice("collections", F.lit(1), "place"))
    )
    return band_pairs.select(
        F.xxhash64("first", "second").alias("key"), "node", "typical"
    )


def _assign_pivots(lsh_keys: DataFrame, max_broadcast: int) -> DataFrame:
    """Return each ``node`` with the ``pivots`` of its buckets (at most one per LSH table) and its ``best`` pivot.

    The best pivot is the most representative one other than the node itself, falling back to the node.
    """
    buckets = lsh_keys.groupBy("key").agg(
        F.max_by("node", "typical"), F.max("typical"), F.count("*")
    )
    pivots = prepare_join_side(
        buckets.toDF("key", "pivot", "typical", "n").filter("n > 1").drop("n"),
        max_broadcast,
    )
    best_pivot = F.coalesce(
        F.max_by("pivot", F.when(F.col("pivot") != F.col("node"), F.col("typical"))),
        "node",
    )
    nodes = lsh_keys.drop("typical").join(pivots, "key").groupBy("node")
    node_pivots = nodes.agg(
        F.collect_set("pivot").alias("pivots"), best_pivot.alias("best")
    )
    return prepare_join_side(
        node_pivots, max_broadcast, _count_broadcast_entries("pivots")
    )


def _count_broadcast_entries(pivots_col: str) -> Column:
    """Estimate a row's size in broadcast entries from the length of its pivot array."""
    return 1 + F.size(pivots_col) / _NODES_PER_ENTRY


def _attach_shingle_sets(
    docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilaritySettings,
    max_broadcast: int,
) -> DataFrame:
    """Return pivots, ``shingles`` and ``size`` for candidates only; sets for all texts would be larger than the corpus."""

    def compute_shingles(texts: pa.Array) -> dict:
        shingles, bounds = compute_shingle_sets(texts, similarity.shingle_words)
        return {"shingles": to_list_array(shingles, np.diff(bounds))}

    node_info = F.struct("node", "first_id", "pivots", "best")
    lookup = LookupTable(
        candidates.select("digest", node_info.alias("facts")),
        max_broadcast,
        _count_broadcast_entries("facts.pivots"),
    )
    rows, lookup_col = lookup.attach(docs.select("doc_id", "text"), _text_digest())
    rows = rows.select("doc_id", "text", f"{lookup_col}.*").filter(
        "node IS NOT NULL AND doc_id <=> first_id"
    )
    shingles = map_slices(compute_shingles, "shingles array<long>", to_valid_utf8())[
        "shingles"
    ]
    sets = rows.dropDuplicates(["node"]).select(
        "node", "pivots", "best", shingles.alias("shingles")
    )
    return materialize(
        sets.withColumn("size", F.size("shingles").cast("long")), "shingles"
    )


def _label_by_pivots(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return ``node``, ``pivots``, ``size`` and ``label``: the best pivot if it matches the node, otherwise the node."""
    pivot_sets = sets.filter(F.array_contains("pivots", F.col("node"))).select(
        "node", "shingles", "size"
    )
    pairs = sets.join(pivot_sets.toDF("best", "other_shingles", "other_size"), "best")
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    is_match = (F.col("best") != F.col("node")) & similarity.links(
        overlap, F.col("size"), F.col("other_size")
    )
    label = F.when(is_match, F.col("best")).otherwise(F.col("node"))
    return materialize(
        pairs.select("node", "pivots", "size", label.alias("label")), "labels"
    )


def _assign_block_pairs(
    labelled: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    max_broadcast: int,
    block_shingles: int,
) -> DataFrame:
    """Assign the members of each pivot group that is not yet connected to tiles (``pivot``, ``left``, ``right``).

    A ``party`` is a subgroup whose members need no comparison with each other, such as nodes with the same label.
    All but a group's largest subgroup are hash-partitioned into the first ``loose`` blocks, and each of these blocks
    is paired with itself and every later block.
    """
    members = labelled.selectExpr(
        "explode(pivots) AS pivot", "node", "label", "label AS party", "size"
    )
    plans = _plan_blocks(members, block_shingles)
    skewed_pivots = plans.filter(F.col("loose") > _SKEW_THRESHOLD_BLOCKS).select(
        "pivot"
    )
    if not skewed_pivots.isEmpty():
        skewed_pivots = broadcast_if_small(skewed_pivots, max_broadcast)
        pruned = _prune_candidates(
            members.join(skewed_pivots, "pivot"), sets, similarity, max_broadcast
        )
        members = materialize(
            members.join(skewed_pivots, "pivot", "left_anti").unionByName(pruned),
            "members",
        )
        plans = _plan_blocks(members, block_shingles)
    members = members.join(broadcast_if_small(plans, max_broadcast), "pivot")

    node_hash = F.xxhash64("node")
    largest_subgroup_block = F.col("loose") + F.pmod(node_hash, "settled")
    block = F.when(
        F.col("party") == F.col("heaviest"), largest_subgroup_block
    ).otherwise(F.pmod(node_hash, "loose"))
    n_partners = F.when(
        F.col("block") < F.col("loose"), F.col("loose") + F.col("settled")
    ).otherwise(F.col("loose"))
    block_pairs = members.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    left = F.least("block", "partner")
    right = F.greatest("block", "partner")
    return block_pairs.select(
        "pivot", left.alias("left"), right.alias("right"), "block", "node", "label"
    )


def _plan_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Compute block counts for each pivot group with multiple subgroups.

    ``heaviest`` is the largest subgroup by load, ``settled`` its block count, and ``loose`` the block count of the rest.
    """
    load = F.sum(F.col("size") + _SET_OVERHEAD) / block_shingles
    subgroups = members.groupBy("pivot", "party").agg(load.alias("load"))
    plans = subgroups.groupBy("pivot").agg(
        F.max_by("party", "load").alias("heaviest"),
        F.ceil(F.sum("load") - F.max("load")).alias("loose"),
        F.ceil(F.max("load")).alias("settled"),
    )
    return materialize(plans.filter("loose > 0"), "plans")


def _prune_candidates(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    max_broadcast: int,
) -> DataFrame:
    """Prune candidates using each set's non-unique shingle count as an upper bound on its overlap with any other.

    Texts generated from the same template collide in the same buckets. A text is dropped if it would not match even
    a set containing only its shared shingles. Texts that cannot match a text with as many unique shingles cannot
    match each other either, so they are merged into one subgroup.
    """
    sets = sets.join(
        prepare_join_side(members.select("node"), max_broadcast), "node", "left_semi"
    )
    by_shingle = sets.select("node", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_counts = (
        by_shingle.agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy("node")
        .count()
    )
    size = F.col("size")
    n_shared = F.col("size") - F.coalesce("count", F.lit(0))
    with_counts = members.join(unique_counts, "node", "left")
    subgroup = F.when(similarity.links(n_shared, size, size), F.col("party")).otherwise(
        _UNLINKABLE
    )
    return (
        with_counts.filter(similarity.links(n_shared, size, n_shared))
        .withColumn("party", subgroup)
        .select(*members.columns)
    )


def _links_in_tiles(
    tiles: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        block, left, right, labels = (
            tile[name].to_numpy() for name in ("block", "left", "right", "label")
        )
        edges = find_spanning_edges(
            tile["shingles"].combine_chunks(),
            labels,
            block == left,
            block == right,
            similarity,
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "label"]
        )

    with_shingles = tiles.join(sets.select("node", "shingles"), "node").drop("node")
    return with_shingles.groupBy("pivot", "left", "right").applyInArrow(
        find_tile_edges, "node long, label long"
    )
