import random
from itertools import pairwise

import pytest
from pyspark.sql.types import StructType

from tallyline.operators.components import find_connected_components
from tests.support import assert_rows, make_df, session_setting


def make_edges_df(spark, node_type: str, edges):
    return make_df(
        spark, StructType.fromDDL(f"one {node_type}, other {node_type}"), edges
    )


def reference_roots(edges) -> dict:
    roots = {node: node for edge in edges for node in edge}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


@pytest.mark.parametrize(
    ("kind", "name"),
    [("long", int), ("string", lambda node: f"{'zé😀'[node % 3]}{node}")],
)
def test_finds_components_spanning_multiple_arrow_batches(spark, kind, name):
    rng = random.Random(kind)
    path_edges = pairwise(rng.sample(range(60), 60))
    star_edges = [(999, leaf) for leaf in range(800, 999)]
    sparse_edges = [rng.choices(range(-300, 0), k=2) for _ in range(170)]
    edges = [
        (name(src), name(dst))
        for src, dst in (*path_edges, *star_edges, *sparse_edges, *sparse_edges[:20])
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert_rows(
            find_connected_components(make_edges_df(spark, kind, edges)),
            reference_roots(edges).items(),
        )


def test_handles_self_loops_and_null_endpoints(spark):
    edges = [(1, 1), (2, None), (None, None), (5, 5), (5, 4), (4, 3), (3, 3)]
    assert_rows(
        find_connected_components(make_edges_df(spark, "long", edges)),
        [(1, 1), (2, 2), (3, 3), (4, 3), (5, 3)],
    )


def test_no_edges(spark):
    assert find_connected_components(make_edges_df(spark, "long", [])).collect() == []
