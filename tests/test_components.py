"""Tests for connected components on skewed graphs and the underlying salted join."""

import pytest
from pyspark.sql.functions import col, lit

from gaugebook.operators.components import connected_components
from gaugebook.operators.skew import HOT_KEY_THRESHOLD_CONF, salted_left_join
from tests.compare import assert_rows
from tests.rows import make_df
from tests.work import counted_work, settings

SPOKE_COUNT = 6000
NO_AQE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    HOT_KEY_THRESHOLD_CONF: "200",
}


@pytest.mark.parametrize(
    "hub", [1, SPOKE_COUNT + 2], ids=["below its spokes", "above its spokes"]
)
def test_hub_edges_are_distributed_across_tasks(spark, tmp_path, hub):
    spokes = spark.range(2, SPOKE_COUNT + 2).select(
        col("id").alias("a"), lit(hub).cast("bigint").alias("b")
    )
    edges = spokes.union(
        make_df(spark, "a bigint, b bigint", [(0, hub), (-1, -2), (-5, -5), (None, 3)])
    )
    with settings(spark, NO_AQE_SETTINGS), counted_work(spark, tmp_path) as metrics:
        roots = connected_components(edges)
    assert_rows(
        roots, [(-1, -2), (hub, 0), *((node, 0) for node in range(2, SPOKE_COUNT + 2))]
    )
    assert metrics["busiest"] < SPOKE_COUNT / 2


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).isEmpty()


@pytest.mark.parametrize("limit", ["2", "100"], ids=["salted", "plain"])
def test_salted_left_join_preserves_duplicate_unmatched_and_null_keys(spark, limit):
    rows = [("hot", i // 2) for i in range(20)] + [("unknown", 1), (None, 2)]
    lookup = make_df(
        spark, "name string, found int", [("hot", 7), ("unused", 8), (None, 9)]
    )
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: limit}):
        joined = salted_left_join(
            make_df(spark, "name string, value int", rows), lookup, ["name"], 20
        )
    assert_rows(
        joined, [(name, value, 7 if name == "hot" else None) for name, value in rows]
    )
