"""Test the skew-handling helpers that distribute large groups and graphs across tasks."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.llm import key_filter
from salesloom.llm.components import EDGE_SCHEMA, connected_components
from salesloom.llm.hot_groups import SortedGroups, join_salted
from salesloom.session import with_settings
from tests.llm.support import row_multiset


@pytest.fixture
def many_tasks(spark):
    """Keep small inputs split across many partitions and Arrow batches, with auto-broadcast off."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with with_settings(spark, settings):
        yield


def test_salted_join_distributes_hot_key_and_matches_nulls(spark, many_tasks):
    skewed_df = spark.range(8000).selectExpr(
        "id", "if(id < 7000, 1L, nullif(id % 4, 0)) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(1, "hot"), (None, "null"), (2, "two")], "key long, name string"
    )
    joined_df = join_salted(skewed_df, lookup_df, ["key"], ["id"], "left")
    joined_df = joined_df.withColumn("task", F.spark_partition_id())
    assert row_multiset(joined_df, "name") == {
        ("hot",): 7250,
        ("null",): 250,
        ("two",): 250,
        (None,): 250,
    }
    assert max(row_multiset(joined_df, "task").values()) < 1500


def test_running_weights_and_quantiles_are_correct_across_partitions(spark, many_tasks):
    rng = random.Random(1)
    weights_by_key = {"big": [rng.randint(1, 9) for _ in range(900)], "one": [5]}
    rows = [
        (key, n, weight)
        for key, weights in weights_by_key.items()
        for n, weight in enumerate(weights)
    ]
    rng.shuffle(rows)
    groups = SortedGroups(
        spark.createDataFrame(rows, "key string, n int, weight long"), ["key"], ["n"]
    )
    prefix_sums = {
        key: list(accumulate(weights, initial=0))
        for key, weights in weights_by_key.items()
    }
    expected = [(key, n, prefix_sums[key][n]) for key, n, _ in rows]
    assert row_multiset(
        groups.with_running_weight(), "key", "n", "weight_before"
    ) == row_multiset(expected)
    medians = [
        (key, np.searchsorted(sums, sums[-1] / 2) - 1)
        for key, sums in prefix_sums.items()
    ]
    assert row_multiset(groups.quantile_rows(F.lit(0.5)), "key", "n") == row_multiset(
        medians
    )


def test_connected_components_on_long_path_shuffled_path_and_star_graphs(
    spark, many_tasks
):
    shuffled_nodes = random.Random(2).sample(range(-300, -200), 100)
    components = [
        list(zip(range(100), range(1, 101))),
        list(zip(shuffled_nodes, shuffled_nodes[1:])),
        [(leaf, 2000) for leaf in range(1000, 1100)],
    ]
    edges = [(max(edge), min(edge)) for component in components for edge in component]
    roots_df = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    component_nodes = [
        sorted({node for edge in component for node in edge})
        for component in components
    ]
    assert row_multiset(roots_df, "node", "root") == row_multiset(
        (node, nodes[0]) for nodes in component_nodes for node in nodes[1:]
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(50_000).selectExpr("xxhash64(id) AS key")
    membership_filter = key_filter.broadcast_filter(keys_df, "key").value
    absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 50_000)
    assert key_filter.might_contain(
        membership_filter, keys_df.toArrow()["key"].to_numpy()
    ).all()
    assert key_filter.might_contain(membership_filter, absent_keys).mean() < 0.01
