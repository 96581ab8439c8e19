"""Test prefix sums, salted joins and connected components against reference implementations."""

import random
from bisect import bisect_right

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.corpora import reference_components
from tests.support.comparing import assert_rows, row_multiset
from tests.support.settings import session_settings
from tillshift.llm.toolkit.components import connected_components, merge_roots
from tillshift.llm.toolkit.prefix import search_sorted, with_prefix_sums
from tillshift.llm.toolkit.skew import join_salted

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_prefix_sums_carry_across_range_partitions_within_a_group(spark):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN id % 7 END AS kind", "id % 11 AS amount"
    )
    preceding_window = (
        Window.partitionBy("kind")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "before", F.zeroifnull(F.sum("amount").over(preceding_window))
    )
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assert row_multiset(
            with_prefix_sums(df, [F.desc("id")], {"before": "amount"}, ["kind"])
        ) == row_multiset(expected_df)


def test_search_sorted_matches_bisect_right(spark):
    boundaries = [2, 3, 3, 8, 13]
    result_df = spark.range(15).select(
        "id", search_sorted(boundaries, F.col("id")), search_sorted([], F.col("id"))
    )
    assert_rows(
        result_df, [(value, bisect_right(boundaries, value), 0) for value in range(15)]
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    lookup_df = (
        skewed_df.filter("key != 1").groupBy("key").agg(F.count("*").alias("size"))
    )
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        joined_df = join_salted(skewed_df, lookup_df, ["key"], "id", "left")
        assert row_multiset(joined_df) == row_multiset(
            skewed_df.join(lookup_df, "key", "left")
        )
        partition_counts = (
            joined_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 2000


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((i, i + 1) for i in range(100, 160)),
        (7000, 7000),
    ]
    edges += [(999, leaf) for leaf in range(200, 500)] + [
        tuple(rng.sample(range(-200, 0), 2)) for _ in range(120)
    ]
    nodes = {node for edge in edges for node in edge} - {7000}
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, target long")
    )
    assert dict(components_df.collect()) == reference_components(
        nodes, [edge for edge in edges if 7000 not in edge]
    )


@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_merge_roots_matches_reference_components(edges):
    roots = merge_roots(np.arange(30), *np.array(edges).T)
    assert dict(enumerate(roots)) == reference_components(range(30), edges)
