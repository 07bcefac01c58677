import random

import pytest
from pyspark.sql.functions import count, spark_partition_id

from courtcast.llm.components import connected_components
from courtcast.llm.salting import salted_lookup_join, with_group_aggregates
from courtcast.session import create_small_df


def flood_fill_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sorted((node, root) for node, root in component_ids.items() if node != root)


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_components_of_paths_stars_and_self_loops_are_independent_of_task_count(
    spark, links_per_task
):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
        (-5, 2**62),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    components_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), links_per_task
    )
    assert sorted(components_df.collect()) == flood_fill_components(edges)


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(create_small_df(spark, [], "a long, b long")).count() == 0
    )


def test_salted_joins_are_correct_and_spread_hot_key_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3990, 0, id) AS key")
    with_size_df = with_group_aggregates(
        skewed_df, ["key"], "id", {"size": count("*")}, having="size > 1"
    )
    with_name_df = salted_lookup_join(
        skewed_df,
        create_small_df(spark, [(0, "hot"), (3999, "cold")], "key long, name string"),
        "key",
        "id",
        "left",
    )

    assert with_size_df.groupBy("key", "size").count().collect() == [(0, 3990, 3990)]
    assert dict(with_name_df.groupBy("name").count().collect()) == {
        "hot": 3990,
        "cold": 1,
        None: 9,
    }
    for joined_df in (with_size_df, with_name_df):
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 1200
        )
