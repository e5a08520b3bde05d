import random

from pyspark.sql.functions import count, spark_partition_id

from barlab.llm.components import connected_components
from barlab.llm.joins import salted_join
from tests.llm.texts import find_connected_components


def test_finds_components_of_path_star_and_random_graphs_across_blocks(frame):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((leaf, 999) for leaf in range(500, 700))]
    edges += [(rng.randrange(-200, -1), rng.randrange(-200, -1)) for _ in range(120)]
    edges_df = frame(
        "a long, b long", [*edges, *edges[:5], (None, 3), (2000, 2000)]
    ).select("a", "b")
    actual = dict(connected_components(edges_df, block_edges=100).collect())
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = (
        spark.range(-1, 10).selectExpr("id AS key", "'found' AS note").hint("merge")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "id")
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("note"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(row[2] for row in partition_counts) == 10_006
    assert max(row[1] for row in partition_counts) < 6_500
