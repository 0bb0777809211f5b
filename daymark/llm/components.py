"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from daymark.operators.joins import lookup_join
from daymark.session import materialize


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the node with the smallest seeded hash among itself and its neighbours."""
    endpoints = array("a", "b")
    min_endpoint = array_min(
        array(
            *(
                struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("id"))
                for endpoint in "ab"
            )
        )
    )
    candidates = edges.select(
        explode(endpoints).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        leader_lookup = leaders.withColumnRenamed("node", endpoint)
        edges = (
            lookup_join(edges, leader_lookup, [endpoint], "inner")
            .withColumn(endpoint, col("leader"))
            .drop("leader")
        )
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a member node.

    Each round merges the nodes that share a leader. Leaders are elected with a new seed every round, so a constant
    fraction of the nodes is expected to be eliminated regardless of topology, and a path graph takes O(log n)
    rounds. High-degree nodes are pre-aggregated, and each round is materialized in the shared folder.
    """
    leaders_by_round = []
    for seed in count():
        edges = materialize(edges, "links")
        if leaders_by_round and edges.isEmpty():
            break
        leaders_by_round.append(materialize(_elect_leaders(edges, seed), "leaders"))
        edges = _contract_edges(edges, leaders_by_round[-1])

    components = leaders_by_round.pop().toDF("node", "component")
    for leaders in reversed(leaders_by_round):
        joined = lookup_join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"]
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components
