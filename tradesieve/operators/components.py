"""Compute connected components by iterative graph contraction.

In each iteration, every node merges into its hub: the node with the lowest hash among itself and its neighbours.
Reseeding the hash each time removes a constant expected fraction of the nodes for any topology, so even long
chains take a logarithmic number of progressively cheaper iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve.functions.measures import make_struct
from tradesieve.operators.skew import HotKeys
from tradesieve.session import checkpoint_dataframe, materialize_as_parquet


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, neighbour = F.col("node"), F.col("other")
    directed_edges = F.array(
        make_struct(node=node, other=neighbour), make_struct(node=neighbour, other=node)
    )
    return edges.filter(node != neighbour).select(F.inline(directed_edges)).distinct()


def _choose_hubs(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``hub`` that each node merges into."""
    self_candidate, neighbour_candidate = (
        make_struct(draw=F.xxhash64(F.lit(seed), endpoint), hub=F.col(endpoint))
        for endpoint in ("node", "other")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(self_candidate, neighbour_candidate))["hub"].alias("hub")
    )


def _contract_edges(edges: DataFrame, hubs: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's endpoints with their hubs, one join per endpoint, then drop self-loops and duplicates."""
    for _ in range(2):
        edges = hot_keys.join(edges, hubs).select(
            F.col("other").alias("node"), F.col("hub").alias("other")
        )
    return edges.filter(F.col("node") != F.col("other")).distinct()


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for undirected ``(node, other)`` edges.

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    edges = materialize_as_parquet(_symmetrize_edges(undirected_edges))
    iterations = []
    while not edges.isEmpty():
        hot_keys = HotKeys.find(edges, ["node"])
        hubs = checkpoint_dataframe(_choose_hubs(edges, seed=len(iterations)))
        edges = materialize_as_parquet(_contract_edges(edges, hubs, hot_keys))
        iterations.append((hubs, hot_keys))

    components = edges.withColumnRenamed("other", "component")
    for hubs, hot_keys in reversed(iterations):
        members = hubs.select(F.col("node").alias("member"), F.col("hub").alias("node"))
        components = hot_keys.join(members, components, "left").select(
            F.col("member").alias("node"),
            F.coalesce("component", "node").alias("component"),
        )
    return components
