"""Connected components by iterative graph contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.session import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (`a`, `b`) with its `component`'s representative.

    Each iteration rehashes the nodes and merges each into its minimum-hash neighbour. This shrinks
    any graph by a constant factor, so even a long chain takes a logarithmic number of iterations,
    each over fewer edges. Nodes with only self-loops are omitted.
    """
    contractions = []
    edges, edge_count = _materialize_simple_graph(edges)
    while edge_count or not contractions:
        contraction = _find_min_hash_neighbours(edges, salt=len(contractions))
        contractions.append(contraction)
        edges, edge_count = _materialize_simple_graph(
            _relabel(_relabel(edges, "a", contraction), "b", contraction)
        )

    # Compose in reverse to join the small later mappings first and the full graph only once.
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _materialize_simple_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, then return the materialized edges and their count."""
    distinct_edges = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    materialized_edges, metrics = materialize_with_metrics(
        distinct_edges, "edges", edges=F.count("*")
    )
    return materialized_edges, metrics["edges"]


def _find_min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(salt), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.least(*hashed_endpoints).alias("offer"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    relabelled = lookup(df, label_mapping, column).withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.drop("_label")
