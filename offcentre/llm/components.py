"""Connected components of a graph stored as a DataFrame of edges."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from offcentre.llm.frames import materialise
from offcentre.operators.joins import SizedTable, lookup_join, estimate_row_bytes


def connected_components(edges: DataFrame) -> SizedTable:
    """Given edges as two id columns, return each ``node`` and its ``root``, the minimum id in its component.

    Roots themselves are omitted. In each iteration, every node takes its smallest neighbour as its parent. An edge
    to the parent is redirected to the grandparent, and any other edge to the parents of its endpoints (based on Liu
    and Tarjan, 2019). Path lengths halve in each iteration, and a node's edges are never collected in one task.
    """
    edges = _orient_edges(edges, *map(col, edges.columns))
    while True:
        parents, converged = _compute_parents(edges)
        if converged:
            return replace(parents, rows=edges)
        root_parents = replace(parents, rows=parents.rows.toDF("root", "above"))
        joined = lookup_join(
            lookup_join(edges, parents, ["node"]), root_parents, ["root"]
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = _orient_edges(joined, new_src, coalesce("above", "root"))


def _compute_parents(edges: DataFrame) -> tuple[SizedTable, bool]:
    """Materialise and measure the parent table. Also return whether every child's only edge is to its parent."""
    endpoints = edges.union(edges.select("root", lit(None)))
    nodes = (
        endpoints.groupBy("node")
        .agg(F.min("root").alias("parent"), count("*").alias("n_links"))
        .dropna()
    )
    observation = Observation()
    metrics = {
        "n_rows": count("*"),
        "n_bytes": F.sum(estimate_row_bytes(nodes.schema)),
        "most_links": F.max("n_links"),
    }
    observed = nodes.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    parents = materialise(observed.drop("n_links"), "parents")
    n_rows, n_bytes, max_degree = (observation.get.get(name) or 0 for name in metrics)
    return SizedTable(parents, n_rows, n_bytes), max_degree <= 1


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialise the distinct edges, directed from the larger id to the smaller, without self-loops."""
    oriented = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialise(oriented.distinct(), "links")
