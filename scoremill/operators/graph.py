"""Shortest paths and connected components of a graph given as ``(source, target)`` edges.

Each algorithm runs to convergence and materializes every iteration to shared storage. Adjacency lists are never
collected in one place, and the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from scoremill.operators.joins import join_lookup, semi_join
from scoremill.scratch import materialize, materialize_with_metrics, temporary_steps

# Depth at which breadth-first search switches to path doubling.
MAX_BFS_DEPTH = 16


def _one_step_paths(edges: DataFrame) -> DataFrame:
    return edges.filter(col("source") != col("target")).select(
        "source", "target", lit(1).alias("depth")
    )


def _extend_paths(
    paths: DataFrame, prefixes: DataFrame, suffixes: DataFrame
) -> DataFrame:
    """Join ``prefixes`` to ``suffixes`` and add the results to ``paths``, keeping the shortest path per node pair."""
    suffix_lookup = suffixes.select(
        col("source").alias("target"), struct("target", "depth").alias("tail")
    )
    extended = join_lookup(prefixes, suffix_lookup, ["target"]).select(
        "source",
        col("tail.target").alias("target"),
        (col("depth") + col("tail.depth")).alias("depth"),
    )
    combined = paths.unionByName(extended.filter(col("source") != col("target")))
    return combined.groupBy("source", "target").agg(F.min("depth").alias("depth"))


def _materialize_with_max_depth(paths: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(paths, longest=F.max("depth"))
    return materialized, metrics["longest"] or 0


def _paths_from_inner_nodes(hops: DataFrame) -> DataFrame:
    """Compute shortest paths from nodes with incoming edges. Leaves, usually most nodes, are excluded from the loop."""
    inner_hops = semi_join(
        hops, hops.select(col("target").alias("source")), ["source"]
    ).distinct()
    paths, max_depth = _materialize_with_max_depth(inner_hops)
    depth = 1
    while max_depth == depth:
        paths, max_depth = _materialize_with_max_depth(
            _extend_paths(paths, paths.filter(col("depth") == depth), paths)
        )
        depth *= 2
    return paths


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count (``depth``) from every ``source`` to every other reachable ``target``."""
    hops = _one_step_paths(edges).distinct()
    return _extend_paths(hops, hops, _paths_from_inner_nodes(hops))


def shortest_paths_from(edges: DataFrame, sources: list[str]) -> DataFrame:
    """Compute :func:`shortest_paths` for a few sources, traversing only the reachable subgraph if it is shallow."""
    hops = _one_step_paths(edges)
    paths, max_depth = _materialize_with_max_depth(
        hops.filter(col("source").isin(sources)).distinct()
    )
    for depth in range(1, MAX_BFS_DEPTH):
        if max_depth < depth:
            return paths
        paths, max_depth = _materialize_with_max_depth(
            _extend_paths(paths, paths.filter(col("depth") == depth), hops)
        )
    return _extend_paths(
        paths,
        paths.filter(col("depth") == MAX_BFS_DEPTH),
        _paths_from_inner_nodes(hops),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("source").alias("target")).agg(
        F.min("target").alias("least")
    )
    joined = join_lookup(edges, min_neighbours, ["target"], "left")
    return joined.select(
        "source",
        coalesce("least", "target").alias("target"),
        isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("least"))
    is_not_min = col("target") != col("least")
    updated_edges = join_lookup(edges, min_neighbours, ["source"]).select(
        when(is_not_min, col("target")).otherwise(col("source")).alias("source"),
        col("least").alias("target"),
        (is_not_min | col("moved")).alias("moved"),
    )
    return updated_edges.groupBy("source", "target").agg(
        bool_or("moved").alias("moved")
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to ``root``, the minimum node in its component. Roots have no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), on edges directed from the larger to the smaller node, until no edge changes.
    """
    oriented_edges = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("source"),
        least("source", "target").alias("target"),
    )
    with temporary_steps(edges.sparkSession) as steps:
        stars, metrics = steps.store_measured(
            oriented_edges.distinct(), moved=count("*")
        )
        while metrics["moved"]:
            stars, metrics = steps.store_measured(
                _small_star(_large_star(stars)), moved=count_if("moved")
            )
        return materialize(
            stars.select(col("source").alias("node"), col("target").alias("root"))
        )
