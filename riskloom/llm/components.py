"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize


def find_local_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to `num_nodes` - 1, given one node pair per row of `edges`."""
    roots = np.arange(num_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `doc_id` in `pairs` to `component_id`, its smallest reachable id. Component roots are omitted.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star.
    Chains shrink geometrically, and a node's neighbours are never collected in one place.
    """
    endpoint_cols = ("doc_id", "other_id")
    edges = pairs.select(
        greatest(*endpoint_cols).alias("child"), least(*endpoint_cols).alias("parent")
    )
    edges = materialize(edges.filter(col("child") != col("parent")).distinct())
    while not _is_star_forest(edges):
        with_grandparent = lookup(
            edges,
            _get_min_parents(edges).withColumnRenamed("child", "parent"),
            ["parent"],
            "left",
        )
        edges = materialize(
            with_grandparent.select(
                "child", coalesce("lowest", "parent").alias("parent")
            )
        )
        new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
            col("parent")
        )
        with_min_parent = lookup(edges, _get_min_parents(edges), ["child"])
        edges = materialize(
            with_min_parent.select(
                new_child.alias("child"), col("lowest").alias("parent")
            ).distinct()
        )
    return edges.toDF("doc_id", "component_id")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("child").agg(F.min("parent").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_child") == 1) & (count("*") > 1)).alias("tangled")
    )
    return not nodes.agg(bool_or("tangled")).first()[0]
