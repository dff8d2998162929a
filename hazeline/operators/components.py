"""Connected components, computed with distributed joins or, for a bounded graph, in memory within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import lookup_join
from hazeline.storage import materialize
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Given edges from ``node`` to a smaller ``parent``, set each node's parent to the smallest node in its component.

    The root itself gets no row. Uses the alternating large-star/small-star algorithm of Kiveris
    et al. (2014), where the number of iterations grows with the logarithm of the component size.
    """
    edges_df = materialize(edges_df.distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each 0-based node over undirected edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("n"), F.min("side").alias("side")
    )
    return degrees_df.filter("n > 1 AND side = 0").count() == 0


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if any. A large component's root is a hot key."""
    grandparents_df = materialize(
        _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    )
    joined_df = lookup_join(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    reparented_df = edges_df.join(_get_min_parents(edges_df), "node").select(
        F.when(F.col("parent") == F.col("smallest"), F.col("node"))
        .otherwise(F.col("parent"))
        .alias("node"),
        F.col("smallest").alias("parent"),
    )
    return reparented_df.distinct()
