"""Local and distributed connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.balancing import join_salted
from tierline.llm.corpus import materialise
from tierline.sources.storage import release_scratch_tables


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``src[i]`` with ``dst[i]`` and return the updated ``roots``: each node's minimum connected node."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _update_edges(
    links: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join edges to each node's neighbourhood minimum, apply ``step`` and materialise. Skewed keys are salted."""
    min_neighbours = materialise(
        links.groupBy("node").agg(F.expr("least(node, min(root)) AS least"))
    )
    updated_links = materialise(step(join_salted(links, min_neighbours, ["node"])))
    release_scratch_tables(min_neighbours)
    return updated_links


def _large_star(links: DataFrame) -> DataFrame:
    return links.filter("root > node").selectExpr("root AS node", "least AS root")


def _small_star(links: DataFrame) -> DataFrame:
    return (
        links.selectExpr("explode(array(node, root)) AS node", "least AS root")
        .filter("node != root")
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Check that every node points to a single root, and that no root points to another node."""
    endpoints = links.selectExpr(
        "inline(array(struct(node, 1 AS below), struct(root AS node, 0 AS below)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("below").alias("n_roots"), F.count("*").alias("n_links")
    )
    return degrees.filter("n_roots > 0 AND n_links > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the minimum node of its component, given edges from a ``node`` to a smaller ``root``.

    The minimum node has no output row. Large-star and small-star steps alternate (Kiveris et al., 2014), so even long
    chains need few iterations and the edge count never grows. Each iteration is materialised to truncate the lineage.
    """
    links = materialise(links.distinct())
    while not _has_converged(links):
        large_star_links = _update_edges(
            links.union(links.selectExpr("root AS node", "node AS root")), _large_star
        )
        previous_links = links
        links = _update_edges(large_star_links, _small_star)
        release_scratch_tables(previous_links, large_star_links)
    return links
