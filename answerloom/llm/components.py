"""Aggregate per-task links into link counts and connected components without materializing all pairs."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from answerloom.storage.scratch import materialize, materialize_measured

LINK_SUMMARY_SCHEMA = "id long, n_links long, root long"


def summarize_links(
    ids: np.ndarray, n_copies: np.ndarray, links: Iterable[Sequence[np.ndarray]]
) -> pa.Table:
    """Reduce a task's links (batches of indices into ``ids``) to one ``LINK_SUMMARY_SCHEMA`` row per linked node.

    Each row holds the node's link count, including duplicates, and the smallest id in its task-local component.
    """
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in links:
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        left, right = ranks[left], ranks[right]
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return pa.table(
        {"id": ids, "n_links": n_links, "root": sorted_ids[roots[ranks]]}
    ).filter(n_links > 0)


def assign_components(
    representatives: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` per duplicate group (``copy_key``, smallest ``id``, ``n_copies``)."""
    link_counts = link_summaries.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(link_summaries.select("id", "root"))
    groups = representatives.join(link_counts, "id", "left").join(roots, "id", "left")
    n_links = col("n_copies") - 1 + coalesce("n_links", lit(0))
    return materialize(
        groups.select(
            "copy_key",
            n_links.alias("n_links"),
            coalesce("root", "id").alias("component_id"),
        ),
        "classes",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``root``, the smallest id in its connected component.

    Roots themselves are omitted. Each iteration attaches a node's smaller neighbours to the smallest one and then
    applies one step of pointer jumping, so paths shrink geometrically until every component is a star. Both lookups
    are plain joins against a materialized table, so adaptive query execution can handle skew from very large stars.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("id"), least(*edges.columns).alias("root")
    )
    edges = edges.filter(col("id") != col("root"))
    while True:
        parents = materialize(
            edges.groupBy("id").agg(F.min("root").alias("lowest")), "lowest"
        )
        grandparents = parents.select(
            col("id").alias("lowest"), col("lowest").alias("onward")
        )
        is_parent_edge = col("root") == col("lowest")
        updated_edges = (
            edges.join(parents, "id")
            .join(grandparents, "lowest", "left")
            .select(
                when(is_parent_edge, col("id")).otherwise(col("root")).alias("id"),
                coalesce("onward", "lowest").alias("root"),
                (~is_parent_edge | col("onward").isNotNull()).alias("moved"),
            )
        )
        distinct_edges = updated_edges.groupBy("id", "root").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = materialize_measured(
            distinct_edges, "edges", any_moved=F.max("moved")
        )
        if not metrics["any_moved"]:
            return edges.select("id", "root")
