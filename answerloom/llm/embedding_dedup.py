"""Detect near-duplicate embeddings using a robust-pruned flat graph over overlapping cluster shards.

1. Deduplicate identical vectors and cluster each label's vectors into cells. Assign each vector to its two nearest
   cells so that pairs near a boundary still share one. Split cells that are too dense to cluster into blocks.
2. Build a graph per block and merge each vector's adjacency lists across its cells.
3. Run a range search for each vector on the merged graph within its cells, starting from their medoids.
   Verify candidate pairs in double precision and count each pair only in the first cell it shares.
4. Audit recall by comparing a bounded sample with all rows by brute force. If the sample has too few links, add
   synthetic probes just inside the threshold and run them through the same cells and graph. If recall is too low,
   retry with more overlap and a wider beam, and finally fall back to exact search.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    first,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from answerloom.columns import column
from answerloom.llm.arrays import expand_runs, find_sorted, flatten_lists, to_list_array
from answerloom.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarize_links,
)
from answerloom.llm.flat_graph import (
    NO_NODE,
    FlatGraph,
    build_adjacency_lists,
    find_medoids,
    paired_inner_products,
    spherical_kmeans,
)
from answerloom.llm.tiles import group_by_tile, assign_blocks
from answerloom.llm.vectors import select_ids_and_vectors, is_finite
from answerloom.session import create_local_dataframe
from answerloom.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3

_ROWS_PER_ASSIGNMENT = 2048
# The graph uses single precision, so the search threshold is relaxed slightly to allow for rounding error.
_SEARCH_MARGIN = 1e-4
# A probe's cosine to its source vector is this fraction of the way from the threshold to 1. Links near the
# threshold are the hardest to find.
_PROBE_DEPTH = 0.03


@dataclass(frozen=True)
class IndexSettings:
    """Graph construction and search settings. They trade runtime for recall and never cause false positives.

    Cells are split recursively into at most ``max_centroids`` clusters per level, until their expected size before
    overlap is ``cell_size`` vectors. Each cell's centroids are fitted on at most ``max_fitted`` of its vectors.
    """

    cell_size: int = 256
    overlap: int = 2
    block_size: int = 1024
    max_centroids: int = 512
    max_fitted: int = 8192
    degree: int = 16
    alpha: float = 1.2
    beam: int = 16


def cluster_embeddings(
    rows: DataFrame,
    min_cosine: float = 0.93,
    index: IndexSettings | None = IndexSettings(),
    *,
    min_recall: float = 0.95,
    n_audited: int = 2000,
    min_linked: int = 300,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the run's ``audited_recall``.

    Two vectors are linked if the search finds the pair, their labels match, and their double-precision cosine
    similarity is at least ``min_cosine`` (inclusive). Without a ``label_column``, all vectors are compared.
    ``component_id`` is the smallest id in the connected component, and the vector with that id is marked ``kept``.

    The recall audit scans the table once for a sample of ``n_audited`` vectors. If the sample is not exhaustive and
    fewer than ``min_linked`` of its vectors have a link, a second scan covers that many synthetic probes, which do
    not affect the output rows. ``audited_recall`` is never below ``min_recall``, and is null if the audit covered
    all vectors and no two distinct ones are linked. If ``index`` is None, or widening the search does not reach that
    recall, all vectors of a label are compared by brute force in tiles.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or has a null label.
    Vectors of different dimensions are never linked; identical vectors always are. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the smallest vector. Empty input gives empty output, and other columns
    are ignored.
    """
    label = lit(0) if label_column is None else column(label_column)
    vectors = select_ids_and_vectors(
        rows, id_column, vector_column, label.alias("label")
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite(col("vector"))
        & exists("vector", lambda value: value != 0)
    )
    space = to_json(struct("label", size("vector").alias("length")))
    keyed = vectors.filter(is_valid).select("id", "vector", space.alias("space"))
    keyed = keyed.withColumn(
        "copy_key", struct("space", *(xxhash64(lit(salt), "vector") for salt in (0, 1)))
    )
    distinct = keyed.groupBy("copy_key", "space").agg(
        F.min("id").alias("id"),
        count("*").alias("n_copies"),
        first("vector").alias("vector"),
    )
    distinct, n_distinct = materialize_with_count(distinct, "distinct-vectors")

    ann_result = index and _search_with_recall_audit(
        distinct, n_distinct, min_cosine, index, min_recall, n_audited, min_linked
    )
    link_summaries, recall = ann_result or (
        materialize(_search_brute_force(distinct, min_cosine), "findings"),
        1.0,
    )

    assignments = keyed.select("id", "copy_key").join(
        assign_components(distinct, link_summaries), "copy_key"
    )
    component_id = coalesce("component_id", "id")
    return vectors.join(assignments, "id", "left").select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _search_with_recall_audit(
    distinct: DataFrame,
    n_distinct: int,
    min_cosine: float,
    index: IndexSettings,
    min_recall: float,
    n_audited: int,
    min_linked: int,
) -> tuple[DataFrame, float | None] | None:
    """Run the graph search and return its link summaries and recall, or None if no attempt reaches ``min_recall``."""
    sample = materialize(
        distinct.orderBy(xxhash64("id", lit("audit")), "id").limit(n_audited), "audited"
    )
    members = distinct
    exact_counts = _count_links_exactly(distinct, sample, min_cosine)
    if len(exact_counts) < min_linked and n_distinct > n_audited:
        probes = materialize(
            _generate_probes(sample, distinct, min_cosine, min_linked), "probes"
        )
        members = distinct.unionByName(probes, allowMissingColumns=True)
        exact_counts += _count_links_exactly(distinct, probes, min_cosine)
    ground_truth = create_local_dataframe(
        distinct.sparkSession, exact_counts, "id long, n_true long"
    )
    for _ in range(MAX_ATTEMPTS):
        summaries = materialize(
            _search_cells(_assign_overlapping_cells(members, index), min_cosine, index),
            "findings",
        )
        if (
            recall := _compute_recall(ground_truth, summaries)
        ) is None or recall >= min_recall:
            return summaries, recall
        log.warning("the audit found a recall of only %.3f with %s", recall, index)
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    return None


def _generate_probes(
    sample: DataFrame, distinct: DataFrame, min_cosine: float, n_probes: int
) -> DataFrame:
    """Randomly rotate sampled vectors to just inside the threshold. Probes get unused ids and ``n_copies`` of 0."""
    cosine = min_cosine + (1 - min_cosine) * _PROBE_DEPTH

    @arrow_udf("array<double>")
    def rotate(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        probes = []
        for i, id_ in enumerate(ids.to_pylist()):
            (point,) = _normalize_vectors(vectors.slice(i, 1))
            orthogonal = np.random.default_rng(abs(id_)).normal(size=len(point))
            orthogonal -= orthogonal @ point * point
            probes.append(
                cosine * point
                + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
            )
        return pa.array(probes, pa.list_(pa.float64()))

    candidates = sample.filter(size("vector") > 1).withColumn(
        "id", xxhash64("id", lit("probe"))
    )
    seeds = (
        candidates.join(distinct.select("id").hint("merge"), "id", "anti")
        .orderBy("id")
        .limit(n_probes)
    )
    return seeds.select(
        "id",
        "space",
        lit(0).cast("long").alias("n_copies"),
        rotate("id", "vector").alias("vector"),
    )


def _search_brute_force(distinct: DataFrame, min_cosine: float) -> DataFrame:
    def compare_pairs(tile: pa.Table) -> pa.Table:
        points = _normalize_vectors(tile["vector"])
        blocks = tile["block"].to_numpy()
        pair_mask = (blocks[:, None] != blocks) | (tile["low"][0] == tile["high"][0])
        return _verify(
            tile,
            points,
            pair_mask & (points @ points.T >= min_cosine - _SEARCH_MARGIN),
            min_cosine,
        )

    blocked = assign_blocks(
        distinct.drop("copy_key"), "space", lit(1 / IndexSettings.block_size)
    )
    return group_by_tile(blocked, "space").applyInArrow(
        compare_pairs, LINK_SUMMARY_SCHEMA
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = flatten_lists(vectors)[0].reshape(len(vectors), -1)
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_overlapping_cells(distinct: DataFrame, index: IndexSettings) -> DataFrame:
    """Return one row per vector and assigned ``cell``. A cell's key is its path in the label's cluster hierarchy."""
    members = distinct.select(col("space").alias("cell"), "id", "n_copies", "vector")
    total_fanout = 1
    while True:
        sizes = members.groupBy("cell").agg(count("*").alias("size"))
        sizes, metrics = materialize_measured(
            sizes, "cell-sizes", largest=F.max("size")
        )
        n_centroids = least(
            ceil(col("size") / index.cell_size), lit(index.max_centroids)
        )
        members = _split_cells(
            members.join(sizes, "cell").withColumn("n_centroids", n_centroids), index
        )
        members = materialize(members, "cells")
        total_fanout *= index.max_centroids
        # K-means cannot split a very dense cluster, so the depth is determined by cell sizes alone.
        if (metrics["largest"] or 0) <= index.cell_size * total_fanout:
            return members


def _split_cells(members: DataFrame, index: IndexSettings) -> DataFrame:
    """Split large cells with k-means. Centroids are replicated to each hash bucket of a cell to avoid a broadcast."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = _normalize_vectors(sample.sort_by("place")["vector"])
        centroids = spherical_kmeans(points, sample["n_centroids"][0].as_py())
        return (
            sample.select(["cell", "size"])
            .slice(0, 1)
            .append_column("centroids", pa.array([centroids.ravel()]))
        )

    def assign_clusters(bucket: pa.Table, model: pa.Table) -> pa.Table:
        if not len(bucket):
            return bucket
        points = _normalize_vectors(bucket["vector"])
        cosines = (
            points @ flatten_lists(model["centroids"])[0].reshape(-1, points.shape[1]).T
        )
        nearest = np.argsort(-cosines, axis=1, kind="stable")[:, : index.overlap]
        copies = bucket.take(np.repeat(np.arange(len(bucket)), nearest.shape[1]))
        return copies.drop_columns("part").append_column(
            "part", pa.array(nearest.ravel())
        )

    columns = ["cell", "id", "n_copies", "vector"]
    is_large = col("n_centroids") > index.overlap
    row_number = F.row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64("id"), "id")
    )
    # Downsample first so that a huge cell does not shuffle a full sample from every partition to a single task.
    downsampled = members.filter(
        is_large & (pmod(xxhash64("id", "cell"), "size") < 2 * index.max_fitted + 64)
    )
    sample = downsampled.withColumn("place", row_number).filter(
        col("place") <= index.max_fitted
    )
    centroids = sample.groupBy("cell").applyInArrow(
        fit_centroids, "cell string, size long, centroids array<double>"
    )

    n_buckets = ceil(col("size") / _ROWS_PER_ASSIGNMENT)
    buckets = members.filter(is_large).select(
        *columns, pmod(xxhash64("id"), n_buckets).alias("part")
    )
    replicated_centroids = centroids.withColumn(
        "part", explode(sequence(lit(0), n_buckets - 1))
    )
    groups = buckets.groupBy("cell", "part").cogroup(
        replicated_centroids.groupBy("cell", "part")
    )
    children = groups.applyInArrow(assign_clusters, buckets.schema).withColumn(
        "cell", concat_ws("/", "cell", "part")
    )
    return children.select(columns).union(members.filter(~is_large).select(columns))


def _search_cells(
    members: DataFrame, min_cosine: float, index: IndexSettings
) -> DataFrame:
    blocked = assign_blocks(members, "cell", lit(1 / index.block_size))
    graphs = blocked.groupBy("cell", "block").applyInArrow(
        lambda block: _build_graph(block, index),
        "id long, cell string, neighbours array<long>",
    )
    merged_graph = graphs.groupBy("id").agg(
        sort_array(array_distinct(flatten(collect_list("neighbours")))).alias(
            "neighbours"
        ),
        collect_list("cell").alias("cells"),
    )
    tiles = group_by_tile(blocked.join(merged_graph, "id"), "cell")
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile, min_cosine, index.beam), LINK_SUMMARY_SCHEMA
    )


def _build_graph(block: pa.Table, index: IndexSettings) -> pa.Table:
    block = block.sort_by("id")
    points = _normalize_vectors(block["vector"]).astype(np.float32)
    neighbours = FlatGraph.build(
        points, index.degree, index.beam, index.alpha
    ).neighbours
    is_edge = neighbours != NO_NODE
    adjacency_lists = to_list_array(
        pa.array(block["id"].to_numpy()[neighbours[is_edge]]), is_edge.sum(axis=1)
    )
    return block.select(["id", "cell"]).append_column("neighbours", adjacency_lists)


def _search_tile(tile: pa.Table, min_cosine: float, beam: int) -> pa.Table:
    """Query each block's vectors against the other block's graph, or against its own in a single-block tile."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    points_f64 = _normalize_vectors(tile["vector"])
    points = points_f64.astype(np.float32)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    candidates = np.zeros((len(ids), len(ids)), bool)
    for query_block, target_block in {(low, high), (high, low)}:
        queries = np.flatnonzero(blocks == query_block)
        nodes = np.flatnonzero(blocks == target_block)
        if len(nodes):
            targets, counts = flatten_lists(tile["neighbours"].take(nodes))
            in_block, positions = find_sorted(ids[nodes], targets)
            neighbours = build_adjacency_lists(
                len(nodes), expand_runs(counts)[0][in_block], positions[in_block]
            )
            graph = FlatGraph(points[nodes], neighbours, find_medoids(points[nodes]))
            query_idx, hits = graph.range_search(
                points[queries], min_cosine - _SEARCH_MARGIN, beam
            )
            candidates[queries[query_idx], nodes[hits]] = True
    return _verify(
        tile,
        points_f64,
        (candidates | candidates.T) & ~_share_earlier_cell(tile),
        min_cosine,
    )


def _verify(
    tile: pa.Table, points: np.ndarray, candidates: np.ndarray, min_cosine: float
) -> pa.Table:
    """Verify candidate pairs in double precision and summarize them. Probes get link counts but join no component."""
    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    pairs = np.array(np.nonzero(np.triu(candidates, 1)))
    pairs = pairs[:, paired_inner_products(points, points, *pairs) >= min_cosine]
    is_real = n_copies[pairs].all(axis=0)
    n_probe_links = np.bincount(
        pairs[:, ~is_real].ravel(), n_copies[pairs[::-1, ~is_real]].ravel(), len(ids)
    )
    probe_rows = pa.table(
        {"id": ids, "n_links": n_probe_links.astype(np.int64), "root": ids}
    ).filter(n_probe_links > 0)
    return pa.concat_tables(
        [summarize_links(ids, n_copies, [pairs[:, is_real]]), probe_rows]
    )


def _share_earlier_cell(tile: pa.Table) -> np.ndarray:
    """Return a mask of row pairs that also share a cell sorting before this one, where they are counted instead."""
    cells, counts = flatten_lists(tile["cells"])
    is_earlier = cells < tile["cell"][0].as_py()
    earlier_cells, cell_idx = np.unique(cells[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(earlier_cells)), np.float32)
    membership[expand_runs(counts)[0][is_earlier], cell_idx] = 1
    return membership @ membership.T > 0


def _count_links_exactly(
    distinct: DataFrame, sample: DataFrame, min_cosine: float
) -> list[tuple[int, int]]:
    """Count links by brute force for each vector in a bounded sample, excluding its own exact duplicates."""
    sample_groups = _group_by_space(sample.select("id", "space", "vector").toArrow())
    by_space = {
        space: (rows["id"].to_numpy(), _normalize_vectors(rows["vector"]))
        for space, rows in sample_groups
    }
    broadcast_sample = distinct.sparkSession.sparkContext.broadcast(by_space)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_ASSIGNMENT):
                for space, rows in _group_by_space(
                    batch.slice(start, _ROWS_PER_ASSIGNMENT)
                ):
                    if space in broadcast_sample.value:
                        ids, queries = broadcast_sample.value[space]
                        is_match = (
                            queries @ _normalize_vectors(rows["vector"]).T >= min_cosine
                        )
                        counts = (
                            is_match & (ids[:, None] != rows["id"].to_numpy())
                        ) @ rows["n_copies"].to_numpy()
                        yield pa.record_batch(
                            {"id": ids[counts > 0], "n_true": counts[counts > 0]}
                        )

    batch_counts = distinct.select("id", "space", "vector", "n_copies").mapInArrow(
        count_links, "id long, n_true long"
    )
    totals = batch_counts.groupBy("id").agg(F.sum("n_true")).collect()
    broadcast_sample.destroy()
    return totals


def _group_by_space(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    spaces, space_idx = np.unique(rows["space"].to_pylist(), return_inverse=True)
    return (
        (space, rows.filter(space_idx == i)) for i, space in enumerate(spaces.tolist())
    )


def _compute_recall(ground_truth: DataFrame, link_summaries: DataFrame) -> float | None:
    """Return the lower of overall recall and mean per-vector recall, or None if the audit has no true links.

    Found links are verified and therefore a subset of the true links, so comparing counts is sufficient.
    """
    found_counts = (
        link_summaries.join(ground_truth, "id", "semi")
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_found"))
    )
    audit = ground_truth.join(found_counts, "id", "left").fillna({"n_found": 0})
    recall = least(
        F.sum("n_found") / F.sum("n_true"),
        avg(col("n_found") / col("n_true")),
        lit(1.0),
    )
    return audit.agg(when(count("*") > 0, recall)).first()[0]
