"""A robust-pruned proximity graph over the unit vectors of one shard (Vamana; Subramanya et al., 2019).

Adjacency lists are stored as matrix rows, padded with -1. Searches are vectorized across queries.
"""

from dataclasses import dataclass

import numpy as np

from answerloom.llm.arrays import expand_runs, counts_to_offsets, padded

NO_NODE = -1
N_MEDOIDS = 8

_SENTINEL_SIMILARITY = np.float32(-2)
_QUERY_BATCH_SIZE = 256
_KMEANS_STEPS = 6


@dataclass
class FlatGraph:
    points: np.ndarray
    neighbours: np.ndarray
    medoids: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, alpha: float
    ) -> "FlatGraph":
        """Insert points in batches of doubling size, linking each to a pruned subset of the nodes its search visits."""
        graph = cls(
            points, np.full((len(points), degree), NO_NODE), find_medoids(points)
        )
        graph._link(
            graph.medoids, np.tile(graph.medoids, (len(graph.medoids), 1)), alpha
        )
        pending = np.random.default_rng(0).permutation(
            np.setdiff1d(np.arange(len(points)), graph.medoids)
        )
        while len(pending):
            batch, pending = np.split(
                pending, [min(len(points) - len(pending), _QUERY_BATCH_SIZE)]
            )
            graph._link(batch, graph._greedy_search(points[batch], beam)[0], alpha)
        return graph

    def range_search(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> np.ndarray:
        """Return a two-row array of query and node indices for the matches found at ``min_cosine`` or above.

        Greedy search finds the initial matches. Every matching node is then expanded, regardless of beam width,
        until no unvisited neighbours remain. This traversal follows edges in both directions, because pruning
        leaves many nodes in dense clusters with no incoming edge.
        """
        edges = np.stack(
            [
                np.nonzero(self.neighbours != NO_NODE)[0],
                self.neighbours[self.neighbours != NO_NODE],
            ]
        )
        adjacent = edges[::-1].ravel()[np.argsort(edges.ravel(), kind="stable")]
        degrees = np.bincount(edges.ravel(), minlength=len(self.points))
        matches = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            _, cosines = self._greedy_search(batch, beam)
            query_idx, nodes = np.nonzero(cosines >= min_cosine)
            while len(query_idx):
                matches.append(np.stack([query_idx + start, nodes]))
                reached, (match_idx, edge_idx) = np.zeros(
                    cosines.shape, bool
                ), expand_runs(degrees[nodes])
                reached[
                    query_idx[match_idx],
                    adjacent[counts_to_offsets(degrees)[nodes][match_idx] + edge_idx],
                ] = True
                query_idx, nodes = np.nonzero(reached & np.isnan(cosines))
                cosines[query_idx, nodes] = new_cosines = paired_inner_products(
                    batch, self.points, query_idx, nodes
                )
                query_idx = query_idx[new_cosines >= min_cosine]
                nodes = nodes[new_cosines >= min_cosine]
        return np.concatenate(matches, axis=1)

    def _greedy_search(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search from the medoids, expanding the nearest open node among the top ``beam`` at each step.

        Returns the expanded nodes and a query-by-node cosine similarity matrix, with NaN for pairs never scored.
        The last column of the matrix is a sentinel for ``NO_NODE``.
        """
        row_idx = np.arange(len(queries))
        cosines = np.full((len(queries), len(self.points) + 1), np.nan, np.float32)
        cosines[:, NO_NODE] = _SENTINEL_SIMILARITY
        nearest = np.full((len(queries), beam), NO_NODE)
        is_open = np.zeros((len(queries), beam), bool)
        candidates = np.tile(self.medoids, (len(queries), 1))
        expanded = []
        while True:
            is_new = np.isnan(cosines[row_idx[:, None], candidates])
            query_idx = np.nonzero(is_new)[0]
            nodes = candidates[is_new]
            cosines[query_idx, nodes] = paired_inner_products(
                queries, self.points, query_idx, nodes
            )
            nearest = np.hstack([nearest, np.where(is_new, candidates, NO_NODE)])
            is_open = np.hstack([is_open, is_new])
            top_idx = (
                row_idx[:, None],
                np.argsort(-cosines[row_idx[:, None], nearest], axis=1)[:, :beam],
            )
            nearest = nearest[top_idx]
            is_open = is_open[top_idx]
            if not is_open.any():
                return np.stack(expanded, axis=1), cosines
            next_idx = row_idx, is_open.argmax(axis=1)
            expanded.append(np.where(is_open[next_idx], nearest[next_idx], NO_NODE))
            candidates = np.where(
                is_open[next_idx][:, None], self.neighbours[nearest[next_idx]], NO_NODE
            )
            is_open[next_idx] = False

    def _link(self, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> None:
        """Select each node's neighbours and add reverse edges, re-pruning lists that exceed the maximum degree."""
        degree = self.neighbours.shape[1]
        self.neighbours[nodes] = selected = robust_prune(
            self.points, nodes, candidates, degree, alpha
        )
        sources = nodes[np.nonzero(selected != NO_NODE)[0]]
        targets = selected[selected != NO_NODE]
        is_new = ~(self.neighbours[targets] == sources[:, None]).any(axis=1)
        sources = sources[is_new]
        targets = targets[is_new]
        updated_nodes, counts = np.unique(targets, return_counts=True)
        adjacency = np.hstack(
            [
                self.neighbours[updated_nodes],
                padded(sources[np.argsort(targets)], counts, NO_NODE),
            ]
        )
        adjacency = -np.sort(-adjacency, axis=1)
        self.neighbours[updated_nodes] = adjacency[:, :degree]
        # Prune lists of similar length together so that one high-degree node does not inflate the padding for all.
        widths = -(-(adjacency != NO_NODE).sum(axis=1) // degree) * degree
        for width in np.unique(widths[widths > degree]):
            overflow_nodes = updated_nodes[widths == width]
            overflow_lists = adjacency[widths == width, :width]
            self.neighbours[overflow_nodes] = robust_prune(
                self.points, overflow_nodes, overflow_lists, degree, alpha
            )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, nearest first.

    A candidate is skipped if it is closer to a selected neighbour than to the node by a factor of ``alpha``. An
    initial pass with a factor of 1 preserves long-range edges, which a tight cluster would otherwise displace.
    """
    row_idx = np.arange(len(nodes))
    vectors = points[candidates]
    distances = np.maximum(1 - (vectors @ points[nodes, :, None])[:, :, 0], 0)
    distances[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    dist_to_selected = np.full(distances.shape, np.inf, np.float32)
    selected = np.full((len(nodes), degree), NO_NODE)
    n_selected = np.zeros(len(nodes), np.int64)
    for slack in (1, alpha**2):
        while True:
            eligible = np.where(distances < slack * dist_to_selected, distances, np.inf)
            nearest_idx = eligible.argmin(axis=1)
            active = np.flatnonzero(
                np.isfinite(eligible[row_idx, nearest_idx]) & (n_selected < degree)
            )
            if not len(active):
                break
            dist_to_nearest = (
                1 - (vectors @ vectors[row_idx, nearest_idx, :, None])[active, :, 0]
            )
            dist_to_selected[active] = np.minimum(
                dist_to_selected[active], dist_to_nearest
            )
            selected[active, n_selected[active]] = candidates[
                active, nearest_idx[active]
            ]
            distances[active, nearest_idx[active]] = np.inf
            n_selected[active] += 1
    return selected


def spherical_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Fit at most ``k`` unit centroids. Farthest-point initialization avoids placing many in one dense cluster."""
    seeds, max_cosines = [0], points @ points[0]
    while len(seeds) < min(k, len(points)):
        seeds.append(int(max_cosines.argmin()))
        max_cosines = np.maximum(max_cosines, points @ points[seeds[-1]])
    centroids = points[seeds]
    for _ in range(_KMEANS_STEPS):
        membership = (points @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[
            :, None
        ]
        sums = membership.astype(points.dtype) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the indices of the points nearest to the centroids of up to ``N_MEDOIDS`` clusters."""
    return np.unique((points @ spherical_kmeans(points, N_MEDOIDS).T).argmax(axis=0))


def paired_inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each given pair of rows, in chunks that fit in the CPU cache."""
    chunk_size = max((1 << 17) // left.shape[1], 1)
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, max(len(left_rows), 1), chunk_size)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]])
            for chunk in chunks
        ]
    )


def build_adjacency_lists(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Convert edges to padded adjacency lists. The edges must be sorted by source."""
    return padded(targets, np.bincount(sources, minlength=n_nodes), NO_NODE)
