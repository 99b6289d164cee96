"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for one shard.

Nodes arrive in random order and each layer holds a prefix of them: the bottom layer holds all
nodes, and each higher layer holds ``1 / degree`` of the layer below. Links are stored in one flat
array with a fixed number of slots per node and layer, padded with -1. Searches and insertions are
vectorized in batches.
"""

from dataclasses import dataclass

import numpy as np

from halfstar.llm.kernels.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs,
)

# Number of nodes inserted, or queries searched, per batch.
INSERT_BATCH_SIZE = 256

# Each search step expands max(_EXPANSIONS, beam // _STEPS_PER_BEAM) nodes.
_EXPANSIONS = 4
_STEPS_PER_BEAM = 32

# Number of entry points passed to the next layer down.
_ENTRY_POINTS = 16

# Relative tolerance for ties: float32 cannot reliably rank scores closer than this.
_TIE_TOLERANCE = 1e-6

# Number of vector components gathered and multiplied per chunk, sized to fit in the CPU cache.
_CACHED_VALUES = 1 << 16

# Sentinel for an empty beam slot: it sorts last, decodes to node -1 and counts as expanded.
_EMPTY_CANDIDATE = np.int64(2**31 - 1) << 32


@dataclass(frozen=True)
class Graph:
    """An HNSW index over float32 vectors. A larger inner product means a nearer neighbour."""

    vectors: np.ndarray
    links: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph top-down, initializing each layer with the links of the layer above."""
        size = sum(
            n_rows * n_slots for n_rows, n_slots in _layer_shapes(len(vectors), degree)
        )
        graph = cls(vectors, np.full(size, -1, np.int32), degree)
        layers = graph.layers()
        upper_layer = np.empty((0, 1), np.int32)
        for level, layer in enumerate(layers):
            layer[: len(upper_layer), : upper_layer.shape[1] - 1] = upper_layer[:, :-1]
            for start in range(len(upper_layer), len(layer), INSERT_BATCH_SIZE):
                batch = np.arange(start, min(start + INSERT_BATCH_SIZE, len(layer)))
                graph._insert(layers[: level + 1], batch, beam)
            # The last slot links all nodes into a ring, so pruning cannot make a node unreachable.
            successors = np.roll(np.arange(len(layer)), -1)
            layer[:, -1] = np.where(
                (layer == successors[:, None]).any(axis=1), -1, successors
            )
            upper_layer = layer
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer's links, with one row per node, from the top layer down."""
        shapes = _layer_shapes(len(self.vectors), self.degree)
        parts = np.split(self.links, counts_to_offsets(np.prod(shapes, axis=1))[1:-1])
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, padded with -1."""
        return self._descend(self.layers(), queries, beam)

    def search_with_recall(
        self,
        queries: np.ndarray,
        beam: int,
        target_recall: float,
        rank_weights: np.ndarray,
    ) -> np.ndarray:
        """Like ``search``, but widen the beam until recall reaches ``target_recall``.

        Recall is weighted by ``rank_weights``. A beam as wide as the graph gives exact results.
        """
        weights = rank_weights[: len(self.vectors)]
        nodes = self.search(queries, beam)
        exact_scores = [
            np.sort(self.vectors @ query)[::-1][: len(weights)].copy()
            for query in queries
        ]
        while beam < len(self.vectors):
            if (
                np.average(
                    self._found_by_rank(queries, nodes, exact_scores), weights=weights
                )
                >= target_recall
            ):
                break
            beam += beam // 2 + 1
            nodes = self.search(queries, beam)
        return nodes

    def _found_by_rank(
        self, queries: np.ndarray, nodes: np.ndarray, exact_scores: list[np.ndarray]
    ) -> np.ndarray:
        """Return recall per rank: the fraction of queries that found a node with the true score."""
        result_scores = self._scores(queries, nodes[:, : len(exact_scores[0])])
        hits = [
            np.abs(expected[:, None] - actual).min(axis=1)
            <= _TIE_TOLERANCE * np.abs(expected).max()
            for expected, actual in zip(exact_scores, result_scores)
        ]
        return np.mean(hits, axis=0)

    def _descend(
        self, layers: list[np.ndarray], queries: np.ndarray, beam: int
    ) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in layers[:-1]:
            entry_points = self._search_layer(
                layer, queries, entry_points, min(_ENTRY_POINTS, beam)
            )
        return self._search_layer(layers[-1], queries, entry_points, beam)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search until every node in each query's beam has been expanded."""
        beams = np.full((len(queries), beam), _EMPTY_CANDIDATE)
        stride = len(layer) + 1
        # Each query has an extra flag for node -1, so that empty slots count as visited.
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = True
        active = np.arange(len(queries))
        frontier = [entry_points]
        while len(active):
            flag_offsets = active[:, None] * stride + 1
            is_new = []
            for neighbours in frontier:
                flag_indices = flag_offsets + neighbours
                is_new.append(~visited[flag_indices])
                visited[flag_indices] = True
            is_new = np.hstack(is_new)
            rows = counts_to_parent_indices(is_new.sum(axis=1))
            nodes = np.extract(is_new, np.hstack(frontier))
            candidates = _encode_candidates(
                nodes, self._products(queries[active], rows, nodes)
            )
            beams[active] = merged = _merge_into_beams(beams[active], rows, candidates)
            is_unexpanded = (merged & 1).astype(bool)
            is_active = is_unexpanded.any(axis=1)
            active = active[is_active]
            is_unexpanded = is_unexpanded[is_active]
            frontier = []
            for _ in range(max(_EXPANSIONS, beam // _STEPS_PER_BEAM)):
                nearest = is_unexpanded.argmax(axis=1)
                is_unexpanded[np.arange(len(active)), nearest] = False
                beams[active, nearest] &= ~1
                frontier.append(layer[_decode_node_ids(beams[active, nearest])])
        return _decode_node_ids(beams)

    def _insert(self, layers: list[np.ndarray], batch: np.ndarray, beam: int) -> None:
        """Link a batch to existing and new nodes in the last layer, then add the reverse links."""
        links = layers[-1][:, :-1]
        vectors = self.vectors[batch]
        nodes = np.tile(batch, (len(batch), 1))
        scores = vectors @ vectors.T
        np.fill_diagonal(nodes, -1)
        np.fill_diagonal(scores, -np.inf)
        if batch[0] > 0:
            existing = self._descend(layers, vectors, beam)
            nodes = np.hstack([existing, nodes])
            scores = np.hstack([self._scores(vectors, existing), scores])
        neighbours = self._diverse(nodes, scores, beam, self.degree)
        links[batch, : neighbours.shape[1]] = neighbours

        sources = np.repeat(batch, neighbours.shape[1])
        targets = neighbours.ravel()
        needs_backlink = (targets >= 0) & ~(links[targets] == sources[:, None]).any(
            axis=1
        )
        order = np.flatnonzero(needs_backlink)[
            np.argsort(targets[needs_backlink], kind="stable")
        ]
        starts, counts = runs(targets[order])
        targets = targets[order[starts]]
        counts = np.minimum(counts, self.degree)
        candidates = np.full((len(targets), counts.max(initial=0)), -1)
        is_filled = np.arange(candidates.shape[1]) < counts[:, None]
        candidates[is_filled] = sources[order[concat_ranges(starts, counts)]]
        candidates = -np.sort(-np.hstack([links[targets], candidates]), axis=1)
        links[targets] = candidates[:, : links.shape[1]]
        needs_pruning = (candidates[:, links.shape[1] :] >= 0).any(axis=1)
        targets = targets[needs_pruning]
        candidates = candidates[needs_pruning]
        for start in range(0, len(targets), INSERT_BATCH_SIZE):
            batch_targets = targets[start : start + INSERT_BATCH_SIZE]
            batch_candidates = candidates[start : start + INSERT_BATCH_SIZE]
            scores = self._scores(self.vectors[batch_targets], batch_candidates)
            links[batch_targets] = self._diverse(
                batch_candidates, scores, batch_candidates.shape[1], links.shape[1]
            )

    def _diverse(
        self, nodes: np.ndarray, scores: np.ndarray, top_k: int, n: int
    ) -> np.ndarray:
        """Select ``n`` diverse neighbours from each row's ``top_k`` candidates.

        A candidate nearer to a selected neighbour than to the node itself only fills spare slots.
        """
        top_indices = (
            np.arange(len(nodes))[:, None],
            np.argsort(-scores, axis=1)[:, :top_k],
        )
        nodes = nodes[top_indices]
        scores = scores[top_indices]
        vectors = self.vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = nodes < 0
        for rank in range(nodes.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, [rank]]
            )
        return np.take_along_axis(
            nodes, np.argsort(is_pruned, axis=1, kind="stable")[:, :n], 1
        )

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(nodes >= 0)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        scores[rows, columns] = self._products(queries, rows, nodes[rows, columns])
        return scores

    def _products(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        products = np.empty(len(nodes), np.float32)
        chunk_size = _CACHED_VALUES // queries.shape[1] + 1
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            pairs = queries.take(rows[chunk], axis=0), self.vectors.take(
                nodes[chunk], axis=0
            )
            products[chunk] = np.einsum("ij,ij->i", *pairs)
        return products


def _encode_candidates(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pack the score, node ID and an "unexpanded" low bit into int64s that sort nearest first."""
    bits = (-scores).view(np.int32)
    sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | (nodes + 1) << 1 | 1


def _decode_node_ids(candidates: np.ndarray) -> np.ndarray:
    return (candidates.astype(np.int32) >> 1) - 1


def _merge_into_beams(
    beams: np.ndarray, rows: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Merge candidates into their row's beam, keeping the best. ``rows`` must be sorted."""
    accepted = np.flatnonzero(candidates < beams[:, -1][rows])
    counts = np.bincount(rows[accepted], minlength=len(beams))
    additions = np.full((len(beams), counts.max()), _EMPTY_CANDIDATE)
    additions[rows[accepted], concat_ranges(0, counts)] = candidates[accepted]
    return np.sort(np.hstack([beams, additions]))[:, : beams.shape[1]]


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree + 1)]
    while shapes[0][0] >= 2 * degree:
        shapes.insert(0, (shapes[0][0] // degree, degree + 1))
    return shapes
