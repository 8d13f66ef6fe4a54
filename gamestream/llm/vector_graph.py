"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from __future__ import annotations

import numpy as np

WIDTH = 32
BUILD_BEAM = 64
BATCH = 256


def _best_first(sims: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-sims, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(sims, order, 1), np.take_along_axis(ids, order, 1)


class VectorGraph:
    """Neighbours on several layers; node numbers fall with the layer, so layer l holds the first ``sizes[l]`` nodes."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        """``vectors`` are unit rows of float32.  ``order`` tells which row became which node."""
        chance = np.random.default_rng(seed)
        levels = np.floor(-np.log(1 - chance.random(len(vectors))) / np.log(WIDTH / 2)).astype(int)
        self.order = np.argsort(-levels, kind="stable")
        self.vectors = np.ascontiguousarray(vectors[self.order])
        self.sizes = [int((levels >= level).sum()) for level in range(int(levels.max(initial=0)) + 1)]
        self.layers = [np.full((size, WIDTH), -1, dtype=np.int32) for size in self.sizes]
        at = min(1, len(vectors))
        while at < len(vectors):
            # A batch lies within one layer's range and is no larger than the graph it joins.
            stop = min(at + min(BATCH, at), *(size for size in self.sizes if size > at))
            self._insert(np.arange(at, stop), at)
            at = stop

    def _insert(self, new: np.ndarray, built: int) -> None:
        queries = self.vectors[new]
        entries = np.zeros((len(new), 1), dtype=np.int64)
        among = queries @ queries.T
        np.fill_diagonal(among, -np.inf)
        for level in range(len(self.sizes) - 1, -1, -1):
            joins = self.sizes[level] > new[0]
            sims, found = self.search_layer(queries, entries, level, BUILD_BEAM if joins else 1, built)
            entries = found
            if not joins:
                continue
            near_sims, near = _best_first(among, np.broadcast_to(new, among.shape), WIDTH)
            near = np.where(near_sims > -np.inf, near, -1)
            chosen = self._choose(queries, np.concatenate([found, near], 1))
            self.layers[level][new] = chosen
            self._link_back(level, new, chosen)

    def _choose(self, centres: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """``WIDTH`` neighbours per centre: first those nearer to it than to any chosen one, then the nearest others."""
        sims = np.einsum("bcd,bd->bc", self.vectors[candidates], centres)
        sims = np.where(candidates >= 0, sims, -np.inf)
        sims, candidates = _best_first(sims, candidates, 3 * WIDTH)
        points = self.vectors[candidates]
        between = points @ points.transpose(0, 2, 1)
        apart = sims > -np.inf
        for j in range(candidates.shape[1]):
            apart[:, j + 1:] &= ~apart[:, j, None] | (between[:, j, j + 1:] < sims[:, j + 1:])
        rank = np.argsort(np.where(apart, 0, 1) + np.where(candidates >= 0, 0, 2), axis=1, kind="stable")[:, :WIDTH]
        chosen = np.take_along_axis(candidates, rank, 1)
        full = np.full((len(centres), WIDTH), -1, dtype=np.int32)
        full[:, :chosen.shape[1]] = chosen
        return full

    def _link_back(self, level: int, new: np.ndarray, chosen: np.ndarray) -> None:
        source, target = np.repeat(new, WIDTH), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        targets, starts, counts = np.unique(target, return_index=True, return_counts=True)
        for size in np.unique(counts):  # targets with as many new links are handled together
            rows = np.flatnonzero(counts == size)
            for part in np.split(rows, range(BATCH, len(rows), BATCH)):
                own = self.layers[level][targets[part]]
                added = source[starts[part][:, None] + np.arange(size)]
                added = np.where((added[:, :, None] == own[:, None, :]).any(2), -1, added)
                self.layers[level][targets[part]] = self._choose(self.vectors[targets[part]], np.concatenate([own, added], 1))

    def search_layer(self, queries: np.ndarray, entries: np.ndarray, level: int, beam: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes met per query, best first, missing ones as -1 with similarity -inf."""
        rows = np.arange(len(queries))
        links = self.layers[level]
        visited = np.zeros((len(queries), limit + 1), dtype=bool)  # the last column takes the missing nodes
        visited[:, limit] = True
        entries = np.where(entries >= 0, entries, limit)
        visited[rows[:, None], entries] = True
        sims = np.where(entries < limit, np.einsum("bcd,bd->bc", self.vectors[np.minimum(entries, len(self.vectors) - 1)], queries), -np.inf)
        sims, ids = _best_first(sims, np.where(entries < limit, entries, -1), beam)
        opened = ids < 0
        while True:
            closed = ~opened
            active = np.flatnonzero(closed.any(1))
            if not len(active):
                return sims, ids
            # Several of the best unopened nodes of each query are opened at once.
            pick = closed[active] & (np.cumsum(closed[active], axis=1) <= max(4, beam // 16))
            row, column = np.nonzero(pick)
            opened[active[row], column] = True
            reached = links[ids[active[row], column]]
            query, node = np.repeat(row, links.shape[1]), reached.ravel().astype(np.int64)
            fresh = (node >= 0) & (node < limit)
            fresh[fresh] = ~visited[active[query[fresh]], node[fresh]]
            keys = np.unique(query[fresh] * (limit + 1) + node[fresh])
            query, node = np.divmod(keys, limit + 1)
            if not len(node):
                continue
            visited[active[query], node] = True
            counts = np.bincount(query, minlength=len(active))
            place = np.arange(len(query)) - (np.cumsum(counts) - counts)[query]
            more_sims = np.full((len(active), counts.max()), -np.inf, dtype=np.float32)
            more_ids = np.full(more_sims.shape, -1, dtype=np.int64)
            more_sims[query, place] = np.einsum("bd,bd->b", self.vectors[node], queries[active[query]])
            more_ids[query, place] = node
            joined_sims, joined_ids = np.concatenate([sims[active], more_sims], 1), np.concatenate([ids[active], more_ids], 1)
            joined_open = np.concatenate([opened[active], more_ids < 0], 1)
            order = np.argsort(-joined_sims, axis=1, kind="stable")[:, :beam]
            if sims.shape[1] < order.shape[1]:
                grow = order.shape[1] - sims.shape[1]
                sims = np.pad(sims, ((0, 0), (0, grow)), constant_values=-np.inf)
                ids = np.pad(ids, ((0, 0), (0, grow)), constant_values=-1)
                opened = np.pad(opened, ((0, 0), (0, grow)), constant_values=True)
            width = order.shape[1]
            sims[active], ids[active], opened[active] = -np.inf, -1, True
            sims[active, :width] = np.take_along_axis(joined_sims, order, 1)
            ids[active, :width] = np.take_along_axis(joined_ids, order, 1)
            opened[active, :width] = np.take_along_axis(joined_open, order, 1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and nodes of the ``beam`` nearest vectors found for each query."""
        found = np.zeros((len(queries), 1), dtype=np.int64)
        for level in range(len(self.sizes) - 1, -1, -1):
            sims, found = self.search_layer(queries, found, level, beam if level == 0 else 8, len(self.vectors))
        return sims, found
