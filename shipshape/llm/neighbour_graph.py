"""A search graph over the vectors of one chunk, pruned so that its edges lead in different directions.

New vectors search the graph that is there for neighbours. Of what they meet, they keep the
closest, skip everything that is closer to a kept neighbour than to themselves by the factor ``slack``,
and so on. Searches for many vectors move in step, so that each step is one array operation.
"""

from __future__ import annotations

import numpy as np

NOBODY = -1
# Queries that search together, and graph nodes that each of them opens in one step.
TOGETHER, OPENED = 512, 4


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


class NeighbourGraph:
    """Neighbour lists of distinct ``vectors``: up to ``degree`` after pruning, up to half more in between."""

    def __init__(self, vectors: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.norms = squares(self.vectors)
        self.degree, self.slack = degree, slack**2
        self.edges = np.full((len(vectors), degree + degree // 2), NOBODY, np.int32)
        self.filled = np.zeros(len(vectors), np.int64)
        centre = self.vectors.mean(axis=0) if len(vectors) else None
        self.start = int(np.argmin(self.norms - 2 * (self.vectors @ centre))) if len(vectors) else NOBODY
        order = np.random.default_rng(0).permutation(len(vectors))
        order, at = order[order != self.start], 0
        while at < len(order):  # each batch is at most as long as the graph that it searches
            new = order[at : at + min(at + 1, TOGETHER)]
            self.add(new, beam)
            at += len(new)

    def distances(self, of: np.ndarray, norms: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Squared distances from each vector of ``of`` to its own row of nodes ``to``."""
        return norms[:, None] + self.norms[to] - 2 * np.matmul(self.vectors[to], of[:, :, None])[:, :, 0]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes that a search with ``beam`` open places keeps for each query, closest first, and their squared distances.

        Unused places hold NOBODY at an infinite distance.
        """
        queries = np.ascontiguousarray(queries, np.float32)
        n, norms, lines = len(queries), squares(queries), np.arange(len(queries))[:, None]
        nodes = np.full((n, beam), NOBODY, np.int32)
        far = np.full((n, beam), np.inf, np.float32)
        opened = np.ones((n, beam), bool)
        nodes[:, 0], opened[:, 0] = self.start, False
        far[:, :1] = self.distances(queries, norms, nodes[:, :1])
        met = np.zeros((n, len(self.vectors)), bool)
        met[:, self.start] = True
        going = np.arange(n)
        while len(going):
            line = lines[: len(going)]
            nearest = np.argsort(opened[going], axis=1, kind="stable")[:, :OPENED]  # places are in order of distance
            live = ~opened[going[:, None], nearest]
            at = np.where(live, nodes[going[:, None], nearest], self.start)
            opened[going[:, None], nearest] = True
            found = np.where(live[:, :, None], self.edges[at], NOBODY).reshape(len(going), -1)
            fresh = (found != NOBODY) & ~met[going[:, None], found]
            # A node that two opened ones share counts once.
            order = np.argsort(np.where(fresh, found, NOBODY), axis=1, kind="stable")
            found, fresh = found[line, order], fresh[line, order]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            width = int(fresh.sum(axis=1).max())
            if width:
                order = np.argsort(~fresh, axis=1, kind="stable")[:, :width]
                found, fresh = found[line, order], fresh[line, order]
                met[np.broadcast_to(going[:, None], found.shape)[fresh], found[fresh]] = True
                gap = np.where(fresh, self.distances(queries[going], norms[going], found), np.inf)
                every = np.concatenate([far[going], gap], axis=1)
                order = np.argsort(every, axis=1, kind="stable")[:, :beam]
                far[going] = every[line, order]
                nodes[going] = np.concatenate([nodes[going], np.where(fresh, found, NOBODY)], axis=1)[line, order]
                opened[going] = np.concatenate([opened[going], ~fresh], axis=1)[line, order]
            going = going[~opened[going].all(axis=1)]
        return nodes, far

    def pruned(self, nodes: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Up to ``degree`` different directions among candidates that are in order of their squared distance ``far``."""
        near = self.vectors[nodes]
        between = self.norms[nodes][:, :, None] + self.norms[nodes][:, None, :] - 2 * np.matmul(near, near.transpose(0, 2, 1))
        left, line = np.isfinite(far), np.arange(len(nodes))
        kept = np.full((len(nodes), self.degree), NOBODY, np.int32)
        for place in range(self.degree):
            first = left.argmax(axis=1)
            some = left[line, first]
            if not some.any():
                break
            kept[some, place] = nodes[line, first][some]
            left &= ~(some[:, None] & (self.slack * between[line, first] <= far))
            left[line, first] = False
        return kept

    def add(self, new: np.ndarray, beam: int) -> None:
        """Link ``new`` nodes to what they find, and those nodes back to them."""
        nodes, far = self.search(self.vectors[new], beam)
        links = self.pruned(nodes, far)
        self.edges[new, : self.degree] = links
        self.filled[new] = (links != NOBODY).sum(axis=1)
        used = links != NOBODY
        ends, back = links[used], np.broadcast_to(new[:, None], links.shape)[used]
        while len(ends):  # as many links back as there is room for; full lists are pruned before the next ones
            order = np.argsort(ends, kind="stable")
            ends, back = ends[order], back[order]
            place = self.filled[ends] + np.arange(len(ends)) - np.searchsorted(ends, ends)
            fits = place < self.edges.shape[1]
            self.edges[ends[fits], place[fits]] = back[fits]
            np.add.at(self.filled, ends[fits], 1)
            ends, back = ends[~fits], back[~fits]
            self.prune_lists(np.unique(ends))

    def prune_lists(self, full: np.ndarray) -> None:
        for at in range(0, len(full), TOGETHER):
            part = full[at : at + TOGETHER]
            nodes = self.edges[part]
            far = np.where(nodes == NOBODY, np.inf, self.distances(self.vectors[part], self.norms[part], nodes))
            order = np.argsort(far, axis=1)
            line = np.arange(len(part))[:, None]
            kept = self.pruned(nodes[line, order], far[line, order])
            self.edges[part] = NOBODY
            self.edges[part, : self.degree] = kept
            self.filled[part] = (kept != NOBODY).sum(axis=1)
